"""Toxicity scores on held-out texts that the test makes up."""

import random

from courtside.llm.toxicity import in_held_out_fold, toxicity_score
from tests.llm.texts import text


def labelled(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        words = text(rng, rng.randint(5, 150)).split()
        if toxic:  # invented insults, often with letters changed
            for _ in range(rng.randint(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(["zurgbrain", "zurgbrains", "Vlokhead", "you vlokk"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts(spark):
    schema = "doc_id long, text string, toxic int"
    known = labelled(600, 1) + [(1000, None, 0), (1001, "", 0), (1002, "no label", None), (1003, "x" * 50_000, 0)]
    rows = spark.createDataFrame(known, schema)
    score = toxicity_score(rows, rows)
    new = spark.createDataFrame(labelled(400, 2), schema).select("toxic", score("text").alias("score")).collect()
    right = sum((r.score >= 0.3) == (r.toxic == 1) for r in new)
    assert right >= 0.97 * len(new) and all(0 <= r.score <= 1 for r in new)
    odd = spark.createDataFrame([(None,), ("",), ("🙂" * 9,)], "text string").select(score("text")).collect()
    assert odd[0] == odd[1] and all(r[0] < 0.3 for r in odd)


def test_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    score = toxicity_score(none, none)
    assert spark.createDataFrame([("a",)], "text string").select(score("text")).first()[0] < 0.01


def test_fold_is_fixed(spark):
    ids = spark.createDataFrame([(0,), (1,), (2,), (None,)], "doc_id long")
    import zlib

    found = [r[0] for r in ids.select(in_held_out_fold(ids.doc_id)).collect()]
    assert found == [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(3)] + [False]
