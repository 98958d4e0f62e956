"""Text counts against a plain version, and outliers among documents that the test makes up."""

import random

from courtside.llm.quality import count_all, judged_documents
from tests.llm.texts import text

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def plain_counts(value):
    words = "".join(" " if c in "\t\n\x0b\f\r" else c for c in value or "").split(" ")
    words = [w for w in words if w]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    held = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    lines = [line for line in (value or "").split("\n") if line.strip(" \t\x0b\f\r")]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in value or ""), len(lines), repeated, len(held)


def test_counts():
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "a b c\na b c\n\n a b c", "x\xa0y z <b>##</b>|", "\n\n"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 40))).replace("c a", "c\na") for _ in range(200)]
    assert [count_all(t) for t in texts] == list(map(plain_counts, texts))


def documents(rng, lang, source, usual, odd, mark):
    """Ordinary texts, and ``odd`` ones where most words carry marks."""
    rows = [(text(rng, rng.randint(60, 200)), lang, source, "True") for _ in range(usual)]
    for _ in range(odd):
        words = text(rng, rng.randint(60, 200)).split()
        rows.append((" ".join(w + mark if rng.random() < 0.8 else w for w in words), lang, source, "False"))
    return rows


def test_outliers(spark):
    rng = random.Random(4)
    rows = documents(rng, "aa", "one", 260, 100, "***")  # more than a fourth is odd
    rows += documents(rng, "aa", "two", 30, 2, "$$$$")  # small sources are judged together
    rows += documents(rng, None, None, 40, 3, "|||")
    rows += documents(rng, "bb", "three", 0, 220, "##")  # what is usual in a source stays
    rows = [r if r[1] != "bb" else (*r[:3], "True") for r in rows]
    rows += [(None, "aa", "one", "False"), ("", None, "x", "False"), ("word " * 400, "aa", "one", "False")]
    rows += rows[:2] * 2
    docs = spark.createDataFrame([(i % 500, *r) for i, r in enumerate(rows)], SCHEMA).withColumnRenamed("kept", "wanted")
    docs = docs.withColumn("center", docs.doc_id).withColumn("distance", docs.doc_id).withColumn("n", docs.doc_id)
    found = judged_documents(docs.repartition(3)).collect()
    assert len(found) == len(rows)
    assert [r for r in found if str(r.kept) != r.wanted] == []
    assert all(r.center == r.n == r.doc_id and (r.distance is None) == r.base_failed for r in found)


def test_few_documents(spark):
    assert judged_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    one = judged_documents(spark.createDataFrame([(1, text(random.Random(1), 80), "aa", None, "")], SCHEMA)).collect()
    assert [(r.doc_id, r.kept) for r in one] == [(1, True)]
