"""The whole corpus pipeline over a small folder that the test writes."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.texts import edited, text, write_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    """Clean documents, toxic ones with an invented insult, copies and a shared line."""
    rng = random.Random(11)
    line = "this invented line comes at the end of very many of the documents here"
    docs, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        said = text(rng, rng.randint(60, 200)) + (" you zurgbrain zurgbrains" if toxic else "")
        docs.append((i, said + ("\n" + line if i % 3 == 0 else "")))
        labels.append((i, 1, int(toxic)))
    broken = lambda t: "\n".join(" ".join(t.split()[i : i + 9]) for i in range(0, t.count(" ") + 1, 9))
    docs += [(1000, broken(docs[1][1])), (1001, broken(edited(rng, docs[2][1], 1))), (1002, None), (1003, "")]
    return [(d, t, "en", ("web", "books", None)[d % 3], len(t or "")) for d, t in docs], labels


def test_every_stage_takes_effect(spark, scratch_dir):
    docs, labels = corpus()
    write_table(spark, scratch_dir, "documents", docs, DOCUMENTS)
    write_table(spark, scratch_dir, "labels", labels, "doc_id long, quality int, toxic int")
    kept, rows = {}, spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, rows, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        rows = spark.read.parquet(f"{scratch_dir}/{name}")
        assert rows.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        kept[name] = rows.collect()
    toxic = {d for d, _, t in labels if t}
    first = {r.doc_id for r in kept["toxicity"]}
    assert not first & toxic and len(first) == len(docs) - len(toxic)
    assert sum("very many of the documents" in (r.text or "") for r in kept["line dedup"]) == 1
    assert len(kept["line dedup"]) == len(first)
    left = {r.doc_id for r in kept["near dedup"]}
    assert not left & {1000, 1001} and {1, 2} <= left
    assert {r.doc_id for r in kept["source mix"]} <= left


def test_texts_that_share_an_id_are_told_apart(spark, scratch_dir):
    rng = random.Random(12)
    one, other = text(rng, 100), text(rng, 100)
    rows = [(1, one), (7, edited(rng, one, 1)), (7, other), (7, other), (None, one)]
    docs = spark.createDataFrame([(d, t, "en", "web", len(t)) for d, t in rows], DOCUMENTS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(1, one), (7, other), (None, one)])


def test_mix_takes_rows_with_missing_and_shared_ids(spark, scratch_dir):
    rng = random.Random(13)
    rows = [(None if i % 2 else 5, text(rng, rng.randint(50, 60))) for i in range(60)]
    rows += [(None, rows[1][1])] * 3
    docs = spark.createDataFrame([(d, t, "en", "web", len(t)) for d, t in rows], DOCUMENTS)
    taken = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_sources(spark, docs, scratch_dir).collect())
    given = Counter(rows)
    assert taken.keys() <= given.keys() and all(n <= 2 * given[row] for row, n in taken.items())
    words = lambda found: sum(n * len(t.split()) for (_, t), n in found.items())
    assert abs(words(taken) - 1.5 * words(given)) <= 60


def test_other_columns_stay(spark, scratch_dir):
    rng = random.Random(14)
    extra = ["key", "row", "time", "copies", "rows", "lines", "gone", "removed_lines", "matched_docs", "class_id"]
    said = [text(rng, 60) for _ in range(12)]
    rows = [(i, t, "en", "web", len(t), *[f"{c}{i}" for c in extra]) for i, t in enumerate(said + said[:2])]
    docs = spark.createDataFrame(rows, DOCUMENTS + "".join(f", {c} string" for c in extra))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        found = stage(spark, docs, scratch_dir)
        assert found.columns == docs.columns
        taken = found.collect()
        assert taken and all(r[c] == f"{c}{r.doc_id}" for r in taken for c in extra)


def test_run_packs_the_result(spark, scratch_dir):
    docs, labels = corpus()
    write_table(spark, scratch_dir, "documents", docs, DOCUMENTS)
    write_table(spark, scratch_dir, "labels", labels, "doc_id long, quality int, toxic int")
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert pieces.count() > 0 and {"doc_id", "ids", "sequence_id"} <= set(pieces.columns)


def test_empty_folder(spark, scratch_dir):
    write_table(spark, scratch_dir, "documents", [], DOCUMENTS)
    write_table(spark, scratch_dir, "labels", [], "doc_id long, quality int, toxic int")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
