"""Source targets against a step-by-step distribution; taken words against targets."""

import random

import pytest

from courtside.llm.mixing import cycled_targets, source_mix


def expected_targets(sizes):
    """Shares by weight; what exceeds a cap is dealt out again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        whole = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / whole > 2 * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / whole for s in free}
        for s in full:
            target[s] = 2.0 * sizes[s]
        left, free = left - sum(target[s] for s in full), free - full
    return target


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 1000, "c": 500, None: 70}, {"x": 5}, {"a": 0, "b": 0}, {"é": 100, "z": 100, "Z": 100, "": 0, "q": 9000}],
)
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in cycled_targets(frame).collect()}
    assert found == pytest.approx(expected_targets(sizes))


def corpus():
    rng = random.Random(4)
    rows = []
    for source, n in (("web", 900), ("books", 150), ("news", 300), (None, 60), ("tiny", 1), ("empty", 3)):
        for _ in range(n):
            words = 0 if source == "empty" else min(3000, int(rng.lognormvariate(4, 1)))
            rows.append((len(rows), source, " \n".join(["w"] * words) if rng.random() > 0.01 else None, 1))
    return rows


def test_taken_words_meet_targets_and_reruns_agree(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, source string, text string, copies int")
    first = {r.doc_id: r for r in source_mix(docs.repartition(3)).collect()}
    assert {d: r.copies for d, r in first.items()} == {r.doc_id: r.copies for r in source_mix(docs.repartition(7)).collect()}
    assert len(first) == docs.count() and {r.copies for r in first.values()} <= {0, 1, 2}
    sources = {r.source for r in first.values()}
    sizes = {s: sum(r["size"] for r in first.values() if r.source == s) for s in sources}
    wanted = expected_targets(sizes)
    for s in sources - {"tiny"}:
        taken = sum(r["size"] * r.copies for r in first.values() if r.source == s)
        assert abs(taken - wanted[s]) <= 0.02 * wanted[s] + 5


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "x"), (2, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert source_mix(frame).count() == 4
    assert source_mix(frame.where("doc_id > 5")).count() == 0
