"""Classes of near duplicates against a comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from courtside.llm.near_duplicates import bag_minhash, near_duplicate_classes
from tests.llm.texts import edited, text


def runs(t):
    words = (t or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected_classes(docs):
    """{doc_id: class} by comparing every pair."""
    root = {d: d for d, _ in docs}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    bags = {d: runs(t) for d, t in docs}
    for a, b in combinations(sorted(bags), 2):
        both = (bags[a] & bags[b]).total()
        if both >= 0.8 * (bags[a] | bags[b]).total():
            one, other = sorted((find(a), find(b)))
            root[other] = one
    return {d: find(d) for d in root}


def corpus():
    rng = random.Random(5)
    texts = [text(rng, rng.randint(3, 300)) for _ in range(40)]
    texts += [edited(rng, t, 1) for t in texts[:30] if t.count(" ") > 60] + texts[:5] + [texts[0].upper() + "  \n"]
    central = text(rng, 200)  # its copies resemble it more than each other
    texts += [central] + [edited(rng, central, 3) for _ in range(60)] + [central] * 30
    long = text(rng, 30_000)
    texts += [long, edited(rng, long, 5), None, "", "  \n ", "word " * 400, "word " * 390, "one two", "two one"]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


def test_classes_equal_those_of_all_pairs(spark):
    docs = corpus()
    found = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.class_id for r in found.collect()} == expected_classes(docs)


def test_finds_the_pairs_within_a_large_family_of_one_template(spark):
    rng = random.Random(9)
    template, texts = text(rng, 300), []
    for _ in range(80):  # alike at 0.75 through the template, in pairs at 0.81
        common = text(rng, 16)
        texts += [f"{template} {common} {text(rng, 34)}" for _ in range(2)]
    docs = list(enumerate(texts))
    expected = expected_classes(docs)
    assert len(set(expected.values())) == 80
    found = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == expected


def test_repeated_rows_repeated_ids_and_null_ids(spark):
    rng = random.Random(6)
    one, other = text(rng, 100), text(rng, 100)
    rows = [(1, one), (1, one), (1, other), (2, edited(rng, other, 1)), (None, one), (None, "alone here")]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(
        [(1, 1), (1, 1), (1, 1), (2, 1), (None, 1), (None, None)], key=key
    )


def test_no_rows(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    one, other = rng.integers(1, 20, 300), rng.integers(1, 20, 300)
    exact = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    alike = (bag_minhash(keys, one, 4096) == bag_minhash(keys, other, 4096)).mean()
    assert abs(alike - exact) < 0.035
