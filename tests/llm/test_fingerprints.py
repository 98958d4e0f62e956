"""Fingerprints fall apart with edits and with changes of order."""

import heapq
import random
import re
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from courtside.llm.fingerprints import PLACE_BITS, as_text, fingerprint, likeness, starts
from tests.llm.texts import edited, text


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(20):
        t = text(rng, 300)
        words = t.split()
        rows.append((t, edited(rng, t, 3), edited(rng, t, 40), " ".join(words[150:] + words[:150]), text(rng, 300)))
    frame = spark.createDataFrame(rows, ["own", "few", "many", "swapped", "other"])
    columns = [F.avg(likeness(fingerprint(F.col("own")), fingerprint(F.col(c)))) for c in frame.columns]
    own, few, many, swapped, other = frame.agg(*columns).first()
    assert own == 1 and own > few > many > other and few > 0.8 and other < 0.02
    assert 0.35 < swapped < 0.65  # the same words: only their order tells


def test_odd_texts(spark):
    rng = random.Random(8)
    long = text(rng, 60_000)
    texts = [None, "", " ", "one", "one two", "a b " * 5000, "a b " * 5001, long, long, long + " end"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = {r.i: r.f for r in frame.select("i", as_text(fingerprint(F.col("text"))).alias("f")).collect()}
    assert found[0] == found[1] == found[2] and found[7] == found[8]
    assert len({found[i] for i in (0, 3, 4, 5, 7)}) == 5
    assert all(len(f) == 8 * 64 for f in found.values())


def plain_fingerprint(value, k=3, hashes=64):
    """Order MinHash step by step: every order ranks all numbered k-mers of the text."""

    def chained(*numbers):
        found = 42
        for number in numbers:
            found = xxhash.xxh64(struct.pack("<Q", number), seed=found).intdigest()
        return found

    words = re.split("[ \t-\r]+", (value or "").strip(" \t\n\x0b\f\r"))
    words = [xxhash.xxh64(w.encode(), seed=42).intdigest() for w in words]
    kmers = [chained(*words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    seen, keys = Counter(), []
    for at, kmer in enumerate(kmers):
        number = xxhash.xxh64(struct.pack("<i", seen[kmer]), seed=chained(kmer)).intdigest()
        keys.append((number % (1 << 64 - PLACE_BITS), at))
        seen[kmer] += 1
    found = []
    for start in starts(hashes):
        # Signed numbers on a circle: how far each hash lies after the start.
        begin = start >> PLACE_BITS
        ranked = heapq.nsmallest(2, keys, key=lambda key: ((key[0] - begin) % (1 << 64 - PLACE_BITS), key[1]))
        pair = sorted(ranked * (3 - len(ranked)), key=lambda key: key[1])[:2]
        found.append(chained(pair[0][0], pair[1][0]) & (1 << 31) - 1)
    return found


def test_equals_a_plain_version(spark):
    rng = random.Random(8)
    texts = [None, "", "one", "a b c", "a b c d", "again " * 50_000 + text(rng, 1000), text(rng, 3000)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(30)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: r.f for r in rows.select("i", fingerprint(rows.t).alias("f")).collect()}
    for i, t in enumerate(texts):
        assert found[i] == plain_fingerprint(t), (i, (t or "")[:40])


def test_repeated_words_count(spark):
    rng = random.Random(9)
    same = "again " * 50_000
    pair = spark.createDataFrame([(same + text(rng, 1000), same + text(rng, 1000))], "a string, b string")
    assert pair.select(likeness(fingerprint(pair.a), fingerprint(pair.b))).first()[0] > 0.8
