"""Near-duplicate documents by BagMinHash signatures and verified overlap.

A text is the multiset of its runs of five words. BagMinHash gives each run a
Poisson process over its count: counts are split at powers of two, each range has
its own process, and a point within a range belongs to the counts above its
position there. A signature place holds the earliest point that falls on it, so
two signatures agree in a place with the probability of the weighted Jaccard
similarity. Points come in order of time and stop once no place can change.

Signatures are cut into bands. Texts that share a band are candidates, and a pair
is a link if its multisets overlap enough.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from courtside.operators.components import connected_components
from courtside.llm.lines import bucket_counts, rarest_first
from courtside.llm.tables import read_table
from courtside.llm.words import WORD, split_words
from courtside.operators.joins import bounded_broadcast
from courtside.storage import cut_lineage

RUN_WORDS = 5
# A pair of similarity 0.8 shares one of 25 bands of 5 places with 0.99995.
BANDS, BAND_PLACES = 25, 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit keys."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def runs_of_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of the runs of five words, and how often each comes."""
    words = words.astype(np.int64).view(np.uint64)
    n = max(1, len(words) - RUN_WORDS + 1)
    keys = np.zeros(n, dtype=np.uint64)
    for j in range(min(RUN_WORDS, len(words))):
        keys = mix(keys + words[j : j + n])
    return np.unique(keys, return_counts=True)


def bag_minhash(keys: np.ndarray, counts: np.ndarray, places: int) -> np.ndarray:
    """The signature of a multiset, as 32-bit integers."""
    seeds, lower, width, count = [], [], [], []
    low, wide = 0, 1
    while (held := counts > low).any():  # ranges (0, 1], (1, 2], (2, 4], (4, 8], ...
        seeds.append(mix(keys[held] + np.uint64(low)))
        count.append(counts[held])
        lower.append(np.full(held.sum(), low))
        width.append(np.full(held.sum(), wide))
        low, wide = low + wide, max(1, low + wide)
    seeds, lower, width, count = map(np.concatenate, (seeds, lower, width, count))
    time, drawn = np.zeros(len(seeds)), 0
    earliest, mark = np.full(places, np.inf), np.zeros(places, dtype=np.uint64)
    while len(seeds):
        draws = max(1, 2 * places // len(seeds))
        numbers = np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64)
        drawn += draws
        point = mix(seeds[:, None] + numbers * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((point >> np.uint64(11)).astype(float) + 1) / 2**53) / (places * width[:, None])
        at = time[:, None] + np.cumsum(waits, axis=1)
        more = mix(point ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        position = lower[:, None] + ((more >> np.uint64(32)).astype(np.int64) & (width[:, None] - 1))
        held = (position < count[:, None]) & (at < earliest.max())
        when, where, which = at[held], (more[held] % np.uint64(places)).astype(int), point[held]
        order = np.argsort(-when)  # the earliest is written last
        new, new_mark = np.full(places, np.inf), np.zeros(places, dtype=np.uint64)
        new[where[order]], new_mark[where[order]] = when[order], which[order]
        mark = np.where(new < earliest, new_mark, mark)
        earliest = np.minimum(new, earliest)
        open_ = at[:, -1] < earliest.max()
        seeds, lower, width, count, time = (x[open_] for x in (seeds, lower, width, count, at[:, -1]))
    return (mark >> np.uint64(32)).astype(np.uint32).view(np.int32)


@F.pandas_udf(ArrayType(IntegerType()))
def signature(words: pd.Series) -> pd.Series:
    return pd.Series([bag_minhash(*runs_of_words(w), BANDS * BAND_PLACES) for w in words])


@F.pandas_udf(ArrayType(LongType()))
def numbered_runs(words: pd.Series) -> pd.Series:
    """A key for every run of words; the second of equal runs has another key than the first."""

    def keys(w: np.ndarray) -> np.ndarray:
        runs, counts = runs_of_words(w)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return mix(np.repeat(runs, counts) + number.astype(np.uint64)).view(np.int64)

    return pd.Series([keys(w) for w in words])


@lru_cache(maxsize=64)
def run_counts(text: str) -> Counter:
    words = WORD.findall(text.lower())
    return Counter(zip(*(words[j:] for j in range(RUN_WORDS)))) if len(words) >= RUN_WORDS else Counter([tuple(words)])


def overlap(a: str, b: str) -> float:
    """The weighted Jaccard similarity of two texts' runs of words."""
    one, other = run_counts(a), run_counts(b)
    if len(one) > len(other):
        one, other = other, one
    both = sum(min(n, other[run]) for run, n in one.items() if run in other)
    return both / (one.total() + other.total() - both)


@F.pandas_udf(DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(map(overlap, a, b), dtype="float64")


def hashed_words(text: Column) -> Column:
    return F.transform(split_words(F.lower(text)), lambda w: F.xxhash64(w))


def linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of text ids whose multisets overlap enough."""
    sides = pairs.distinct()
    for side in ("a", "b"):
        sides = sides.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return sides.where(similarity("text_a", "text_b") >= threshold).select("a", "b")


def pairs_between_classes(placed: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """Every pair (a, b) of texts of different classes that may overlap enough.

    ``placed`` has (band, text_id, component). A band within one class has nothing
    to add. In the others, two texts that overlap enough share one of their rarest
    runs, and what follows the first run they share is long enough in both. Per run,
    the members of its most frequent class meet only those of other classes.
    """
    mixed = placed.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other"))
    open_texts = cut_lineage(
        placed.join(mixed.where("one <> other"), "band").select(F.col("text_id").alias("doc_id"), "component").distinct()
    )
    runs = cut_lineage(
        bodies.join(bounded_broadcast(open_texts), "doc_id").select(
            F.col("doc_id").alias("text_id"), "component", numbered_runs(hashed_words(F.col("text"))).alias("runs")
        )
    )
    counts = bucket_counts(runs.select(F.explode("runs").alias("run")))
    size = F.size("runs")
    # Rounding may only make the prefix longer.
    prefix = F.slice(rarest_first(F.col("runs"), counts), F.lit(1), F.floor(size * (1 - threshold) + 1e-6).cast("int") + 1)
    rare = cut_lineage(
        runs.select("text_id", "component", size.alias("size"), F.posexplode(prefix).alias("at", "run"))
    )
    classes = rare.groupBy("run", "component").agg(F.count("*").alias("members"))
    main = (
        classes.groupBy("run")
        .agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("classes"))
        .where("classes > 1")
        .select("run", "main")
    )
    shared = cut_lineage(rare.join(main, "run"))
    one, other = shared.where("component <> main").alias("one"), shared.alias("other")
    most = F.least(F.col("one.size") - F.col("one.at"), F.col("other.size") - F.col("other.at"))
    return one.join(
        other,
        (F.col("one.run") == F.col("other.run"))
        & (F.col("one.component") != F.col("other.component"))
        & ((F.col("other.component") == F.col("other.main")) | (F.col("one.text_id") < F.col("other.text_id")))
        & (most * (1 + threshold) + 1e-6 >= (F.col("one.size") + F.col("other.size")) * threshold),
    ).select(F.col("one.text_id").alias("a"), F.col("other.text_id").alias("b"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, small_bucket: int = 16) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs`` (doc_id, text).

    A class is a connected component of links; its id is its least doc_id. Texts
    with the same words are one text from the start, so exact copies cost no
    pairs. Null, empty and blank texts are the same text. Rows that share an id are
    one document. A row without an id is in the class of its text's other rows, or
    in none (null).

    All pairs of a bucket of up to ``small_bucket`` texts are compared. In a
    larger one every text meets the family's most central text, which joins most of
    a family at a cost that grows with its texts. Texts that are still in different
    classes are joined on their rarest runs, which misses no link between classes.
    """
    words = hashed_words(F.col("text"))
    signed = cut_lineage(
        docs.select("doc_id", words.alias("words")).select(
            "doc_id",
            F.xxhash64("words").alias("key_1"),
            F.xxhash64(F.lit(1), "words").alias("key_2"),
            signature("words").alias("signature"),
        )
    )
    texts = (
        signed.where("doc_id is not null")
        .groupBy("key_1", "key_2")
        .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    )
    members = cut_lineage(
        signed.select("doc_id", "key_1", "key_2")
        .join(texts.select("key_1", "key_2", F.col("first.doc_id").alias("text_id")), ["key_1", "key_2"], "left")
        .select("doc_id", "text_id")
    )
    bands = F.array(
        *[F.xxhash64(F.lit(b), F.slice("first.signature", b * BAND_PLACES + 1, BAND_PLACES)) for b in range(BANDS)]
    )
    banded = texts.select(F.col("first.doc_id").alias("text_id"), F.explode(bands).alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = cut_lineage(banded.join(sizes, "band"))

    near = shared.select(F.col("text_id").alias("doc_id")).distinct()
    bodies = cut_lineage(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(bounded_broadcast(near), "doc_id")
        .distinct()
    )
    small = shared.where(F.col("texts") <= small_bucket).select("band", F.col("text_id").alias("a"))
    large = shared.where(F.col("texts") > small_bucket)
    central = large.groupBy("text_id").agg(F.sum("texts").alias("weight"))
    hubs = (
        large.join(central, "text_id")
        .groupBy("band")
        .agg(F.min_by("text_id", F.struct(-F.col("weight"), "text_id")).alias("b"))
    )
    pairs = (
        small.join(small.withColumnRenamed("a", "b"), "band")
        .where("a < b")
        .select("a", "b")
        .unionByName(large.join(hubs, "band").where("text_id <> b").select(F.col("text_id").alias("a"), "b"))
    )
    links = cut_lineage(linked(pairs, bodies, threshold))
    classes = connected_components(links)
    placed = large.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "band", "text_id", F.coalesce("component", "text_id").alias("component")
    )
    # What the last step finds joins whole classes, so only their ids are linked.
    new = linked(pairs_between_classes(placed, bodies, threshold), bodies, threshold)
    component = classes.withColumnRenamed("component", "class")
    for side in ("a", "b"):
        new = new.join(component.select(F.col("node").alias(side), F.col("class").alias(f"class_{side}")), side, "left")
    between = new.select(F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b")).distinct()
    merged = connected_components(between).select(F.col("node").alias("class_id"), F.col("component").alias("merged"))
    return (
        members.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("doc_id", F.coalesce("component", "text_id").alias("class_id"))
        .join(bounded_broadcast(merged), "class_id", "left")
        .select("doc_id", F.coalesce("merged", "class_id").alias("class_id"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
