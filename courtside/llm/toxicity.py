"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A text is the set of its character n-grams. Each n-gram counts with its
log-count ratio: how much more often labelled toxic texts hold it than the
toxic share among all of them would give. A logistic regression over these
scaled features gives the score.

The classifier learns from at most ``sample_rows`` labelled documents, chosen by a
hash of their ids before any text is read. Their n-grams are counted on the cluster
and those that tell nothing are dropped; one task then fits the weights of the
others. Scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from courtside.llm.tables import read_table
from courtside.storage import cut_lineage

ORDERS = (4, 5)
# How many standard deviations an n-gram's count in toxic texts must be off to tell anything.
TELLING = 2.5


def text_grams(text: str | None) -> list[np.ndarray]:
    """A 64-bit key for the n-gram at each place of the text, for each n."""
    letters = f" {' '.join((text or '').lower().split())} ".encode("utf-32-le", "replace")
    codes = np.frombuffer(letters, dtype="<u4").astype(np.uint64)
    found = []
    for n in ORDERS:
        places = max(0, len(codes) - n + 1)
        keys = np.full(places, n, dtype=np.uint64)
        for j in range(n):
            keys = (keys ^ codes[j : j + places]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        found.append(keys)
    return found


@F.pandas_udf(ArrayType(LongType()))
def distinct_grams(texts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(np.concatenate(text_grams(t))).view(np.int64) for t in texts])


def fit(held: list[np.ndarray], toxic: np.ndarray, value: np.ndarray, penalty: float, passes: int = 300) -> np.ndarray:
    """Weights of a logistic regression, the intercept last. ``held`` has the
    places in ``value`` of the n-grams of each text."""
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    column = np.concatenate([*held, np.empty(0, np.int32)]).astype(np.int64)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weight, bias = np.zeros(len(value)), np.log(rate / (1 - rate))
    # Accelerated gradient steps, each as long as the steepest curvature allows.
    longest = np.bincount(row, weights=value[column] ** 2, minlength=len(toxic)).max(initial=0) + 1
    step = 1 / (0.25 * longest + penalty)
    ahead, ahead_bias = weight.copy(), bias
    for k in range(passes if len(value) else 0):
        z = np.bincount(row, weights=(ahead * value)[column], minlength=len(toxic)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / len(toxic)
        slope = np.bincount(column, weights=error[row], minlength=len(value)) * value + penalty * ahead
        new, new_bias = ahead - step * slope, ahead_bias - step * error.sum()
        ahead, ahead_bias = new + k / (k + 3) * (new - weight), new_bias + k / (k + 3) * (new_bias - bias)
        weight, bias = new, new_bias
    return np.append(weight * value, bias)


class Scorer:
    """Scores texts with fitted weights."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray, bias: float):
        order = np.argsort(grams)
        self.grams, self.weights, self.bias = grams[order], weights[order], bias
        self.maybe = np.zeros(1 << 22, dtype=bool)  # spares most n-grams the search
        self.maybe[grams >> np.uint64(42)] = True

    def score(self, text: str | None) -> float:
        z = self.bias
        for keys in text_grams(text):
            keys = np.unique(keys[self.maybe[keys >> np.uint64(42)]])
            if len(keys) and len(self.grams):
                at = np.minimum(np.searchsorted(self.grams, keys), len(self.grams) - 1)
                z += self.weights[at[self.grams[at] == keys]].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def learning_texts(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """(text, toxic) for up to ``sample_rows`` labelled documents.

    The ids are chosen first, so only the chosen texts leave their scan. Of texts
    that share an id the least counts, of labels that share one the greatest.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    there = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = there.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # at most sample_rows ids
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
        .select("text", "toxic")
    )


def toxicity_score(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, penalty: float = 1e-4):
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic) and return a
    column function that scores a text from 0 to 1; null and empty texts get the
    score of a text without any n-gram. Null labels, and those without a document,
    teach nothing; labels of one kind only teach how common it is."""
    spark = docs.sparkSession
    texts = cut_lineage(learning_texts(docs, labels, sample_rows))
    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    rate = (toxic + 0.5) / (total + 1)
    grams = texts.select("toxic", F.explode(distinct_grams("text")).alias("gram"))
    counted = grams.groupBy("gram").agg(F.count("*").alias("held"), F.sum("toxic").alias("in_toxic"))
    expected = F.col("held") * rate
    off = F.abs(F.col("in_toxic") - expected) / F.sqrt(expected * (1 - rate) + 1)
    # The ratio to what the toxic share would give; rare n-grams stay near 0.
    ratio = F.log((F.col("in_toxic") + 1) / (expected + 1))
    # As few as the bounded sample has n-grams that tell something.
    telling = counted.where(off > TELLING).select("gram", ratio.alias("value")).toPandas()
    telling = telling.assign(gram=telling["gram"].to_numpy(dtype=np.int64).view(np.uint64)).sort_values("gram")
    keys, value = telling["gram"].to_numpy(), telling["value"].to_numpy(dtype=float)
    known = spark.sparkContext.broadcast(keys)

    @F.pandas_udf("array<int>")
    def places(found: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(np.isin(known.value, np.concatenate(text_grams(t)))).astype(np.int32) for t in found])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            data = pd.concat(frames)
            yield pd.DataFrame({"weights": [fit(list(data["held"]), data["toxic"].to_numpy(), value, penalty)]})

    held = texts.select("toxic", places("text").alias("held")).repartition(1)
    learned = held.mapInPandas(learn, "weights array<double>").first()
    weights = np.array(learned["weights"] if learned else [-30.0])
    fitted = spark.sparkContext.broadcast((keys, weights[:-1], float(weights[-1])))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(*fitted.value)
        for texts in batches:
            yield pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return score


def in_held_out_fold(doc_id: Column) -> Column:
    """A fourth of all ids, by a checksum of their digits, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learning_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.where(~in_held_out_fold(F.col("doc_id"))).select("doc_id", "toxic")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; ``predicted`` is 1 from ``threshold`` on."""
    docs = read_table(spark, folder, "documents")
    score = toxicity_score(docs, learning_labels(read_table(spark, folder, "labels")))
    return docs.select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
