"""Mixing sources to target weights by entropy balancing.

Every source has a target of words. Its documents start at a rate of 1 (taken
once); among all rates that meet the target, entropy balancing picks those that
stray least from 1 in relative entropy. They have the form exp(tilt * size), cut
at the most copies allowed, and the source's tilt solves a convex problem in one
unknown, found by Newton steps over all sources at once.

A rate depends only on source and size, so all steps run on a histogram of both.
Rates become whole copies from the longest documents to the shortest, each size
making up for the rounding before it, so a source ends within about one short
document of its target.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table
from courtside.operators.joins import bounded_broadcast
from courtside.storage import cut_lineage

# Documents of one source and size are ranked within this many parts.
RANKING_PARTS = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_targets(
    sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_copies: int = 2
) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``most_copies`` times its
    source; what is above goes to the others by weight. That is the least level
    c for which the targets min(cap, c * weight) add up to the whole.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.array(*map(F.lit, weights))[turn.cast("int")].cast("double"))
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
    # Sources reach their caps in this order while the level rises.
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    earlier = fills.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    leveled = weighted.withColumn("level", level)
    # From the first source that stays within its cap on, the levels only fall.
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(whole)
    target = F.least("cap", F.coalesce(reached * F.col("weight"), F.col("cap")))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def balanced_tilts(
    histogram: DataFrame, targets: DataFrame, most_copies: int, tolerance: float = 1e-6, most_steps: int = 40
) -> DataFrame:
    """One row per source number with the ``tilt`` of its rates.

    ``histogram`` has (source_no, size, n), ``targets`` (source_no, source_size,
    target). Each step sums words and slope at the current tilts over the whole
    histogram. A Newton step that leaves the interval known to hold the solution
    gives way to its middle, so the steps always converge.
    """
    top = math.log(most_copies)
    state = cut_lineage(
        histogram.groupBy("source_no")
        .agg((F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("unit"))
        .join(targets, "source_no")
        .where("target > 0 and target < source_size * (1 - 1e-9) * %d" % most_copies)
        .withColumn("tilt", F.least(F.log(F.col("target") / F.col("source_size")), F.lit(top / 2)))
        .withColumn("low", F.lit(-1e9))
        .withColumn("high", F.lit(top) * F.col("unit"))  # every document is at the most copies
    )
    for _ in range(most_steps):
        power = F.col("tilt") * F.col("size") / F.col("unit")
        words = F.col("n") * F.col("size") * F.exp(F.least(power, F.lit(top)))
        slope = F.when(power < top, words * F.col("size") / F.col("unit")).otherwise(0.0)
        sums = (
            histogram.join(bounded_broadcast(state.select("source_no", "tilt", "unit")), "source_no")
            .groupBy("source_no")
            .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        )
        over = F.col("words") - F.col("target")
        step = F.col("tilt") - over / F.greatest("slope", F.lit(1e-300))
        state = cut_lineage(
            state.join(sums, "source_no")
            .withColumn("miss", F.abs(over) / F.col("target"))
            .withColumn("low", F.when(over <= 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(over > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn(
                "tilt",
                F.when(F.col("miss") <= tolerance, F.col("tilt"))
                .when((step > F.col("low")) & (step < F.col("high")), step)
                .otherwise((F.greatest("low", F.col("tilt") * 4 - 4) + F.col("high")) / 2),
            )
            .drop("words", "slope")
        )
        if (state.agg(F.max("miss")).first()[0] or 0) <= tolerance:
            break
    return state.select("source_no", (F.col("tilt") / F.col("unit")).alias("tilt"))


def whole_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Copies for all documents of each size of one source, longest first.

    The frame has a row per distinct size, however many documents there are.
    """
    cells = cells.sort_values("size", ascending=False)
    owed, copies = 0.0, []
    for size, n, rate, most in zip(cells["size"], cells["n"], cells["rate"], cells["most"]):
        owed += size * n * rate
        copies.append(int(min(max(round(owed / size), 0), n * most)))
        owed -= size * copies[-1]
    return cells.assign(copies=copies)[["source_no", "size", "n", "copies"]]


def mixed_copies(sized: DataFrame, targets: DataFrame, most_copies: int = 2) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` has (doc_id, source, size), ``targets`` (source, source_size,
    target). Adds ``source_size``, ``target`` and ``copies``, from 0 to
    ``most_copies``. Documents of size 0 are taken once, since they cost no
    words. Null is a source of its own. Among documents of equal source and
    size a hash of the id decides, so reruns agree.
    """
    numbered = cut_lineage(
        targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    )
    known = bounded_broadcast(numbered.withColumnRenamed("source", "named"))
    docs = sized.join(known, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(RANKING_PARTS)))
    parts = cut_lineage(docs.where("size > 0").groupBy("source_no", "size", "part").count())
    histogram = cut_lineage(parts.groupBy("source_no", "size").agg(F.sum("count").alias("n")))

    tilts = balanced_tilts(histogram, numbered.drop("source"), most_copies)
    rates = (
        histogram.join(bounded_broadcast(numbered.select("source_no", "target")), "source_no")
        .join(bounded_broadcast(tilts), "source_no", "left")
        .withColumn(
            "rate",
            F.when(F.col("target") <= 0, 0.0)
            .when(F.col("tilt").isNull(), float(most_copies))
            .otherwise(F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(most_copies))))),
        )
        .select("source_no", "size", "n", "rate", F.lit(most_copies).alias("most"))
    )
    copies = rates.groupBy("source_no").applyInPandas(
        whole_copies, "source_no int, size long, n long, copies long"
    )
    # Each document's rank in its source and size: those of earlier parts, then its own part.
    before = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source_no", "size", "part").orderBy(F.xxhash64("doc_id", F.lit("rank")), "doc_id")
    placed = parts.join(copies, ["source_no", "size"]).withColumn(
        "earlier", F.coalesce(F.sum("count").over(before), F.lit(0))
    )
    extra = F.col("earlier") + F.row_number().over(within) <= F.col("copies") % F.col("n")
    taken = F.floor(F.col("copies") / F.col("n")) + extra.cast("long")
    return (
        docs.join(placed.drop("count"), ["source_no", "size", "part"], "left")
        .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(taken).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def source_mix(docs: DataFrame) -> DataFrame:
    """Copies of each document of a mix with cycled targets."""
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mixed_copies(sized, cycled_targets(sources))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its source's target and the words that the mix takes of it."""
    mix = source_mix(read_table(spark, folder, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
