"""Vocabularies for text inputs: consecutive ids for sorted distinct values.

Ids start at 2; 0 is padding and 1 is an unknown value. Numbering a sorted set
consecutively normally means one task sees everything; here the distinct
values are range-partitioned, numbered within each partition, and shifted by
the sizes of the partitions before them (a table of one row per partition).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import split_words
from courtside.operators.joins import bounded_broadcast
from courtside.storage import cut_lineage

PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_ID = 2

# Id array widths: team names keep four words, conferences one.
TEAM_WIDTH = 4
CONFERENCE_WIDTH = 1


def consecutive_ids(
    values: DataFrame, column: str, start: int = FIRST_ID, by: str | None = None
) -> DataFrame:
    """(by, column, id) for the distinct non-NULL values, ids consecutive from
    ``start`` in ascending code-point order, counted separately per ``by``
    group when given."""
    keys = [by, column] if by else [column]
    distinct = values.select(*keys).where(F.col(column).isNotNull()).distinct()
    ranged = cut_lineage(distinct.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()))
    group = [by] if by else []
    sizes = ranged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_pid", F.sum("_n").over(before).alias("_off")).fillna(0, subset=["_off"])
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*group, "_pid").orderBy(column))
    )
    # At most one row per partition and group: a size bound that holds at any data volume.
    return numbered.join(F.broadcast(offsets), [*group, "_pid"]).select(
        *keys, (F.lit(start) + F.col("_off") + F.col("_rn") - 1).cast("int").alias("id")
    )


def build_vocabulary(stats: DataFrame, columns: tuple[str, ...] = ("team", "conference")) -> DataFrame:
    """(column_name, value, id) for each column's distinct non-NULL values,
    numbered per column in one pass."""
    parts = [stats.select(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    return consecutive_ids(values, "value", by="column_name").select("column_name", "value", "id")


def word_vocabulary(stats: DataFrame) -> DataFrame:
    """(word, id) for the distinct words of the team names."""
    words = stats.where(F.col("team").isNotNull()).select(F.explode(split_words(F.col("team"))).alias("word"))
    return consecutive_ids(words, "word")


def vectorize_values(values: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(column_name, value, ids): the first words of each value looked up in
    the whole-value vocabulary of its column (1 when absent), cut or padded
    with 0 to the column's width.

    Each value contributes at most ``width`` words, so the regrouping after
    the lookup gathers at most four rows per value.
    """
    width = F.when(F.col("column_name") == "team", TEAM_WIDTH).otherwise(CONFERENCE_WIDTH)
    words = values.select(
        "column_name",
        "value",
        F.posexplode_outer(F.slice(split_words(F.col("value")), 1, width)).alias("pos", "word"),
    )
    vocab = vocabulary.select(
        F.col("column_name").alias("_c"), F.col("value").alias("_w"), F.col("id").alias("_id")
    )
    looked = words.join(
        vocab, (words["column_name"] == vocab["_c"]) & (words["word"] == vocab["_w"]), "left"
    )
    grouped = looked.groupBy("column_name", "value").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("pos").isNotNull(),
                    F.struct("pos", F.coalesce(F.col("_id"), F.lit(UNKNOWN_ID)).alias("id")),
                )
            )
        ).alias("_ids")
    )
    ids = F.transform(F.col("_ids"), lambda s: s["id"])
    w = F.when(F.col("column_name") == "team", TEAM_WIDTH).otherwise(CONFERENCE_WIDTH)
    padded = F.concat(ids, F.array_repeat(F.lit(PADDING_ID), w - F.size(ids)))
    return grouped.select("column_name", "value", padded.cast("array<int>").alias("ids"))


def with_text_ids(stats: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``stats`` with ``team_ids`` and ``conference_ids``, the id arrays of both
    text columns. A NULL text gives all zeros.

    Names are encoded here, once per distinct value, so that whatever joins the
    dimension afterwards brings them along.
    """
    for column, width in (("team", TEAM_WIDTH), ("conference", CONFERENCE_WIDTH)):
        values = stats.select(F.lit(column).alias("column_name"), F.col(column).alias("value"))
        ids = vectorize_values(values.where(F.col("value").isNotNull()).distinct(), vocabulary)
        side = bounded_broadcast(ids.select(F.col("value").alias(column), F.col("ids").alias(f"{column}_ids")))
        none = F.array_repeat(F.lit(PADDING_ID), width)
        stats = stats.join(side, column, "left").withColumn(
            f"{column}_ids", F.coalesce(F.col(f"{column}_ids"), none)
        )
    return stats


def training_text_values(training: DataFrame) -> DataFrame:
    """(column_name, value) for the distinct non-NULL names and conferences of a training set."""
    parts = [
        training.select(F.lit(kind).alias("column_name"), F.col(c).alias("value"))
        for kind, c in (
            ("team", "team_1"),
            ("team", "team_2"),
            ("conference", "t1_conference"),
            ("conference", "t2_conference"),
        )
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def encoding_width(vocabulary_size: int) -> int:
    """2 ** round(log2(4 * sqrt(n))), halves to even, as a plain number."""
    return int(2 ** round(2 + round(math.log2(vocabulary_size), 12) / 2))


def width_profile(vocabulary: DataFrame, columns: tuple[str, ...] = ("team", "conference")) -> DataFrame:
    """Per column: vocabulary size n (values + 2 reserved ids) and the width
    2 ** round(log2(4 * sqrt(n))) with halves rounded to even. A column with
    no values still gets a row, with n = 2."""
    spark = vocabulary.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    counts = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"))
    sized = names.join(counts, "column_name", "left").select(
        "column_name", (F.coalesce(F.col("_n"), F.lit(0)) + 2).cast("int").alias("vocabulary_size")
    )
    # log2(4 sqrt(n)) = 2 + log2(n) / 2; rounding log2(n) to 12 places keeps
    # exact powers of two exact, so halves are recognised and go to even.
    exponent = F.bround(F.lit(2.0) + F.round(F.log2(F.col("vocabulary_size")), 12) / 2, 0)
    return sized.select("column_name", "vocabulary_size", F.pow(F.lit(2.0), exponent).cast("int").alias("width"))
