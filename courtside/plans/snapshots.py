"""Keyed upsert of the newest statistics row per (team, season).

Each merge writes a new numbered version of the table next to the previous
one and never rewrites or deletes a version, so a reader or a failed merge
always sees a complete table; readers take the newest complete version. Merging is an aggregate of ``max`` over
(file time, file name, line), which is associative: merging files in any
order, in one run or many, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.team_stats import LATEST_SNAPSHOT_COLUMNS
from courtside.plans import fs
from courtside.storage import fresh_name


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """(number, folder, complete) of every version folder ``v<number>-<tag>``."""
    out = []
    for name in fs.child_names(spark, path):
        if name.startswith("v") and "-" in name and name[1:].split("-", 1)[0].isdigit():
            out.append((int(name[1:].split("-", 1)[0]), name, fs.exists(spark, f"{path}/{name}/_SUCCESS")))
    return sorted(out)


def read_latest_table(spark: SparkSession, path: str) -> DataFrame | None:
    complete = [name for _, name, ok in _versions(spark, path) if ok]
    if not complete:
        return None
    return spark.read.parquet(f"{path}/{complete[-1]}")


def upsert_latest_stats(rows_with_lineage: DataFrame, path: str) -> DataFrame:
    """Merge cleaned rows (with file time and line number) into the keyed table
    at ``path``: new keys are inserted, a key is replaced only by a newer file,
    no key is ever deleted."""
    spark = rows_with_lineage.sparkSession
    incoming = rows_with_lineage.where(
        F.col("team").isNotNull() & F.col("college_season").isNotNull()
    ).select(*LATEST_SNAPSHOT_COLUMNS, F.col("line_no").alias("_line_no"))
    current = read_latest_table(spark, path)
    candidates = incoming if current is None else current.unionByName(incoming)
    payload = [c for c in LATEST_SNAPSHOT_COLUMNS if c not in ("team", "college_season")]
    merged = candidates.groupBy("team", "college_season").agg(
        F.max(
            F.struct(
                F.col("file_modified_at").alias("_t"),
                F.col("source_filename").alias("_f"),
                F.col("_line_no").alias("_l"),
                *[F.col(c) for c in payload],
            )
        ).alias("_b")
    ).select(
        "team", "college_season", *[F.col(f"_b.{c}").alias(c) for c in payload], F.col("_b._l").alias("_line_no")
    )
    versions = _versions(spark, path)
    number = (versions[-1][0] + 1) if versions else 1
    target = f"{path}/{fresh_name(f'v{number:09d}-')}"
    merged.write.parquet(target)
    return spark.read.parquet(target).select(*LATEST_SNAPSHOT_COLUMNS)
