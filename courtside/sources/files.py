"""Folders of delivered files, turned into the same line-shaped rows as the
landing tables so that one cleaning path serves both.

Statistics CSV files differ in their headers from season to season, so they
are never read positionally: each file becomes numbered text lines and the
cleaning step aligns fields by each file's own header. A statistics file holds
one line per team, so reading it whole keeps line numbers exact at a bounded
cost per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stat_csv_folder(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read every CSV file under ``path`` as (source_file, file_modified_at, line_no, line)."""
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .text(path, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("file_modified_at"),
            "value",
        )
    )
    # A final line terminator does not start another line.
    body = F.regexp_replace("value", r"\r?\n$", "")
    return files.select(
        "source_file",
        "file_modified_at",
        F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"),
    ).select(
        "source_file",
        "file_modified_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_game_text_folder(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Read every results file under ``path`` as (source_file, received_at, value);
    a file's modification time stands for the time its lines were received."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            "value",
        )
    )
