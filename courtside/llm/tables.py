"""Corpus tables as the jobs of this package read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
