"""Where jobs keep durable state, and how they write tables.

All durable state (tables written by the jobs, saved models, streaming
checkpoints, load ledgers) lives under the shared folder the cluster names in
``spark.checkpoint.dir``. Nothing is written to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/lineage")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_once(df: DataFrame) -> DataFrame:
    """``df`` as written to the shared folder, for wide rows that are read several times.

    Unlike a checkpoint, the copy is compressed by column, and readers fetch only the
    columns they use.
    """
    path = f"{shared_dir(df.sparkSession)}/courtside/rows/{fresh_name()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_fingerprint(*parts: str) -> str:
    """Short stable name for a set of inputs, used to key saved state."""
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def state_dir(spark: SparkSession, kind: str, *inputs: str) -> str:
    """A folder under the shared folder for one kind of state and one input set."""
    return f"{shared_dir(spark)}/courtside/{kind}/{input_fingerprint(*inputs)}"


def fresh_name(prefix: str = "") -> str:
    """A new folder name that sorts after every earlier one from this clock.

    State is never rewritten in place: each attempt writes a new folder and
    readers pick the newest complete one, so no run deletes what another made.
    """
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def overwrite_table(
    df: DataFrame,
    table: str,
    path: str | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Create the table's schema if absent, then replace its rows and columns.

    With ``path`` the table is external, so a rerun replaces the data in place
    even when the catalog has forgotten the table between sessions.
    """
    spark = df.sparkSession
    if "." in table:
        schema = table.rsplit(".", 1)[0]
        if path:
            # Keep the schema beside its tables in shared storage.
            location = path.rstrip("/").rsplit("/", 1)[0]
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
        else:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    for key, value in (properties or {}).items():
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{key}' = '{value}')")
