"""Streams over arriving result lines.

Lines come from a file source (new Parquet files in a landing folder); the
sinks are file sinks or per-epoch writes, both exactly-once with the query
checkpoint. No watermark drops data: a line is counted however late it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtside.columns import GAME_COLUMNS
from courtside.operators.games import GAME_KEY, canonical_sides, parse_game_lines, team_sides
from courtside.plans import fs
from courtside.storage import fresh_name
from courtside.sources.landing import LANDING_TABLES


def read_game_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_TABLES["game_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_game_results_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append parsed result lines to a Parquet game table as they arrive."""
    parsed = parse_game_lines(
        read_game_line_stream(spark, source, max_files_per_trigger), keep=["source_file", "received_at"]
    )
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def read_stream_game_table(spark: SparkSession, sink: str) -> DataFrame:
    """The game table a results stream has committed (its sink log filters out
    files of unfinished batches)."""
    return spark.read.parquet(sink).select("source_file", "received_at", *GAME_COLUMNS)


def team_record_updates(lines: DataFrame) -> DataFrame:
    """Streaming team records: distinct games (state keeps every game key seen,
    so re-sent and mirrored lines count once), then two sides per game,
    aggregated per (team, season)."""
    parsed = parse_game_lines(lines)
    distinct = canonical_sides(parsed).select(*GAME_KEY).dropDuplicates(GAME_KEY)
    sides = team_sides(
        distinct.withColumn("college_season", F.year(F.add_months(F.col("game_date"), 7)))
    )
    return sides.groupBy("team", "college_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("scored") > F.col("allowed"), 1)).alias("wins"),
        F.count(F.when(F.col("scored") < F.col("allowed"), 1)).alias("losses"),
        F.count(F.when(F.col("scored") == F.col("allowed"), 1)).alias("ties"),
        F.sum("scored").cast("bigint").alias("points_for"),
        F.sum("allowed").cast("bigint").alias("points_against"),
    )


# Disk-backed state for queries whose state keeps every key seen.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def write_epochs(
    updates: DataFrame, sink: str, checkpoint: str, condense: Callable[[DataFrame], DataFrame] | None = None
) -> DataStreamWriter:
    """Write each epoch's updated rows to a new folder per attempt, after
    ``condense`` if given. A replayed epoch writes the same rows again under a new
    name; ``committed_epochs`` names one complete attempt of each."""

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        folder = fresh_name(f"epoch-{epoch_id:012d}-")
        batch = condense(batch) if condense else batch
        batch.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.parquet(f"{sink}/{folder}")

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch)
    )


def committed_epochs(spark: SparkSession, sink: str) -> list[str]:
    """The folder of one complete attempt per epoch, oldest epoch first."""
    chosen: dict[str, str] = {}
    for name in sorted(fs.child_names(spark, sink)):
        if name.startswith("epoch-") and fs.exists(spark, f"{sink}/{name}/_SUCCESS"):
            chosen.setdefault(name.split("-")[1], f"{sink}/{name}")
    return sorted(chosen.values())


def start_with_disk_state(
    spark: SparkSession, writer: DataStreamWriter, state_provider: str | None = ROCKSDB_PROVIDER
) -> StreamingQuery:
    """Start a query whose state store is ``state_provider`` (None: the session's own).

    The provider is fixed in the query's checkpoint when it first starts, so
    the session setting is changed only while this query starts.
    """
    if state_provider is None:
        return writer.start()
    previous = spark.conf.get(STATE_PROVIDER_CONF, None)
    spark.conf.set(STATE_PROVIDER_CONF, state_provider)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_PROVIDER_CONF)
        else:
            spark.conf.set(STATE_PROVIDER_CONF, previous)


def start_team_records_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_provider: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Keep every team's season record current; readers take the newest value per key."""
    updates = team_record_updates(read_game_line_stream(spark, source, max_files_per_trigger))
    writer = write_epochs(updates, sink, checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_with_disk_state(spark, writer, state_provider)


def read_team_records(spark: SparkSession, sink: str) -> DataFrame:
    """Current records: per key, the row of the latest completed epoch."""
    epochs = committed_epochs(spark, sink)
    cols = ["games", "wins", "losses", "ties", "points_for", "points_against"]
    if not epochs:
        return spark.createDataFrame(
            [], "team string, college_season int, " + ", ".join(f"{c} bigint" for c in cols)
        )
    rows = spark.read.parquet(*epochs)
    best = rows.groupBy("team", "college_season").agg(F.max_by(F.struct(*cols), F.col("_epoch")).alias("_r"))
    return best.select("team", "college_season", *[F.col(f"_r.{c}").alias(c) for c in cols])
