"""How many result lines arrived in each hour, as a stream.

An hour is published once, when it is over. Lines arrive in ``received_at``
order, so the newest line seen tells which hours are over; the last hour has no
later line, and a closing mark at its end takes that part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.games import game_line_failure
from courtside.storage import fresh_name
from courtside.streaming.games import read_game_line_stream

MARKS = "received_at timestamp"


def hourly_line_counts(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Lines, files and unusable lines per UTC hour of arrival.

    Counts are first taken per hour and file, so state holds one row for each
    file of an open hour, not its lines. ``marks`` only move the time on.
    """
    rejected = game_line_failure(F.col("value")).isNotNull()
    arrivals = lines.select("received_at", "source_file", rejected.cast("int").alias("rejected"))
    moments = marks.select("received_at", F.lit(None).cast("string").alias("source_file"), F.lit(0).alias("rejected"))
    per_file = (
        arrivals.unionByName(moments)
        .withWatermark("received_at", "0 seconds")
        .groupBy(F.window("received_at", "1 hour"), "source_file")
        .agg(F.count("source_file").alias("lines"), F.sum("rejected").alias("rejected_lines"))
    )
    per_hour = per_file.groupBy(F.window(F.window_time("window"), "1 hour").alias("hour")).agg(
        F.sum("lines").alias("lines"),
        F.count("source_file").alias("files"),
        F.sum("rejected_lines").alias("rejected_lines"),
    )
    return per_hour.where("lines > 0").select(F.col("hour.start").alias("hour_start"), "lines", "files", "rejected_lines")


def start_hourly_counts_stream(
    spark: SparkSession,
    source: str,
    marks: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every finished hour to a Parquet table. ``marks`` is the folder of closing marks."""
    lines = read_game_line_stream(spark, source, max_files_per_trigger)
    counts = hourly_line_counts(lines, spark.readStream.schema(MARKS).parquet(f"{marks}/*"))
    writer = counts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def close_last_hour(lines: DataFrame, marks: str) -> None:
    """Mark the end of the last hour in which a line arrived, unless that hour is still running."""
    end = F.date_trunc("hour", F.least(F.max("received_at") + F.expr("INTERVAL 1 HOUR"), F.current_timestamp()))
    last = lines.agg(end.alias("received_at")).where("received_at IS NOT NULL")
    last.write.parquet(f"{marks}/{fresh_name('mark-')}")
