"""Landing tables: raw deliveries already captured one row per line.

A landing folder holds ``<name>.parquet`` for each table below. Schemas are
declared, so no inference scan runs, and Parquet gives column pruning and
predicate pushdown to every job that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES: dict[str, str] = {
    # one row per line of a statistics CSV file; line 1 is the header
    "stat_csv_lines": "source_file string, file_modified_at timestamp, line_no int, line string",
    # one row per line of a fixed-width game results file
    "game_lines": "source_file string, received_at timestamp, value string",
    # pairings users ask to have scored
    "matchup_requests": (
        "request_id bigint, requested_at timestamp, team_1 string, team_2 string, college_season int"
    ),
}


# Session setting: how many partitions to spread every landing scan over.
SCAN_PARTITIONS = "spark.courtside.scan.partitions"


def landing_path(folder: str, name: str) -> str:
    """A glob naming the table's file(s): ``<name>.parquet`` and later
    deliveries named ``<name>*.parquet``. Batch jobs and streams both read it."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan when the session's setting asks for it.

    Unset, a scan keeps its own splits, so results that depend on the row
    layout don't depend on the size of the cluster.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_landing_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table from ``folder`` with its declared schema."""
    return spread(spark.read.schema(LANDING_TABLES[name]).parquet(landing_path(folder, name)))
