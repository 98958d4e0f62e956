"""File-by-file loading of result lines into the game table.

A ledger records, per load, the files it takes ("planned") and then which
write attempt finished ("committed"). Every attempt writes a new folder under
its load, so an interrupted attempt's partial output is never read and never
has to be deleted. A run first redoes any planned load that never committed
(with exactly the files it planned), then plans the files no load has taken
yet, oldest first. Readers see committed attempts only. Reruns with no new
files change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.columns import GAME_COLUMNS
from courtside.operators.games import parse_game_lines
from courtside.plans import fs
from courtside.storage import fresh_name

LEDGER_SCHEMA = "load_id int, source_file string, first_received_at timestamp, state string, attempt string"


@dataclass
class GameLoader:
    spark: SparkSession
    root: str

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def data_path(self) -> str:
        return f"{self.root}/games"

    # ------------------------------------------------------------ ledger

    def ledger(self) -> DataFrame:
        if not fs.exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def _append_ledger(self, rows: DataFrame) -> None:
        rows.select("load_id", "source_file", "first_received_at", "state", "attempt").write.mode("append").parquet(
            self.ledger_path
        )

    def committed_loads(self) -> DataFrame:
        """(load_id, attempt) of every committed load."""
        return self.ledger().where(F.col("state") == "committed").select("load_id", "attempt").distinct()

    def uncommitted_loads(self) -> list[int]:
        planned = self.ledger().where(F.col("state") == "planned").select("load_id").distinct()
        done = self.committed_loads().select("load_id")
        return sorted(r["load_id"] for r in planned.join(done, "load_id", "left_anti").collect())

    # ------------------------------------------------------------- steps

    def plan(self, lines: DataFrame, max_files: int | None = None) -> int | None:
        """Record the next load: files not yet taken by any load, oldest first.
        Returns its id, or None when there is nothing new."""
        files = lines.groupBy("source_file").agg(F.min("received_at").alias("first_received_at"))
        taken = self.ledger().where(F.col("state") == "planned").select("source_file")
        pending = files.join(taken, "source_file", "left_anti").orderBy("first_received_at", "source_file")
        if max_files is not None:
            pending = pending.limit(max_files)
        if pending.isEmpty():
            return None
        last = self.ledger().agg(F.max("load_id")).first()[0]
        load_id = (last or 0) + 1
        self._append_ledger(
            pending.select(
                F.lit(load_id).alias("load_id"),
                "*",
                F.lit("planned").alias("state"),
                F.lit(None).cast("string").alias("attempt"),
            )
        )
        return load_id

    def write(self, lines: DataFrame, load_id: int) -> str:
        """Write the game rows of one planned load into a new attempt folder;
        returns the attempt name."""
        files = self.ledger().where((F.col("load_id") == load_id) & (F.col("state") == "planned")).select(
            "source_file"
        )
        rows = parse_game_lines(lines.join(files, "source_file", "left_semi"), keep=["source_file"])
        attempt = fresh_name()
        rows.write.parquet(f"{self.data_path}/load_id={load_id}/attempt={attempt}")
        return attempt

    def commit(self, load_id: int, attempt: str) -> None:
        self._append_ledger(
            self.spark.createDataFrame([(load_id, None, None, "committed", attempt)], LEDGER_SCHEMA)
        )

    # --------------------------------------------------------------- run

    def run(self, lines: DataFrame, max_files: int | None = None) -> DataFrame:
        """Finish interrupted loads, load new files, and return the table."""
        for load_id in self.uncommitted_loads():
            self.commit(load_id, self.write(lines, load_id))
        load_id = self.plan(lines, max_files)
        if load_id is not None:
            self.commit(load_id, self.write(lines, load_id))
        return self.table()

    def table(self) -> DataFrame:
        """Game rows of committed loads: source_file and the game columns."""
        if not fs.exists(self.spark, self.data_path):
            empty = parse_game_lines(
                self.spark.createDataFrame([], "source_file string, value string"), keep=["source_file"]
            )
            return empty
        data = self.spark.read.option("basePath", self.data_path).parquet(self.data_path)
        data = data.withColumn("attempt", F.col("attempt").cast("string"))
        committed = self.committed_loads()
        return data.join(committed, ["load_id", "attempt"], "left_semi").select("source_file", *GAME_COLUMNS)
