"""Jobs that keep state go on from it when new files are delivered."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from courtside import queries
from courtside.functions import parse_double, split_csv_line
from courtside.sources.landing import LANDING_TABLES


def game(day: str, one: str, one_score: int, other: str, other_score: int) -> str:
    return f"{day} {one:<23}{one_score:>3} {other:<23}{other_score:>3}"


def deliver(spark, folder, name, file, rows):
    spark.createDataFrame(rows, LANDING_TABLES[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}{file}.parquet"))


@pytest.fixture()
def folder(spark, scratch_dir):
    # Made-up games and requests for the test.
    at = dt.datetime(2019, 1, 6)
    deliver(spark, scratch_dir, "game_lines", "", [("a.txt", at, game("01/05/2019", "Ash", 70, "Birch", 60))])
    deliver(spark, scratch_dir, "matchup_requests", "", [(1, at, "Ash", "Birch", 2019)])
    return scratch_dir


def later_games(spark, folder):
    at = dt.datetime(2019, 1, 8)
    deliver(spark, folder, "game_lines", "_2", [("b.txt", at, game("01/07/2019", "Birch", 80, "Cedar", 81))])


def test_second_delivery_loads_only_its_files(spark, folder):
    assert queries.incremental_game_results_load(spark, folder).count() == 1
    later_games(spark, folder)
    table = queries.incremental_game_results_load(spark, folder)
    assert {r.source_file for r in table.select("source_file").collect()} == {"a.txt", "b.txt"}
    loader = queries.GameLoader(spark, queries._job_state(spark, folder, "incremental_games"))
    planned = loader.ledger().where("state = 'planned'").select("load_id", "source_file").collect()
    assert sorted(map(tuple, planned)) == [(1, "a.txt"), (2, "b.txt")]


def test_stream_goes_on_after_a_delivery(spark, folder):
    assert queries.game_results_stream(spark, folder).count() == 1
    later_games(spark, folder)
    assert queries.game_results_stream(spark, folder).count() == 2
    root = queries._job_state(spark, folder, "game_results_stream").removeprefix("file:")
    assert {"0", "1"} <= set(os.listdir(f"{root}/checkpoint/commits"))


def test_long_quoted_field_and_strict_numbers(spark):
    long = "x," * 100_000 + '""' * 1000
    rows = spark.createDataFrame([(f'"{long}",7',), ("a,,",)], "line string")
    found = [r[0] for r in rows.select(split_csv_line(F.col("line"))).collect()]
    assert found == [[long.replace('""', '"'), "7"], ["a", "", ""]]
    text = spark.createDataFrame([(x,) for x in ("12d", "0x1p3", "1.5", "-2e3", ".5", "NaN", "", None)], "t string")
    got = [r[0] for r in text.select(parse_double(F.col("t"))).collect()]
    assert got[:5] == [None, None, 1.5, -2000.0, 0.5] and got[5] != got[5] and got[6:] == [None, None]
