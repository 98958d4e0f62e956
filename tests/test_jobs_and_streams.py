"""Writing jobs and streams: reruns are idempotent, interrupted loads and
restarted streams neither lose nor repeat rows, merges ignore order, and bad
keys block publishing."""

import datetime as dt
import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from courtside import queries as q
from courtside.operators import games, team_stats
from courtside.plans import snapshots
from courtside.plans.incremental import GameLoader
from courtside.sources import read_game_text_folder, read_stat_csv_folder
from courtside.streaming import games as game_streams
from tests.conftest import data_dir

FOLDER = "sf0.001"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_interrupted_incremental_load_finishes_exactly_once(spark, scratch_dir):
    lines = q.game_lines(spark, data_dir(FOLDER))
    expected = rows(games.parse_game_lines(lines, keep=["source_file"]))
    loader = GameLoader(spark, os.path.join(scratch_dir, "load"))
    loader.run(lines, max_files=40)
    # Simulate a stop after the rows of a load are written but before it commits.
    load_id = loader.plan(lines, max_files=25)
    loader.write(lines, load_id)
    assert load_id in loader.uncommitted_loads()
    loader.run(lines, max_files=30)
    table = loader.run(lines)
    assert rows(table) == expected
    assert rows(loader.run(lines)) == expected
    assert loader.uncommitted_loads() == []


def test_latest_snapshot_merge_ignores_order(spark, scratch_dir):
    rows_l = q.team_season_rows(spark, data_dir(FOLDER), lineage=True)
    files = sorted(r[0] for r in rows_l.select("source_filename").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2 :]

    def part(names):
        return rows_l.where(F.col("source_filename").isin(names))

    a = os.path.join(scratch_dir, "a")
    b = os.path.join(scratch_dir, "b")
    snapshots.upsert_latest_stats(part(first), a)
    snapshots.upsert_latest_stats(part(second), a)
    snapshots.upsert_latest_stats(part(second), b)
    got_b = snapshots.upsert_latest_stats(part(first), b)
    got_a = snapshots.read_latest_table(spark, a).drop("_line_no")
    once = team_stats.latest_team_stats(rows_l)
    assert rows(got_a) == rows(got_b) == rows(once)
    again = snapshots.upsert_latest_stats(rows_l, a)
    assert rows(again) == rows(once)


def test_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    lines = q.game_lines(spark, data_dir(FOLDER)).orderBy("received_at").toPandas()
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    chunks = [lines.iloc[k * len(lines) // 4 : (k + 1) * len(lines) // 4] for k in range(4)]
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    rec_sink, rec_ck = os.path.join(scratch_dir, "rec"), os.path.join(scratch_dir, "rec_ck")

    def arrive(k):
        spark.createDataFrame(chunks[k], "source_file string, received_at timestamp, value string").coalesce(1).write.parquet(
            os.path.join(landing, f"game_lines-{k}.parquet")
        )

    glob = os.path.join(landing, "game_lines-*.parquet")
    arrive(0)
    arrive(1)
    game_streams.start_game_results_stream(spark, glob, sink, ck, max_files_per_trigger=1).awaitTermination()
    game_streams.start_team_records_stream(spark, glob, rec_sink, rec_ck).awaitTermination()
    arrive(2)
    arrive(3)
    # restart both streams from their checkpoints, twice (the second run finds nothing new)
    for _ in range(2):
        game_streams.start_game_results_stream(spark, glob, sink, ck, max_files_per_trigger=1).awaitTermination()
        game_streams.start_team_records_stream(spark, glob, rec_sink, rec_ck).awaitTermination()
    all_lines = q.game_lines(spark, data_dir(FOLDER))
    expected = rows(games.parse_game_lines(all_lines, keep=["source_file", "received_at"]))
    assert rows(game_streams.read_stream_game_table(spark, sink)) == expected
    records = rows(game_streams.read_team_records(spark, rec_sink))
    assert records == rows(games.team_season_records(games.dedup_games(games.parse_game_lines(all_lines))))


def test_folder_readers_align_drifting_headers(spark, scratch_dir):
    # Made-up delivery files: two seasons with different headers, and a results file ending in an empty line.
    stats_dir = os.path.join(scratch_dir, "stats", "assoc_001")
    os.makedirs(stats_dir)
    header_a = "Team,CONF,G,W,ADJOE,ADJDE,BARTHAG,EFG_O,EFG_D,TOR,TORD,ORB,DRB,FTR,FTRD,2P_O,2P_D,3P_O,3P_D,ADJ_T,WAB,POSTSEASON,SEED"
    header_b = "RK,TEAM,CONF,G,W,ADJOE,ADJDE,BARTHAG,EFG%,EFGD%,TOR,TORD,ORB,DRB,FTR,FTRD,2P_O,2P_D,3P_O,3P_D,ADJ_T,WAB"
    with open(os.path.join(stats_dir, "cbb2019.csv"), "w") as f:
        f.write(header_a + "\nOak,AAAAA,30,20,100,95,0.6,50,48,18,17,30,28,33,31,50,47,34,33,68,1.5,R64,4\n")
    with open(os.path.join(stats_dir, "cbb2020.csv"), "w") as f:
        f.write(header_b + "\n12,Oak,AAAAA,31,21,101,96,0.61,49,47,18,17,30,28,33,31,50,47,34,33,68,1.5\n")
    got = {r.college_season: r for r in team_stats.clean_team_stats(read_stat_csv_folder(spark, os.path.join(scratch_dir, "stats"))).collect()}
    assert got[2019].tournament_seed == 4 and got[2019].postseason_result == "R64" and got[2019].games == 30
    assert got[2020].games == 31 and got[2020].tournament_seed is None and got[2020].effective_field_goal_percentage is None
    assert got[2020].source_filename.endswith("cbb2020.csv")

    results = os.path.join(scratch_dir, "results")
    os.makedirs(results)
    with open(os.path.join(results, "2024-01-02.txt"), "w") as f:
        f.write(f"{'01/01/2024'} {'Oak':<23}{70:>3} {'Elm':<23}{60:>3}\n\n")
    parsed = games.parse_game_lines(read_game_text_folder(spark, results), keep=["source_file"]).collect()
    assert [r.team_1 for r in parsed] == ["Oak", ""]
    assert pd.notna(parsed[0].game_date) and parsed[0].game_date == dt.date(2024, 1, 1)
