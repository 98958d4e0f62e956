"""Streams that publish finished hours and long winning streaks, delivery by delivery."""

import datetime as dt
import os

from courtside import queries
from courtside.operators.team_stats import extra_statistics
from courtside.sources.landing import LANDING_TABLES
from courtside.streaming import arrivals
from tests.test_deliveries import deliver, game


def result(day: int, score: int, at: dt.datetime, team: str = "Ash") -> tuple:
    return ("a.txt", at, game(f"01/{day:02d}/2019", team, score, "Birch", 60))


def alerts(df):
    return sorted((r.team, r.first_date.day, r.last_date.day, r.wins) for r in df.collect())


def test_hours_are_published_once_and_complete(spark, scratch_dir):
    def received(hour, minute):
        return dt.datetime(2019, 1, 6, hour, minute)

    folder = os.path.join(scratch_dir, "landing")
    sink, marks, checkpoint = (os.path.join(scratch_dir, n) for n in ("sink", "marks", "checkpoint"))
    source = os.path.join(folder, "game_lines*.parquet")

    def hours():
        arrivals.start_hourly_counts_stream(spark, source, marks, sink, checkpoint).awaitTermination()
        return sorted((r.hour_start.hour, r.lines, r.files, r.rejected_lines) for r in spark.read.parquet(sink).collect())

    deliver(spark, folder, "game_lines", "_1", [result(1, 70, received(9, 59)), result(2, 70, received(10, 0))])
    assert hours() == [(9, 1, 1, 0)]  # the hour from ten may still get lines
    deliver(spark, folder, "game_lines", "_2", [("b.txt", received(10, 30), " "), result(2, 70, received(10, 40))])
    assert hours() == [(9, 1, 1, 0)]
    for _ in range(2):  # closing twice changes nothing
        arrivals.close_last_hour(queries.game_lines(spark, folder), marks)
        assert hours() == [(9, 1, 1, 0), (10, 3, 2, 1)]
    deliver(spark, folder, "game_lines", "_3", [result(3, 70, received(11, 0)), result(4, 70, received(12, 0))])
    assert hours() == [(9, 1, 1, 0), (10, 3, 2, 1), (11, 1, 1, 0)]


def test_columns_beyond_the_known_ones_are_kept(spark):
    # Made-up statistics lines: a repeated unknown column, a short line, and a file without any.
    at = dt.datetime(2019, 1, 1)
    lines = [
        ("cbb19.csv", 1, "RK,Team,g,Luck,Luck"), ("cbb19.csv", 2, '1,Ash,30, .5,"a,b"'), ("cbb19.csv", 3, ",Birch"),
        ("cbb2020.csv", 1, "TEAM,G"), ("cbb2020.csv", 2, "Ash,31"), ("cbb2021.csv", 2, "no,header"),
    ]
    df = spark.createDataFrame([(f, at, n, text) for f, n, text in lines], LANDING_TABLES["stat_csv_lines"])
    got = sorted((r.line_no, r.team, r.position, r.statistic, r.text, r.value) for r in extra_statistics(df).collect())
    assert got == [
        (2, "Ash", 1, "RK", "1", 1.0), (2, "Ash", 4, "Luck", " .5", 0.5), (2, "Ash", 5, "Luck", "a,b", None),
        (3, "Birch", 1, "RK", None, None), (3, "Birch", 4, "Luck", None, None), (3, "Birch", 5, "Luck", None, None),
    ]
