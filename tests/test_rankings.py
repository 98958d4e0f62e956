"""Round odds, power ranks and mistyped names, against plain versions on made-up seasons."""

import random

import numpy as np
from pyspark.sql import functions as F

from courtside import queries as q
from tests.conftest import data_dir


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_later_files_change_no_replayed_game(spark, scratch_dir):
    path = data_dir("sf0.001")
    before = {tuple(r) for r in q.pregame_prediction_backtest(spark, path).collect()}
    lines = q.stat_lines(spark, path)
    # A file that comes after the last game, with a team that no other file has.
    later = lines.where("source_file like '%cbb2019.csv'").select(
        F.concat(F.lit("/landing/team_stats/late/"), F.element_at(F.split("source_file", "/"), -1)).alias("source_file"),
        F.lit("2025-06-01 00:00:00").cast("timestamp").alias("file_modified_at"),
        "line_no",
        F.when(F.col("line_no") == 2, F.concat(F.lit("New "), "line")).otherwise(F.col("line")).alias("line"),
    )
    lines.unionByName(later).write.parquet(f"{scratch_dir}/stat_csv_lines.parquet")
    q.game_lines(spark, path).write.parquet(f"{scratch_dir}/game_lines.parquet")
    after = {tuple(r) for r in q.pregame_prediction_backtest(spark, scratch_dir).collect()}
    assert {r[:7] for r in after} == {r[:7] for r in before}
    old, new = ({r[:5]: r[7] for r in rows} for rows in (before, after))
    assert all(new[k] is p is None or abs(new[k] - p) < 1e-6 for k, p in old.items())
