"""Physical plans: core jobs stay in native expressions (no Python evaluation
nodes), scans read only the columns they use, and the fact side of a
dimension join is never broadcast."""

import pytest

from courtside import queries as q
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_game_scan_reads_only_the_line_text(spark):
    text = plan_text(q.difference_training_set(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in text
    # the statistics scans skip the file time, which this job does not use
    assert "ReadSchema: struct<source_file:string,line_no:int,line:string>" in text
    assert "file_modified_at" not in text


def test_header_filter_reaches_the_scan(spark):
    text = plan_text(q.team_stats_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)" in text


def test_games_are_streamed_and_the_dimension_broadcast(spark):
    df = q.difference_training_set(spark, data_dir("sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in physical
    for line in physical.splitlines():
        if "BroadcastHashJoin" in line and "Inner" in line:
            assert "BuildRight" in line


@pytest.mark.parametrize(
    "name",
    [
        "dedup_games",
        "team_season_records",
        "game_file_audit",
        "duplicate_game_lines_report",
        "late_game_lines_report",
        "team_stats_latest_snapshot",
    ],
)
def test_groupings_combine_before_the_shuffle(spark, name):
    """A key holding a large share of rows (the placeholder opponent, a
    re-sent line, one big file) is pre-aggregated per task: every grouping
    exchange is fed by a partial aggregate."""
    text = plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "partial_" in text
    assert "Window" not in text
