"""Profiles of the team-season table and the training sets: distinct values,
missing-value counts, row counts and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.columns import DOUBLE_STATS, FEATURE_COLUMNS


def missing(c: str):
    """NULL or NaN (NaN only exists for floating columns)."""
    col = F.col(c)
    return col.isNull() | F.isnan(col.cast("double"))


def distinct_values(stats: DataFrame, columns: tuple[str, ...] = ("team", "conference")) -> DataFrame:
    """(column_name, value) for every distinct value of each column, NULL included."""
    parts = [stats.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def distinct_counts(stats: DataFrame) -> DataFrame:
    """Distinct team and conference counts; a NULL present counts as one value."""
    def with_null(c: str):
        return F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))

    return stats.agg(
        with_null("team").cast("bigint").alias("teams"),
        with_null("conference").cast("bigint").alias("conferences"),
    )


def row_count_by_label(training: DataFrame) -> DataFrame:
    return training.groupBy("team_1_won").agg(F.count(F.lit(1)).alias("rows"))


def feature_null_profile(training: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature: rows where it is NULL or NaN; rows with any missing; all rows.

    One aggregation pass yields a single wide row, which ``stack`` turns into
    one row per feature.
    """
    any_missing = F.lit(False)
    for f in features:
        any_missing = any_missing | missing(f)
    wide = training.agg(
        *[F.count(F.when(missing(f), 1)).alias(f"m{i}") for i, f in enumerate(features)],
        F.count(F.when(any_missing, 1)).alias("_any"),
        F.count(F.lit(1)).alias("_total"),
    )
    pairs = ", ".join(f"'{f}', m{i}" for i, f in enumerate(features))
    return wide.select(
        F.expr(f"stack({len(features)}, {pairs}) AS (feature, missing_rows)"),
        F.col("_any").alias("rows_with_any_missing"),
        F.col("_total").alias("total_rows"),
    )


def efg_missing_profile(stats: DataFrame) -> DataFrame:
    """Per season: rows, and rows missing offensive or allowed eFG."""
    return stats.groupBy("college_season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(missing("effective_field_goal_percentage"), 1)).alias("missing_efg"),
        F.count(F.when(missing("effective_field_goal_percentage_allowed"), 1)).alias(
            "missing_efg_allowed"
        ),
    )


def conference_season_summary(latest_stats: DataFrame) -> DataFrame:
    """Per conference and season: teams, seeded teams and mean ratings."""
    return latest_stats.groupBy("conference", "college_season").agg(
        F.count(F.lit(1)).alias("teams"),
        F.count("tournament_seed").alias("seeded_teams"),
        F.avg("adjusted_offensive_efficiency").alias("avg_offensive_efficiency"),
        F.avg("adjusted_defensive_efficiency").alias("avg_defensive_efficiency"),
        F.avg("power_rating").alias("avg_power_rating"),
    )


def approx_distinct_teams(games: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per season: exact line count and a HyperLogLog++ estimate of distinct names.

    The sketch keeps a fixed number of registers per season, so the estimate
    needs bounded memory whatever the number of names, and it is deterministic
    for the same input.
    """
    names = F.filter(F.array("team_1", "team_2"), lambda n: n != "")
    rows = games.where(F.col("college_season").isNotNull()).select(
        "college_season", F.posexplode_outer(names).alias("pos", "name")
    )
    return rows.groupBy("college_season").agg(
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1)).alias("exact_lines"),
        F.approx_count_distinct("name", relative_error).alias("approx_teams"),
    )


def approx_stat_quantiles(latest_stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per season and statistic: value count and approximate quartiles.

    ``percentile_approx`` keeps a mergeable sketch per group, combined map-side,
    with rank error about n / accuracy.
    """
    pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in DOUBLE_STATS)
    long = latest_stats.select(
        "college_season", F.expr(f"stack({len(DOUBLE_STATS)}, {pairs}) AS (statistic, value)")
    ).where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        long.groupBy("college_season", "statistic")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "college_season",
            "statistic",
            "n",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )
