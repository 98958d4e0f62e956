"""Matchup features: each game or requested pairing joined to both teams'
season statistics, as side-by-side columns or as differences and spreads.

Both sides are equi-joins from the fact to the team-season dimension on
(team, college_season). The dimension is small next to the games, so
adaptive execution broadcasts it once its measured size is under the
broadcast threshold and falls back to a sort-merge join, with skewed keys
split, when it is not. No join is forced by a hint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast
from courtside.columns import (
    DIFFERENCE_KEY_COLUMNS,
    EFG_FEATURES,
    FEATURE_COLUMNS,
    MISSING_SEED,
    PLAIN_DIFFERENCES,
    SPREADS,
    WIDE_SIDE_COLUMNS,
)
from courtside.storage import cut_lineage

EFG_COLUMNS = ["effective_field_goal_percentage", "effective_field_goal_percentage_allowed"]


def prefixed(stats: DataFrame, prefix: str, columns: list[str] | None = None) -> DataFrame:
    """The dimension with every column renamed ``prefix + name``."""
    cols = columns if columns is not None else stats.columns
    return stats.select(*[F.col(c).alias(prefix + c) for c in cols])


def join_both_sides(
    facts: DataFrame,
    stats: DataFrame,
    stat_columns: list[str],
    team_1: str = "team_1",
    team_2: str = "team_2",
    season_1: str = "college_season",
    season_2: str | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join each fact row to the team-season rows of both of its teams.

    Names match exactly; facts without statistics for either team vanish and
    repeated dimension keys multiply rows. The dimension columns come back
    prefixed ``t1_`` and ``t2_``. Both lookups use one dimension plan, so a
    broadcast of it is built once and reused.
    """
    season_2 = season_2 or season_1
    needed = sorted(set(stat_columns) | {"team", "college_season"})
    dim = bounded_broadcast(stats.select(*needed), max_broadcast_bytes)
    s1, s2 = dim.alias("_s1"), dim.alias("_s2")
    f = facts.alias("_f")
    joined = f.join(
        s1,
        (F.col(f"_f.{team_1}") == F.col("_s1.team")) & (F.col(f"_f.{season_1}") == F.col("_s1.college_season")),
        "inner",
    ).join(
        s2,
        (F.col(f"_f.{team_2}") == F.col("_s2.team")) & (F.col(f"_f.{season_2}") == F.col("_s2.college_season")),
        "inner",
    )
    return joined.select(
        *[F.col(f"_f.{c}") for c in facts.columns],
        *[F.col(f"_s1.{c}").alias("t1_" + c) for c in needed],
        *[F.col(f"_s2.{c}").alias("t2_" + c) for c in needed],
    )


def zero_if_missing(c: Column) -> Column:
    """0.0 where a value is NULL or NaN."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def comparison_feature(name: str, t1: str = "t1_", t2: str = "t2_") -> Column:
    """One of the 28 comparison features from prefixed side columns."""
    if name in PLAIN_DIFFERENCES:
        base = PLAIN_DIFFERENCES[name]
        expr = F.col(t1 + base) - F.col(t2 + base)
    elif name == "tournament_seed_difference":
        expr = F.coalesce(F.col(t1 + "tournament_seed"), F.lit(MISSING_SEED)) - F.coalesce(
            F.col(t2 + "tournament_seed"), F.lit(MISSING_SEED)
        )
    else:
        side, spread = name[:3], name[3:]
        own, opp = SPREADS[spread]
        mine, theirs = (t1, t2) if side == "t1_" else (t2, t1)
        expr = F.col(mine + own) - F.col(theirs + opp)
    if name in EFG_FEATURES:
        expr = zero_if_missing(expr)
    return expr.alias(name)


def comparison_features(t1: str = "t1_", t2: str = "t2_") -> list[Column]:
    return [comparison_feature(n, t1, t2) for n in FEATURE_COLUMNS]


# Dimension columns the comparison features read.
FEATURE_INPUTS: list[str] = sorted(
    set(PLAIN_DIFFERENCES.values())
    | {c for pair in SPREADS.values() for c in pair}
    | {"tournament_seed", "conference"}
)


# Id arrays of a team's name and conference, where the dimension carries them.
TEXT_ID_COLUMNS = ["team_ids", "conference_ids"]


def text_ids(stats: DataFrame) -> list[str]:
    """The id arrays that ``stats`` carries; every feature set built from it keeps them."""
    return [c for c in TEXT_ID_COLUMNS if c in stats.columns]


def difference_rows(joined: DataFrame, leading: list[Column]) -> DataFrame:
    """Leading columns, both conferences, the 28 features, then any id arrays."""
    return joined.select(
        *leading,
        F.col("t1_conference"),
        F.col("t2_conference"),
        *comparison_features(),
        *[side + c for side in ("t1_", "t2_") for c in TEXT_ID_COLUMNS if side + c in joined.columns],
    )


def difference_training_set(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Label, both teams and conferences and the 28 comparison features per game."""
    joined = join_both_sides(
        games.select("team_1", "team_2", "team_1_won", "college_season"), stats, [*FEATURE_INPUTS, *text_ids(stats)]
    )
    return difference_rows(joined, [F.col("team_1_won"), F.col("team_1"), F.col("team_2")])


def chosen_difference_rows(games: DataFrame, stats: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of the difference training set that ``choose`` takes at random.

    It chooses among games with the numbers of both statistics rows, so that the
    statistics themselves are only moved for the chosen ones.
    """
    needed = ["team", "college_season", *FEATURE_INPUTS]
    numbered = cut_lineage(stats.select(*needed).withColumn("row", F.monotonically_increasing_id()))
    pairs = join_both_sides(
        games.select("team_1", "team_2", "team_1_won", "college_season"),
        numbered.select("team", "college_season", "row"),
        ["row"],
    )
    chosen = cut_lineage(choose(pairs.select("team_1_won", "team_1", "team_2", "t1_row", "t2_row")))
    for side in ("t1_", "t2_"):
        chosen = prefixed(numbered, side, ["row", *FEATURE_INPUTS]).join(bounded_broadcast(chosen), f"{side}row")
    return difference_rows(chosen, [F.col("team_1_won"), F.col("team_1"), F.col("team_2")])


def difference_set_with_season(games: DataFrame, stats: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The difference training set keeping each game's season (and ``extra`` game columns)."""
    cols = ["team_1", "team_2", "team_1_won", "college_season", *extra]
    joined = join_both_sides(games.select(*cols), stats, [*FEATURE_INPUTS, *text_ids(stats)])
    return difference_rows(
        joined,
        [F.col("team_1_won"), F.col("team_1"), F.col("team_2"), F.col("college_season"), *[F.col(c) for c in extra]],
    )


def matchup_features(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Comparison features for each requested pairing in its season, no label.

    Unknown names, a NULL season or a season without statistics give no rows.
    """
    joined = join_both_sides(
        requests.select("request_id", "team_1", "team_2", "college_season"), stats, [*FEATURE_INPUTS, *text_ids(stats)]
    )
    return difference_rows(
        joined,
        [F.col("request_id"), F.col("t1_team").alias("team_1"), F.col("t2_team").alias("team_2")],
    )


def single_matchup_candidates(stats: DataFrame, team_1: str, team_2: str, college_season: int) -> DataFrame:
    """Candidate feature rows for one named pairing: each side is filtered to
    one (team, season) before the pairing, so both filters reach the scan and
    the pairing multiplies only the matching rows."""
    one = prefixed(
        stats.where((F.col("team") == F.lit(team_1)) & (F.col("college_season") == F.lit(college_season))),
        "t1_",
        ["team", "college_season", *FEATURE_INPUTS, *text_ids(stats)],
    )
    two = prefixed(
        stats.where((F.col("team") == F.lit(team_2)) & (F.col("college_season") == F.lit(college_season))),
        "t2_",
        ["team", "college_season", *FEATURE_INPUTS, *text_ids(stats)],
    )
    joined = one.join(two, one["t1_college_season"] == two["t2_college_season"], "inner")
    return difference_rows(joined, [F.col("t1_team").alias("team_1"), F.col("t2_team").alias("team_2")])


class MatchupNotUnique(ValueError):
    """A named pairing matched no statistics rows or more than one."""


def require_single_row(df: DataFrame, what: str) -> DataFrame:
    """Return ``df`` when it has exactly one row; raise otherwise. At most two
    rows are fetched to decide."""
    n = len(df.take(2))
    if n != 1:
        raise MatchupNotUnique(f"{what}: expected exactly one row, found {'none' if n == 0 else 'several'}")
    return df


def association_of(path: Column) -> Column:
    """The folder after ``/landing/team_stats/`` in a statistics file path, NULL without one."""
    return F.nullif(F.regexp_extract(path, r"/landing/team_stats/([^/]+)/", 1), F.lit(""))


def tournament_pair_features(latest_stats: DataFrame, college_season: int) -> DataFrame:
    """Every ordered pair of two different seeded teams of one association.

    The output is by definition every pairing inside an association's seeded
    field, whose size the tournament bounds; the pairs come from an equi-join
    on (association, season) of the seeded rows only.
    """
    seeded = latest_stats.where(
        (F.col("college_season") == F.lit(college_season)) & F.col("tournament_seed").isNotNull()
    ).withColumn("association", association_of(F.col("source_filename")))
    cols = ["team", "college_season", "association", *FEATURE_INPUTS, *text_ids(latest_stats)]
    one = prefixed(seeded, "t1_", cols)
    two = prefixed(seeded, "t2_", cols)
    joined = one.join(
        two,
        (one["t1_association"] == two["t2_association"])
        & (one["t1_college_season"] == two["t2_college_season"])
        & (one["t1_team"] != two["t2_team"]),
        "inner",
    )
    return difference_rows(
        joined,
        [
            F.col("t1_team").alias("team_1"),
            F.col("t2_team").alias("team_2"),
            F.col("t1_college_season").alias("college_season"),
        ],
    )


# ------------------------------------------------------------- wide set


def efg_mean(stats: DataFrame) -> Column:
    """Plain mean of offensive eFG over all rows, as a scalar subquery."""
    return stats.agg(F.avg("effective_field_goal_percentage")).scalar()


def wide_training_set(games: DataFrame, stats: DataFrame, missing_seed: int = MISSING_SEED) -> DataFrame:
    """Both teams' full season statistics side by side with the label.

    A NULL seed becomes ``missing_seed``; the four eFG columns take the overall
    mean of offensive eFG where NULL or NaN. The mean stays in the plan as a
    scalar subquery, so no action runs to fetch it.
    """
    joined = join_both_sides(
        games.select("game_date", "team_1", "team_2", "team_1_won", "college_season"),
        stats,
        [*WIDE_SIDE_COLUMNS, *text_ids(stats)],
    )
    return joined.select(
        "game_date",
        "team_1",
        "team_2",
        "team_1_won",
        *wide_columns(stats, missing_seed),
        *[prefix + c for prefix in ("t1_", "t2_") for c in text_ids(stats)],
    )


def wide_columns(stats: DataFrame, missing_seed: int = MISSING_SEED) -> list[Column]:
    """Both sides' statistics with their gaps filled."""
    mean = efg_mean(stats)

    def side(prefix: str) -> list[Column]:
        out = []
        for c in WIDE_SIDE_COLUMNS:
            v = F.col(prefix + c)
            if c == "tournament_seed":
                v = F.coalesce(v, F.lit(missing_seed))
            elif c in EFG_COLUMNS:
                v = F.when(v.isNull() | F.isnan(v), mean).otherwise(v)
            out.append(v.alias(prefix + c))
        return out

    return side("t1_") + side("t2_")


def both_feature_sets(games: DataFrame, stats: DataFrame) -> DataFrame:
    """``games`` with the comparison features and both sides' filled statistics."""
    needed = [*FEATURE_INPUTS, *WIDE_SIDE_COLUMNS, *text_ids(stats)]
    return join_both_sides(games, stats, needed).select(
        *games.columns,
        *comparison_features(),
        *wide_columns(stats),
        *[prefix + c for prefix in ("t1_", "t2_") for c in text_ids(stats)],
    )


def pregame_features(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Comparison features of ``games`` (team_1, team_2, college_season, game_date) from
    statistics that also have a ``game_date``, the day they were known on."""
    joined = games
    for n in "12":
        side = prefixed(stats, f"t{n}_")
        same_team = (F.col(f"team_{n}") == F.col(f"t{n}_team")) & (F.col("college_season") == F.col(f"t{n}_college_season"))
        joined = joined.join(side, same_team & (F.col("game_date") == F.col(f"t{n}_game_date")))
    times = [F.col(f"t{n}_file_modified_at").alias(f"statistics_{n}_at") for n in "12"]
    return difference_rows(joined, [*[F.col(c) for c in games.columns], *times])


__all__ = [
    "DIFFERENCE_KEY_COLUMNS",
    "FEATURE_INPUTS",
    "MatchupNotUnique",
    "comparison_features",
    "difference_set_with_season",
    "difference_training_set",
    "join_both_sides",
    "matchup_features",
    "require_single_row",
    "single_matchup_candidates",
    "tournament_pair_features",
    "wide_training_set",
]
