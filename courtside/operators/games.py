"""Game results: fixed-width text lines to the game fact, and the reports
built on it (quarantine, file audit, late and repeated lines, distinct games).

Every operator is a projection or a grouped aggregate with map-side
combining, so a hot key (the placeholder opponent, a repeated line, one huge
delivery file) is pre-aggregated per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.columns import GAME_COLUMNS
from courtside.functions import (
    fixed_width_date,
    fixed_width_int,
    fixed_width_text,
    season_from_date,
    utc_date,
)

# Field layout of a result line: (column, 1-based start, length).
GAME_LINE_LAYOUT = {
    "game_date": (1, 10),
    "team_1": (12, 23),
    "team_1_score": (35, 3),
    "team_2": (39, 23),
    "team_2_score": (62, 3),
}


def game_fields(value: Column) -> dict[str, Column]:
    """The eight game columns parsed from one raw line, by name."""
    game_date = fixed_width_date(value, *GAME_LINE_LAYOUT["game_date"])
    team_1 = fixed_width_text(value, *GAME_LINE_LAYOUT["team_1"])
    team_2 = fixed_width_text(value, *GAME_LINE_LAYOUT["team_2"])
    s1 = fixed_width_int(value, *GAME_LINE_LAYOUT["team_1_score"])
    s2 = fixed_width_int(value, *GAME_LINE_LAYOUT["team_2_score"])
    won = s1 > s2
    return {
        "game_date": game_date,
        "team_1": team_1,
        "team_1_score": s1,
        "team_2": team_2,
        "team_2_score": s2,
        "team_1_won": won,
        "winning_team": F.when(won, team_1).otherwise(team_2),
        "college_season": season_from_date(game_date),
    }


def game_columns(value: Column) -> list[Column]:
    """The eight game columns parsed from one raw line, in table order."""
    return [c.alias(name) for name, c in game_fields(value).items()]


def parse_game_lines(lines: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One game row per line, broken lines included; ``keep`` columns of the
    input are carried in front of the game columns."""
    return lines.select(*keep, *game_columns(F.col("value")))


def is_blank_line(value: Column) -> Column:
    """True when a line has no character other than spaces."""
    return F.trim(value) == ""


def game_line_failure(value: Column) -> Column:
    """First reason a raw line cannot give a complete game, else NULL."""
    g = game_fields(value)
    return (
        F.when(is_blank_line(value), "empty")
        .when(g["game_date"].isNull(), "bad_date")
        .when((g["team_1"] == "") | (g["team_2"] == ""), "missing_team")
        .when(g["team_1_score"].isNull() | g["team_2_score"].isNull(), "bad_score")
    )


def quarantine_game_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot give a complete game, each with its first failing reason."""
    return (
        lines.withColumn("reason", game_line_failure(F.col("value")))
        .where(F.col("reason").isNotNull())
        .select("source_file", "received_at", "value", "reason")
    )


def split_game_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed games of the complete lines, quarantined lines)."""
    tagged = lines.withColumn("_reason", game_line_failure(F.col("value")))
    good = parse_game_lines(tagged.where(F.col("_reason").isNull()), keep=["source_file"])
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "source_file", "received_at", "value", F.col("_reason").alias("reason")
    )
    return good, bad


def game_file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, empty lines, quarantined lines, arrival span."""
    reason = game_line_failure(F.col("value"))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank_line(F.col("value")), 1)).alias("empty_lines"),
        F.count(reason).alias("rejected_lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Non-blank lines delivered more than once: copies, files and arrival span."""
    return (
        lines.where(~is_blank_line(F.col("value")))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


def late_lines_report(lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per season: lines, lines received more than ``late_after_days`` days after
    the game, lines received in a later season, and the largest delay."""
    g = game_fields(F.col("value"))
    parsed = lines.select(
        "received_at",
        g["game_date"].alias("game_date"),
        g["college_season"].alias("college_season"),
    )
    received = utc_date(F.col("received_at"))
    days_late = F.datediff(received, F.col("game_date"))
    return (
        parsed.where(F.col("game_date").isNotNull())
        .groupBy("college_season")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(days_late > late_after_days, 1)).alias("late_lines"),
            F.count(F.when(season_from_date(received) > F.col("college_season"), 1)).alias(
                "next_season_lines"
            ),
            F.max(days_late).cast("int").alias("max_days_late"),
        )
    )


# ------------------------------------------------------------ distinct games

GAME_KEY = ["game_date", "team_a", "score_a", "team_b", "score_b"]


def canonical_sides(games: DataFrame) -> DataFrame:
    """Complete games with sides ordered: side a has the name that sorts first
    by code point (the lower score when names are equal)."""
    complete = games.where(
        F.col("game_date").isNotNull()
        & (F.col("team_1") != "")
        & (F.col("team_2") != "")
        & F.col("team_1_score").isNotNull()
        & F.col("team_2_score").isNotNull()
    )
    first_is_a = (F.col("team_1") < F.col("team_2")) | (
        (F.col("team_1") == F.col("team_2")) & (F.col("team_1_score") <= F.col("team_2_score"))
    )
    return complete.select(
        "*",
        F.when(first_is_a, F.col("team_1")).otherwise(F.col("team_2")).alias("team_a"),
        F.when(first_is_a, F.col("team_1_score")).otherwise(F.col("team_2_score")).alias("score_a"),
        F.when(first_is_a, F.col("team_2")).otherwise(F.col("team_1")).alias("team_b"),
        F.when(first_is_a, F.col("team_2_score")).otherwise(F.col("team_1_score")).alias("score_b"),
    )


def dedup_games(games: DataFrame) -> DataFrame:
    """Distinct games: re-sent lines and reports from the other side merge."""
    return (
        canonical_sides(games)
        .groupBy(*GAME_KEY)
        .agg(F.count(F.lit(1)).alias("reports"))
        .select(
            *GAME_KEY,
            season_from_date(F.col("game_date")).alias("college_season"),
            "reports",
        )
    )


def team_sides(distinct_games: DataFrame) -> DataFrame:
    """Two rows per game, one per side: (team, college_season, scored, allowed, game_date, opponent)."""
    def side(me: str, my: str, opp: str, their: str) -> Column:
        return F.struct(
            F.col(me).alias("team"),
            F.col(my).alias("scored"),
            F.col(opp).alias("opponent"),
            F.col(their).alias("allowed"),
        )

    return distinct_games.select(
        "game_date",
        "college_season",
        F.inline(
            F.array(
                side("team_a", "score_a", "team_b", "score_b"),
                side("team_b", "score_b", "team_a", "score_a"),
            )
        ),
    )


def team_season_records(distinct_games: DataFrame) -> DataFrame:
    """Each team's season record: games, wins, losses, ties, points for and against."""
    return team_sides(distinct_games).groupBy("team", "college_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("scored") > F.col("allowed"), 1)).alias("wins"),
        F.count(F.when(F.col("scored") < F.col("allowed"), 1)).alias("losses"),
        F.count(F.when(F.col("scored") == F.col("allowed"), 1)).alias("ties"),
        F.sum("scored").cast("bigint").alias("points_for"),
        F.sum("allowed").cast("bigint").alias("points_against"),
    )


def head_to_head_history(distinct_games: DataFrame) -> DataFrame:
    """All-time series of every pair of different teams that met."""
    return (
        distinct_games.where(F.col("team_a") != F.col("team_b"))
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("score_a") > F.col("score_b"), 1)).alias("team_a_wins"),
            F.count(F.when(F.col("score_b") > F.col("score_a"), 1)).alias("team_b_wins"),
            F.count(F.when(F.col("score_a") == F.col("score_b"), 1)).alias("ties"),
            F.min("game_date").alias("first_game_date"),
            F.max("game_date").alias("last_game_date"),
        )
    )


# Hash values below this bound (a fifth of 2**32) go to the test split.
TEST_HASH_BOUND = 858993459


def keyed_split(
    distinct_games: DataFrame, test_bound: int = TEST_HASH_BOUND, seed: int = 105
) -> DataFrame:
    """Train/test label per distinct game from an MD5 hash of its identity, so
    the split is the same on every run and under any partitioning."""
    return distinct_games.select(*GAME_KEY, keyed_split_column(test_bound, seed).alias("split"))


def keyed_split_column(test_bound: int = TEST_HASH_BOUND, seed: int = 105) -> Column:
    """``test`` or ``train`` from the columns that identify a distinct game."""
    key = F.concat_ws(
        "|",
        F.date_format("game_date", "yyyy-MM-dd"),
        F.col("team_a"),
        F.col("score_a").cast("string"),
        F.col("team_b"),
        F.col("score_b").cast("string"),
    )
    digest = F.md5(F.concat(F.lit(f"{seed}|split|"), key))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(h < test_bound, "test").otherwise("train")


__all__ = [
    "GAME_COLUMNS",
    "GAME_KEY",
    "canonical_sides",
    "dedup_games",
    "duplicate_lines_report",
    "game_file_audit",
    "game_line_failure",
    "head_to_head_history",
    "keyed_split",
    "late_lines_report",
    "parse_game_lines",
    "quarantine_game_lines",
    "split_game_lines",
    "team_season_records",
    "team_sides",
    "site_and_stage_records",
]


# ------------------------------------------------------- site and stage flags

# Flags between the second score and the venue: overtimes such as "1OT", "N"
# for a neutral site, "P" for a postseason game.
FLAG_PATTERN = r"^ ((?:[0-9]+OT|N|P)(?: (?:[0-9]+OT|N|P))*)(?:$| )"


def game_flags(value: Column) -> dict[str, Column]:
    """neutral_site, postseason and overtime flags from the text after position 64."""
    flags = F.split(F.regexp_extract(F.substring(value, 65, 1 << 20), FLAG_PATTERN, 1), " ")
    return {
        "neutral_site": F.array_contains(flags, "N"),
        "postseason": F.array_contains(flags, "P"),
        "overtime": F.exists(flags, lambda f: f.rlike("^[0-9]+OT$")),
    }


def site_and_stage_records(lines: DataFrame) -> DataFrame:
    """Per team and season: record overall, at neutral sites, in postseason
    games and in overtime games, from distinct games.

    A game's flag holds when any of its reports carries it; flags are merged
    in the same map-side-combined aggregate that merges the reports.
    """
    g = game_fields(F.col("value"))
    f = game_flags(F.col("value"))
    parsed = lines.select(
        *[c.alias(n) for n, c in g.items()], *[c.alias(n) for n, c in f.items()]
    )
    distinct = (
        canonical_sides(parsed)
        .groupBy(*GAME_KEY)
        .agg(*[F.max(F.col(n).cast("int")).alias(n) for n in f])
        .withColumn("college_season", season_from_date(F.col("game_date")))
    )
    both = distinct.select(
        "college_season",
        "neutral_site",
        "postseason",
        "overtime",
        F.inline(
            F.array(
                F.struct(F.col("team_a").alias("team"), F.col("score_a").alias("scored"), F.col("score_b").alias("allowed")),
                F.struct(F.col("team_b").alias("team"), F.col("score_b").alias("scored"), F.col("score_a").alias("allowed")),
            )
        ),
    )
    won = F.col("scored") > F.col("allowed")

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return both.groupBy("team", "college_season").agg(
        F.count(F.lit(1)).alias("games"),
        count_if(won).alias("wins"),
        count_if(F.col("neutral_site") == 1).alias("neutral_games"),
        count_if((F.col("neutral_site") == 1) & won).alias("neutral_wins"),
        count_if(F.col("postseason") == 1).alias("postseason_games"),
        count_if((F.col("postseason") == 1) & won).alias("postseason_wins"),
        count_if(F.col("overtime") == 1).alias("overtime_games"),
        count_if((F.col("overtime") == 1) & won).alias("overtime_wins"),
    )


def team_form_trend(distinct_games: DataFrame, window_days: int = 30) -> DataFrame:
    """Per team, season and game day: that day's games and wins, and games,
    wins and win rate over the ``window_days`` days ending that day.

    Sides are first combined per (team, day), so a window partition holds at
    most one row per calendar day of a season, however many games a key has.
    """
    daily = (
        team_sides(distinct_games)
        .groupBy("team", "college_season", "game_date")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("scored") > F.col("allowed"), 1)).alias("wins"),
        )
        .withColumn("_day", F.unix_date("game_date"))
    )
    w = (
        Window.partitionBy("team", "college_season")
        .orderBy("_day")
        .rangeBetween(-(window_days - 1), 0)
    )
    recent_games = F.sum("games").over(w)
    recent_wins = F.sum("wins").over(w)
    return daily.select(
        "team",
        "college_season",
        "game_date",
        "games",
        "wins",
        recent_games.alias("recent_games"),
        recent_wins.alias("recent_wins"),
        (recent_wins / recent_games).alias("recent_win_rate"),
    )
