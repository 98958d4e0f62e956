"""Season statistics: from raw CSV lines to the team-season dimension.

Input rows are (source_file, file_modified_at, line_no, line). Line 1 of a file
is its header; headers drift between seasons (extra, missing, reordered or
re-cased columns), so every data line is aligned by name against its own
file's header. Header positions are resolved once per file and joined to the
lines; the header side has one row per file, so adaptive execution broadcasts
it when it is small and otherwise splits skewed files in a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.columns import (
    DOUBLE_STATS,
    KNOWN_STAT_HEADERS,
    NUMERIC_STAT_HEADERS,
    STAT_HEADER_TO_COLUMN,
    TEAM_STATS_COLUMNS,
)
from courtside.functions import (
    is_decimal_text,
    na_to_null,
    parse_double,
    parse_int,
    season_from_path,
    split_csv_line,
    utc_date,
)
from courtside.operators.joins import bounded_broadcast


def _pos(header: str) -> str:
    return f"_pos_{header.lower()}"


def stat_file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and the 0-based position of each
    known column (-1 when absent), matched ignoring case."""
    header = split_csv_line(F.col("line"))
    lowered = F.transform(header, F.lower)
    return lines.where(F.col("line_no") == 1).select(
        "source_file",
        header.alias("header"),
        F.size(header).alias("header_fields"),
        *[
            (F.array_position(lowered, h.lower()) - 1).cast("int").alias(_pos(h))
            for h in KNOWN_STAT_HEADERS
        ],
    )


def aligned_stat_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its fields split and its header's
    positions attached (NULL positions when the file has no header line)."""
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        "source_file",
        "file_modified_at",
        "line_no",
        split_csv_line(F.col("line")).alias("fields"),
    )
    headers = stat_file_headers(lines).drop("header")
    return data.join(headers, "source_file", "left")


def field(header: str) -> Column:
    """Raw text under ``header`` in an aligned line; NULL when absent."""
    return F.get(F.col("fields"), F.coalesce(F.col(_pos(header)), F.lit(-1)))


def _clean_value(header: str, column: str) -> Column:
    raw = F.nullif(field(header), F.lit(""))
    if column in ("team", "conference"):
        return raw.alias(column)
    if column == "postseason_result":
        return na_to_null(raw).alias(column)
    if column in DOUBLE_STATS:
        return parse_double(raw).alias(column)
    return parse_int(raw).alias(column)


def clean_aligned_lines(aligned: DataFrame, lineage: bool = False) -> DataFrame:
    """Typed team-season rows from aligned lines, in dimension column order.

    With ``lineage`` the file's modification time and the line number are
    kept as two extra trailing columns.
    """
    values = [_clean_value(h, c) for h, c in STAT_HEADER_TO_COLUMN]
    extra = [F.col("file_modified_at"), F.col("line_no")] if lineage else []
    typed = aligned.select(
        *values,
        F.col("source_file").alias("source_filename"),
        season_from_path(F.col("source_file")).alias("college_season"),
        *extra,
    )
    out = typed.withColumn("losses", F.col("games") - F.col("wins"))
    return out.select(*TEAM_STATS_COLUMNS, *(["file_modified_at", "line_no"] if lineage else []))


def clean_team_stats(lines: DataFrame, lineage: bool = False) -> DataFrame:
    """Raw statistics lines -> one team-season row per data line, repeats kept."""
    return clean_aligned_lines(aligned_stat_lines(lines), lineage)


# ---------------------------------------------------------------- validation

VALIDATION_REASONS = ["no_season", "field_count", "missing_team", "bad_number", "wins_exceed_games"]


def _bad_number(header: str) -> Column:
    v = field(header)
    ok = v.isNull() | (v == "") | v.isin("NA", "N/A") | is_decimal_text(v)
    return ~ok


def stat_line_failure() -> Column:
    """First reason an aligned line cannot give a sound row, else NULL."""
    season = season_from_path(F.col("source_file"))
    team = field("Team")
    games, wins = field("G"), field("W")
    bad_number = F.lit(False)
    for h in NUMERIC_STAT_HEADERS:
        bad_number = bad_number | _bad_number(h)
    wins_exceed = (
        is_decimal_text(games) & is_decimal_text(wins) & (wins.cast("double") > games.cast("double"))
    )
    return (
        F.when(season.isNull(), "no_season")
        .when(F.size("fields") != F.coalesce(F.col("header_fields"), F.lit(0)), "field_count")
        .when(F.coalesce(team, F.lit("")) == "", "missing_team")
        .when(bad_number, "bad_number")
        .when(wins_exceed, "wins_exceed_games")
    )


def split_valid_stat_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows of lines passing every check, quarantine rows of the rest).

    The quarantine rows are (source_file, line_no, reason).
    """
    aligned = aligned_stat_lines(lines).withColumn("_reason", stat_line_failure())
    quarantine = aligned.where(F.col("_reason").isNotNull()).select(
        "source_file", "line_no", F.col("_reason").alias("reason")
    )
    valid = clean_aligned_lines(aligned.where(F.col("_reason").isNull()))
    return valid, quarantine


# ------------------------------------------------------------- header drift


def header_drift_report(lines: DataFrame) -> DataFrame:
    """Per file: season, header width, known columns it lacks, unknown ones it adds."""
    known = F.array(*[F.lit(h) for h in KNOWN_STAT_HEADERS])
    known_lower = F.array(*[F.lit(h.lower()) for h in KNOWN_STAT_HEADERS])
    files = lines.groupBy("source_file").agg(
        F.sum(F.when((F.col("line_no") != 1) & (F.col("line") != ""), 1).otherwise(0)).alias(
            "data_lines"
        )
    )
    headers = stat_file_headers(lines).select("source_file", "header")
    lowered = F.transform(F.col("header"), F.lower)
    missing = F.filter(known, lambda k: ~F.array_contains(lowered, F.lower(k)))
    extra = F.filter(F.col("header"), lambda h: ~F.array_contains(known_lower, F.lower(h)))
    return files.join(headers, "source_file", "left").select(
        "source_file",
        season_from_path(F.col("source_file")).alias("college_season"),
        F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("header_fields"),
        F.array_sort(F.coalesce(missing, known)).alias("missing_columns"),
        F.array_sort(F.coalesce(extra, F.array().cast("array<string>"))).alias("extra_columns"),
        F.col("data_lines").cast("bigint"),
    )


# --------------------------------------------------------- extra statistics


def extra_statistics(lines: DataFrame) -> DataFrame:
    """Values of the columns that the cleaned table drops, one row per data line and column.

    ``position`` is the column's place in its file's header, from 1; ``value`` is
    the field as a number, where it is one. Only lines of files with such columns
    are joined and unfolded.
    """
    known = F.array(*[F.lit(h.lower()) for h in KNOWN_STAT_HEADERS])
    columns = F.transform("header", lambda name, i: F.struct((i + 1).alias("position"), name.alias("statistic")))
    files = (
        stat_file_headers(lines)
        .select(
            "source_file",
            _pos("Team"),
            F.filter(columns, lambda c: ~F.array_contains(known, F.lower(c["statistic"]))).alias("extra"),
        )
        .where(F.size("extra") > 0)
    )
    fields = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        "source_file", "line_no", split_csv_line(F.col("line")).alias("fields")
    )
    text = F.nullif(F.get("fields", F.col("position") - 1), F.lit(""))
    return (
        fields.join(files, "source_file")
        .select("source_file", "line_no", _clean_value("Team", "team"), "fields", F.inline("extra"))
        .select(
            "source_file",
            "line_no",
            "team",
            season_from_path(F.col("source_file")).alias("college_season"),
            "position",
            "statistic",
            text.alias("text"),
            parse_double(text).alias("value"),
        )
    )


# ---------------------------------------------------------- latest snapshot

LATEST_SNAPSHOT_COLUMNS = [
    "team",
    "college_season",
    "conference",
    "games",
    "wins",
    "losses",
    *DOUBLE_STATS,
    "tournament_seed",
    "postseason_result",
    "source_filename",
    "file_modified_at",
]


def latest_team_stats(rows_with_lineage: DataFrame, also_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (team, college_season): the row of the newest file (ties by
    the greatest file name, then the later line). NULL keys are left out.
    ``also_by`` columns join the key.

    ``max`` over a struct ordered by (file time, file name, line) is an
    ordinary aggregate, so it combines map-side and a hot key never gathers
    its rows in one task.
    """
    payload = [c for c in LATEST_SNAPSHOT_COLUMNS if c not in ("team", "college_season")]
    keyed = rows_with_lineage.where(F.col("team").isNotNull() & F.col("college_season").isNotNull())
    best = keyed.groupBy("team", "college_season", *also_by).agg(
        F.max(
            F.struct(
                F.col("file_modified_at").alias("_t"),
                F.col("source_filename").alias("_f"),
                F.col("line_no").alias("_l"),
                *[F.col(c) for c in payload],
            )
        ).alias("_best")
    )
    return best.select("team", "college_season", *also_by, *[F.col(f"_best.{c}").alias(c) for c in payload])


def team_stats_before(rows_with_lineage: DataFrame, sides: DataFrame) -> DataFrame:
    """The newest statistics delivered before each (team, college_season, game_date)
    of ``sides``, from 00:00 UTC of that day back."""
    midnight = F.unix_date("game_date") * F.lit(86_400_000_000)
    known = rows_with_lineage.join(sides.distinct(), ["team", "college_season"])
    return latest_team_stats(known.where(F.unix_micros("file_modified_at") < midnight), ("game_date",))


def consecutive_deliveries(rows_with_lineage: DataFrame) -> DataFrame:
    """Games and wins a team added between consecutive files holding its row, with both files' times.

    Rows are first reduced to one per (team, season, file), keeping the later
    line; the window then runs over a key's files only, a handful of rows.
    """
    keyed = rows_with_lineage.where(F.col("team").isNotNull() & F.col("college_season").isNotNull())
    per_file = keyed.groupBy("team", "college_season", "source_filename").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.max_by(F.struct("games", "wins"), F.col("line_no")).alias("_v"),
    )
    w = Window.partitionBy("team", "college_season").orderBy("file_modified_at", "source_filename")
    prev = per_file.select(
        "team",
        "college_season",
        F.lag("source_filename").over(w).alias("from_file"),
        F.col("source_filename").alias("to_file"),
        (F.col("_v.games") - F.lag("_v.games").over(w)).alias("games_added"),
        (F.col("_v.wins") - F.lag("_v.wins").over(w)).alias("wins_added"),
        F.lag("file_modified_at").over(w).alias("from_time"),
        F.col("file_modified_at").alias("to_time"),
    )
    return prev.where(F.col("from_file").isNotNull())


def snapshot_changes(rows_with_lineage: DataFrame) -> DataFrame:
    """Games and wins a team added between consecutive files holding its row."""
    return consecutive_deliveries(rows_with_lineage).drop("from_time", "to_time")


def games_between_deliveries(rows_with_lineage: DataFrame, distinct_games: DataFrame) -> DataFrame:
    """Per team and two consecutive deliveries: games added in the statistics and games played.

    A delivery's first day and the days of games go in one order per team and
    season, where a running total says how many games lie before each delivery. No
    game is paired with a delivery, and a season's days bound what is ordered.
    """
    changes = consecutive_deliveries(rows_with_lineage)
    change = F.struct("from_file", "to_file", "games_added").alias("change")
    ends = F.array(
        *[
            F.struct(F.lit(sign).alias("sign"), utc_date(F.col(time)).alias("day"))
            for sign, time in ((-1, "from_time"), (1, "to_time"))
        ]
    )
    bounds = changes.select("team", "college_season", change, F.inline(ends)).withColumn("played", F.lit(0).cast("long"))
    teams = F.array_distinct(F.array("team_a", "team_b"))
    played = (
        distinct_games.select(F.explode(teams).alias("team"), "college_season", F.col("game_date").alias("day"))
        .groupBy("team", "college_season", "day")
        .agg(F.count("*").alias("played"))
    )
    # A delivery comes before the games of its day.
    so_far = Window.partitionBy("team", "college_season").orderBy("day", "played").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        bounds.unionByName(played, allowMissingColumns=True)
        .withColumn("before", F.sum("played").over(so_far))
        .where("change is not null")
        .groupBy("team", "college_season", "change")
        .agg(F.sum(F.col("sign") * F.col("before")).alias("games_played"))
    )
    return counted.select(
        "team", "college_season", "change.*", "games_played", (F.col("change.games_added") - F.col("games_played")).alias("unexplained_games")
    )


def redelivery_difference(lines: DataFrame) -> DataFrame:
    """The lines that a season's next statistics file of an association holds more or less often.

    Every file's lines are counted once and compared with the file before and the
    file after it in one grouping.
    """
    season = F.nullif(F.regexp_extract("source_file", r"/cbb([0-9]{4})[^/]*$", 1), F.lit("")).cast("int")
    association = F.nullif(F.regexp_extract("source_file", r"/landing/team_stats/([^/]+)/", 1), F.lit(""))
    files = (
        lines.groupBy("source_file")
        .agg(F.max("file_modified_at").alias("time"))
        .select("source_file", "time", association.alias("association"), season.alias("college_season"))
        .where("association is not null and college_season is not null")
    )
    order = Window.partitionBy("association", "college_season").orderBy("time", "source_file")
    pair = F.struct(F.col("source_file").alias("from_file"), F.lead("source_file").over(order).alias("to_file"))
    pairs = files.select("association", "college_season", pair.alias("pair")).where("pair.to_file is not null")
    role = F.array(
        F.struct(F.col("pair.from_file").alias("source_file"), F.lit(False).alias("after")),
        F.struct(F.col("pair.to_file").alias("source_file"), F.lit(True).alias("after")),
    )
    roles = bounded_broadcast(pairs.select("association", "college_season", "pair.*", F.inline(role)))
    copies = lines.groupBy("source_file", "line").agg(F.count("*").alias("copies")).join(roles, "source_file")
    none = F.lit(0).cast("long")
    return (
        copies.groupBy("association", "college_season", "from_file", "to_file", "line")
        .agg(
            F.sum(F.when(F.col("after"), none).otherwise(F.col("copies"))).alias("copies_before"),
            F.sum(F.when(F.col("after"), F.col("copies")).otherwise(none)).alias("copies_after"),
        )
        .where("copies_before <> copies_after")
    )
