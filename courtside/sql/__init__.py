"""Reference SQL (DuckDB dialect) that states what the jobs return.

The statements read the landing tables registered as views under their own
names (``stat_csv_lines``, ``game_lines``, ``matchup_requests``). They are
written independently of the Spark plans, as plain definitions, so tests can
compare each job's rows with them.
"""

from __future__ import annotations

from courtside.columns import (
    DOUBLE_STATS,
    FEATURE_COLUMNS,
    KNOWN_STAT_HEADERS,
    MISSING_SEED,
    PLAIN_DIFFERENCES,
    SPREADS,
    STAT_HEADER_TO_COLUMN,
    WIDE_SIDE_COLUMNS,
)

_FIELDS = (
    "list_transform(regexp_extract_all({x} || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1), "
    "lambda f: CASE WHEN regexp_full_match(f, '\".*\"') THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)"
)


def _int(x: str) -> str:
    t = f"regexp_replace({x}, '\\.0+$', '')"
    return f"CASE WHEN regexp_full_match(trim({t}), '[+-]?[0-9]+') THEN TRY_CAST(trim({t}) AS INTEGER) END"


def _stat_value(header: str, column: str) -> str:
    raw = f"nullif(fields[list_position(hl, '{header.lower()}')], '')"
    if column in ("team", "conference"):
        return f"{raw} AS {column}"
    if column == "postseason_result":
        return f"CASE WHEN {raw} IN ('NA', 'N/A') THEN NULL ELSE {raw} END AS {column}"
    if column in DOUBLE_STATS:
        return f"TRY_CAST({raw} AS DOUBLE) AS {column}"
    return f"{_int(raw)} AS {column}"


_SEASON = "TRY_CAST(nullif(regexp_extract(source_file, 'cbb([0-9]{4})\\.csv', 1), '') AS INTEGER)"

# Cleaned team-season rows with lineage (file_modified_at, line_no).
TEAM_STATS_CTE = f"""
stat_headers AS (
  SELECT source_file, list_transform({_FIELDS.format(x="line")}, lambda h: lower(h)) AS hl,
         len({_FIELDS.format(x="line")}) AS header_fields
  FROM stat_csv_lines WHERE line_no = 1),
stat_data AS (
  SELECT l.source_file, l.file_modified_at, l.line_no, {_FIELDS.format(x="l.line")} AS fields,
         coalesce(h.hl, []::VARCHAR[]) AS hl, h.header_fields
  FROM stat_csv_lines l LEFT JOIN stat_headers h USING (source_file)
  WHERE l.line_no <> 1 AND l.line <> ''),
team_stats_raw AS (
  SELECT {", ".join(_stat_value(h, c) for h, c in STAT_HEADER_TO_COLUMN)},
         source_file AS source_filename,
         {_SEASON} AS college_season,
         file_modified_at, line_no
  FROM stat_data),
team_stats_l AS (SELECT *, games - wins AS losses FROM team_stats_raw),
team_stats AS (
  SELECT {", ".join(c for _, c in STAT_HEADER_TO_COLUMN)}, source_filename, college_season, losses
  FROM team_stats_l)"""

_LATEST_PAYLOAD = [
    "conference", "games", "wins", "losses", *DOUBLE_STATS, "tournament_seed", "postseason_result",
    "source_filename", "file_modified_at",
]
LATEST_CTE = f"""
latest AS (
  SELECT team, college_season, {", ".join(_LATEST_PAYLOAD)} FROM (
    SELECT *, row_number() OVER (PARTITION BY team, college_season
      ORDER BY file_modified_at DESC, source_filename DESC, line_no DESC) AS rn
    FROM team_stats_l WHERE team IS NOT NULL AND college_season IS NOT NULL) WHERE rn = 1)"""

_DATE = "CASE WHEN regexp_full_match(trim(substr(value, 1, 10), ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(substr(value, 1, 10), ' '), '%m/%d/%Y') AS DATE) END"

GAMES_CTE = f"""
games_p AS (
  SELECT source_file, received_at, value, {_DATE} AS game_date,
         trim(substr(value, 12, 23), ' ') AS team_1,
         {_int("trim(substr(value, 35, 3), ' ')")} AS team_1_score,
         trim(substr(value, 39, 23), ' ') AS team_2,
         {_int("trim(substr(value, 62, 3), ' ')")} AS team_2_score
  FROM game_lines),
games_all AS (
  SELECT *, team_1_score > team_2_score AS team_1_won,
         CASE WHEN team_1_score > team_2_score THEN team_1 ELSE team_2 END AS winning_team,
         CAST(year(game_date + INTERVAL 7 MONTH) AS INTEGER) AS college_season
  FROM games_p),
games AS (
  SELECT game_date, team_1, team_1_score, team_2, team_2_score, team_1_won, winning_team, college_season
  FROM games_all)"""

DEDUP_CTE = """
sided AS (
  SELECT game_date,
    CASE WHEN team_1 < team_2 OR (team_1 = team_2 AND team_1_score <= team_2_score) THEN team_1 ELSE team_2 END AS team_a,
    CASE WHEN team_1 < team_2 OR (team_1 = team_2 AND team_1_score <= team_2_score) THEN team_1_score ELSE team_2_score END AS score_a,
    CASE WHEN team_1 < team_2 OR (team_1 = team_2 AND team_1_score <= team_2_score) THEN team_2 ELSE team_1 END AS team_b,
    CASE WHEN team_1 < team_2 OR (team_1 = team_2 AND team_1_score <= team_2_score) THEN team_2_score ELSE team_1_score END AS score_b
  FROM games
  WHERE game_date IS NOT NULL AND team_1 <> '' AND team_2 <> ''
    AND team_1_score IS NOT NULL AND team_2_score IS NOT NULL),
dgames AS (
  SELECT game_date, team_a, score_a, team_b, score_b,
         CAST(year(game_date + INTERVAL 7 MONTH) AS INTEGER) AS college_season, count(*) AS reports
  FROM sided GROUP BY ALL)"""


def _feature(name: str) -> str:
    if name in PLAIN_DIFFERENCES:
        b = PLAIN_DIFFERENCES[name]
        e = f"t1.{b} - t2.{b}"
    elif name == "tournament_seed_difference":
        e = f"coalesce(t1.tournament_seed, {MISSING_SEED}) - coalesce(t2.tournament_seed, {MISSING_SEED})"
    else:
        own, opp = SPREADS[name[3:]]
        a, b = ("t1", "t2") if name.startswith("t1_") else ("t2", "t1")
        e = f"{a}.{own} - {b}.{opp}"
    if "effective_field_goal" in name:
        e = f"CASE WHEN ({e}) IS NULL OR isnan({e}) THEN 0.0 ELSE {e} END"
    return f"{e} AS {name}"


FEATURES_SELECT = ", ".join(_feature(n) for n in FEATURE_COLUMNS)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


DIFFERENCE_TRAINING_SET = _with(TEAM_STATS_CTE, GAMES_CTE) + f"""
SELECT g.team_1_won, g.team_1, g.team_2, t1.conference AS t1_conference, t2.conference AS t2_conference,
       {FEATURES_SELECT}
FROM games g
JOIN team_stats t1 ON t1.team = g.team_1 AND t1.college_season = g.college_season
JOIN team_stats t2 ON t2.team = g.team_2 AND t2.college_season = g.college_season"""


def _wide(missing_seed: int) -> str:
    def side(p: str) -> str:
        out = []
        for c in WIDE_SIDE_COLUMNS:
            v = f"{p}.{c}"
            if c == "tournament_seed":
                v = f"coalesce({v}, {missing_seed})"
            elif c.startswith("effective_field_goal_percentage"):
                v = f"CASE WHEN {v} IS NULL OR isnan({v}) THEN m.efg ELSE {v} END"
            out.append(f"{v} AS {p}_{c}")
        return ", ".join(out)

    return _with(TEAM_STATS_CTE, GAMES_CTE) + f"""
SELECT g.game_date, g.team_1, g.team_2, g.team_1_won, {side("t1")}, {side("t2")}
FROM games g
JOIN team_stats t1 ON t1.team = g.team_1 AND t1.college_season = g.college_season
JOIN team_stats t2 ON t2.team = g.team_2 AND t2.college_season = g.college_season
CROSS JOIN (SELECT avg(effective_field_goal_percentage) AS efg FROM team_stats) m"""


WIDE_TRAINING_SET = _wide(MISSING_SEED)
COMPARABLE_TRAINING_SET = _wide(0)

TEAM_STATS_ROWS = _with(TEAM_STATS_CTE) + "\nSELECT * FROM team_stats"

GAME_RESULTS = _with(GAMES_CTE) + "\nSELECT * FROM games"

MATCHUP_FEATURES = _with(TEAM_STATS_CTE) + f"""
SELECT r.request_id, t1.team AS team_1, t2.team AS team_2,
       t1.conference AS t1_conference, t2.conference AS t2_conference, {FEATURES_SELECT}
FROM matchup_requests r
JOIN team_stats t1 ON t1.team = r.team_1 AND t1.college_season = r.college_season
JOIN team_stats t2 ON t2.team = r.team_2 AND t2.college_season = r.college_season"""

DEDUP_GAMES = _with(GAMES_CTE, DEDUP_CTE) + "\nSELECT * FROM dgames"

HEAD_TO_HEAD_HISTORY = _with(GAMES_CTE, DEDUP_CTE) + """
SELECT team_a, team_b, count(*) AS games,
       count(*) FILTER (WHERE score_a > score_b) AS team_a_wins,
       count(*) FILTER (WHERE score_b > score_a) AS team_b_wins,
       count(*) FILTER (WHERE score_a = score_b) AS ties,
       min(game_date) AS first_game_date, max(game_date) AS last_game_date
FROM dgames WHERE team_a <> team_b GROUP BY team_a, team_b"""

SIDES_CTE = """
sides AS (
  SELECT team_a AS team, college_season, score_a AS scored, score_b AS allowed, game_date FROM dgames
  UNION ALL SELECT team_b, college_season, score_b, score_a, game_date FROM dgames)"""

TEAM_SEASON_RECORDS_SELECT = """
SELECT team, college_season, count(*) AS games,
       count(*) FILTER (WHERE scored > allowed) AS wins,
       count(*) FILTER (WHERE scored < allowed) AS losses,
       count(*) FILTER (WHERE scored = allowed) AS ties,
       CAST(sum(scored) AS BIGINT) AS points_for, CAST(sum(allowed) AS BIGINT) AS points_against
FROM sides GROUP BY team, college_season"""

TEAM_SEASON_RECORDS = _with(GAMES_CTE, DEDUP_CTE, SIDES_CTE) + TEAM_SEASON_RECORDS_SELECT

CONFERENCE_SEASON_SUMMARY = _with(TEAM_STATS_CTE, LATEST_CTE) + """
SELECT conference, college_season, count(*) AS teams, count(tournament_seed) AS seeded_teams,
       avg(adjusted_offensive_efficiency) AS avg_offensive_efficiency,
       avg(adjusted_defensive_efficiency) AS avg_defensive_efficiency,
       avg(power_rating) AS avg_power_rating
FROM latest GROUP BY conference, college_season"""

CONFERENCE_CROSS_RECORDS = _with(TEAM_STATS_CTE, LATEST_CTE, GAMES_CTE, DEDUP_CTE) + """,
cg AS (
  SELECT g.college_season, a.conference AS ca, b.conference AS cb, g.score_a, g.score_b
  FROM dgames g
  JOIN latest a ON a.team = g.team_a AND a.college_season = g.college_season
  JOIN latest b ON b.team = g.team_b AND b.college_season = g.college_season
  WHERE a.conference IS NOT NULL AND b.conference IS NOT NULL AND a.conference <> b.conference),
ev AS (
  SELECT ca AS conference, cb AS opponent_conference, college_season, score_a AS f, score_b AS x FROM cg
  UNION ALL SELECT cb, ca, college_season, score_b, score_a FROM cg)
SELECT conference, opponent_conference, college_season, count(*) AS games,
       count(*) FILTER (WHERE f > x) AS wins, count(*) FILTER (WHERE f < x) AS losses
FROM ev GROUP BY ALL"""

SEED_UPSET_RATES = _with(TEAM_STATS_CTE, LATEST_CTE, GAMES_CTE, DEDUP_CTE) + """,
sg AS (
  SELECT a.tournament_seed AS sa, b.tournament_seed AS sb, g.score_a, g.score_b
  FROM dgames g
  JOIN latest a ON a.team = g.team_a AND a.college_season = g.college_season
  JOIN latest b ON b.team = g.team_b AND b.college_season = g.college_season
  WHERE a.tournament_seed IS NOT NULL AND b.tournament_seed IS NOT NULL
    AND a.tournament_seed <> b.tournament_seed AND g.score_a <> g.score_b)
SELECT CAST(abs(sa - sb) AS INTEGER) AS seed_gap, count(*) AS games,
       count(*) FILTER (WHERE (sa < sb AND score_a > score_b) OR (sb < sa AND score_b > score_a)) AS better_seed_wins,
       count(*) FILTER (WHERE (sa < sb AND score_a > score_b) OR (sb < sa AND score_b > score_a)) / count(*) AS better_seed_win_rate
FROM sg GROUP BY 1"""

TRAINING_ROW_COUNT = (
    "WITH d AS (" + DIFFERENCE_TRAINING_SET + ")\nSELECT team_1_won, count(*) AS rows FROM d GROUP BY team_1_won"
)

DISTINCT_VALUES = _with(TEAM_STATS_CTE) + """
SELECT DISTINCT 'team' AS column_name, team AS value FROM team_stats
UNION SELECT DISTINCT 'conference', conference FROM team_stats"""

DISTINCT_TEAM_CONFERENCE_COUNTS = _with(TEAM_STATS_CTE) + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT team FROM team_stats)) AS teams,
       (SELECT count(*) FROM (SELECT DISTINCT conference FROM team_stats)) AS conferences"""

FEATURE_NULL_PROFILE = "WITH d AS (" + DIFFERENCE_TRAINING_SET + "),\n" + f"""
flags AS (SELECT {", ".join(f"({c} IS NULL OR isnan({c})) AS {c}" for c in FEATURE_COLUMNS)} FROM d),
flagged AS (SELECT *, ({" OR ".join(FEATURE_COLUMNS)}) AS any_missing FROM flags),
u AS (UNPIVOT flagged ON {", ".join(FEATURE_COLUMNS)} INTO NAME feature VALUE missing)
SELECT feature, count(*) FILTER (WHERE missing) AS missing_rows,
       count(*) FILTER (WHERE any_missing) AS rows_with_any_missing, count(*) AS total_rows
FROM u GROUP BY feature"""

EFG_MISSING_PROFILE = _with(TEAM_STATS_CTE) + """
SELECT college_season, count(*) AS rows,
  count(*) FILTER (WHERE effective_field_goal_percentage IS NULL OR isnan(effective_field_goal_percentage)) AS missing_efg,
  count(*) FILTER (WHERE effective_field_goal_percentage_allowed IS NULL OR isnan(effective_field_goal_percentage_allowed)) AS missing_efg_allowed
FROM team_stats GROUP BY college_season"""

TEAM_STATS_LATEST_SNAPSHOT = _with(TEAM_STATS_CTE, LATEST_CTE) + "\nSELECT * FROM latest"

STATS_SNAPSHOT_CHANGES = _with(TEAM_STATS_CTE) + """,
pf AS (
  SELECT team, college_season, source_filename, max(file_modified_at) AS t,
         arg_max(games, line_no) AS games, arg_max(wins, line_no) AS wins
  FROM team_stats_l WHERE team IS NOT NULL AND college_season IS NOT NULL
  GROUP BY team, college_season, source_filename),
o AS (
  SELECT *, lag(source_filename) OVER w AS from_file, lag(games) OVER w AS pg, lag(wins) OVER w AS pw
  FROM pf WINDOW w AS (PARTITION BY team, college_season ORDER BY t, source_filename))
SELECT team, college_season, from_file, source_filename AS to_file,
       games - pg AS games_added, wins - pw AS wins_added
FROM o WHERE from_file IS NOT NULL"""

_KNOWN = ", ".join(f"'{h}'" for h in KNOWN_STAT_HEADERS)
STATS_HEADER_DRIFT_REPORT = f"""
WITH h AS (
  SELECT source_file, {_FIELDS.format(x="line")} AS header FROM stat_csv_lines WHERE line_no = 1),
f AS (
  SELECT source_file, count(*) FILTER (WHERE line_no <> 1 AND line <> '') AS data_lines
  FROM stat_csv_lines GROUP BY source_file)
SELECT f.source_file, {_SEASON.replace("source_file", "f.source_file")} AS college_season,
  CAST(coalesce(len(h.header), 0) AS INTEGER) AS header_fields,
  list_sort(list_filter([{_KNOWN}], lambda k: NOT list_contains(list_transform(coalesce(h.header, []::VARCHAR[]), lambda x: lower(x)), lower(k)))) AS missing_columns,
  list_sort(list_filter(coalesce(h.header, []::VARCHAR[]), lambda x: NOT list_contains(list_transform([{_KNOWN}], lambda k: lower(k)), lower(x)))) AS extra_columns,
  data_lines
FROM f LEFT JOIN h USING (source_file)"""

EXTRA_STATISTICS = f"""
WITH headers AS (SELECT source_file, {_FIELDS.format(x="line")} AS names FROM stat_csv_lines WHERE line_no = 1),
places AS (SELECT source_file, names, unnest(range(1, len(names) + 1)) AS position FROM headers),
found AS (
  SELECT l.source_file, l.line_no, {_FIELDS.format(x="l.line")} AS fields, names, position
  FROM stat_csv_lines l JOIN places USING (source_file)
  WHERE l.line_no <> 1 AND l.line <> ''
    AND lower(names[position]) NOT IN ({", ".join(f"'{h.lower()}'" for h in KNOWN_STAT_HEADERS)}))
SELECT source_file, line_no,
       nullif(fields[list_position(list_transform(names, lambda n: lower(n)), 'team')], '') AS team,
       {_SEASON} AS college_season, CAST(position AS INTEGER) AS position, names[position] AS statistic,
       nullif(fields[position], '') AS text, TRY_CAST(nullif(fields[position], '') AS DOUBLE) AS value
FROM found"""

_NUMERIC = ", ".join(f"'{h.lower()}'" for h in KNOWN_STAT_HEADERS[2:22])
VALIDATE_TEAM_STATS = _with(TEAM_STATS_CTE) + f""",
v AS (
  SELECT source_file, line_no, fields, hl, header_fields,
    fields[list_position(hl, 'team')] AS team_f, fields[list_position(hl, 'g')] AS g, fields[list_position(hl, 'w')] AS w,
    list_bool_or(list_transform([{_NUMERIC}], lambda h:
      coalesce(NOT (fields[list_position(hl, h)] IN ('', 'NA', 'N/A')
        OR regexp_full_match(fields[list_position(hl, h)], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')), false))) AS bad
  FROM stat_data)
SELECT source_file, line_no, CASE
  WHEN {_SEASON} IS NULL THEN 'no_season'
  WHEN len(fields) <> coalesce(header_fields, 0) THEN 'field_count'
  WHEN coalesce(team_f, '') = '' THEN 'missing_team'
  WHEN bad THEN 'bad_number'
  WHEN regexp_full_match(g, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND regexp_full_match(w, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       AND CAST(w AS DOUBLE) > CAST(g AS DOUBLE) THEN 'wins_exceed_games' END AS reason
FROM v WHERE reason IS NOT NULL"""

_REASON = """CASE WHEN trim(value, ' ') = '' THEN 'empty'
  WHEN game_date IS NULL THEN 'bad_date'
  WHEN team_1 = '' OR team_2 = '' THEN 'missing_team'
  WHEN team_1_score IS NULL OR team_2_score IS NULL THEN 'bad_score' END"""

QUARANTINE_BAD_GAME_LINES = _with(GAMES_CTE) + f"""
SELECT source_file, received_at, value, reason FROM (SELECT *, {_REASON} AS reason FROM games_all)
WHERE reason IS NOT NULL"""

GAME_FILE_AUDIT = _with(GAMES_CTE) + f"""
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE trim(value, ' ') = '') AS empty_lines,
       count({_REASON}) AS rejected_lines, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM games_all GROUP BY source_file"""

HOURLY_LINE_COUNTS = _with(GAMES_CTE) + f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS lines, count(DISTINCT source_file) AS files,
       count({_REASON}) AS rejected_lines
FROM games_all GROUP BY 1"""

# Days are numbered per team and season; a streak ends where a day was not won.
WINNING_STREAKS = _with(GAMES_CTE, DEDUP_CTE, SIDES_CTE) + """,
days AS (
  SELECT team, college_season, game_date, count(*) AS games, bool_and(scored > allowed) AS won
  FROM sides GROUP BY ALL),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT won) OVER (PARTITION BY team, college_season ORDER BY game_date) AS run FROM days)
SELECT team, college_season, min(game_date) AS first_date, max(game_date) AS last_date, CAST(sum(games) AS BIGINT) AS wins
FROM runs WHERE won GROUP BY team, college_season, run HAVING sum(games) >= 10"""

DUPLICATE_GAME_LINES_REPORT = """
SELECT value, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM game_lines WHERE trim(value, ' ') <> '' GROUP BY value HAVING count(*) > 1"""

LATE_GAME_LINES_REPORT = _with(GAMES_CTE) + """,
lt AS (SELECT college_season, game_date, CAST(timezone('UTC', received_at) AS DATE) AS rd FROM games_all WHERE game_date IS NOT NULL)
SELECT college_season, count(*) AS lines, count(*) FILTER (WHERE rd - game_date > 3) AS late_lines,
       count(*) FILTER (WHERE year(rd + INTERVAL 7 MONTH) > college_season) AS next_season_lines,
       CAST(max(rd - game_date) AS INTEGER) AS max_days_late
FROM lt GROUP BY college_season"""

INCREMENTAL_GAME_RESULTS_LOAD = _with(GAMES_CTE) + """
SELECT source_file, game_date, team_1, team_1_score, team_2, team_2_score, team_1_won, winning_team, college_season
FROM games_all"""

GAME_RESULTS_STREAM = _with(GAMES_CTE) + """
SELECT source_file, received_at, game_date, team_1, team_1_score, team_2, team_2_score, team_1_won, winning_team, college_season
FROM games_all"""

KEYED_TRAIN_TEST_SPLIT = _with(GAMES_CTE, DEDUP_CTE) + """
SELECT game_date, team_a, score_a, team_b, score_b,
  CASE WHEN ('0x' || substr(md5('105|split|' || strftime(game_date, '%Y-%m-%d') || '|' || team_a || '|' || CAST(score_a AS VARCHAR)
       || '|' || team_b || '|' || CAST(score_b AS VARCHAR)), 1, 8))::BIGINT < 858993459 THEN 'test' ELSE 'train' END AS split
FROM dgames"""

BUILD_VOCABULARY = _with(TEAM_STATS_CTE) + """,
v AS (SELECT DISTINCT 'team' AS column_name, team AS value FROM team_stats WHERE team IS NOT NULL
      UNION SELECT DISTINCT 'conference', conference FROM team_stats WHERE conference IS NOT NULL)
SELECT column_name, value, CAST(1 + row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS id FROM v"""

WORD_VOCABULARY = _with(TEAM_STATS_CTE) + """,
w AS (SELECT DISTINCT unnest(regexp_split_to_array(trim(regexp_replace(team, '\\s+', ' ', 'g')), ' ')) AS word
      FROM team_stats WHERE team IS NOT NULL)
SELECT word, CAST(1 + row_number() OVER (ORDER BY word) AS INTEGER) AS id FROM w WHERE word <> ''"""

STANDARDIZE_TEXT = _with(TEAM_STATS_CTE) + """
SELECT team, lower(team) AS lower,
       regexp_replace(team, '[!-/:-@\\[-`{-~]', '', 'g') AS stripped,
       regexp_replace(lower(team), '[!-/:-@\\[-`{-~]', '', 'g') AS lower_stripped
FROM (SELECT DISTINCT team FROM team_stats WHERE team IS NOT NULL)"""

CATEGORICAL_WIDTH_PROFILE = _with(TEAM_STATS_CTE) + """,
n AS (SELECT 'team' AS column_name, CAST(count(DISTINCT team) + 2 AS INTEGER) AS vocabulary_size FROM team_stats
      UNION ALL SELECT 'conference', CAST(count(DISTINCT conference) + 2 AS INTEGER) FROM team_stats)
SELECT column_name, vocabulary_size,
       CAST(pow(2, round_even(2 + round(log2(vocabulary_size), 12) / 2, 0)) AS INTEGER) AS width FROM n"""

MATCHUP_REQUEST_VALIDATION = _with(TEAM_STATS_CTE) + """,
k AS (SELECT team, college_season, count(*) AS n FROM team_stats
      WHERE team IS NOT NULL AND college_season IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT college_season FROM team_stats WHERE college_season IS NOT NULL)
SELECT r.request_id, CASE
  WHEN r.college_season IS NULL THEN 'no_season'
  WHEN s.college_season IS NULL THEN 'no_statistics'
  WHEN k1.n IS NULL THEN 'unknown_team_1'
  WHEN k2.n IS NULL THEN 'unknown_team_2'
  WHEN r.team_1 = r.team_2 THEN 'same_team'
  WHEN k1.n > 1 OR k2.n > 1 THEN 'ambiguous'
  ELSE 'ok' END AS status,
  min(r.request_id) OVER (PARTITION BY r.team_1, r.team_2, r.college_season) AS first_request_id
FROM matchup_requests r
LEFT JOIN s ON s.college_season = r.college_season
LEFT JOIN k k1 ON k1.team = r.team_1 AND k1.college_season = r.college_season
LEFT JOIN k k2 ON k2.team = r.team_2 AND k2.college_season = r.college_season"""

UNMATCHED_CTE = """
um AS (
  SELECT team, college_season, count(*) AS lines FROM (
    SELECT team_1 AS team, college_season FROM games WHERE college_season IS NOT NULL
    UNION ALL SELECT team_2, college_season FROM games WHERE college_season IS NOT NULL) x
  WHERE team <> ''
    AND NOT EXISTS (SELECT 1 FROM team_stats t WHERE t.team = x.team AND t.college_season = x.college_season)
  GROUP BY team, college_season)"""

UNMATCHED_GAME_TEAMS = _with(TEAM_STATS_CTE, GAMES_CTE, UNMATCHED_CTE) + "\nSELECT * FROM um"

_NORM = "trim(regexp_replace(replace(lower({x}), chr(9), ' '), ' +', ' ', 'g'), ' ')"
TEAM_NAME_REPAIR_CANDIDATES = _with(TEAM_STATS_CTE, GAMES_CTE, UNMATCHED_CTE) + f""",
names AS (SELECT DISTINCT team AS candidate, college_season FROM team_stats WHERE team IS NOT NULL),
pairs AS (
  SELECT u.team, u.college_season, n.candidate,
    CASE WHEN {_NORM.format(x="u.team")} = {_NORM.format(x="n.candidate")} THEN 'normalized'
         WHEN length(u.team) = 23 AND length(n.candidate) > 23 AND starts_with(n.candidate, u.team) THEN 'truncated' END AS rule
  FROM um u JOIN names n ON n.college_season = u.college_season)
SELECT * FROM pairs WHERE rule IS NOT NULL"""

STATS_RESULTS_RECONCILIATION = _with(TEAM_STATS_CTE, LATEST_CTE, GAMES_CTE, DEDUP_CTE, SIDES_CTE) + f""",
rec AS ({TEAM_SEASON_RECORDS_SELECT})
SELECT coalesce(s.team, r.team) AS team, coalesce(s.college_season, r.college_season) AS college_season,
  s.games AS stats_games, s.wins AS stats_wins, r.games AS result_games, r.wins AS result_wins,
  CASE WHEN r.team IS NULL THEN 'stats_only' WHEN s.team IS NULL THEN 'results_only'
       WHEN coalesce(s.games = r.games AND s.wins = r.wins, false) THEN 'match' ELSE 'mismatch' END AS status
FROM latest s FULL OUTER JOIN rec r ON s.team = r.team AND s.college_season = r.college_season"""

TOURNAMENT_PAIR_FEATURES = _with(TEAM_STATS_CTE, LATEST_CTE) + f""",
sd AS (SELECT *, regexp_extract(source_filename, '/landing/team_stats/([^/]+)/', 1) AS assoc
       FROM latest WHERE college_season = 2025 AND tournament_seed IS NOT NULL)
SELECT t1.team AS team_1, t2.team AS team_2, t1.college_season,
       t1.conference AS t1_conference, t2.conference AS t2_conference, {FEATURES_SELECT}
FROM sd t1 JOIN sd t2 ON t1.assoc = t2.assoc AND t1.college_season = t2.college_season AND t1.team <> t2.team"""

PUBLISH_FEATURE_TABLE = _with(TEAM_STATS_CTE) + """
SELECT team, college_season, count(*) AS row_count FROM team_stats GROUP BY ALL
HAVING count(*) > 1 OR team IS NULL OR college_season IS NULL"""

NORMALIZE_FEATURES = "WITH d AS (" + DIFFERENCE_TRAINING_SET + "),\n" + f"""
c AS (SELECT * FROM d WHERE {" AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURE_COLUMNS)}),
m AS (SELECT {", ".join(f"avg({f}) AS m{i}, var_pop({f}) AS v{i}" for i, f in enumerate(FEATURE_COLUMNS))} FROM c)
SELECT team_1, team_2, team_1_won,
  CASE WHEN {" AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURE_COLUMNS)}
  THEN [{", ".join(f"({f} - m{i}) / greatest(sqrt(v{i}), 1e-7)" for i, f in enumerate(FEATURE_COLUMNS))}] END AS normalized_stats
FROM d CROSS JOIN m"""

_VECTORIZE_CTES = "WITH d AS (" + DIFFERENCE_TRAINING_SET + "),\n" + TEAM_STATS_CTE + """,
vocab AS (
  SELECT column_name, value, CAST(1 + row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS id
  FROM (SELECT DISTINCT 'team' AS column_name, team AS value FROM team_stats WHERE team IS NOT NULL
        UNION SELECT DISTINCT 'conference', conference FROM team_stats WHERE conference IS NOT NULL)),
vals AS (
  SELECT DISTINCT * FROM (
    SELECT 'team' AS column_name, team_1 AS value FROM d UNION ALL SELECT 'team', team_2 FROM d
    UNION ALL SELECT 'conference', t1_conference FROM d UNION ALL SELECT 'conference', t2_conference FROM d)
  WHERE value IS NOT NULL),
split AS (
  SELECT column_name, value, CASE WHEN column_name = 'team' THEN 4 ELSE 1 END AS width,
         list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda w: w <> '') AS words
  FROM vals),
w AS (
  SELECT column_name, value, width, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM split),
looked AS (
  SELECT w.column_name, w.value, w.width, list(coalesce(v.id, 1) ORDER BY w.pos) AS ids
  FROM w LEFT JOIN vocab v ON v.column_name = w.column_name AND v.value = w.word
  WHERE w.pos <= w.width GROUP BY ALL)"""

_VECTORIZED = """
SELECT s.column_name, s.value, list_resize(coalesce(l.ids, []::INTEGER[]), s.width, 0) AS ids
FROM split s LEFT JOIN looked l ON l.column_name = s.column_name AND l.value = s.value"""

VECTORIZE_TEXT = _VECTORIZE_CTES + _VECTORIZED

def _complete(prefix: str = "") -> str:
    return " AND ".join(f"{prefix}{f} IS NOT NULL AND NOT isnan({prefix}{f})" for f in FEATURE_COLUMNS)


MODEL_READY_DATASET = _VECTORIZE_CTES + f""",
vec AS ({_VECTORIZED}),
m AS (SELECT {", ".join(f"avg({f}) AS m{i}, var_pop({f}) AS v{i}" for i, f in enumerate(FEATURE_COLUMNS))}
      FROM d WHERE {_complete()})
SELECT d.team_1, d.team_2,
  coalesce(v1.ids, [0, 0, 0, 0]) AS team_1_vector, coalesce(v2.ids, [0, 0, 0, 0]) AS team_2_vector,
  coalesce(c1.ids, [0]) AS team_1_conference_vector, coalesce(c2.ids, [0]) AS team_2_conference_vector,
  CASE WHEN {_complete("d.")}
  THEN [{", ".join(f"(d.{f} - m{i}) / greatest(sqrt(v{i}), 1e-7)" for i, f in enumerate(FEATURE_COLUMNS))}] END AS normalized_stats,
  CASE WHEN d.team_1_won THEN 1.0 WHEN NOT d.team_1_won THEN 0.0 END AS label
FROM d CROSS JOIN m
LEFT JOIN vec v1 ON v1.column_name = 'team' AND v1.value = d.team_1
LEFT JOIN vec v2 ON v2.column_name = 'team' AND v2.value = d.team_2
LEFT JOIN vec c1 ON c1.column_name = 'conference' AND c1.value = d.t1_conference
LEFT JOIN vec c2 ON c2.column_name = 'conference' AND c2.value = d.t2_conference"""

SITE_AND_STAGE_RECORDS = _with(GAMES_CTE) + """,
flagged AS (
  SELECT *, string_split(regexp_extract(substr(value, 65), '^ ((?:[0-9]+OT|N|P)(?: (?:[0-9]+OT|N|P))*)(?:$| )', 1), ' ') AS flags
  FROM games_all),
fg AS (
  SELECT game_date,
    CASE WHEN team_1 < team_2 OR (team_1 = team_2 AND team_1_score <= team_2_score) THEN team_1 ELSE team_2 END AS team_a,
    CASE WHEN team_1 < team_2 OR (team_1 = team_2 AND team_1_score <= team_2_score) THEN team_1_score ELSE team_2_score END AS score_a,
    CASE WHEN team_1 < team_2 OR (team_1 = team_2 AND team_1_score <= team_2_score) THEN team_2 ELSE team_1 END AS team_b,
    CASE WHEN team_1 < team_2 OR (team_1 = team_2 AND team_1_score <= team_2_score) THEN team_2_score ELSE team_1_score END AS score_b,
    list_contains(flags, 'N') AS n, list_contains(flags, 'P') AS p,
    len(list_filter(flags, lambda f: regexp_full_match(f, '[0-9]+OT'))) > 0 AS ot
  FROM flagged
  WHERE game_date IS NOT NULL AND team_1 <> '' AND team_2 <> '' AND team_1_score IS NOT NULL AND team_2_score IS NOT NULL),
dg AS (
  SELECT game_date, team_a, score_a, team_b, score_b, CAST(year(game_date + INTERVAL 7 MONTH) AS INTEGER) AS college_season,
         bool_or(n) AS n, bool_or(p) AS p, bool_or(ot) AS ot
  FROM fg GROUP BY game_date, team_a, score_a, team_b, score_b),
sd AS (
  SELECT team_a AS team, college_season, score_a > score_b AS won, n, p, ot FROM dg
  UNION ALL SELECT team_b, college_season, score_b > score_a, n, p, ot FROM dg)
SELECT team, college_season, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
  count(*) FILTER (WHERE n) AS neutral_games, count(*) FILTER (WHERE n AND won) AS neutral_wins,
  count(*) FILTER (WHERE p) AS postseason_games, count(*) FILTER (WHERE p AND won) AS postseason_wins,
  count(*) FILTER (WHERE ot) AS overtime_games, count(*) FILTER (WHERE ot AND won) AS overtime_wins
FROM sd GROUP BY team, college_season"""

TEAM_FORM_TREND = _with(GAMES_CTE, DEDUP_CTE) + """,
sd AS (
  SELECT team_a AS team, college_season, game_date, score_a > score_b AS won FROM dgames
  UNION ALL SELECT team_b, college_season, game_date, score_b > score_a FROM dgames),
daily AS (
  SELECT team, college_season, game_date, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
         date_diff('day', DATE '1970-01-01', game_date) AS d
  FROM sd GROUP BY ALL)
SELECT team, college_season, game_date, games, wins,
  sum(games) OVER w AS recent_games, sum(wins) OVER w AS recent_wins,
  sum(wins) OVER w / sum(games) OVER w AS recent_win_rate
FROM daily
WINDOW w AS (PARTITION BY team, college_season ORDER BY d RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)"""

RATING_PERCENTAGE_INDEX = _with(GAMES_CTE, DEDUP_CTE) + """,
rgames AS (SELECT * FROM dgames WHERE team_a <> 'Non-Division I' AND team_b <> 'Non-Division I'),
sd AS (
  SELECT team_a AS team, college_season, team_b AS opponent,
         CASE WHEN score_a > score_b THEN 1.0 WHEN score_a = score_b THEN 0.5 ELSE 0.0 END AS pts FROM rgames
  UNION ALL SELECT team_b, college_season, team_a,
         CASE WHEN score_b > score_a THEN 1.0 WHEN score_a = score_b THEN 0.5 ELSE 0.0 END FROM rgames),
tot AS (SELECT team, college_season, count(*) AS g, sum(pts) AS w FROM sd GROUP BY ALL),
pr AS (SELECT team, opponent, college_season, count(*) AS pg, sum(pts) AS pw FROM sd GROUP BY ALL),
owp AS (
  SELECT s.team, s.college_season, avg((t.w - p.pw) / nullif(t.g - p.pg, 0)) AS owp
  FROM sd s
  JOIN tot t ON t.team = s.opponent AND t.college_season = s.college_season
  JOIN pr p ON p.team = s.opponent AND p.opponent = s.team AND p.college_season = s.college_season
  GROUP BY s.team, s.college_season),
oowp AS (
  SELECT s.team, s.college_season, avg(o.owp) AS oowp
  FROM sd s LEFT JOIN owp o ON o.team = s.opponent AND o.college_season = s.college_season
  GROUP BY s.team, s.college_season)
SELECT t.team, t.college_season, t.g AS games, t.w / t.g AS win_pct, o.owp AS opponents_win_pct,
       oo.oowp AS opponents_opponents_win_pct, 0.25 * (t.w / t.g) + 0.5 * o.owp + 0.25 * oo.oowp AS rpi
FROM tot t LEFT JOIN owp o USING (team, college_season) LEFT JOIN oowp oo USING (team, college_season)"""

CONFERENCE_STRENGTH_RATINGS = f"""
WITH r AS ({RATING_PERCENTAGE_INDEX}),
l AS ({TEAM_STATS_LATEST_SNAPSHOT}),
x AS ({CONFERENCE_CROSS_RECORDS}),
m AS (
  SELECT l.conference, r.college_season, count(*) AS teams, avg(r.rpi) AS avg_rpi, avg(r.win_pct) AS avg_win_pct
  FROM r JOIN l ON l.team = r.team AND l.college_season = r.college_season
  WHERE l.conference IS NOT NULL GROUP BY ALL),
c AS (SELECT conference, college_season, sum(games) AS g, sum(wins) AS w FROM x GROUP BY ALL)
SELECT m.conference, m.college_season, m.teams, m.avg_rpi, m.avg_win_pct,
       CAST(coalesce(c.g, 0) AS BIGINT) AS cross_games, CAST(coalesce(c.w, 0) AS BIGINT) AS cross_wins,
       c.w / c.g AS cross_win_pct
FROM m LEFT JOIN c USING (conference, college_season)"""

FUZZY_TEAM_NAMES = _with(TEAM_STATS_CTE, GAMES_CTE, UNMATCHED_CTE) + f""",
typed AS (
  SELECT team, college_season FROM um
  UNION
  SELECT asked.team, asked.college_season
  FROM (SELECT unnest([team_1, team_2]) AS team, college_season FROM matchup_requests) asked
  LEFT JOIN team_stats s ON s.team = asked.team AND s.college_season = asked.college_season
  WHERE asked.team <> '' AND asked.college_season IS NOT NULL AND s.team IS NULL),
pairs AS (
  SELECT DISTINCT typed.team, typed.college_season, s.team AS candidate,
         levenshtein({_NORM.format(x="typed.team")}, {_NORM.format(x="s.team")}) AS edits
  FROM typed JOIN team_stats s USING (college_season) WHERE s.team IS NOT NULL)
SELECT team, college_season, candidate, edits FROM pairs WHERE edits <= 2
QUALIFY edits = min(edits) OVER (PARTITION BY team, college_season)"""

SEASON_ROLLUP = _with(TEAM_STATS_CTE, LATEST_CTE, GAMES_CTE, DEDUP_CTE) + """,
numbered AS (SELECT *, row_number() OVER () AS game FROM dgames),
sides AS (
  SELECT game, college_season, team_a AS team, score_a AS points, score_a > score_b AS won FROM numbered
  UNION ALL
  SELECT game, college_season, team_b, score_b, score_b > score_a FROM numbered)
SELECT s.college_season, l.conference, count(DISTINCT s.team) AS teams, count(DISTINCT game) AS games,
       count(*) FILTER (won) AS wins, sum(points) AS points
FROM sides s JOIN latest l ON s.team = l.team AND s.college_season = l.college_season AND l.conference IS NOT NULL
GROUP BY CUBE (s.college_season, l.conference) HAVING count(*) > 0"""

DELIVERY_INTERVAL_CHECK = "WITH changes AS (" + STATS_SNAPSHOT_CHANGES + "),\n" + GAMES_CTE + "," + DEDUP_CTE + """,
days AS (SELECT source_file, CAST(max(file_modified_at) AS DATE) AS day FROM stat_csv_lines GROUP BY 1),
counted AS (
  SELECT c.team, c.college_season, c.from_file, c.to_file, any_value(c.games_added) AS games_added, count(g.game_date) AS games_played
  FROM changes c JOIN days f ON f.source_file = c.from_file JOIN days t ON t.source_file = c.to_file
  LEFT JOIN dgames g ON g.college_season = c.college_season AND c.team IN (g.team_a, g.team_b)
    AND g.game_date >= f.day AND g.game_date < t.day
  GROUP BY ALL)
SELECT *, games_added - games_played AS unexplained_games FROM counted"""

REDELIVERY_DIFFERENCE = """
WITH files AS (
  SELECT source_file, regexp_extract(source_file, '/landing/team_stats/([^/]+)/', 1) AS association,
         regexp_extract(source_file, '/cbb([0-9]{4})[^/]*$', 1) AS season, max(file_modified_at) AS delivered
  FROM stat_csv_lines GROUP BY ALL),
pairs AS (
  SELECT association, CAST(season AS INTEGER) AS college_season, source_file AS from_file,
         lead(source_file) OVER (PARTITION BY association, season ORDER BY delivered, source_file) AS to_file
  FROM files WHERE association <> '' AND season <> ''),
held AS (
  SELECT p.*, line, 1 AS before, 0 AS after FROM pairs p JOIN stat_csv_lines ON source_file = from_file
  UNION ALL
  SELECT p.*, line, 0, 1 FROM pairs p JOIN stat_csv_lines ON source_file = to_file)
SELECT association, college_season, from_file, to_file, line, sum(before) AS copies_before, sum(after) AS copies_after
FROM held WHERE to_file IS NOT NULL GROUP BY ALL HAVING sum(before) <> sum(after)"""

# Jobs whose rows these statements state exactly, by job name.
REFERENCE_SQL: dict[str, str] = {
    "difference_training_set": DIFFERENCE_TRAINING_SET,
    "wide_training_set": WIDE_TRAINING_SET,
    "comparable_training_set": COMPARABLE_TRAINING_SET,
    "matchup_features": MATCHUP_FEATURES,
    "dedup_games": DEDUP_GAMES,
    "head_to_head_history": HEAD_TO_HEAD_HISTORY,
    "team_season_records": TEAM_SEASON_RECORDS,
    "streaming_team_records": TEAM_SEASON_RECORDS,
    "conference_season_summary": CONFERENCE_SEASON_SUMMARY,
    "training_row_count": TRAINING_ROW_COUNT,
    "distinct_values": DISTINCT_VALUES,
    "distinct_team_conference_counts": DISTINCT_TEAM_CONFERENCE_COUNTS,
    "feature_null_profile": FEATURE_NULL_PROFILE,
    "efg_missing_profile": EFG_MISSING_PROFILE,
    "team_stats_latest_snapshot": TEAM_STATS_LATEST_SNAPSHOT,
    "stats_snapshot_changes": STATS_SNAPSHOT_CHANGES,
    "stats_header_drift_report": STATS_HEADER_DRIFT_REPORT,
    "game_file_audit": GAME_FILE_AUDIT,
    "duplicate_game_lines_report": DUPLICATE_GAME_LINES_REPORT,
    "late_game_lines_report": LATE_GAME_LINES_REPORT,
    "incremental_game_results_load": INCREMENTAL_GAME_RESULTS_LOAD,
    "game_results_stream": GAME_RESULTS_STREAM,
    "keyed_train_test_split": KEYED_TRAIN_TEST_SPLIT,
    "build_vocabulary": BUILD_VOCABULARY,
    "word_vocabulary": WORD_VOCABULARY,
    "standardize_text": STANDARDIZE_TEXT,
    "categorical_width_profile": CATEGORICAL_WIDTH_PROFILE,
    "tournament_pair_features": TOURNAMENT_PAIR_FEATURES,
    "normalize_features": NORMALIZE_FEATURES,
    "vectorize_text": VECTORIZE_TEXT,
    "model_ready_dataset": MODEL_READY_DATASET,
    "site_and_stage_records": SITE_AND_STAGE_RECORDS,
    "team_form_trend": TEAM_FORM_TREND,
    "delivery_interval_check": DELIVERY_INTERVAL_CHECK,
    "redelivery_difference": REDELIVERY_DIFFERENCE,
    "extra_statistics": EXTRA_STATISTICS,
    "hourly_line_counts_stream": HOURLY_LINE_COUNTS,
}


def reference_queries() -> dict[str, str]:
    return dict(REFERENCE_SQL)
