"""Edge cases of parsing, cleaning, joining and encoding, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from courtside.columns import FEATURE_COLUMNS
from courtside.functions import parse_int, season_from_date, season_from_path, split_csv_line
from courtside.model import normalizer, vocabulary
from courtside.model.classifier import pick_winner
from courtside.operators import features, games, team_stats
from courtside.operators.features import MatchupNotUnique


def game_line(date, t1, s1, t2, s2, tail=""):
    return f"{date} {t1:<23}{s1:>3} {t2:<23}{s2:>3}{tail}"


def lines_df(spark, values):
    rows = [("/landing/results/a/2024-01-01.txt", dt.datetime(2024, 1, 1), v) for v in values]
    return spark.createDataFrame(rows, "source_file string, received_at timestamp, value string")


def stat_lines_df(spark, files):
    """files: {path: [line, ...]} -> rows of (source_file, file_modified_at, line_no, line)."""
    rows = []
    for i, (path, lines) in enumerate(files.items()):
        for n, line in enumerate(lines, start=1):
            rows.append((path, dt.datetime(2024, 1, 1 + i), n, line))
    return spark.createDataFrame(rows, "source_file string, file_modified_at timestamp, line_no int, line string")


def test_season_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 31),), (dt.date(2024, 6, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(season_from_date(F.col("d"))).collect()] == [2024, 2025, None]


def test_season_from_file_name(spark):
    df = spark.createDataFrame([("x/cbb2024.csv",), ("x/cbb24.csv",), ("x/cbb.csv",), ("x/cbb2016 (1).csv",)], "p string")
    assert [r[0] for r in df.select(season_from_path(F.col("p"))).collect()] == [2024, None, None, None]


def test_integer_text(spark):
    df = spark.createDataFrame([("NA",), ("N/A",), ("7",), ("1.0",), ("x",), ("",)], "s string")
    assert [r[0] for r in df.select(parse_int(F.col("s"))).collect()] == [None, None, 7, 1, None, None]


def test_csv_split_keeps_quotes_commas_and_trailing_fields(spark):
    df = spark.createDataFrame([('a,"b,c",,"x""y", z ,',)], "l string")
    assert df.select(split_csv_line(F.col("l"))).first()[0] == ["a", "b,c", "", 'x"y', " z ", ""]


def test_game_lines_ties_blanks_and_bad_dates(spark):
    # Made-up result lines; the blank score, empty line and impossible date are deliberately broken.
    values = [
        game_line("11/09/2012", "Oak", 70, "Elm St.", 70),
        game_line("03/26/2024", "Oak", 58, "Elm St.", 75, " N   Somewhere, XX"),
        game_line("11/09/2012", "Oak", "", "Elm St.", 75),
        "",
        game_line("02/30/2024", "Oak", 1, "Elm", 2),
    ]
    rows = games.parse_game_lines(lines_df(spark, values)).collect()
    tie, spring, blank, empty, bad = rows
    assert tie.team_1_won is False and tie.winning_team == "Elm St." and tie.college_season == 2013
    assert spring.college_season == 2024 and spring.team_2_score == 75
    assert blank.team_1_score is None and blank.team_1_won is None and blank.winning_team == "Elm St."
    assert empty.game_date is None and empty.team_1 == "" and empty.college_season is None
    assert bad.game_date is None and bad.college_season is None
    reasons = [r.reason for r in games.quarantine_game_lines(lines_df(spark, values)).collect()]
    assert reasons == ["bad_score", "empty", "bad_date"]


def test_tab_inside_name_is_kept(spark):
    v = "01/05/2020 Oak\tTree                27 Elm                      30"
    r = games.parse_game_lines(lines_df(spark, [v])).first()
    assert r.team_1 == "Oak\tTree"


HEADER = "Team,CONF,G,W,ADJOE,ADJDE,BARTHAG,EFG_O,EFG_D,TOR,TORD,ORB,DRB,FTR,FTRD,2P_O,2P_D,3P_O,3P_D,ADJ_T,WAB,POSTSEASON,SEED"


def stat_row(team, conf, g, w, seed="NA", efg="50.0", efg_d="48.0", post="NA"):
    return f"{team},{conf},{g},{w},100.0,95.0,0.6,{efg},{efg_d},18.0,17.0,30.0,28.0,33.0,31.0,50.0,47.0,34.0,33.0,68.0,1.5,{post},{seed}"


def test_headers_align_by_name_whatever_the_order(spark):
    # Made-up statistics files whose headers drift the way real seasons do.
    reordered = "RK,TEAM,CONF,G,W,ADJOE,ADJDE,BARTHAG,EFG%,EFGD%,TOR,TORD,ORB,DRB,FTR,FTRD,2P_O,2P_D,3P_O,3P_D,ADJ_T,WAB,SEED,POSTSEASON"
    files = {
        "/landing/team_stats/a/cbb2020.csv": [HEADER, stat_row("Oak", "AAAAA", 30, 20, seed="3"), ""],
        "/landing/team_stats/a/cbb2021.csv": [
            reordered,
            "7,Oak,AAAAA,31,21,101.0,96.0,0.61,49.0,47.0,18,17,30,28,33,31,50,47,34,33,68,1.5,1.0,R64",
        ],
    }
    rows = {r.college_season: r for r in team_stats.clean_team_stats(stat_lines_df(spark, files)).collect()}
    assert len(rows) == 2
    assert rows[2020].tournament_seed == 3 and rows[2020].effective_field_goal_percentage == 50.0
    assert rows[2021].team == "Oak" and rows[2021].games == 31 and rows[2021].losses == 10
    assert rows[2021].tournament_seed == 1 and rows[2021].postseason_result == "R64"
    assert rows[2021].effective_field_goal_percentage is None


def _stats(spark, rows):
    files = {"/landing/team_stats/a/cbb2024.csv": [HEADER, *rows]}
    return team_stats.clean_team_stats(stat_lines_df(spark, files))


def _games(spark, pairs):
    values = [game_line("01/10/2024", a, 70, b, 60) for a, b in pairs]
    return games.parse_game_lines(lines_df(spark, values))


def test_seed_difference_defaults_to_twenty(spark):
    stats = _stats(spark, [stat_row("Oak", "A", 30, 20, seed="3"), stat_row("Elm", "B", 30, 10), stat_row("Ash", "C", 30, 10)])
    out = features.difference_training_set(_games(spark, [("Oak", "Elm"), ("Ash", "Elm")]), stats)
    got = sorted(r.tournament_seed_difference for r in out.collect())
    assert got == [-17, 0]


def test_efg_gaps_fill_with_the_offensive_mean(spark):
    stats = _stats(spark, [
        stat_row("Oak", "A", 30, 20, efg="50", efg_d="NA"),
        stat_row("Elm", "B", 30, 10, efg="54", efg_d="NA"),
        stat_row("Ash", "C", 30, 10, efg="NA", efg_d="NA"),
    ])
    wide = features.wide_training_set(_games(spark, [("Oak", "Ash")]), stats).first()
    assert wide.t1_effective_field_goal_percentage == 50
    assert wide.t2_effective_field_goal_percentage == 52
    assert wide.t1_effective_field_goal_percentage_allowed == 52
    assert wide.t2_effective_field_goal_percentage_allowed == 52
    diff = features.difference_training_set(_games(spark, [("Oak", "Ash")]), stats).first()
    assert diff.effective_field_goal_percentage_difference == 0.0
    assert diff.t1_effective_field_goal_percentage_spread == 0.0


def test_swapping_teams_negates_differences_and_swaps_spreads(spark):
    stats = _stats(spark, [stat_row("Oak", "A", 30, 20, seed="2"), stat_row("Elm", "B", 28, 10, efg="47.5")])
    ab, ba = (features.difference_training_set(_games(spark, [p]), stats).first() for p in [("Oak", "Elm"), ("Elm", "Oak")])
    for f in FEATURE_COLUMNS:
        if f.startswith("t1_"):
            assert ab[f] == ba["t2_" + f[3:]]
        elif not f.startswith("t2_"):
            assert ab[f] == -ba[f]


def test_single_matchup_takes_names_literally(spark):
    odd = "O'Brien \\ Tech"  # made-up name with a quote and a backslash
    stats = _stats(spark, [stat_row(odd.replace(",", ""), "A", 30, 20), stat_row("Elm", "B", 30, 10)])
    rows = features.single_matchup_candidates(stats, odd, "Elm", 2024)
    assert features.require_single_row(rows, "pair").count() == 1
    with pytest.raises(MatchupNotUnique):
        features.require_single_row(features.single_matchup_candidates(stats, "Nobody", "Elm", 2024), "pair")


def test_multi_word_names_never_find_their_own_id(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)
    stats = spark.createDataFrame([("Oak", "A"), ("Oak St.", "A")], "team string, conference string")
    vocab = vocabulary.build_vocabulary(stats)
    ids = {(r.column_name, r.value): r.id for r in vocab.collect()}
    assert ids[("team", "Oak")] == 2 and ids[("team", "Oak St.")] == 3
    values = spark.createDataFrame([("team", "Oak St."), ("conference", "A")], "column_name string, value string")
    out = {r.value: r.ids for r in vocabulary.vectorize_values(values, vocab).collect()}
    assert out["Oak St."] == [2, 1, 0, 0]
    assert out["A"] == [2]


def test_consecutive_ids_over_many_partitions(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)
    words = spark.range(0, 5000, numPartitions=16).select(F.format_string("w%05d", (F.col("id") * 7919) % 5000).alias("v"))
    got = vocabulary.consecutive_ids(words, "v").orderBy("v").collect()
    assert [r.id for r in got] == list(range(2, 5002))
    assert [r.v for r in got] == sorted(r.v for r in got)


@pytest.mark.parametrize("n,width", [(32, 16), (35, 32), (379, 64), (512, 64), (2, 4), (8192, 256)])
def test_width_rule_rounds_halves_to_even(spark, n, width):
    vocab = spark.range(n - 2).select(F.lit("team").alias("column_name"), F.col("id").cast("string").alias("value"))
    profile = {r.column_name: r for r in vocabulary.width_profile(vocab).collect()}
    assert profile["team"].width == width and profile["team"].vocabulary_size == n
    assert profile["conference"].vocabulary_size == 2
    assert vocabulary.encoding_width(n) == width


def test_population_moments_and_constant_features(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = normalizer.collect_moments(normalizer.moments(df, ["a", "b"]))
    assert m["a"][0] == 2.0 and math.isclose(m["a"][1], 2 / 3)
    z = df.select(normalizer.normalized_array(["a", "b"], m).alias("z")).collect()
    assert [r.z[1] for r in z] == [0.0, 0.0, 0.0]
    assert math.isclose(z[0].z[0], -1 / math.sqrt(2 / 3))


def test_even_odds_name_team_two(spark):
    df = spark.createDataFrame([("A", "B", 0.5), ("A", "B", 0.7), ("A", "B", None)], "team_1 string, team_2 string, probability double")
    got = [(r.predicted_winner, r.confidence) for r in pick_winner(df).collect()]
    assert got[0] == ("B", 0.5) and got[1][0] == "A" and math.isclose(got[1][1], 0.7) and got[2] == (None, None)


def test_site_and_stage_records_against_brute_force(spark):
    # Made-up result lines with flags, a mirrored report, a re-sent line and an empty line.
    values = [
        game_line("03/20/2024", "Oak", 70, "Elm", 60, " N   Some Arena, XX"),
        game_line("03/20/2024", "Elm", 60, "Oak", 70),  # the same game from the other side
        game_line("03/22/2024", "Oak", 80, "Ash", 82, " 1OT P   Big Dome, YY"),
        game_line("03/22/2024", "Oak", 80, "Ash", 82, " 1OT P   Big Dome, YY"),  # re-sent
        game_line("01/05/2024", "Oak", 55, "Elm", 50, " 2OT"),
        game_line("01/06/2024", "Oak", 55, "Elm", 50, " Nowhere Gym"),  # venue only, no flags
        "",
    ]
    got = {(r.team, r.college_season): r for r in games.site_and_stage_records(lines_df(spark, values)).collect()}
    # Brute force: distinct games with flags merged over reports, counted per side.
    distinct = {}
    for v in values:
        if not v.strip():
            continue
        t1, s1, t2, s2 = v[11:34].strip(), int(v[34:37]), v[38:61].strip(), int(v[61:64])
        a, b = sorted([(t1, s1), (t2, s2)])
        tail = v[64:].split()
        flags = set()
        for tok in tail:
            if tok in ("N", "P") or tok.endswith("OT"):
                flags.add("OT" if tok.endswith("OT") else tok)
            else:
                break
        distinct.setdefault((v[:10], a, b), set()).update(flags)
    expect = {}
    for (_, a, b), flags in distinct.items():
        for (me, mine), (_, theirs) in ((a, b), (b, a)):
            e = expect.setdefault(me, zero_record())
            won = mine > theirs
            e["games"] += 1
            e["wins"] += won
            e["neutral_games"] += "N" in flags
            e["neutral_wins"] += "N" in flags and won
            e["postseason_games"] += "P" in flags
            e["postseason_wins"] += "P" in flags and won
            e["overtime_games"] += "OT" in flags
            e["overtime_wins"] += "OT" in flags and won
    assert set(got) == {(t, 2024) for t in expect}
    for team, e in expect.items():
        r = got[(team, 2024)]
        assert {k: r[k] for k in e} == dict(e)


def zero_record():
    from collections import Counter

    return Counter({k: 0 for k in (
        "games", "wins", "neutral_games", "neutral_wins", "postseason_games",
        "postseason_wins", "overtime_games", "overtime_wins")})


def test_team_form_trend_against_brute_force(spark):
    import collections

    # Made-up result lines.
    values = [
        game_line("01/01/2024", "Oak", 70, "Elm", 60),
        game_line("01/01/2024", "Elm", 60, "Oak", 70),  # mirrored report of the same game
        game_line("01/01/2024", "Oak", 50, "Ash", 65),  # second game the same day
        game_line("01/20/2024", "Oak", 71, "Ash", 70),
        game_line("02/05/2024", "Oak", 60, "Elm", 61),
        game_line("02/06/2024", "Elm", 60, "Ash", 60),
    ]
    dg = games.dedup_games(games.parse_game_lines(lines_df(spark, values)))
    got = {(r.team, r.game_date): r for r in games.team_form_trend(dg, 30).collect()}
    sides = collections.defaultdict(list)
    for r in dg.collect():
        sides[r.team_a].append((r.game_date, r.score_a > r.score_b))
        sides[r.team_b].append((r.game_date, r.score_b > r.score_a))
    count = 0
    for team, games_ in sides.items():
        for day in {d for d, _ in games_}:
            recent = [w for d, w in games_ if 0 <= (day - d).days < 30]
            r = got[(team, day)]
            assert (r.recent_games, r.recent_wins) == (len(recent), sum(recent))
            assert r.games == sum(1 for d, _ in games_ if d == day)
            count += 1
    assert count == len(got)


@pytest.mark.parametrize("name", ["team_stats_rows", "game_results", "difference_training_set"])
def test_same_rows_with_ansi_on_and_off(spark, name):
    from collections import Counter

    from courtside import queries
    from tests.conftest import data_dir

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            df = getattr(queries, name)(spark, data_dir("odd"))
            results.append(Counter(tuple(r) for r in df.collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_consecutive_ids_per_group_over_many_partitions(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)
    base = spark.range(0, 6000, numPartitions=16)
    values = base.select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"),
        F.format_string("v%05d", (F.col("id") * 7919) % 6000).alias("v"),
    )
    got = vocabulary.consecutive_ids(values, "v", by="g").collect()
    for g in ("a", "b"):
        rows = sorted((r.v, r.id) for r in got if r.g == g)
        assert [i for _, i in rows] == list(range(2, 2 + len(rows)))
