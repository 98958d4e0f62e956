"""Random selections and approximate summaries, checked against exact
brute-force answers on the landing tables."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtside import queries as q
from courtside.columns import DOUBLE_STATS, FEATURE_COLUMNS
from courtside.operators.features import chosen_difference_rows
from courtside.storage import cut_lineage, shared_dir
from tests.conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def training(spark):
    df = q.difference_training_set(spark, data_dir(FOLDER))
    rows = Counter(tuple(r) for r in df.collect())
    return df, rows


def as_counter(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def contained(small: Counter, big: Counter) -> bool:
    return all(big[k] >= v for k, v in small.items())


def test_random_rows_are_a_sub_multiset(spark, training):
    _, rows = training
    n = sum(rows.values())
    got = as_counter(q.random_training_rows(spark, data_dir(FOLDER)))
    assert sum(got.values()) == min(500, n)
    assert contained(got, rows)


def test_rows_are_chosen_before_statistics_are_joined(spark, training):
    _, rows = training
    seen = []

    def everything(pairs):
        seen.extend(pairs.columns)
        return pairs

    folder = data_dir(FOLDER)
    got = chosen_difference_rows(q.game_rows(spark, folder), q.team_season_rows(spark, folder), everything)
    assert as_counter(got) == rows
    assert seen == ["team_1_won", "team_1", "team_2", "t1_row", "t2_row"]


def test_bernoulli_sample_size_and_content(spark, training):
    _, rows = training
    n = sum(rows.values())
    got = as_counter(q.bernoulli_sample_rows(spark, data_dir(FOLDER)))
    k = sum(got.values())
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert contained(got, rows)


def test_split_covers_every_row_once(spark, training):
    _, rows = training
    n = sum(rows.values())
    df = q.train_test_split(spark, data_dir(FOLDER))
    assert as_counter(df, drop=("split",)) == rows
    t = df.where(F.col("split") == "test").count()
    assert abs(t - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert set(r[0] for r in df.select("split").distinct().collect()) == {"train", "test"}


def test_keyed_split_ignores_partitioning(spark):
    from courtside.operators import games

    lines = q.game_lines(spark, data_dir(FOLDER))
    a = games.keyed_split(games.dedup_games(games.parse_game_lines(lines)))
    b = games.keyed_split(games.dedup_games(games.parse_game_lines(lines.repartition(7, "value"))))
    assert as_counter(a) == as_counter(b)
    share = a.where(F.col("split") == "test").count() / a.count()
    assert 0.17 < share < 0.23


@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_distinct_team_estimate_within_five_percent(spark, folder):
    path = data_dir(folder)
    est = {r.college_season: r for r in q.approx_distinct_teams(spark, path).collect()}
    g = q.game_rows(spark, path).where(F.col("college_season").isNotNull())
    names = g.select("college_season", F.explode(F.array("team_1", "team_2")).alias("n")).where(F.col("n") != "")
    exact = {r[0]: r[1] for r in names.groupBy("college_season").agg(F.count_distinct("n")).collect()}
    lines = {r[0]: r[1] for r in g.groupBy("college_season").count().collect()}
    assert set(est) == set(lines)
    for season, r in est.items():
        assert r.exact_lines == lines[season]
        assert abs(r.approx_teams - exact.get(season, 0)) <= 0.05 * exact.get(season, 0)
    again = {r.college_season: r.approx_teams for r in q.approx_distinct_teams(spark, path).collect()}
    assert again == {s: r.approx_teams for s, r in est.items()}


def test_quartiles_within_rank_error(spark):
    path = data_dir(FOLDER)
    latest = q.latest_team_stats(spark, path).toPandas()
    got = q.approx_stat_quantiles(spark, path).collect()
    assert {r.statistic for r in got} <= set(DOUBLE_STATS)
    for r in got:
        values = latest.loc[latest.college_season == r.college_season, r.statistic].dropna()
        values = sorted(v for v in values if not math.isnan(v))
        assert r.n == len(values)
        assert r.q25 <= r.q50 <= r.q75
        tol = max(1, 0.01 * r.n)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - tol <= p * r.n <= hi + tol


def test_sampled_normalizer_is_close_to_the_exact_moments(spark):
    from courtside.columns import FEATURE_COLUMNS
    from courtside.model import normalizer

    path = data_dir(FOLDER)
    train = q.difference_training_set(spark, path).where(F.col("team_1_won").isNotNull())
    exact = normalizer.collect_moments(normalizer.moments(train, FEATURE_COLUMNS))
    n = train.where(normalizer.complete(FEATURE_COLUMNS)).count()
    got = q.fit_normalizer(spark, path).collect()
    assert len(got) == 28
    for r in got:
        m, v = exact[r.feature]
        assert abs(r.mean - m) <= 4 * math.sqrt(v / r.sampled_rows)
        assert abs(r.variance - v) <= 4 * v * math.sqrt(2 / r.sampled_rows) + 1e-9
        assert abs(r.sampled_rows - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_normalizing_keeps_far_less_than_a_checkpoint(spark, monkeypatch):
    def kept(job):
        before = total()
        job()
        return total() - before

    def total():
        return sum(f.stat().st_size for f in Path(shared_dir(spark)).rglob("*") if f.is_file())

    numbers = [(F.xxhash64("id", F.lit(c)) % 300 / 10).alias(c) for c in FEATURE_COLUMNS]
    names = [F.concat(F.lit("Team "), F.col("id") % 300).alias(c) for c in ("team_1", "team_2")]
    rows = spark.range(0, 50_000, 1, 2).select(*names, (F.col("id") % 2 == 0).alias("team_1_won"), *numbers)
    monkeypatch.setattr(q, "difference_training_set", lambda *_: rows)
    assert 2 * kept(lambda: q.normalize_features(spark, "")) < kept(lambda: cut_lineage(rows))
