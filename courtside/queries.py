"""Named jobs over a landing folder.

Each function takes a SparkSession and the folder holding the landing tables
(``stat_csv_lines``, ``game_lines``, ``matchup_requests`` as Parquet) and
returns the job's result as a lazy DataFrame. Jobs that write tables or keep
state do so under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.columns import FEATURE_COLUMNS, WIDE_NUMERIC_SIDE_COLUMNS
from courtside.functions import ascii_punctuation_stripped
from courtside.model import normalizer, training, vocabulary
from courtside.model.classifier import pick_winner, win_probability
from courtside.operators import features, games, profiles, sampling, team_stats
from courtside.plans import snapshots
from courtside.plans.incremental import GameLoader
from courtside.sources import read_landing_table
from courtside.sources.landing import landing_path
from courtside.storage import cut_lineage, overwrite_table, shared_dir, state_dir, written_once
from courtside.streaming import arrivals
from courtside.streaming import games as game_streams


# ------------------------------------------------------------------ inputs


def stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_table(spark, folder, "stat_csv_lines")


def game_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_table(spark, folder, "game_lines")


def matchup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_table(spark, folder, "matchup_requests")


def team_season_rows(spark: SparkSession, folder: str, lineage: bool = False) -> DataFrame:
    """Cleaned team-season rows, one per statistics data line."""
    return team_stats.clean_team_stats(stat_lines(spark, folder), lineage=lineage)


def game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed game rows, one per result line."""
    return games.parse_game_lines(game_lines(spark, folder))


def latest_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The newest statistics row per (team, season)."""
    return team_stats.latest_team_stats(team_season_rows(spark, folder, lineage=True))


def distinct_games(spark: SparkSession, folder: str) -> DataFrame:
    return games.dedup_games(game_rows(spark, folder))


# ------------------------------------------------------- training datasets


def difference_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Label, teams, conferences and 28 comparison features for every game."""
    return features.difference_training_set(game_rows(spark, folder), team_season_rows(spark, folder))


def wide_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' statistics side by side per game; missing seeds become 20."""
    return features.wide_training_set(game_rows(spark, folder), team_season_rows(spark, folder))


def comparable_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The wide set with a missing seed filled with 0."""
    return features.wide_training_set(
        game_rows(spark, folder), team_season_rows(spark, folder), missing_seed=0
    )


def matchup_features(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison features for every requested pairing in its season."""
    return features.matchup_features(matchup_requests(spark, folder), team_season_rows(spark, folder))


def tournament_pair_features(spark: SparkSession, folder: str, college_season: int = 2025) -> DataFrame:
    """Features for every ordered pairing of seeded teams within an association."""
    return features.tournament_pair_features(latest_team_stats(spark, folder), college_season)


# --------------------------------------------------------------- the games


def game_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every result line parsed into the game columns."""
    return game_rows(spark, folder)


def dedup_games(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct games with the number of lines reporting each."""
    return distinct_games(spark, folder)


def quarantine_bad_game_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines that cannot give a complete game, with the first reason."""
    return games.quarantine_game_lines(game_lines(spark, folder))


def game_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered results file: line counts and arrival span."""
    return games.game_file_audit(game_lines(spark, folder))


def duplicate_game_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines delivered more than once."""
    return games.duplicate_lines_report(game_lines(spark, folder))


def late_game_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: late lines and the largest delay."""
    return games.late_lines_report(game_lines(spark, folder))


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's season record from distinct games."""
    return games.team_season_records(distinct_games(spark, folder))


def site_and_stage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and season: record overall, at neutral sites, in postseason and in overtime."""
    return games.site_and_stage_records(game_lines(spark, folder))


def team_form_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and game day: record over the trailing 30 days."""
    return games.team_form_trend(distinct_games(spark, folder), 30)


def head_to_head_history(spark: SparkSession, folder: str) -> DataFrame:
    """All-time series for every pair of teams that met."""
    return games.head_to_head_history(distinct_games(spark, folder))


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic train/test assignment of every distinct game."""
    return games.keyed_split(distinct_games(spark, folder))


# ---------------------------------------------------------- the statistics


def team_stats_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned team-season rows (the content the statistics job writes)."""
    return team_season_rows(spark, folder)


def team_stats_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (team, season) from the newest delivery."""
    return latest_team_stats(spark, folder)


def stats_header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per statistics file: known columns missing and unknown columns added."""
    return team_stats.header_drift_report(stat_lines(spark, folder))


def extra_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics beyond the known columns, which the team-season table leaves out."""
    return team_stats.extra_statistics(stat_lines(spark, folder))


def validate_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics lines that cannot give a sound row, with the first reason."""
    return team_stats.split_valid_stat_lines(stat_lines(spark, folder))[1]


def stats_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Games and wins added between consecutive deliveries of a team's row."""
    return team_stats.snapshot_changes(team_season_rows(spark, folder, lineage=True))



# ---------------------------------------------------------------- profiles


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct team names and conference codes, NULL included."""
    return profiles.distinct_values(team_season_rows(spark, folder))


def distinct_team_conference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of distinct teams and conferences, NULL counting as a value."""
    return profiles.distinct_counts(team_season_rows(spark, folder))


def training_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the difference training set by label value."""
    return profiles.row_count_by_label(difference_training_set(spark, folder))


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per comparison feature: training rows where it is still missing."""
    return profiles.feature_null_profile(difference_training_set(spark, folder))


def efg_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: team-season rows lacking offensive or allowed eFG."""
    return profiles.efg_missing_profile(team_season_rows(spark, folder))


def conference_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per conference and season: teams, seeded teams and mean ratings."""
    return profiles.conference_season_summary(latest_team_stats(spark, folder))


def approx_distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: result lines and an estimate of distinct team names."""
    return profiles.approx_distinct_teams(game_rows(spark, folder))


def approx_stat_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and statistic: approximate quartiles."""
    return profiles.approx_stat_quantiles(latest_team_stats(spark, folder))


# ------------------------------------------------------- results analysis


def delivery_interval_check(spark: SparkSession, folder: str) -> DataFrame:
    """Games each delivery of statistics added, against games played since the one before."""
    return team_stats.games_between_deliveries(
        team_season_rows(spark, folder, lineage=True), distinct_games(spark, folder)
    )


def redelivery_difference(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that a statistics file gained and lost when it was delivered again."""
    return team_stats.redelivery_difference(stat_lines(spark, folder))


# ---------------------------------------------------------------- sampling


def random_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """500 random rows of the difference training set."""
    choose = partial(sampling.random_rows, n=500)
    return features.chosen_difference_rows(game_rows(spark, folder), team_season_rows(spark, folder), choose)


def bernoulli_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each difference training row kept with probability 0.1, seed 105."""
    choose = partial(sampling.bernoulli_sample, fraction=0.1, seed=105)
    return features.chosen_difference_rows(game_rows(spark, folder), team_season_rows(spark, folder), choose)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Difference training rows marked train or test, 80/20, seed 105."""
    return sampling.train_test_split(difference_training_set(spark, folder), 0.2, 105)


# ----------------------------------------------------------- preprocessing


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Ids from 2 for the sorted distinct team names and conferences."""
    return vocabulary.build_vocabulary(team_season_rows(spark, folder))


def word_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Ids from 2 for the sorted distinct words of team names."""
    return vocabulary.word_vocabulary(team_season_rows(spark, folder))


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each team name lower-cased, punctuation-stripped, and both."""
    names = team_season_rows(spark, folder).select("team").where(F.col("team").isNotNull()).distinct()
    return names.select(
        "team",
        F.lower("team").alias("lower"),
        ascii_punctuation_stripped(F.col("team")).alias("stripped"),
        ascii_punctuation_stripped(F.lower("team")).alias("lower_stripped"),
    )


def vectorize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-width id arrays for the names and conferences used in training."""
    vocab = vocabulary.build_vocabulary(team_season_rows(spark, folder))
    values = vocabulary.training_text_values(difference_training_set(spark, folder))
    return vocabulary.vectorize_values(values, vocab)


def categorical_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding width per text column from its vocabulary size."""
    return vocabulary.width_profile(vocabulary.build_vocabulary(team_season_rows(spark, folder)))


def fit_normalizer(spark: SparkSession, folder: str) -> DataFrame:
    """Feature means and population variances from a 10% sample, seed 105."""
    m = normalizer.sampled_moments(difference_training_set(spark, folder), FEATURE_COLUMNS, 0.1, 105)
    return m.select("feature", "mean", "variance", F.col("rows").alias("sampled_rows"))


def normalize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized feature array per training row, from complete-row moments."""
    train = written_once(difference_training_set(spark, folder))  # read for moments, then for rows
    state = normalizer.collect_moments(normalizer.moments(train, FEATURE_COLUMNS))
    return train.select(
        "team_1", "team_2", "team_1_won", normalizer.normalized_array(FEATURE_COLUMNS, state).alias("normalized_stats")
    )


def model_ready_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Id arrays, standardized features and numeric label per training row.

    The difference set is read twice (for its moments, then for the rows), so
    it is written once to the shared folder rather than derived twice from the
    landing tables.
    """
    stats = cut_lineage(team_season_rows(spark, folder))  # cleaned once for the vocabulary and the rows
    encoded = vocabulary.with_text_ids(stats, vocabulary.build_vocabulary(stats))
    train = written_once(features.difference_training_set(game_rows(spark, folder), encoded))
    state = normalizer.collect_moments(normalizer.moments(train, FEATURE_COLUMNS))
    return training.model_ready(train, FEATURE_COLUMNS, state)


# ------------------------------------------------------- training, scoring

# Month and day of the year before, from which a season's games count.
SEASON_OPENS = (11, 1)

WIDE_FEATURES = [f"t1_{c}" for c in WIDE_NUMERIC_SIDE_COLUMNS] + [
    f"t2_{c}" for c in WIDE_NUMERIC_SIDE_COLUMNS
]


def _job_state(spark: SparkSession, folder: str, job: str) -> str:
    """Where a job keeps its state for a landing folder, whatever is delivered to it."""
    return state_dir(spark, job, folder.rstrip("/"))


def _training_data_version(spark: SparkSession, folder: str) -> str:
    """Changes with the files that models are trained on, which are listed, not read."""
    tables = [landing_path(folder, table) for table in ("stat_csv_lines", "game_lines")]
    files = spark.read.format("binaryFile").load(tables).select("path", "length", "modificationTime")
    return repr(tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))


def _model_base(spark: SparkSession, folder: str, kind: str) -> str:
    """Where models of a kind are saved; changed training data gets a new model."""
    return state_dir(spark, kind, folder.rstrip("/"), _training_data_version(spark, folder))


def train_difference_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the win classifier on the difference set; held-out loss and accuracy."""
    saved = training.new_run(_model_base(spark, folder, "difference_model"))
    rows_from = partial(features.difference_training_set, game_rows(spark, folder))
    return training.train_and_save(rows_from, team_season_rows(spark, folder), FEATURE_COLUMNS, saved)


def trained_difference_model(spark: SparkSession, folder: str) -> training.SavedModel:
    """The saved difference model for ``folder``, trained first when absent."""
    base = _model_base(spark, folder, "difference_model")
    saved = training.latest_complete_run(spark, base)
    if saved is None:
        train_difference_model(spark, folder)
        saved = training.latest_complete_run(spark, base)
    return saved


def fit_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save both vocabularies and the normalizer; entries per component."""
    saved = trained_difference_model(spark, folder)
    vocab = spark.read.parquet(saved.table("vocabulary"))
    moments = spark.read.parquet(saved.table("moments"))
    return vocab.groupBy(F.concat(F.col("column_name"), F.lit("_vocabulary")).alias("component")).agg(
        F.count(F.lit(1)).alias("entries")
    ).unionByName(moments.agg(F.lit("normalizer").alias("component"), F.count(F.lit(1)).alias("entries")))


def train_wide_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the same classifier on the 42-statistic side-by-side set."""
    saved = training.new_run(_model_base(spark, folder, "wide_model"))
    rows_from = partial(features.wide_training_set, game_rows(spark, folder))
    return training.train_and_save(rows_from, team_season_rows(spark, folder), WIDE_FEATURES, saved)


def season_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train on seasons 2013-2024 and evaluate on 2025 games."""
    saved = training.new_run(_model_base(spark, folder, "season_holdout_model"))
    return train_before_season(game_rows(spark, folder), latest_team_stats(spark, folder), saved, 2025)


def train_before_season(
    played: DataFrame, latest_stats: DataFrame, saved: training.SavedModel, college_season: int
) -> DataFrame:
    """Train on the games from 2013 until a season and evaluate on that season's."""
    played = played.where(F.col("college_season").between(2013, college_season))
    return training.train_and_save(
        partial(features.difference_set_with_season, played),
        latest_stats,
        FEATURE_COLUMNS,
        saved,
        split=F.when(F.col("college_season") == college_season, "test").otherwise("train"),
    )


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved model and compare its test-row probabilities with those
    that the trained model gave before it was saved."""
    saved = trained_difference_model(spark, folder)
    scored = win_probability(training.load_pipeline(saved), training.test_rows(spark, saved), FEATURE_COLUMNS)
    apart = F.abs(F.col("trained_probability") - F.col("probability"))
    return scored.agg(
        F.count(F.lit(1)).alias("rows_scored"), F.coalesce(F.max(apart), F.lit(0.0)).alias("max_abs_difference")
    )


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed win rates on held-out rows, in ten bins."""
    saved = trained_difference_model(spark, folder)
    scored = win_probability(training.load_pipeline(saved), training.test_rows(spark, saved), FEATURE_COLUMNS)
    b = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.when(F.col("team_1_won"), 1.0).otherwise(0.0)).alias("observed_rate"),
    )


def _scored(
    spark: SparkSession,
    folder: str,
    rows_from: Callable[[DataFrame], DataFrame],
    stats: DataFrame,
    leading: list[str],
) -> DataFrame:
    """Predictions for what ``rows_from`` makes of the statistics, encoded as the model's training rows were."""
    saved = trained_difference_model(spark, folder)
    rows = rows_from(cut_lineage(training.encoded(cut_lineage(stats), saved)))
    scored = pick_winner(win_probability(training.load_pipeline(saved), rows, FEATURE_COLUMNS))
    return scored.select(*leading, "probability", "predicted_winner", "confidence")


def predict_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Win probability, predicted winner and confidence for every request."""
    rows_from = partial(features.matchup_features, matchup_requests(spark, folder))
    return _scored(spark, folder, rows_from, team_season_rows(spark, folder), ["request_id", "team_1", "team_2"])


def tournament_pair_predictions(spark: SparkSession, folder: str, college_season: int = 2025) -> DataFrame:
    """Predictions for every ordered seeded pairing within an association."""
    rows_from = partial(features.tournament_pair_features, college_season=college_season)
    return _scored(spark, folder, rows_from, latest_team_stats(spark, folder), ["team_1", "team_2", "college_season"])


def _model_before_season(spark: SparkSession, folder: str, college_season: int) -> training.SavedModel:
    """A model of what was delivered before the season opened, which later files can't change."""
    opening = (date(college_season - 1, *SEASON_OPENS) - date(1970, 1, 1)).days * 86_400_000_000
    stats = stat_lines(spark, folder).where(F.unix_micros("file_modified_at") < opening)
    played = game_lines(spark, folder).where(F.unix_micros("received_at") < opening)
    known = [
        tuple(lines.agg(F.count("*"), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))).first())
        for lines in (stats, played)
    ]
    base = state_dir(spark, f"model_before_{college_season}", folder.rstrip("/"), repr(known))
    saved = training.latest_complete_run(spark, base)
    if saved is None:
        saved = training.new_run(base)
        latest = team_stats.latest_team_stats(team_stats.clean_team_stats(stats, lineage=True))
        train_before_season(games.parse_game_lines(played), latest, saved, college_season)
    return saved


def pregame_prediction_backtest(spark: SparkSession, folder: str, college_season: int = 2025) -> DataFrame:
    """Each game of a season, predicted from what was delivered before its day by a
    model of the earlier seasons, as they were known when the season opened."""
    saved = _model_before_season(spark, folder, college_season)
    played = distinct_games(spark, folder).where(F.col("college_season") == college_season)
    played = cut_lineage(
        played.select(
            "game_date", F.col("team_a").alias("team_1"), "score_a", F.col("team_b").alias("team_2"), "score_b", "college_season"
        )
    )
    sides = played.select(F.explode(F.array("team_1", "team_2")).alias("team"), "college_season", "game_date")
    known = team_stats.team_stats_before(team_season_rows(spark, folder, lineage=True), sides)
    rows = features.pregame_features(played, training.encoded(known, saved))
    scored = pick_winner(win_probability(training.load_pipeline(saved), rows, FEATURE_COLUMNS))
    return scored.select(
        "game_date",
        F.col("team_1").alias("team_a"),
        "score_a",
        F.col("team_2").alias("team_b"),
        "score_b",
        F.col("statistics_1_at").alias("statistics_a_at"),
        F.col("statistics_2_at").alias("statistics_b_at"),
        "probability",
        "predicted_winner",
    )


def feature_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Loss and accuracy of the difference and the side-by-side model on the same held-out games."""
    played = distinct_games(spark, folder).select(
        F.col("team_a").alias("team_1"),
        F.col("team_b").alias("team_2"),
        (F.col("score_a") > F.col("score_b")).alias("team_1_won"),
        "college_season",
        games.keyed_split_column().alias("side"),
    )
    latest = cut_lineage(latest_team_stats(spark, folder))
    rows_from = partial(features.both_feature_sets, cut_lineage(played))
    measured, saved = [], []
    for kind, own, rival in (
        ("compared_difference_model", FEATURE_COLUMNS, WIDE_FEATURES),
        ("compared_wide_model", WIDE_FEATURES, FEATURE_COLUMNS),
    ):
        saved.append(training.new_run(_model_base(spark, folder, kind)))
        measured.append(
            training.train_and_save(rows_from, latest, own, saved[-1], split=F.col("side"), rival_features=rival)
        )
    test = training.test_rows(spark, saved[0])
    wide = win_probability(training.load_pipeline(saved[1]), test, WIDE_FEATURES)
    difference_right = (F.col("trained_probability") > 0.5) == F.col("team_1_won")
    wide_right = (F.col("probability") > 0.5) == F.col("team_1_won")
    apart = wide.agg(
        F.count_if(difference_right & ~wide_right).alias("only_difference_right"),
        F.count_if(wide_right & ~difference_right).alias("only_wide_right"),
    )
    difference = measured[0].select(
        F.col("train_rows").alias("train_games"),
        F.col("test_rows").alias("test_games"),
        F.col("skipped_rows").alias("skipped_games"),
        F.col("test_loss").alias("difference_loss"),
        F.col("test_accuracy").alias("difference_accuracy"),
    )
    side_by_side = measured[1].select(
        F.col("test_loss").alias("wide_loss"), F.col("test_accuracy").alias("wide_accuracy")
    )
    return difference.join(side_by_side, F.lit(True)).join(apart, F.lit(True))  # one row each


def single_matchup_features(
    spark: SparkSession, folder: str, team_1: str, team_2: str, college_season: int
) -> DataFrame:
    """Features of one named pairing; fails unless exactly one row matches."""
    return _named_pairing(team_season_rows(spark, folder), team_1, team_2, college_season)


def _named_pairing(stats: DataFrame, team_1: str, team_2: str, college_season: int) -> DataFrame:
    rows = features.single_matchup_candidates(stats, team_1, team_2, college_season)
    return features.require_single_row(rows, f"{team_1!r} vs {team_2!r} in {college_season}")


def single_matchup_prediction(
    spark: SparkSession, folder: str, team_1: str, team_2: str, college_season: int
) -> DataFrame:
    """Winner and confidence for one named pairing; fails unless exactly one row matches."""
    rows_from = partial(_named_pairing, team_1=team_1, team_2=team_2, college_season=college_season)
    return _scored(spark, folder, rows_from, team_season_rows(spark, folder), ["team_1", "team_2"])


def assemble_feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Model input vectors: standardized statistics, then one encoding per text
    input, as the saved pipeline assembles them."""
    saved = trained_difference_model(spark, folder)
    model = training.load_pipeline(saved)
    stats = training.encoded(team_season_rows(spark, folder), saved)
    prepared = features.difference_training_set(game_rows(spark, folder), stats).where(
        normalizer.complete(FEATURE_COLUMNS)
    )
    for stage in model.stages:
        prepared = stage.transform(prepared)
        if "_features" in prepared.columns:
            break
    return prepared.select(
        "team_1", "team_2", "team_1_won", vector_to_array(F.col("_features")).alias("features")
    )


# ------------------------------------------------------------ writing jobs


def _table_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/courtside/tables/{name}"


def upsert_team_stats_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the statistics files into the keyed newest-row table."""
    path = _job_state(spark, folder, "team_stats_latest")
    return snapshots.upsert_latest_stats(team_season_rows(spark, folder, lineage=True), path)


def incremental_game_results_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load result files not loaded before; the game table after the run."""
    loader = GameLoader(spark, _job_state(spark, folder, "incremental_games"))
    return loader.run(game_lines(spark, folder))


# ----------------------------------------------------------------- streams


def game_results_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Parse arriving result lines into the game table; the table once caught up."""
    root = _job_state(spark, folder, "game_results_stream")
    q = game_streams.start_game_results_stream(
        spark, landing_path(folder, "game_lines"), f"{root}/table", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return game_streams.read_stream_game_table(spark, f"{root}/table")


def streaming_team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Team season records kept current from arriving result lines."""
    root = _job_state(spark, folder, "team_records_stream")
    q = game_streams.start_team_records_stream(
        spark, landing_path(folder, "game_lines"), f"{root}/records", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return game_streams.read_team_records(spark, f"{root}/records")


def hourly_line_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines per hour of arrival, each hour published once it is over."""
    root = _job_state(spark, folder, "hourly_counts_stream")
    caught_up = game_lines(spark, folder)  # lists the files before the stream does

    def advance() -> None:
        arrivals.start_hourly_counts_stream(
            spark, landing_path(folder, "game_lines"), f"{root}/marks", f"{root}/table", f"{root}/checkpoint"
        ).awaitTermination()

    advance()
    arrivals.close_last_hour(caught_up, f"{root}/marks")
    advance()
    return spark.read.parquet(f"{root}/table")
