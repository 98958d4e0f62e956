"""Training, saving, reloading and scoring the win classifier: held-out
accuracy beats the majority class, probabilities are valid, a reloaded model
scores identically, and predictions are calibrated."""

import pytest
from pyspark.sql import functions as F

from courtside import queries as q
from tests.conftest import data_dir

FOLDER = "sf0.01"


def check_metrics(m, input_rows=None):
    assert m.test_accuracy >= m.majority_rate + 0.05
    assert m.test_loss < 0.69
    if input_rows is not None:
        assert m.train_rows + m.test_rows + m.skipped_rows == input_rows


@pytest.fixture(scope="module")
def difference_metrics(spark):
    return q.train_difference_model(spark, data_dir(FOLDER)).first()


def test_difference_model_beats_majority(spark, difference_metrics):
    n = q.difference_training_set(spark, data_dir(FOLDER)).count()
    check_metrics(difference_metrics, n)


def test_wide_model_beats_majority(spark):
    n = q.wide_training_set(spark, data_dir(FOLDER)).count()
    check_metrics(q.train_wide_model(spark, data_dir(FOLDER)).first(), n)


def test_season_holdout(spark):
    m = q.season_holdout_evaluation(spark, data_dir(FOLDER)).first()
    check_metrics(m)
    assert m.test_rows > 0 and m.train_rows > m.test_rows


def test_reloaded_model_scores_identically(spark, difference_metrics):
    r = q.model_round_trip(spark, data_dir(FOLDER)).first()
    assert r.rows_scored == difference_metrics.test_rows
    assert r.max_abs_difference <= 1e-12


def test_calibration(spark, difference_metrics):
    bins = q.prediction_calibration(spark, data_dir(FOLDER)).collect()
    assert sum(b.rows for b in bins) == difference_metrics.test_rows
    for b in bins:
        assert 0 <= b.bin <= 9
        if b.rows >= 100:
            assert abs(b.mean_probability - b.observed_rate) <= 0.1


def test_predictions_cover_every_feature_row(spark, difference_metrics):
    path = data_dir(FOLDER)
    pred = q.predict_matchups(spark, path)
    assert pred.count() == q.matchup_features(spark, path).count()
    bad = pred.where(
        (F.col("probability") < 0)
        | (F.col("probability") > 1)
        | ((F.col("probability") > 0.5) & (F.col("predicted_winner") != F.col("team_1")))
        | ((F.col("probability") <= 0.5) & (F.col("predicted_winner") != F.col("team_2")))
        | (F.abs(F.greatest(F.col("probability"), 1 - F.col("probability")) - F.col("confidence")) > 1e-12)
    )
    assert bad.count() == 0


def test_saved_preprocessing_components(spark, difference_metrics):
    comps = {r.component: r.entries for r in q.fit_preprocessing(spark, data_dir(FOLDER)).collect()}
    vocab = q.build_vocabulary(spark, data_dir(FOLDER))
    counts = {r.column_name: r["count"] for r in vocab.groupBy("column_name").count().collect()}
    assert comps == {
        "team_vocabulary": counts["team"],
        "conference_vocabulary": counts["conference"],
        "normalizer": 28,
    }


def test_model_ready_rows(spark):
    path = data_dir(FOLDER)
    df = q.model_ready_dataset(spark, path)
    assert df.count() == q.difference_training_set(spark, path).count()
    assert df.where((F.size("team_1_vector") != 4) | (F.size("team_1_conference_vector") != 1)).count() == 0
    assert df.where(F.col("normalized_stats").isNotNull() & (F.size("normalized_stats") != 28)).count() == 0


def test_assembled_vectors_follow_the_width_profile(spark, difference_metrics):
    import math

    from pyspark.ml.functions import vector_to_array

    from courtside.columns import FEATURE_COLUMNS
    from courtside.model import training

    path = data_dir(FOLDER)
    saved = q.trained_difference_model(spark, path)
    widths = {r.column_name: r.width for r in spark.read.parquet(saved.table("widths")).collect()}
    moments = {r.feature: (r.mean, r.variance) for r in spark.read.parquet(saved.table("moments")).collect()}
    width = 28 + 2 * widths["team"] + 2 * widths["conference"]
    rows = q.assemble_feature_vector(spark, path).limit(50).collect()
    assert rows and all(len(r.features) == width for r in rows)
    # Every name has one to four words and every conference one.
    assert all(4 <= sum(r.features[28:]) <= 10 for r in rows)

    # One made-up row with every feature at 1.0 goes through the saved stages.
    cols = ", ".join(f"{f} double" for f in FEATURE_COLUMNS)
    one = spark.createDataFrame(
        [([2, 0, 0, 0], [1, 1, 0, 0], [2], [0], *[1.0] * 28)],
        f"t1_team_ids array<int>, t2_team_ids array<int>, t1_conference_ids array<int>, t2_conference_ids array<int>, {cols}",
    )
    model = training.load_pipeline(saved)
    prepared = one
    for stage in model.stages:
        prepared = stage.transform(prepared)
        if "_features" in prepared.columns:
            break
    vec = prepared.select(vector_to_array("_features").alias("v")).first().v
    for i, f in enumerate(FEATURE_COLUMNS):
        mean, var = moments[f]
        assert math.isclose(vec[i], (1.0 - mean) / max(math.sqrt(var), 1e-7), rel_tol=1e-9, abs_tol=1e-9)
    assert sum(vec[28:]) == 4  # ids that aren't padding


def test_inputs_follow_the_saved_vocabulary(spark, difference_metrics, scratch_dir):
    from courtside.model import training

    stats = q.team_season_rows(spark, data_dir(FOLDER))
    saved = q.trained_difference_model(spark, data_dir(FOLDER))
    other = training.SavedModel(scratch_dir)
    vocab = spark.read.parquet(saved.table("vocabulary"))
    vocab.withColumn("id", F.col("id") + 1).write.parquet(other.table("vocabulary"))
    ids = training.encoded(stats, saved).select(F.col("conference_ids")[0].alias("id")).agg(F.min("id")).first()[0]
    moved = training.encoded(stats, other).select(F.col("conference_ids")[0].alias("id")).agg(F.min("id")).first()[0]
    assert (ids, moved) == (2, 3)
