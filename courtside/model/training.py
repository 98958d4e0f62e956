"""Training jobs: fit preprocessing, split, train, save, reload and evaluate.

The prepared rows are cut from their lineage once (checkpointed to the shared
folder) before training, so the joins behind them run once instead of once
per optimizer pass, and the random split stays fixed for every later reader.
Everything a later scoring job needs (pipeline, vocabularies, moments, widths,
test rows, metrics) is saved together in one folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.model import classifier, normalizer, vocabulary
from courtside.operators.sampling import random_split_column
from courtside.plans import fs
from courtside.storage import cut_lineage, fresh_name


@dataclass
class SavedModel:
    """Paths of one trained model and its preprocessing state."""

    root: str

    @property
    def pipeline(self) -> str:
        return f"{self.root}/pipeline"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def is_complete(spark: SparkSession, saved: SavedModel) -> bool:
    return fs.exists(spark, saved.table("metrics") + "/_SUCCESS")


def new_run(base: str) -> SavedModel:
    """A fresh folder for one training run under ``base``."""
    return SavedModel(f"{base}/{fresh_name('run-')}")


def latest_complete_run(spark: SparkSession, base: str) -> SavedModel | None:
    """The newest run under ``base`` that finished saving its metrics."""
    for name in sorted(fs.child_names(spark, base), reverse=True):
        if name.startswith("run-"):
            saved = SavedModel(f"{base}/{name}")
            if is_complete(spark, saved):
                return saved
    return None


def save_vocabulary(stats: DataFrame, saved: SavedModel) -> None:
    vocabulary.build_vocabulary(stats).write.parquet(saved.table("vocabulary"))


def encoded(stats: DataFrame, saved: SavedModel) -> DataFrame:
    """``stats`` with its texts as ids of the model's saved vocabulary. Training
    and scoring both build their rows from this."""
    return vocabulary.with_text_ids(stats, stats.sparkSession.read.parquet(saved.table("vocabulary")))


def prepare(rows: DataFrame, features: list[str], label: str = "team_1_won") -> DataFrame:
    """Rows with a numeric label and a ``usable`` flag (label and all features present)."""
    return rows.withColumn("label", F.col(label).cast("double")).withColumn(
        "usable", F.col("label").isNotNull() & normalizer.complete(features)
    )


def train_and_save(
    rows_from: Callable[[DataFrame], DataFrame],
    stats: DataFrame,
    features: list[str],
    saved: SavedModel,
    split: F.Column | None = None,
    config: classifier.TrainingConfig | None = None,
    rival_features: list[str] = (),
) -> DataFrame:
    """Train on what ``rows_from`` makes of the encoded ``stats`` (rows with
    ``team_1_won``), save everything, reload the saved pipeline and evaluate it on
    the test rows. Returns the one-row metrics.

    ``split`` decides train/test per row; by default 20% test at random, seed 105.
    Rows must have all ``rival_features`` too, which stay with the test rows, so
    that a model of those can be measured on the same rows.
    """
    spark = stats.sparkSession
    config = config or classifier.TrainingConfig()
    split = split if split is not None else random_split_column(0.2, config.seed)
    stats = cut_lineage(stats)  # cleaned once for the vocabulary and the rows
    save_vocabulary(stats, saved)
    numbers = [*features, *rival_features]
    keep = [*classifier.TEXT_INPUTS, *numbers, "team_1_won"]
    prepared = prepare(rows_from(encoded(stats, saved)).withColumn("split", split).select(*keep, "split"), numbers)
    prepared = cut_lineage(prepared)
    counts = {
        r["k"]: r["n"]
        for r in prepared.groupBy(
            F.when(~F.col("usable"), "skipped").otherwise(F.col("split")).alias("k")
        )
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    usable = prepared.where("usable")
    train = usable.where(F.col("split") == "train").drop("split", "usable")
    test = usable.where(F.col("split") == "test").drop("split", "usable")

    moments = normalizer.moments(train, features)  # test rows never inform them
    widths = vocabulary.width_profile(spark.read.parquet(saved.table("vocabulary")))
    state = normalizer.collect_moments(moments)
    width_map = {r["column_name"]: r["width"] for r in widths.collect()}
    for kind in ("team", "conference"):
        width_map.setdefault(kind, 1)

    model = classifier.fit(train, counts.get("train", 0), features, state, width_map, config)

    model.write().save(saved.pipeline)
    moments.write.parquet(saved.table("moments"))
    widths.write.parquet(saved.table("widths"))
    trained = classifier.win_probability(model, test, features)
    trained.withColumnRenamed("probability", "trained_probability").write.parquet(saved.table("test_rows"))

    reloaded = PipelineModel.load(saved.pipeline)
    test_saved = spark.read.parquet(saved.table("test_rows"))
    ev = classifier.evaluation(classifier.win_probability(reloaded, test_saved, features))
    metrics = ev.select(
        F.lit(counts.get("train", 0)).cast("bigint").alias("train_rows"),
        F.col("rows").cast("bigint").alias("test_rows"),
        F.lit(counts.get("skipped", 0)).cast("bigint").alias("skipped_rows"),
        "majority_rate",
        "test_loss",
        "test_accuracy",
    )
    metrics.write.parquet(saved.table("metrics"))
    return spark.read.parquet(saved.table("metrics"))


def load_pipeline(saved: SavedModel) -> PipelineModel:
    return PipelineModel.load(saved.pipeline)


def test_rows(spark: SparkSession, saved: SavedModel) -> DataFrame:
    return spark.read.parquet(saved.table("test_rows"))


def model_ready(rows: DataFrame, features: list[str], state: dict[str, tuple[float, float]]) -> DataFrame:
    """Model input per row built from encoded statistics: id arrays for both teams
    and conferences, the standardized feature array and a numeric label."""
    return rows.select(
        "team_1",
        "team_2",
        F.col("t1_team_ids").alias("team_1_vector"),
        F.col("t2_team_ids").alias("team_2_vector"),
        F.col("t1_conference_ids").alias("team_1_conference_vector"),
        F.col("t2_conference_ids").alias("team_2_conference_vector"),
        normalizer.normalized_array(features, state).alias("normalized_stats"),
        F.col("team_1_won").cast("double").alias("label"),
    )
