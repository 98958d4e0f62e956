"""Win classifier: a feed-forward network, saved and applied as an MLlib pipeline.

The network has hidden layers of 128, 64 and 32 units and a two-class output
and is trained on cross-entropy. Its input vector concatenates the
standardized statistics with one encoding per text input (team 1, team 2,
conference 1, conference 2). A text input comes as its id array from the saved
vocabulary; each id that isn't padding is hashed, with its place, into the width
that the vocabulary's size gives. Standardization is a SQL stage of the same
pipeline, so the saved pipeline carries its own fitted moments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.model import network
from courtside.model.normalizer import MIN_STDDEV, complete
from courtside.model.vocabulary import CONFERENCE_WIDTH, PADDING_ID, TEAM_WIDTH

# Id array columns: their vocabulary and their length.
TEXT_INPUTS = {
    "t1_team_ids": ("team", TEAM_WIDTH),
    "t2_team_ids": ("team", TEAM_WIDTH),
    "t1_conference_ids": ("conference", CONFERENCE_WIDTH),
    "t2_conference_ids": ("conference", CONFERENCE_WIDTH),
}
HIDDEN_LAYERS = [128, 64, 32]
# Probabilities are clipped to this margin when the loss is measured.
LOSS_EPSILON = 1e-7


@dataclass
class TrainingConfig:
    epochs: int = 10
    seed: int = 105
    batch_rows: int = 256


def standardize_stage(features: list[str], state: dict[str, tuple[float, float]]) -> SQLTransformer:
    """SQL stage computing z_<i> = (x - mean) / max(sqrt(var), 1e-7) with the fitted moments."""
    exprs = []
    for i, f in enumerate(features):
        mean, var = state[f]
        scale = max((var or 0.0) ** 0.5, MIN_STDDEV)
        exprs.append(f"(CAST(`{f}` AS DOUBLE) - ({mean!r})) / ({scale!r}) AS `_z{i}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def text_id_stage() -> SQLTransformer:
    """SQL stage with one text column per place of each id array; padding becomes NULL."""
    exprs = [
        f"CAST(NULLIF(GET(`{c}`, {i}), {PADDING_ID}) AS STRING) AS `_{c}_{i}`"
        for c, (_, length) in TEXT_INPUTS.items()
        for i in range(length)
    ]
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def input_stages(
    features: list[str], state: dict[str, tuple[float, float]], widths: dict[str, int]
) -> list[Transformer]:
    """The stages that turn a row into the network's input vector."""
    hashers = [
        FeatureHasher(
            inputCols=[f"_{c}_{i}" for i in range(length)], outputCol=f"_h_{c}", numFeatures=int(widths[kind])
        )
        for c, (kind, length) in TEXT_INPUTS.items()
    ]
    assembler = VectorAssembler(
        inputCols=[f"_z{i}" for i in range(len(features))] + [f"_h_{c}" for c in TEXT_INPUTS],
        outputCol="_features",
        handleInvalid="keep",
    )
    return [standardize_stage(features, state), text_id_stage(), *hashers, assembler]


def network_model(
    spark: SparkSession, layers: list[int], weights: np.ndarray
) -> MultilayerPerceptronClassificationModel:
    """MLlib's model with these weights: a fit that starts from them and takes no step."""
    mlp = MultilayerPerceptronClassifier(
        featuresCol="_features",
        labelCol="label",
        layers=layers,
        initialWeights=Vectors.dense(weights.astype(float)),
        maxIter=0,
        probabilityCol="_probability",
        predictionCol="_prediction",
        rawPredictionCol="_raw",
    )
    return mlp.fit(spark.createDataFrame([(Vectors.sparse(layers[0], {}), 0.0)], ["_features", "label"]))


def fit(
    rows: DataFrame,
    count: int,
    features: list[str],
    state: dict[str, tuple[float, float]],
    widths: dict[str, int],
    config: TrainingConfig,
) -> PipelineModel:
    """The calibrated classifier trained on the ``count`` rows of ``rows``."""
    stages = input_stages(features, state, widths)
    layers = [len(features) + sum(int(widths[kind]) for kind, _ in TEXT_INPUTS.values()), *HIDDEN_LAYERS, 2]
    vectors = PipelineModel(stages).transform(network.task_shares(rows, count))
    inputs = vectors.select(*network.vector_entries("_features"), "label")
    inputs = inputs.persist(StorageLevel.DISK_ONLY)  # read in every pass
    weights = network.train(inputs, layers, config.epochs, config.seed, config.batch_rows)
    scaling = calibration(network.activations(inputs, layers, weights))
    inputs.unpersist()
    return PipelineModel([*stages, network_model(rows.sparkSession, layers, weights), scaling])


PROBABILITY_COLUMN = "_win_probability"


def calibration(outputs: DataFrame) -> LogisticRegressionModel:
    """The last stage, which rescales probabilities to the outcomes in ``outputs`` (outputs, label).

    A two-input logistic regression on the network's output activations (Platt
    scaling). The activations are computed once, not once per pass.
    """
    scaling = LogisticRegression(
        featuresCol="_raw",
        labelCol="label",
        probabilityCol=PROBABILITY_COLUMN,
        rawPredictionCol="_cal_raw",
        predictionCol="_cal_prediction",
        maxIter=10,
        regParam=0.0,
    )
    outputs = outputs.select(array_to_vector("outputs").alias("_raw"), "label").persist()
    last = scaling.fit(outputs)
    outputs.unpersist()
    return last


def win_probability(model: PipelineModel, rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with ``probability``: the model's chance that team 1 wins, NULL
    when a feature is NULL or NaN. Only the input columns are kept.

    The network's and the last stage's weights are applied to many rows at once.
    """
    keep = rows.columns
    *inputs, mlp, scaling = model.stages
    p = network.scaled_chance(
        "_features",
        mlp.getLayers(),
        mlp.weights.toArray(),
        scaling.coefficients.toArray(),
        scaling.intercept,
    )
    vectors = PipelineModel(inputs).transform(rows)
    return vectors.select(*keep, F.when(complete(features), p).alias("probability"))


def pick_winner(scored: DataFrame) -> DataFrame:
    """predicted_winner and confidence from ``probability`` (0.5 names team 2)."""
    p = F.col("probability")
    return scored.withColumn(
        "predicted_winner", F.when(p.isNull(), None).when(p > 0.5, F.col("team_1")).otherwise(F.col("team_2"))
    ).withColumn("confidence", F.when(p > 0.5, p).otherwise(1 - p))


def evaluation(scored: DataFrame) -> DataFrame:
    """One row: rows, majority_rate, test_loss (clipped cross-entropy), test_accuracy."""
    y = F.col("label")
    p = F.least(F.greatest(F.col("probability"), F.lit(LOSS_EPSILON)), F.lit(1 - LOSS_EPSILON))
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    correct = F.when((F.col("probability") > 0.5) == (y == 1.0), 1.0).otherwise(0.0)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(F.avg(y), 1 - F.avg(y)).alias("majority_rate"),
        F.avg(loss).alias("test_loss"),
        F.avg(correct).alias("test_accuracy"),
    )
