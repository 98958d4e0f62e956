"""The network's distributed training and scoring against plain versions of both."""

import random

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from courtside.model import network
from courtside.model.classifier import network_model


def test_gradient_is_the_slope_of_the_loss():
    layers, rng = [5, 4, 3, 2], np.random.default_rng(1)
    weights = network.first_weights(layers, 1).astype(float)
    inputs, labels = rng.normal(size=(7, 5)), rng.integers(0, 2, 7)

    def loss(w):
        last = network.layer_outputs(inputs, network.layer_views(w, layers))[-1]
        return np.mean(np.log(np.exp(last).sum(1)) - last[np.arange(7), labels])

    steps = np.eye(len(weights)) * 1e-5
    slopes = [(loss(weights + step) - loss(weights - step)) / 2e-5 for step in steps]
    assert np.allclose(network.gradient(inputs, labels, weights, layers), slopes, atol=1e-7)


def test_tasks_learn_together_and_score_as_the_saved_model(spark):
    rng, rows = random.Random(1), []
    for _ in range(6000):
        x = [rng.gauss(0, 1) for _ in range(3)]
        rows.append((Vectors.dense(x) if rng.random() < 0.5 else Vectors.sparse(3, [0, 1, 2], x), float(x[0] > x[1])))
    table = spark.createDataFrame(rows, ["_features", "label"]).repartition(4)
    layers = [3, 8, 8, 2]
    weights = network.train(table.select(*network.vector_entries("_features"), "label"), layers, 10, 1, 32)
    own = network.scaled_chance("_features", layers, weights, np.array([-1.0, 1.0]), 0.0)
    scored = network_model(spark, layers, weights).transform(table.withColumn("own", own))
    found = scored.select("label", "own", vector_to_array("_probability")[1].alias("saved")).collect()
    assert len(found) == 6000
    assert max(abs(r.own - r.saved) for r in found) < 1e-5
    assert np.mean([(r.own > 0.5) == (r.label == 1) for r in found]) > 0.95
