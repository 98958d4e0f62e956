"""Training of a feed-forward network, one distributed pass over the rows at a time.

In a pass, every task starts from the same weights and improves them on small batches
of its own rows (Adam, cross-entropy); then the weights of all tasks are averaged. A
task holds one batch of rows and one set of weights, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNING_RATE = 0.003
# Adam's decay of the mean gradient and of the mean squared gradient.
GRADIENT_DECAY, SQUARE_DECAY = 0.9, 0.999
# Fewer rows than this aren't worth a task of their own.
TASK_ROWS = 50_000
# Batches whose inputs are laid out together, so that the weights they use are looked up once.
LAID_OUT_BATCHES = 8
# Rows that are scored together.
SCORED_ROWS = 1024


def vector_entries(vector: str) -> tuple[Column, Column]:
    """The places and the amounts of a vector column's entries."""
    entries = F.unwrap_udt(vector)
    places = F.coalesce(entries["indices"], F.sequence(F.lit(0), F.size(entries["values"]) - 1))
    return places.alias("places"), entries["values"].cast("array<float>").alias("amounts")


def layer_views(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each layer's matrix and offsets as views of one array, in MLlib's order."""
    views, at = [], 0
    for wide, narrow in zip(layers, layers[1:]):
        end = at + wide * narrow
        views.append((weights[at:end].reshape(wide, narrow), weights[end : end + narrow]))
        at = end + narrow
    return views


def weight_count(layers: list[int]) -> int:
    return sum((wide + 1) * narrow for wide, narrow in zip(layers, layers[1:]))


def first_weights(layers: list[int], seed: int) -> np.ndarray:
    weights, rng = np.zeros(weight_count(layers), dtype=np.float32), np.random.default_rng(seed)
    for matrix, _ in layer_views(weights, layers):
        bound = (6 / sum(matrix.shape)) ** 0.5
        matrix[:] = rng.uniform(-bound, bound, matrix.shape)
    return weights


def layer_outputs(inputs: np.ndarray, views: list) -> list[np.ndarray]:
    """The inputs, each hidden layer's sigmoid outputs and the last layer's activations."""
    outputs = [inputs]
    for matrix, offsets in views[:-1]:
        outputs.append(1 / (1 + np.exp(-np.clip(outputs[-1] @ matrix + offsets, -60, 60))))
    matrix, offsets = views[-1]
    return [*outputs, outputs[-1] @ matrix + offsets]


def gradient(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, layers: list[int]) -> np.ndarray:
    """How the mean cross-entropy of a batch changes with each weight."""
    views, found = layer_views(weights, layers), np.empty_like(weights)
    *outputs, last = layer_outputs(inputs, views)
    chances = np.exp(last - last.max(1, keepdims=True))
    error = chances / chances.sum(1, keepdims=True)
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    for n, (by_weight, by_offset) in reversed(list(enumerate(layer_views(found, layers)))):
        by_weight[:] = outputs[n].T @ error
        by_offset[:] = error.sum(0)
        if n:
            error = error @ views[n][0].T * outputs[n] * (1 - outputs[n])
    return found


def used_part(places: pa.ListArray, amounts: pa.ListArray, layers: list[int]) -> tuple[np.ndarray, list[int], np.ndarray]:
    """What some rows use of the network: their inputs at the places that occur, the layers
    of a network of these places only, and where its weights stand in the whole one's.

    Thus the work doesn't grow with the width that large vocabularies need.
    """
    place = places.flatten().to_numpy()
    occurs = np.bincount(place, minlength=layers[0]) > 0
    used, column = np.flatnonzero(occurs), (np.cumsum(occurs) - 1)[place]
    inputs = np.zeros((len(places), len(used)), dtype=np.float32)
    row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    inputs[row, column] = amounts.flatten().to_numpy()
    own = [len(used), *layers[1:]]
    rest = np.arange(layers[0] * layers[1], weight_count(layers))
    first = used[:, None].astype(np.int64) * layers[1] + np.arange(layers[1])
    return inputs, own, np.concatenate([first.ravel(), rest])


def last_activations(places: pa.ListArray, amounts: pa.ListArray, layers: list[int], weights: np.ndarray) -> np.ndarray:
    """The last layer's activations, one row of the result for each row."""
    found = [np.zeros((0, layers[-1]))]
    for at in range(0, len(places), SCORED_ROWS):
        inputs, own, which = used_part(places.slice(at, SCORED_ROWS), amounts.slice(at, SCORED_ROWS), layers)
        found.append(layer_outputs(inputs.astype(float), layer_views(weights[which], own))[-1])
    return np.concatenate(found)


def train(rows: DataFrame, layers: list[int], passes: int, seed: int, batch_rows: int) -> np.ndarray:
    """The weights after ``passes`` over ``rows`` (places, amounts, label), which should be persisted."""
    weights = first_weights(layers, seed)
    for turn in range(passes):
        start, rate = weights, LEARNING_RATE * (1 - turn / passes)

        def improved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, rng = start.copy(), np.random.default_rng(seed + turn)
            mean, square = np.zeros_like(own), np.zeros_like(own)
            steps = seen = 0
            for batch in batches:
                batch = batch.take(pa.array(rng.permutation(batch.num_rows)))
                for at in range(0, batch.num_rows, LAID_OUT_BATCHES * batch_rows):
                    some = batch.slice(at, LAID_OUT_BATCHES * batch_rows)
                    inputs, part, which = used_part(some.column("places"), some.column("amounts"), layers)
                    labels = some.column("label").to_numpy().astype(int)
                    w, m, s = own[which], mean[which], square[which]
                    for i in range(0, len(labels), batch_rows):
                        change = gradient(inputs[i : i + batch_rows], labels[i : i + batch_rows], w, part)
                        steps += 1
                        m += (1 - GRADIENT_DECAY) * (change - m)
                        s += (1 - SQUARE_DECAY) * (change * change - s)
                        scale = np.sqrt(s / (1 - SQUARE_DECAY**steps)) + 1e-8
                        w -= rate / (1 - GRADIENT_DECAY**steps) * m / scale
                    own[which], mean[which], square[which] = w, m, s
                seen += batch.num_rows
            if seen:
                yield pa.RecordBatch.from_pydict({"weights": [own.tobytes()], "seen": [seen]})

        found = rows.mapInArrow(improved, "weights binary, seen long").collect()  # one row per task
        if found:
            tasks = np.stack([np.frombuffer(r["weights"], dtype=np.float32) for r in found])
            weights = np.average(tasks, axis=0, weights=[r["seen"] for r in found]).astype(np.float32)
    return weights


def activations(rows: DataFrame, layers: list[int], weights: np.ndarray) -> DataFrame:
    """(outputs, label): the last layer's activations for every row."""

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = last_activations(batch.column("places"), batch.column("amounts"), layers, weights)
            starts = np.arange(len(last) + 1, dtype=np.int32) * last.shape[1]
            outputs = pa.ListArray.from_arrays(starts, last.ravel())
            yield pa.RecordBatch.from_pydict({"outputs": outputs, "label": batch.column("label")})

    return rows.mapInArrow(applied, "outputs array<double>, label double")


def scaled_chance(vector: str, layers: list[int], weights: np.ndarray, factors: np.ndarray, offset: float) -> Column:
    """The chance of the second class for an input vector: the logistic function of the last
    layer's activations times ``factors`` plus ``offset``. Rounded to nine places, as the last
    bits depend on which rows are computed together."""

    @F.arrow_udf("double")
    def chance(places: pa.Array, amounts: pa.Array) -> pa.Array:
        last = last_activations(places, amounts, layers, weights)
        return pa.array(np.round(1 / (1 + np.exp(-np.clip(last @ factors + offset, -700, 700))), 9))

    return chance(*vector_entries(vector))


def task_shares(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` in as many partitions as the cluster has cores, or fewer if there are few rows."""
    tasks = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, count // TASK_ROWS))
    return rows.coalesce(tasks) if rows.rdd.getNumPartitions() >= tasks else rows.repartition(tasks)
