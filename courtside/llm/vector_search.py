"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by its own centroids; the pair of nearest
centroids is the vector's cell. A query visits cells in order of the summed
distance of its halves to the two centroids, taken from a heap that holds only
the frontier, until the visited cells hold enough vectors. Those are reranked by
exact distance.

How many are enough is measured: on the sample that the centroids are fitted on,
the share of vectors to visit is raised until the target recall is met.

Queries and vectors meet in blocks of bounded size; each pair of blocks is one
task's matrix product and returns only the nearest of each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table
from courtside.storage import cut_lineage

NEAREST = "query_id long, vec_id long, score double"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit_centroids(points: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """k-means from evenly spaced starting points."""
    centroids = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(passes):
        nearest = squared_distances(points, centroids).argmin(1)
        for c in np.unique(nearest):
            centroids[c] = points[nearest == c].mean(0)
    return centroids


class MultiIndex:
    """Two sets of centroids, and how many vectors each pair of them holds."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        self.first = fit_centroids(sample[:, : self.half], k)
        self.second = fit_centroids(sample[:, self.half :], k)
        self.counts = np.bincount(self.cells(sample), minlength=len(self.first) * len(self.second))

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            squared_distances(vectors[:, : self.half], self.first),
            squared_distances(vectors[:, self.half :], self.second),
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, two = self.distances(vectors)
        return one.argmin(1) * len(self.second) + two.argmin(1)

    def visited(self, one: np.ndarray, two: np.ndarray, enough: float) -> list[int]:
        """Cells by summed distance until they hold ``enough`` vectors."""
        by_one, by_two = one.argsort(), two.argsort()
        heap, reached, cells, held = [(one[by_one[0]] + two[by_two[0]], 0, 0)], {(0, 0)}, [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cells.append(int(by_one[i] * len(two) + by_two[j]))
            held += self.counts[cells[-1]]
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(one) and y < len(two) and (x, y) not in reached:
                    reached.add((x, y))
                    heapq.heappush(heap, (one[by_one[x]] + two[by_two[y]], x, y))
        return cells

    def share_for(self, sample: np.ndarray, recall: float, nearest: int) -> float:
        """The least share of vectors to visit that finds ``recall`` of the nearest."""
        cells = self.cells(sample)
        queries = sample[:: max(1, len(sample) // 200)]
        away = squared_distances(queries, sample)
        wanted = away.argsort(1)[:, 1 : nearest + 1]
        needed = []
        for q, (one, two) in enumerate(zip(*self.distances(queries))):
            order = np.array(self.visited(one, two, np.inf))
            held_before = np.zeros(len(self.counts))
            held_before[order] = np.cumsum(self.counts[order]) - self.counts[order]
            needed.extend(held_before[cells[wanted[q]]])
        return float(np.quantile(needed, recall) + 1) / len(sample) if needed else 1.0


def nearest_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The nearest vectors of one block among the cells that each query visits."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, cells = vectors["vec_id"].to_numpy(), vectors["cell"].to_numpy()
    there = np.stack(vectors["vector"].to_numpy()).astype(float)
    asked = np.stack(queries["vector"].to_numpy()).astype(float)
    away = squared_distances(asked, there)
    slack = 1e-9 * ((asked * asked).sum(1) + (there * there).sum(1).max())
    found = []
    for q, (query_id, visited) in enumerate(zip(queries["vec_id"], queries["visited"])):
        bits = np.unpackbits(np.frombuffer(visited, dtype=np.uint8))
        may = np.flatnonzero(bits[cells].astype(bool) & (ids != query_id))
        if len(may) > nearest:  # keep ties with the last, then measure exactly
            last = np.partition(away[q, may], nearest - 1)[nearest - 1]
            may = may[away[q, may] <= last + slack[q]]
        score = np.sqrt(((there[may] - asked[q]) ** 2).sum(1))
        best = np.lexsort((ids[may], score))[:nearest]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[may][best], "score": score[best]}))
    return pd.concat(found)


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    nearest: int = 10,
    centroids: int = 64,
    sample_rows: int = 8192,
    recall: float = 0.97,
    block: int = 8192,
    query_block: int = 1024,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest other vectors.

    ``vectors`` has (vec_id, vector). The index is fitted on ``sample_rows``
    vectors, chosen by a hash of their ids, and holds every vector. ``score`` is
    the Euclidean distance; ties go to the smaller id. Unusable vectors, and
    those whose length differs from the commonest, take part in nothing.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("vector"))).select("vec_id", F.col("vector").cast("array<double>"))
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("vector") == lengths["n"])
    chosen = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    sample = np.stack(chosen["vector"].to_numpy())
    index = MultiIndex(sample, centroids)
    share = index.share_for(sample, recall, nearest)
    fitted = spark.sparkContext.broadcast(index)

    @F.pandas_udf("int")
    def cell(points: pd.Series) -> pd.Series:
        return pd.Series(fitted.value.cells(np.stack(points.to_numpy())) if len(points) else [], dtype="int32")

    placed = cut_lineage(good.withColumn("cell", cell("vector")))
    counts = np.zeros(len(index.counts), dtype=np.int64)  # one number per cell, whatever the table's size
    for row in placed.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    total = int(counts.sum())
    enough = max(share * total, nearest + 1)
    held = spark.sparkContext.broadcast(counts)

    @F.pandas_udf("binary")
    def visited(points: pd.Series) -> pd.Series:
        index = fitted.value
        index.counts = held.value
        rows = []
        for one, two in zip(*index.distances(np.stack(points.to_numpy()))):
            bits = np.zeros(len(index.counts), dtype=bool)
            bits[index.visited(one, two, enough)] = True
            rows.append(np.packbits(bits).tobytes())
        return pd.Series(rows, dtype="object")

    blocks = -(-total // block)
    queries = placed.where(is_query).withColumn("visited", visited("vector"))
    query_blocks = max(1, -(-placed.where(is_query).count() // query_block))

    def spread(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    there = spread(placed, "block", blocks, "query_block", query_blocks)
    asked = spread(queries, "query_block", query_blocks, "block", blocks)
    met = (
        asked.groupBy("query_block", "block")
        .cogroup(there.groupBy("query_block", "block"))
        .applyInPandas(lambda q, v: nearest_in_block(q, v, nearest), NEAREST)
    )
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", ranked).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of each whose id is divisible by ``every``."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(rows, F.col("vec_id") % every == 0)
