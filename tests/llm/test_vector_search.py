"""Nearest vectors against an exact search."""

import numpy as np
from pyspark.sql import functions as F

from courtside.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, vector array<float>"


def exact(rows, queries, nearest=10):
    ids = np.array([i for i, _ in rows])
    all_ = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    out = {}
    for q in queries:
        away = np.sqrt(((all_ - all_[ids == q][0]) ** 2).sum(1))
        order = [k for k in np.lexsort((ids, away)) if ids[k] != q][:nearest]
        out[q] = [(int(ids[k]), float(away[k])) for k in order]
    return out


def by_query(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 32)) * 2
    points = centres[rng.integers(0, 30, 4000)] + rng.normal(size=(4000, 32))
    points[100:400] = points[100]  # one vector many times: ties
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    odd = [(9000, None), (9100, [0.0] * 32), (9200, [None] * 32), (9300, [float("nan")] * 32), (9400, [1.0] * 3), (9500, [])]
    frame = spark.createDataFrame(rows + odd, SCHEMA)
    found = by_query(nearest_vectors(frame, F.col("vec_id") % 100 == 0, block=1000, query_block=16))
    wanted = exact(rows, range(0, 4000, 100))
    assert found.keys() == wanted.keys()
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.9 * 10 * len(wanted)
    assert found[100] == wanted[100]
    scores = {q: dict(exact(rows, [q], nearest=4000)[q]) for q in (0, 700)}
    assert all(abs(scores[q][v] - s) < 1e-12 for q in scores for v, s in found[q])


def test_few_and_no_vectors(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [1.0, 1.0])], SCHEMA)
    assert by_query(nearest_vectors(three, F.col("vec_id") == 0)) == {0: [(2, 1.0), (1, 5**0.5)]}
    assert by_query(nearest_vectors(three.where("vec_id = 0"), F.col("vec_id") == 0)) == {}
    assert by_query(nearest_vectors(three.where("vec_id > 5"), F.col("vec_id") == 0)) == {}
    assert by_query(nearest_vectors(three, F.col("vec_id") == 77)) == {}
