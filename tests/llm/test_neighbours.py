import collections

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import neighbours


def test_neighbours_within_a_large_group_of_slightly_different_vectors(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 16))
    x[::3] = x[0] + rng.normal(size=(1000, 16)) * 1e-5
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id bigint, embedding array<float>")
    found = collections.defaultdict(set)
    settings = neighbours.CurveSettings(block=32)
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 30 == 0, k=20, settings=settings).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q, near in found.items():
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        hits += len(near & set(np.argsort(-scores)[:20].tolist()))
    assert len(found) == 100
    assert hits / 2000 >= 0.95


def test_only_the_highest_scores_and_their_ties_are_left_to_sort():
    scores = np.array([[3.0, 1.0, 3.0, 2.0, 2.0, 0.0], [0.0, 5.0, 4.0, 1.0, 2.0, 3.0]])
    row, column = neighbours.highest(scores, 3)
    assert list(zip(row.tolist(), column.tolist())) == [(0, 0), (0, 2), (0, 3), (0, 4), (1, 1), (1, 2), (1, 5)]
    assert len(neighbours.highest(scores, 9)[0]) == 12
