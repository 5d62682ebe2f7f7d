import math

import numpy as np
import pytest

from nftlens.llm import top_products as tp

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def brute_force(rows, k):
    """Scores with Python's whole numbers."""
    held = [(i, n, [math.floor(1024 * float(np.float32(x))) for x in v]) for n, (i, v) in enumerate(rows)
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, n, q in held:
        if i % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, m, v in held if m != n and len(v) == len(q))
            out += [(i, r, j, -s) for r, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, k=10):
    df = spark.createDataFrame([(i, v, 0, "made up") for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in tp.top_products(df, df.vec_id % 100 == 0, k).collect())


@pytest.fixture
def small_parts(monkeypatch):
    """Several slices, blocks and buckets on few vectors."""
    for name, value in (("SLICE_SIZE", 6_000), ("QUERY_SIZE", 50), ("BUCKET", 64), ("BLOCK", 3)):
        monkeypatch.setattr(tp, name, value)


def test_all_lengths_ties_and_copies(spark, small_parts):
    rng = np.random.default_rng(3)
    near = rng.normal(size=8)
    rows = [(i, (rng.normal(size=8) * 10 ** rng.uniform(-2, 2)).tolist()) for i in range(900)]
    rows += [(i, (near + rng.normal(size=8) * 0.02).tolist()) for i in range(900, 1300)]
    rows += [(i, [1.0] * 8) for i in range(1300, 1500)]  # equal scores
    rows += [(1500, near.tolist())] * 3  # one key and row three times
    assert search(spark, rows) == brute_force(rows, 10)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, []), (100, []), (6, [0.0, 0.0]),
            (200, [0.0, -0.0]), (7, [-3.0, 0.5]), (None, [9.0, 9.0]), (300, [1.0, 2.0, 3.0]), (8, [2e5, 1e5]), (400, [1.5e5, 1e5])]
    assert search(spark, rows, 3) == brute_force(rows, 3)
    assert search(spark, [(0, [1.0])]) == search(spark, []) == []


def test_coordinates_a_cosine_allows():
    rng = np.random.default_rng(4)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 3000, 3)))
    for q, v in zip(a, b):
        low, high = tp.coordinate_range(q[0], abs(float(q @ v)))
        assert low <= (v if q @ v >= 0 else -v)[0] <= high
