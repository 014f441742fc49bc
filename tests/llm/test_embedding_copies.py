"""Near copies of vectors against all pairs in NumPy. All vectors are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.llm import embedding_copies


def brute(rows, least=0.98):
    """(links, component) of every row by comparing all pairs."""
    usable = lambda v: v is not None and len(v) and all(c is not None and np.isfinite(c) for c in v) and any(v)
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if usable(v) else None for _, v, _ in rows]
    near = [[j for j, y in enumerate(unit) if j != i and x is not None and y is not None and len(x) == len(y) and rows[i][2] is not None and rows[i][2] == rows[j][2] and x @ y >= least] for i, x in enumerate(unit)]
    low = [r[0] for r in rows]
    for _ in rows:
        low = [min([low[i], *(low[j] for j in near[i])]) for i in range(len(rows))]
    return sorted((r[0], len(n), c) for r, n, c in zip(rows, near, low))


@pytest.mark.parametrize("undivided,block", [(2000, 4000), (20, 4000), (20, 7)])
def test_links_equal_all_pairs(spark, monkeypatch, undivided, block):
    monkeypatch.setattr(embedding_copies, "UNDIVIDED", undivided)
    monkeypatch.setattr(embedding_copies, "PER_CELL", 5)
    monkeypatch.setattr(embedding_copies, "BLOCK", block)
    monkeypatch.setattr(embedding_copies, "TILE", 11)
    r = np.random.default_rng(2)
    points = [*r.normal(size=(150, 5))]
    crowd = r.normal(size=5)
    points += [crowd + r.normal(size=5) * 0.12 * np.linalg.norm(crowd) / 5**0.5 for _ in range(60)]
    points += [crowd] * 20 + [crowd * 3, crowd * 1e-160]
    rows = [(int(i) * 2 + 1, p.tolist(), int(i % 2) if i % 7 else None) for i, p in zip(r.permutation(len(points)), points)]
    rows += [(1000, None, 0), (1001, [], 0), (1002, [0.0] * 5, 0), (1003, [1.0, None, 0.0, 0.0, 0.0], 0), (1004, [float("nan")] * 5, 0), (1005, [float("inf")] * 5, 1)]
    rows += [(1006, [1.0, 0.0], 0), (1007, [2.0, 0.0], 0), rows[3]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3).withColumn("node", F.lit(0))
    assert sorted(map(tuple, embedding_copies.near_copy_links(frame).collect())) == brute(rows)


def test_visits_reach_every_close_pair():
    r = np.random.default_rng(4)
    x = r.normal(size=(600, 3))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    pivots = embedding_copies.choose_pivots(x, 12, 0.4)
    row, cell, home = embedding_copies.cells_of(x, pivots, 0.2)
    cells = [set(cell[row == i]) for i in range(len(x))]
    homes = cell[home]
    i, j = embedding_copies.linked(x, x, 0.98)
    assert all(min(homes[a], homes[b]) in cells[a] & cells[b] for a, b in zip(i, j))
    assert len(row) < 0.6 * len(x) * len(pivots)


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_copies.near_copy_links(frame).collect() == []
