import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from kindred.plans import tracks


def brute(points, k):
    """The k nearest others of every point: (id, rank, neighbour)."""
    ids = sorted(points)
    x = np.array([points[i] for i in ids], float)
    out = {}
    for i, v in zip(ids, x):
        d = np.sqrt(((x - v) ** 2).sum(1))
        out[i] = sorted((float(e), j) for e, j in zip(d, ids) if j != i)[:k]
    return out


def test_similar_tracks(spark, data_root):
    folder = f"{data_root}/sf0.001"
    points = {r.track_id: r.features for r in tracks.standardized_features(spark, folder).where(F.col("scope") == "all").collect()}
    expected = brute(points, 10)
    rows = tracks.similar_tracks(spark, folder).collect()
    assert len(rows) == 10 * len(points)
    assert {(r.track_id, r["rank"], r.neighbour_id) for r in rows} == {(i, n + 1, j) for i, near in expected.items() for n, (_, j) in enumerate(near)}
