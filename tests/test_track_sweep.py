"""The cluster sweep, dependent dimensions, and spread of one vector, against NumPy."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.functions.vectors import row_std
from kindred.operators import features as FT
from kindred.plans import tracks


def test_sweep_measures_the_members_of_each_k(spark, data_root):
    pipeline = tracks.TrackPipeline(spark, f"{data_root}/sf0.001")
    vectors = {r.track_id: np.array(r.features) for r in pipeline.std_small.collect()}
    members: dict[tuple[int, int], list[np.ndarray]] = {}
    for r in pipeline.cuts(tracks.SWEEP_KS).collect():
        members.setdefault((r.k, r.cluster_id), []).append(vectors[r.track_id])
    sizes: dict[int, set[int]] = {}
    for (_, cluster), found in members.items():
        sizes.setdefault(cluster, set()).add(len(found))
    assert any(len(s) > 1 for s in sizes.values())  # some cluster splits and keeps its id
    rows = pipeline.sweep.collect()
    assert len(rows) == len(members)
    for r in rows:
        x = np.array(members[r.k, r.cluster_id])
        assert r.n == len(x)
        assert np.allclose(r.centroid, x.mean(0))
        assert r.radius == pytest.approx(np.linalg.norm(x - x.mean(0), axis=1).max(), abs=1e-9)
        assert r.diameter == pytest.approx(max(np.linalg.norm(x - p, axis=1).max() for p in x), abs=1e-9)


def test_dependent_dimensions_are_an_error():
    r = np.random.default_rng(2)
    for _ in range(20):
        x = r.normal(size=(300, 6))
        x[:, 5] = x[:, 0] * r.normal() + x[:, 1]
        with pytest.raises(ValueError, match="singular"):
            FT.precision_diagonal(np.cov(x, rowvar=False))


def test_row_std_takes_linear_time(spark):
    def seconds(length):
        rows = spark.range(200).select(F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.sin(i * F.col("id"))).alias("v")).cache()
        rows.count()
        began = time.time()
        got = rows.select("v", row_std("v").alias("s")).collect()
        assert all(r.s == pytest.approx(np.std(r.v), abs=1e-12) for r in got[:5])
        return time.time() - began

    seconds(10)
    assert seconds(4000) < 40 * max(seconds(400), 0.05)


def test_genre_purity_agrees_with_the_profile(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = tracks.cluster_genre_purity(spark, folder, ks=(8, 9)).collect()
    assert sorted(r.k for r in rows) == [8] * 8 + [9] * 9
    profile: dict[int, list] = {}
    for r in tracks.track_genre_profile(spark, folder).orderBy("cluster_id", "rank").collect():
        profile.setdefault(r.cluster_id, []).append(r)
    for r in rows:
        if r.k == 8:
            genres = profile.get(r.cluster_id)
            assert r.top_genre == (genres[0].genre if genres else None)
            assert r.n_labelled == sum(g.n for g in genres or ()) <= r.n_tracks
            assert r.purity == (pytest.approx(genres[0].n / r.n_labelled) if genres else None)
