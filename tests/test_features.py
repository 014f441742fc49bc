import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators import assign as A
from kindred.operators import features as FT
from kindred.operators import quality as Q
from kindred.plans import tracks as TP


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "track_id long, features array<double>")


def test_scaling_two_points(spark):
    vec = _vectors(spark, [(1, (1, 5)), (2, (3, 5))])
    scaler = FT.fit_scaler(vec, 2)
    assert list(scaler["scale"]) == [1.0, 0.0]
    got = {r.track_id: r.features for r in FT.standardize(vec, scaler).collect()}
    assert got == {1: [-1.0, 0.0], 2: [1.0, 0.0]}


def test_validation_of_raw_rows(spark):
    # made-up feature rows: a NaN, an infinity, a null cell, a null id, copies and a conflict
    rows = [
        (1, 1.0, 2.0), (1, 1.0, 2.0),
        (2, float("nan"), 1.0),
        (3, float("inf"), 1.0), (3, 1.0, 1.0),
        (4, None, 1.0),
        (None, 1.0, 1.0),
        (5, 1.0, 1.0), (5, 1.0, 1.5),
    ]
    raw = spark.createDataFrame(rows, "track_id long, a_x_01 double, b_x_01 double")
    vecs = {r.track_id: r.features for r in FT.track_feature_vectors(raw, ["a_x_01", "b_x_01"]).collect()}
    assert vecs == {1: [1.0, 2.0], 3: [1.0, 1.0]}
    rep = {(r.track_id, r.reason): r.n_rows for r in FT.validate_track_features(raw, ["a_x_01", "b_x_01"]).collect()}
    assert rep == {(2, "bad_value"): 1, (3, "bad_value"): 1, (4, "bad_value"): 1, (None, "null_id"): 1,
                   (5, "conflicting_duplicate"): 2}
    assert sum(rep.values()) + 2 + 1 == len(rows)


def test_covariance_distance_gate_and_refresh(spark):
    pts = _vectors(spark, [(1, (2, 0)), (2, (-2, 0)), (3, (0, 1)), (4, (0, -1)), (5, (0, 0))])
    cov = FT.covariance_matrix(pts, 2)
    assert np.allclose(cov, np.diag([2.0, 0.5]))
    prec = FT.precision_diagonal(cov)
    assert np.allclose(prec, [0.5, 2.0])
    near = A.nearest_centroid(pts, [0, 1], [[2.0, 0.0], [-2.0, 0.0]], prec.tolist())
    got = {r.track_id: (r.cluster_id, r.distance) for r in near.collect()}
    assert got[3][0] == 0 and got[3][1] == pytest.approx(2.915476, abs=1e-6)
    assert got[5][1] == pytest.approx(2.828427, abs=1e-6)
    g6 = {r.track_id: r.cluster_id for r in A.outlier_gate(near, 6.0).collect()}
    assert g6 == {1: 0, 2: 1, 3: 0, 4: 0, 5: None}
    g5 = {r.track_id: r.cluster_id for r in A.outlier_gate(near, 5.0).collect()}
    assert g5 == {1: 0, 2: 1, 3: None, 4: None, 5: None}
    fresh = {r.cluster_id: (r.n, r.centroid) for r in A.refresh_centroids(A.outlier_gate(near, 6.0), [0, 1, 7]).collect()}
    assert fresh[0][0] == 3 and fresh[0][1] == pytest.approx([2 / 3, 0.0])
    assert fresh[1] == (1, [-2.0, 0.0]) and fresh[7] == (0, None)


def test_singular_covariance_is_an_error():
    with pytest.raises(ValueError, match="singular"):
        FT.precision_diagonal(np.array([[1.0, 0.0], [0.0, 0.0]]), ["a", "b"])


def test_cluster_metrics_and_mean_density(spark):
    pts = spark.createDataFrame(
        [(1, 1, [0.0, 0.0]), (1, 2, [0.0, 2.0]), (3, 3, [10.0, 0.0]), (3, 4, [10.0, 4.0]), (5, 5, [30.0, 1.0])],
        "cluster_id long, id long, features array<double>",
    )
    m = {r.cluster_id: r for r in Q.cluster_metrics(pts, ["cluster_id"], "cluster_id long", block_rows=1).collect()}
    assert (m[1].radius, m[1].diameter, m[1].density_r, m[1].density_d) == (1.0, 2.0, 2.0, 0.5)
    assert (m[3].radius, m[3].diameter, m[3].density_r, m[3].density_d) == (2.0, 4.0, 0.5, 0.125)
    assert m[5].radius == 0.0 and math.isinf(m[5].density_r) and math.isinf(m[5].density_d)
    metrics = Q.cluster_metrics(pts, ["cluster_id"], "cluster_id long").withColumn("k", F.lit(3))
    mean = Q.mean_density(metrics, ["k"]).first()
    assert (mean.mean_density_r, mean.mean_density_d) == (1.25, 0.3125)
    approx = {r.cluster_id: r.diameter_estimate for r in Q.approx_diameter(pts, ["cluster_id"], "cluster_id long").collect()}
    assert approx == {1: 2.0, 3: 4.0, 5: 0.0}


def test_genre_profile_ranks(spark, monkeypatch):
    rows = [(1, 0, "Rock"), (2, 0, "Pop"), (3, 0, "Rock"), (4, 0, "Folk"), (5, 0, None), (6, None, "Jazz")]
    assigned = spark.createDataFrame(rows, "track_id long, cluster_id long, genre string")
    counts = (assigned.where(F.col("cluster_id").isNotNull() & F.col("genre").isNotNull())
              .groupBy("cluster_id", "genre").agg(F.count(F.lit(1)).alias("n")))
    monkeypatch.setattr(TP, "cluster_genre_counts", lambda spark, d: counts)
    got = sorted(tuple(r) for r in TP.track_genre_profile(spark, "unused").collect())
    assert got == [(0, "Folk", 1, 2), (0, "Pop", 1, 3), (0, "Rock", 2, 1)]


def test_approx_diameter_bounds_on_random_groups(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), i, [float(v) for v in rng.normal(size=3) * (g + 1)]) for i, g in enumerate(rng.integers(0, 4, 120))]
    pts = spark.createDataFrame(rows, "g long, id long, features array<double>")
    exact = {r.g: r.diameter for r in Q.cluster_diameter(pts, ["g"], "g long", block_rows=16).collect()}
    approx = {r.g: r.diameter_estimate for r in Q.approx_diameter(pts, ["g"], "g long", block_rows=16).collect()}
    for g, d in exact.items():
        brute = max(np.linalg.norm(np.array(a[2]) - np.array(b[2])) for a in rows for b in rows if a[0] == g == b[0])
        assert d == pytest.approx(brute)
        assert 0.95 * d - 1e-9 <= approx[g] <= d + 1e-9


def test_diameter_compares_few_pairs_of_large_groups(spark):
    """Made-up groups of many blocks: uneven distances, one point repeated, and a single point."""
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(3_000, 6)) * rng.lognormal(sigma=0.7, size=(3_000, 1))
    groups = {"uneven": spread, "equal": np.ones((500, 6)), "one": np.ones((1, 6))}
    rows = [(g, i, x.tolist()) for g, points in groups.items() for i, x in enumerate(points)]
    points = spark.createDataFrame(rows, "g string, id long, features array<double>").repartition(4)
    largest = max(np.linalg.norm(spread - x, axis=1).max() for x in spread)
    for ratio, most in ((1.0, 0.05), (0.95, 0.04)):
        found = {r.g: r for r in Q.cluster_extents(points, ["g"], "g string", ratio, block_rows=100).collect()}
        assert {g: r.n for g, r in found.items()} == {g: len(x) for g, x in groups.items()}
        assert ratio * largest - 1e-9 <= found["uneven"].diameter <= largest + 1e-9
        assert found["equal"].diameter == found["one"].diameter == 0
        assert found["uneven"].compared < most * len(spread) ** 2 / 2
