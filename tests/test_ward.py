import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators import ward
from kindred.operators import predict as P
from tests.brute import canonical, greedy_ward

W_POINTS = {1: (0.0, 0.0), 2: (0.0, 2.0), 3: (10.0, 0.0), 4: (10.0, 4.0), 5: (30.0, 1.0)}


def _points_df(spark, pts):
    return spark.createDataFrame([(int(k), [float(x) for x in v]) for k, v in pts.items()], "id long, features array<double>")


def test_greedy_kernel_matches_brute_force_with_ties():
    rng = np.random.default_rng(7)
    for trial in range(25):
        n = int(rng.integers(2, 25))
        x = rng.normal(size=(n, 3))
        if trial % 2 == 0:
            x = np.round(x)  # repeated points and equal distances
        ids = rng.permutation(10_000)[:n] + 100
        ia, ib = np.triu_indices(n, 1)
        s = ((x[ia] - x[ib]) ** 2).sum(1)
        got = ward.ward_greedy(ids, np.ones(n), np.zeros(n), np.zeros(n), ids[ia], ids[ib], s)
        expected = greedy_ward({int(i): x[k] for k, i in enumerate(ids)})
        assert canonical(zip(got.left_id, got.right_id, got.height, got["size"])) == canonical(expected)


def test_five_point_tree_and_cuts(spark):
    tree = ward.ward_dendrogram(_points_df(spark, W_POINTS)).collect()
    assert canonical([tuple(r) for r in tree]) == canonical(
        [(1, 2, 2.0, 2), (3, 4, 4.0, 2), (1, 3, 14.212670, 4), (1, 5, 31.629101, 5)]
    )
    tdf = spark.createDataFrame(tree)
    ids = spark.createDataFrame([(k,) for k in W_POINTS], "id long")
    at4 = {r["id"]: r["cluster_id"] for r in ward.cut_at(tdf, ids, 4.0).collect()}
    assert len(set(at4.values())) == 4  # the merge at exactly 4 is not made
    k3 = {r["id"]: r["cluster_id"] for r in ward.cut_many_k(tdf, ids, [3]).collect()}
    assert k3 == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


def test_distributed_rounds_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = {int(i): rng.normal(size=4) for i in rng.permutation(500)[:20] + 1000}
    pts[2000] = pts[min(pts)].copy()  # an exact duplicate
    tree = ward.ward_dendrogram(_points_df(spark, pts), local_cap=5, block_rows=8).collect()
    assert canonical([tuple(r) for r in tree]) == canonical(greedy_ward(pts))


def test_more_ties_than_a_task_may_hold(spark):
    pts = {i: np.array([1.0, 2.0]) for i in (3, 5, 8, 9, 11)}
    tree = ward.ward_dendrogram(_points_df(spark, pts), local_cap=3).collect()
    assert canonical([tuple(r) for r in tree]) == canonical(greedy_ward(pts))


def test_cut_by_pointer_jumping_equals_local_cut(spark):
    rng = np.random.default_rng(5)
    pts = {int(i): rng.normal(size=3) for i in range(1, 30)}
    tdf = spark.createDataFrame(ward.ward_dendrogram(_points_df(spark, pts)).collect())
    ids = spark.createDataFrame([(k,) for k in pts], "id long")
    local = {(r["k"], r["id"]): r["cluster_id"] for r in ward.cut_many_k(tdf, ids, [3, 8]).collect()}
    jumped = {(r["k"], r["id"]): r["cluster_id"] for r in ward.cut_many_k(tdf, ids, [3, 8], local_cap=2).collect()}
    assert local == jumped
    for k in (3, 8):
        assert len({v for (kk, _), v in local.items() if kk == k}) == k


def test_sparse_movie_tree_distributed_equals_local_and_dense(spark):
    # made-up ratings: 12 movies, 9 users, several movies without a shared rater
    rng = np.random.default_rng(11)
    rows = []
    for m in range(1, 13):
        for u in rng.choice(9, size=int(rng.integers(1, 5)), replace=False):
            rows.append((int(u) + 100, m, float(rng.integers(1, 11)) / 2))
    clean = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    local = P.movie_ward_dendrogram(clean).collect()
    spread = P.movie_ward_dendrogram(clean, local_cap=3).collect()
    assert canonical([tuple(r) for r in local]) == canonical([tuple(r) for r in spread])
    # dense check: standardized vectors over all users, zeros counted
    users = sorted({u for u, _, _ in rows})
    movies = sorted({m for _, m, _ in rows})
    mat = np.zeros((len(movies), len(users)))
    for u, m, r in rows:
        mat[movies.index(m), users.index(u)] = r
    mean, std = mat.mean(0), mat.std(0)
    z = np.where(std > 0, (mat - mean) / np.where(std > 0, std, 1), 0.0)
    expected = greedy_ward({m: z[i] for i, m in enumerate(movies)})
    assert canonical([tuple(r) for r in local]) == canonical(expected)


def test_threshold_stop_matches_full_tree_cut(spark):
    rng = np.random.default_rng(9)
    pts = {int(i): rng.normal(size=2) * 3 for i in range(1, 25)}
    full = ward.ward_dendrogram(_points_df(spark, pts)).collect()
    early = ward.ward_dendrogram(_points_df(spark, pts), max_height=2.5).collect()
    assert canonical([tuple(r) for r in early]) == canonical([tuple(r) for r in full if r["height"] < 2.5])
    heights = sorted(r["height"] for r in full)
    assert len(full) == len(pts) - 1 and heights == sorted(heights)
