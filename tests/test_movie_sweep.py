import numpy as np
import pytest

from kindred.operators.sparse_quality import sparse_extents
from kindred.plans import movies


def test_extents_of_sparse_clusters(spark):
    # made-up vectors: equal ones, some that share nothing, and one alone
    r = np.random.default_rng(6)
    x = r.integers(1, 9, (40, 12)) * (r.random((40, 12)) < 0.2) / 3.0
    x[:, 0] += x.sum(1) == 0
    x[30:33], x[33] = x[30], 0
    x[33, 11] = 5.0
    label = np.repeat([0, 1, 2, 3], [15, 15, 3, 7])
    label[33] = 9
    cells = [(int(i), int(u), float(x[i, u])) for i, u in zip(*np.nonzero(x))]
    near = (x > 0).astype(int) @ (x > 0).T > 0
    pairs = [(i, j, float(((x[i] - x[j]) ** 2).sum())) for i in range(40) for j in range(i + 1, 40) if near[i, j]]
    members = [(int(c), i, int((label == c).sum())) for i, c in enumerate(label)]
    rows = sparse_extents(
        spark.createDataFrame(cells, "item long, coordinate long, x double"), spark.createDataFrame([(i, float((v * v).sum())) for i, v in enumerate(x)], "item long, q double"),
        spark.createDataFrame(pairs, "a long, b long, s double"), spark.createDataFrame(members, "cluster long, item long, n long"),
    ).collect()
    assert {r.cluster for r in rows} == set(label.tolist())
    for row in rows:
        own = x[label == row.cluster]
        assert row.radius == pytest.approx(np.sqrt(((own - own.mean(0)) ** 2).sum(1)).max(), abs=1e-12)
        assert row.diameter == pytest.approx(np.sqrt(((own[:, None] - own[None]) ** 2).sum(-1)).max(), abs=1e-12)
    assert [(r.radius, r.diameter) for r in rows if r.cluster in (2, 9)] == [(0, 0)] * 2


def test_movie_sweep_counts_clusters(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r.threshold: r for r in movies.movie_cluster_ward_sweep(spark, folder, (5, 12, 20, 400)).collect()}
    counts = {r.threshold: r.n_clusters for r in movies.movie_threshold_counts(spark, folder, (5, 12, 20, 400)).collect()}
    assert {t: r.n_clusters for t, r in rows.items()} == counts
    assert all(r.mean_density_d is None or r.mean_density_d <= r.mean_density_r for r in rows.values())
