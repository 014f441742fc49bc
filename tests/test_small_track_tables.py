"""Track jobs on a folder of small made-up tables, with the expected rows written out."""

import numpy as np
import pytest

from kindred.operators import quality as Q
from kindred.operators import ratings as R
from kindred.plans import tracks

#: track, subset, genre, loudness, pace. Eight groups in the subset: 1 and 2 lie together, and so do 8 and 9.
ROWS = [
    (1, "small", "Rock", 0.0, 0.0), (2, "small", "Rock", 0.0, 1.0), (3, "small", None, 100.0, 0.0), (4, "small", "Jazz", 0.0, 100.0),
    (5, "small", "Folk", 100.0, 100.0), (6, "small", "Rock", 200.0, 0.0), (7, "small", "Pop", 0.0, 200.0), (8, "small", "Pop", 200.0, 200.0),
    (9, "small", "Rock", 200.0, 201.0), (10, "small", None, 100.0, 200.0), (11, "Small", "Rock", 1.0, 5.0), (12, "large", "Folk", 3.0, 4.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tracks"))
    spark.createDataFrame([(i, s, g, "training", f"artist {i}") for i, s, g, *_ in ROWS], "track_id long, set_subset string, track_genre_top string, set_split string, artist_name string").write.parquet(f"{path}/tracks.parquet")
    features = [(i, x, y) for i, *_, x, y in ROWS if i != 11] + [(50, None, 1.0), (51, 7.0, 7.0), (9, 200.0, 201.0)]
    spark.createDataFrame(features, "track_id long, loudness double, pace double").write.parquet(f"{path}/track_features.parquet")
    return path


def test_subset_and_shape(spark, folder):
    assert sorted(r.track_id for r in tracks.small_subset_tracks(spark, folder).collect()) == list(range(1, 11))  # 'Small' is another value
    assert sorted((r.track_id, r.features) for r in tracks.subset_feature_rows(spark, folder).collect()) == [(i, [x, y]) for i, *_, x, y in ROWS[:10]]
    # track 50 has no valid vector, 11 no features, and the repeated row of 9 counts once
    assert sorted(map(tuple, tracks.feature_table_shape(spark, folder).collect())) == [("all", 12, 2), ("small", 10, 2)]


def test_members_of_clusters(spark, folder):
    x = np.array([r[3:] for r in ROWS[:10]])
    z = (x - x.mean(0)) / x.std(0)
    rows = {r.track_id: r for r in tracks.cluster_members(spark, folder).collect()}
    assert {i: r.cluster_id for i, r in rows.items()} == {i: {2: 1, 9: 8}.get(i, i) for i in range(1, 11)}
    assert all(np.allclose(rows[i].features, z[i - 1]) for i in rows)
    assert [r.track_id for r in tracks.cluster_members(spark, folder, 8).orderBy("track_id").collect()] == [8, 9]


def test_genres_of_assigned_tracks(spark, folder):
    p = tracks.TrackPipeline(spark, folder)
    # 3 has no genre, 4 is an outlier and 99 isn't among the tracks
    p.assignment = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, None), (5, 1), (7, 7), (99, 7)], "track_id long, cluster_id long")
    assert sorted(map(tuple, tracks._assigned_genres(p).collect())) == [(1, 1, "Rock"), (2, 1, "Rock"), (5, 1, "Folk"), (7, 7, "Pop")]
    assert sorted(map(tuple, tracks._genre_counts(p).collect())) == [(1, "Folk", 1), (1, "Rock", 2), (7, "Pop", 1)]


def test_finite_densities(spark):
    inf = float("inf")
    rows = [(8, 1, 2.0, 4.0, 0.5, 0.125), (8, 2, 0.0, 0.0, inf, inf), (9, 1, 1.0, 0.0, 3.0, inf)]
    frame = spark.createDataFrame(rows, "k int, cluster_id long, radius double, diameter double, density_r double, density_d double")
    assert sorted(map(tuple, Q.finite_densities(frame, ["k", "cluster_id"]).collect())) == [(8, 1, "diameter", 4.0, 0.125), (8, 1, "radius", 2.0, 0.5), (9, 1, "radius", 1.0, 3.0)]


def test_movies_rated_by_users(spark):
    frame = spark.createDataFrame([(1, 10, 4.0), (1, 11, 2.5), (2, 10, 1.0), (3, 12, 5.0)], "user_id long, movie_id long, rating double")
    assert sorted(tuple(r)[:3] for r in R.user_rated_movies(frame, [1, 3, 9]).select("user_id", "movie_id", "rating").collect()) == [(1, 10, 4.0), (1, 11, 2.5), (3, 12, 5.0)]


def test_refined_clusters_equal_a_plain_loop(spark):
    from kindred.operators.assign import refine_clusters

    r = np.random.default_rng(12)
    x = np.concatenate([r.normal(size=(60, 3)) + c for c in ([0, 0, 0], [4, 0, 1], [0, 5, 2])] + [np.full((1, 3), 2.0)])
    seeds, divisors = {7: x[0], 3: x[1], 9: np.array([90.0, 90, 90])}, np.array([1.0, 2.0, 0.5])
    ids, centres = sorted(seeds), np.array([seeds[i] for i in sorted(seeds)])
    last = None
    while True:
        far = np.sqrt(((x[:, None] - centres) ** 2 / divisors).sum(-1))
        label = np.where(far.min(1) < 2 * x.std(1), far.argmin(1), -1)
        if last is not None and (label == last).all():
            break
        last, centres = label, np.array([x[label == k].mean(0) if (label == k).any() else centres[k] for k in range(3)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "track_id long, features array<double>").repartition(4)
    labels, found = refine_clusters(frame, list(seeds), list(seeds.values()), divisors, threshold=2.0)
    rows = {r.track_id: r for r in labels.collect()}
    assert np.allclose(found, centres) and (last == -1).any() and len(set(last.tolist())) == 3
    for i in range(len(x)):
        assert rows[i].cluster_id == (ids[last[i]] if last[i] >= 0 else None)
        assert rows[i].distance == pytest.approx(far[i].min())
