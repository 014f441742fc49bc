import numpy as np
from tests.brute import canonical

from kindred.operators import predict as P
from kindred.operators.similarity import items_with_near_ones


def _ratings(spark):
    # made-up ratings: movies with 1 to 60 raters, and copies of two of them
    rng = np.random.default_rng(3)
    rows = {(int(u), m): float(rng.integers(1, 11)) / 2 for m in range(60) for u in rng.choice(90, size=m + 1, replace=False)}
    rows |= {(u, m + 100): r for (u, m), r in rows.items() if m in (20, 50)}
    return spark.createDataFrame([(u, m, r) for (u, m), r in rows.items()], "user_id long, movie_id long, rating double").cache()


def test_near_items_lose_none_and_leave_out_far_ones(spark):
    entries = P.scaled_movie_entries(_ratings(spark)).cache()
    movies = sorted({r.movie_id for r in entries.collect()})
    x = np.zeros((len(movies), 90))
    for r in entries.collect():
        x[movies.index(r.movie_id), r.user_id] = r.x
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1)) + np.diag(np.full(len(movies), np.inf))
    for height in (1e-6, 5.0, 8.0, 1e6):
        found = {r.movie_id for r in items_with_near_ones(entries, height).collect()}
        assert found >= {m for m, d in zip(movies, apart.min(1)) if d < height}
        assert len(found) < len(movies) or height > 1


def test_tree_below_a_height_needs_only_near_movies(spark):
    clean = _ratings(spark)
    full = [tuple(r) for r in P.movie_ward_dendrogram(clean).collect()]
    for height in (1e-3, 5.0, 12.0):
        low = [tuple(r) for r in P.movie_ward_dendrogram(clean, max_height=height).collect()]
        assert canonical(low) == canonical([r for r in full if r[2] < height]) and low
    assert P.movie_ward_inputs(clean, max_height=1e-3)[1].count() < P.movie_ward_inputs(clean)[1].count() / 2
