import pytest

from kindred.operators import predict as P

# worked example: four items, four users
RATINGS = [(1, 10, 4.0), (2, 10, 2.0), (1, 20, 5.0), (3, 20, 3.0), (2, 30, 1.0), (3, 30, 4.0), (4, 40, 5.0)]
ACTUAL = {(3, 10): 3.0, (1, 10): 4.0, (4, 10): 2.0, (9, 40): 5.0, (1, 99): 1.0}


def _model(spark, one_cluster=False):
    ratings = spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double")
    clusters = [(10, 10), (20, 10), (30, 10), (40, 10 if one_cluster else 40)]
    cdf = spark.createDataFrame(clusters, "movie_id long, cluster_id long")
    return P.RatingModel(ratings, cdf, 4)


def _requests(spark):
    rows = [(i, u, m) for i, (u, m) in enumerate(ACTUAL)]
    return spark.createDataFrame(rows, "request_id long, user_id long, movie_id long")


def test_fixture_r_rules_and_values(spark):
    got = {(r.user_id, r.movie_id): (r.prediction, r.source)
           for r in P.predict(_requests(spark), _model(spark)).collect()}
    assert got[(3, 10)][0] == pytest.approx(68 / 22) and got[(3, 10)][1] == "weighted"
    assert got[(1, 10)] == (4.5, "weighted")
    assert got[(4, 10)] == (1.5, "no_weight")
    assert got[(9, 40)] == (1.25, "unknown_user")
    assert got[(1, 99)] == (0.0, "unknown_item")
    mae = sum(abs(got[k][0] - v) for k, v in ACTUAL.items()) / len(ACTUAL)
    assert mae == pytest.approx(1.168182, abs=1e-6)


def test_fixture_r_cosine_and_weights(spark):
    model = _model(spark)
    cos = {(r.user_id, r.movie_id): r.prediction for r in P.predict(_requests(spark), model, weight="cosine").collect()}
    assert cos[(3, 10)] == pytest.approx(3.123899, abs=1e-6)
    req = _requests(spark).where("user_id = 3 AND movie_id = 10")
    w = P.neighbour_weights(P.cluster_neighbours(req, model, ["request_id"]), model, ["request_id"]).collect()
    assert sorted(round(r.weight, 6) for r in w) == [0.062622, 0.626224]


def test_clusterings_share_what_is_looked_up(spark):
    models = [_model(spark), _model(spark, one_cluster=True)]
    known = P.look_up(_requests(spark), models[0].ratings, 4).cache()
    for model in models:
        shared = sorted(tuple(r) for r in P.predict_looked_up(known, model).collect())
        assert shared == sorted(tuple(r) for r in P.predict(_requests(spark), model).collect()) and len(shared) == len(ACTUAL)


def test_zero_weight_neighbour_falls_back(spark):
    got = {(r.user_id, r.movie_id): (r.prediction, r.source)
           for r in P.predict(_requests(spark), _model(spark, one_cluster=True)).collect()}
    assert got[(4, 10)] == (1.5, "no_weight")


def test_pair_similarity_laws(spark):
    sims = P.movie_pair_similarity(_model(spark)).collect()
    pairs = {(r.item_a, r.item_b): (r.dot, r.cosine) for r in sims}
    assert pairs[(10, 20)] == pairs[(20, 10)] and pairs[(10, 20)][0] == 20.0
    assert all(0 < c <= 1 for _, c in pairs.values())
    assert all(pairs[(m, m)][1] == 1.0 for m in (10, 20, 30, 40))
    assert (10, 40) not in pairs


def test_top_k_equals_predicting_every_candidate(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    # made-up ratings: 8 users, 9 movies in 2 clusters, one movie that shares no rater
    rows = set()
    for u in range(1, 9):
        for m in rng.choice(8, size=int(rng.integers(1, 5)), replace=False):
            rows.add((u, int(m) + 100, float(rng.integers(1, 11)) / 2))
    rows.add((9, 108, 4.0))
    ratings = spark.createDataFrame(sorted(rows), "user_id long, movie_id long, rating double")
    clusters = spark.createDataFrame([(m, 100 if m < 104 else 104) for m in range(100, 109)], "movie_id long, cluster_id long")
    clusters = clusters.join(ratings.select("movie_id").distinct(), "movie_id")
    model = P.RatingModel(ratings, clusters, 9)
    got = {(r.user_id, r.rank): (r.movie_id, round(r.prediction, 9)) for r in P.recommend_top_k(model, 3).collect()}

    rated = {(u, m) for u, m, _ in rows}
    cl = {r.movie_id: r.cluster_id for r in clusters.collect()}
    cands = sorted({(u, c) for (u, m) in rated for c in cl if cl[c] == cl[m] and (u, c) not in rated})
    req = spark.createDataFrame([(i, u, c) for i, (u, c) in enumerate(cands)], "request_id long, user_id long, movie_id long")
    pred = {(r.user_id, r.movie_id): r.prediction for r in P.predict(req, model).collect()}
    expected = {}
    for u in sorted({u for u, _ in cands}):
        mine = sorted(((-pred[(u, c)], c) for uu, c in cands if uu == u))[:3]
        for rank, (neg, c) in enumerate(mine, start=1):
            expected[(u, rank)] = (c, round(-neg, 9))
    assert got == expected


def test_only_movies_in_shared_clusters_are_compared(spark):
    # made-up ratings: 300 movies alone in their clusters beside the worked example
    ratings = spark.createDataFrame(RATINGS + [(u, m, 3.0) for u in (1, 2, 3) for m in range(100, 400)], "user_id long, movie_id long, rating double")
    clusters = spark.createDataFrame([(10, 10), (20, 10), (30, 10), (40, 40)] + [(m, m) for m in range(100, 400)], "movie_id long, cluster_id long")
    model = P.RatingModel(ratings, clusters, 4)
    assert sorted(r.movie_id for r in model.shared_clusters.collect()) == [10, 20, 30]
    assert sorted((r.user_id, r.movie_id, r.rating) for r in model.shared_ratings.collect()) == sorted(RATINGS[:-1])
    asked = spark.createDataFrame([(0, 3, 10), (1, 1, 10), (2, 1, 100), (3, 4, 100)], "request_id long, user_id long, movie_id long")
    found = sorted(tuple(r) for r in P.cluster_neighbours(asked, model, ["request_id"]).select("request_id", "neighbour_id", "rating").collect())
    assert found == [(0, 20, 3.0), (0, 30, 4.0), (1, 10, 4.0), (1, 20, 5.0), (2, 100, 3.0)]
    assert {(r.user_id, r.movie_id) for r in P.recommend_top_k(model).collect()} == {(1, 30), (2, 20), (3, 10)}
