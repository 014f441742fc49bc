"""The stored rating model answers as a fresh one does; holdout reports agree with plain Python over the same rows."""

from collections import defaultdict
from statistics import fmean

import pytest

from kindred.operators import predict as P
from kindred.plans import movies, tracks
from kindred.sources.tables import read_requests


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stored_model_answers_like_a_fresh_one(spark, folder):
    built = movies.build_rating_model(spark, folder)
    clean = movies.clean_ratings(spark, folder).collect()
    ratings = defaultdict(list)
    for r in clean:
        ratings[r.movie_id].append(r.rating)
    n_users = len({r.user_id for r in clean})
    rows = {r.movie_id: r for r in built.collect()}
    assert rows.keys() == ratings.keys() and built.count() == len(rows)
    for movie, values in ratings.items():
        expected = (len(values), sum(values) / n_users, sum(v * v for v in values) ** 0.5)
        assert (rows[movie].n_ratings, rows[movie].mean, rows[movie].norm) == pytest.approx(expected)
    answers = P.predict(read_requests(spark, folder), movies.stored_rating_model(spark), ["request_id"])
    fresh = {r.request_id: r for r in movies.predict_requests(spark, folder).collect()}
    for r in answers.collect():
        assert (r.source, r.prediction) == (fresh[r.request_id].source, pytest.approx(fresh[r.request_id].prediction))


def test_holdout_reports(spark, folder):
    split = movies.clean_ratings(spark, folder).collect()
    pred = movies.holdout_predictions(spark, folder).collect()
    tested = {(r.user_id, r.movie_id) for r in pred}
    train = [r for r in split if (r.user_id, r.movie_id) not in tested]
    assert len(train) + len(pred) == len(split)
    of_user, of_movie = defaultdict(list), defaultdict(list)
    for r in train:
        of_user[r.user_id].append(r.rating)
        of_movie[r.movie_id].append(r.rating)
    overall = fmean(r.rating for r in train)
    guesses = {
        "clusters": lambda r: r.prediction,
        "overall_mean": lambda r: overall,
        "movie_mean": lambda r: fmean(of_movie.get(r.movie_id, [overall])),
        "user_mean": lambda r: fmean(of_user.get(r.user_id, [overall])),
    }
    found = {r.method: (r.n_test, r.mae) for r in movies.holdout_baselines(spark, folder).collect()}
    assert found == {m: (len(pred), pytest.approx(fmean(abs(g(r) - r.rating) for r in pred))) for m, g in guesses.items()}

    buckets = defaultdict(list)
    for r in pred:
        n = len(of_user.get(r.user_id, []))
        buckets[1 << (n.bit_length() - 1) if n else 0].append(r)
    expected = [(b, len(x), pytest.approx(fmean(r.abs_error for r in x)), sum(r.source != "weighted" for r in x)) for b, x in sorted(buckets.items())]
    assert _rows(movies.holdout_error_by_user_activity(spark, folder)) == expected


def test_suggested_genres_are_the_top_of_the_cluster(spark, folder):
    profile = defaultdict(list)
    for r in tracks.track_genre_profile(spark, folder).collect():
        profile[r.cluster_id].append((r["rank"], r.genre, r.n))
    unlabelled = {r.track_id for r in spark.read.parquet(f"{folder}/tracks.parquet").where("track_genre_top is null").select("track_id").collect()}
    expected = []
    for r in tracks.track_full_assignment(spark, folder).collect():
        if r.cluster_id in profile and r.track_id in unlabelled:
            _, genre, n = min(profile[r.cluster_id])
            expected.append((r.track_id, r.cluster_id, genre, n / sum(x[2] for x in profile[r.cluster_id])))
    assert expected and _rows(tracks.suggested_track_genres(spark, folder)) == sorted(expected)
