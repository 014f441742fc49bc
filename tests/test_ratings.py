import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F

from kindred.operators import ratings as R

T0 = dt.datetime(2020, 1, 1)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp")


def _day(n):
    return T0 + dt.timedelta(days=n)


# made-up rating events, including odd rows: nulls, 0, out-of-range, off-grid, copies, late rows
ODD = [
    (1, 10, 4.0, _day(1)),
    (1, 10, 4.0, _day(1)),  # exact copy
    (1, 10, 2.0, _day(5)),  # later re-rating wins
    (1, 10, 5.0, _day(3)),  # arrives late with an older time: must not win
    (1, 20, 3.0, _day(2)),
    (1, 20, 3.5, _day(2)),  # same time: higher rating wins
    (2, 10, 0.0, _day(1)),  # not rated
    (2, 20, 6.0, _day(1)),  # out of range
    (2, 30, 3.27, _day(1)),  # off the half grid
    (2, None, 3.0, _day(1)),
    (3, 30, None, _day(1)),
    (3, 40, 1.5, None),
    (3, 40, 0.5, _day(9)),
    (3, 40, 0.0, _day(1)),
    (3, 40, 0.0, _day(1)),  # identical reject copies count together
]


def test_clean_ratings_latest_wins(spark):
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in R.clean_ratings(_ratings(spark, ODD)).collect()}
    assert got == {(1, 10): (2.0, _day(5)), (1, 20): (3.5, _day(2)), (3, 40): (0.5, _day(9))}


def test_ratings_of_a_user_stay_in_one_partition(spark):
    # made-up events: 200 users with 30 movies each, beside the odd rows
    events = _ratings(spark, ODD + [(u, m, 3.0, _day(m)) for u in range(100, 300) for m in range(30)]).repartition(5)
    rows = R.ratings_by_user(events).cache()
    assert sorted(map(tuple, rows.collect())) == sorted((r.user_id, r.movie_id, r.rating) for r in R.clean_ratings(events).collect())
    assert rows.select("user_id", F.spark_partition_id()).distinct().count() == rows.select("user_id").distinct().count()


def test_rejects_reasons_and_copies(spark):
    rows = R.ratings_rejects(_ratings(spark, ODD)).collect()
    got = {(r.user_id, r.movie_id, r.rating, r.reason, r.n_rows) for r in rows}
    assert len(got) == len(rows)
    assert got == set([
        (2, 10, 0.0, "not_rated", 1),
        (2, 20, 6.0, "bad_rating", 1),
        (2, 30, 3.27, "bad_rating", 1),
        (2, None, 3.0, "null_field", 1),
        (3, 30, None, "null_field", 1),
        (3, 40, 1.5, "null_field", 1),
        (3, 40, 0.0, "not_rated", 2),
    ])


def test_upsert_equals_clean_and_is_idempotent(spark):
    df = _ratings(spark, ODD)
    early = F.col("rated_at") < F.lit(_day(2))
    stored = R.clean_ratings(df.where(early))
    batch = df.where(~early | F.col("rated_at").isNull())
    merged, _ = R.upsert_ratings(stored, batch)
    again, _ = R.upsert_ratings(merged, batch)
    expected = sorted(R.clean_ratings(df).collect())
    assert sorted(merged.collect()) == expected
    assert sorted(again.collect()) == expected


def test_shuffle_order_and_exact_split(spark):
    rows = [(u, m, 3.0, _day(1)) for u in range(1, 8) for m in range(100, 104)]
    clean = R.clean_ratings(_ratings(spark, rows))
    order = R.ratings_shuffle_order(clean, seed=42).collect()
    expected = sorted((hashlib.md5(f"42:{u}:{m}".encode()).hexdigest(), u, m) for u, m, _, _ in rows)
    got = sorted((r.position, r.shuffle_key, r.user_id, r.movie_id) for r in order)
    assert [p for p, *_ in got] == list(range(1, len(rows) + 1))
    assert [tuple(x[1:]) for x in got] == expected
    split = R.ratings_holdout_split(clean, 0.1, 42).collect()
    assert sum(r.is_test for r in split) == math.ceil(len(rows) * 0.1)
    test_keys = {(u, m) for _, u, m in expected[: math.ceil(len(rows) * 0.1)]}
    assert {(r.user_id, r.movie_id) for r in split if r.is_test} == test_keys


def test_zero_filled_means_scaler_and_pivot(spark):
    rows = [(1, 10, 4.0, _day(1)), (2, 10, 2.0, _day(1)), (1, 20, 5.0, _day(1)), (3, 20, 3.0, _day(1))]
    clean = R.clean_ratings(_ratings(spark, rows))
    means = {r.movie_id: r.mean for r in R.movie_zero_filled_means(clean).collect()}
    assert means == {10: 2.0, 20: 8.0 / 3}
    scaler = {r.user_id: (r.mean, r.scale) for r in R.user_rating_scaler(clean).collect()}
    assert scaler[1] == (4.5, 0.5)
    assert scaler[2][0] == 1.0 and abs(scaler[2][1] - 1.0) < 1e-12
    pivot = {r.movie_id: r.ratings for r in R.movie_user_pivot(clean, [3, 1, 9]).collect()}
    assert pivot == {10: [0.0, 4.0, 0.0], 20: [3.0, 5.0, 0.0]}
    vectors = {r.movie_id: [tuple(x) for x in r.ratings] for r in R.movie_rating_vectors(clean).collect()}
    assert vectors[10] == [(1, 4.0), (2, 2.0)]


def test_latest_wins_keeps_exact_microseconds(spark):
    late = dt.datetime(2026, 12, 31, 23, 59, 59, 999_999)
    rows = [(5, 50, 4.5, late), (5, 50, 5.0, late - dt.timedelta(microseconds=1)), (5, 51, 0.5, dt.datetime(1969, 12, 31, 23, 0, 0, 7))]
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in R.clean_ratings(_ratings(spark, rows)).collect()}
    assert got == {(5, 50): (4.5, late), (5, 51): (0.5, dt.datetime(1969, 12, 31, 23, 0, 0, 7))}


def test_split_compares_rows_in_place(spark, capsys):
    clean = spark.createDataFrame([(u, m, 3.0) for u in range(40) for m in range(7)], "user_id long, movie_id long, rating double")
    train, test = R.split_ratings(clean, 0.25, 7)
    assert (train.count(), test.count()) == (210, 70)
    first = {(r.user_id, r.movie_id) for r in R.ratings_shuffle_order(clean, 7).where("position <= 70").collect()}
    assert {(r.user_id, r.movie_id) for r in test.collect()} == first
    train.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [part.count() for part in R.split_ratings(clean.limit(0))] == [0, 0]
