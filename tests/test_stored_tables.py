"""Jobs store their results: a second run replaces the first, and merges can be repeated."""

import datetime as dt

import pytest

from kindred.plans import movies
from kindred.sources import store

SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp"


def _day(n):
    return dt.datetime(2024, 1, n)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_second_run_replaces_the_table_and_a_stopped_one_changes_nothing(spark):
    first, second = (spark.createDataFrame([(n,)], "n long") for n in (1, 2))
    assert _rows(store.save_table(first, "numbers")) == [(1,)]
    fs, half = store._fs(spark, store.version_path(f"{store.tables_root(spark)}/numbers", 1))
    fs.mkdirs(half)  # a write that never came to its end
    assert _rows(store.load_table(spark, "numbers")) == [(1,)]
    store.save_table(second, "numbers")
    assert _rows(store.load_table(spark, "numbers")) == [(2,)]
    with pytest.raises(ValueError, match="no table letters"):
        store.load_table(spark, "letters")


def test_merging_a_batch_twice_leaves_the_same_table(spark):
    # made-up ratings
    kept = [(1, 10, 3.0, _day(5)), (1, 11, 4.0, _day(5)), (2, 10, 2.0, _day(5))]
    store.save_table(spark.createDataFrame(kept, SCHEMA), "shop_ratings")
    batch = spark.createDataFrame(
        [(1, 10, 5.0, _day(4)), (1, 11, 4.5, _day(5)), (2, 10, 1.0, _day(6)), (3, 12, 0.5, _day(1)), (3, 12, 0.0, _day(2))], SCHEMA
    )
    expected = [(1, 10, 3.0, _day(5)), (1, 11, 4.5, _day(5)), (2, 10, 1.0, _day(6)), (3, 12, 0.5, _day(1))]
    for _ in range(2):
        assert _rows(movies.merge_ratings(batch, "shop_ratings")) == expected
        assert _rows(store.load_table(spark, "shop_ratings")) == expected
        assert store.load_table(spark, "shop_ratings_quarantine").count() == 1


def test_cleaning_stores_ratings_and_rejects(spark, data_root):
    clean = movies.clean_ratings(spark, f"{data_root}/sf0.001")
    assert _rows(clean) == _rows(store.load_table(spark, "ratings"))
    assert _rows(movies.ratings_rejects(spark, f"{data_root}/sf0.001").select("user_id")) == _rows(
        store.load_table(spark, "ratings_quarantine").select("user_id")
    )
