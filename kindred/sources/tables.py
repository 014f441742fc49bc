"""Readers for the five input tables and their declared schemas.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers return the
raw, uncleaned table; validation lives with the operators that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRACKS_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("album_title", T.StringType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("set_split", T.StringType()),
        T.StructField("set_subset", T.StringType()),
        T.StructField("track_title", T.StringType()),
        T.StructField("track_genre_top", T.StringType()),
        T.StructField("track_genres", T.ArrayType(T.StringType())),
        T.StructField("track_duration", T.LongType()),
        T.StructField("track_listens", T.LongType()),
        T.StructField("track_date_created", T.TimestampType()),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")


def read_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_features")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_requests")


def feature_columns(features: DataFrame, id_col: str = "track_id") -> list[str]:
    """The feature columns in table order; this order is the vector order."""
    return [c for c in features.columns if c != id_col]
