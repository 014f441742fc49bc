"""Rating events: validation, latest-wins resolution, seeded order, holdout split and matrix forms.

The ratings table is the sparse movie-by-user matrix in long form. It stays long:
nothing here pivots the whole matrix or gathers a movie's ratings into one row except
``movie_rating_vectors``, which exists to hand that form to a caller.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["user_id", "movie_id"]
RATING_COLS = ["user_id", "movie_id", "rating", "rated_at"]

# Reasons a rating row is not a rating, in the order they are tested.
REASON_NULL_FIELD = "null_field"
REASON_NOT_RATED = "not_rated"
REASON_BAD_RATING = "bad_rating"


def reject_reason(rating: Column | None = None) -> Column:
    """The first reason a row is not a valid rating, or NULL for a valid row.

    A rating is valid when movie_id, rating and rated_at are present and the rating is
    one of 0.5, 1.0, ..., 5.0. A 0 is the upstream "not rated" marker.
    """
    r = F.col("rating") if rating is None else rating
    on_grid = (r >= 0.5) & (r <= 5.0) & ~F.isnan(r) & ((r * 2) == F.floor(r * 2))
    return (
        F.when(F.col("movie_id").isNull() | r.isNull() | F.col("rated_at").isNull(), F.lit(REASON_NULL_FIELD))
        .when(r == 0, F.lit(REASON_NOT_RATED))
        .when(~on_grid, F.lit(REASON_BAD_RATING))
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLS).where(reject_reason().isNull())


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the latest rated_at wins, ties by the higher rating.

    A valid rating doubled is an integer from 1 to 10, so (rated_at, rating) packs into
    one bigint, microseconds * 16 + 2 * rating, that orders exactly like the pair. Its
    max is a hash aggregate with map-side partial aggregation (a struct max would sort
    the whole table). Arrival order does not matter, so late rows never replace newer
    ones and exact copies collapse.
    """
    packed = F.unix_micros("rated_at") * F.lit(16) + (F.col("rating") * 2).cast("long")
    best = valid.groupBy(*KEY).agg(F.max(packed).alias("_k"))
    low = F.pmod(F.col("_k"), F.lit(16))
    return best.select(
        *KEY,
        (low.cast("double") / 2).alias("rating"),
        F.timestamp_micros(F.expr("(_k - pmod(_k, 16)) div 16")).alias("rated_at"),
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings with repeated pairs resolved; every rating job reads this."""
    return latest_per_pair(valid_ratings(ratings))


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating) of the clean ratings, with all rows of a user in one partition.

    Cached in this form, whatever is summed up or joined per user needs no shuffle of its own.
    """
    return latest_per_pair(valid_ratings(ratings).repartition("user_id")).select("user_id", "movie_id", "rating")


def ratings_rejects(ratings: DataFrame) -> DataFrame:
    """Rows that are not valid ratings, with their reason; identical rows counted once."""
    return (
        ratings.select(*RATING_COLS, reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy(*RATING_COLS, "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def upsert_ratings(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of rating events into a stored cleaned table.

    Returns (merged table, batch rejects). A batch row replaces the stored row of its
    pair only when it is later, or equally late with a higher rating; new pairs are
    inserted. The merge is the same latest-wins aggregate as cleaning, so replaying a
    batch, or merging batches in any order, gives the same table.
    """
    rejects = ratings_rejects(batch)
    merged = latest_per_pair(stored.select(*RATING_COLS).unionByName(valid_ratings(batch)))
    return merged, rejects


def users_by_activity(clean: DataFrame, n: int) -> list[int]:
    """The n users with the most rows, ties by smaller id (a top-n report)."""
    rows = (
        clean.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_id"))
        .limit(n)
        .collect()
    )
    return [r["user_id"] for r in rows]


def user_rated_movies(clean: DataFrame, users: Sequence[int]) -> DataFrame:
    """Every (user_id, movie_id, rating) of the listed users."""
    spark = clean.sparkSession
    wanted = spark.createDataFrame([(int(u),) for u in users], "user_id bigint")
    return clean.join(F.broadcast(wanted), "user_id", "left_semi").select("user_id", "movie_id", "rating")


def movie_rating_vectors(clean: DataFrame) -> DataFrame:
    """One row per movie with its (user_id, rating) list sorted by user_id.

    This hands the sparse matrix to a caller row by row. A very popular movie makes
    one very long row, so the library's own jobs never use this form.
    """
    return clean.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("ratings"),
        F.count(F.lit(1)).alias("n"),
    )


def movie_user_pivot(clean: DataFrame, users: Sequence[int]) -> DataFrame:
    """Dense movie-by-user matrix for a short user list, 0 where unrated, list order kept.

    Each listed user is a fixed output position, so no value discovery is needed and
    the aggregate is one partial-aggregated pass over that user's rows.
    """
    users = [int(u) for u in users]
    movies = clean.select("movie_id").distinct()
    if not users:
        return movies.select("movie_id", F.array().cast("array<double>").alias("ratings"))
    picked = clean.where(F.col("user_id").isin(users))
    cells = [F.max(F.when(F.col("user_id") == u, F.col("rating"))).alias(f"u{i}") for i, u in enumerate(users)]
    wide = picked.groupBy("movie_id").agg(*cells)
    return movies.join(wide, "movie_id", "left").select(
        "movie_id",
        F.array(*[F.coalesce(F.col(f"u{i}"), F.lit(0.0)) for i in range(len(users))]).alias("ratings"),
    )


def count_users(clean: DataFrame) -> int:
    return clean.select(F.countDistinct("user_id")).first()[0]


def movie_zero_filled_means(clean: DataFrame, n_users: int | None = None) -> DataFrame:
    """Each movie's rating sum divided by the number of all users (unrated cells are 0)."""
    n = count_users(clean) if n_users is None else n_users
    return clean.groupBy("movie_id").agg((F.sum("rating") / F.lit(float(n))).alias("mean"))


def user_rating_scaler(clean: DataFrame, n_movies: int | None = None) -> DataFrame:
    """Per-user mean and population deviation over all movies, unrated cells counted as 0.

    scale is exactly 0 when the user gave one value to every movie.
    """
    m = clean.select(F.countDistinct("movie_id")).first()[0] if n_movies is None else n_movies
    mf = F.lit(float(m))
    agg = clean.groupBy("user_id").agg(
        F.sum("rating").alias("s1"),
        F.sum(F.col("rating") * F.col("rating")).alias("s2"),
        F.count(F.lit(1)).alias("k"),
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
    )
    mean = F.col("s1") / mf
    var = F.col("s2") / mf - mean * mean
    constant = (F.col("k") == F.lit(m)) & (F.col("lo") == F.col("hi"))
    return agg.select(
        "user_id",
        mean.alias("mean"),
        F.when(constant, F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0)))).alias("scale"),
    )


def shuffle_key(seed: int, key_cols: Sequence[str] = KEY) -> Column:
    """Lowercase hex MD5 of '<seed>:<id>:<id>' with the ids in plain decimal."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols]))


def _bucket(prefix_col: str, n_rows: int, target_per_bucket: int = 100_000) -> Column:
    """The first few characters of a uniformly distributed hex string, enough for about ``target_per_bucket`` rows each."""
    chars = 1
    while chars < 6 and n_rows / (16**chars) > target_per_bucket:
        chars += 1
    return F.substring(F.col(prefix_col), 1, chars)


def dense_positions(df: DataFrame, order_cols: Sequence[str], prefix_col: str, n_rows: int) -> DataFrame:
    """Add ``position`` (1..n, no gaps) in ascending order of ``order_cols``.

    ``prefix_col`` is a uniformly distributed hex string leading the order (an MD5).
    Rows are bucketed by its first few characters, enough for about 100k rows per
    bucket; bucket sizes become offsets through a small cumulative sum, and each bucket
    numbers its own rows. No single task sorts the whole table.
    """
    with_bucket = df.withColumn("_bucket", _bucket(prefix_col, n_rows))
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select("_bucket", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (
        with_bucket.withColumn("_rn", F.row_number().over(local))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn("position", (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_off")
    )


def ratings_shuffle_order(clean: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable seeded permutation: shuffle_key and its 1-based position."""
    keyed = clean.select(*KEY, shuffle_key(seed).alias("shuffle_key"))
    n = keyed.count()
    return dense_positions(keyed, ["shuffle_key", *KEY], "shuffle_key", n)


def _is_test(clean: DataFrame, fraction: float, seed: int) -> Column:
    """Whether a row is among the first ceil(n * fraction) of the seeded order.

    Only the last test row is looked up, in its own bucket; every other row is compared with it
    where it is, so the table is neither sorted nor moved.
    """
    n = clean.count()
    n_test = math.ceil(n * fraction)
    keyed = clean.select(*KEY, shuffle_key(seed).alias("shuffle_key")).withColumn("_bucket", _bucket("shuffle_key", n))
    before = 0
    for bucket, size in keyed.groupBy("_bucket").count().orderBy("_bucket").collect():
        if before < n_test <= before + size:
            order = ["shuffle_key", *KEY]
            place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
            last = keyed.where(F.col("_bucket") == bucket).withColumn("_place", place).where(F.col("_place") == n_test - before).first()
            return F.struct(shuffle_key(seed), *KEY) <= F.struct(*(F.lit(last[c]).cast(keyed.schema[c].dataType) for c in order))
        before += size
    return F.lit(False)


def ratings_holdout_split(clean: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exact split: the first ceil(n * fraction) rows of the seeded order are test rows."""
    return clean.select(*KEY, _is_test(clean, fraction, seed).alias("is_test"))


def split_ratings(clean: DataFrame, fraction: float = 0.1, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) rating rows of the seeded exact split."""
    is_test = _is_test(clean, fraction, seed)
    rows = clean.select(*KEY, *(c for c in clean.columns if c not in KEY))
    return rows.where(~is_test), rows.where(is_test)
