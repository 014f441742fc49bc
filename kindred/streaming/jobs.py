"""Structured Streaming jobs over file sources, with restartable, exactly-once table updates.

Every job reads a folder of Parquet files as a stream and handles each micro-batch in
``foreachBatch``. A batch's writes are keyed by its epoch id: stored tables are written
as version ``epoch`` (see ``kindred.sources.store``) from the latest committed version
before it, and append-style outputs go to a folder named after the epoch, overwritten
on replay. The checkpoint records which files each epoch read, so after a stop the
query resumes from the first uncommitted epoch, and a replayed epoch writes the same
result over the same place: no row is lost or counted twice.

``trigger(availableNow=True)`` processes what is there now in bounded batches
(``max_files_per_trigger``) and stops, which suits scheduled runs; the same code runs
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.functions.vectors import all_finite
from kindred.operators import assign as A
from kindred.operators import features as FT
from kindred.operators import predict as P
from kindred.operators import ratings as R
from kindred.sources import store
from kindred.sources.tables import RATINGS_SCHEMA, REQUESTS_SCHEMA

CLEAN_SCHEMA = RATINGS_SCHEMA
STATS_STATE_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("n_ratings", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("last_rated_at", T.TimestampType()),
    ]
)
REJECTS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, reason string, n_rows bigint"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def _epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch:012d}"


# --------------------------------------------------------------------------------------
# Ratings ingest
# --------------------------------------------------------------------------------------


def _merge_ratings(spark: SparkSession, batch: DataFrame, table_dir: str, epoch: int) -> tuple[DataFrame, DataFrame]:
    stored = store.read_version(spark, table_dir, store.latest_before(spark, table_dir, epoch), CLEAN_SCHEMA)
    merged, rejects = R.upsert_ratings(stored, batch)
    return stored, merged


def stream_ratings_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Validate streamed rating events, quarantine rejects, upsert the cleaned table."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.cache()
        R.ratings_rejects(batch).write.mode("overwrite").parquet(_epoch_path(quarantine_dir, epoch))
        _, merged = _merge_ratings(spark, batch, table_dir, epoch)
        store.write_version(merged, table_dir, epoch)
        batch.unpersist()

    _run(_file_stream(spark, source_dir, RATINGS_SCHEMA, max_files_per_trigger), handle, checkpoint)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """All quarantined rows so far, identical rows from different batches counted together."""
    rows = spark.read.schema(REJECTS_SCHEMA).parquet(quarantine_dir)
    return rows.groupBy("user_id", "movie_id", "rating", "rated_at", "reason").agg(F.sum("n_rows").alias("n_rows"))


# --------------------------------------------------------------------------------------
# Per-movie statistics
# --------------------------------------------------------------------------------------


def stream_movie_rating_stats(
    spark: SparkSession,
    source_dir: str,
    pairs_dir: str,
    stats_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Keep per-movie counts, sums and latest time over the ratings the cleaned table keeps.

    Each batch is merged into the stored pair table; for every pair whose rating the
    batch replaced, the old rating leaves its movie's figures and the new one enters.
    Only the changed pairs are aggregated, so a batch costs its own size plus the
    lookups of its pairs, not a pass over the whole table.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        stored = store.read_version(spark, pairs_dir, store.latest_before(spark, pairs_dir, epoch), CLEAN_SCHEMA)
        incoming = R.clean_ratings(batch).select(
            *R.KEY, F.col("rating").alias("new_rating"), F.col("rated_at").alias("new_at")
        )
        old = stored.select(*R.KEY, F.col("rating").alias("old_rating"), F.col("rated_at").alias("old_at"))
        joined = incoming.join(old, R.KEY, "left")
        wins = F.col("old_at").isNull() | (F.struct("new_at", "new_rating") > F.struct("old_at", "old_rating"))
        changed = joined.where(wins).cache()
        merged = stored.join(changed.select(*R.KEY), R.KEY, "left_anti").unionByName(
            changed.select(*R.KEY, F.col("new_rating").alias("rating"), F.col("new_at").alias("rated_at"))
        )
        store.write_version(merged, pairs_dir, epoch)
        delta = changed.groupBy("movie_id").agg(
            (F.count(F.lit(1)) - F.count("old_rating")).alias("dn"),
            (F.sum("new_rating") - F.coalesce(F.sum("old_rating"), F.lit(0.0))).alias("ds"),
            F.max("new_at").alias("dlast"),
        )
        prev = store.read_version(spark, stats_dir, store.latest_before(spark, stats_dir, epoch), STATS_STATE_SCHEMA)
        stats = prev.join(delta, "movie_id", "full").select(
            "movie_id",
            (F.coalesce("n_ratings", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("bigint").alias("n_ratings"),
            (F.coalesce("rating_sum", F.lit(0.0)) + F.coalesce("ds", F.lit(0.0))).alias("rating_sum"),
            F.greatest("last_rated_at", "dlast").alias("last_rated_at"),
        )
        store.write_version(stats, stats_dir, epoch)
        changed.unpersist()

    _run(_file_stream(spark, source_dir, RATINGS_SCHEMA, max_files_per_trigger), handle, checkpoint)


def read_movie_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    state = store.read_latest(spark, stats_dir, STATS_STATE_SCHEMA)
    return state.where(F.col("n_ratings") > 0).select(
        "movie_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"), "last_rated_at"
    )


# --------------------------------------------------------------------------------------
# Request predictions
# --------------------------------------------------------------------------------------


def stream_request_predictions(
    spark: SparkSession,
    model: P.RatingModel,
    source_dir: str,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Predict streamed requests against a fixed model; each epoch writes its own folder."""

    def handle(batch: DataFrame, epoch: int) -> None:
        pred = P.predict(batch.select("request_id", "user_id", "movie_id"), model, ["request_id"])
        pred.write.mode("overwrite").parquet(_epoch_path(output_dir, epoch))

    _run(_file_stream(spark, source_dir, REQUESTS_SCHEMA, max_files_per_trigger), handle, checkpoint)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = "request_id bigint, user_id bigint, movie_id bigint, prediction double, source string"
    return spark.read.schema(schema).parquet(output_dir).select(
        "request_id", "user_id", "movie_id", "prediction", "source"
    )


# --------------------------------------------------------------------------------------
# Track assignment
# --------------------------------------------------------------------------------------


ID_STATE_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("lo", T.ArrayType(T.DoubleType())),
        T.StructField("hi", T.ArrayType(T.DoubleType())),
    ]
)
ASSIGN_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("cluster_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def stream_track_assignment(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    columns: list[str],
    model: dict,
    state_dir: str,
    assign_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Validate streamed feature rows and keep the assignment of every valid track current.

    ``model`` holds the fixed 'all' scaler (a per-dimension frame), the precision
    diagonal, the seed ids and seed centroids. Per track_id the state keeps the number
    of finite rows and the least and greatest vector seen; a track is valid while they
    are equal, so copies that disagree in different batches remove it. Its rows then go to
    the quarantine: earlier ones with the batch that disagrees, later ones with their own. Only
    tracks touched by a batch are re-assigned.
    """
    threshold = model.get("threshold", 30.0)

    def handle(batch: DataFrame, epoch: int) -> None:
        vectors = batch.select(
            F.col("track_id"), F.array(*[F.col(c).cast("double") for c in columns]).alias("features")
        ).cache()
        bad = vectors.where(F.col("track_id").isNull() | ~all_finite("features")).select(
            "track_id",
            F.when(F.col("track_id").isNull(), F.lit(FT.REASON_NULL_ID)).otherwise(F.lit(FT.REASON_BAD_VALUE)).alias("reason"),
        )
        bad = bad.groupBy("track_id", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
        good = vectors.where(F.col("track_id").isNotNull() & all_finite("features"))
        incoming = good.groupBy("track_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("features").alias("lo"), F.max("features").alias("hi")
        )
        prev = store.read_version(spark, state_dir, store.latest_before(spark, state_dir, epoch), ID_STATE_SCHEMA)
        touched = incoming.select("track_id")
        out_before = F.when(F.col("lo") != F.col("hi"), F.col("n_rows")).otherwise(0)
        updated = (
            prev.join(touched, "track_id", "left_semi")
            .withColumn("n_out", out_before)
            .unionByName(incoming.withColumn("n_out", F.lit(0)))
            .groupBy("track_id")
            .agg(F.sum("n_rows").alias("n_rows"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n_out").alias("n_out"))
            .cache()
        )
        conflicts = updated.where(F.col("lo") != F.col("hi")).select(
            "track_id", F.lit(FT.REASON_CONFLICT).alias("reason"), (F.col("n_rows") - F.col("n_out")).alias("n_rows")
        )
        bad.unionByName(conflicts).write.mode("overwrite").parquet(_epoch_path(quarantine_dir, epoch))
        state = prev.join(touched, "track_id", "left_anti").unionByName(updated.drop("n_out"))
        store.write_version(state, state_dir, epoch)
        valid = updated.where(F.col("lo") == F.col("hi")).select("track_id", F.col("lo").alias("features"))
        std = FT.standardize(valid, model["scaler"])
        nearest = A.nearest_centroid(std, model["seed_ids"], model["seed_vectors"], model["precision"])
        fresh = A.outlier_gate(nearest, threshold).select("track_id", "cluster_id", "distance")
        prev_assign = store.read_version(spark, assign_dir, store.latest_before(spark, assign_dir, epoch), ASSIGN_SCHEMA)
        assigned = prev_assign.join(touched, "track_id", "left_anti").unionByName(fresh)
        store.write_version(assigned, assign_dir, epoch)
        updated.unpersist()
        vectors.unpersist()

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    _run(stream, handle, checkpoint)


def read_assignments(spark: SparkSession, assign_dir: str) -> DataFrame:
    return store.read_latest(spark, assign_dir, ASSIGN_SCHEMA)
