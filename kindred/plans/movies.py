"""Movie rating jobs. Each function takes (spark, data_dir, ...) and returns a DataFrame.

``data_dir`` holds the ratings, rating_requests and movies tables as Parquet. Every job
starts from the cleaned ratings: valid rows only, latest rating per (user, movie).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.operators import predict as P
from kindred.operators import quality as Q
from kindred.operators import ratings as R
from kindred.operators import ward
from kindred.operators.similarity import movie_norms
from kindred.operators.sparse_quality import sparse_extents
from kindred.sources.csv import ingest_ratings_csv
from kindred.sources.store import load_table, save_table
from kindred.sources.tables import read_movies, read_ratings, read_requests

HOT_MOVIE = 11000000001


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_ratings(read_ratings(spark, data_dir))


def _by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ratings_by_user(read_ratings(spark, data_dir)).cache()


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ratings, latest rated_at per (user, movie) wins, ties by higher rating.

    Stored as table ``ratings``, and the rejected rows as ``ratings_quarantine``.
    """
    save_table(ratings_rejects(spark, data_dir), "ratings_quarantine")
    return save_table(_clean(spark, data_dir), "ratings")


def merge_ratings(batch: DataFrame, table: str = "ratings") -> DataFrame:
    """Merge new rating events into the stored ``table`` of cleaned ratings.

    The batch's rejects are stored as ``<table>_quarantine``. Merging a batch again, also after
    a stop between the two writes, leaves the same tables.
    """
    merged, rejects = R.upsert_ratings(load_table(batch.sparkSession, table), batch)
    save_table(rejects, f"{table}_quarantine")
    return save_table(merged, table)


def ratings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that are not ratings, with their reason and number of identical copies."""
    return R.ratings_rejects(read_ratings(spark, data_dir))


def user_rated_movies(spark: SparkSession, data_dir: str, users: Sequence[int] | None = None) -> DataFrame:
    """Ratings of a user list; by default the 10 most active users."""
    clean = _clean(spark, data_dir)
    users = R.users_by_activity(clean, 10) if users is None else users
    return R.user_rated_movies(clean, users)


def movie_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.movie_rating_vectors(_clean(spark, data_dir))


def movie_user_pivot(spark: SparkSession, data_dir: str, users: Sequence[int] | None = None) -> DataFrame:
    """Dense ratings of a short user list per movie; by default the 5 most active users."""
    clean = _clean(spark, data_dir)
    users = R.users_by_activity(clean, 5) if users is None else users
    return R.movie_user_pivot(clean, users)


def movie_zero_filled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.movie_zero_filled_means(_clean(spark, data_dir))


def user_rating_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_rating_scaler(_clean(spark, data_dir))


def ratings_shuffle_order(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return R.ratings_shuffle_order(_clean(spark, data_dir), seed)


def ratings_holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return R.ratings_holdout_split(_clean(spark, data_dir).select(*R.KEY).cache(), fraction, seed)


def movie_ward_dendrogram(spark: SparkSession, data_dir: str, local_cap: int = ward.DEFAULT_LOCAL_CAP) -> DataFrame:
    """Full exact Ward tree of all rated movies."""
    clean = _by_user(spark, data_dir)
    return P.movie_ward_dendrogram(clean, local_cap=local_cap)


def movie_item_clusters(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    """Movie clusters: the Ward tree cut at ``threshold``. Stored as table ``movie_clusters``."""
    clean = _by_user(spark, data_dir)
    return save_table(P.movie_item_clusters(clean, threshold), "movie_clusters")


def _model(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> P.RatingModel:
    clean = _by_user(spark, data_dir)
    model = P.RatingModel.build(clean, threshold)
    model.clusters = model.clusters.cache()
    return model


def build_rating_model(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    """Build the prediction model and store it; returns its movies with cluster, rating count, mean and norm.

    Stored as table ``rating_model``: the cleaned ratings, each with the columns of its movie. As
    this is one table, readers see either the old model or the new one, never parts of both.
    """
    model = _model(spark, data_dir, threshold)
    norms = movie_norms(model.ratings).select("movie_id", F.col("n").alias("n_ratings"), "norm")
    movies = model.clusters.join(R.movie_zero_filled_means(model.ratings, model.n_users), "movie_id").join(norms, "movie_id")
    columns = ["movie_id", "cluster_id", "n_ratings", "mean", "norm"]
    return save_table(model.ratings.join(movies, "movie_id"), "rating_model").select(*columns).distinct()


def stored_rating_model(spark: SparkSession) -> P.RatingModel:
    """The model that ``build_rating_model`` stored last, for ``predict.predict``; nothing is clustered again."""
    rows = load_table(spark, "rating_model")
    return P.RatingModel(rows.select("user_id", "movie_id", "rating"), rows.select("movie_id", "cluster_id").distinct(), R.count_users(rows))


def request_cold_start_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    requests = read_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
    return P.cold_start_flags(requests, clean).select("request_id", "user_id", "movie_id", "known_item", "known_user")


def request_cluster_neighbours(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    model = _model(spark, data_dir, threshold)
    requests = read_requests(spark, data_dir)
    flagged = P.cold_start_flags(requests.select("request_id", "user_id", "movie_id"), model.ratings)
    asked = flagged.where(F.col("known_item") & F.col("known_user"))
    return P.cluster_neighbours(asked, model, ["request_id"]).select("request_id", "neighbour_id", "rating")


def movie_pair_similarity(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    return P.movie_pair_similarity(_model(spark, data_dir, threshold))


def _request_weights(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    model = _model(spark, data_dir, threshold)
    requests = read_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
    flagged = P.cold_start_flags(requests, model.ratings)
    asked = flagged.where(F.col("known_item") & F.col("known_user"))
    return P.neighbour_weights(P.cluster_neighbours(asked, model, ["request_id"]), model, ["request_id"])


def neighbour_weights(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    return _request_weights(spark, data_dir, threshold).select("request_id", "neighbour_id", "dot", "weight")


def weighted_ratings(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    return P.weighted_ratings(_request_weights(spark, data_dir, threshold), ["request_id"])


def predict_requests(
    spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD, weight: str = "dot"
) -> DataFrame:
    """Prediction and rule for every request, from the model built on all cleaned ratings.

    Stored as table ``predictions_dot`` or ``predictions_cosine``, by ``weight``.
    """
    model = _model(spark, data_dir, threshold)
    requests = read_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
    return save_table(P.predict(requests, model, ["request_id"], weight), f"predictions_{weight}")


def predict_requests_cosine(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    return predict_requests(spark, data_dir, threshold, weight="cosine")


def predict_user_movie(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    movie_id: int = HOT_MOVIE,
    threshold: float = P.DEFAULT_THRESHOLD,
) -> DataFrame:
    """One (user, movie) prediction; the default user is the most active one."""
    model = _model(spark, data_dir, threshold)
    if user_id is None:
        user_id = R.users_by_activity(model.ratings, 1)[0]
    one = spark.createDataFrame([(int(user_id), int(movie_id))], "user_id bigint, movie_id bigint")
    return P.predict(one, model, ["user_id", "movie_id"]).select("user_id", "movie_id", "prediction", "source")


def movie_cluster_summary(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    """Per movie cluster: movies, rating rows, distinct raters and mean rating."""
    model = _model(spark, data_dir, threshold)
    per_movie = model.ratings.join(model.clusters, "movie_id")
    movies = model.clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_movies"))
    ratings = per_movie.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    return movies.join(ratings, "cluster_id", "left").select(
        "cluster_id", "n_movies",
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"),
        "mean_rating",
    )


def movie_cluster_genre_profile(spark: SparkSession, data_dir: str, threshold: float = P.DEFAULT_THRESHOLD) -> DataFrame:
    """Ranked genre counts per movie cluster; each distinct genre counts once per movie."""
    model = _model(spark, data_dir, threshold)
    movies = read_movies(spark, data_dir).where(F.col("genres").isNotNull()).select("movie_id", "genres")
    genres = (
        movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|")).alias("genre"))
        .where((F.col("genre") != "") & (F.col("genre") != "(no genres listed)"))
        .distinct()
    )
    counts = model.clusters.join(genres, "movie_id").groupBy("cluster_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.desc("n"), F.asc("genre")))
    return counts.select("cluster_id", "genre", "n", rank.alias("rank"))


# --------------------------------------------------------------------------------------
# Holdout evaluation
# --------------------------------------------------------------------------------------


def _holdout(spark: SparkSession, data_dir: str, fraction: float, seed: int):
    return _split(_by_user(spark, data_dir), fraction, seed)


def _split(clean: DataFrame, fraction: float, seed: int):
    train, test = R.split_ratings(clean, fraction, seed)
    return train.cache(), test.cache()


_TEST_ROW = ["user_id", "movie_id", "actual"]


def _predict_holdout(train: DataFrame, test: DataFrame, clusters: DataFrame) -> DataFrame:
    model = P.RatingModel(train, clusters, R.count_users(train))
    return _test_errors(_look_up_test(train, test, model.n_users), model)


def _look_up_test(train: DataFrame, test: DataFrame, n_users: int) -> P.LookedUp:
    return P.look_up(test.withColumnRenamed("rating", "actual"), train, n_users, _TEST_ROW)


def _test_errors(known: P.LookedUp, model: P.RatingModel) -> DataFrame:
    """Predictions of looked-up test rows, beside their actual ratings."""
    return P.predict_looked_up(known, model, _TEST_ROW).select(
        "user_id", "movie_id", F.col("actual").alias("rating"), "prediction", "source",
        F.abs(F.col("prediction") - F.col("actual")).alias("abs_error"),
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.1, threshold: float = P.DEFAULT_THRESHOLD
) -> DataFrame:
    """Per test row: actual rating, prediction from a model built on the training rows only."""
    train, test = _holdout(spark, data_dir, fraction, seed)
    clusters = P.movie_item_clusters(train, threshold).cache()
    return _predict_holdout(train, test, clusters)


def summarize_holdout(predictions: DataFrame) -> DataFrame:
    """(n_test, mae, n_weighted, n_no_weight, n_unknown_user, n_unknown_item)."""
    def count_of(src: str):
        return F.sum(F.when(F.col("source") == src, 1).otherwise(0)).cast("bigint")

    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("abs_error").alias("mae"),
        count_of(P.WEIGHTED).alias("n_weighted"),
        count_of(P.NO_WEIGHT).alias("n_no_weight"),
        count_of(P.UNKNOWN_USER).alias("n_unknown_user"),
        count_of(P.UNKNOWN_ITEM).alias("n_unknown_item"),
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.1, threshold: float = P.DEFAULT_THRESHOLD
) -> DataFrame:
    """Mean absolute error of cluster-based predictions on the seeded holdout, with rule counts.

    The predictions are stored as table ``holdout_predictions``.
    """
    predictions = holdout_predictions(spark, data_dir, seed, fraction, threshold)
    return summarize_holdout(save_table(predictions, "holdout_predictions"))


def rating_study_from_csv(
    spark: SparkSession, path: str, seed: int = 42, fraction: float = 0.1, threshold: float = P.DEFAULT_THRESHOLD
) -> DataFrame:
    """The whole study from a ratings export: (n_raw, n_clean, n_clusters, n_test, mae) of a seeded holdout.

    The export is stored first, as table ``raw_ratings``, and everything else reads what was stored:
    ``ratings`` and ``ratings_quarantine`` by the cleaning, ``training_clusters`` by the clustering of
    the training part, and ``holdout_predictions``. A rerun replaces them all.
    """
    raw = ingest_ratings_csv(spark, path)
    save_table(R.ratings_rejects(raw), "ratings_quarantine")
    clean = save_table(R.clean_ratings(raw), "ratings")
    by_user = clean.select("user_id", "movie_id", "rating").repartition("user_id").cache()
    train, test = _split(by_user, fraction, seed)
    clusters = save_table(P.movie_item_clusters(train, threshold), "training_clusters")
    predictions = save_table(_predict_holdout(train, test, clusters), "holdout_predictions")
    count = lambda of, what=F.count(F.lit(1)): F.lit(of.agg(what).first()[0]).cast("long")
    return predictions.agg(F.count(F.lit(1)).alias("n_test"), F.avg("abs_error").alias("mae")).select(
        count(raw).alias("n_raw"), count(clean).alias("n_clean"), count(clusters, F.count_distinct("cluster_id")).alias("n_clusters"), "n_test", "mae"
    )


def holdout_error_by_source(
    spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.1, threshold: float = P.DEFAULT_THRESHOLD
) -> DataFrame:
    pred = holdout_predictions(spark, data_dir, seed, fraction, threshold)
    return pred.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))


def holdout_error_by_user_activity(
    spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.1, threshold: float = P.DEFAULT_THRESHOLD
) -> DataFrame:
    """Holdout error by the user's number of training ratings: 0, 1, 2 to 3, 4 to 7 and so on, named by the least."""
    train, test = _holdout(spark, data_dir, fraction, seed)
    pred = _predict_holdout(train, test, P.movie_item_clusters(train, threshold).cache())
    known = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    power = F.expr("shiftleft(1L, length(bin(n_rows)) - 1)")
    return pred.join(known, "user_id", "left").groupBy(F.coalesce(power, F.lit(0)).alias("min_rows")).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("abs_error").alias("mae"),
        F.count_if(F.col("source") != P.WEIGHTED).alias("n_fallback"),
    )


def holdout_baselines(
    spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.1, threshold: float = P.DEFAULT_THRESHOLD
) -> DataFrame:
    """Holdout error of the cluster-based predictions beside that of plain averages of the training ratings.

    A movie or user without training ratings gets the overall mean.
    """
    train, test = _holdout(spark, data_dir, fraction, seed)
    pred = _predict_holdout(train, test, P.movie_item_clusters(train, threshold).cache())
    overall = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
    by_movie = train.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    by_user = train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    predicted = pred.join(by_movie, "movie_id", "left").join(by_user, "user_id", "left").select(
        "rating", F.col("prediction").alias("clusters"), overall.alias("overall_mean"),
        *(F.coalesce(c, overall).alias(c) for c in ("movie_mean", "user_mean")),
    )
    methods = ["clusters", "overall_mean", "movie_mean", "user_mean"]
    errors = predicted.agg(F.count(F.lit(1)).alias("n_test"), *(F.avg(F.abs(F.col(m) - F.col("rating"))).alias(m) for m in methods))
    rows = F.array(*(F.struct(F.lit(m).alias("method"), "n_test", F.col(m).alias("mae")) for m in methods))
    return errors.select(F.inline(rows))


def holdout_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (50, 100, 200, 400),
    seed: int = 42,
    fraction: float = 0.1,
) -> DataFrame:
    """Holdout error and training cluster count per movie-tree threshold.

    The training tree is built once, up to the largest threshold, and cut at each. What is known
    of the test rows without the clusters is looked up once.
    """
    train, test = _holdout(spark, data_dir, fraction, seed)
    tree = P.movie_ward_dendrogram(train, max_height=max(thresholds)).cache()
    movies, n_users = train.select("movie_id").distinct().cache(), R.count_users(train)
    known = _look_up_test(train, test, n_users).cache()
    parts = []
    for t in thresholds:
        clusters = P.movie_item_clusters(movies, t, tree=tree).cache()
        summary = summarize_holdout(_test_errors(known, P.RatingModel(train, clusters, n_users)))
        n_clusters = clusters.select(F.countDistinct("cluster_id")).first()[0]
        parts.append(
            summary.select(
                F.lit(float(t)).alias("threshold"), F.lit(n_clusters).cast("bigint").alias("n_clusters"), "n_test", "mae"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------------------
# Recommendations
# --------------------------------------------------------------------------------------


def top_k_cluster_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10, threshold: float = P.DEFAULT_THRESHOLD
) -> DataFrame:
    """The k best-predicted unrated movies per user from the clusters of movies they rated."""
    return P.recommend_top_k(_model(spark, data_dir, threshold), k)


def threshold_count(tree: DataFrame, n_leaves: int, thresholds: Sequence[float], name: str) -> DataFrame:
    """(tree, threshold, n_clusters) = leaves minus merges strictly below each threshold.

    One conditional count per threshold, all in a single pass over the tree.
    """
    spark = tree.sparkSession
    counts = tree.agg(
        *[F.count(F.when(F.col("height") < F.lit(float(t)), 1)).alias(f"t{i}") for i, t in enumerate(thresholds)]
    ).first()
    rows = [(name, float(t), int(n_leaves - counts[f"t{i}"])) for i, t in enumerate(thresholds)]
    return spark.createDataFrame(rows, "tree string, threshold double, n_clusters bigint")


def movie_cluster_ward_sweep(spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (25, 50, 100, 200, 400)) -> DataFrame:
    """Number of movie clusters and their mean finite densities at each distance threshold, to choose one.

    The tree is built once. Its cuts are nested, so a cluster that several of them share is measured once.
    """
    clean = _by_user(spark, data_dir)
    clusters, pairs = P.movie_ward_inputs(clean, max_height=max(thresholds))
    clusters, pairs = clusters.checkpoint(), pairs.checkpoint()
    tree = ward.ward_tree(clusters, pairs, dense=False, max_height=max(thresholds))
    movies = clean.select(F.col("movie_id").alias("id")).distinct().cache()
    labels = ward.cut_tree(tree.checkpoint(), movies, thresholds=list(thresholds)).checkpoint()
    sizes = labels.groupBy("key", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    once = sizes.groupBy("cluster_id", "n").agg(F.min("key").alias("key"))
    members = labels.join(once, ["key", "cluster_id"]).select(F.struct("cluster_id", "n").alias("cluster"), F.col("id").alias("item"), "n").checkpoint()
    entries = P.scaled_movie_entries(clean).select(F.col("movie_id").alias("item"), F.col("user_id").alias("coordinate"), "x")
    extents = sparse_extents(entries, clusters.select(F.col("id").alias("item"), "q"), pairs.select("a", "b", "s"), members)
    measured = Q.densities(sizes.withColumn("cluster", F.struct("cluster_id", "n")).join(extents, "cluster"))
    counts = sizes.groupBy("key").agg(F.count(F.lit(1)).alias("n_clusters"))
    return counts.join(Q.mean_density(measured, ["key"]), "key").select(F.col("key").alias("threshold"), "n_clusters", "mean_density_r", "mean_density_d")


def movie_threshold_counts(spark: SparkSession, data_dir: str, thresholds: Sequence[float]) -> DataFrame:
    clean = _by_user(spark, data_dir)
    tree = P.movie_ward_dendrogram(clean, max_height=max(thresholds)).cache()
    n = clean.select(F.countDistinct("movie_id")).first()[0]
    return threshold_count(tree, n, thresholds, "movies")
