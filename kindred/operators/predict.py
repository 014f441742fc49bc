"""Cluster movies by their ratings and predict ratings from similar movies of one cluster.

The model is a cleaned ratings table plus a movie cluster table. A request (user, movie)
is answered by the first rule that applies:

1. movie null or not in the ratings: 0, ``unknown_item``;
2. user not in the ratings: the movie's zero-filled mean, ``unknown_user``;
3. no rated movie of the user in the movie's cluster, or their weights sum to 0:
   the zero-filled mean, ``no_weight``;
4. otherwise the similarity-weighted mean of the user's ratings of those movies,
   ``weighted``.

Weights are raw dot products of the movies' rating vectors by default. Normalizing each
dot by a factor shared by all neighbours of a request would cancel out, so dot weights
give the same prediction; ``weight='cosine'`` uses true cosine similarity instead.
Everything is joins and aggregates keyed by request, so Catalyst sees the whole plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators import ward
from kindred.operators.ratings import count_users, movie_zero_filled_means, user_rating_scaler
from kindred.operators.similarity import corated_pair_sums, items_with_near_ones, movie_norms, pair_dots, sent_if_few

UNKNOWN_ITEM = "unknown_item"
UNKNOWN_USER = "unknown_user"
NO_WEIGHT = "no_weight"
WEIGHTED = "weighted"

DEFAULT_THRESHOLD = 200.0


# --------------------------------------------------------------------------------------
# Movie clustering
# --------------------------------------------------------------------------------------


def scaled_movie_entries(clean: DataFrame) -> DataFrame:
    """(user_id, movie_id, x) with x = rating / scale_u, 0 where the user's scale is 0.

    Each movie is a vector over all users with coordinate (r - mean_u) / scale_u, the
    unrated cells counting as r = 0. Subtracting the same vector (-mean_u / scale_u)
    from every movie leaves all distances unchanged and makes the vectors sparse: only
    rated cells are non-zero.
    """
    scaler = user_rating_scaler(clean)
    return clean.join(scaler, "user_id").select(
        "user_id", "movie_id",
        F.when(F.col("scale") == 0, F.lit(0.0)).otherwise(F.col("rating") / F.col("scale")).alias("x"),
    )


def scaled_movie_norms(entries: DataFrame) -> DataFrame:
    """(movie_id, q, k): squared norm and number of rated cells of each movie vector."""
    return entries.groupBy("movie_id").agg(F.sum(F.col("x") * F.col("x")).alias("q"), F.count(F.lit(1)).alias("k"))


def movie_ward_inputs(clean: DataFrame, chunk_size: int = 1024, max_height: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Singleton clusters with squared norms, and exact squared distances of co-rated pairs.

    With ``max_height`` only of the movies that can merge below it: a merge never comes closer to
    a third cluster than its parts were, so a movie that is as far from all others stays alone.
    """
    entries = scaled_movie_entries(clean).cache()
    if max_height is not None:
        near = items_with_near_ones(entries, max_height).checkpoint()
        entries = entries.join(sent_if_few(near), "movie_id", "left_semi").checkpoint()
    norms = scaled_movie_norms(entries).cache()
    clusters = ward.singleton_clusters(norms.select(F.col("movie_id").alias("id"), "q"), q="q")
    sums = corated_pair_sums(entries, chunk_size=chunk_size)
    na = norms.select(F.col("movie_id").alias("a"), F.col("q").alias("qa"), F.col("k").alias("ka"))
    nb = norms.select(F.col("movie_id").alias("b"), F.col("q").alias("qb"), F.col("k").alias("kb"))
    # |a - b|^2 = (unshared part of a) + (unshared part of b) + shared differences;
    # an unshared part is exactly 0 when every rater of the movie is shared.
    rest_a = F.when(F.col("n_shared") == F.col("ka"), F.lit(0.0)).otherwise(F.col("qa") - F.col("sa"))
    rest_b = F.when(F.col("n_shared") == F.col("kb"), F.lit(0.0)).otherwise(F.col("qb") - F.col("sb"))
    pairs = sums.join(na, "a").join(nb, "b").select(
        "a", "b", F.greatest(rest_a + rest_b + F.col("dd"), F.lit(0.0)).alias("s"), (F.col("qa") + F.col("qb")).alias("u"), F.lit(1).cast("long").alias("k")
    )
    return clusters, pairs


def movie_ward_dendrogram(
    clean: DataFrame,
    *,
    max_height: float | None = None,
    local_cap: int = ward.DEFAULT_LOCAL_CAP,
) -> DataFrame:
    """Exact Ward tree of movies as vectors of per-user standardized ratings."""
    clusters, pairs = movie_ward_inputs(clean, max_height=max_height)
    return ward.ward_tree(clusters, pairs, dense=False, local_cap=local_cap, max_height=max_height)


def movie_item_clusters(
    clean: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    local_cap: int = ward.DEFAULT_LOCAL_CAP,
    tree: DataFrame | None = None,
) -> DataFrame:
    """(movie_id, cluster_id): the movie tree cut at ``threshold``; cluster_id is the smallest member."""
    if tree is None:
        tree = movie_ward_dendrogram(clean, max_height=threshold, local_cap=local_cap)
    movies = clean.select(F.col("movie_id").alias("id")).distinct().cache()
    return ward.cut_at(tree, movies, threshold, local_cap).select(F.col("id").alias("movie_id"), "cluster_id")


# --------------------------------------------------------------------------------------
# Model and prediction
# --------------------------------------------------------------------------------------


@dataclass
class RatingModel:
    """Cleaned (or training) ratings with the movie clusters built from them."""

    ratings: DataFrame
    clusters: DataFrame
    n_users: int

    @classmethod
    def build(cls, ratings: DataFrame, threshold: float = DEFAULT_THRESHOLD, **kw) -> RatingModel:
        ratings = ratings.select("user_id", "movie_id", "rating")
        return cls(ratings, movie_item_clusters(ratings, threshold, **kw), count_users(ratings))

    @cached_property
    def shared_clusters(self) -> DataFrame:
        """(movie_id, cluster_id) of the clusters with several movies: only there does a movie have others to compare with."""
        several = self.clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return sent_if_few(self.clusters.join(several, "cluster_id", "left_semi").select("movie_id", "cluster_id").cache())

    @cached_property
    def shared_ratings(self) -> DataFrame:
        """(user_id, movie_id, rating, cluster_id): the ratings of the movies in ``shared_clusters``."""
        return self.ratings.select("user_id", "movie_id", "rating").join(self.shared_clusters, "movie_id").cache()


def cold_start_flags(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Adds known_item and known_user: whether the movie and the user appear in the ratings."""
    movies = ratings.select("movie_id").distinct().withColumn("known_item", F.lit(True))
    users = ratings.select("user_id").distinct().withColumn("known_user", F.lit(True))
    return (
        requests.join(movies, "movie_id", "left")
        .join(users, "user_id", "left")
        .withColumn("known_item", F.coalesce("known_item", F.lit(False)))
        .withColumn("known_user", F.coalesce("known_user", F.lit(False)))
    )


def cluster_neighbours(requests: DataFrame, model: RatingModel, key: Sequence[str]) -> DataFrame:
    """(key..., user_id, movie_id, neighbour_id, rating): the movies of the requested
    movie's cluster that the user rated, the requested movie itself included. Not capped.

    The requested movie is looked up by itself, so a movie alone in its cluster needs no more.
    """
    columns = list(dict.fromkeys([*key, "user_id", "movie_id"]))
    asked = requests.select(*columns)
    return _own_ratings(asked, model.ratings).unionByName(_other_neighbours(asked, model))


def _own_ratings(asked: DataFrame, ratings: DataFrame) -> DataFrame:
    """The requests whose movie the user rated, as neighbours of themselves."""
    found = asked.join(ratings.select("user_id", "movie_id", F.col("rating").alias("_rating")), ["user_id", "movie_id"])
    return found.select(*asked.columns, F.col("movie_id").alias("neighbour_id"), F.col("_rating").alias("rating"))


def _other_neighbours(asked: DataFrame, model: RatingModel) -> DataFrame:
    rated = model.shared_ratings.select("user_id", "cluster_id", F.col("movie_id").alias("neighbour_id"), "rating")
    others = asked.join(model.shared_clusters, "movie_id").join(rated, ["user_id", "cluster_id"]).where("neighbour_id <> movie_id")
    return others.select(*asked.columns, "neighbour_id", "rating")


def neighbour_weights(neighbours: DataFrame, model: RatingModel, key: Sequence[str]) -> DataFrame:
    """Adds dot = dot(i, j), weight = dot / (|i| sqrt(sum_m |m|^2)) and cosine = dot / (|i| |j|)."""
    key = list(key)
    others = neighbours.where("neighbour_id <> movie_id").select(F.col("movie_id").alias("i"), F.col("neighbour_id").alias("j"))
    dots = pair_dots(model.shared_ratings, others)
    norms = movie_norms(model.ratings)
    ni = norms.select(F.col("movie_id"), F.col("norm").alias("norm_i"))
    nj = norms.select(F.col("movie_id").alias("neighbour_id"), F.col("norm").alias("norm_j"), F.col("norm2").alias("norm2_j"))
    joined = (
        neighbours.join(dots.withColumnRenamed("i", "movie_id").withColumnRenamed("j", "neighbour_id"),
                        ["movie_id", "neighbour_id"], "left")
        .join(ni, "movie_id")
        .join(nj, "neighbour_id")
        .withColumn("dot", F.when(F.col("neighbour_id") == F.col("movie_id"), F.col("norm2_j")).otherwise(F.coalesce("dot", F.lit(0.0))))
    )
    frob = F.sqrt(F.sum("norm2_j").over(Window.partitionBy(*key)))
    return joined.select(
        *key, "user_id", "movie_id", "neighbour_id", "rating", "dot",
        (F.col("dot") / (F.col("norm_i") * frob)).alias("weight"),
        F.when(F.col("neighbour_id") == F.col("movie_id"), F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), F.col("dot") / (F.col("norm_i") * F.col("norm_j"))))
        .alias("cosine"),
    )


def weighted_ratings(weights: DataFrame, key: Sequence[str], weight: str = "dot") -> DataFrame:
    """(key..., rating, weight_sum): sum w r / sum w per request; NULL rating when the sum is 0."""
    w = F.col(weight)
    return weights.groupBy(*key).agg(F.sum(w * F.col("rating")).alias("_num"), F.sum(w).alias("weight_sum")).select(
        *key,
        F.when(F.col("weight_sum") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_num") / F.col("weight_sum"))
        .alias("rating"),
        "weight_sum",
    )


class LookedUp(NamedTuple):
    """What is known of requests whatever the movie clusters are, so that several clusterings can share it."""

    requests: DataFrame  #: (key..., user_id, movie_id, known_item, known_user, _mean)
    own: DataFrame  #: the requested movies that the user rated, as ``cluster_neighbours`` gives them

    def cache(self) -> LookedUp:
        return LookedUp(self.requests.cache(), self.own.cache())


def look_up(requests: DataFrame, ratings: DataFrame, n_users: int, key: Sequence[str] = ("request_id",)) -> LookedUp:
    asked = requests.select(*dict.fromkeys([*key, "user_id", "movie_id"]))
    means = movie_zero_filled_means(ratings, n_users).withColumnRenamed("mean", "_mean")
    return LookedUp(cold_start_flags(asked, ratings).join(means, "movie_id", "left"), _own_ratings(asked, ratings))


def predict(
    requests: DataFrame,
    model: RatingModel,
    key: Sequence[str] = ("request_id",),
    weight: str = "dot",
) -> DataFrame:
    """(key..., user_id, movie_id, prediction, source) for every request row."""
    return predict_looked_up(look_up(requests, model.ratings, model.n_users, key), model, key, weight)


def predict_looked_up(known: LookedUp, model: RatingModel, key: Sequence[str] = ("request_id",), weight: str = "dot") -> DataFrame:
    """``predict`` for requests that ``look_up`` found in the model's ratings."""
    if weight not in ("dot", "cosine"):
        raise ValueError("weight must be 'dot' or 'cosine'")
    key = list(key)
    columns = list(dict.fromkeys([*key, "user_id", "movie_id"]))
    neighbours = known.own.unionByName(_other_neighbours(known.requests.select(*columns), model))  # none for unknown movies and users
    wr = weighted_ratings(neighbour_weights(neighbours, model, key), key, weight).select(*key, F.col("rating").alias("_wr"))
    prediction = (
        F.when(~F.col("known_item"), F.lit(0.0))
        .when(~F.col("known_user"), F.col("_mean"))
        .when(F.col("_wr").isNull(), F.col("_mean"))
        .otherwise(F.col("_wr"))
    )
    source = (
        F.when(~F.col("known_item"), F.lit(UNKNOWN_ITEM))
        .when(~F.col("known_user"), F.lit(UNKNOWN_USER))
        .when(F.col("_wr").isNull(), F.lit(NO_WEIGHT))
        .otherwise(F.lit(WEIGHTED))
    )
    return known.requests.join(wr, key, "left").select(*columns, prediction.alias("prediction"), source.alias("source"))


def movie_pair_similarity(model: RatingModel, chunk_size: int = 1024) -> DataFrame:
    """(item_a, item_b, dot, cosine) for ordered pairs of movies in one cluster sharing a rater."""
    entries = model.shared_ratings.withColumnRenamed("rating", "x")
    sums = corated_pair_sums(entries, groups=["cluster_id"], chunk_size=chunk_size)
    norms = movie_norms(model.ratings)
    na = norms.select(F.col("movie_id").alias("a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("movie_id").alias("b"), F.col("norm").alias("nb"))
    half = sums.join(na, "a").join(nb, "b").select(
        "a", "b", "dot", F.least(F.lit(1.0), F.col("dot") / (F.col("na") * F.col("nb"))).alias("cosine")
    )
    selfs = norms.select(F.col("movie_id").alias("a"), F.col("movie_id").alias("b"), F.col("norm2").alias("dot"),
                         F.lit(1.0).alias("cosine"))
    return (
        half.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "dot", "cosine")
        .unionByName(half.select(F.col("b").alias("item_a"), F.col("a").alias("item_b"), "dot", "cosine"))
        .unionByName(selfs.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "dot", "cosine"))
    )


def recommend_top_k(model: RatingModel, k: int = 10) -> DataFrame:
    """The k best-predicted unrated movies per user from the clusters of movies they rated.

    Candidates with a weighted prediction come from joining each user's ratings with
    the movies co-rated with them in the same cluster. The other candidates predict the
    movie's zero-filled mean, which does not depend on the user, so only the top few by
    mean of each cluster are needed per user: the top (k + number of the user's
    excluded movies in that cluster), fetched by rank. No user-by-cluster product is
    formed. A movie alone in its cluster brings no candidates, so its ratings stay out.
    """
    ratings = model.shared_ratings
    clusters = model.shared_clusters
    sim = movie_pair_similarity(model)
    rated = ratings.select("user_id", "cluster_id", F.col("movie_id").alias("j"), "rating")
    # weighted candidates: movies c co-rated with some j the user rated, same cluster, c not rated by the user
    links = sim.where(F.col("item_a") != F.col("item_b")).select(F.col("item_a").alias("c"), F.col("item_b").alias("j"), "dot")
    scored = (
        rated.join(links, "j")
        .groupBy("user_id", "c")
        .agg(F.sum(F.col("dot") * F.col("rating")).alias("num"), F.sum("dot").alias("den"))
        .join(ratings.select("user_id", F.col("movie_id").alias("c")), ["user_id", "c"], "left_anti")
        .select("user_id", F.col("c").alias("movie_id"), (F.col("num") / F.col("den")).alias("prediction"))
    )
    # fallback candidates: ranked by zero-filled mean within the cluster
    means = movie_zero_filled_means(model.ratings, model.n_users)
    ranked = clusters.join(means, "movie_id").withColumn(
        "crank", F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.desc("mean"), F.asc("movie_id")))
    )
    excluded = (
        ratings.select("user_id", "movie_id")
        .unionByName(scored.select("user_id", "movie_id"))
        .join(clusters, "movie_id")
    )
    per_cluster = excluded.groupBy("user_id", "cluster_id").agg(F.count(F.lit(1)).alias("n_excl"))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_movies"))
    open_clusters = per_cluster.join(sizes, "cluster_id").where("n_excl < n_movies")
    wanted = open_clusters.select(
        "user_id", "cluster_id",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(k) + F.col("n_excl"), F.col("n_movies")).cast("int"))).alias("crank"),
    )
    fallback = (
        wanted.join(ranked, ["cluster_id", "crank"])
        .join(excluded.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
        .select("user_id", "movie_id", F.col("mean").alias("prediction"))
    )
    candidates = scored.unionByName(fallback)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("prediction"), F.asc("movie_id")))
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "prediction")
    )


