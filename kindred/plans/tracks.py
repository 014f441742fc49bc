"""Track clustering jobs. Each public function takes (spark, data_dir, ...) and returns a DataFrame.

The pipeline: raw feature rows become validated vectors; the ``small`` subset is
standardized by its own scaler and clustered by exact Ward for k = 8..16; every track is
then standardized by a scaler fitted on all tracks and assigned to the nearest k = 8
seed centroid by a precision-scaled distance, with an outlier gate; clusters are
profiled by genre. The two scalings differ on purpose: seeds stay in the subset's space.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.vectors import euclidean_distance
from kindred.operators import assign as A
from kindred.operators import features as FT
from kindred.operators import neighbours as N
from kindred.operators import quality as Q
from kindred.operators import ward
from kindred.sources.csv import ingest_features_csv, ingest_tracks_csv
from kindred.sources.store import save_table
from kindred.sources.tables import feature_columns, read_track_features, read_tracks

SUBSET = "small"
SWEEP_KS = tuple(range(8, 17))
SEED_K = 8
GATE = 30.0


class TrackPipeline:
    """Shared, cached intermediate results of the track jobs for one data folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str = "", subset: str = SUBSET, local_cap: int = ward.DEFAULT_LOCAL_CAP, tables: tuple[DataFrame, DataFrame] | None = None
    ):
        """``tables`` gives the tracks and their features directly, instead of a folder that holds them."""
        if tables:
            self.tracks, self.raw_features = tables
        self.spark = spark
        self.data_dir = data_dir
        self.subset = subset
        self.local_cap = local_cap

    @cached_property
    def tracks(self) -> DataFrame:
        return read_tracks(self.spark, self.data_dir)

    @cached_property
    def raw_features(self) -> DataFrame:
        return read_track_features(self.spark, self.data_dir)

    @cached_property
    def columns(self) -> list[str]:
        return feature_columns(self.raw_features)

    @property
    def dim(self) -> int:
        return len(self.columns)

    @cached_property
    def vectors(self) -> DataFrame:
        return FT.track_feature_vectors(self.raw_features, self.columns).cache()

    @cached_property
    def subset_tracks(self) -> DataFrame:
        return FT.filter_subset(self.tracks, self.subset).select("track_id", "set_split", "track_genre_top")

    @cached_property
    def subset_vectors(self) -> DataFrame:
        return FT.select_by_ids(self.vectors, self.subset_tracks).cache()

    @cached_property
    def scaler_small(self):
        return FT.fit_scaler(self.subset_vectors, self.dim)

    @cached_property
    def scaler_all(self):
        return FT.fit_scaler(self.vectors, self.dim)

    @cached_property
    def std_small(self) -> DataFrame:
        return FT.standardize(self.subset_vectors, self.scaler_small).cache()

    @cached_property
    def std_all(self) -> DataFrame:
        return FT.standardize(self.vectors, self.scaler_all).cache()

    @cached_property
    def tree(self) -> DataFrame:
        points = self.std_small.select(F.col("track_id").alias("id"), "features")
        return ward.ward_dendrogram(points, local_cap=self.local_cap).cache()

    @cached_property
    def subset_ids(self) -> DataFrame:
        return self.std_small.select(F.col("track_id").alias("id"))

    def cuts(self, ks: Sequence[int]) -> DataFrame:
        return ward.cut_many_k(self.tree, self.subset_ids, ks, self.local_cap).select(
            F.col("k").cast("int").alias("k"), F.col("id").alias("track_id"), "cluster_id"
        )

    @cached_property
    def sweep(self) -> DataFrame:
        """Metrics per (k, cluster). Cuts of one tree are nested, so a cluster shared by
        several k (same smallest id, same size) is measured once, at the smallest k, and
        reused. A cluster that splits keeps its id, so members are grouped by that k too."""
        labels = self.cuts(SWEEP_KS).cache()
        sizes = labels.groupBy("k", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
        first_k = sizes.groupBy("cluster_id", "n").agg(F.min("k").alias("k"))
        members = (
            labels.join(first_k.select("k", "cluster_id"), ["k", "cluster_id"])
            .join(self.std_small, "track_id")
            .select("k", "cluster_id", F.col("track_id").alias("id"), "features")
        )
        distinct = Q.cluster_metrics(members, ["k", "cluster_id"], "k int, cluster_id long")
        return (
            sizes.join(distinct.select("cluster_id", "n", "centroid", "radius", "diameter", "density_r", "density_d"),
                       ["cluster_id", "n"])
            .select("k", "cluster_id", "n", "centroid", "radius", "diameter", "density_r", "density_d")
            .cache()
        )

    @cached_property
    def seed_centroids(self) -> DataFrame:
        """(cluster_id, n, centroid) of the k = 8 cut; the assignment needs no other metric."""
        members = self.cuts([SEED_K]).join(self.std_small, "track_id").select("cluster_id", "features")
        return Q.cluster_centroids(members, ["cluster_id"]).cache()

    @cached_property
    def seeds(self) -> tuple[list[int], list[list[float]]]:
        rows = self.seed_centroids.select("cluster_id", "centroid").collect()
        rows.sort(key=lambda r: r["cluster_id"])
        return [r["cluster_id"] for r in rows], [list(r["centroid"]) for r in rows]

    @cached_property
    def covariance(self) -> np.ndarray:
        return FT.covariance_matrix(self.std_all, self.dim)

    @cached_property
    def precision(self) -> np.ndarray:
        return FT.precision_diagonal(self.covariance, self.columns)

    def gated(self, threshold: float = GATE) -> DataFrame:
        ids, vecs = self.seeds
        nearest = A.nearest_centroid(self.std_all, ids, vecs, self.precision.tolist())
        return A.outlier_gate(nearest, threshold)

    @cached_property
    def assignment(self) -> DataFrame:
        return self.gated(GATE).select("track_id", "features", "nearest_id", "distance", "row_std", "gate", "cluster_id").cache()


# --------------------------------------------------------------------------------------
# Vectors and scaling
# --------------------------------------------------------------------------------------


def track_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return TrackPipeline(spark, data_dir).vectors


def validate_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that give no vector, by reason. Stored as ``track_vectors_quarantine``, the vectors as ``track_vectors``."""
    p = TrackPipeline(spark, data_dir)
    save_table(p.vectors, "track_vectors")
    return save_table(FT.validate_track_features(p.raw_features, p.columns), "track_vectors_quarantine")


def small_subset_tracks(spark: SparkSession, data_dir: str, subset: str = SUBSET) -> DataFrame:
    return TrackPipeline(spark, data_dir, subset).subset_tracks


def subset_feature_rows(spark: SparkSession, data_dir: str, subset: str = SUBSET) -> DataFrame:
    return TrackPipeline(spark, data_dir, subset).subset_vectors


def feature_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    rows = [("small", p.subset_vectors.count(), p.dim), ("all", p.vectors.count(), p.dim)]
    return spark.createDataFrame(rows, "scope string, n_rows bigint, n_cols int")


def feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    frames = []
    for scope, scaler in (("small", p.scaler_small), ("all", p.scaler_all)):
        pdf = scaler.copy()
        pdf.insert(0, "scope", scope)
        pdf.insert(2, "column_name", p.columns)
        frames.append(pdf)
    return spark.createDataFrame(
        pd.concat(frames, ignore_index=True), "scope string, dim int, column_name string, mean double, scale double"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    return p.std_small.select(F.lit("small").alias("scope"), "track_id", "features").unionByName(
        p.std_all.select(F.lit("all").alias("scope"), "track_id", "features")
    )


def track_row_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.track_row_std(TrackPipeline(spark, data_dir).std_all)


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    return FT.covariance_table(spark, p.covariance)


def precision_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    diag = p.precision
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(diag)], "dim int, precision double")


def similar_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k tracks that sound most like each track: its true nearest by the distance of standardized features."""
    points = TrackPipeline(spark, data_dir).std_all.select(F.col("track_id").alias("id"), "features")
    return N.nearest_points(points, k).withColumnRenamed("id", "track_id")


# --------------------------------------------------------------------------------------
# Given groups: top genres
# --------------------------------------------------------------------------------------


def _genre_points(p: TrackPipeline) -> DataFrame:
    genres = p.tracks.where(F.col("track_genre_top").isNotNull()).select("track_id", F.col("track_genre_top").alias("genre"))
    return p.std_all.join(genres, "track_id").select("genre", F.col("track_id").alias("id"), "features")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cluster_centroids(_genre_points(TrackPipeline(spark, data_dir)), ["genre"])


def cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _genre_points(TrackPipeline(spark, data_dir))
    return Q.cluster_radius(pts, Q.cluster_centroids(pts, ["genre"]), ["genre"])


def cluster_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _genre_points(TrackPipeline(spark, data_dir))
    return Q.cluster_diameter(pts, ["genre"], "genre string")


def cluster_density(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _genre_points(TrackPipeline(spark, data_dir)).cache()
    m = Q.cluster_metrics(pts, ["genre"], "genre string")
    return m.select("genre", "n", "radius", "diameter", "density_r", "density_d")


def approx_cluster_diameter(spark: SparkSession, data_dir: str, ratio: float = 0.95) -> DataFrame:
    pts = _genre_points(TrackPipeline(spark, data_dir)).cache()
    return Q.approx_diameter(pts, ["genre"], "genre string", ratio)


# --------------------------------------------------------------------------------------
# Ward on the subset
# --------------------------------------------------------------------------------------


def track_ward_dendrogram(spark: SparkSession, data_dir: str, local_cap: int = ward.DEFAULT_LOCAL_CAP) -> DataFrame:
    return TrackPipeline(spark, data_dir, local_cap=local_cap).tree


def track_ward_cut_k(spark: SparkSession, data_dir: str, ks: Sequence[int] = SWEEP_KS) -> DataFrame:
    return TrackPipeline(spark, data_dir).cuts(ks)


def track_ward_cut_threshold(spark: SparkSession, data_dir: str, threshold: float = 25.0) -> DataFrame:
    """Subset labels from the merges strictly below ``threshold`` (clusters are otherwise chosen by count)."""
    p = TrackPipeline(spark, data_dir)
    return ward.cut_at(p.tree, p.subset_ids, threshold, p.local_cap).select(F.col("id").alias("track_id"), "cluster_id")


def track_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centroid, extent and densities of every cluster for k = 8..16. Stored as table ``track_clusters``."""
    return save_table(TrackPipeline(spark, data_dir).sweep, "track_clusters")


def finite_cluster_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.finite_densities(TrackPipeline(spark, data_dir).sweep, ["k", "cluster_id"])


def track_density_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.mean_density(TrackPipeline(spark, data_dir).sweep, ["k"])


def track_threshold_counts(spark: SparkSession, data_dir: str, thresholds: Sequence[float]) -> DataFrame:
    from kindred.plans.movies import threshold_count

    p = TrackPipeline(spark, data_dir)
    return threshold_count(p.tree, p.std_small.count(), thresholds, "tracks")


def cluster_members(spark: SparkSession, data_dir: str, cluster_id: int | None = None) -> DataFrame:
    """Standardized subset vectors with their k = 8 cluster; optionally one cluster only."""
    p = TrackPipeline(spark, data_dir)
    labels = p.cuts([SEED_K]).select("track_id", "cluster_id")
    out = labels.join(p.std_small, "track_id").select("track_id", "cluster_id", "features")
    return out if cluster_id is None else out.where(F.col("cluster_id") == F.lit(int(cluster_id)))


# --------------------------------------------------------------------------------------
# Full assignment
# --------------------------------------------------------------------------------------


def scaled_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    ids, vecs = p.seeds
    return A.scaled_centroid_distances(p.std_all, ids, vecs, p.precision.tolist())


def nearest_seed_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return TrackPipeline(spark, data_dir).assignment.select("track_id", F.col("nearest_id").alias("cluster_id"), "distance")


def outlier_gate(spark: SparkSession, data_dir: str, threshold: float = GATE) -> DataFrame:
    return TrackPipeline(spark, data_dir).gated(threshold).select(
        "track_id", "nearest_id", "distance", "row_std", "gate", "cluster_id"
    )


def refreshed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    return A.refresh_centroids(p.assignment, p.seeds[0])


def track_full_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track's cluster, null for outliers, and distance to the nearest seed.

    Stored as table ``track_assignments``, and the clusters' new centroids as ``refreshed_centroids``.
    """
    return _store_assignments(TrackPipeline(spark, data_dir))


def _store_assignments(p: TrackPipeline) -> DataFrame:
    save_table(A.refresh_centroids(p.assignment, p.seeds[0]), "refreshed_centroids")
    return save_table(p.assignment.select("track_id", "cluster_id", "distance"), "track_assignments")


def track_refined_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track's cluster after assignment and centroid refresh were repeated until no track changed its cluster.

    Stored as table ``refined_assignments``, and the last centroids as ``refined_centroids``.
    """
    p = TrackPipeline(spark, data_dir)
    ids, vecs = p.seeds
    labels, centroids = A.refine_clusters(p.std_all, ids, vecs, p.precision.tolist(), GATE)
    save_table(spark.createDataFrame([(i, c.tolist()) for i, c in zip(ids, centroids)], "cluster_id long, centroid array<double>"), "refined_centroids")
    return save_table(labels, "refined_assignments")


def _assigned_genres(p: TrackPipeline) -> DataFrame:
    return (
        p.assignment.where(F.col("cluster_id").isNotNull())
        .select("track_id", "cluster_id")
        .join(p.tracks.select("track_id", F.col("track_genre_top").alias("genre")), "track_id")
        .where(F.col("genre").isNotNull())
    )


def assigned_track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assigned_genres(TrackPipeline(spark, data_dir))


def cluster_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _genre_counts(TrackPipeline(spark, data_dir))


def _genre_counts(p: TrackPipeline) -> DataFrame:
    return _assigned_genres(p).groupBy("cluster_id", "genre").agg(F.count(F.lit(1)).alias("n"))


def track_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres of every cluster's tracks, most frequent first. Stored as table ``genre_profile``."""
    return _store_genre_profile(cluster_genre_counts(spark, data_dir))


def _store_genre_profile(counts: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.desc("n"), F.asc("genre")))
    return save_table(counts.select("cluster_id", "genre", "n", rank.alias("rank")), "genre_profile")


def track_study_from_csv(spark: SparkSession, tracks_path: str, features_path: str) -> DataFrame:
    """The whole study from two CSV exports: returns the ranked genre profile of every cluster.

    Both exports are stored first, as tables ``tracks`` and ``track_features``, and everything else
    reads what was stored. The tables ``track_clusters``, ``refreshed_centroids``,
    ``track_assignments`` and ``genre_profile`` are those of the single jobs. A rerun replaces them all.
    """
    p = TrackPipeline(spark, tables=(ingest_tracks_csv(spark, tracks_path), ingest_features_csv(spark, features_path)))
    save_table(p.sweep, "track_clusters")
    _store_assignments(p)
    return _store_genre_profile(_genre_counts(p))


def suggested_track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top genre of its cluster for every assigned track without one, with that genre's share of the cluster's labelled tracks."""
    p = TrackPipeline(spark, data_dir)
    counts = _assigned_genres(p).groupBy("cluster_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("cluster_id").agg(F.min(F.struct(-F.col("n"), "genre"))["genre"].alias("genre"), (F.max("n") / F.sum("n")).alias("share"))
    unlabelled = p.tracks.where(F.col("track_genre_top").isNull()).select("track_id")
    return p.assignment.select("track_id", "cluster_id").join(unlabelled, "track_id").join(F.broadcast(top), "cluster_id").select("track_id", "cluster_id", "genre", "share")


def cluster_genre_purity(spark: SparkSession, data_dir: str, ks: Sequence[int] = SWEEP_KS) -> DataFrame:
    """Share of each cluster's labelled tracks that carry its top genre, to compare choices of k.

    For every k all tracks are assigned to the centroids of that cut, outliers left out. Ties
    for the top genre go to the first in code point order; clusters without labelled tracks have none.
    """
    p = TrackPipeline(spark, data_dir)
    members = p.cuts(ks).join(p.std_small, "track_id").select("k", "cluster_id", "features")
    seeds = Q.cluster_centroids(members, ["k", "cluster_id"]).orderBy("k", "cluster_id").collect()  # at most sum(ks) rows
    assigned = []
    for k in ks:
        own = [r for r in seeds if r["k"] == k]
        nearest = A.nearest_centroid(p.std_all, [r["cluster_id"] for r in own], [list(r["centroid"]) for r in own], p.precision.tolist())
        assigned.append(A.outlier_gate(nearest, GATE).select(F.lit(k).alias("k"), "track_id", "cluster_id").where("cluster_id is not null"))
    genres = reduce(DataFrame.unionByName, assigned).join(p.tracks.select("track_id", F.col("track_genre_top").alias("genre")), "track_id", "left")
    counts = genres.groupBy("k", "cluster_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    labelled = F.when(F.col("genre").isNotNull(), F.col("n"))
    found = counts.groupBy("k", "cluster_id").agg(
        F.sum("n").alias("n_tracks"), F.sum(labelled).alias("n_labelled"), F.max(labelled).alias("top"),
        F.min(F.when(labelled.isNotNull(), F.struct(-labelled, "genre")))["genre"].alias("top_genre"),
    )
    every = spark.createDataFrame([(r["k"], r["cluster_id"]) for r in seeds], "k int, cluster_id long")
    return every.join(found, ["k", "cluster_id"], "left").select(
        "k", "cluster_id", F.coalesce("n_tracks", F.lit(0)).alias("n_tracks"), F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"),
        "top_genre", (F.col("top") / F.col("n_labelled")).alias("purity"),
    )


def outlier_track_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    return (
        p.assignment.where(F.col("cluster_id").isNull())
        .select("track_id", "nearest_id", "distance", "gate")
        .join(p.tracks.select("track_id", "track_genre_top", "artist_name"), "track_id", "left")
    )


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TrackPipeline(spark, data_dir)
    seeds = p.seed_centroids.select("cluster_id", F.col("n").alias("n_seed"), F.col("centroid").alias("seed"))
    refreshed = A.refresh_centroids(p.assignment, p.seeds[0])
    return seeds.join(refreshed, "cluster_id", "left").select(
        "cluster_id", "n_seed", F.col("n").alias("n_assigned"),
        F.when(F.col("n") > 0, euclidean_distance("seed", "centroid")).alias("shift"),
    )


def threshold_cluster_counts(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (25, 50, 100, 200, 400)
) -> DataFrame:
    from kindred.plans.movies import movie_threshold_counts

    return track_threshold_counts(spark, data_dir, thresholds).unionByName(
        movie_threshold_counts(spark, data_dir, thresholds)
    )
