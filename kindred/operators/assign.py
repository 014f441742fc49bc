"""One-pass extension of a subset clustering to all points, with an outlier gate.

Given k seed centroids, each point is compared with every seed by a per-dimension
scaled distance, takes its nearest seed (ties: smaller cluster id), and keeps that label
only if the distance is below ``threshold`` times the spread of the point's own
coordinates. Accepted points give refreshed centroids. There are no chunks, no
compression or retained sets and no second pass: one assignment pass and one mean.

The k seeds and the d divisors (k x d values, bounded by the model, not the data) are
captured by an Arrow-batched map, so the assignment is a narrow map with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.batches import feature_blocks
from kindred.functions.vectors import row_std
from kindred.operators.quality import cluster_centroids


def _distance_matrix(x: np.ndarray, seeds: np.ndarray, inv: np.ndarray) -> np.ndarray:
    """(n, k) matrix of sqrt(sum_j (x_j - c_j)^2 * inv_j)."""
    out = np.empty((x.shape[0], seeds.shape[0]))
    for c in range(seeds.shape[0]):
        d = x - seeds[c]
        out[:, c] = np.sqrt(np.einsum("ij,ij,j->i", d, d, inv))
    return out


def _model_arrays(seed_ids, seed_vectors, divisors):
    order = np.argsort(np.asarray(seed_ids, dtype=np.int64), kind="stable")
    ids = np.asarray(seed_ids, dtype=np.int64)[order]
    seeds = np.asarray(seed_vectors, dtype=np.float64)[order]
    inv = 1.0 / np.asarray(divisors, dtype=np.float64)
    return ids, seeds, inv


def scaled_centroid_distances(
    points: DataFrame, seed_ids: Sequence[int], seed_vectors: Sequence[Sequence[float]], divisors: Sequence[float]
) -> DataFrame:
    """(track_id, cluster_id, distance): sqrt(sum_j (x_j - c_j)^2 / divisors_j) to every seed.

    An Arrow-batched map: each batch of points becomes one NumPy array and is compared
    with the k seeds at once. The seeds and divisors (k x d values, bounded by the
    model) travel with the task; there is no shuffle.
    """
    ids, seeds, inv = _model_arrays(seed_ids, seed_vectors, divisors)

    def run(batches):
        for rows, x in feature_blocks(batches):
            dist = _distance_matrix(x, seeds, inv)
            yield pa.RecordBatch.from_pydict({
                "track_id": np.repeat(rows["track_id"].to_numpy(), len(ids)),
                "cluster_id": np.tile(ids, len(x)),
                "distance": dist.ravel(),
            })

    return points.select("track_id", "features").mapInArrow(run, "track_id long, cluster_id long, distance double")


def nearest_centroid(
    points: DataFrame, seed_ids: Sequence[int], seed_vectors: Sequence[Sequence[float]], divisors: Sequence[float]
) -> DataFrame:
    """(track_id, features, cluster_id, distance) of the nearest seed; ties go to the smaller cluster_id."""
    ids, seeds, inv = _model_arrays(seed_ids, seed_vectors, divisors)

    def run(batches):
        for rows, x in feature_blocks(batches):
            dist = _distance_matrix(x, seeds, inv)
            best = dist.argmin(axis=1)  # first minimum: seeds are sorted, so the smaller id wins a tie
            yield pa.RecordBatch.from_pydict({
                "track_id": rows["track_id"],
                "features": rows["features"],
                "cluster_id": ids[best],
                "distance": dist[np.arange(len(x)), best],
            })

    return points.select("track_id", "features").mapInArrow(
        run, "track_id long, features array<double>, cluster_id long, distance double"
    )


def refine_clusters(
    points: DataFrame, seed_ids: Sequence[int], seed_vectors: Sequence[Sequence[float]], divisors: Sequence[float], threshold: float = 30.0, most_rounds: int = 1000
) -> tuple[DataFrame, np.ndarray]:
    """Repeat assignment and centroid refresh until a round changes no label.

    Returns (track_id, cluster_id, distance), labelled as by ``nearest_centroid`` and
    ``outlier_gate`` with the last centroids, and these, in the order of the sorted seed ids.
    A cluster that accepts no point keeps its centroid.

    The state of a round is its k centroids alone. Each round is one pass over the points: it
    labels them by the centroids of this round and of the one before, counts the differences and
    averages the accepted points. So no labels are stored or joined between rounds, the plan
    doesn't grow, and a lost task is computed again from the points.
    """
    ids, centroids, inv = _model_arrays(seed_ids, seed_vectors, divisors)
    points = points.select("track_id", "features", (F.lit(float(threshold)) * row_std("features")).alias("gate")).persist()

    def label(x: np.ndarray, gate: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each point's cluster, -1 for outliers, and its distance."""
        far = _distance_matrix(x, seeds, inv)
        best = far.argmin(axis=1)
        distance = far[np.arange(len(x)), best]
        return np.where(distance < gate, best, -1), distance

    def round_of(now: np.ndarray, before: np.ndarray | None) -> DataFrame:
        def run(batches):
            for rows, x in feature_blocks(batches):
                gate = rows["gate"].to_numpy()
                place = label(x, gate, now)[0]
                moved = np.ones(len(x), bool) if before is None else place != label(x, gate, before)[0]
                yield pa.RecordBatch.from_pydict({"place": place.astype(np.int32), "moved": moved, "features": rows["features"]})

        labelled = points.mapInArrow(run, "place int, moved boolean, features array<double>")
        return labelled.groupBy("place").agg(Summarizer.mean(array_to_vector("features")).alias("mean"), F.count_if("moved").alias("moved"))

    before = None
    for _ in range(most_rounds):
        rows = round_of(centroids, before).collect()  # at most k + 1 rows
        if not sum(r["moved"] for r in rows):
            break
        before, centroids = centroids, centroids.copy()
        for r in rows:
            if r["place"] >= 0:
                centroids[r["place"]] = r["mean"].toArray()
    else:
        raise RuntimeError(f"labels still change after {most_rounds} rounds")

    def final(batches):
        for rows, x in feature_blocks(batches):
            place, distance = label(x, rows["gate"].to_numpy(), centroids)
            yield pa.RecordBatch.from_pydict({"track_id": rows["track_id"], "cluster_id": pa.array(ids[place], mask=place < 0), "distance": distance})

    return points.mapInArrow(final, "track_id long, cluster_id long, distance double"), centroids


def outlier_gate(nearest: DataFrame, threshold: float = 30.0) -> DataFrame:
    """(track_id, nearest_id, distance, row_std, gate, cluster_id): label kept only if distance < gate."""
    gated = nearest.select(
        "track_id", "features",
        F.col("cluster_id").alias("nearest_id"),
        "distance",
        row_std("features").alias("row_std"),
    ).withColumn("gate", F.lit(float(threshold)) * F.col("row_std"))
    return gated.withColumn(
        "cluster_id", F.when(F.col("distance") < F.col("gate"), F.col("nearest_id")).otherwise(F.lit(None).cast("long"))
    )


def refresh_centroids(gated: DataFrame, seed_ids: Sequence[int]) -> DataFrame:
    """(cluster_id, n, centroid) from accepted points; a seed with none gets n = 0 and NULL."""
    spark = gated.sparkSession
    seeds = spark.createDataFrame([(int(s),) for s in seed_ids], "cluster_id bigint")
    accepted = gated.where(F.col("cluster_id").isNotNull()).select("cluster_id", "features")
    cents = cluster_centroids(accepted.withColumnRenamed("cluster_id", "cid"), ["cid"]).withColumnRenamed(
        "cid", "cluster_id"
    )
    return seeds.join(cents, "cluster_id", "left").select(
        "cluster_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "centroid"
    )
