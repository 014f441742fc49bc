"""Track feature vectors: validation, subset selection, scaling, spread and covariance.

A feature row becomes one ``array<double>`` vector in table column order. Per-dimension
statistics are computed with Spark ML's ``Summarizer`` (one distributed pass, JVM side);
the covariance is a distributed X^T X with map-side partial sums, and only the d x d
result (bounded by the dimension, never by the row count) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.batches import feature_blocks
from kindred.functions.vectors import all_finite, row_std, standardize_expr

REASON_NULL_ID = "null_id"
REASON_BAD_VALUE = "bad_value"
REASON_CONFLICT = "conflicting_duplicate"


def _vectors(features: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    return features.select(
        F.col(id_col).alias("track_id"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
    )


def _id_summary(vectors: DataFrame) -> DataFrame:
    """Per track_id over rows with finite cells: copies, distinct vectors and the vector.

    Almost every id has one row, which passes straight through. Only ids with several
    rows are grouped by (track_id, features) to count distinct vectors, so the exact
    identity check costs nothing for the bulk of the table.
    """
    good = vectors.where(F.col("track_id").isNotNull() & all_finite("features"))
    tagged = good.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("track_id")))
    single = tagged.where(F.col("_n") == 1).select(
        "track_id", F.lit(1).cast("long").alias("n_rows"), F.lit(1).cast("long").alias("n_distinct"), "features"
    )
    multi = (
        tagged.where(F.col("_n") > 1)
        .groupBy("track_id", "features")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("track_id")
        .agg(
            F.sum("_c").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.first("features").alias("features"),
        )
    )
    return single.unionByName(multi)


def track_feature_vectors(features: DataFrame, cols: Sequence[str], id_col: str = "track_id") -> DataFrame:
    """One validated vector per track_id.

    Rows with a null id or a null, NaN or infinite cell are dropped; an id whose
    remaining rows are not all identical yields nothing; identical copies yield one row.
    """
    summary = _id_summary(_vectors(features, cols, id_col))
    return summary.where(F.col("n_distinct") == 1).select("track_id", "features")


def validate_track_features(features: DataFrame, cols: Sequence[str], id_col: str = "track_id") -> DataFrame:
    """(track_id, reason, n_rows): rows that cannot become vectors, counted per reason."""
    vectors = _vectors(features, cols, id_col)
    null_id = vectors.where(F.col("track_id").isNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("n_rows"))
    bad = (
        vectors.where(F.col("track_id").isNotNull() & ~all_finite("features"))
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    conflicts = _id_summary(vectors).where(F.col("n_distinct") > 1).select("track_id", "n_rows")
    return (
        null_id.select("track_id", F.lit(REASON_NULL_ID).alias("reason"), "n_rows")
        .unionByName(bad.select("track_id", F.lit(REASON_BAD_VALUE).alias("reason"), "n_rows"))
        .unionByName(conflicts.select("track_id", F.lit(REASON_CONFLICT).alias("reason"), "n_rows"))
    )


def filter_subset(tracks: DataFrame, value: str = "small", col: str = "set_subset") -> DataFrame:
    """Tracks whose tag equals ``value`` exactly (case and blanks matter; NULL never matches)."""
    return tracks.where(F.col(col) == F.lit(value))


def select_by_ids(vectors: DataFrame, ids: DataFrame, on: str = "track_id") -> DataFrame:
    return vectors.join(ids.select(on), on, "left_semi")


def fit_scaler(vectors: DataFrame, dim: int) -> pd.DataFrame:
    """Per-dimension mean and population deviation (divisor n); exactly 0 for a constant dimension.

    One Summarizer pass. The result has one row per dimension, so it is small whatever
    the row count and is returned to the driver to be inlined into later plans.
    """
    if vectors.limit(1).count() == 0:
        raise ValueError("cannot fit a scaler: there are no valid vectors")
    summ = Summarizer.metrics("mean", "variance", "min", "max", "count")
    row = (
        vectors.select(array_to_vector("features").alias("v"))
        .select(summ.summary(F.col("v")).alias("s"))
        .select(
            vector_to_array("s.mean").alias("mean"),
            vector_to_array("s.variance").alias("var"),
            vector_to_array("s.min").alias("lo"),
            vector_to_array("s.max").alias("hi"),
            F.col("s.count").alias("n"),
        )
        .first()
    )
    if row is None or row["n"] == 0 or row["mean"] is None:
        raise ValueError("cannot fit a scaler on no vectors")
    n = row["n"]
    mean = np.asarray(row["mean"], dtype=np.float64)
    var = np.asarray(row["var"], dtype=np.float64) * ((n - 1) / n if n > 1 else 0.0)
    scale = np.sqrt(np.maximum(var, 0.0))
    constant = np.asarray(row["lo"]) == np.asarray(row["hi"])
    scale[constant] = 0.0
    if len(mean) != dim:
        raise ValueError(f"vectors have {len(mean)} dimensions, expected {dim}")
    return pd.DataFrame({"dim": np.arange(dim, dtype=np.int32), "mean": mean, "scale": scale})


def standardize(vectors: DataFrame, scaler: pd.DataFrame) -> DataFrame:
    """(x - mean) / scale per dimension, exactly 0 where scale is 0."""
    return vectors.withColumn(
        "features", standardize_expr("features", scaler["mean"].tolist(), scaler["scale"].tolist())
    )


def track_row_std(vectors: DataFrame) -> DataFrame:
    return vectors.select("track_id", row_std("features").alias("row_std"))


def _gram_partition(dim: int):
    def run(batches):
        g = np.zeros((dim, dim))
        s = np.zeros(dim)
        n = 0
        for _, x in feature_blocks(batches):
            g += x.T @ x
            s += x.sum(axis=0)
            n += len(x)
        if n:
            yield pa.RecordBatch.from_pydict({"i": np.arange(dim, dtype=np.int32), "row": list(g), "sx": s, "n": np.full(dim, n)})

    return run


def covariance_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    """Sample covariance (divisor n - 1) as a d x d array.

    Each partition emits its partial X^T X, sum and count as d rows; the rows are summed
    per row index across partitions on the JVM side (Summarizer). Only the d x d result
    reaches the driver.
    """
    schema = "i int, row array<double>, sx double, n long"
    partial = vectors.select("features").mapInArrow(_gram_partition(dim), schema)
    rows = (
        partial.groupBy("i")
        .agg(
            Summarizer.sum(array_to_vector("row")).alias("g"),
            F.sum("sx").alias("sx"),
            F.sum("n").alias("n"),
        )
        .select("i", vector_to_array("g").alias("row"), "sx", "n")
        .collect()
    )
    if not rows:
        raise ValueError("covariance needs at least two vectors")
    rows.sort(key=lambda r: r["i"])
    n = rows[0]["n"]
    if n < 2:
        raise ValueError("covariance needs at least two vectors")
    g = np.array([r["row"] for r in rows], dtype=np.float64)
    mu = np.array([r["sx"] for r in rows], dtype=np.float64) / n
    return (g - n * np.outer(mu, mu)) / (n - 1)


def covariance_table(spark, cov: np.ndarray) -> DataFrame:
    d = cov.shape[0]
    ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
    pdf = pd.DataFrame({"i": ii.ravel().astype(np.int32), "j": jj.ravel().astype(np.int32), "cov": cov.ravel()})
    return spark.createDataFrame(pdf, "i int, j int, cov double")


def precision_diagonal(cov: np.ndarray, names: Sequence[str] | None = None) -> np.ndarray:
    """Diagonal of the inverse covariance; fails with a clear error if it is singular."""
    diag = np.diag(cov)
    constant = np.flatnonzero(diag <= 0)
    if constant.size:
        which = [names[i] if names else str(i) for i in constant[:10]]
        raise ValueError(f"covariance is singular: constant dimension(s) {', '.join(which)}")
    # a factorization can succeed on rounding noise, so dependent dimensions are told by the rank
    rank = np.linalg.matrix_rank(cov, hermitian=True)
    if rank < len(cov):
        raise ValueError(f"covariance is singular: rank {rank} of {len(cov)} dimensions")
    try:
        chol = np.linalg.cholesky(cov)
    except np.linalg.LinAlgError as err:
        raise ValueError("covariance is not positive definite") from err
    inv_chol = np.linalg.solve(chol, np.eye(len(cov)))
    diag_p = np.sum(inv_chol * inv_chol, axis=0)
    if not np.all(np.isfinite(diag_p)):
        raise ValueError("covariance is singular")
    return diag_p
