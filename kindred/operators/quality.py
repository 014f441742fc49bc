"""Cluster quality: centroid, radius, diameter and densities of labelled point groups.

Inputs are points ``(id, features array<double>)`` with one or more group columns.

The diameter is the only quadratic measure. Two points are at most as far apart as their
distances to the centroid add up to, and the point farthest from the outermost one gives a
first long distance. So only pairs whose sum exceeds that distance are compared. They are
found by shells around the centroid, cut into blocks of bounded size: pairs of inner shells are
skipped, and a large group is never a single task. An approximate diameter skips more of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.vectors import euclidean_distance
from kindred.session import checkpoint_root

INF = float("inf")
#: Points of a block on average, shells of a group at most, and points compared with a whole block at once.
BLOCK_ROWS, MOST_SHELLS, CHUNK = 1_000, 64, 256


def cluster_centroids(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups..., n, centroid): size and mean vector of each group (Summarizer, JVM side)."""
    groups = list(groups)
    return (
        points.select(*groups, array_to_vector("features").alias("_v"))
        .groupBy(*groups)
        .agg(Summarizer.mean(F.col("_v")).alias("_m"), F.count(F.lit(1)).alias("n"))
        .select(*groups, "n", vector_to_array("_m").alias("centroid"))
    )


def cluster_radius(points: DataFrame, centroids: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups..., radius): largest member-to-centroid distance."""
    groups = list(groups)
    return (
        points.join(centroids.select(*groups, "centroid"), groups)
        .groupBy(*groups)
        .agg(F.max(euclidean_distance("features", "centroid")).alias("radius"))
    )


def farthest(x: np.ndarray, y: np.ndarray) -> float:
    """The largest distance between a row of ``x`` and one of ``y``."""
    x, y = x - y[0], y - y[0]  # no number is then larger than the distances, which keeps the products precise
    squares = np.square(y).sum(1)
    best = 0.0
    for at in range(0, len(x), CHUNK):
        part = x[at : at + CHUNK]
        other = (squares - 2 * part @ y.T).argmax(1)
        best = max(best, float(np.square(part - y[other]).sum(1).max()))
    return math.sqrt(best)


def _compare(group_cols: Sequence[str]):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        row = {c: left[c].iloc[:1] if len(left) else right[c].iloc[:1] for c in group_cols}
        found, compared = 0.0, 0
        if len(left) and len(right):
            need = left["need"].iloc[0]
            left = left[left["reach"] + right["reach"].max() >= need]
            right = right[right["reach"] + left["reach"].max() >= need]
            if len(left) and len(right):
                found = farthest(*(np.stack(side["features"].to_numpy()) for side in (left, right)))
                compared = len(left) * len(right)
        return pd.DataFrame({c: v.to_numpy() for c, v in row.items()} | {"found": [found], "compared": [compared]})

    return run


def cluster_extents(
    points: DataFrame, groups: Sequence[str], group_schema: str, ratio: float = 1.0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(groups..., n, centroid, radius, diameter, compared): the extent of each group, and how many pairs that took.

    ``diameter`` is the distance of two members, at least ``ratio`` times the largest one; 0 for a singleton.
    """
    groups = list(groups)
    checkpoint_root(points.sparkSession)
    # both tables are read many times below, so their own plans end here
    placed = points.join(cluster_centroids(points, groups), groups).withColumn("reach", euclidean_distance("features", "centroid")).checkpoint()
    outermost = placed.groupBy(*groups).agg(
        F.first("n").alias("n"), F.first("centroid").alias("centroid"), F.max("reach").alias("radius"), F.max_by("features", F.struct("reach", "id")).alias("pivot")
    )
    first = placed.select(*groups, "features").join(outermost.select(*groups, "pivot"), groups)
    first = first.groupBy(*groups).agg(F.max(euclidean_distance("features", "pivot")).alias("low"))
    known = outermost.drop("pivot").join(first, groups).checkpoint()

    # a little less than needed, as the distances are rounded
    need = F.col("low") / F.lit(ratio) * F.lit(1 - 1e-9)
    shells = F.least(F.lit(MOST_SHELLS), F.ceil(F.col("n") / F.lit(block_rows)))
    bounds = known.where("low > 0").select(*groups, "radius", need.alias("need"), shells.cast("int").alias("shells"))
    shell = F.least(F.col("shells") - 1, F.floor(F.col("shells") * F.col("reach") / F.col("radius"))).cast("int")
    rows = placed.select(*groups, "id", "features", "reach").join(bounds, groups).where("reach + radius >= need").withColumn("shell", shell)
    sizes = rows.groupBy(*groups, "shell").agg(F.max("reach").alias("most"), F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("parts"))
    outer, inner = (sizes.select(*groups, *(F.col(c).alias(f"{side}_{c}") for c in ("shell", "most", "parts"))) for side in ("outer", "inner"))
    pairs = outer.join(inner, groups).join(bounds.select(*groups, "need"), groups)
    pairs = pairs.where("outer_shell >= inner_shell and outer_most + inner_most >= need").drop("need", "outer_most", "inner_most")

    block = [*groups, "outer_shell", "outer_part", "inner_shell", "inner_part"]

    def side(own: str, other: str):
        mine = rows.withColumnRenamed("shell", f"{own}_shell").join(pairs, [*groups, f"{own}_shell"])
        mine = mine.withColumn(f"{own}_part", F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int"))
        mine = mine.withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
        once = mine.where("outer_shell > inner_shell or outer_part >= inner_part")
        # new names for the same columns, as both sides stem from one frame
        return once.select(*(F.col(c).alias(c) for c in (*block, "features", "reach", "need"))).groupBy(*block)

    searched = side("outer", "inner").cogroup(side("inner", "outer")).applyInPandas(_compare(groups), f"{group_schema}, found double, compared long")
    best = searched.groupBy(*groups).agg(F.max("found").alias("found"), F.sum("compared").alias("compared"))
    return known.join(best, groups, "left").select(
        *groups, "n", "centroid", "radius", F.greatest("low", "found").alias("diameter"), F.coalesce("compared", F.lit(0)).alias("compared")
    )


def cluster_diameter(points: DataFrame, groups: Sequence[str], group_schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(groups..., diameter): exact largest pairwise distance, 0 for a singleton."""
    return cluster_extents(points, groups, group_schema, block_rows=block_rows).select(*groups, "diameter")


def approx_diameter(
    points: DataFrame, groups: Sequence[str], group_schema: str, ratio: float = 0.95, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(groups..., n, diameter_estimate) with ratio * D <= estimate <= D for the largest distance D."""
    found = cluster_extents(points, groups, group_schema, ratio, block_rows)
    return found.select(*groups, "n", F.col("diameter").alias("diameter_estimate"))


def densities(metrics: DataFrame) -> DataFrame:
    """Adds density_r = n / radius^2 and density_d = n / diameter^2; +Infinity at zero extent."""
    def dens(extent: str):
        return F.when(F.col(extent) == 0, F.lit(INF)).otherwise(F.col("n") / (F.col(extent) * F.col(extent)))

    return metrics.withColumn("density_r", dens("radius")).withColumn("density_d", dens("diameter"))


def cluster_metrics(points: DataFrame, groups: Sequence[str], group_schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(groups..., n, centroid, radius, diameter, density_r, density_d)."""
    return densities(cluster_extents(points, groups, group_schema, block_rows=block_rows).drop("compared"))


def finite_densities(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., measure, extent, density) for each measure whose density is finite."""
    keys = list(keys)
    stacked = metrics.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("radius").alias("measure"), F.col("radius").alias("extent"), F.col("density_r").alias("density")),
                F.struct(F.lit("diameter").alias("measure"), F.col("diameter").alias("extent"), F.col("density_d").alias("density")),
            )
        ).alias("m"),
    ).select(*keys, "m.measure", "m.extent", "m.density")
    return stacked.where(F.col("density") != F.lit(INF))


def mean_density(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., mean_density_r, mean_density_d): unweighted mean of finite densities, NULL if none."""
    def finite(c: str):
        return F.when(F.col(c) != F.lit(INF), F.col(c))

    return metrics.groupBy(*keys).agg(
        F.avg(finite("density_r")).alias("mean_density_r"), F.avg(finite("density_d")).alias("mean_density_d")
    )
