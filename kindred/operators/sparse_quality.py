"""Extent of clusters of sparse vectors, such as movies by their ratings, without dense vectors.

The vectors are rows ``(item, coordinate, x)`` of their non-zero cells, none of them negative.
Two items that share no coordinate are ``sqrt(q_a + q_b)`` apart, with ``q`` the squared norm. So
only pairs that share one are listed, and the farthest of all others follows from the norms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators.similarity import sent_if_few


def sparse_radius(entries: DataFrame, members: DataFrame) -> DataFrame:
    """(cluster, radius): the largest distance from a member to the mean of all members.

    ``entries`` has ``item``, ``coordinate`` and ``x``; ``members`` has ``cluster``, ``item`` and the cluster's size ``n``.
    """
    cells = entries.join(members, "item")
    mean = cells.groupBy("cluster", "coordinate").agg((F.sum("x") / F.first("n")).alias("m"))
    whole = mean.groupBy("cluster").agg(F.sum(F.col("m") * F.col("m")).alias("mm"), F.count(F.lit(1)).alias("cells"))
    off = F.col("x") - F.col("m")
    own = cells.join(mean, ["cluster", "coordinate"]).groupBy("cluster", "item").agg(
        F.sum(off * off).alias("own"), F.sum(F.col("m") * F.col("m")).alias("met"), F.count(F.lit(1)).alias("n_own")
    )
    # coordinates that the item doesn't have; exactly nothing if it has them all
    rest = F.when(F.col("n_own") < F.col("cells"), F.greatest(F.col("mm") - F.col("met"), F.lit(0.0))).otherwise(0.0)
    return own.join(whole, "cluster").groupBy("cluster").agg(F.sqrt(F.max(F.col("own") + rest)).alias("radius"))


def sparse_diameter(norms: DataFrame, pairs: DataFrame, members: DataFrame) -> DataFrame:
    """(cluster, diameter): the largest distance between two members of clusters of two or more.

    ``norms`` has ``item`` and ``q``; ``pairs`` has ``a``, ``b`` and the squared distance ``s`` of those that share a coordinate.
    The farthest member that shares nothing with an item is among the largest norms: at most as
    many of them are passed over as the item has pairs. Items whose norm can't give a longer
    distance than the pairs already do aren't looked at.
    """
    own = members.select("cluster", "item")
    inside = pairs.join(own.withColumnRenamed("item", "a"), "a").join(own.withColumnRenamed("item", "b"), ["cluster", "b"]).select("cluster", "a", "b", "s")
    shared = inside.groupBy("cluster").agg(F.max("s").alias("longest"))
    partners = inside.select("cluster", F.explode(F.array("a", "b")).alias("item")).groupBy("cluster", "item").agg(F.count(F.lit(1)).alias("partners"))
    by_norm = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("q"), "item"))
    ranked = own.join(norms, "item").withColumn("place", by_norm)
    largest = ranked.groupBy("cluster").agg(F.max("q").alias("largest"), F.max("place").alias("n")).join(shared, "cluster", "left")
    asked = ranked.join(largest, "cluster").where(F.col("q") + F.col("largest") > F.coalesce("longest", F.lit(-1.0))).join(partners, ["cluster", "item"], "left")
    passed = F.least(F.coalesce("partners", F.lit(0)) + 2, F.col("n")).cast("int")
    tried = asked.select("cluster", "item", F.col("q").alias("own_q"), F.explode(F.sequence(F.lit(1), passed)).alias("place"))
    tried = tried.join(ranked.select("cluster", "place", F.col("item").alias("other"), "q"), ["cluster", "place"]).where(F.col("item") != F.col("other"))
    ends = tried.select("cluster", F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b"), (F.col("own_q") + F.col("q")).alias("s"))
    apart = ends.join(inside.select("cluster", "a", "b"), ["cluster", "a", "b"], "left_anti")
    return inside.select("cluster", "s").union(apart.select("cluster", "s")).groupBy("cluster").agg(F.sqrt(F.max("s")).alias("diameter"))


def sparse_extents(entries: DataFrame, norms: DataFrame, pairs: DataFrame, members: DataFrame) -> DataFrame:
    """(cluster, radius, diameter), both exactly 0 for one member and where all members are equal."""
    several = members.where("n > 1")
    diameter = sparse_diameter(norms, pairs, several)
    radius = sparse_radius(entries, sent_if_few(several))
    found = members.select("cluster").distinct().join(diameter, "cluster", "left").join(radius, "cluster", "left")
    none = F.coalesce("diameter", F.lit(0.0)) == 0  # the mean of equal values may be off by rounding
    return found.select("cluster", F.when(none, 0.0).otherwise(F.col("radius")).alias("radius"), F.coalesce("diameter", F.lit(0.0)).alias("diameter"))
