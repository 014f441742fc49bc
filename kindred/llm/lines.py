"""Removal of boilerplate lines: lines that stand on many sites.

How many sites have a line is estimated with a HyperLogLog sketch per line hash; sketches are
merged by aggregation, so a line on a million pages costs as much as one on a few. Lines
whose estimate is too near to the threshold to tell get an exact distinct count.

All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of all sites, and least number of sites, that make a line boilerplate among few sites.
SITE_SHARE, LEAST_SITES = 0.75, 5
#: Sketches have 2^8 registers; estimates within a fifth of the threshold (three standard errors) are counted exactly.
SKETCH_BITS, MARGIN = 8, 0.2


#: Line hashes that are sent to all executors at most, about 25 MB; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def _beside(few: DataFrame) -> DataFrame:
    """Rows with line hashes for a join. If few, they go to where the lines are, so that a line on very many pages stays spread."""
    few = few.checkpoint()
    return F.broadcast(few) if few.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else few


def _lines(docs: DataFrame, text: str, *columns: str) -> DataFrame:
    """Hash and place of every line that is not blank, without the blanks around it."""
    lines = docs.select(*columns, F.posexplode(F.split(text, "\n")).alias("place", "line")).withColumn("line", F.trim(F.regexp_replace("line", r"[\t\r]", " ")))
    return lines.where("line <> ''").select(*columns, "place", F.xxhash64("line").alias("line"))


def sites_needed(sites: int, share: float = SITE_SHARE, least: int = LEAST_SITES) -> int:
    """Distinct sites that make a line boilerplate.

    Boilerplate belongs to a language, a licence or a family of sites, not to the whole web, so the
    number grows only with the logarithm of all sites: 10 for 20 sites, 19 for 10,000.
    """
    return min(max(least, math.ceil(share * sites)), least + math.ceil(math.log2(max(sites, 1))))


def boilerplate_lines(docs: DataFrame, key: str, text: str, site: str, share: float = SITE_SHARE, least: int = LEAST_SITES) -> DataFrame:
    """(line, first): hashes of boilerplate lines and the smallest key that has each. Rows without a site don't count as one."""
    needed = sites_needed(docs.agg(F.count_distinct(site)).first()[0], share, least)
    lines = _lines(docs, text, key, site)
    spread = lines.groupBy("line").agg(F.min(key).alias("first"), F.hll_sketch_agg(F.xxhash64(site), F.lit(SKETCH_BITS)).alias("sites"), F.count(site).alias("n"))
    # fewer rows than the threshold can't be on so many sites
    spread = spread.where(F.col("n") >= needed).select("line", "first", F.hll_sketch_estimate("sites").alias("estimate")).where(F.col("estimate") >= (1 - MARGIN) * needed)
    spread = spread.checkpoint()
    unsure = spread.where(F.col("estimate") <= (1 + MARGIN) * needed).select("line")
    exact = lines.join(_beside(unsure), "line").where(F.col(site).isNotNull()).select("line", site).distinct().groupBy("line").count()
    return spread.join(exact, "line", "left").where(F.coalesce("count", F.ceil("estimate")) >= needed).select("line", "first")


def remove_boilerplate(
    docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", share: float = SITE_SHARE, least: int = LEAST_SITES
) -> DataFrame:
    """Remove boilerplate lines from each text and add ``n_lines`` and ``n_removed``; all rows stay.

    The document with the smallest key keeps such a line, so nothing is lost for good. Blank
    lines stay. A null text stays null, with no lines. Keys are expected to be unique; rows with
    a null key keep their texts. Columns named like the two counts are replaced.
    """
    common = _beside(boilerplate_lines(docs, key, text, site, share, least))
    found = _lines(docs, text, key).join(common, "line").where(F.col(key) > F.col("first"))
    places = found.groupBy(F.col(key).alias("__key")).agg(F.sort_array(F.collect_list("place")).alias("__places"))
    out = docs.drop("n_lines", "n_removed").join(places, F.col(key) == F.col("__key"), "left")
    lines = F.split(text, "\n")
    # the stretches of lines between removed ones
    gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), "__places").alias("after"), F.concat("__places", F.array(F.size(lines))).alias("before"))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice("__lines", g["after"] + 2, g["before"] - g["after"] - 1)))
    columns = [F.when(F.col("__places").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else F.col(c) for c in out.columns if c not in ("__key", "__places")]
    counts = [F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"), F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias("n_removed")]
    return out.withColumn("__lines", F.when(F.col("__places").isNotNull(), lines)).select(*columns, *counts)
