"""Folds and bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold 0 .. folds - 1 of a row: CRC-32 of its key written as text; a null key is in no fold (-1)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id") -> list[tuple[str, int]]:
    """At most ``per_class`` (text, label) rows of label 0 and of label 1, in a fixed order.

    The ids with the smallest hashes are chosen from the narrow label table first, so only
    their texts are read and sent. That list is bounded by ``per_class`` and is broadcast.
    """
    order = F.xxhash64(F.col(key).cast("string"))
    known = labels.select(F.col(key).alias("_id"), F.col(label).cast("int").alias("_label"), order.alias("_order"))
    ids = reduce(DataFrame.unionByName, [known.where(F.col("_label") == y).orderBy("_order", "_id").limit(per_class) for y in (0, 1)])
    rows = docs.select(key, "text").where(F.col("text").isNotNull()).join(F.broadcast(ids), F.col(key) == F.col("_id"))
    return [(r.text, r._label) for r in sorted(rows.select("text", "_label", "_order").collect(), key=lambda r: (r._order, r._label, r.text))]
