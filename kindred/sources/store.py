"""Versioned Parquet tables for jobs that update a stored table in place.

A table lives in ``<root>/v=<version>`` folders. A version counts only once Spark has
written its ``_SUCCESS`` marker, so a write that stopped half way is ignored and simply
written again. Writing version v again replaces it, which makes a replayed streaming
batch (same epoch id) or a rerun job idempotent. File-system calls go through Hadoop's
FileSystem API, so the root may be on any store the cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kindred.session import tables_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Every version's number, and whether its write was completed."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return {}
    folders = [s.getPath() for s in fs.listStatus(hroot) if s.isDirectory() and s.getPath().getName().startswith("v=")]
    return {int(f.getName()[2:]): fs.exists(f.suffix("/_SUCCESS")) for f in folders}


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(v for v, complete in _versions(spark, root).items() if complete)


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    older = [v for v in committed_versions(spark, root) if v < version]
    return older[-1] if older else None


def read_version(spark: SparkSession, root: str, version: int | None, schema: T.StructType) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    versions = committed_versions(spark, root)
    return read_version(spark, root, versions[-1] if versions else None, schema)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Store a job's result as the named table and return it as stored.

    Each run writes a version of its own, which replaces the last one for readers as soon as
    it is complete. A run that stops half way changes nothing, and no rows are ever doubled.
    """
    spark, root = df.sparkSession, f"{tables_root(df.sparkSession)}/{name}"
    path = version_path(root, max(_versions(spark, root), default=-1) + 1)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, name: str) -> DataFrame:
    """The last complete version of a table that ``save_table`` wrote."""
    root = f"{tables_root(spark)}/{name}"
    versions = committed_versions(spark, root)
    if not versions:
        raise ValueError(f"no table {name} is stored in {tables_root(spark)}")
    return spark.read.parquet(version_path(root, versions[-1]))
