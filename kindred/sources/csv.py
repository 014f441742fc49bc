"""CSV readers: a track export with a multi-row header, and a ratings export.

The track export names each column across two header rows (e.g. ``set`` / ``subset``),
optionally followed by a third row naming the key column. Spark skips at most one header
line, so the file is read as strings, header rows are recognised as the rows whose key
is not a bigint, and names are joined with ``_``. Quoted fields may hold commas, doubled
quotes and line breaks, which needs ``multiLine``; that makes each file one split, so
exports should be written as several files for parallel reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.sources.store import save_table
from kindred.sources.tables import TRACKS_SCHEMA


def _cast(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.ArrayType):
        return F.from_json(col, dtype)
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(col)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast(dtype)


def read_multi_header_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = TRACKS_SCHEMA,
    id_col: str = "track_id",
    header_rows: int = 2,
) -> DataFrame:
    """Read a CSV whose column names span ``header_rows`` rows (plus an optional key-name row).

    Without a schema the key is a bigint and every other column a double, in the file's order.
    Every data row must have a bigint key; rows that are not data and not part of the
    header make the read fail rather than be dropped silently.
    """
    raw = (
        spark.read.option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("header", False)
        .option("mode", "FAILFAST")
        .csv(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    columns = [c for c in raw.columns if c.startswith("_c")]
    key = F.col(columns[0])
    is_data = key.try_cast("long").isNotNull()
    others = raw.where(~is_data)
    first = others.orderBy("_file", "_seq").limit(header_rows).collect()
    if len(first) < header_rows:
        raise ValueError(f"expected {header_rows} header rows, found {len(first)}")
    names = ["_".join(p for p in ((row[c] or "").strip() for row in first) if p) for c in columns]
    names[0] = names[0] or id_col

    # every file has each header row once, and may name the key in a row that is otherwise empty
    cells = F.array(*columns)
    same = [cells.eqNullSafe(F.array(*(F.lit(row[c]).cast("string") for c in columns))) for row in first]
    key_row = (F.trim(key) == names[0]) & F.forall(F.slice(cells, 2, len(columns)), lambda c: F.coalesce(c, F.lit("")) == "")
    kind = F.coalesce(*(F.when(match, i) for i, match in enumerate([*same, key_row])), F.lit(-1))
    bad = others.groupBy("_file", kind.alias("kind")).count().where("kind = -1 or count > 1").orderBy("_file", "kind").limit(5).collect()
    if bad:
        raise ValueError(f"rows without a bigint {names[0]} that are no header, in {sorted({r['_file'] for r in bad})}")
    renamed = raw.where(is_data).select(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    if schema is None:
        schema = T.StructType([T.StructField(n, T.LongType() if n == names[0] else T.DoubleType()) for n in names])
    wanted = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in wanted if n not in renamed.columns]
    if missing:
        raise ValueError(f"columns missing from the header: {missing}")
    return renamed.select(*[_cast(F.col(n), dt).alias(n) for n, dt in wanted.items()])


RATINGS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings export (header ``userId,movieId,rating,timestamp``, timestamp in
    microseconds since the epoch) under a declared schema. No validation happens here."""
    raw = spark.read.option("header", True).option("mode", "FAILFAST").schema(RATINGS_CSV_SCHEMA).csv(path)
    return raw.select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("rating"),
        F.timestamp_micros("timestamp").alias("rated_at"),
    )


def ingest_tracks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a track export and store it as table ``tracks``."""
    return save_table(read_multi_header_csv(spark, path), "tracks")


def ingest_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature export, whose column names span three rows, and store it as table ``track_features``."""
    return save_table(read_multi_header_csv(spark, path, schema=None, header_rows=3), "track_features")


def ingest_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings export and store it, as it is, as table ``raw_ratings``."""
    return save_table(read_ratings_csv(spark, path), "raw_ratings")
