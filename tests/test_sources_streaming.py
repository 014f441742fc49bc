import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators import features as FT
from kindred.operators import ratings as R
from kindred.sources import csv as kcsv
from kindred.sources import store
from kindred.sources.tables import RATINGS_SCHEMA
from kindred.streaming import jobs as S

TWO_ROW_HEADER_CSV = (
    ',album,set,track,track\n'
    ',title,subset,genre_top,title\n'
    'track_id,,,,\n'
    '2,"A, B",small,Hip-Hop,"x ""y""\nz"\n'
    '3,C,medium,,w\n'
)


def test_multi_header_csv(spark, tmp_dir):
    path = os.path.join(tmp_dir, "tracks.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(TWO_ROW_HEADER_CSV)
    schema = T.StructType([
        T.StructField("track_id", T.LongType()), T.StructField("album_title", T.StringType()),
        T.StructField("set_subset", T.StringType()), T.StructField("track_genre_top", T.StringType()),
        T.StructField("track_title", T.StringType()),
    ])
    rows = {r.track_id: r for r in kcsv.read_multi_header_csv(spark, path, schema).collect()}
    assert set(rows) == {2, 3}
    assert rows[2].album_title == "A, B" and rows[2].track_title == 'x "y"\nz'
    assert rows[3].track_genre_top is None and rows[3].set_subset == "medium"


CSV_SCHEMA = "track_id long, album_title string, set_subset string, track_genre_top string, track_title string"


def test_multi_header_csv_of_many_files(spark, tmp_dir):
    for i in range(100):
        with open(os.path.join(tmp_dir, f"part-{i:03}.csv"), "w", encoding="utf-8") as fh:
            fh.write("".join(TWO_ROW_HEADER_CSV.splitlines(True)[:3]) + f"{i + 10},t,small,,w\n")
    got = kcsv.read_multi_header_csv(spark, tmp_dir, T.StructType.fromDDL(CSV_SCHEMA))
    assert sorted(r.track_id for r in got.collect()) == list(range(10, 110))


@pytest.mark.parametrize("row", ["BROKEN,t,small,,w", ",t,small,,w", "track_id,t,,,", "track_id,,,,", ",album,set,track,track"])
@pytest.mark.parametrize("file", [0, 1])
def test_multi_header_csv_with_a_bad_key_fails(spark, tmp_dir, row, file):
    # deliberately corrupted exports
    for i in range(2):
        with open(os.path.join(tmp_dir, f"part-{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write(TWO_ROW_HEADER_CSV + (row + "\n") * (i == file))
    with pytest.raises(ValueError, match="no header"):
        kcsv.read_multi_header_csv(spark, tmp_dir, T.StructType.fromDDL(CSV_SCHEMA)).collect()


def test_ratings_csv_declared_schema(spark, tmp_dir):
    path = os.path.join(tmp_dir, "ratings.csv")
    with open(path, "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n7,70,3.5,1577836800000000\n8,,50.0,\n")
    rows = {r.user_id: r for r in kcsv.read_ratings_csv(spark, path).collect()}
    assert rows[7].rated_at == dt.datetime(2020, 1, 1) and rows[7].rating == 3.5
    assert rows[8].movie_id is None and rows[8].rated_at is None and rows[8].rating == 50.0


def _events(spark):
    t = dt.datetime(2021, 1, 1)
    # made-up rating events spread over files: re-ratings, a late row, a copy and rejects
    rows = [
        (1, 10, 3.0, t), (1, 10, 4.0, t + dt.timedelta(days=2)), (2, 10, 5.0, t),
        (1, 10, 1.0, t + dt.timedelta(days=1)),  # late: older than the stored 4.0
        (2, 10, 5.0, t),  # copy
        (3, 20, 0.0, t), (3, 20, 2.5, t), (4, None, 3.0, t), (2, 20, 4.5, t + dt.timedelta(days=3)),
    ]
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def test_stream_ingest_and_stats_resume_equal_batch(spark, tmp_dir):
    events = _events(spark)
    src = f"{tmp_dir}/source"
    rows = events.collect()
    # first run sees two files, the restart sees two more
    for i, part in enumerate([rows[:3], rows[3:5]]):
        spark.createDataFrame(part, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.stream_ratings_ingest(spark, src, f"{tmp_dir}/clean", f"{tmp_dir}/quar", f"{tmp_dir}/ck1")
    S.stream_movie_rating_stats(spark, src, f"{tmp_dir}/pairs", f"{tmp_dir}/stats", f"{tmp_dir}/ck2")
    for part in [rows[5:7], rows[7:]]:
        spark.createDataFrame(part, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.stream_ratings_ingest(spark, src, f"{tmp_dir}/clean", f"{tmp_dir}/quar", f"{tmp_dir}/ck1")
    S.stream_movie_rating_stats(spark, src, f"{tmp_dir}/pairs", f"{tmp_dir}/stats", f"{tmp_dir}/ck2")
    clean = R.clean_ratings(events)
    got = store.read_latest(spark, f"{tmp_dir}/clean", S.CLEAN_SCHEMA)
    assert sorted(got.collect()) == sorted(clean.collect())
    expected_stats = clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"), F.max("rated_at").alias("last_rated_at")
    )
    assert sorted(S.read_movie_stats(spark, f"{tmp_dir}/stats").collect()) == sorted(expected_stats.collect())
    rejects = {(r.reason, r.n_rows) for r in S.read_quarantine(spark, f"{tmp_dir}/quar").collect()}
    assert rejects == {("not_rated", 1), ("null_field", 1)}


def test_stream_quarantines_tracks_whose_copies_disagree(spark, tmp_dir):
    schema = T.StructType.fromDDL("track_id long, a double, b double")
    # made-up feature rows, one list a batch: track 2 disagrees with its first row, then comes again
    batches = [[(1, 0.0, 1.0), (2, 1.0, 1.0), (3, float("nan"), 1.0)], [(1, 0.0, 1.0), (2, 5.0, 5.0)], [(2, 1.0, 1.0), (None, 1.0, 1.0), (4, 3.0, 0.0)]]
    every = spark.createDataFrame([row for batch in batches for row in batch], schema)
    model = {"scaler": FT.fit_scaler(FT.track_feature_vectors(every, ["a", "b"]), 2), "seed_ids": [0, 1], "seed_vectors": [[-1.0, 1.0], [1.0, -1.0]], "precision": [1.0, 1.0]}
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/source")
        S.stream_track_assignment(spark, f"{tmp_dir}/source", schema, ["a", "b"], model, *(f"{tmp_dir}/{x}" for x in ("state", "assigned", "quarantine", "checkpoint")))
    assert sorted((r.track_id, r.cluster_id) for r in S.read_assignments(spark, f"{tmp_dir}/assigned").collect()) == [(1, 0), (4, 1)]
    found = spark.read.parquet(f"{tmp_dir}/quarantine").groupBy("track_id", "reason").agg(F.sum("n_rows").alias("n_rows"))
    expected = FT.validate_track_features(every, ["a", "b"])
    assert set(map(tuple, found.collect())) == set(map(tuple, expected.collect())) and expected.count() == 3
