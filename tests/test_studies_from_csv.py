"""Whole studies that start from CSV exports give what the same jobs give on the tables."""

import json

import pandas as pd

from kindred.plans import movies, tracks
from kindred.sources.store import load_table


def export(table, path, levels):
    """Write a table with several header rows: row i holds part i of each column's name."""
    parts = [levels(c) if i else [""] * len(levels(table.columns[1])) for i, c in enumerate(table.columns)]
    rows = pd.DataFrame([[p[k] for p in parts] for k in range(len(parts[0]))], columns=table.columns)
    pd.concat([rows, table.astype(object)]).to_csv(path, header=False, index=False)


def test_track_study(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    table = pd.read_parquet(f"{folder}/tracks.parquet", dtype_backend="pyarrow")
    table["track_genres"] = [json.dumps(list(g)) for g in table["track_genres"]]
    table["track_date_created"] = table["track_date_created"].dt.strftime("%Y-%m-%dT%H:%M:%SZ")
    export(table.sample(frac=1, random_state=1), tmp_path / "tracks.csv", lambda c: [c.partition("_")[0], c.partition("_")[2]])
    export(pd.read_parquet(f"{folder}/track_features.parquet", dtype_backend="pyarrow"), tmp_path / "features.csv", lambda c: c.rsplit("_", 2))
    expected = sorted(map(tuple, tracks.track_genre_profile(spark, folder).collect()))
    for _ in range(2):  # a rerun replaces all tables
        got = tracks.track_study_from_csv(spark, str(tmp_path / "tracks.csv"), str(tmp_path / "features.csv"))
        assert sorted(map(tuple, got.collect())) == expected
    assert load_table(spark, "tracks").count() == len(table)
    assert load_table(spark, "track_clusters").select("k").distinct().count() == 9
    assert sorted(map(tuple, load_table(spark, "genre_profile").collect())) == expected


def test_rating_study(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    table = pd.read_parquet(f"{folder}/ratings.parquet", dtype_backend="pyarrow")
    table["rated_at"] = table["rated_at"].astype("timestamp[us][pyarrow]").astype("int64[pyarrow]")
    table.columns = ["userId", "movieId", "rating", "timestamp"]
    table.sample(frac=1, random_state=2).to_csv(tmp_path / "ratings.csv", index=False)
    (row,) = movies.rating_study_from_csv(spark, str(tmp_path / "ratings.csv")).collect()
    (expected,) = movies.holdout_evaluation(spark, folder).collect()
    assert (row.n_raw, row.n_test) == (len(table), expected.n_test) and abs(row.mae - expected.mae) < 1e-12
    assert row.n_clean == load_table(spark, "ratings").count() == movies.clean_ratings(spark, folder).count()
    assert row.n_clusters == load_table(spark, "training_clusters").select("cluster_id").distinct().count()
