"""Streaming jobs: exactly-once file loads across restarts, and stateful
aggregations that ignore arrival order. The files are made up by the test."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marquee.streaming import ratings as R

HISTORY = "tconst string, averageRating string, numVotes string, dumpDate date, loadedAt timestamp"


def land_daily_file(folder, day, rows):
    os.makedirs(os.path.join(folder, day), exist_ok=True)
    with gzip.open(os.path.join(folder, day, "title.ratings.tsv.gz"), "wt", encoding="utf-8") as f:
        f.write("tconst\taverageRating\tnumVotes\n")
        for row in rows:
            f.write("\t".join(row) + "\n")


def test_incremental_load_survives_restart(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    land_daily_file(landing, "2025-01-01", [("tt1", "7.0", "10"), ("tt1", "7.0", "10")])
    land_daily_file(landing, "2025-01-02", [("tt2", "6.5", "\\N")])
    R.load_new_ratings_files(spark, landing, table, ckpt)
    R.load_new_ratings_files(spark, landing, table, ckpt)  # nothing new: no rows added
    land_daily_file(landing, "2025-01-03", [("tt1", "7.1", "12")])
    R.load_new_ratings_files(spark, landing, table, ckpt, max_files_per_trigger=1)
    rows = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert rows == [
        ("tt1", "7.0", "10", dt.date(2025, 1, 1)),
        ("tt1", "7.0", "10", dt.date(2025, 1, 1)),
        ("tt1", "7.1", "12", dt.date(2025, 1, 3)),
        ("tt2", "6.5", "\\N", dt.date(2025, 1, 2)),
    ]


def write_history_file(spark, folder, name, rows):
    spark.createDataFrame(rows, HISTORY).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def ts(day, hour):
    return dt.datetime(2025, 1, day, hour)


def test_current_ratings_ignore_late_old_rows(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    d = dt.date
    write_history_file(spark, landing, "a", [("tt1", "7.0", "10", d(2025, 1, 5), ts(5, 3)), ("tt2", "6.0", "5", d(2025, 1, 5), ts(5, 3))])
    R.current_ratings(spark, landing, table, ckpt)
    # a late row of an older dump, a repeat, and a corrected re-delivery of the newest dump
    write_history_file(
        spark,
        landing,
        "b",
        [("tt1", "9.9", "99", d(2025, 1, 1), ts(20, 3)), ("tt2", "6.0", "5", d(2025, 1, 5), ts(5, 3)),
         ("tt2", "6.1", "6", d(2025, 1, 5), ts(6, 3))],
    )
    out = {r.tconst: (r.averageRating, r.numVotes, r.dumpDate) for r in R.current_ratings(spark, landing, table, ckpt).collect()}
    assert out == {"tt1": (7.0, 10, d(2025, 1, 5)), "tt2": (6.1, 6, d(2025, 1, 5))}


def test_upserts_keep_the_bucket_count_of_the_table(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(50).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    R._upsert_each_batch(table, "k", 4)(rows, 0)
    R._upsert_each_batch(table, "k", 7)(rows.where("k < 10").withColumn("v", F.lit(2)), 1)
    stored = spark.read.parquet(table)
    assert stored.count() == 50 and stored.where("v = 2").count() == 10
    assert [r.buckets for r in stored.select("buckets").distinct().collect()] == [4]
    # A batch that doesn't fit the table fails and leaves it as it was.
    with pytest.raises(AnalysisException):
        R._upsert_each_batch(table, "k", 4)(rows.limit(1).withColumn("extra", F.lit(0)), 2)
    assert spark.read.parquet(table).count() == 50


def test_daily_counts_split_late_rows(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    d = dt.date(2025, 1, 1)
    write_history_file(spark, landing, "a", [("tt1", "7", "10", d, ts(3, 23)), ("tt1", "7", "10", d, ts(3, 23))])
    R.daily_row_counts(spark, landing, table, ckpt)
    write_history_file(spark, landing, "b", [("tt2", "7", "10", d, ts(4, 0))])
    rows = [tuple(r) for r in R.daily_row_counts(spark, landing, table, ckpt).collect()]
    assert rows == [(d, 2, 1)]
