"""Session helpers: the shared work folders and lineage cuts."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from marquee.session import WorkTables, checkpoint_dir, ensure_checkpoint_dir, materialise, work_root
from marquee.sources.catalogue import Catalogue


def test_checkpoint_folder_comes_from_the_session(spark):
    named = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark)
    assert ensure_checkpoint_dir(spark).startswith("file:" + named) or ensure_checkpoint_dir(spark).startswith(named)
    assert work_root(spark) == named.rstrip("/")


def test_materialise_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    cut = materialise(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_raw_side_filters(spark):
    c = Catalogue(spark, data_root("sf0.01"))
    movies = c.clean("title_basics", where={"titleType": "movie"})
    assert movies.where(F.col("titleType") != "movie").count() == 0
    assert movies.count() == c.clean("title_basics").where(F.col("titleType") == "movie").count()
    with pytest.raises(ValueError):
        c.clean("title_basics", where={"genres": "\\N"})


def test_bucketed_tables_are_not_shuffled_again(spark):
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = WorkTables(spark).save_bucketed(spark.range(100).repartition(buckets, "id"), "id", buckets)
    counts = stored.groupBy("id").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert counts.count() == 100


def test_saved_tables_leave_no_shuffle_files(spark):
    """Files of finished steps would otherwise pile up until the driver collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")

    def shuffled() -> set[str]:
        return set(glob.glob(f"{folder}/**/shuffle_*.data", recursive=True))

    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    none = shuffled()
    counts.collect()
    held = shuffled()
    assert held - none
    saved = WorkTables(spark).save(counts)
    for _ in range(50):  # files are deleted in the background
        if not shuffled() - held:
            break
        time.sleep(0.1)
    assert not shuffled() - held
    assert saved.count() == 10 and spark.conf.get(setting) == before
