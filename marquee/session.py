"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions
# (one person can hold a large share of all credits).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "marquee", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder and return it.

    The folder the session names in ``spark.checkpoint.dir`` is used as is.
    Only when the session names none, checkpoints go below the session's
    warehouse folder, which a cluster keeps on shared storage.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if not _is_shared(spark, folder):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """A folder on shared storage for tables and files the jobs write.

    It is the checkpoint folder the cluster names if there is one, else the
    session's warehouse folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    if not _is_shared(spark, folder):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def finished_at(spark: SparkSession, folder: str) -> int:
    """When Spark last finished writing ``folder``, in milliseconds; 0 if it never did."""
    marker = f"{folder}/_SUCCESS"
    if not path_exists(spark, marker):
        return 0
    path = spark._jvm.org.apache.hadoop.fs.Path(marker)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getModificationTime()


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file, or the newest file right below a folder, was last changed, in milliseconds."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return max((status.getModificationTime() for status in found), default=0)


def _is_shared(spark: SparkSession, folder: str) -> bool:
    """Whether executors on other machines can see ``folder``: any folder will
    do on one machine, and on a cluster one that the session was told to use
    for checkpoints or that is not a local path."""
    if spark.sparkContext.master.startswith("local"):
        return True
    return bool(spark.conf.get("spark.checkpoint.dir", None)) or not folder.startswith(("file:", "/"))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files when they end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


class WorkTables:
    """Tables that a job writes for itself under the session's checkpoint folder.

    ``save`` writes a DataFrame and reads it back, which cuts the lineage like a
    reliable checkpoint but computes the rows once (a checkpoint of an uncached
    DataFrame computes them again to write them). A lost executor then recomputes
    nothing before that point. ``drop`` deletes a table saved here that is no
    longer needed, such as an earlier round of an iterative job.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/marquee-{uuid.uuid4().hex}"
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, file_rows: int = 0) -> DataFrame:
        """``df`` as a stored table. Parquet holds many rows of a file in memory at once, both to
        write and to read them: ``file_rows`` limits how many, for rows of many megabytes each."""
        path = f"{self.folder}/{len(self._saved)}"
        with shuffles_freed(self.spark):
            df.write.option("maxRecordsPerFile", file_rows).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((table, path))
        return table

    def save_bucketed(self, df: DataFrame, column: str, buckets: int) -> DataFrame:
        """``df`` as a stored table in ``buckets`` by ``column``, so that joins and groupings on
        that column don't shuffle it again. Rows not yet dealt by ``column`` are best repartitioned first."""
        path, name = f"{self.folder}/{len(self._saved)}", f"marquee_{uuid.uuid4().hex}"
        with shuffles_freed(self.spark):
            df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name, format="parquet")
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # only the catalog's entry: the files stay, and ``table`` knows them
        self._saved.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            for saved, path in self._saved:
                if saved is table:
                    target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                    conf = self.spark._jsc.hadoopConfiguration()
                    target.getFileSystem(conf).delete(target, True)


def materialise(df: DataFrame) -> DataFrame:
    """One table saved as by :class:`WorkTables`."""
    return WorkTables(df.sparkSession).save(df)
