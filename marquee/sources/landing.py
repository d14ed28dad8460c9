"""Landing folders of daily dumps: listings, manifests and delivery checks.

A listing is a DataFrame of (path, length, modificationTime), one row per
listed file, as Spark's ``binaryFile`` source gives it without reading file
contents. Paths look like ``<prefix>/<mirror>/<YYYY-MM-DD>/<file>``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import utc_date
from marquee.schemas import DUMP_SUFFIX, EXPECTED_DUMP_FILES

# Paths of landed files: /landing/<mirror>/<date>/<file>.
LANDED = r"^/landing/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+\z"


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """(path, length, modificationTime) of every file under ``folder``.

    Only metadata columns are selected, so file contents are never read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )


def file_name(path: str | F.Column = "path") -> F.Column:
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def folder_of(path: str | F.Column = "path") -> F.Column:
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"^(.*)/[^/]*$", 1)


def table_name_of(name: F.Column, suffix: str = DUMP_SUFFIX) -> F.Column:
    """'title.basics.tsv.gz' -> 'title_basics': suffix dropped, dots to underscores."""
    stem = F.regexp_replace(name, re.escape(suffix) + "$", "")
    return F.translate(stem, ".", "_")


def with_delivery(listing: DataFrame) -> DataFrame:
    """Add file_name, folder, dump_date (the folder as a date) and mirror (the
    folder above it)."""
    folder = folder_of("path")
    return listing.select(
        "*",
        file_name("path").alias("file_name"),
        folder.alias("folder"),
        F.try_to_date(F.substring_index(folder, "/", -1), "yyyy-MM-dd").alias("dump_date"),
        F.substring_index(F.substring_index(folder, "/", -2), "/", 1).alias("mirror"),
    )


def dump_manifest(listing: DataFrame, suffix: str = DUMP_SUFFIX) -> DataFrame:
    """One row per distinct data-file path (name ends with ``suffix``, case-
    sensitively) with its mirror, dump date and raw table name. A path listed
    more than once keeps its latest modificationTime, then larger length."""
    files = with_delivery(listing).where(F.col("file_name").endswith(suffix))
    newest = files.groupBy("path").agg(F.max(F.struct("modificationTime", "length")).alias("m"))
    return (
        with_delivery(newest.select("path", F.col("m.length").alias("length"), F.col("m.modificationTime").alias("modificationTime")))
        .select(
            "path",
            "mirror",
            "dump_date",
            table_name_of(F.col("file_name"), suffix).alias("table_name"),
            F.col("length").cast("bigint"),
            "modificationTime",
        )
    )


def latest_dump_per_table(manifest: DataFrame) -> DataFrame:
    """Per (mirror, table), the file of the newest dump date; arrival time does
    not matter, so a late file of an older date never wins."""
    best = manifest.groupBy("mirror", "table_name").agg(
        F.max(F.struct("dump_date", "modificationTime", "length", "path")).alias("b")
    )
    return best.select(
        "mirror",
        "table_name",
        F.col("b.dump_date").alias("dump_date"),
        F.col("b.path").alias("path"),
        F.col("b.length").alias("length"),
        F.col("b.modificationTime").alias("modificationTime"),
    )


def missing_dump_files(listing: DataFrame, expected=EXPECTED_DUMP_FILES) -> DataFrame:
    """Per delivery folder that holds any file, the expected file names that
    no path in the folder has exactly."""
    delivered = with_delivery(listing)
    folders = delivered.select("folder", "mirror", "dump_date").distinct()
    wanted = folders.select("*", F.explode(F.array(*[F.lit(n) for n in expected])).alias("file_name"))
    present = delivered.select("folder", "file_name").distinct()
    return wanted.join(present, ["folder", "file_name"], "left_anti").select("mirror", "dump_date", "file_name")


def late_dump_files(manifest: DataFrame) -> DataFrame:
    """Data files that landed one or more whole UTC days after their dump date."""
    days = F.datediff(utc_date("modificationTime"), F.col("dump_date"))
    return manifest.select(
        "path", "table_name", "dump_date", "modificationTime", days.cast("int").alias("days_late")
    ).where(F.col("days_late") >= 1)


def outages(listing: DataFrame, min_hours: float = 48, suffix: str = DUMP_SUFFIX) -> DataFrame:
    """The times of more than ``min_hours`` in which a mirror delivered no data file: mirror,
    and the landings before (outage_start) and after (outage_end)."""
    files = with_delivery(listing).where(F.col("path").rlike(LANDED) & F.col("file_name").endswith(suffix))
    landings = files.select("mirror", F.col("modificationTime").alias("outage_start")).distinct()
    following = F.lead("outage_start").over(Window.partitionBy("mirror").orderBy("outage_start"))
    gap = F.unix_micros("outage_end") - F.unix_micros("outage_start")
    return landings.withColumn("outage_end", following).where(gap > F.lit(min_hours * 3_600_000_000))
