"""Jobs of ``(spark, root)`` over the landing-folder listing and mirror pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import index_pages, landing
from marquee.sources.catalogue import Catalogue


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return landing.dump_manifest(Catalogue(spark, root).raw("dump_files"))


def latest_dump_per_table(spark: SparkSession, root: str) -> DataFrame:
    return landing.latest_dump_per_table(landing.dump_manifest(Catalogue(spark, root).raw("dump_files")))


def missing_dump_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.missing_dump_files(Catalogue(spark, root).raw("dump_files"))


def late_dump_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.late_dump_files(landing.dump_manifest(Catalogue(spark, root).raw("dump_files")))


def extract_file_links(spark: SparkSession, root: str) -> DataFrame:
    return index_pages.extract_file_links(Catalogue(spark, root).raw("dump_index_pages"))
