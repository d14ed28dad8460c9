"""Access to the catalogue tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.clean import clean_table
from marquee.schemas import PLACEHOLDER


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Catalogue:
    """The raw and clean forms of the tables under ``root``.

    ``raw(name)`` is the landed text table as stored; ``clean(name)`` is the
    same rows with the placeholder read as NULL and numbers typed. Both are lazy
    DataFrames, so a job that reads two columns scans two columns.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def clean(self, name: str, where: dict | None = None) -> DataFrame:
        """The clean table, optionally keeping only rows whose text column
        equals one of the given values.

        Those equality filters are applied to the raw text before cleaning, so
        they reach the Parquet scan as pushed filters (row groups whose
        statistics exclude the values are skipped); a filter written on the
        cleaned column would not be pushed.
        """
        raw = self.raw(name)
        for column, values in (where or {}).items():
            values = [values] if isinstance(values, str) else list(values)
            if PLACEHOLDER in values:
                raise ValueError("the placeholder is NULL after cleaning; filter with isNull instead")
            raw = raw.where(F.col(column).isin(values))
        return clean_table(raw, name)
