"""Telling rows of documents apart when their ids may be missing or repeated.

A row is known by a hash of all its columns, so any task that reads the
documents again finds the same keys and no keyed copy of the texts is stored.
Rows that are equal in every column share a key; any of them can stand for the
others. The hash has 64 bits: among 10^8 different rows the chance that any two
share a key is about 0.0003.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from marquee.session import WorkTables

#: Tasks that look for one of many equal rows at the same time.
PARTS = 64


def row_key(docs: DataFrame) -> Column:
    """A hash of every column; NULL differs from any value."""
    parts = []
    for field in docs.schema.fields:
        own = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        parts += [F.to_json(F.struct(own)) if nested else own, own.isNull()]
    return F.xxhash64(*parts)


def keyed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as (_row, _doc): the key and the whole row, whatever its columns are called."""
    return docs.select(row_key(docs).alias("_row"), F.struct("*").alias("_doc"))


def one_of_each(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One row for each of ``keys`` (_row, ...) from ``rows``, made by :func:`keyed`, where many may share a key."""
    spread = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rows = rows.withColumn("_part", F.spark_partition_id() % PARTS)
    return rows.join(spread, ["_row", "_part"]).drop("_part").dropDuplicates(["_row"])


def staying(docs: DataFrame, times: DataFrame, work: WorkTables) -> DataFrame:
    """The rows of ``docs`` that stay: of the ``rows`` rows with a key, ``stay`` many, by ``times`` (_row, rows, stay)."""
    # Only keys whose rows don't simply stay are stored: when they are few, the texts needn't be shuffled.
    changed = work.save(times.where((F.col("rows") > 1) | (F.col("stay") == 0)).select("_row", "stay"))
    rows = keyed(docs)
    found = rows.join(changed, "_row", "left_anti").select("_doc.*")
    repeated = changed.where(F.col("stay") > 0)
    if repeated.isEmpty():
        return found
    return found.union(copied(one_of_each(rows, repeated), "stay"))


def copied(rows: DataFrame, times: str) -> DataFrame:
    """The documents of ``rows``, made by :func:`keyed`, each as often as the column ``times`` says, at least once."""
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times).cast("bigint"))).alias("_copy")
    return rows.select("_doc", copies).select("_doc.*")
