"""Exact duplicates, found through a persistent index of text digests.

The index is a table of (digest, keep_id), bucketed and sorted by digest. A
batch of new texts meets it in a sort-merge anti-join that reads the stored
buckets in place; what is missing there is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.row_keys import keyed, staying
from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue

#: Digests to a bucket of a new index, about 200 MB.
BUCKET_ROWS = 4_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of white space as one space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The texts seen so far, stored under ``path``.

    ``buckets`` counts when the index is new; an existing one keeps its own
    number, which is part of its folder. Size it so that a bucket's digests fit a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark = spark
        path = path.rstrip("/")
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        found = [x.getPath().getName() for x in files.listStatus(root)] if files.exists(root) else []
        stored = [int(x.removeprefix("buckets=")) for x in found if x.startswith("buckets=")]
        self.buckets = stored[0] if stored else buckets
        location = f"{path}/buckets={self.buckets}"
        self.table = f"text_digests_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add the texts of ``docs`` and say for each row whether it stays.

        Returns (id, digest, keep_id, group_size, kept): ``keep_id`` is the row
        that stays of all with that text, the one an earlier batch kept or else
        the smallest id in this batch; ``group_size`` counts the rows of this
        batch with that text. One row at most is kept of each text: rows that
        repeat the id that stays are copies of it, and a row without an id
        stays only when no row with its text has one. Adding a batch again gives
        the same answer. No rows give no rows. A ``_row`` column comes first.
        """
        work, carried = WorkTables(self.spark), [c for c in docs.columns if c == "_row"]
        digest = text_digest(F.col(text_column)).alias("digest")
        place = F.monotonically_increasing_id().alias("_place")
        rows = work.save(docs.select(*carried, F.col(id_column).alias("id"), digest, place))
        # One row per text from here on: copies are merged before the shuffle.
        first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "_place")).alias("_first")
        groups = work.save(rows.groupBy("digest").agg(first, F.count(F.lit(1)).alias("group_size")))
        new = groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        new.select("digest", F.col("_first.id").alias("keep_id")).repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        kept = F.when(F.col("_first.id").eqNullSafe(F.col("keep_id")), F.col("_first._place")).alias("_kept")
        stays = groups.join(self.spark.table(self.table).hint("merge"), "digest").select("digest", "keep_id", "group_size", kept)
        # Two stored tables: adaptive execution splits the rows of a text with very many copies.
        return rows.join(work.save(stays), "digest").select(
            *carried, F.col("id").alias(id_column), "digest", "keep_id", "group_size",
            F.col("_place").eqNullSafe(F.col("_kept")).alias("kept"),
        )


def new_index(spark: SparkSession, rows: int) -> DigestIndex:
    """An empty index in the session's work folder, with buckets for ``rows`` texts."""
    return DigestIndex(spark, f"{WorkTables(spark).folder}/digests", buckets=max(32, rows // BUCKET_ROWS))


def drop_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """``docs`` with one row of each text, the one with the smallest id; ids may be missing or repeated.

    With an ``index`` of earlier documents, texts that it holds under other ids go too.
    """
    spark = docs.sparkSession
    rows = keyed(docs).select("_row", "_doc.doc_id", "_doc.text")
    decided = (index or new_index(spark, docs.count())).add(rows)
    times = decided.groupBy("_row").agg(F.count(F.lit(1)).alias("rows"), F.count_if("kept").alias("stay"))
    return staying(docs, times, WorkTables(spark))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    docs = Catalogue(spark, root).raw("documents").select("doc_id", "text")
    return new_index(spark, docs.count()).add(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
