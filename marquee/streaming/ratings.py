"""Structured Streaming jobs over landed ratings files.

All three keep their progress in a checkpoint folder, so a stopped job resumes
where it left off: the file source records which files it has taken, and
stateful aggregations keep their state in the checkpoint's state store.

* :func:`load_new_ratings_files` appends each newly landed daily ratings file
  to a raw history table exactly once (file source log plus the file sink's
  commit log).
* :func:`current_ratings` keeps the current rating per title. Its state is an
  aggregation, ``max`` over (dumpDate, loadedAt, numVotes, averageRating), so
  late rows of an older dump never replace a newer one and repeats change
  nothing, whatever order rows arrive in. Each micro-batch upserts the titles
  it changed into the output table by key: the table is partitioned into hash
  buckets of the key, and only the buckets holding changed titles are merged
  and rewritten.
* :func:`daily_row_counts` counts rows per dump date, on time and late; its
  small result table is replaced whole on every micro-batch.

Both write from the state store, not from a previous output, so a replayed
micro-batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import strict_number, utc_midnight_seconds
from marquee.session import materialise, path_exists
from marquee.sources.delimited import DUMP_OPTIONS

RATINGS_FILE_SCHEMA = "tconst string, averageRating string, numVotes string"
HISTORY_SCHEMA = "tconst string, averageRating string, numVotes string, dumpDate date, loadedAt timestamp"

# Rows landing this many days after 00:00 UTC of their dump date are late.
ON_TIME_DAYS = 3


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def load_new_ratings_files(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    glob: str = "*.tsv.gz",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every not yet loaded ratings file under ``landing`` to the
    Parquet table at ``table_path``; the dump date is the name of the file's
    folder. Runs until the files present now are loaded, then stops; run it
    again (for example daily) to pick up new files."""
    reader = (
        spark.readStream.options(**DUMP_OPTIONS)
        .schema(RATINGS_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(landing)
    folder_date = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
    tagged = rows.select("tconst", "averageRating", "numVotes", F.try_to_date(folder_date, "yyyy-MM-dd").alias("dumpDate"))
    query = (
        tagged.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def read_history_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 32) -> DataFrame:
    """Ratings-history Parquet files under ``folder`` as a stream, oldest files
    first, at most ``max_files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(HISTORY_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def current_ratings_state(history: DataFrame) -> DataFrame:
    """Streaming aggregation: the chosen row of each title's greatest dump date."""
    preferred = F.struct(
        F.col("dumpDate"),
        F.col("loadedAt"),
        strict_number("numVotes", "bigint").alias("numVotes"),
        strict_number("averageRating", "double").alias("averageRating"),
    )
    return (
        history.groupBy("tconst")
        .agg(F.max(preferred).alias("c"))
        .select(
            "tconst",
            F.col("c.averageRating").alias("averageRating"),
            F.col("c.numVotes").alias("numVotes"),
            F.col("c.dumpDate").alias("dumpDate"),
            F.col("c.loadedAt").alias("loadedAt"),
        )
    )


def daily_row_counts_state(history: DataFrame, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Streaming aggregation: rows per dump date, split into on time and late."""
    deadline = utc_midnight_seconds(F.date_add(F.col("dumpDate"), on_time_days))
    on_time = F.unix_seconds(F.col("loadedAt")) < deadline
    return history.groupBy("dumpDate").agg(
        F.count_if(on_time).cast("bigint").alias("rows_on_time"),
        F.count_if(~on_time).cast("bigint").alias("rows_late"),
    )


def _replace_table_each_batch(table_path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return write


def run_to_table(state: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregation over the data available now, replacing the
    table at ``table_path`` with the full result after each micro-batch."""
    query = (
        state.writeStream.outputMode("complete")
        .foreachBatch(_replace_table_each_batch(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


KEY_BUCKETS = 64


def _upsert_each_batch(table_path: str, key: str, buckets: int):
    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        # The micro-batch is read twice (its buckets, then the merge), so it is
        # kept for the length of this call, as foreachBatch writers do.
        count = _stored_buckets(spark, table_path) or buckets
        bucket = F.pmod(F.xxhash64(key), F.lit(count))
        changed = batch.withColumn("buckets", F.lit(count)).withColumn("bucket", bucket).persist()
        try:
            _merge_buckets(spark, changed, table_path, key)
        finally:
            changed.unpersist()

    return write


def _stored_buckets(spark: SparkSession, table_path: str) -> int | None:
    """The bucket count that the table's rows were written with, which stays
    as it is for the life of the table."""
    row = spark.read.parquet(table_path).select("buckets").first() if path_exists(spark, table_path) else None
    return row.buckets if row else None


def _merge_buckets(spark: SparkSession, changed: DataFrame, table_path: str, key: str) -> None:
    # At most ``buckets`` values: which partitions of the table to merge.
    touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
    if not touched:
        return
    merged = changed
    if path_exists(spark, table_path):
        current = spark.read.parquet(table_path).where(F.col("bucket").isin(touched))
        merged = current.join(changed.select(key), key, "left_anti").unionByName(changed)
    # Materialised first: the merge reads the partitions it replaces.
    (
        materialise(merged)
        .hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_path)
    )


def upsert_to_table(state: DataFrame, table_path: str, checkpoint: str, key: str, buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Run a streaming aggregation over the data available now, upserting the
    rows of keys changed by each micro-batch into the table at ``table_path``.

    ``buckets`` applies to a new table; an existing one keeps its own count."""
    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(_upsert_each_batch(table_path, key, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def current_ratings(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, max_files_per_trigger: int = 32
) -> DataFrame:
    """Stream the ratings history under ``folder`` into the current-ratings
    table at ``table_path`` (upserted by tconst) and return the table."""
    source = read_history_stream(spark, folder, max_files_per_trigger)
    upsert_to_table(current_ratings_state(source), table_path, checkpoint, "tconst")
    return spark.read.parquet(table_path).drop("bucket", "buckets")


def daily_row_counts(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, max_files_per_trigger: int = 32
) -> DataFrame:
    """Stream the ratings history under ``folder`` into per-dump-date row
    counts at ``table_path`` and return the table."""
    source = read_history_stream(spark, folder, max_files_per_trigger)
    run_to_table(daily_row_counts_state(source), table_path, checkpoint)
    return spark.read.parquet(table_path)
