"""Alerts for dump files that have not landed in time, from a stream of folder listings.

Each delivery (a mirror's folder for one date) has its own state: which expected files
it has brought so far. An event-time timer wakes it at its deadline, and it then writes
one alert for each file still missing. State, timers and the files of alerts already
written are part of the checkpoint, so a restarted job goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.functions.columns import utc_midnight_seconds
from marquee.schemas import EXPECTED_DUMP_FILES
from marquee.sources.landing import LANDED, with_delivery
from marquee.streaming.ratings import ON_TIME_DAYS, _run

LISTING_SCHEMA = "path string, length bigint, modificationTime timestamp"


def missing_file_alerts(listing: DataFrame, expected=EXPECTED_DUMP_FILES, days: int = ON_TIME_DAYS) -> DataFrame:
    """One row (mirror, dump_date, file_name, deadline) for each expected file that has not
    landed before 00:00 UTC of the ``days``-th day after its delivery's date.

    ``listing`` is a stream in the order of modificationTime. Alerts come when a later
    file of any delivery has landed. A file that lands afterwards keeps its alert, and a
    delivery first seen after its deadline gets its alerts at once.
    """
    names = list(expected)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        mirror, dump_date, deadline = *key[:2], int(key[2])
        landed, alerted = state.get if state.exists else (0, False)
        due = state.hasTimedOut
        if not due:
            for rows in batches:
                for name, time in zip(rows["file_name"], rows["landed"], strict=True):
                    due = due or time > deadline
                    if name in names and time < deadline:
                        landed |= 1 << names.index(name)
            due = due or state.getCurrentWatermarkMs() * 1000 >= deadline
        if due and not alerted:
            missing = [name for i, name in enumerate(names) if not landed >> i & 1]
            yield pd.DataFrame({"mirror": mirror, "dump_date": dump_date, "file_name": missing, "due": deadline})
        state.update((landed, bool(due or alerted)))
        if not (due or alerted):
            # A timer goes off once the watermark is past it, and the watermark is a millisecond behind the stream.
            state.setTimeoutTimestamp(deadline // 1000 - 1)

    files = with_delivery(listing.withWatermark("modificationTime", "1 millisecond")).where(
        F.col("path").rlike(LANDED) & F.col("dump_date").isNotNull()
    )
    deadline = utc_midnight_seconds(F.date_add("dump_date", days)) * 1_000_000
    rows = files.select("mirror", "dump_date", deadline.alias("due"), "file_name", F.unix_micros("modificationTime").alias("landed"), "modificationTime")
    alerts = rows.groupBy("mirror", "dump_date", "due").applyInPandasWithState(
        follow, "mirror string, dump_date date, file_name string, due long", "landed long, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select("mirror", "dump_date", "file_name", F.timestamp_micros("due").alias("deadline"))


def alert_missing_files(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, max_files_per_trigger: int = 32
) -> DataFrame:
    """Read the listings that have landed under ``folder`` since the last run and append
    their alerts to the table at ``table_path``, each exactly once; the whole table."""
    listing = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(folder)
    query = (
        missing_file_alerts(listing)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema("mirror string, dump_date date, file_name string, deadline timestamp").parquet(table_path)
