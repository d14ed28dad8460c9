"""Daily ratings snapshots: pick the delivered row per dump, merge, and track change.

A title's row for one dump date can be delivered more than once (exact repeats
and corrected re-deliveries that land later). The *chosen* row of a (title,
dump date) is the one with the latest ``loadedAt``, then more votes, then the
higher rating. Choosing is an aggregation, ``max`` over a struct whose field
order is that preference, so it aggregates partially before the shuffle and
needs no sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import strict_number, utc_date
from marquee.session import materialise, path_exists

# The ratings table that seeds the current table is taken as of this date.
RATINGS_BASE_DATE = dt.date(2024, 12, 31)


def typed_history(history: DataFrame) -> DataFrame:
    """History rows with the rating and votes read as numbers."""
    return history.select(
        "tconst",
        strict_number("averageRating", "double").alias("averageRating"),
        strict_number("numVotes", "bigint").alias("numVotes"),
        "dumpDate",
        "loadedAt",
    )


def _preference() -> F.Column:
    return F.struct("loadedAt", "numVotes", "averageRating")


def chosen_rows(history: DataFrame) -> DataFrame:
    """One row per (tconst, dumpDate): the chosen delivery of that dump."""
    return (
        typed_history(history)
        .groupBy("tconst", "dumpDate")
        .agg(F.max(_preference()).alias("c"))
        .select(
            "tconst",
            "dumpDate",
            F.col("c.averageRating").alias("averageRating"),
            F.col("c.numVotes").alias("numVotes"),
            F.col("c.loadedAt").alias("loadedAt"),
        )
    )


def latest_ratings(history: DataFrame) -> DataFrame:
    """Per title, the chosen row of its greatest dump date.

    Late rows of an older dump never win because the dump date leads the
    preference; the result does not depend on the order rows arrive in.
    """
    return (
        typed_history(history)
        .groupBy("tconst")
        .agg(F.max(F.struct("dumpDate", "loadedAt", "numVotes", "averageRating")).alias("c"))
        .select(
            "tconst",
            F.col("c.averageRating").alias("averageRating"),
            F.col("c.numVotes").alias("numVotes"),
            F.col("c.dumpDate").alias("dumpDate"),
            F.col("c.loadedAt").alias("loadedAt"),
        )
    )


def upsert_ratings(current: DataFrame, history: DataFrame) -> DataFrame:
    """Merge history into a current table (tconst, averageRating, numVotes, asOf, loadedAt).

    A title's current row is the greatest by dump date, load time, votes and
    rating of all its rows merged so far, so the order of merging doesn't
    matter; titles only in ``current`` keep their row.
    """
    updates = latest_ratings(history).select(
        "tconst",
        F.col("averageRating").alias("u_rating"),
        F.col("numVotes").alias("u_votes"),
        F.col("dumpDate").alias("u_asOf"),
        F.col("loadedAt").alias("u_loadedAt"),
    )
    merged = current.join(updates, "tconst", "full")
    update, row = F.struct("u_asOf", "u_loadedAt", "u_votes", "u_rating"), F.struct("asOf", "loadedAt", "numVotes", "averageRating")
    take_update = F.col("u_asOf").isNotNull() & (F.col("asOf").isNull() | (update >= row))
    return merged.select(
        "tconst",
        F.when(take_update, F.col("u_rating")).otherwise(F.col("averageRating")).cast("double").alias("averageRating"),
        F.when(take_update, F.col("u_votes")).otherwise(F.col("numVotes")).cast("bigint").alias("numVotes"),
        F.when(take_update, F.col("u_asOf")).otherwise(F.col("asOf")).alias("asOf"),
        F.when(take_update, F.col("u_loadedAt")).otherwise(F.col("loadedAt")).alias("loadedAt"),
    )


def ratings_as_of(ratings: DataFrame, as_of: dt.date = RATINGS_BASE_DATE) -> DataFrame:
    """A clean ratings table as a current table stamped ``as_of``."""
    return ratings.select(
        "tconst",
        F.col("averageRating").cast("double"),
        F.col("numVotes").cast("bigint"),
        F.lit(as_of).alias("asOf"),
        F.lit(None).cast("timestamp").alias("loadedAt"),
    )


def vote_growth_by_snapshot(history: DataFrame) -> DataFrame:
    """Per title and dump date: votes and change since the title's previous dump."""
    by_title = Window.partitionBy("tconst").orderBy("dumpDate")
    return chosen_rows(history).select(
        "tconst",
        "dumpDate",
        F.col("numVotes").cast("bigint"),
        F.lag("dumpDate").over(by_title).alias("prev_dumpDate"),
        (F.col("numVotes") - F.lag("numVotes").over(by_title)).cast("bigint").alias("votes_delta"),
    )


def trending_titles(
    history: DataFrame, basics: DataFrame, as_of: dt.date = dt.date(2025, 12, 31), days: int = 30, k: int = 100
) -> DataFrame:
    """The ``k`` titles with the largest vote gain between their last dump up to
    ``as_of`` and their last dump up to ``as_of - days``."""
    then = as_of - dt.timedelta(days=days)
    chosen = chosen_rows(history)
    d = F.col("dumpDate")
    snap = F.struct("dumpDate", "numVotes")
    gains = (
        chosen.groupBy("tconst")
        .agg(
            F.max(F.when(d <= F.lit(as_of), snap)).alias("now"),
            F.max(F.when(d <= F.lit(then), snap)).alias("then"),
        )
        .where(F.col("now").isNotNull() & F.col("then").isNotNull())
        .select(
            "tconst",
            (F.col("now.numVotes") - F.col("then.numVotes")).cast("bigint").alias("gain"),
            F.col("now.numVotes").cast("bigint").alias("votes_now"),
        )
    )
    top = gains.orderBy(F.desc("gain"), F.asc("tconst")).limit(k)
    # The top rows are at most k, a fixed bound, so they are broadcast to the titles.
    names = basics.select("tconst", "primaryTitle").join(F.broadcast(top.select("tconst")), "tconst")
    titled = top.join(names, "tconst", "left")
    return titled.select(
        F.row_number().over(Window.orderBy(F.desc("gain"), F.asc("tconst"))).cast("int").alias("rank"),
        "tconst",
        "primaryTitle",
        "gain",
        "votes_now",
    )


def ratings_validity_intervals(history: DataFrame) -> DataFrame:
    """Each title's rating history as validity intervals of unchanged state."""
    by_title = Window.partitionBy("tconst").orderBy("dumpDate")
    chosen = chosen_rows(history)
    same_as_before = (F.lag("averageRating").over(by_title) == F.col("averageRating")) & (
        F.lag("numVotes").over(by_title) == F.col("numVotes")
    )
    starts = chosen.withColumn("_same", F.coalesce(same_as_before, F.lit(False))).where(~F.col("_same"))
    valid_to = F.lead("dumpDate").over(by_title)
    return starts.select(
        "tconst",
        F.col("dumpDate").alias("valid_from"),
        F.col("averageRating").cast("double"),
        F.col("numVotes").cast("bigint"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def rating_corrections(history: DataFrame) -> DataFrame:
    """(title, dump date) pairs delivered again with different values."""
    typed = typed_history(history)
    return (
        typed.groupBy("tconst", "dumpDate")
        .agg(
            F.count_distinct("averageRating", "numVotes").alias("versions"),
            F.min("loadedAt").alias("first_loadedAt"),
            F.max("loadedAt").alias("last_loadedAt"),
            F.max(_preference()).alias("c"),
        )
        .where(F.col("versions") > 1)
        .select(
            "tconst",
            "dumpDate",
            F.col("versions").cast("bigint"),
            "first_loadedAt",
            "last_loadedAt",
            F.col("c.numVotes").cast("bigint").alias("final_votes"),
            F.col("c.averageRating").cast("double").alias("final_rating"),
        )
    )


def ratings_known_at_changes(changes: DataFrame, history: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each change of a title's entry, the rating that was known on that day.

    ``changes`` has tconst, dumpDate and removed, ``ratings`` is the clean ratings table
    of RATINGS_BASE_DATE. A history row is known from the day on which it has landed and
    its dump date has come, so what lands later never alters an earlier answer. Rows of
    titles without changes are left out before the shuffle, and a title keeps one row for
    each day, so a title with very many ratings rows is no larger than its days.
    """
    changes = changes.select("tconst", "dumpDate", "removed").distinct()
    changed = changes.select("tconst").distinct()
    rating = F.struct("dumpDate", "loadedAt", "numVotes", "averageRating")
    landed = (
        typed_history(history.join(changed, "tconst", "left_semi"))
        .groupBy("tconst", F.greatest("dumpDate", utc_date("loadedAt")).alias("day"))
        .agg(F.max(rating).alias("known"))
    )
    changes_by_day = changes.select("tconst", F.col("dumpDate").alias("day"), "removed")
    until_day = Window.partitionBy("tconst").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        landed.unionByName(changes_by_day, allowMissingColumns=True)
        .withColumn("known", F.max("known").over(until_day))
        .where(F.col("removed").isNotNull())
    )
    base = ratings.select("tconst", F.col("averageRating").alias("first_rating"), F.col("numVotes").alias("first_votes"), F.lit(True).alias("rated"))
    delivered = F.col("known").isNotNull()
    return known.join(base, "tconst", "left").select(
        "tconst",
        F.col("day").alias("dumpDate"),
        "removed",
        F.when(delivered, F.col("known.averageRating")).otherwise(F.col("first_rating")).alias("averageRating"),
        F.when(delivered, F.col("known.numVotes")).otherwise(F.col("first_votes")).alias("numVotes"),
        F.when(delivered, F.col("known.dumpDate")).when(F.col("rated"), F.lit(RATINGS_BASE_DATE)).alias("rating_date"),
    )


def rows_between(spans: DataFrame, times: DataFrame, start: str, end: str, time: str) -> DataFrame:
    """``spans`` with ``rows``, how many of ``times`` lie strictly between ``start`` and ``end``.

    Spans are cut at day borders. Days that lie wholly inside a span take one count for
    the day; only the rows of its first and last day are compared with it, and rows of
    the same moment are counted together before.
    """
    day = lambda c: F.floor(F.unix_micros(c) / 86_400_000_000)
    moments = times.groupBy(F.col(time).alias("_time")).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_day", day("_time"))
    keyed = spans.select(start, end).distinct()
    days = keyed.withColumn("_day", F.explode(F.sequence(day(start), day(end))))
    at_edge = (F.col("_day") == day(start)) | (F.col("_day") == day(end))
    inside = days.where(~at_edge).join(moments.groupBy("_day").agg(F.sum("_rows").alias("_rows")), "_day")
    edges = days.where(at_edge).join(moments, "_day").where((F.col("_time") > F.col(start)) & (F.col("_time") < F.col(end)))
    parts = inside.select(start, end, "_rows").unionByName(edges.select(start, end, "_rows"))
    counts = parts.groupBy(start, end).agg(F.sum("_rows").alias("rows"))
    return spans.join(counts, [start, end], "left").fillna(0, "rows")


#: Lengths of the periods, in days, that are answered for each day.
PERIODS = (7, 30, 365)


class DailyTitles:
    """One small sketch for each dump date of the titles rated in it, stored under ``path``.

    Sketches merge without counting a title twice, so any range of dates is answered from
    them alone, with an error of about 1%. Adding rows again changes nothing, and rows that
    land late change the sketch of their own date only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, history: DataFrame) -> None:
        new = materialise(history.groupBy("dumpDate").agg(F.hll_sketch_agg("tconst", F.lit(14)).alias("titles")))
        if path_exists(self.spark, self.path):
            stored = self.table().join(new.select("dumpDate"), "dumpDate", "left_semi")
            # Stored first: the write replaces the dates it reads.
            new = materialise(new.unionByName(stored).groupBy("dumpDate").agg(F.hll_union_agg("titles").alias("titles")))
        one_file_a_date = new.repartition("dumpDate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        one_file_a_date.partitionBy("dumpDate").parquet(self.path)

    def table(self) -> DataFrame:
        return self.spark.read.schema("titles binary, dumpDate date").parquet(self.path)

    def between(self, start: dt.date, end: dt.date) -> int:
        """About how many titles were rated from ``start`` to ``end``."""
        found = self.table().where(F.col("dumpDate").between(start, end))
        return found.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("titles")), F.lit(0))).first()[0]

    def rolling(self, periods=PERIODS) -> DataFrame:
        """For every day from the first date to the last, the titles rated in the periods that end on it.

        A period is covered by two overlapping ones whose length is a power of two, and
        these by doubling, so a day costs a few merges and not one for each day before it.
        The table has one row for each day, however many ratings there are.
        """
        stored = self.table()
        calendar = stored.agg(F.explode(F.sequence(F.min("dumpDate"), F.max("dumpDate"))).alias("day"))
        rows = calendar.join(stored.withColumnRenamed("dumpDate", "day"), "day", "left").withColumnRenamed("titles", "last_1")
        in_order = Window.orderBy("day")
        merged = lambda a, b: F.coalesce(F.hll_union(a, b), a, b)
        length, wanted = 1, {}
        while True:
            for days in periods:
                if length <= days < 2 * length:
                    rows = rows.withColumn(f"period_{days}", merged(F.col(f"last_{length}"), F.lag(f"last_{length}", days - length).over(in_order)))
                    wanted[days] = F.coalesce(F.hll_sketch_estimate(f"period_{days}"), F.lit(0)).alias(f"titles_{days}d")
            if 2 * length > max(periods):
                return rows.select("day", *[wanted[days] for days in periods])
            rows = rows.withColumn(f"last_{2 * length}", merged(F.col(f"last_{length}"), F.lag(f"last_{length}", length).over(in_order)))
            length *= 2
