"""Jobs of ``(spark, root)`` over the daily ratings snapshots and table deltas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import history as H
from marquee.operators.clean import clean_table
from marquee.operators.deltas import view_changes
from marquee.schemas import ROW_KEYS
from marquee.session import WorkTables
from marquee.sources import landing
from marquee.sources.catalogue import Catalogue


def ratings_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current ratings: title_ratings as of its base date, merged with every
    snapshot (newest dump wins). See :func:`marquee.plans.warehouse.upsert_current_ratings`
    for the job that keeps this as a stored table."""
    c = Catalogue(spark, root)
    return H.upsert_ratings(H.ratings_as_of(c.clean("title_ratings")), c.raw("ratings_history")).drop("loadedAt")


def vote_growth_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return H.vote_growth_by_snapshot(Catalogue(spark, root).raw("ratings_history"))


def trending_titles(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return H.trending_titles(c.raw("ratings_history"), c.clean("title_basics"))


def ratings_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    return H.ratings_validity_intervals(Catalogue(spark, root).raw("ratings_history"))


def rating_corrections(spark: SparkSession, root: str) -> DataFrame:
    return H.rating_corrections(Catalogue(spark, root).raw("ratings_history"))


def view_changes_between_dumps(
    spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 7), end: dt.date = dt.date(2025, 1, 31)
) -> DataFrame:
    """Rows of the published views that differ between two dates of the daily deltas."""
    c = Catalogue(spark, root)
    deltas = {n: clean_table(c.raw(f"{n}_delta"), n) for n in ROW_KEYS}
    return view_changes({n: c.clean(n) for n in ROW_KEYS}, deltas, start, end)


def rating_at_title_change(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a title's entry with the rating known on that day."""
    c = Catalogue(spark, root)
    return H.ratings_known_at_changes(c.raw("title_basics_delta"), c.raw("ratings_history"), c.clean("title_ratings"))


def deliveries_during_outages(spark: SparkSession, root: str, min_hours: float = 48) -> DataFrame:
    """Each outage of a mirror with the ratings rows that landed meanwhile."""
    c = Catalogue(spark, root)
    spans = landing.outages(c.raw("dump_files"), min_hours)
    return H.rows_between(spans, c.raw("ratings_history"), "outage_start", "outage_end", "loadedAt").select(
        "mirror", "outage_start", "outage_end", F.col("rows").alias("ratings_rows")
    )


def distinct_titles_per_period(spark: SparkSession, root: str) -> DataFrame:
    """Titles rated in the week, month and year up to each day, from one stored sketch for each dump date."""
    daily = H.DailyTitles(spark, f"{WorkTables(spark).folder}/daily-titles")
    daily.add(Catalogue(spark, root).raw("ratings_history"))
    return daily.rolling()
