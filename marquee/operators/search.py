"""Title matching: search by text and likely duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalise_text, normalise_udf
from marquee.session import materialise


def title_search(basics: DataFrame, akas: DataFrame, q: str = "über") -> DataFrame:
    """Titles whose main, original or any alternative title contains ``q``,
    compared after normalisation (case, compatibility forms and spacing do not
    matter). Returns tconst and the stored primaryTitle."""
    needle = normalise_text(q) or ""
    titles = basics.select("tconst", "primaryTitle", "originalTitle")
    if needle == "":
        return titles.select("tconst", "primaryTitle")

    def hit(c: str) -> F.Column:
        return F.coalesce(normalise_udf(F.col(c)).contains(needle), F.lit(False))

    aka_hits = akas.where(hit("title")).select(F.col("titleId").alias("tconst"), F.lit(True).alias("aka_hit")).distinct()
    return (
        titles.join(aka_hits, "tconst", "left")
        .where(hit("primaryTitle") | hit("originalTitle") | F.col("aka_hit").isNotNull())
        .select("tconst", "primaryTitle")
    )


def duplicate_titles(basics: DataFrame) -> DataFrame:
    """Titles sharing a normalised name, type and start year with another title.

    The normalised names are stored before they are grouped and joined, so each
    title passes through Python once, and the title rows of a very common name
    can be split in the join.
    """
    keyed = basics.where(F.col("primaryTitle").isNotNull() & F.col("startYear").isNotNull()).select(
        "tconst", normalise_udf(F.col("primaryTitle")).alias("norm_title"), "titleType", F.col("startYear").cast("int")
    )
    keyed = materialise(keyed)
    key = ["norm_title", "titleType", "startYear"]
    groups = keyed.groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias("group_size")).where(F.col("group_size") >= 2)
    return keyed.join(materialise(groups), key).select("tconst", "norm_title", "titleType", "startYear", "group_size")
