"""Normalise the comma-separated list columns into one row per item.

All four are narrow transformations (a generator per row): no shuffle. They
rely on the key of their input being unique (one row per title or person), so
distinct items per row give distinct output keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import distinct_items, list_items


def explode_genres(basics: DataFrame) -> DataFrame:
    """One row per title and distinct non-empty genre, kept exactly."""
    return basics.select("tconst", F.explode(distinct_items("genres")).alias("genre"))


def crew_members(crew: DataFrame) -> DataFrame:
    """One row per (title, role, person) from the directors and writers lists."""
    roles = F.array(
        F.struct(F.lit("director").alias("role"), distinct_items("directors").alias("people")),
        F.struct(F.lit("writer").alias("role"), distinct_items("writers").alias("people")),
    )
    return (
        crew.select("tconst", F.explode(roles).alias("r"))
        .select("tconst", F.col("r.role").alias("role"), F.explode("r.people").alias("nconst"))
    )


def known_for_titles(names: DataFrame) -> DataFrame:
    """One row per person and non-empty known-for item, with its 1-based place
    among the non-empty items."""
    return names.select("nconst", F.posexplode(list_items("knownForTitles")).alias("pos", "tconst")).select(
        "nconst", (F.col("pos") + 1).cast("int").alias("position"), "tconst"
    )


def person_professions(names: DataFrame) -> DataFrame:
    """One row per person and distinct non-empty profession."""
    return names.select("nconst", F.explode(distinct_items("primaryProfession")).alias("profession"))
