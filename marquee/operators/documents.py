"""Cast lists, recast characters and whole-title documents over clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import distinct_items

PERFORMERS = ("actor", "actress")
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_GAP = r"[ \t\n\r]*"
#: A whole text that is a JSON array of strings.
STRING_ARRAY = rf"\A{_GAP}\[{_GAP}(?:{_STRING}{_GAP}(?:,{_GAP}{_STRING}{_GAP})*+)?\]{_GAP}\z"


def series_cast(episodes: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Who appears in a series' episodes: in how many, in what share of all, and from which season to which.

    Credits on the series itself don't count; several credits on one episode count once.
    """
    listed = episodes.where(F.col("parentTconst").isNotNull()).select("tconst", "parentTconst", "seasonNumber")
    sizes = listed.groupBy("parentTconst").agg(F.count(F.lit(1)).alias("_all"))
    seen = principals.where(F.col("category").isin(*PERFORMERS, "self") & F.col("nconst").isNotNull()).select("tconst", "nconst")
    cast = seen.distinct().join(listed, "tconst").groupBy("parentTconst", "nconst").agg(
        F.count(F.lit(1)).alias("episodes"), F.min("seasonNumber").alias("first_season"), F.max("seasonNumber").alias("last_season")
    )
    return cast.join(sizes, "parentTconst").join(names.select("nconst", "primaryName"), "nconst", "left").select(
        "parentTconst", "nconst", "primaryName", "episodes", (F.col("episodes") / F.col("_all")).alias("episode_share"), "first_season", "last_season"
    )


def recast_characters(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Characters played by at least two people, with their performers, titles and years.

    ``characters`` is read only where it is a JSON array of strings; other text names nobody.
    """
    played = F.when(F.col("characters").rlike(STRING_ARRAY), F.from_json("characters", "array<string>"))
    roles = principals.where(F.col("category").isin(*PERFORMERS)).select("tconst", "nconst", F.explode(played).alias("character"))
    roles = roles.where(F.col("character") != "").join(basics.select("tconst", "startYear"), "tconst")
    return roles.groupBy("character").agg(
        F.count_distinct("nconst").alias("performers"),
        F.count_distinct("tconst").alias("titles"),
        F.min("startYear").alias("first_year"),
        F.max("startYear").alias("last_year"),
    ).where(F.col("performers") > 1)


def title_documents(
    basics: DataFrame, ratings: DataFrame, crew: DataFrame, principals: DataFrame, names: DataFrame, episodes: DataFrame, akas: DataFrame
) -> DataFrame:
    """One document per title: rating, series, genres, people's names and other titles; empty lists, never NULL.

    Directors come in list order, performers by their first credit. People
    without a name are left out.
    """
    directing = crew.select("tconst", F.posexplode(distinct_items("directors")).alias("place", "nconst"), F.lit(True).alias("directs"))
    acting = principals.where(F.col("category").isin(*PERFORMERS)).groupBy("tconst", "nconst").agg(F.min("ordering").alias("place"))
    people = directing.unionByName(acting.withColumn("directs", F.lit(False)))
    people = people.join(names.where(F.col("primaryName").isNotNull()).select("nconst", "primaryName"), "nconst")
    person = F.struct(F.col("place").isNull().alias("last"), "place", "nconst", "primaryName")

    def in_order(chosen):
        return F.transform(F.array_sort(F.collect_list(F.when(chosen, person))), lambda p: p["primaryName"])

    people = people.groupBy("tconst").agg(in_order(F.col("directs")).alias("directors"), in_order(~F.col("directs")).alias("performers"))
    others = akas.groupBy(F.col("titleId").alias("tconst")).agg(F.array_sort(F.collect_set("title")).alias("_others"))
    parents = basics.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    series = episodes.select("tconst", "parentTconst").join(parents, "parentTconst").select("tconst", "series_title")

    def filled(items, name):
        return F.coalesce(items, F.array().cast("array<string>")).alias(name)

    joined = basics.select("tconst", "titleType", "primaryTitle", "startYear", "genres")
    for part in (ratings.select("tconst", "averageRating", "numVotes"), series, people, others):
        joined = joined.join(part, "tconst", "left")
    return joined.select(
        "tconst", "titleType", "primaryTitle", "startYear", "series_title",
        F.col("averageRating").cast("double").alias("rating"), F.col("numVotes").cast("bigint").alias("votes"),
        filled(distinct_items("genres"), "genres"), filled(F.col("directors"), "directors"), filled(F.col("performers"), "performers"),
        filled(F.filter("_others", lambda t: ~t.eqNullSafe(F.col("primaryTitle"))), "other_titles"),
    )
