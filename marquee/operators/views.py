"""The nine published analytical views, over clean tables.

Each function takes clean DataFrames and returns the view's rows with the
view's column names. They keep the views' documented semantics: names are
grouped as text (namesakes merge), credits are counted rather than titles,
nothing is deduplicated, and the decade cutoff applies to the decade.

Plans are shaped for skewed credits: a single person may hold a large share of
all credit rows, so credit counts are aggregated per person id (partial
aggregation on the map side) before the join to names, which then joins one
row per person instead of every credit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import decade, strict_number
from marquee.schemas import TV_TYPES

MOVIE = "movie"
ACTOR = "actor"
DIRECTOR = "director"


def _published(rows: DataFrame, with_id: bool, *order: Column) -> DataFrame:
    if with_id:
        return rows
    view = rows.drop("row_id")
    return view.orderBy(*order) if order else view


def media_type_ratings(basics: DataFrame, ratings: DataFrame, with_id: bool = False) -> DataFrame:
    """Every rated title of any type, best rated first, then by genres."""
    rows = (
        basics.select("tconst", "primaryTitle", "genres", "titleType")
        .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
        .select(
            F.col("tconst").alias("row_id"),
            F.col("primaryTitle").alias("name"),
            F.col("averageRating").cast("double").alias("rating"),
            F.col("genres"),
            F.col("titleType").alias("mediaType"),
            F.col("numVotes").cast("bigint").alias("votes"),
        )
    )
    return _published(rows, with_id, F.desc("rating"), F.asc_nulls_first("genres"))


def highest_ratings_genres(
    basics: DataFrame, ratings: DataFrame, min_votes: int = 200, with_id: bool = False
) -> DataFrame:
    """The best rated movie per whole genres text among movies with more than
    ``min_votes`` votes; ties go to the smaller title id. Sorted by name."""
    movies = basics.where(F.col("titleType") == MOVIE).select("tconst", "primaryTitle", "genres")
    rated = ratings.where(F.col("numVotes") > min_votes).select("tconst", "averageRating", "numVotes")
    best_first = Window.partitionBy("genres").orderBy(F.desc("averageRating"), F.asc("tconst"))
    rows = (
        movies.join(rated, "tconst")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") == 1)
        .select(
            F.col("genres").alias("row_id"),
            F.col("primaryTitle").alias("name"),
            F.col("averageRating").cast("double").alias("rating"),
            F.col("genres"),
            F.col("numVotes").cast("bigint").alias("votes"),
        )
    )
    return _published(rows, with_id, F.asc("name"))


def _credit_counts_by_name(
    basics: DataFrame, principals: DataFrame, names: DataFrame, title_types, category: str, with_id: bool
) -> DataFrame:
    titles = basics.where(F.col("titleType").isin(list(title_types))).select("tconst")
    per_person = (
        principals.where(F.col("category") == category)
        .select("tconst", "nconst")
        .join(titles, "tconst")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    rows = (
        per_person.join(names.select("nconst", "primaryName"), "nconst")
        .groupBy("primaryName")
        .agg(
            F.sum(F.when(F.col("primaryName").isNotNull(), F.col("credits")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias("num_roles")
        )
        .select(F.col("primaryName").alias("row_id"), "primaryName", "num_roles")
    )
    return _published(rows, with_id, F.desc("num_roles"))


def film_actor_appearances(
    basics: DataFrame, principals: DataFrame, names: DataFrame, category: str = ACTOR, with_id: bool = False
) -> DataFrame:
    """Number of ``category`` credits on movies per person name."""
    return _credit_counts_by_name(basics, principals, names, (MOVIE,), category, with_id)


def tv_actor_appearances(
    basics: DataFrame, principals: DataFrame, names: DataFrame, category: str = ACTOR, with_id: bool = False
) -> DataFrame:
    """Number of ``category`` credits on television titles per person name."""
    return _credit_counts_by_name(basics, principals, names, TV_TYPES, category, with_id)


def _titles_by_decade(basics: DataFrame, title_types, label: str, before_decade: int, with_id: bool) -> DataFrame:
    rows = (
        basics.where(F.col("titleType").isin(list(title_types)))
        .select(F.col("tconst").alias("row_id"), F.col("primaryTitle").alias(label), decade("startYear").alias("decade_released"))
        .where(F.col("decade_released") < before_decade)
    )
    return _published(rows, with_id, F.desc("decade_released"))


def movie_by_decade(basics: DataFrame, before_decade: int = 2025, with_id: bool = False) -> DataFrame:
    """Each movie with its release decade, for decades below ``before_decade``."""
    return _titles_by_decade(basics, (MOVIE,), "movie", before_decade, with_id)


def tv_by_decade(basics: DataFrame, before_decade: int = 2025, with_id: bool = False) -> DataFrame:
    """Each television title with its release decade."""
    return _titles_by_decade(basics, TV_TYPES, "tv_media", before_decade, with_id)


def directors_by_film_names(
    basics: DataFrame, principals: DataFrame, names: DataFrame, with_id: bool = False
) -> DataFrame:
    """One row per director credit on a movie: director and movie names."""
    movies = basics.where(F.col("titleType") == MOVIE).select("tconst", "primaryTitle")
    credit = F.concat_ws("/", "tconst", "ordering") if with_id else F.col("tconst")
    rows = (
        principals.where(F.col("category") == DIRECTOR)
        .select("tconst", "nconst", credit.alias("row_id"))
        .join(movies, "tconst")
        .join(names.select("nconst", "primaryName"), "nconst")
        .select("row_id", F.col("primaryName").alias("director_name"), F.col("primaryTitle").alias("movie_name"))
    )
    return _published(rows, with_id)


def tv_seasons_max(episodes: DataFrame, basics: DataFrame, order: str = "numeric", with_id: bool = False) -> DataFrame:
    """The highest season number per parent title, largest first.

    ``order="numeric"`` compares season numbers as integers (35 beats 9).
    ``order="text"`` compares the season labels as text, as the original
    catalogue view did (9 beats 35), and converts the winning label after.
    ``episodes`` is the clean table, so its ``seasonNumber`` is an integer; for
    text order pass the table with ``seasonNumber`` still as text.
    """
    if order == "numeric":
        top = (
            episodes.where(F.col("seasonNumber").isNotNull())
            .groupBy("parentTconst")
            .agg(F.max(F.col("seasonNumber").cast("int")).alias("season_number"))
        )
    elif order == "text":
        top = (
            episodes.where(F.col("seasonNumber").isNotNull())
            .groupBy("parentTconst")
            .agg(F.max(F.col("seasonNumber").cast("string")).alias("label"))
            .select("parentTconst", strict_number("label", "int").alias("season_number"))
        )
    else:
        raise ValueError(f"order must be 'numeric' or 'text', not {order!r}")
    rows = (
        top.join(basics.select("tconst", "primaryTitle"), top["parentTconst"] == basics["tconst"])
        .select(F.col("tconst").alias("row_id"), F.col("primaryTitle").alias("tv_series"), F.col("season_number"))
    )
    return _published(rows, with_id, F.desc("season_number"))


def num_directors_per_movie(basics: DataFrame, crew: DataFrame, with_id: bool = False) -> DataFrame:
    """Length of each movie's director list: commas plus one, so repeated and
    empty items count; movies without a list are left out."""
    movies = basics.where(F.col("titleType") == MOVIE).select("tconst", "primaryTitle")
    rows = (
        movies.join(crew.where(F.col("directors").isNotNull()).select("tconst", "directors"), "tconst")
        .select(
            F.col("tconst").alias("row_id"),
            F.col("primaryTitle").alias("movie"),
            F.size(F.split(F.col("directors"), ",", -1)).cast("int").alias("num_directors"),
        )
    )
    return _published(rows, with_id)


VIEW_NAMES = (
    "media_type_ratings",
    "highest_ratings_genres",
    "film_actor_appearances",
    "tv_actor_appearances",
    "movie_by_decade",
    "tv_by_decade",
    "directors_by_film_names",
    "tv_seasons_max",
    "num_directors_per_movie",
)


def build_views(tables, with_id: bool = False) -> dict[str, DataFrame]:
    """All nine views from a mapping (or callable) of clean tables by name."""
    get = tables if callable(tables) else tables.__getitem__
    basics = get("title_basics")
    ratings = get("title_ratings")
    principals = get("title_principals")
    names = get("name_basics")
    return {
        "media_type_ratings": media_type_ratings(basics, ratings, with_id=with_id),
        "highest_ratings_genres": highest_ratings_genres(basics, ratings, with_id=with_id),
        "film_actor_appearances": film_actor_appearances(basics, principals, names, with_id=with_id),
        "tv_actor_appearances": tv_actor_appearances(basics, principals, names, with_id=with_id),
        "movie_by_decade": movie_by_decade(basics, with_id=with_id),
        "tv_by_decade": tv_by_decade(basics, with_id=with_id),
        "directors_by_film_names": directors_by_film_names(basics, principals, names, with_id=with_id),
        "tv_seasons_max": tv_seasons_max(get("title_episode"), basics, with_id=with_id),
        "num_directors_per_movie": num_directors_per_movie(basics, get("title_crew"), with_id=with_id),
    }
