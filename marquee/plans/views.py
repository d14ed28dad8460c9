"""Jobs that compute the published views from the catalogue tables under a root.

Each job takes ``(spark, root)``, reads the tables it needs through the clean
layer and returns the view's DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import views as V
from marquee.operators.clean import nullify_placeholder
from marquee.schemas import TV_TYPES
from marquee.sources.catalogue import Catalogue

# Equality filters pushed to the raw scans (see Catalogue.clean).
MOVIES = {"titleType": "movie"}
TV = {"titleType": TV_TYPES}
ACTORS = {"category": "actor"}
DIRECTORS = {"category": "director"}


def media_type_ratings(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return V.media_type_ratings(c.clean("title_basics"), c.clean("title_ratings"))


def highest_ratings_genres(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return V.highest_ratings_genres(c.clean("title_basics", where=MOVIES), c.clean("title_ratings"))


def film_actor_appearances(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return V.film_actor_appearances(
        c.clean("title_basics", where=MOVIES), c.clean("title_principals", where=ACTORS), c.clean("name_basics")
    )


def tv_actor_appearances(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return V.tv_actor_appearances(
        c.clean("title_basics", where=TV), c.clean("title_principals", where=ACTORS), c.clean("name_basics")
    )


def movie_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return V.movie_by_decade(Catalogue(spark, root).clean("title_basics", where=MOVIES))


def tv_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return V.tv_by_decade(Catalogue(spark, root).clean("title_basics", where=TV))


def directors_by_film_names(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return V.directors_by_film_names(
        c.clean("title_basics", where=MOVIES), c.clean("title_principals", where=DIRECTORS), c.clean("name_basics")
    )


def tv_seasons_max(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return V.tv_seasons_max(c.clean("title_episode"), c.clean("title_basics"))


def tv_seasons_max_text_order(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    episodes = nullify_placeholder(c.raw("title_episode"))
    return V.tv_seasons_max(episodes, c.clean("title_basics"), order="text")


def num_directors_per_movie(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return V.num_directors_per_movie(c.clean("title_basics", where=MOVIES), c.clean("title_crew"))
