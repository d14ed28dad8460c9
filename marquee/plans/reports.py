"""Jobs of ``(spark, root)`` for catalogue analytics and list normalisation.

Each reads the tables it needs under ``root`` through the clean layer and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import analytics as A
from marquee.operators import documents as D
from marquee.operators import lists as L
from marquee.operators.clean import nullify_placeholder
from marquee.plans.views import DIRECTORS, MOVIES
from marquee.sources.catalogue import Catalogue


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    return L.explode_genres(Catalogue(spark, root).clean("title_basics"))


def crew_members(spark: SparkSession, root: str) -> DataFrame:
    return L.crew_members(Catalogue(spark, root).clean("title_crew"))


def known_for_titles(spark: SparkSession, root: str) -> DataFrame:
    return L.known_for_titles(Catalogue(spark, root).clean("name_basics"))


def person_professions(spark: SparkSession, root: str) -> DataFrame:
    return L.person_professions(Catalogue(spark, root).clean("name_basics"))


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.genre_rating_stats(c.clean("title_basics"), c.clean("title_ratings"))


def top_rated_movies_weighted(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.top_rated_movies_weighted(c.clean("title_basics", where=MOVIES), c.clean("title_ratings"))


def top_movies_per_decade(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.top_movies_per_decade(c.clean("title_basics", where=MOVIES), c.clean("title_ratings"))


def actor_appearances_by_person(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.actor_appearances_by_person(
        c.clean("title_basics", where=MOVIES),
        c.clean("title_principals", where={"category": ["actor", "actress"]}),
        c.clean("name_basics"),
    )


def director_filmography_stats(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.director_filmography_stats(
        c.clean("title_basics", where=MOVIES), c.clean("title_principals", where=DIRECTORS), c.clean("title_ratings")
    )


def director_credit_disagreement(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.director_credit_disagreement(
        c.clean("title_basics", where=MOVIES), c.clean("title_crew"), c.clean("title_principals", where=DIRECTORS)
    )


def series_episode_counts(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.series_episode_counts(c.clean("title_episode"), c.clean("title_basics"))


def series_rating_from_episodes(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.series_rating_from_episodes(c.clean("title_episode"), c.clean("title_ratings"))


def person_career_span(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.person_career_span(c.clean("title_principals"), c.clean("title_basics"))


def titles_per_year_type(spark: SparkSession, root: str) -> DataFrame:
    return A.titles_per_year_type(Catalogue(spark, root).clean("title_basics"))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_cooccurrence(Catalogue(spark, root).clean("title_basics"))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.rating_histogram(c.clean("title_basics"), c.clean("title_ratings"))


def people_without_credits(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.people_without_credits(c.clean("name_basics"), c.clean("title_principals"), c.clean("title_crew"))


def knownfor_without_credit(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.knownfor_without_credit(c.clean("name_basics"), c.clean("title_principals"), c.clean("title_crew"))


def akas_region_coverage(spark: SparkSession, root: str) -> DataFrame:
    return A.akas_region_coverage(Catalogue(spark, root).clean("title_akas"))


def original_title_mismatch(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    # The ordering is reported as given, so the akas keep their text columns.
    return A.original_title_mismatch(nullify_placeholder(c.raw("title_akas")), c.clean("title_basics"))


def genre_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return A.genre_share_by_decade(Catalogue(spark, root).clean("title_basics"))


def director_writer_overlap(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.director_writer_overlap(c.clean("title_crew"), c.clean("title_basics"))


def series_season_runtime(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return A.series_season_runtime(c.clean("title_episode"), c.clean("title_basics"))


def series_cast(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return D.series_cast(c.clean("title_episode"), c.clean("title_principals"), c.clean("name_basics"))


def recast_characters(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    return D.recast_characters(c.clean("title_principals"), c.clean("title_basics"))


def title_documents(spark: SparkSession, root: str) -> DataFrame:
    c = Catalogue(spark, root)
    tables = ("title_basics", "title_ratings", "title_crew", "title_principals", "name_basics", "title_episode", "title_akas")
    return D.title_documents(*[c.clean(name) for name in tables])


def catalogue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Titles and votes by type, decade and genre with all subtotals."""
    c = Catalogue(spark, root)
    return A.catalogue_cube(c.clean("title_basics"), c.clean("title_ratings"))
