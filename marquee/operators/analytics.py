"""Catalogue analytics over clean tables: genres, ratings, people and series.

Conventions kept throughout:

* aggregations group on the natural key and let Spark aggregate partially on
  the map side, so a key that holds a large share of rows (a prolific person,
  a popular genre, a long-running series) costs one partial row per task;
* top-k per group uses ``row_number`` filtered to ``<= k``, which the optimizer
  turns into a per-partition group limit before the shuffle;
* a global top-k uses ``orderBy(...).limit(k)``, planned as a per-partition
  top-k and a k-row merge;
* a scalar such as a global mean is a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import decade, distinct_items, exact_mean, exact_weighted_mean, is_person_id, is_title_id
from marquee.operators.lists import crew_members, explode_genres

MOVIE = "movie"


def _movies(basics: DataFrame, *cols: str) -> DataFrame:
    return basics.where(F.col("titleType") == MOVIE).select("tconst", *cols)


def valid_credits(principals: DataFrame) -> DataFrame:
    """Credit rows with well-formed title and person ids (drops stray header lines)."""
    return principals.where(is_title_id("tconst") & is_person_id("nconst"))


def genre_rating_stats(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per single genre: titles, rated titles, plain and vote-weighted mean rating, votes."""
    genres = explode_genres(basics)
    rated = ratings.select("tconst", "averageRating", "numVotes")
    return (
        genres.join(rated, "tconst", "left")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("titles"),
            F.count("averageRating").cast("bigint").alias("rated_titles"),
            exact_mean("averageRating").alias("mean_rating"),
            exact_weighted_mean("averageRating", "numVotes").alias("weighted_rating"),
            F.sum("numVotes").cast("bigint").alias("total_votes"),
        )
    )


def top_rated_movies_weighted(basics: DataFrame, ratings: DataFrame, k: int = 250, m: float = 1000.0) -> DataFrame:
    """The ``k`` best movies by the vote-weighted rating v/(v+m)*R + m/(v+m)*C,
    where C is the mean rating of all rated movies."""
    movies = _movies(basics, "primaryTitle").join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
    mean_rating = movies.select(exact_mean("averageRating")).scalar()
    v = F.col("numVotes").cast("double")
    weighted = v / (v + F.lit(m)) * F.col("averageRating") + F.lit(m) / (v + F.lit(m)) * mean_rating
    top = (
        movies.select("tconst", "primaryTitle", weighted.alias("weighted_rating"), F.col("numVotes").alias("votes"))
        .orderBy(F.desc("weighted_rating"), F.asc("tconst"))
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("weighted_rating"), F.asc("tconst"))).cast("int").alias("rank"),
        "tconst",
        "primaryTitle",
        F.col("weighted_rating").cast("double"),
        F.col("votes").cast("bigint"),
    )


def top_movies_per_decade(basics: DataFrame, ratings: DataFrame, k: int = 10, min_votes: int = 200) -> DataFrame:
    """The ``k`` best rated movies per release decade among movies with more
    than ``min_votes`` votes; ties by votes, then title id."""
    movies = (
        _movies(basics, "primaryTitle", "startYear")
        .where(F.col("startYear").isNotNull())
        .join(ratings.where(F.col("numVotes") > min_votes).select("tconst", "averageRating", "numVotes"), "tconst")
        .withColumn("decade", decade("startYear"))
    )
    order = Window.partitionBy("decade").orderBy(F.desc("averageRating"), F.desc("numVotes"), F.asc("tconst"))
    return (
        movies.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            F.col("decade").cast("int"),
            F.col("rank").cast("int"),
            "tconst",
            "primaryTitle",
            F.col("averageRating").cast("double").alias("rating"),
            F.col("numVotes").cast("bigint").alias("votes"),
        )
    )


def actor_appearances_by_person(basics: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Acting credits on movies per person id: distinct credit rows and titles."""
    acting = principals.where(F.col("category").isin("actor", "actress")).distinct()
    per_person = (
        acting.join(_movies(basics), "tconst")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("credits"), F.count_distinct("tconst").alias("titles"))
    )
    return per_person.join(names.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "primaryName", F.col("credits").cast("bigint"), F.col("titles").cast("bigint")
    )


def director_filmography_stats(basics: DataFrame, principals: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per director: movies directed, how many are rated, mean rating, first and last year."""
    directed = (
        principals.where(F.col("category") == "director")
        .select("nconst", "tconst")
        .join(_movies(basics, "startYear"), "tconst")
        .distinct()
    )
    return (
        directed.join(ratings.select("tconst", "averageRating"), "tconst", "left")
        .groupBy("nconst")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("movies"),
            F.count("averageRating").cast("bigint").alias("rated_movies"),
            exact_mean("averageRating").alias("mean_rating"),
            F.min("startYear").cast("int").alias("first_year"),
            F.max("startYear").cast("int").alias("last_year"),
        )
    )


def director_credit_disagreement(basics: DataFrame, crew: DataFrame, principals: DataFrame) -> DataFrame:
    """Movies whose crew director list and director credits name different people."""
    empty = F.array().cast("array<string>")
    from_crew = crew.select("tconst", F.array_sort(distinct_items("directors")).alias("crew_directors"))
    from_credits = (
        principals.where(F.col("category") == "director")
        .groupBy("tconst")
        .agg(F.array_sort(F.collect_set("nconst")).alias("credit_directors"))
    )
    return (
        _movies(basics)
        .join(from_crew, "tconst", "left")
        .join(from_credits, "tconst", "left")
        .select(
            "tconst",
            F.coalesce("crew_directors", empty).alias("crew_directors"),
            F.coalesce("credit_directors", empty).alias("credit_directors"),
        )
        .where(F.col("crew_directors") != F.col("credit_directors"))
    )


def series_episode_counts(episodes: DataFrame, basics: DataFrame) -> DataFrame:
    """Per parent title: episodes, distinct seasons, highest season and episode."""
    counts = episodes.groupBy("parentTconst").agg(
        F.count_distinct("tconst").cast("bigint").alias("episodes"),
        F.count_distinct("seasonNumber").cast("bigint").alias("seasons"),
        F.max("seasonNumber").cast("int").alias("max_season"),
        F.max("episodeNumber").cast("int").alias("max_episode"),
    )
    parents = basics.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    return counts.join(parents, "parentTconst", "left").select(
        "parentTconst", "series_title", "episodes", "seasons", "max_season", "max_episode"
    )


def series_rating_from_episodes(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series with rated episodes: vote-weighted episode rating and its own rating."""
    rated = (
        episodes.select("tconst", "parentTconst")
        .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
        .groupBy("parentTconst")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rated_episodes"),
            F.sum("numVotes").cast("bigint").alias("episode_votes"),
            exact_weighted_mean("averageRating", "numVotes").alias("episode_rating"),
        )
    )
    own = ratings.select(F.col("tconst").alias("parentTconst"), F.col("averageRating").alias("series_rating"))
    return rated.join(own, "parentTconst", "left").select(
        "parentTconst", "rated_episodes", "episode_votes", "episode_rating", F.col("series_rating").cast("double")
    )


def person_career_span(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Per person: first and last start year of the titles they are credited on.

    Repeated credits are found by sorting, which the join by title then reuses: a hash table
    of all credits in a task would take far more memory.
    """
    dated = basics.where(F.col("startYear").isNotNull()).groupBy("tconst").agg(F.min("startYear").alias("first"), F.max("startYear").alias("last"))
    repeats = Window.partitionBy("tconst", "nconst").orderBy("nconst")
    once = valid_credits(principals).select("nconst", "tconst").repartition("tconst").withColumn("_r", F.row_number().over(repeats)).where("_r = 1")
    return (
        once.join(dated, "tconst")
        .groupBy("nconst")
        .agg(
            F.min("first").cast("int").alias("first_year"),
            F.max("last").cast("int").alias("last_year"),
            F.count(F.lit(1)).cast("bigint").alias("titles"),
        )
        .select("nconst", "first_year", "last_year", (F.col("last_year") - F.col("first_year")).cast("int").alias("span_years"), "titles")
    )


def titles_per_year_type(basics: DataFrame) -> DataFrame:
    """Number of titles per start year and title type (NULL year is one group)."""
    return basics.groupBy(F.col("startYear").cast("int").alias("startYear"), "titleType").agg(
        F.count(F.lit(1)).cast("bigint").alias("titles")
    )


def genre_cooccurrence(basics: DataFrame) -> DataFrame:
    """How many titles list each unordered pair of different genres together.

    The pairs come from each title's own short genre list (a per-row array
    expression), never from a join or a grouping across titles.
    """
    genres = F.array_sort(distinct_items("genres"))
    pairs = F.flatten(
        F.transform(
            genres,
            lambda a, i: F.transform(F.slice(genres, i + 2, F.size(genres)), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))),
        )
    )
    return (
        basics.where(F.size(genres) > 1)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("titles"))
    )


def rating_histogram(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated titles and their votes per title type and whole-point rating bucket."""
    return (
        basics.select("tconst", "titleType")
        .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
        .groupBy("titleType", F.floor("averageRating").cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("titles"), F.sum("numVotes").cast("bigint").alias("votes"))
    )


def _credited_people(principals: DataFrame, crew: DataFrame) -> DataFrame:
    """(nconst, tconst) of every credit and every crew list entry."""
    return principals.select("nconst", "tconst").unionByName(crew_members(crew).select("nconst", "tconst"))


def people_without_credits(names: DataFrame, principals: DataFrame, crew: DataFrame) -> DataFrame:
    """People who hold no credit and appear in no crew list."""
    # Distinct first: a prolific person collapses to one row per task before the
    # shuffle, so the anti join's build side holds no hot key.
    credited = _credited_people(principals, crew).select("nconst").distinct()
    return names.select("nconst", "primaryName").join(credited, "nconst", "left_anti")


def knownfor_without_credit(names: DataFrame, principals: DataFrame, crew: DataFrame) -> DataFrame:
    """Known-for (person, title) pairs without a credit or crew entry behind them."""
    known = names.select("nconst", F.explode(distinct_items("knownForTitles")).alias("tconst"))
    return known.join(_credited_people(principals, crew).distinct(), ["nconst", "tconst"], "left_anti")


def akas_region_coverage(akas: DataFrame) -> DataFrame:
    """Per region: titles with an alternative title there, distinct rows, originals."""
    return (
        akas.distinct()
        .groupBy("region")
        .agg(
            F.count_distinct("titleId").cast("bigint").alias("titles"),
            F.count(F.lit(1)).cast("bigint").alias("aka_rows"),
            F.count_if(F.col("isOriginalTitle") == "1").cast("bigint").alias("original_rows"),
        )
    )


def original_title_mismatch(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Alternative titles flagged original whose text differs from the original title."""
    originals = akas.where(F.col("isOriginalTitle") == "1").select("titleId", "ordering", "title").distinct()
    return (
        originals.join(basics.select("tconst", "originalTitle"), originals["titleId"] == basics["tconst"])
        .where(~F.col("title").eqNullSafe(F.col("originalTitle")))
        .select("tconst", F.col("ordering").cast("string"), F.col("title").alias("aka_title"), "originalTitle")
    )


def genre_share_by_decade(basics: DataFrame) -> DataFrame:
    """Per release decade and genre: titles carrying the genre, all titles of
    the decade with a year, and the genre's share of them."""
    dated = basics.where(F.col("startYear").isNotNull()).select("tconst", "genres", decade("startYear").alias("decade"))
    per_decade = dated.groupBy("decade").agg(F.count(F.lit(1)).alias("decade_titles"))
    per_genre = (
        dated.select("decade", F.explode(distinct_items("genres")).alias("genre"))
        .groupBy("decade", "genre")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    return per_genre.join(per_decade, "decade").select(
        F.col("decade").cast("int"),
        "genre",
        F.col("titles").cast("bigint"),
        F.col("decade_titles").cast("bigint"),
        (F.col("titles") / F.col("decade_titles")).cast("double").alias("share"),
    )


def director_writer_overlap(crew: DataFrame, basics: DataFrame) -> DataFrame:
    """(title, person) pairs where the person is both a listed director and a
    listed writer of the title, with the title's type (NULL if unknown)."""
    both = crew.select(
        "tconst", F.explode(F.array_intersect(distinct_items("directors"), distinct_items("writers"))).alias("nconst")
    )
    return both.join(basics.select("tconst", "titleType"), "tconst", "left").select("tconst", "nconst", "titleType")


def series_season_runtime(episodes: DataFrame, basics: DataFrame) -> DataFrame:
    """Per series and season: its episodes and how their runtimes spread.

    Episodes without a season form a season of their own; the runtime measures
    are NULL where no episode has a runtime.
    """
    runtime = F.col("runtimeMinutes")
    joined = episodes.where(F.col("parentTconst").isNotNull()).join(basics.select("tconst", "runtimeMinutes"), "tconst")
    return joined.groupBy("parentTconst", F.col("seasonNumber").alias("season_number")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count(runtime).alias("timed_episodes"),
        F.min(runtime).alias("min_runtime"),
        F.max(runtime).alias("max_runtime"),
        F.avg(runtime).alias("mean_runtime"),
        F.stddev_pop(runtime).alias("stddev_runtime"),
    )


def catalogue_cube(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles and their votes by type, decade and genre, with every subtotal and the grand total.

    ``all_types``, ``all_decades`` and ``all_genres`` tell subtotals from titles without a
    value. A title with several genres has a row for each and one for all genres, so it
    counts once wherever it belongs; types and decades are added up by grouping sets.
    """
    genres = distinct_items("genres")
    # A title without genres has the one genre NULL.
    own = F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit(None).cast("string")))
    every = F.array(F.struct(F.lit(None).cast("string").alias("genre"), F.lit(True).alias("all_genres")))
    each = F.transform(own, lambda g: F.struct(g.alias("genre"), F.lit(False).alias("all_genres")))
    titles = basics.join(ratings.select("tconst", "numVotes"), "tconst", "left").select(
        "titleType", decade("startYear").alias("decade"), "numVotes", F.explode(F.concat(every, each)).alias("g")
    )
    titles = titles.select("titleType", "decade", "g.genre", "g.all_genres", "numVotes")
    kind, ten_years, rest = F.col("titleType"), F.col("decade"), [F.col("genre"), F.col("all_genres")]
    sets = [[kind, ten_years, *rest], [kind, *rest], [ten_years, *rest], rest]
    return (
        titles.groupingSets(sets, kind, ten_years, *rest)
        .agg(
            (F.grouping("titleType") == 1).alias("all_types"),
            (F.grouping("decade") == 1).alias("all_decades"),
            F.count(F.lit(1)).alias("titles"),
            F.coalesce(F.sum("numVotes"), F.lit(0)).alias("votes"),
        )
        .select("titleType", "decade", "genre", "all_types", "all_decades", "all_genres", "titles", "votes")
    )
