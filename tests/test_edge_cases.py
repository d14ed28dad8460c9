"""Hand-built edge cases for cleaning, lists and the views.

Every table here is made up for the test: a few rows with the dirt the
catalogue dumps carry (placeholders, repeats, namesakes, odd text)."""

from pyspark.sql import Row

from marquee.operators import analytics as A
from marquee.operators import clean as C
from marquee.operators import lists as L
from marquee.operators import quality as Q
from marquee.operators import views as V

NN = "\\N"


def basics(spark, rows):
    cols = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, startYear string, endYear string, runtimeMinutes string, genres string"
    return C.clean_table(spark.createDataFrame(rows, cols), "title_basics")


def ratings(spark, rows):
    return C.clean_table(spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string"), "title_ratings")


def title(t, kind="movie", name="T", year="2000", genres="Drama"):
    return (t, kind, name, name, "0", year, NN, "90", genres)


def test_placeholder_only_whole_cells(spark):
    df = spark.createDataFrame([(NN,), ("\\n",), ("A\\N",), (" \\N",), (None,), ("NA",), ("",)], "v string")
    out = [r.v for r in C.nullify_placeholder(df).collect()]
    assert out == [None, "\\n", "A\\N", " \\N", None, "NA", ""]
    twice = C.nullify_placeholder(C.nullify_placeholder(df))
    assert twice.collect() == C.nullify_placeholder(df).collect()


def test_na_tokens_are_opt_in(spark):
    df = spark.createDataFrame([("NA",), ("None",), ("na",), (" NA",), ('"Open',), ("",), (NN,)], "v string")
    assert [r.v for r in C.nullify_na_tokens(df).collect()] == [None, None, "na", " NA", '"Open', None, None]


def test_strict_numbers(spark):
    df = spark.createDataFrame([("1994",), ("abc",), (None,), ("1994.0",), (" 7",), ("007",), ("-3",), ("99999999999",)], "v string")
    out = [r.v for r in C.cast_numeric(df, {"v": "int"}).collect()]
    assert out == [1994, None, None, None, None, 7, -3, None]


def test_media_type_ratings_order(spark):
    b = basics(spark, [title("tt1", genres=NN), title("tt2", genres="Drama"), title("tt3"), title("tt4", kind="short")])
    r = ratings(spark, [("tt1", "8.0", "10"), ("tt2", "8.0", "10"), ("tt4", "9.0", "5"), ("tt9", "9.9", "5")])
    rows = V.media_type_ratings(b, r).collect()
    assert [(x.rating, x.genres) for x in rows] == [(9.0, "Drama"), (8.0, None), (8.0, "Drama")]


def test_highest_ratings_genres(spark):
    b = basics(
        spark,
        [
            title("tt1", name="High few", genres="Drama"),
            title("tt2", name="Lower many", genres="Drama"),
            title("tt3", name="Both", genres="Comedy,Drama"),
            title("tt4", name="Other order", genres="Drama,Comedy"),
            title("tt5", name="No genre", genres=NN),
            title("tt6", name="Tie b", genres="Horror"),
            title("tt7", name="Tie a", genres="Horror"),
        ],
    )
    r = ratings(spark, [("tt1", "9.9", "200"), ("tt2", "8.0", "201"), ("tt3", "5", "300"), ("tt4", "5", "300"),
                        ("tt5", "5", "300"), ("tt6", "7", "300"), ("tt7", "7", "300")])
    rows = {x.genres: x.name for x in V.highest_ratings_genres(b, r).collect()}
    assert rows == {"Drama": "Lower many", "Comedy,Drama": "Both", "Drama,Comedy": "Other order", None: "No genre", "Horror": "Tie b"}


def people(spark, rows):
    return spark.createDataFrame(rows, "nconst string, primaryName string")


def credits(spark, rows):
    return spark.createDataFrame(rows, "tconst string, nconst string, category string")


def test_actor_appearances_group_names(spark):
    b = basics(spark, [title("tt1"), title("tt2"), title("tt3", kind="tvPilot")])
    n = people(spark, [("nm1", "Sam"), ("nm2", "Sam"), ("nm3", None), ("nm4", "Alex")])
    c = credits(
        spark,
        [("tt1", "nm1", "actor"), ("tt1", "nm1", "actor"), ("tt2", "nm2", "actor"), ("tt1", "nm3", "actor"),
         ("tt1", "nm4", "actress"), ("tt3", "nm4", "actor"), ("tt1", "nm9", "actor")],
    )
    rows = {r.primaryName: r.num_roles for r in V.film_actor_appearances(b, c, n).collect()}
    assert rows == {"Sam": 3, None: 0}


def test_tv_types(spark):
    b = basics(spark, [title("tt1", kind="tvEpisode"), title("tt2", kind="tvMovie"), title("tt3", kind="tvPilot"), title("tt4")])
    n = people(spark, [("nm1", "Kim")])
    c = credits(spark, [(t, "nm1", "actor") for t in ("tt1", "tt2", "tt3", "tt4")])
    assert V.tv_actor_appearances(b, c, n).collect() == [Row(primaryName="Kim", num_roles=2)]


def test_decades(spark):
    b = basics(spark, [title(f"tt{i}", year=y) for i, y in enumerate(["1999", "2000", "2029", "2030", NN, "abc"])])
    assert sorted(r.decade_released for r in V.movie_by_decade(b).collect()) == [1990, 2000, 2020]


def test_two_director_credits_two_rows(spark):
    b = basics(spark, [title("tt1", name="Film")])
    n = people(spark, [("nm1", "A"), ("nm2", "B")])
    c = credits(spark, [("tt1", "nm1", "director"), ("tt1", "nm2", "director"), ("tt1", "nm1", "writer")])
    assert sorted(r.director_name for r in V.directors_by_film_names(b, c, n).collect()) == ["A", "B"]


def episodes(spark, rows):
    cols = "tconst string, parentTconst string, seasonNumber string, episodeNumber string"
    return spark.createDataFrame(rows, cols)


def test_season_orders(spark):
    b = basics(spark, [title("tt0", kind="tvSeries", name="Show"), title("tt5", kind="tvSeries", name="Empty")])
    raw = episodes(spark, [(f"tt{i}", "tt0", s, "1") for i, s in enumerate(["1", "9", "10", "35", NN], start=10)]
                   + [("tt20", "tt5", NN, "1"), ("tt21", "tt404", "3", "1")])
    numeric = V.tv_seasons_max(C.clean_table(raw, "title_episode"), b).collect()
    text = V.tv_seasons_max(C.nullify_placeholder(raw), b, order="text").collect()
    assert [(r.tv_series, r.season_number) for r in numeric] == [("Show", 35)]
    assert [(r.tv_series, r.season_number) for r in text] == [("Show", 9)]


def test_num_directors(spark):
    b = basics(spark, [title(f"tt{i}") for i in range(6)])
    crew = spark.createDataFrame(
        [("tt0", "a"), ("tt1", "a,b"), ("tt2", "a,a"), ("tt3", "a,"), ("tt4", ""), ("tt5", None)], "tconst string, directors string"
    )
    got = sorted(r.num_directors for r in V.num_directors_per_movie(b, crew).collect())
    assert got == [1, 1, 2, 2, 2]


def test_lists(spark):
    b = basics(spark, [title("tt1", genres="Drama,Drama,,Comedy"), title("tt2", genres=NN)])
    assert sorted(r.genre for r in L.explode_genres(b).collect()) == ["Comedy", "Drama"]
    names = spark.createDataFrame([("nm1", "tt3,,tt2,tt3", "actor,,actor")], "nconst string, knownForTitles string, primaryProfession string")
    assert [(r.position, r.tconst) for r in L.known_for_titles(names).collect()] == [(1, "tt3"), (2, "tt2"), (3, "tt3")]
    assert [r.profession for r in L.person_professions(names).collect()] == ["actor"]
    crew = spark.createDataFrame([("tt1", "nm1,nm1", "nm1,nm2")], "tconst string, directors string, writers string")
    assert sorted((r.role, r.nconst) for r in L.crew_members(crew).collect()) == [("director", "nm1"), ("writer", "nm1"), ("writer", "nm2")]


def test_quarantine_reasons(spark):
    raw = spark.createDataFrame(
        [
            ("tt1", "movie", "A", "A", "0", "1999", NN, "90", "Drama"),
            ("x1", "movie", "A", "A", "0", "1999", NN, "90", "Drama"),
            ("tt2", "Movie", "A", "A", "0", "1999", NN, "90", "Drama"),
            ("tt3", "movie", "A", "A", "2019", "1999", NN, "90", "Drama"),
            ("tt4", "movie", "A", "A", "0", "99", NN, "90", "Drama"),
            ("tt5", "movie", "A", "A", "0", "1999", NN, "Drama", NN),
            ("tt6", "movie", "A", "A", None, "1999", NN, "90", "Drama"),
        ],
        "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, startYear string, endYear string, runtimeMinutes string, genres string",
    )
    valid, bad = Q.validate_titles(raw)
    assert [r.tconst for r in valid.collect()] == ["tt1"]
    assert sorted((r.tconst, r.reason) for r in bad.collect()) == [
        ("tt2", "bad_type"), ("tt3", "bad_adult"), ("tt4", "bad_year"), ("tt5", "bad_runtime"), ("tt6", "bad_adult"), ("x1", "bad_id"),
    ]


def test_credit_quarantine_drops_repeats_and_headers(spark):
    cols = "tconst string, ordering string, nconst string, category string, job string, characters string"
    raw = spark.createDataFrame(
        [("tt1", "1", "nm1", "actor", NN, NN), ("tt1", "1", "nm1", "actor", NN, NN),
         ("tconst", "ordering", "nconst", "category", "job", "characters"), ("tt2", "x", "nm1", "actor", NN, NN),
         ("tt3", "1", "nm1", NN, NN, NN)],
        cols,
    )
    valid, bad = Q.validate_credits(raw)
    assert valid.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["bad_category", "bad_ordering", "bad_title_id"]


def test_disagreement_and_gaps(spark):
    b = basics(spark, [title("tt1"), title("tt2")])
    crew = spark.createDataFrame([("tt1", "nm2,nm1,nm1"), ("tt2", NN)], "tconst string, directors string")
    crew = C.nullify_placeholder(crew)
    c = credits(spark, [("tt1", "nm1", "director"), ("tt1", "nm2", "director"), ("tt2", "nm3", "director")])
    rows = A.director_credit_disagreement(b, crew, c).collect()
    assert [(r.tconst, r.crew_directors, r.credit_directors) for r in rows] == [("tt2", [], ["nm3"])]
    eps = C.clean_table(episodes(spark, [("e1", "s", "1", "1"), ("e2", "s", "1", "4"), ("e3", "s", "2", "1"), ("e4", "s", "2", "2")]), "title_episode")
    gaps = Q.episode_numbering_gaps(eps).collect()
    assert [(r.season_number, r.max_episode, r.missing_episodes) for r in gaps] == [(1, 4, 2)]


def test_numbers_and_ids_match_the_whole_text(spark):
    from marquee.functions.columns import is_person_id, is_title_id, strict_number

    row = spark.createDataFrame([("1994\n", "1.5\r", "tt1\n", "nm1\n")], "i string, d string, t string, n string").select(
        strict_number("i", "int"), strict_number("d", "double"), is_title_id("t"), is_person_id("n")
    )
    assert tuple(row.first()) == (None, None, False, False)


def test_ratings_merge_in_any_order(spark):
    import datetime as dt

    from marquee.operators.history import ratings_as_of, upsert_ratings

    day, types = dt.date(2025, 1, 5), "tconst string, averageRating string, numVotes string, dumpDate date, loadedAt timestamp"
    early, late = (spark.createDataFrame([("tt1", r, "9", day, dt.datetime(2025, 1, d))], types) for r, d in (("7.0", 6), ("8.0", 7)))
    start = ratings_as_of(spark.createDataFrame([], "tconst string, averageRating double, numVotes bigint"))
    for first, second in ((early, late), (late, early)):
        assert upsert_ratings(upsert_ratings(start, first), second).first().averageRating == 8.0


def test_categories_keep_their_text(spark, tmp_path):
    from marquee.plans.warehouse import write_partitioned_credits

    credits = spark.createDataFrame([("a", c) for c in ("007", "", None)], "tconst string, category string")
    assert {r.category for r in write_partitioned_credits(credits, str(tmp_path / "credits")).collect()} == {"007", "", None}


def test_ragged_lines_fail_whatever_is_read(spark, tmp_path):
    import pytest

    from marquee.sources.delimited import read_dump

    for name, line in (("short", "1"), ("long", "1\t2\t3")):
        (tmp_path / name).write_text(f"a\tb\n{line}\n")
        for read in (lambda df: df.select("a").collect(), lambda df: df.count()):
            with pytest.raises(Exception):
                read(read_dump(spark, str(tmp_path / name)))
    (tmp_path / "returns").write_bytes(b"a\tb\n1\rx\t2\n")
    assert read_dump(spark, str(tmp_path / "returns")).first().a == "1\rx"
