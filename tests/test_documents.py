"""Cast lists, recast characters and title documents on a few made-up rows."""

import pytest

from conftest import data_root
from marquee.operators import documents as D
from marquee.plans import reports

CREDITS = "tconst string, ordering int, nconst string, category string, characters string"


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    return {
        "basics": make(
            [("s", "tvSeries", "Show", 2000, None), ("e1", "tvEpisode", "One", 2001, "Drama,,Drama,War"), ("e2", "tvEpisode", None, None, None)],
            "tconst string, titleType string, primaryTitle string, startYear int, genres string",
        ),
        "episodes": make([("e1", "s", 1), ("e2", "s", 10), ("e3", "s", None), ("e4", None, 2)], "tconst string, parentTconst string, seasonNumber int"),
        "principals": make(
            [
                ("e1", 2, "a", "actor", '["Ann","Bo \\u00e9"]'),
                ("e1", 2, "a", "actor", '["Ann","Bo \\u00e9"]'),
                ("e1", 1, "b", "actress", '["Ann", ""]'),
                ("e2", None, "a", "actor", "['Ann']"),
                ("e2", 3, "b", "actress", '["Bo é"]'),
                ("e2", 4, "c", "self", '["Ann"]'),
                ("e1", 5, "d", "actor", '["Bo é"] and more'),
                ("s", 1, "d", "actor", "[1]"),
                ("e4", 1, "d", "actor", None),
            ],
            CREDITS,
        ),
        "names": make([("a", "Same"), ("b", "Same"), ("c", "Cy"), ("d", None)], "nconst string, primaryName string"),
    }


def test_series_cast(tables):
    rows = D.series_cast(tables["episodes"], tables["principals"], tables["names"]).orderBy("nconst").collect()
    assert [tuple(r) for r in rows] == [
        ("s", "a", "Same", 2, 2 / 3, 1, 10),
        ("s", "b", "Same", 2, 2 / 3, 1, 10),
        ("s", "c", "Cy", 1, 1 / 3, 10, 10),
        ("s", "d", None, 1, 1 / 3, 1, 1),
    ]


def test_recast_characters_read_only_arrays_of_strings(tables):
    rows = D.recast_characters(tables["principals"], tables["basics"]).orderBy("character").collect()
    assert [tuple(r) for r in rows] == [("Ann", 2, 1, 2001, 2001), ("Bo é", 2, 2, 2001, 2001)]


def test_title_documents(spark, tables):
    ratings = spark.createDataFrame([("e1", 8.0, 9)], "tconst string, averageRating double, numVotes int")
    crew = spark.createDataFrame([("e1", "c,a,,c,x"), ("e2", None)], "tconst string, directors string")
    akas = spark.createDataFrame([("e1", "b"), ("e1", "One"), ("e1", "Z"), ("e1", "b"), ("e2", None), ("e2", "x")], "titleId string, title string")
    found = D.title_documents(tables["basics"], ratings, crew, tables["principals"], tables["names"], tables["episodes"], akas)
    assert [tuple(r) for r in found.orderBy("tconst").collect()] == [
        ("e1", "tvEpisode", "One", 2001, "Show", 8.0, 9, ["Drama", "War"], ["Cy", "Same"], ["Same", "Same"], ["Z", "b"]),
        ("e2", "tvEpisode", None, None, "Show", None, None, [], [], ["Same", "Same"], ["x"]),
        ("s", "tvSeries", "Show", 2000, None, None, None, [], [], [], []),
    ]


def test_every_title_has_one_document(spark):
    root = data_root("sf0.001")
    assert reports.title_documents(spark, root).count() == spark.read.parquet(f"{root}/title_basics.parquet").count()
    assert reports.series_cast(spark, root).where("episode_share > 1").count() == 0
    assert reports.recast_characters(spark, root).where("performers < 2").count() == 0
