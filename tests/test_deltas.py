"""Daily deltas: laws of merging them, and what they change in tables and views."""

import datetime as dt
from collections import Counter

import pytest
from conftest import data_root, rows_of

from marquee.operators import deltas as D
from marquee.operators.views import build_views
from marquee.plans import history
from marquee.plans.warehouse import CLEAN, Warehouse, run_incremental_refresh
from marquee.schemas import ROW_KEYS
from marquee.sources.catalogue import Catalogue

JANUARY = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(31)]


def plain_state(rows, delta, key, day):
    """Rows after the newest delta row of each key up to ``day``, as Python dictionaries."""
    newest = {}
    for r in delta:
        k = tuple(r[c] for c in key)
        if r["dumpDate"] <= day and (k not in newest or newest[k]["dumpDate"] < r["dumpDate"]):
            newest[k] = r
    kept = [r for r in rows if tuple(r[c] for c in key) not in newest]
    return kept + [{c: v for c, v in r.items() if c not in ("dumpDate", "removed")} for r in newest.values() if not r["removed"]]


def dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


def test_refresh_equals_a_plain_merge(spark, root):
    got = {r.table_name: r for r in run_incremental_refresh(spark, root).collect()}
    c = Catalogue(spark, root)
    assert set(got) == set(ROW_KEYS)
    for name, key in ROW_KEYS.items():
        clean, delta = dicts(c.clean(name)), dicts(D.newest_changes(history.clean_table(c.raw(f"{name}_delta"), name), key))
        later = plain_state(clean, delta, key, JANUARY[-1])
        before, after = ({tuple(r[k] for k in key): tuple(r.values()) for r in rows} for rows in (clean, later))
        changed = sum(before[k] != after[k] for k in before.keys() & after.keys())
        want = (name, len(after.keys() - before.keys()), changed, len(before.keys() - after.keys()), len(later))
        assert tuple(got[name]) == want
        stored = Counter(map(tuple, spark.table(f"clean.{name}").collect()))
        assert stored == Counter(tuple(r.values()) for r in later)
    # The views registered in the session show the same state.
    assert spark.table("media_type_ratings").count() == build_views(lambda n: spark.table(f"clean.{n}"))["media_type_ratings"].count()


# Made-up ratings and their deltas: a change, a new title, a removal, a title that comes back, a repeat.
RATINGS = [("tt1", "5.0", "10"), ("tt2", "6.0", "20"), ("tt3", "7.0", "30"), ("tt4", "8.0", "\\N")]
DELTAS = [
    ("tt1", "5.5", "11", JANUARY[0], False), ("tt1", "5.6", "12", JANUARY[2], False), ("tt1", "5.6", "12", JANUARY[2], False),
    ("tt9", "9.0", "90", JANUARY[1], False), ("tt2", "6.0", "20", JANUARY[1], True), ("tt3", "7.0", "30", JANUARY[0], True),
    ("tt3", "7.0", "30", JANUARY[2], False), ("tt8", "1.0", "5", JANUARY[0], False), ("tt8", "1.0", "5", JANUARY[1], True),
]


@pytest.mark.parametrize("order", [[[0, 1, 2]], [[0], [1], [2]], [[2], [0], [1]], [[0, 1, 2], [1], [0, 1, 2]]])
def test_deltas_in_any_order_and_twice(spark, tmp_path, order):
    for name, rows in {"title_ratings": RATINGS}.items():
        spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string").write.parquet(str(tmp_path / f"raw/{name}.parquet"))
    delta = spark.createDataFrame(DELTAS, "tconst string, averageRating string, numVotes string, dumpDate date, removed boolean")
    wh = Warehouse(spark, str(tmp_path / "wh"), raw_root=str(tmp_path / "raw"))
    wh.build_clean_layer()
    dump = sorted((tmp_path / "wh/clean/title_ratings").iterdir())
    ratings = lambda: sorted(map(tuple, wh.table(CLEAN, "title_ratings").collect()))
    for days in order:
        part = delta.where(delta.dumpDate.isin([JANUARY[d] for d in days]))
        counts = [tuple(r) for r in _merge(wh, part).collect()]
    assert ratings() == [("tt1", 5.6, 12), ("tt3", 7.0, 30), ("tt4", 8.0, None), ("tt9", 9.0, 90)]
    assert counts == [("title_ratings", 1, 1, 1, 4)]
    # The files of the clean table were not written again, and a rebuilt table forgets the deltas.
    assert sorted((tmp_path / "wh/clean/title_ratings").iterdir()) == dump
    wh.build_clean_layer(refresh=True)
    assert [r[0] for r in ratings()] == ["tt1", "tt2", "tt3", "tt4"]
    assert spark.table("clean.title_ratings").count() == 4


def _merge(wh, delta):
    wh.publish = lambda: {}  # one table has no views
    return wh.apply_deltas({"title_ratings": delta})


def test_view_changes_equal_a_full_comparison(spark, root):
    start, end = JANUARY[6], JANUARY[30]
    c = Catalogue(spark, root)
    states = []
    for day in (start, end):
        tables = {}
        for name, key in ROW_KEYS.items():
            clean, delta = c.clean(name), history.clean_table(c.raw(f"{name}_delta"), name)
            tables[name] = spark.createDataFrame([tuple(r.values()) for r in plain_state(dicts(clean), dicts(delta), key, day)], clean.schema)
        views = build_views(tables, with_id=True)
        states.append({
            (name, r[0]): [None if v is None else str(v) for v in r[1:]] for name, view in views.items() for r in view.collect()
        })
    old, new = states
    want = {
        (*k, "appeared" if k not in old else "disappeared" if k not in new else "changed", str(old.get(k)), str(new.get(k)))
        for k in old.keys() | new.keys() if old.get(k) != new.get(k)
    }
    got = history.view_changes_between_dumps(spark, root, start, end).collect()
    assert len(got) == len(want) > 0
    assert {(r[0], r[1], r[2], str(r[3]), str(r[4])) for r in got} == want


def test_appeared_disappeared_and_changed_rows(spark):
    schema = {"title_ratings": "tconst string, averageRating double, numVotes long", "title_crew": "tconst string, directors string, writers string"}
    tables = {n: Catalogue(spark, data_root("sf0.001")).clean(n).limit(0) for n in ROW_KEYS}
    basics = [("tt1", "movie", "A", "A", 0, 1999, None, 90, "Drama"), ("tt2", "movie", "B", "B", 0, 2001, None, 90, None), ("tt3", "short", "C", "C", 0, 2001, None, 9, None)]
    tables["title_basics"] = spark.createDataFrame(basics, tables["title_basics"].schema)
    tables["title_ratings"] = spark.createDataFrame([("tt1", 8.0, 300), ("tt3", 5.0, 10)], schema["title_ratings"])
    deltas = {n: t.selectExpr("*", "DATE'2025-01-01' AS dumpDate", "false AS removed") for n, t in tables.items()}
    deltas = {n: d.limit(0) for n, d in deltas.items()}
    rows = [("tt1", 8.5, 300, JANUARY[8], False), ("tt2", 7.0, 400, JANUARY[9], False), ("tt3", 5.0, 10, JANUARY[10], True)]
    deltas["title_ratings"] = spark.createDataFrame(rows, schema["title_ratings"] + ", dumpDate date, removed boolean")
    got = sorted(rows_of(D.view_changes(tables, deltas, JANUARY[0], JANUARY[30]).collect()), key=str)
    assert got == [
        ("highest_ratings_genres", "Drama", "changed", ("A", "8.0", "Drama", "300"), ("A", "8.5", "Drama", "300")),
        ("highest_ratings_genres", None, "appeared", None, ("B", "7.0", None, "400")),
        ("media_type_ratings", "tt1", "changed", ("A", "8.0", "Drama", "movie", "300"), ("A", "8.5", "Drama", "movie", "300")),
        ("media_type_ratings", "tt2", "appeared", None, ("B", "7.0", None, "movie", "400")),
        ("media_type_ratings", "tt3", "disappeared", ("C", "5.0", None, "short", "10"), None),
    ]


def test_titles_and_credits_are_read_once_and_nulls_kept(spark):
    c = Catalogue(spark, data_root("sf0.001"))
    rows = {
        "title_basics": [("tt1", "movie", "A", "A", 0, 1999, None, 90, "Drama"), ("tt2", None, "B", "B", 0, 1999, None, 90, None), ("tt3", "movie", None, "C", 0, None, None, 90, None)],
        "name_basics": [("nm1", "Ann", None, None, None, None), ("nm2", None, None, None, None, None), ("nm3", "Zed", None, None, None, None)],
        "title_principals": [
            ("tt1", order, person, category, None, None)
            for order, person, category in [(1, "nm1", "actor"), (None, "nm1", "director"), (2, "nm2", "actor"), (3, None, "actor"), (4, "nm1", None)]
        ] + [("tt2", 1, "nm1", "actor", None, None)],
    }
    tables = {n: spark.createDataFrame(rows.get(n, []), c.clean(n).schema) for n in ROW_KEYS}
    deltas = {n: t.limit(0).selectExpr("*", "DATE'2025-01-01' AS dumpDate", "false AS removed") for n, t in tables.items()}
    new = [("tt3", 1, "nm1", "actor", None, None, JANUARY[9], False), ("tt1", None, "nm3", "director", None, None, JANUARY[9], False)]
    deltas["title_principals"] = spark.createDataFrame(new, deltas["title_principals"].schema)
    read = {n: spark.sparkContext.accumulator(0) for n in ("title_basics", "title_principals")}

    def counted(name):
        def count(batches, seen=read[name]):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return tables[name].mapInArrow(count, tables[name].schema)

    got = rows_of(D.view_changes({**tables, **{n: counted(n) for n in read}}, deltas, JANUARY[0], JANUARY[30]).collect())
    assert sorted(got) == [
        ("directors_by_film_names", "tt1", "changed", ("Ann", "A"), ("Zed", "A")),
        ("film_actor_appearances", "Ann", "changed", ("Ann", "1"), ("Ann", "2")),
    ]
    assert {n: seen.value for n, seen in read.items()} == {n: len(rows[n]) for n in read}
