"""Ratings by period: as-of ratings, rows inside spans of time, stored daily sketches."""

import datetime as dt
import random

import pytest
from conftest import data_root

from marquee.operators import history as H
from marquee.plans import history
from marquee.sources.catalogue import Catalogue

DAY = dt.date(2025, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def at(n, hour=12):
    return dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def test_a_change_takes_no_rating_that_landed_later(spark):
    # Made-up ratings: the row for day 3 lands on day 9, after the change of day 5.
    rows = [("tt1", "5.0", "10", day(1), at(1)), ("tt1", "6.0", "20", day(3), at(9)), ("tt1", "7.0", "30", day(4), at(4)), ("tt1", "7.1", "31", day(4), at(4, 13))]
    landed = spark.createDataFrame(rows, H_SCHEMA)
    changes = spark.createDataFrame([("tt1", day(d), d == 9) for d in (0, 2, 5, 5, 9)] + [("tt2", day(5), False)], "tconst string, dumpDate date, removed boolean")
    base = spark.createDataFrame([("tt1", 4.0, 9)], "tconst string, averageRating double, numVotes long")
    got = sorted(map(tuple, H.ratings_known_at_changes(changes, landed, base).collect()))
    assert got == [
        ("tt1", day(0), False, 4.0, 9, dt.date(2024, 12, 31)), ("tt1", day(2), False, 5.0, 10, day(1)), ("tt1", day(5), False, 7.1, 31, day(4)),
        ("tt1", day(9), True, 7.1, 31, day(4)), ("tt2", day(5), False, None, None, None),
    ]


H_SCHEMA = "tconst string, averageRating string, numVotes string, dumpDate date, loadedAt timestamp"


def test_rows_between_equals_comparing_all_pairs(spark):
    rng = random.Random(2)
    moment = lambda: dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rng.randint(0, 400))
    spans = sorted({tuple(sorted((moment(), moment()))) for _ in range(60)})
    times = [moment() for _ in range(500)] + [spans[0][0]] * 200
    found = H.rows_between(
        spark.createDataFrame(spans, "a timestamp, b timestamp"), spark.createDataFrame([(t,) for t in times], "t timestamp"), "a", "b", "t"
    ).selectExpr("unix_seconds(a)", "unix_seconds(b)", "rows").collect()
    want = sorted((int(a.timestamp()), int(b.timestamp()), sum(a < t < b for t in times)) for a, b in spans)
    assert sorted(map(tuple, found)) == want


def test_daily_titles(spark, tmp_path):
    rng = random.Random(4)
    rows = [(f"tt{rng.randint(1, 3000)}", day(rng.choice([0, 1, 2, 5, 9, 40, 41]))) for _ in range(9000)]
    late = [("tt-late", day(3)), ("tt1", day(0)), ("tt-new", day(0))]
    frame = lambda x: spark.createDataFrame(x, "tconst string, dumpDate date")
    steps, once = H.DailyTitles(spark, str(tmp_path / "a")), H.DailyTitles(spark, str(tmp_path / "b"))
    steps.add(frame(rows))
    untouched = lambda: sorted(p for p in (tmp_path / "a").glob("dumpDate=2025-02-*/part-*"))
    before = untouched()
    steps.add(frame(late))
    steps.add(frame(late))
    assert untouched() == before != []
    once.add(frame(rows + late))
    got = sorted(map(tuple, steps.rolling((1, 3, 7, 30)).collect()))
    assert got == sorted(map(tuple, once.rolling((1, 3, 7, 30)).collect()))
    assert [r[0] for r in got] == [day(n) for n in range(42)]
    for n, row in enumerate(got):
        for length, value in zip((1, 3, 7, 30), row[1:], strict=True):
            exact = len({t for t, d in rows + late if day(n - length + 1) <= d <= day(n)})
            assert abs(value - exact) <= max(1, 0.05 * exact)
    assert abs(steps.between(day(0), day(5)) - len({t for t, d in rows + late if d <= day(5)})) <= 150


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_titles_of_the_catalogue(spark, name):
    root = data_root(name)
    by_day = {}
    for r in Catalogue(spark, root).raw("ratings_history").select("tconst", "dumpDate").distinct().collect():
        by_day.setdefault(r.dumpDate, set()).add(r.tconst)
    got = history.distinct_titles_per_period(spark, root).collect()
    assert len(got) == (max(by_day) - min(by_day)).days + 1
    for row in got[:: 30]:
        for length, value in zip((7, 30, 365), row[1:], strict=True):
            exact = len(set().union(*(by_day.get(row.day - dt.timedelta(days=i), set()) for i in range(length))))
            assert abs(value - exact) <= max(1, 0.05 * exact)
