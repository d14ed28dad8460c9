"""Daily deltas: changed rows of the catalogue tables, merged by key.

A delta row says that from its ``dumpDate`` on, the row with its key is this one or, if
``removed``, is gone. Only the newest row of each key matters, so deltas can be merged at
once, day by day, late or twice with one result. Tables and deltas are cleaned ones, and
a key with a missing part names no row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.views import ACTOR, DIRECTOR, build_views
from marquee.schemas import ROW_KEYS
from marquee.session import WorkTables


def newest_changes(delta: DataFrame, key: tuple[str, ...], day: dt.date | None = None) -> DataFrame:
    """The newest row of each key, of those up to ``day`` if one is given."""
    if day is not None:
        delta = delta.where(F.col("dumpDate") <= F.lit(day))
    rest = [c for c in delta.columns if c not in (*key, "dumpDate")]
    newest = F.max(F.struct("dumpDate", *rest)).alias("row")
    return delta.groupBy(*key).agg(newest).select([F.col(c) if c in key else F.col(f"row.{c}") for c in delta.columns])


def apply_changes(table: DataFrame, changes: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``table`` with the rows of changed keys replaced, added or removed."""
    kept = table.join(changes.select(*key), list(key), "left_anti")
    return kept.select(table.columns).unionByName(changes.where(~F.col("removed")).select(table.columns))


def count_changes(table: DataFrame, changes: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """How ``changes`` alter ``table``, in one row: keys inserted, changed and deleted, and the rows there are then.

    A key counts as changed when any value of its row differs. Only rows of changed keys are compared.
    """
    values = [c for c in table.columns if c not in key]
    new = changes.select(*key, "removed", F.struct(*values).alias("new"))
    found = table.select(*key, F.struct(*values).alias("old")).join(new, list(key))
    rows = found.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.bool_or(~F.col("old").eqNullSafe(F.col("new"))).alias("differs"))
    both = changes.select(*key, "removed").join(rows, list(key), "left")
    known, removed = F.col("rows").isNotNull(), F.col("removed")
    counts = both.agg(
        F.count_if(~known & ~removed).alias("inserted"),
        F.count_if(known & ~removed & F.col("differs")).alias("changed"),
        F.count_if(known & removed).alias("deleted"),
        (F.count_if(~removed) - F.coalesce(F.sum("rows"), F.lit(0))).alias("more"),
    )
    total = table.agg(F.count(F.lit(1)).alias("before"))
    return counts.crossJoin(total).select("inserted", "changed", "deleted", (F.col("before") + F.col("more")).alias("total_rows"))


def _as_text(view: DataFrame) -> Column:
    return F.array(*[F.col(c).cast("string") for c in view.columns if c != "row_id"])


#: Views whose rows stand for one title each and depend on the rows with its id alone.
TITLE_VIEWS = ("media_type_ratings", "movie_by_decade", "tv_by_decade", "num_directors_per_movie")


def _stored_for_views(work: WorkTables, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` with titles and credits stored once, as most views read them: only the columns and
    credits that views use, and sorted by what they filter on, so that each reads few other rows."""
    titles = tables["title_basics"].select("tconst", "titleType", "primaryTitle", "startYear", "genres")
    credits = tables["title_principals"].where(F.col("category").isin(ACTOR, DIRECTOR)).select("tconst", "ordering", "nconst", "category")
    return {
        **tables,
        "title_basics": work.save(titles.sortWithinPartitions("titleType")),
        "title_principals": work.save(credits.sortWithinPartitions("category")),
    }


def view_changes(tables: dict[str, DataFrame], deltas: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Rows of the published views that appear, disappear or change from ``start`` to ``end``.

    Returns (view_name, row_id, change, old_values, new_values), the values as text in
    the order of the view's columns, and NULL where there is no row. Views whose rows
    stand for single titles are computed only for titles with a change in between.
    """
    work = WorkTables(next(iter(tables.values())).sparkSession)
    tables = _stored_for_views(work, tables)
    states = []
    for day in (start, end):
        newest = {n: work.save(newest_changes(deltas[n], ROW_KEYS[n], day)) for n in tables}
        states.append({n: apply_changes(t, newest[n], ROW_KEYS[n]) for n, t in tables.items()})
    between = F.col("dumpDate").between(start + dt.timedelta(days=1), end)
    changed = [deltas[n].where(between).select("tconst") for n in ("title_basics", "title_ratings", "title_crew")]
    touched = reduce(DataFrame.unionByName, changed).distinct()
    views = [build_views(state, with_id=True) for state in states]
    for state, found in zip(states, views, strict=True):
        titles = work.save(state["title_basics"].join(touched, "tconst", "left_semi"))
        few = build_views({**state, "title_basics": titles}, with_id=True)
        found.update({name: few[name] for name in TITLE_VIEWS})
    compared = []
    for name in views[0]:
        nothing = F.lit(None).cast("array<string>")
        old, new = (found[name] for found in views)
        sides = old.select("row_id", _as_text(old).alias("old"), nothing.alias("new")).unionByName(
            new.select("row_id", nothing.alias("old"), _as_text(new).alias("new"))
        )
        rows = sides.groupBy("row_id").agg(F.max("old").alias("old_values"), F.max("new").alias("new_values"))
        differ = rows.where(~F.col("old_values").eqNullSafe(F.col("new_values")))
        # Stored one by one: each view joins both states of several tables, and one plan of them all would fill the driver.
        compared.append(work.save(differ.select(F.lit(name).alias("view_name"), "*")))
    change = F.when(F.col("old_values").isNull(), "appeared").when(F.col("new_values").isNull(), "disappeared").otherwise("changed")
    return reduce(DataFrame.unionByName, compared).select("view_name", "row_id", change.alias("change"), "old_values", "new_values")
