"""Laws of the clean layer and of the views, over generated and reshuffled input."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import data_root
from marquee.operators import clean as C
from marquee.plans import views

# Text cells, including the placeholder, near misses and numeric-looking text.
CELLS = st.one_of(
    st.none(),
    st.sampled_from(["\\N", "\\n", "A\\N", " \\N", "", "NA", "None", "007", "1994", "1994.0", "-3", " 7", "+12", "99999999999"]),
    st.text(max_size=6),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=20))
def test_clean_layer_laws(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    once = C.nullify_placeholder(df)
    assert once.count() == len(cells)
    assert C.nullify_placeholder(once).collect() == once.collect()
    assert [r.v for r in once.collect()] == [None if c == "\\N" else c for c in cells]
    typed = [r.v for r in C.cast_numeric(df, {"v": "int"}).collect()]
    for cell, value in zip(cells, typed):
        whole_int = cell is not None and re.fullmatch(r"[+-]?[0-9]+", cell) is not None
        expected = int(cell) if whole_int and -(2**31) <= int(cell) < 2**31 else None
        assert value == expected


def test_best_movie_per_genre_ignores_partitioning(spark):
    root = data_root("sf0.01")
    base = sorted(map(tuple, views.highest_ratings_genres(spark, root).collect()))
    for n in (1, 3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            assert sorted(map(tuple, views.highest_ratings_genres(spark, root).collect())) == base
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_sorted_views_come_sorted(spark):
    root = data_root("sf0.01")
    ratings = [(r.rating, r.genres) for r in views.media_type_ratings(spark, root).collect()]
    assert all(a[0] > b[0] or (a[0] == b[0] and (a[1] is None or (b[1] is not None and a[1] <= b[1]))) for a, b in zip(ratings, ratings[1:]))
    for job, col in ((views.film_actor_appearances, "num_roles"), (views.movie_by_decade, "decade_released"), (views.tv_seasons_max, "season_number")):
        values = [r[col] for r in job(spark, root).collect()]
        assert values == sorted(values, reverse=True)
    names = [r.name for r in views.highest_ratings_genres(spark, root).collect()]
    assert names == sorted(names)
