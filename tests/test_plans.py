"""Shapes of the physical plans the jobs produce."""

import re

from conftest import data_root
from marquee.plans import  reports, views


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan(spark):
    text = formatted(views.film_actor_appearances(spark, data_root("sf0.01")))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,actor)" in text
    assert "ReadSchema: struct<tconst:string,titleType:string>" in text


def test_top_row_per_genre_uses_group_limit(spark):
    assert "WindowGroupLimit" in formatted(views.highest_ratings_genres(spark, data_root("sf0.01")))


def test_credit_counts_aggregate_before_joining_names(spark):
    text = formatted(views.tv_actor_appearances(spark, data_root("sf0.01")))
    assert text.count("HashAggregate") >= 4
    assert "partial_count" in text


def test_career_spans_keep_no_table_of_all_credits(spark):
    text = plan_of(reports.person_career_span(spark, data_root("sf0.01")))
    assert "keys=[nconst" in text
    assert not re.search(r"Aggregate\(keys=\[nconst#\d+, tconst", text)
