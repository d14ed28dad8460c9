"""Data-quality operators over the raw and clean catalogue tables.

Profiles run as one aggregation pass per table; validation is a projection
followed by a filter, so valid and quarantined rows come from one scan; key
and reference checks are grouped aggregations and anti joins, which shuffle on
the key and aggregate partially before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import TITLE_ID, PERSON_ID, list_items
from marquee.schemas import PLACEHOLDER, SERIES_TYPES, TITLE_TYPES


def profile_placeholders(tables: dict[str, DataFrame], placeholder: str = PLACEHOLDER) -> DataFrame:
    """Per table and column: rows, placeholder cells, NULL cells, empty cells.

    One pass per table computes every column's counts, which are then turned
    into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(df.columns):
            value = F.col(f"`{c}`")
            aggs += [
                F.count_if(value == F.lit(placeholder)).alias(f"p{i}"),
                F.count_if(value.isNull()).alias(f"n{i}"),
                F.count_if(value == F.lit("")).alias(f"e{i}"),
            ]
        totals = df.agg(*aggs)
        per_column = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"p{i}").alias("placeholders"),
                        F.col(f"n{i}").alias("nulls"),
                        F.col(f"e{i}").alias("empties"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
        parts.append(
            totals.select(F.col("__rows").alias("rows"), per_column.alias("c")).select(
                F.lit(name).alias("table_name"),
                F.col("c.column_name"),
                F.col("rows").cast("bigint"),
                F.col("c.placeholders").cast("bigint").alias("placeholders"),
                F.col("c.nulls").cast("bigint").alias("nulls"),
                F.col("c.empties").cast("bigint").alias("empties"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _first_broken(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose check is not true (NULL breaks it)."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _placeholder_or(c: str, pattern: str) -> Column:
    value = F.col(c)
    return (value == F.lit(PLACEHOLDER)) | value.rlike(pattern)


def title_rules() -> list[tuple[str, Column]]:
    return [
        ("bad_id", F.col("tconst").rlike(TITLE_ID)),
        ("bad_type", F.col("titleType").isin(list(TITLE_TYPES))),
        ("bad_adult", F.col("isAdult").isin("0", "1")),
        ("bad_year", _placeholder_or("startYear", r"^[0-9]{4}\z") & _placeholder_or("endYear", r"^[0-9]{4}\z")),
        ("bad_runtime", _placeholder_or("runtimeMinutes", r"^[0-9]+\z")),
    ]


def credit_rules() -> list[tuple[str, Column]]:
    category = F.col("category")
    return [
        ("bad_title_id", F.col("tconst").rlike(TITLE_ID)),
        ("bad_person_id", F.col("nconst").rlike(PERSON_ID)),
        ("bad_ordering", F.col("ordering").rlike(r"^[0-9]+\z")),
        ("bad_category", category.isNotNull() & (category != F.lit(PLACEHOLDER)) & (category != F.lit(""))),
    ]


def with_reason(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """``df`` with a ``reason`` column: the first broken rule, or NULL."""
    return df.withColumn("reason", _first_broken(rules))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (without ``reason``) and quarantined rows (with it)."""
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return valid, bad


def validate_titles(raw_basics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw title rows into valid rows and rows quarantined with a reason."""
    return split_valid(with_reason(raw_basics, title_rules()))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column exactly (NULL equals NULL)."""
    return df.distinct()


def validate_credits(raw_principals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop exact repeats, then split into valid and quarantined credit rows."""
    return split_valid(with_reason(dedupe_rows(raw_principals), credit_rules()))


def orphan_references(
    ref_sources: list[tuple[str, DataFrame, str, bool, str]], targets: dict[str, DataFrame]
) -> DataFrame:
    """References that match no id of their target table.

    ``ref_sources`` holds (source name, table, column, is_list, target name)
    tuples; ``targets`` maps each target name to a one-column ``id`` table.
    References and target ids are counted together, in one grouping per source (partial
    aggregation, so a hot id costs one row per task): an id whose rows are all references
    has no match. Unlike a join, this sorts neither side.
    """
    parts = []
    for source, df, column, is_list, target in ref_sources:
        if is_list:
            refs = df.select(F.explode(list_items(column)).alias("ref_id"))
        else:
            refs = df.select(F.col(column).alias("ref_id"))
        refs = refs.where(F.col("ref_id").isNotNull() & (F.col("ref_id") != F.lit(PLACEHOLDER)) & (F.col("ref_id") != ""))
        ids = targets[target].select(F.col("id").alias("ref_id"), F.lit(None).cast("int").alias("ref"))
        both = refs.withColumn("ref", F.lit(1)).unionByName(ids)
        counted = both.groupBy("ref_id").agg(F.count("ref").alias("n_refs"), F.count(F.lit(1)).alias("n_rows"))
        parts.append(counted.where("n_refs = n_rows").select(F.lit(source).alias("source"), "ref_id", "n_refs"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, table_name: str, id_col: str, ordering_col: str = "ordering") -> DataFrame:
    """Keys held by more than one row: row count and distinct full-row count."""
    key = [id_col, ordering_col]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(*key)
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(id_col).alias("id"),
            F.col(ordering_col).alias("ordering"),
            "n_rows",
            "n_distinct",
        )
    )


def episode_parent_type_check(episodes: DataFrame, basics: DataFrame) -> DataFrame:
    """Episodes whose parent is missing or is not a series title."""
    parents = basics.select(F.col("tconst").alias("parentTconst"), F.col("titleType").alias("parent_type"))
    return (
        episodes.select("tconst", "parentTconst")
        .join(parents, "parentTconst", "left")
        .where(F.col("parent_type").isNull() | ~F.col("parent_type").isin(list(SERIES_TYPES)))
        .select("tconst", "parentTconst", "parent_type")
    )


def episode_numbering_gaps(episodes: DataFrame) -> DataFrame:
    """Seasons whose episode numbers have holes between 1 and the highest number."""
    return (
        episodes.where(F.col("seasonNumber").isNotNull() & (F.col("episodeNumber") >= 1))
        .groupBy("parentTconst", F.col("seasonNumber").alias("season_number"))
        .agg(
            F.max("episodeNumber").alias("max_episode"),
            F.count_distinct("episodeNumber").alias("present"),
        )
        .select(
            "parentTconst",
            F.col("season_number").cast("int"),
            F.col("max_episode").cast("int"),
            (F.col("max_episode") - F.col("present")).cast("bigint").alias("missing_episodes"),
        )
        .where(F.col("missing_episodes") > 0)
    )
