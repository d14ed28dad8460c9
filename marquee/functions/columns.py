"""Column expressions shared by the readers and the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the optimizer can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import PLACEHOLDER

# Whole-text patterns. They end in \z, as $ would also match before a last line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

TITLE_ID = r"^tt[0-9]+\z"
PERSON_ID = r"^nm[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: str | Column, placeholder: str = PLACEHOLDER) -> Column:
    """NULL when the whole cell equals the placeholder, the cell otherwise."""
    return F.nullif(col_of(c), F.lit(placeholder))


def nullify_any(c: str | Column, tokens) -> Column:
    """NULL when the whole cell is one of ``tokens``, the cell otherwise."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strict_number(c: str | Column, to: str) -> Column:
    """Convert text to ``to`` only when the whole text is a number of that type.

    Integers are an optional sign and decimal digits that fit the type; reals
    are decimal or scientific notation. Anything else, including outer spaces,
    'NaN' and '1994.0' for an integer, gives NULL instead of an error.
    """
    c = col_of(c)
    pattern = INTEGER_TEXT if to in ("int", "bigint", "smallint", "tinyint") else DECIMAL_TEXT
    return F.when(c.rlike(pattern), c.try_cast(to))


def is_title_id(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(TITLE_ID), F.lit(False))


def is_person_id(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(PERSON_ID), F.lit(False))


def list_items(c: str | Column) -> Column:
    """The non-empty items of a comma-separated list, in list order."""
    return F.filter(F.split(col_of(c), ",", -1), lambda x: x != F.lit(""))


def distinct_items(c: str | Column) -> Column:
    """The distinct non-empty items of a comma-separated list."""
    return F.array_distinct(list_items(c))


def decade(year: str | Column) -> Column:
    """Truncate a year to its decade (1999 -> 1990)."""
    y = col_of(year)
    return (y - y % F.lit(10)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def utc_midnight_seconds(d: str | Column) -> Column:
    """Seconds since the epoch of 00:00 UTC on a date."""
    return F.unix_date(col_of(d)).cast("bigint") * F.lit(86400)


# Sums of ratings are taken exactly, as decimals, and divided once in double,
# so a mean does not depend on the order rows are added in (partitioning,
# retries) and equals the same exact computation in any SQL engine.
RATING_DECIMAL = "decimal(20,6)"
COUNT_DECIMAL = "decimal(18,0)"


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values, from an exact decimal sum."""
    value = col_of(c)
    return F.try_divide(F.sum(value.cast(RATING_DECIMAL)).cast("double"), F.count(value).cast("double"))


def exact_weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """sum(value * weight) / sum(weight), with both sums exact."""
    v, w = col_of(value), col_of(weight)
    top = F.sum(v.cast(RATING_DECIMAL) * w.cast(COUNT_DECIMAL)).cast("double")
    return F.try_divide(top, F.sum(w).cast("double"))
