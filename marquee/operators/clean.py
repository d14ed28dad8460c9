"""The clean layer: raw text tables to typed tables with real NULLs.

Every operator here is one projection over its input: no shuffle, no row is
dropped, and unused columns are pruned by the optimizer before the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions.columns import nullify, nullify_any, strict_number
from marquee.schemas import NA_TOKENS, PLACEHOLDER, TYPED_COLUMNS


def _string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def nullify_placeholder(df: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Set every text cell whose whole value equals ``placeholder`` to NULL.

    Matching is exact: 'A\\N', ' \\N' and '\\n' stay. Rows and columns are kept,
    so applying it twice equals applying it once.
    """
    text = _string_columns(df)
    return df.select(
        [(nullify(F.col(f"`{c}`"), placeholder) if c in text else F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def nullify_na_tokens(df: DataFrame, tokens=(PLACEHOLDER, *NA_TOKENS)) -> DataFrame:
    """Opt-in variant of :func:`nullify_placeholder` that also treats common
    not-available spellings ('NA', 'None', 'null', the empty string, ...) as
    missing. Real values such as the region code 'NA' are lost, which is why the
    clean layer does not do this by default."""
    text = _string_columns(df)
    return df.select(
        [(nullify_any(F.col(f"`{c}`"), tokens) if c in text else F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def cast_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert the named text columns to numbers without ever failing.

    A value converts only when its whole text is a number of the target type;
    junk, '1994.0' for an integer, outer spaces and overflow give NULL.
    """
    return df.select(
        [
            (strict_number(F.col(f"`{c}`"), types[c]) if c in types else F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def clean_table(raw: DataFrame, table: str | None = None, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Clean one raw table: placeholders to NULL, then its typed columns cast.

    Unknown tables, and columns beyond the known ones, pass through as text.
    """
    types = TYPED_COLUMNS.get(table or "", {})
    text = _string_columns(raw)
    cols = []
    for c in raw.columns:
        value = F.col(f"`{c}`")
        if c in text:
            value = nullify(value, placeholder)
            if c in types:
                value = strict_number(value, types[c])
        cols.append(value.alias(c))
    return raw.select(cols)
