"""Row filters with the exact NULL behaviour of the cleaning rules.

All of them are plain predicates, so Catalyst pushes those on raw columns
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def keep_value(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows equal to ``value``; NULL is dropped."""
    return df.where(F.col(col) == F.lit(value))


def require_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row if any listed column is NULL (or NaN for floating point)."""
    return df.dropna(how="any", subset=cols)


def missing_any(cols: list[str], schema: StructType | None = None) -> Column:
    """Any listed column NULL, or NaN where ``schema`` says it is floating point.

    The condition form of :func:`require_columns`, for rule chains.
    """
    floating = (
        {f.name for f in schema.fields if isinstance(f.dataType, (DoubleType, FloatType))} if schema else set()
    )
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
        if c in floating:
            cond = cond | F.isnan(F.col(c))
    return cond


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows equal to ``value``. Like SQL ``!=``, NULL is dropped too."""
    return df.where(F.col(col) != F.lit(value))


def known_only(df: DataFrame, col: str, sentinel: str = "Unknown") -> DataFrame:
    """Drop NULL and the exact sentinel value; other spellings stay."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(sentinel)))


def keep_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep ``lo <= col <= hi``; NULL is dropped."""
    return df.where(F.col(col).between(lo, hi))


def interval_condition(col: str, after=None, until=None) -> Column:
    """``after < col <= until``; a missing bound is open. NULL never matches."""
    cond = F.col(col).isNotNull()
    if after is not None:
        cond = cond & (F.col(col) > F.lit(after))
    if until is not None:
        cond = cond & (F.col(col) <= F.lit(until))
    return cond


def keep_interval(df: DataFrame, col: str, after=None, until=None) -> DataFrame:
    """Keep the half-open range ``(after, until]`` with typed literal bounds."""
    return df.where(interval_condition(col, after, until))


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else NULL.

    ``rules`` are ``(reason, fails)`` pairs in the order they are applied.
    A NULL condition counts as passing; conditions are written to be
    NULL-safe.
    """
    expr = None
    for reason, fails in reversed(rules):
        expr = F.when(F.coalesce(fails, F.lit(False)), F.lit(reason)).otherwise(
            expr if expr is not None else F.lit(None).cast("string")
        )
    return expr if expr is not None else F.lit(None).cast("string")
