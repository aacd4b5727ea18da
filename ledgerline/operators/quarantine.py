"""Deduplicate-then-validate cleaning that also keeps what it removes.

Cleaning keeps one survivor per key, then drops survivors that break a rule.
The quarantine is every other input row, labelled with the first reason it was
removed: ``duplicate`` for rows that are not their key's survivor (identical
copies included, once per dropped copy), then the first failing rule.

Input rows carry a stable identity (see
:func:`ledgerline.sources.tables.read_table_with_row_id`). The survivor keeps
the identity of its first copy, so the dropped copies are an anti-join on that
unique identity, which has no hot keys however many copies a row has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import ROW_ID
from .dedupe import keep_first_by_key
from .filters import first_failed_rule

REASON = "reason"


def survivors_with_reason(
    raw: DataFrame, keys: list[str], rules: list[tuple[str, Column]], row_id: str = ROW_ID
) -> DataFrame:
    """One survivor per key with the first failed rule (NULL when it passes)."""
    survivors = keep_first_by_key(raw, keys, tiebreak=[row_id])
    return survivors.withColumn(REASON, first_failed_rule(rules))


def split_clean_and_quarantine(
    raw: DataFrame, keys: list[str], rules: list[tuple[str, Column]], row_id: str = ROW_ID
) -> tuple[DataFrame, DataFrame]:
    """Return ``(passing survivors, quarantined rows)``, both in raw form.

    Passing survivors keep the raw columns and ``row_id``; the quarantine keeps
    the raw columns plus ``reason``.
    """
    judged = survivors_with_reason(raw, keys, rules, row_id)
    data_cols = [c for c in raw.columns if c != row_id]
    passing = judged.where(F.col(REASON).isNull()).drop(REASON)
    failed = judged.where(F.col(REASON).isNotNull()).select(*data_cols, REASON)
    duplicates = (
        raw.join(judged.select(row_id), on=[row_id], how="left_anti")
        .select(*data_cols, F.lit("duplicate").alias(REASON))
    )
    return passing, duplicates.unionByName(failed)
