"""Left enrichment of a fact table with dimension attributes.

Each dimension is unique on its key, so every fact row is kept exactly once.
Spark plans each join from the sizes it sees, and adaptive execution
may switch to a broadcast or split a skewed key at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class ColumnClashError(ValueError):
    """Two inputs of a join carry the same non-key column name."""


def column_clashes(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> list[str]:
    """Non-key column names that would appear twice after the joins."""
    seen = {c.lower() for c in fact.columns}
    clashes: list[str] = []
    for dim, key in dims:
        for c in dim.columns:
            if c == key:
                continue
            if c.lower() in seen:
                clashes.append(c)
            seen.add(c.lower())
    return clashes


def left_enrich(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join ``fact`` to each ``(dim, key)`` in turn.

    After each join the key moves to the front, followed by the earlier
    columns and then the dimension's other columns, so the last join's key
    comes first. Raises :class:`ColumnClashError` naming every clashing column
    before any plan is built.
    """
    clashes = column_clashes(fact, dims)
    if clashes:
        raise ColumnClashError(f"columns present in more than one input: {', '.join(clashes)}")
    out = fact
    for dim, key in dims:
        cols = [key] + [c for c in out.columns if c != key] + [c for c in dim.columns if c != key]
        out = out.join(dim, on=[key], how="left").select(*cols)
    return out
