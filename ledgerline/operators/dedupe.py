"""One row per business key, chosen deterministically.

The survivor is picked with a ``min``/``max`` over a struct of the ordering
columns, grouped by the key. That is an ordinary aggregate with a map-side
partial step, so a key that holds a large share of the rows (for example a
NULL key) is reduced inside each input task before the shuffle and never
gathers its rows into one task, unlike a ``row_number()`` window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ordering_struct(order: list[str], payload: list[str], nulls_last: bool) -> F.Column:
    fields = []
    for i, c in enumerate(order):
        if nulls_last:
            # (is NULL, value): false sorts before true, so values precede NULLs.
            fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_o{i}"))
    for j, c in enumerate(payload):
        fields.append(F.col(c).alias(f"_p{j}"))
    return F.struct(*fields)


def _unpack(grouped: DataFrame, keys: list[str], order: list[str], payload: list[str], columns: list[str]) -> DataFrame:
    exprs = {k: F.col(k) for k in keys}
    for i, c in enumerate(order):
        exprs[c] = F.col(f"_s._o{i}").alias(c)
    for j, c in enumerate(payload):
        exprs[c] = F.col(f"_s._p{j}").alias(c)
    return grouped.select(*[exprs[c] for c in columns])


def keep_first_by_key(
    df: DataFrame,
    keys: list[str],
    order: list[str] | None = None,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys`` value: the first by ``order`` ascending, NULLs last.

    ``order`` defaults to every other column in table order, so the survivor
    does not depend on partitioning or on which copy was read first. NULL keys
    form one group. ``tiebreak`` columns (such as a row identity) are compared
    after ``order`` but excluded from the default ordering.
    """
    tiebreak = list(tiebreak or [])
    if order is None:
        order = [c for c in df.columns if c not in keys and c not in tiebreak]
    payload = [c for c in df.columns if c not in keys and c not in order]
    payload = [c for c in tiebreak if c in payload] + [c for c in payload if c not in tiebreak]
    grouped = df.groupBy(*keys).agg(F.min(_ordering_struct(order, payload, True)).alias("_s"))
    return _unpack(grouped, keys, order, payload, df.columns)


def keep_last_by_key(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """Keep one row per ``keys`` value: the greatest by ``by`` (compared in order).

    NULL in a ``by`` column sorts lowest, so a row only wins on a NULL if no
    copy has a value there. Remaining columns break exact ties.
    """
    payload = [c for c in df.columns if c not in keys and c not in by]
    grouped = df.groupBy(*keys).agg(F.max(_ordering_struct(by, payload, False)).alias("_s"))
    return _unpack(grouped, keys, by, payload, df.columns)
