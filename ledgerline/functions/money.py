"""Exact money arithmetic on Spark decimal columns.

Amounts are ``decimal(18,2)``. Sums stay decimal, so they never depend on the
order in which partitions are added. Means are rounded from the exact sum and
row count with integer arithmetic, so a mean is never rounded twice (Spark's
decimal division would first round to six places).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
AMOUNT = DecimalType(18, 2)
_WHOLE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Exact sum of a decimal amount column, as ``decimal(38,2)``."""
    return F.sum(_col(c)).cast(MONEY)


def rounded_mean(total: Column | str, n: Column | str) -> Column:
    """``total / n`` rounded to 2 decimals, half away from zero, computed exactly.

    ``total`` is an exact decimal sum with at most two decimals and ``n`` a row
    count. With ``s`` the sum in cents, the rounded mean in cents is
    ``sign(s) * floor((2|s| + n) / (2n))``; the floor is taken with ``%`` so no
    intermediate value is rounded. NULL when ``n`` is zero or NULL.
    """
    total, n = _col(total), _col(n)
    cents = (total * F.lit(100)).cast(_WHOLE)
    a = (F.abs(cents) * F.lit(2) + n).cast(_WHOLE)
    b = (n * F.lit(2)).cast(_WHOLE)
    q = ((a - a % b) / b).cast(_WHOLE)
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when(n > 0, (signed / F.lit(100)).cast(MONEY))


def round_money(c: Column | str) -> Column:
    """Round to 2 decimals half away from zero, as ``decimal(38,2)``."""
    return F.round(_col(c), 2).cast(MONEY)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when the denominator is NULL or zero.

    Both sides are converted to double first, so the result is one IEEE
    division of correctly rounded operands.
    """
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def growth(current: Column | str, previous: Column | str) -> Column:
    """``current / previous - 1`` as double, NULL when previous is NULL or zero."""
    r = ratio(current, previous)
    return F.when(r.isNotNull(), r - F.lit(1.0))
