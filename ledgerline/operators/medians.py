"""Exact medians of groups of any size.

No group is gathered in one place. Rows are first counted by ranges of values, which
shows in which range a group's middle lies; only the distinct values there are
then counted one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of both with equal ``keys``, where NULL equals NULL; the keys appear once."""
    other = {key: f"_other_{key}" for key in keys}
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(name)) for key, name in other.items()))
    return left.join(right.withColumnsRenamed(other), same).drop(*other.values())


def _counted(df: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Rows per group and value of ``by``, with the group's rows before that value."""
    earlier = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def middle_sums(df: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """``keys``, ``n`` and ``middle_sum`` for each group with a value; NULL keys are groups.

    ``middle_sum`` is the sum of the two middle values, or twice the middle one,
    so half of it is the median, without any rounding. ``width`` is the extent of
    a range of values, which decides how much is counted at a time, not the result.
    """
    rows = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.withColumn("_range", F.floor(F.col(value) / width))
    ranges = _counted(rows.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n")), keys, "_range")
    ranges = ranges.withColumn("n", F.sum("_n").over(Window.partitionBy(*keys)))
    # The middle rows are number (n + 1) div 2 and n div 2 + 1, counted from 1.
    holds = lambda number: (F.col("_before") < number) & (number <= F.col("_before") + F.col("_n"))
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = ranges.where(holds(low) | holds(high)).select(*keys, "_range", "n", F.col("_before").alias("_skipped"))

    inside = join_groups(rows, middle, [*keys, "_range"])
    placed = _counted(inside, [*keys, "_range"], value).withColumn("_before", F.col("_before") + F.col("_skipped"))
    times = holds(low).cast("int") + holds(high).cast("int")
    return placed.groupBy(*keys).agg(F.first("n").alias("n"), F.sum(F.col(value) * times).alias("middle_sum"))
