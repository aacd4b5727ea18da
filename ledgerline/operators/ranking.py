"""Exact distributed ranks: how many rows have a strictly smaller value.

A global window (``rank() OVER (ORDER BY v)``) moves every row into one task.
Here rows are first reduced to one row per distinct value with its count;
distinct values are cut into ranges at approximate quantiles; each range gets
the exact count of all rows in lower ranges (a table with one row per range),
and inside a range a window over distinct values adds the rest. Ties collapse
into one distinct value, so a very common value never crowds one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def _splits(values: DataFrame, col: str, ranges: int) -> list[float]:
    probs = [i / ranges for i in range(1, ranges)]
    cuts = values.approxQuantile(col, probs, 0.001) if ranges > 1 else []
    inner = sorted(set(c for c in cuts if c is not None))
    return [float("-inf"), *(inner or [0.0]), float("inf")]


def count_strictly_below(
    df: DataFrame, value_col: str, out_col: str, ranges: int = DEFAULT_RANGES, weight: str | None = None
) -> DataFrame:
    """Add ``out_col``: the number of rows of ``df`` whose value is smaller.

    With ``weight`` the rows' weights are summed instead of counted.
    ``value_col`` must be numeric and non-NULL. The cut points (at most
    ``ranges`` numbers) are the only data that reaches the Spark driver.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    out_type = "bigint" if weight is None else "double"
    counts = df.groupBy(value_col).agg(measure.alias("_c"))
    as_double = counts.withColumn("_v", F.col(value_col).cast("double"))
    splits = _splits(as_double, "_v", ranges)
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(as_double)
    per_range = bucketed.groupBy("_b").agg(F.sum("_c").alias("_rc"))
    # One row per range, so this window is small.
    offsets = per_range.withColumn(
        "_off",
        F.coalesce(
            F.sum("_rc").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_b", "_off")
    within = Window.partitionBy("_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    below = (
        bucketed.join(F.broadcast(offsets), on="_b")
        .withColumn(out_col, (F.col("_off") + F.coalesce(F.sum("_c").over(within), F.lit(0))).cast(out_type))
        .select(value_col, out_col)
    )
    return df.join(below, on=value_col, how="left")
