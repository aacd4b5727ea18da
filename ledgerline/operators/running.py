"""Row numbers and running sums over a whole table, in parallel.

A window without a partition key moves every row into one task. Here rows are
laid out in ranges of the wanted order and stored, so that the ranges stay as
they are; a table with one row per range then says what comes before each, and
windows within the ranges add the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_run_dir


def number_and_sum(df: DataFrame, order: list[Column], value: str, number: str, total: str) -> DataFrame:
    """Add each row's place from 1 in ``order``, and the exact sum of ``value`` up to it.

    ``order`` must tell any two rows apart. Rows with equal first columns may lie
    in different ranges, so a very common value does not crowd one task.
    """
    spark, path = df.sparkSession, fresh_run_dir(df.sparkSession, "running")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("sum"))
    start = ranges.select(
        "_range",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("_sum_before"),
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    kind = df.schema[value].dataType
    # One row per range, which are at most as many as shuffle partitions.
    return stored.join(F.broadcast(start), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(within)).alias(number),
        (F.col("_sum_before") + F.sum(value).over(within)).cast(kind).alias(total),
    )
