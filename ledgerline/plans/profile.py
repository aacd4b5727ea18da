"""Profile of raw tables before cleaning: gaps, distinct values, range and most frequent value of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table

RAW_TABLES = ["shop_orders", "shop_customers", "shop_products", "retail_sales", "sales_versions", "sales_deletions", "load_marks"]


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, from one pass over its rows.

    Rows become pairs of column and value, which are counted before anything is
    shuffled far, so a very common value costs one row per task. A value is its text
    and, for numbers, also the number, which decides the order. Text is ordered by
    code points, and times by their text.
    """
    number = "decimal(38,6)"
    cells = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            (F.col(f"`{field.name}`") if isinstance(field.dataType, T.NumericType) else F.lit(None)).cast(number).alias("number"),
            F.col(f"`{field.name}`").cast("string").alias("text"),
        )
        for field in df.schema
    ]
    counts = df.select(F.inline(F.array(*cells))).groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    known, value = F.col("text").isNotNull(), F.struct("number", "text")
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("text").alias("distinct_count"),
        F.min(F.when(known, value)).alias("least"),
        F.max(F.when(known, value)).alias("greatest"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "number", "text"))).alias("top"),
    )
    # A table without rows still has its columns.
    columns = df.sparkSession.createDataFrame([(name,) for name in df.columns], "column_name string")
    return columns.join(found, "column_name", "left").select(
        "column_name",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("row_count", "null_count", "distinct_count")),
        F.col("least.text").alias("min_value"),
        F.col("greatest.text").alias("max_value"),
        F.col("top.text").alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0)).cast("long").alias("top_count"),
    )


def raw_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of every column of the raw sales tables."""
    profiles = [column_profile(read_table(spark, source_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, profiles)
