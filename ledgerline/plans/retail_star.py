"""The retail sales as a star: one fact table, and four dimension tables whose keys stay the same from run to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import audit_time, fresh_run_dir
from ..sources.sinks import table_overwrite, table_row_counts
from . import retail

DIMENSIONS = {
    "dim_product": ("ProductKey", ["ProductName", "Category"]),
    "dim_region": ("RegionKey", ["Region"]),
    "dim_salesrep": ("SalesRepKey", ["SalesRep"]),
    "dim_segment": ("SegmentKey", ["CustomerSegment"]),
}
FACTS = "fact_sales"


def value_key(columns: list[str]) -> Column:
    """A key that follows from the values alone, as 64 hex digits.

    So it needs no stored numbering and no join, and a value has the same key in
    every run. A missing value is left out of the hashed JSON text and so
    differs from an empty one.
    """
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def star_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The four dimension tables and the fact table of clean sales."""
    keyed = clean.withColumns({key: value_key(columns) for key, columns in DIMENSIONS.values()})
    tables = {name: clean.select(*columns).distinct().select(value_key(columns).alias(key), *columns) for name, (key, columns) in DIMENSIONS.items()}
    replaced = [column for _, columns in DIMENSIONS.values() for column in columns]
    return tables | {FACTS: keyed.drop(*replaced)}


def retail_star_schema_run(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Clean the retail sales once, write the five tables, and return their row counts."""
    path = f"{fresh_run_dir(spark, 'retail_star')}/clean"
    retail.clean_sales(retail.read_sales(spark, source_dir), audit_time()).write.parquet(path)
    tables = star_tables(spark.read.parquet(path))
    return table_row_counts(spark, [table_overwrite(table, name, namespace) for name, table in tables.items()])


# ---------------------------------------------------------------------------
# The same result stated as DuckDB SQL.

RETAIL_STAR_SCHEMA_RUN_SQL = f"""
WITH {retail.CLEAN_SQL}
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT ProductName, Category FROM clean)
UNION ALL SELECT 'dim_region', count(*) FROM (SELECT DISTINCT Region FROM clean)
UNION ALL SELECT 'dim_salesrep', count(*) FROM (SELECT DISTINCT SalesRep FROM clean)
UNION ALL SELECT 'dim_segment', count(*) FROM (SELECT DISTINCT CustomerSegment FROM clean)
UNION ALL SELECT 'fact_sales', count(*) FROM clean
"""
