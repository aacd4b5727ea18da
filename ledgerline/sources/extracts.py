"""Ingest CSV extracts into typed raw tables, keeping every row.

Each extract is a CSV folder (or file) with a header row. Columns are read
with the declared types of :mod:`ledgerline.sources.schemas`, without an
inference pass, and surrounding spaces are kept because cleaning rules depend
on them. NULL is written as ``\\N`` so that it stays distinct from empty text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .sinks import table_overwrite

SHOP_EXTRACTS = ("shop_orders", "shop_customers", "shop_products")

CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    # NULL marker; empty text is written and read back as a quoted empty field.
    "nullValue": "\\N",
}


def read_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one CSV extract with the declared schema of raw table ``name``.

    ``FAILFAST`` stops on a malformed line instead of silently turning it
    into NULLs, so no row is lost unnoticed.
    """
    return spark.read.options(**CSV_OPTIONS).schema(schemas.BY_NAME[name]).csv(path)


def write_extract(df: DataFrame, path: str) -> None:
    """Write a table as a CSV extract that :func:`read_extract` reads back exactly."""
    df.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).csv(path)


def ingest_csv_extracts(
    spark: SparkSession, folder: str, namespace: str | None = None, names: tuple[str, ...] = SHOP_EXTRACTS
) -> DataFrame:
    """Read ``<folder>/<name>.csv`` for each name into a raw table; return row counts."""
    counts = []
    for name in names:
        df = read_extract(spark, os.path.join(folder, f"{name}.csv"), name)
        full = table_overwrite(df, f"raw_{name}", namespace)
        counts.append(
            spark.read.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
