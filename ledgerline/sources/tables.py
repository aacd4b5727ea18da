"""Readers for the raw tables.

Each raw table is a Parquet dataset named ``<name>.parquet`` inside a source
folder. Readers only declare the relation; Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import BY_NAME

ROW_ID = "_row_id"


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_table_with_row_id(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with a stable identity for every input row.

    ``_row_id`` is ``(file_path, row_index)`` from the file metadata. It is the
    same on every recomputation and after a lost executor, unlike
    ``monotonically_increasing_id``, so rows that are otherwise identical can
    still be told apart.
    """
    df = read_table(spark, source_dir, name)
    return df.select(
        *df.columns,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(ROW_ID),
    )


def read_declared_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared columns and types; files with other types are an error."""
    return spark.read.schema(BY_NAME[name]).parquet(table_path(source_dir, name))


def as_catalog_table(spark: SparkSession, source_dir: str, name: str) -> str:
    """The catalog name of a raw table, which is entered there when it is first asked for.

    The entry only points to the files. Its name is the same for the same path.
    """
    path = table_path(source_dir, name)
    entry = f"{name}_{crc32(path.encode()):08x}"
    if not spark.catalog.tableExists(entry):
        spark.catalog.createTable(entry, path=path, source="parquet")
    return entry


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, including one written earlier in the same run."""
    return spark.read.table(name)
