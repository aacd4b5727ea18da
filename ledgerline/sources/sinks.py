"""Table sinks: replaced catalog tables, partitioned layouts and JDBC.

Every version of a table has a folder of its own below an explicit location.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir


def qualified(namespace: str | None, name: str) -> str:
    return f"{namespace}.{name}" if namespace else name


def ensure_namespace(spark: SparkSession, namespace: str | None) -> None:
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def table_location(spark: SparkSession, namespace: str | None, name: str) -> str:
    return job_dir(spark, "tables", namespace or "default", name.lower())


def table_overwrite(
    df: DataFrame,
    name: str,
    namespace: str | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    location: str | None = None,
) -> str:
    """Replace table ``namespace.name`` with ``df`` (never appends).

    With ``partition_by`` the table is laid out by those column values, and the
    whole table is still replaced, so partitions that no longer occur disappear.
    Returns the qualified table name.

    The new rows are written to a folder of their own, as a table beside the old
    one, which takes the name when it is complete. A failed rewrite leaves the old
    table as it was. Folders of earlier versions are not deleted.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    full, coming = qualified(namespace, name), qualified(namespace, f"{name}__coming")
    path = f"{location or table_location(spark, namespace, name)}/{uuid4().hex}"
    writer = df.write.format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {coming}")  # left by a run that failed; its files stay
    writer.saveAsTable(coming)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"ALTER TABLE {coming} RENAME TO {full}")
    return full


def partitioned_overwrite(
    df: DataFrame, name: str, by: list[str], namespace: str | None = None, fmt: str = "parquet"
) -> str:
    """Replace a whole table laid out by ``by``.

    Rows are rebalanced on the layout columns first, so each value is written
    by few tasks instead of one small file per task and value; adaptive
    execution splits a value that holds too many rows for one task.
    """
    return table_overwrite(df.hint("rebalance", *by), name, namespace, fmt, partition_by=by)


def read_back(spark: SparkSession, full_name: str, columns: list[str]) -> DataFrame:
    """Read a written table with its columns in the given order.

    Partition columns come back last on read, so the order is restored here.
    """
    return spark.read.table(full_name).select(*columns)


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table: its name (without namespace) and current row count."""
    parts = [
        spark.read.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n.split(".")[-1]).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_layer_counts(spark: SparkSession, layers: dict[str, int], name: str, namespace: str | None, fmt: str = "parquet") -> str:
    """Replace table ``name`` with the row count of each layer of a run."""
    counts = spark.createDataFrame(list(layers.items()), "layer string, row_count bigint")
    return table_overwrite(counts.coalesce(1), name, namespace, fmt)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC, in parallel slices when asked.

    Either split on a numeric or time ``partition_column`` between bounds, or
    pass explicit ``predicates``, one slice each. Filters on the result are
    pushed into the database query.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 8,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write rows to a database table (append by default)."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
