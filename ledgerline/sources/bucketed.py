"""A stored table that is changed bucket by bucket and stays readable throughout.

Rows lie in buckets by a hash of their key. A change writes the buckets that it
touches to a new folder, beside the old ones, and then appends one record that says
which folder holds which bucket now. Readers follow the latest record, so a
crash at any point leaves the table as it was, and the same change can be made
again. The record also keeps what belongs to the change, such as a load mark.
Folders of earlier versions are not deleted. One writer at a time is assumed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


@dataclass
class BucketedTable:
    """The table below ``root``; ``schema`` and ``buckets`` stay the same over its life."""

    spark: SparkSession
    root: str
    schema: T.StructType
    key: str
    buckets: int = 64

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, *rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of some rows, ascending."""
        found: set[int] = set()
        for df in rows:
            found.update(row[0] for row in df.select(self.bucket()).distinct().collect())
        return sorted(found)

    def records(self) -> DataFrame | None:
        """Every change: its ``version`` from 1 and its ``record`` as JSON text; None before the first."""
        try:
            return self.spark.read.parquet(f"{self.root}/records")
        except AnalysisException as error:
            if error.getCondition() in NOTHING_WRITTEN:
                return None
            raise

    def latest(self) -> dict:
        """The latest record, with ``version`` and ``folders``; version 0 is the empty table."""
        records = self.records()
        row = records.orderBy(F.desc("version")).first() if records is not None else None
        return {"version": row["version"], **json.loads(row["record"])} if row else {"version": 0, "folders": {}}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets alone, whose folders are the only ones read."""
        layout = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        rows = self.spark.createDataFrame([], self.schema)
        for folder, held in self.latest()["folders"].items():
            wanted = held if buckets is None else sorted(set(held) & set(buckets))
            if wanted:
                part = self.spark.read.schema(layout).parquet(f"{self.root}/{folder}")
                rows = rows.union(part.where(F.col(BUCKET).isin(wanted)).drop(BUCKET))
        return rows

    def replace(self, rows: DataFrame | None, buckets: list[int], **record) -> None:
        """Make ``rows`` the whole content of ``buckets`` and store ``record`` with the change; without buckets only that."""
        latest = self.latest()
        folders = {folder: sorted(set(held) - set(buckets)) for folder, held in latest["folders"].items()}
        if buckets:
            # Rebalanced, a bucket that is too large for one task is split.
            folder = f"version-{latest['version'] + 1:06d}-{uuid4().hex[:8]}"
            placed = rows.select(*self.schema.names, self.bucket().alias(BUCKET))
            placed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
            folders[folder] = buckets
        self._store({**record, "folders": {folder: held for folder, held in folders.items() if held}})

    def append(self, rows: DataFrame, **record) -> None:
        """Add ``rows`` to a table of one bucket and store ``record`` with the change; the rows it has are neither read nor moved."""
        latest = self.latest()
        folder = f"version-{latest['version'] + 1:06d}-{uuid4().hex[:8]}"
        rows.select(*self.schema.names).write.option("compression", "zstd").parquet(f"{self.root}/{folder}/{BUCKET}=0")
        self._store({**record, "folders": {**latest["folders"], folder: [0]}})

    def restore(self, version: int, **record) -> None:
        """Make an earlier version current again, with what was stored with it and ``record``; version 0 is the empty table."""
        row = self.records().where(F.col("version") == version).first() if version else None
        self._store({**(json.loads(row["record"]) if row else {"folders": {}}), **record})

    def _store(self, record: dict) -> None:
        """Append the record that readers follow from now on."""
        change = self.spark.range(1).select(F.lit(self.latest()["version"] + 1).cast("long").alias("version"), F.lit(json.dumps(record)).alias("record"))
        change.coalesce(1).write.mode("append").parquet(f"{self.root}/records")
