"""Rows that order cleaning removes, kept current while orders arrive as a stream.

Two tables in buckets by OrderID are kept. ``rows`` holds every different order
row with its number of copies. ``removed`` holds what cleaning removes of them. A
batch adds its rows to the buckets that it touches, and then those buckets are
judged anew. So a former survivor moves to the quarantine as soon as a better copy
arrives, and a reason once given can change.

Each change records its batch. A batch that is repeated after a failure skips
the changes that were already made, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedupe import keep_first_by_key
from ..operators.filters import first_failed_rule
from ..operators.quarantine import REASON
from ..plans.ecommerce import order_rules
from ..sources.bucketed import BucketedTable

COPIES = "_copies"
FIRST = "_first"
COPIES_AT_ONCE = 100_000


def removed_copies(rows: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """What cleaning removes of ``rows``, which are all different and have their number of copies.

    One copy of the key's first row is judged by the rules; everything else is a
    ``duplicate``. Survivors are marked by grouping on whole rows, so a key with very
    many rows, such as NULL, is spread over all tasks.
    """
    columns = [name for name in rows.columns if name != COPIES]
    survivors = keep_first_by_key(rows.select(*columns), [key]).withColumns({COPIES: F.lit(0).cast("long"), FIRST: F.lit(1)})
    marked = rows.withColumn(FIRST, F.lit(0)).unionByName(survivors)
    judged = marked.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES), F.max(FIRST).cast("long").alias(FIRST))
    parts = F.array(
        F.struct(F.lit("duplicate").alias(REASON), (F.col(COPIES) - F.col(FIRST)).alias(COPIES)),
        F.struct(first_failed_rule(rules).alias(REASON), F.col(FIRST).alias(COPIES)),
    )
    removed = judged.withColumn("_part", F.explode(parts)).select(*columns, f"_part.{REASON}", f"_part.{COPIES}")
    return removed.where(F.col(REASON).isNotNull() & (F.col(COPIES) > 0))


def repeat_copies(rows: DataFrame) -> DataFrame:
    """Each row as often as it has copies, in steps that keep the repeated lists short."""
    steps = rows.withColumn("_start", F.explode(F.sequence(F.lit(1).cast("long"), COPIES, F.lit(COPIES_AT_ONCE).cast("long"))))
    length = F.least(F.lit(COPIES_AT_ONCE), F.col(COPIES) - F.col("_start") + 1).cast("int")
    return steps.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), length))).drop(COPIES, "_start", "_copy")


class OrdersQuarantine:
    """The quarantine of an order stream below ``root``, which also holds the stream's progress."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = 64):
        copies = T.StructField(COPIES, T.LongType())
        self.root, self.columns = root, schema.names
        self.rules = order_rules(schema)
        self.rows = BucketedTable(spark, f"{root}/rows", T.StructType([*schema.fields, copies]), "OrderID", buckets)
        self.removed = BucketedTable(
            spark, f"{root}/removed", T.StructType([*schema.fields, T.StructField(REASON, T.StringType()), copies]), "OrderID", buckets
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count the rows of a batch and judge their buckets anew; a batch already added changes nothing."""
        touched = self.rows.buckets_of(batch)
        if self.rows.latest().get("batch", -1) < batch_id:
            arrived = batch.select(*self.columns, F.lit(1).cast("long").alias(COPIES))
            counted = self.rows.read(touched).unionByName(arrived).groupBy(*self.columns).agg(F.sum(COPIES).alias(COPIES))
            self.rows.replace(counted, touched, batch=batch_id)
        if self.removed.latest().get("batch", -1) < batch_id:
            self.removed.replace(removed_copies(self.rows.read(touched), "OrderID", self.rules), touched, batch=batch_id)

    def run(self, orders: DataFrame) -> None:
        """Process all rows of the streaming table ``orders`` that were not processed before."""
        writer = orders.writeStream.foreachBatch(self.add_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def read(self) -> DataFrame:
        """The quarantined rows with their reason, identical rows as often as they were removed."""
        return repeat_copies(self.removed.read())
