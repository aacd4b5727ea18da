"""Exact duplicates of documents, safe when one text fills much of the corpus.

Copies are combined in a tree. Each task first reduces its own rows to one per
content, then the tasks' winners meet in salted digest groups, and the winners
of the salts are combined last. The content itself is a grouping key at every
level, so equal digests alone never make two texts equal.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_run_dir

#: Groups in which the tasks' winners of one content are merged before the last step.
SALTS = 32
#: The white space that does not tell texts apart: space and code points 9 to 13.
SPACES = " \t\n\x0b\x0c\r"


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _combine(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key: the id of the best rank, that rank, and how many rows there were."""
    return rows.groupBy(*keys).agg(F.max_by("id", "rank").alias("id"), F.max("rank").alias("rank"), F.sum("n").alias("n"))


def _groups(prepared: DataFrame) -> DataFrame:
    """One row per digest and content: the id that stays, its rank and the number of rows."""
    local = prepared.select("digest", "content", "id", "rank", F.lit(1).alias("n"), (F.spark_partition_id() % SALTS).alias("salt"))
    return _combine(_combine(local, "digest", "content", "salt"), "digest", "content")


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """For each row of ``docs``, the document that stays of its group of equal texts.

    Texts are equal when they are identical without white space; null counts as
    empty. The row with the most code points stays, then the one with the
    smallest id; a null id comes last. Rows that repeat an id and its text are
    one document. An empty table gives no rows, and other columns are ignored.

    Returns the id, ``keep_id``, ``group_size`` (rows), ``kept`` and ``digest``.
    Ids must be integers.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Orders rows by length, then by smaller id, as one number: partial
    # aggregation can update it in place, which it could not do with a struct.
    last = F.coalesce(F.col(id_column), F.lit(2**63 - 1)).cast("decimal(19,0)")
    rank = (F.char_length(text).cast("decimal(10,0)") * F.lit(Decimal(10**20))).cast("decimal(38,0)") - last
    prepared = docs.select(
        F.col(id_column).alias("id"), F.translate(text, SPACES, "").alias("content"), rank.cast("decimal(38,0)").alias("rank")
    ).withColumn("digest", digest(F.col("content")))

    settled = fresh_run_dir(spark, "duplicate_groups")
    _groups(prepared).groupBy("digest").agg(
        F.first("id").alias("keep_id"), F.first("n").alias("group_size"), F.count("*").alias("contents")
    ).write.parquet(settled)
    groups = spark.read.parquet(settled)

    columns = ["id", "keep_id", "group_size", "digest"]
    result = prepared.select("id", "digest").join(groups.where("contents = 1"), "digest").select(columns)
    shared = groups.where("contents > 1").select("digest")
    if not shared.isEmpty():  # different texts with one digest: match them by content
        rows = prepared.join(shared, "digest", "left_semi")
        by_content = _groups(rows).select("digest", "content", F.col("id").alias("keep_id"), F.col("n").alias("group_size"))
        result = result.union(rows.join(by_content, ["digest", "content"]).select(columns))
    return result.select(F.col("id").alias(id_column), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per group of equal texts, with all their columns."""
    key = lambda digest: F.concat_ws(":", F.coalesce(F.col(id_column).cast("string"), F.lit("-")), F.hex(digest)).alias("key")
    winners = duplicate_groups(docs, id_column, text_column).where("kept").select(key(F.col("digest")))
    content = F.translate(F.coalesce(F.col(text_column), F.lit("")), SPACES, "")
    # The row is one column, so that none of its own can clash with the key.
    keyed = docs.select(key(sha256(content)), F.struct(*docs.columns).alias("row"))
    return keyed.join(winners, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
