"""Writing a corpus to disk in a shuffled training order.

Documents become one stream of tokens per scan task, cut into sequences of a
fixed length. A keyed Feistel network permutes the sequence numbers, walking
on while it lands outside their range, so every sequence has its own slot in
the global order without a sort by random numbers. Shards hold ranges of slots
at a fixed stride: a reader finds any slot by its number and can resume there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.files import create_file, read_part
from ledgerline.llm.word_ids import word_encoder

ROUNDS = 6
#: Little-endian unsigned 16-bit ids hold every vocabulary up to 65,536 tokens.
DTYPE = "<u2"


def feistel_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots of sequence ``numbers`` under the permutation of ``range(total)`` that ``key`` picks."""
    half = np.uint64(max(1, (max(1, total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(40)) & mask)
        return left << half | right

    slots = permute(numbers.astype(np.uint64))
    while (outside := slots >= total).any():
        slots[outside] = permute(slots[outside])
    return slots.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], tokenizer_path: str, length: int, end_id: int) -> Iterator[tuple[bytes, list]]:
    """The sequences of one task in order, each with the ids of its documents; the last is padded with the end id."""
    encode, end = word_encoder(tokenizer_path, DTYPE).encode, np.array([end_id], DTYPE).tobytes()
    held, documents, size = b"", [], length * len(end)
    for batch in batches:
        for document, text in zip(batch.column(0), batch.column(1)):
            held += encode(text.as_py()) + end
            documents.append(document.as_py())
            cut = 0
            while len(held) - cut >= size:
                yield held[cut : cut + size], documents
                cut += size
                documents = documents[-1:] if len(held) > cut else []
            held = held[cut:]
    if held:
        yield held + end * ((size - len(held)) // len(end)), documents


def write_training_order(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    key: int = 0,
    length: int = 2048,
    shard_sequences: int = 4096,
    end_id: int = 49407,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write all documents below ``folder`` and return where every sequence is.

    One row per sequence: ``slot`` in the training order (gapless from 0),
    ``shard``, ``path`` and ``byte_offset`` of its record, ``ids_crc32`` and the
    ids of the documents in it. A document is the ids of its whole text and the
    end id; a null text is the end id alone. Repeated rows and null ids are
    written like any others; other columns are ignored. An empty table gives no rows.

    The rows are the contents of a table written with the shards, and name only
    files whose task succeeded. The sequences are stored below ``folder`` before
    their slots are known, since those depend on how many there are.
    """
    spark = docs.sparkSession
    ids_type = T.ArrayType(docs.schema[id_column].dataType)
    cut_type = T.StructType([T.StructField("task", T.LongType()), T.StructField("number", T.LongType()), T.StructField("documents", ids_type), T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sequences, number = TaskContext.get().partitionId(), _sequences(batches, tokenizer_path, length, end_id), 0
        while rows := list(islice(sequences, 1024)):
            ids, documents = zip(*rows)
            numbers = pa.array(np.arange(number, number + len(rows)))
            columns = [pa.array([task] * len(rows), pa.int64()), numbers, pa.array(documents, to_arrow_type(ids_type)), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=cut_type.names)
            number += len(rows)

    docs.select(id_column, text_column).mapInArrow(cut, cut_type).write.option("compression", "zstd").parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")
    total, firsts = 0, {}
    for row in sequences.groupBy("task").count().orderBy("task").collect():  # one row per task
        firsts[row["task"]] = total
        total += row["count"]

    placed_type = T.StructType([T.StructField("slot", T.LongType()), *cut_type.fields[2:]])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = np.array([firsts[task] for task in batch.column("task").to_pylist()], np.int64)
            slots = feistel_slots(before + batch.column("number").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column("documents"), batch.column("ids")], names=placed_type.names)

    shards = max(1, -(-total // shard_sequences))
    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    ordered = sequences.mapInArrow(place, placed_type).withColumn("shard", shard).repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
    written_type = T.StructType(
        [
            T.StructField("slot", T.LongType()),
            T.StructField("shard", T.IntegerType()),
            T.StructField("path", T.StringType()),
            T.StructField("byte_offset", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
            T.StructField("documents", ids_type),
        ]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, offset = None, None, 0
        for batch in batches:
            offsets, sums = [], []
            for number, ids in zip(batch.column("shard"), batch.column("ids")):
                if file is None:  # a task has one shard; a retried task writes a file of its own
                    path, file = create_file(folder, f"shard-{number.as_py():06d}-{uuid4().hex}.bin")
                record = ids.as_py()
                file.write(record)
                offsets.append(offset)
                sums.append(zlib.crc32(record))
                offset += len(record)
            columns = [batch.column("slot"), batch.column("shard"), pa.array([path] * len(batch)), pa.array(offsets), pa.array(sums, pa.int64()), batch.column("documents")]
            yield pa.RecordBatch.from_arrays(columns, names=written_type.names)
        if file is not None:
            file.close()

    index = f"{folder}/index"
    ordered.mapInArrow(write, written_type).write.parquet(index)
    return spark.read.parquet(index)


def read_sequences(path: str, first: int, count: int, length: int = 2048) -> np.ndarray:
    """``count`` sequences of a shard from its record number ``first`` on, one per row."""
    size = length * np.dtype(DTYPE).itemsize
    return np.frombuffer(read_part(path, first * size, count * size), DTYPE).reshape(-1, length)
