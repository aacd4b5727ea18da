"""Packing tokenised documents into fixed-length training windows.

Windows are filled by minimum bin slack: the longest waiting piece goes in
first, then a subset-sum search over the lengths that wait (a bitset of
reachable fill levels) picks the multiset that comes closest to the capacity.
Every scan task packs its own documents, so nothing is shuffled and a lost
task is simply run again.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.word_ids import word_encoder

ID_BYTES = 4
#: Tokens that wait in a task before windows are closed; more choice, less slack.
POOL_TOKENS = 1 << 20
#: A gap over this share of the capacity is filled by cutting a waiting piece.
CUT_SHARE = 1 / 64


def closest_fill(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` with the least slack.

    ``lengths`` are the distinct lengths in ascending order, ``counts`` how
    often each is available. Bit ``s`` of the bitset says that a total of ``s``
    can be reached. Copies of a length enter in groups of 1, 2, 4, ..., and the
    bitsets before each group are kept to read the chosen counts back.
    """
    mask = (2 << room) - 1
    reach, steps = 1, []
    for i in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[i]
        left, group = min(counts[length], room // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= (reach << length * group) & mask
            left -= group
            group *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + group
            total -= length * group
    return chosen


class WindowPacker:
    """Pieces ``(document, start, packed ids, document tokens)`` waiting for a window."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: dict[int, list[tuple]] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        if length not in self.waiting:
            self.waiting[length] = []
            insort(self.lengths, length)
        self.waiting[length].append(piece)
        self.tokens += length

    def take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
            self.lengths.remove(length)
        self.tokens -= length
        return piece

    def window(self) -> list[tuple]:
        """The pieces of the next window, longest first."""
        pieces = [self.take(self.lengths[-1])]
        room = self.capacity - len(pieces[0][2]) // ID_BYTES
        if room and self.lengths:
            counts = {length: len(p) for length, p in self.waiting.items()}
            for length, n in closest_fill(self.lengths, counts, room).items():
                pieces += [self.take(length) for _ in range(n)]
                room -= length * n
        if room > self.capacity * CUT_SHARE and self.lengths:
            document, start, ids, tokens = self.take(self.lengths[-1])
            pieces.append((document, start, ids[: room * ID_BYTES], tokens))
            self.add((document, start + room, ids[room * ID_BYTES :], tokens))
        return pieces


def _windows(documents: Iterator[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Windows over ``(document, packed ids)`` in the order they close."""
    packer = WindowPacker(capacity)
    step = capacity * ID_BYTES
    for document, ids in documents:
        tokens = len(ids) // ID_BYTES
        for at in range(0, len(ids), step):
            piece = (document, at // ID_BYTES, ids[at : at + step], tokens)
            if len(piece[2]) == step:
                yield [piece]
            else:
                packer.add(piece)
        if packer.tokens >= POOL_TOKENS:
            while packer.tokens > POOL_TOKENS // 2:
                yield packer.window()
    while packer.tokens:
        yield packer.window()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack every document of ``docs`` into windows of at most ``capacity`` tokens.

    A document is the ids of its whole text followed by ``end_id``; a null or
    empty text is the end id alone. Documents longer than a window are cut at
    multiples of the capacity; other cuts are made only to close a wide gap.
    Repeated rows and null ids are packed like any others, and other columns
    are ignored. An empty table gives no rows.

    One row per piece: the document's id, ``start`` (ids of the document before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` (unique, not gapless) and ``offset`` in it.
    """
    kind = docs.schema[id_column].dataType
    schema = T.StructType(
        [
            T.StructField(id_column, kind),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, id_type = word_encoder(tokenizer_path).encode, None
        first_sequence = TaskContext.get().partitionId() << 40

        def documents():
            nonlocal id_type
            for batch in batches:
                id_type = batch.column(0).type
                for document, text in zip(batch.column(0), batch.column(1)):
                    yield document.as_py(), encode(text.as_py()) + end

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

        rows, held = [], 0
        for number, pieces in enumerate(_windows(documents(), capacity)):
            offset = 0
            for document, start, ids, tokens in pieces:
                length = len(ids) // ID_BYTES
                rows.append((document, start, length, ids, tokens, first_sequence + number, offset))
                offset += length
            held += offset
            if held >= POOL_TOKENS:
                yield table(rows)
                rows, held = [], 0
        if rows:
            yield table(rows)

    return docs.select(id_column, text_column).mapInArrow(pack, schema)
