"""Removing passages of 200 bytes or more that occur more than once in a corpus.

Comparing all suffixes of a corpus would move far more bytes than it has. So
suffixes are sampled: of every 200 bytes in a row the place whose next 32 bytes
have the smallest hash is an anchor. Equal strings of 200 bytes have their anchor
at the same place, so it is enough to compare the surroundings of anchors
with equal hashes. Surroundings that are equal as a whole are settled by their
hash. The others lie at the ends of repeated passages; their texts are sorted
to the right and, reversed, to the left of the anchor, and the common lengths of
neighbours in both orders give the exact borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.suffix_order import common_length, sorted_order
from ledgerline.session import fresh_run_dir

LENGTH = 200
ANCHOR = 32
#: Places in a row of which one is an anchor.
SPREAD = LENGTH - ANCHOR + 1
#: Different surroundings of one anchor that one task sorts together, about 50 MB; beyond that Spark compares string by string.
SORTED_TOGETHER = 100_000
#: Strings that are compared at a time when borders are looked for.
CELLS = 1_000_000
#: Surroundings of small groups that are handled together, about.
AT_ONCE = 5_000
_PLACE = np.uint64((1 << 22) - 1)
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(ANCHOR.bit_length() - 1)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def anchor_hashes(data: bytes) -> np.ndarray:
    """The hash of every ``ANCHOR`` bytes in a row, by joining the hashes of halves."""
    part = np.frombuffer(data, np.uint8).astype(np.uint64)
    for step, factor in enumerate(_FACTORS):
        part = part[: -(1 << step)] * factor + part[1 << step :]
    return _mix(part)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's anchors, ascending, and their hashes."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = anchor_hashes(data)
    place = np.arange(len(hashes), dtype=np.uint64)
    least, size = (hashes & ~_PLACE) | (place & _PLACE), 1
    while size * 2 <= SPREAD:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    least = np.minimum(least[: len(hashes) - SPREAD + 1], least[SPREAD - size :])
    first = place[: len(least)]
    found = np.unique(first + ((least - first) & _PLACE)).astype(np.int64)
    return found, hashes[found].view(np.int64)


def around(data: bytes, place: int) -> tuple[int, int]:
    """What the 200-byte strings with this anchor can reach: its surroundings."""
    return max(0, place - SPREAD + 1), min(len(data), place + LENGTH)


def borders(texts: list[tuple[bytes, bytes]], starts: list[int]) -> list[tuple[int, int] | None]:
    """For texts ``(before, after)`` around anchors: how far each is repeated to the left and right.

    Texts of one anchor stand together, from each place in ``starts`` on. A string of
    200 bytes that starts ``back`` bytes before the anchor is repeated when another
    text has the same last ``back`` bytes before it and the same rest after it.
    Texts that agree so far are neighbours in sorted order. So for every ``back``
    each order is cut where neighbours have less in common, and texts that are
    together in both orders repeat the string.
    """
    orders, common, most = [], [], np.zeros(len(texts), int)
    for side in ([before[::-1] for before, _ in texts], [after for _, after in texts]):
        order = [first + i for first, last in pairwise([*starts, len(texts)]) for i in sorted_order(side[first:last])]
        steps = np.array([common_length(side[i], side[j]) for i, j in pairwise(order)], int)
        steps[np.array(starts[1:], int) - 1] = -1
        orders.append(np.array(order))
        common.append(steps)
        most[order] += np.maximum(np.append(steps, -1), np.append(-1, steps))
    # Others have too little in common even with their neighbours.
    likely = most >= LENGTH
    n, number = int(likely.sum()), np.cumsum(likely) - 1
    if not n:
        return [None] * len(texts)
    for side, order in enumerate(orders):
        places = np.flatnonzero(likely[order])
        orders[side] = number[order[places]]
        common[side] = np.minimum.reduceat(common[side][: places[-1]], places[:-1])

    def together(side: int, least: np.ndarray) -> np.ndarray:
        """For every length in ``least``, a number for each text that those with so much in common share."""
        numbers = np.zeros((len(least), n), int)
        numbers[:, orders[side][1:]] = np.cumsum(common[side] < least[:, None], axis=1)
        return numbers

    farthest, nearest = np.full(n, -1), np.full(n, LENGTH)
    step = max(1, CELLS // n)
    for low in range(0, SPREAD, step):
        back = np.arange(low, min(SPREAD, low + step))
        strings = together(0, back) * n + together(1, LENGTH - back)
        order = np.argsort(strings, axis=1)
        ordered = np.take_along_axis(strings, order, 1)
        row, place = np.nonzero(ordered[:, 1:] == ordered[:, :-1])
        for found in (order[row, place], order[row, place + 1]):
            np.maximum.at(farthest, found, back[row])
            np.minimum.at(nearest, found, back[row])
    reach = [(left, LENGTH - right) if left >= 0 else None for left, right in zip(farthest.tolist(), nearest.tolist())]
    return [reach[i] if known else None for i, known in zip(number.tolist(), likely.tolist())]


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside all ``spans``, and the maximal runs that went."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    kept, done = [], 0
    for start, end in runs:
        kept.append(data[done:start])
        done = end
    return b"".join(kept) + data[done:], runs


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor: its hash and place, and the hash and extent of its surroundings. Spark gives all workers one hash seed."""
    for batch in batches:
        columns = [[np.empty(0, np.int64)] for _ in range(6)]
        for text, values in zip(batch.column(0), batch.column(1).to_numpy()):
            data = text.as_py().encode()
            places, hashes = anchors(data)
            if len(places):
                reach = [around(data, place) for place in places.tolist()]
                contexts = [hash((place - start, data[start:end])) for place, (start, end) in zip(places.tolist(), reach)]
                starts, ends = np.array(reach).T
                for column, value in zip(columns, (hashes, np.array(contexts), np.full(len(places), values), places, starts, ends)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["anchor", "context", "document", "place", "start", "end"])


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text before and after each listed anchor of a document, and the settled run that it lies in."""
    for batch in batches:
        for text, document, listed, settled in zip(*batch.columns):
            data, rows = text.as_py().encode(), listed.as_py()
            _, runs = remove_spans(b"", [(s["start"], s["end"]) for s in settled.as_py() or ()])
            for row in rows:
                place = row["place"]
                start, end = around(data, place)
                row |= {"document": document.as_py(), "before": data[start:place], "after": data[place:end]}
                row["run_start"], row["run_end"] = next(((a, b) for a, b in runs if a <= place < b), (place, place))
            yield pa.RecordBatch.from_pylist(rows, _CONTEXTS)


_CONTEXTS = pa.schema(
    [(name, pa.int64()) for name in ("anchor", "document", "place", "run_start", "run_end")]
    + [("alone", pa.bool_()), ("before", pa.binary()), ("after", pa.binary())]
)


def _sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated spans around anchors whose surroundings differ, from rows in the order of anchors."""
    anchor, held, starts = None, [], []

    def spans() -> pa.RecordBatch:
        found = zip(held, borders([(before, after) for *_, before, after in held], starts) if held else ())
        rows = [(document, place - f[0], place + f[1]) for (document, place, alone, *_), f in found if f and alone]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], names=["document", "start", "end"])

    for batch in batches:
        for key, *row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "document", "place", "alone", "before", "after"))):
            if key != anchor:
                if len(held) >= AT_ONCE:
                    yield spans()
                    held, starts = [], []
                anchor = key
                starts.append(len(held))
            held.append(row)
    yield spans()


def _all_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, document and place of every 200-byte string around an anchor, and whether it is not yet known to be repeated."""
    for batch in batches:
        keys, documents, starts, open_ = [], [], [], []
        for row in batch.to_pylist():
            text, first = row["before"] + row["after"], row["place"] - len(row["before"])
            found = [hash(text[i : i + LENGTH]) for i in range(len(text) - LENGTH + 1)]
            keys += found
            documents += [row["document"]] * len(found)
            starts += range(first, first + len(found))
            open_ += [not row["run_start"] <= i <= row["run_end"] - LENGTH for i in range(first, first + len(found))]
        columns = [*(pa.array(c, pa.int64()) for c in (keys, documents, starts)), pa.array(open_, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, names=["string", "document", "start", "open"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the bytes that lie in a repeated 200-byte string.

    A string is repeated when it also starts anywhere else, in the same document
    or another; all its occurrences go, and overlapping ones count. Texts are taken
    as UTF-8, and a null text as empty. Rows that repeat an id and text are two
    documents with the same text. Other columns are ignored; an empty table gives no rows.

    Returns the id, ``n_bytes``, ``removed`` (runs of ``start`` and ``end``) and
    ``kept``, the remaining bytes in one piece.
    """
    spark, folder = docs.sparkSession, fresh_run_dir(docs.sparkSession, "repeated_passages")
    texts = docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("document", F.xxhash64(id_column, "text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    listed = texts.select("text", "document").mapInArrow(_list_anchors, "anchor long, context long, document long, place long, start long, end long")
    anchor, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    marked = (
        listed.withColumn("in_anchor", F.count("*").over(anchor))
        .where("in_anchor > 1")
        .withColumns({"copies": F.count("*").over(same), "number": F.row_number().over(same.orderBy("document", "place"))})
        .withColumn("contexts", F.sum((F.col("number") == 1).cast("int")).over(anchor))
    )
    marked = stored(marked.where("copies > 1 OR contexts > 1"), "anchors")
    settled = marked.where(f"copies > 1 AND end - start >= {LENGTH}").select("document", "start", "end")

    different = marked.where("contexts > 1 AND number = 1")
    wanted = different.groupBy("document").agg(F.collect_list(F.struct("anchor", "place", (F.col("copies") == 1).alias("alone"))).alias("listed"))
    runs = settled.groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("settled"))
    sources = texts.join(wanted.join(runs, "document", "left"), "document").select("text", "document", "listed", "settled")
    kinds = "anchor long, document long, place long, run_start long, run_end long, alone boolean, before binary, after binary"
    contexts = stored(sources.mapInArrow(_cut_contexts, kinds), "contexts")
    large = different.where(f"contexts > {SORTED_TOGETHER}").select("anchor").distinct()

    ordered = contexts.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    at_ends = ordered.mapInArrow(_sort_contexts, "document long, start long, end long")
    strings = contexts.join(large, "anchor", "left_semi").mapInArrow(_all_strings, "string long, document long, start long, open boolean")
    places = strings.distinct()
    repeated = places.groupBy("string").count().where("count > 1").select("string")
    in_large = places.where("open").join(repeated, "string").groupBy("document", "start").count().select("document", "start", (F.col("start") + LENGTH).alias("end"))

    spans = settled.union(at_ends).union(in_large).groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    run = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType(
        [T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("removed", run), T.StructField("kept", T.BinaryType())]
    )
    arrow_run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, listed in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                rest, runs = remove_spans(data, [(s["start"], s["end"]) for s in listed.as_py() or ()])
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(rest)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, arrow_run), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return texts.join(spans, "document", "left").select(id_column, "text", "spans").mapInArrow(remove, schema)
