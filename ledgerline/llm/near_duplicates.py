"""Near duplicates: all pairs of documents whose word shingles are 75% alike.

A document is its set of 5-word shingles, and documents with one set are one
member of the join. Sizes are divided into overlapping bands that hold every
pair that can be similar. Within a band the universe of shingles is cut into
segments by hash; two similar sets differ in few shingles, so most of their
segments agree. Each set is indexed under the contents of just so many segments
that a similar partner must meet it in one of them. Which ones is a matter of
cost: segments with a shingle that is rare come first, in one order for all.
Pairs that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.session import fresh_run_dir

SHINGLE = 5
#: Two sets are linked when 100 times their intersection is at least this times their union.
PERCENT = 75
#: The largest size in a size band, as a multiple of the smallest.
BAND_RATIO = 8
#: Up to this size every shingle is a segment of its own.
SMALL_BAND = 48
#: Sets under one key that are paired with each other; in larger groups all meet the first set, see below.
PAIRED = 16
SKETCH_BITS = 4096
#: A shingle is common if it is in this many documents at least and makes up one in ``COMMON`` of all shingles.
COMMON_IN = 8
COMMON = 200_000
#: Shingles that are counted together, and documents in a task that counts, about. In short stretches few shingles are rare enough to be left out.
COUNTED_SHINGLES = 1 << 22
COUNTED_DOCUMENTS = 16_000

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(SHINGLE)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The distinct 64-bit hashes of a text's shingles, ascending.

    A-Z are lower-cased; words are divided by space and code points 9 to 13. A
    text with fewer than 5 words has its whole sequence as one shingle, a text
    without words has none. Spark gives all Python workers one hash seed.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    if len(words) < SHINGLE:
        return _mix((hashes * _FACTORS[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - SHINGLE + 1
    total = hashes[:n] * _FACTORS[0]
    for k in range(1, SHINGLE):
        total += hashes[k : k + n] * _FACTORS[k]
    return np.unique(_mix(total))


def set_key(found: np.ndarray) -> int:
    """One number for a whole set of shingles."""
    return int(_mix(_mix(found + np.uint64(7)).sum(keepdims=True) + np.uint64(len(found)))[0].astype(np.int64))


def parity_sketch(found: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """Which of ``bits`` classes hold an odd number of shingles.

    Two sketches differ in no more bits than their sets have shingles that the
    other lacks, so a pair whose sketches differ too much cannot be similar.
    """
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def bands(size: int) -> Iterator[tuple[int, int]]:
    """The number and largest size of the bands with sets of ``size``; two sets that can be similar share one."""
    number, low = 0, 1
    while low <= size:
        high = low * BAND_RATIO
        if size <= high:
            yield number, high
        number, low = number + 1, high * PERCENT // 100


def most_differences(size: int, largest: int) -> int:
    """Shingles that are in only one of two similar sets, at most, if one has ``size`` and none has over ``largest``."""
    partner = min(largest, size * 100 // PERCENT)
    return (size + partner) * (100 - PERCENT) // (100 + PERCENT)


def _listed_in(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are in a sorted array that is much longer than they are."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def segment_keys(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The keys that a set is indexed under; any similar set has one of them too.

    In a band with ``m`` segments a similar pair agrees on at least ``m`` less
    its differences, of which the set's empty segments are of no use. In an
    order that both share, the first ``differences + 1`` non-empty segments of
    either set then hold a common one. A set whose shingles fall into fewer
    segments than that is indexed under each of its shingles as well.
    """
    keys = []
    usual = _listed_in(common, found)
    for band, largest in bands(len(found)):
        needed = most_differences(len(found), largest) + 1
        salt = np.uint64(2 * band + 1)
        if largest <= SMALL_BAND:
            contents, rare_last = _mix(found + salt), usual
        else:
            segment = found % np.uint64(largest * 45 // 100)
            order = np.argsort(segment, kind="stable")
            starts = np.flatnonzero(np.diff(segment[order], prepend=segment[order[0]] + np.uint64(1)))
            contents = _mix(np.add.reduceat(_mix(found[order] + salt), starts) + segment[order[starts]])
            rare_last = np.logical_and.reduceat(usual[order], starts)
        keys.append(contents[np.lexsort((contents, rare_last))[:needed]])
        if len(contents) < needed:
            keys.append(_mix(found + salt))
    return np.unique(np.concatenate(keys)).view(np.int64) if keys else np.empty(0, np.int64)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles with their counts in one stretch of documents after another, and the size of each stretch under null.

    Shingles below half the share of a common one are left out. Over all
    stretches, a shingle so loses less than half of what makes it common.
    """
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        kept = 2 * COMMON * counts >= size
        columns = [pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(values[kept].view(np.int64))]), pa.array(np.append(size, counts[kept]))]
        return pa.RecordBatch.from_arrays(columns, names=["shingle", "n"])

    for batch in batches:
        for text in batch.column(0):
            held.append(shingles(text.as_py()))
            size += len(held[-1])
            if size >= COUNTED_SHINGLES:
                yield counted()
                held, size = [], 0
    if size:
        yield counted()


def common_shingles(docs: DataFrame, text_column: str) -> np.ndarray:
    """The common shingles of all documents, ascending.

    None is missing, and all make up at least half the share that ``COMMON``
    asks for, so there are never more than twice that many.
    """
    texts = docs.select(text_column).coalesce(max(1, docs.count() // COUNTED_DOCUMENTS))
    counts = texts.mapInArrow(_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_IN)
    # The null row has the number of all shingles, so it comes first, and the limit is beyond the last common one.
    found = counts.orderBy(F.desc("n"), F.asc_nulls_first("shingle")).limit(2 * COMMON + 1).toArrow()
    values, n = found["shingle"].fill_null(0).to_numpy(), found["n"].to_numpy()
    return np.sort(values[1:][2 * COMMON * n[1:] >= n[0]].view(np.uint64)) if len(n) else np.empty(0, np.uint64)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets under one key, from rows in the order of their keys.

    In a group over ``PAIRED`` every set is paired with the first alone, and the
    row keeps the key so that the others can be compared later.
    """
    group, members, first, large = None, [], None, False
    out = ([], [], [])

    def emit(key, a, b):
        for column, value in zip(out, (key, a, b)):
            column.append(value)

    def close():
        if not large:
            for a, b in combinations(members, 2):
                emit(None, a, b)

    for batch in batches:
        keys, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if keys[0] > -(2**63) else 0)) if len(keys) else []
        ends = np.append(starts[1:], len(keys)) if len(keys) else []
        # Runs of one row say nothing, unless they touch the border of a batch.
        useful = (np.asarray(ends) - np.asarray(starts) > 1) if len(keys) else []
        if len(keys):
            useful[0] = useful[-1] = True
        for start, end in zip(np.asarray(starts)[useful].tolist(), np.asarray(ends)[useful].tolist()) if len(keys) else ():
            if keys[start] != group:
                close()
                group, members, first, large = keys[start], [], int(sets[start]), False
            for member in dict.fromkeys(sets[start:end].tolist()):
                if member == first and members or member in members[-1:]:
                    continue
                if large:
                    emit(int(group), first, member)
                    continue
                members.append(member)
                if len(members) > PAIRED:
                    large = True
                    for other in members[1:]:
                        emit(int(group), first, other)
                    members = members[:1]
        if len(out[0]) > 100_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["key", "a", "b"])
            out = ([], [], [])
    close()
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["key", "a", "b"])


def _may_be_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches do not rule out that they are similar."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH_BITS // 8) for c in ("sketch_a", "sketch_b"))
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        kept = np.bitwise_count(one ^ other).sum(1) <= sizes * (100 - PERCENT) // (100 + PERCENT)
        yield batch.select(["a", "b"]).filter(pa.array(kept))


def _may_be_alike_in_detail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same by sketches that have some bits for every shingle; the longer one is folded to the length of the other."""
    for batch in batches:
        kept = []
        for size, one, other in zip((batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()).tolist(), batch.column("detail_a"), batch.column("detail_b")):
            x, y = sorted((np.frombuffer(s.as_py(), np.uint64) for s in (one, other)), key=len)
            for _ in range((len(y) // len(x)).bit_length() - 1):
                y = y[: len(y) // 2] ^ y[len(y) // 2 :]
            kept.append(np.bitwise_count(x ^ y).sum() <= size * (100 - PERCENT) // (100 + PERCENT))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _spanning_pairs(roots: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Positions of pairs that join all components between which a similar pair is likely, one pair for each join.

    The search starts from the largest component. Every set that it reaches is
    compared with those not reached yet, so it soon ends where most are similar.
    """
    components = [part.tolist() for part in np.split(np.argsort(roots, kind="stable"), np.unique(roots, return_counts=True)[1].cumsum()[:-1])]
    owner = np.empty(len(roots), np.int64)
    for number, part in enumerate(components):
        owner[part] = number
    order = sorted(range(len(components)), key=lambda number: -len(components[number]))
    unreached, found = np.ones(len(roots), bool), []
    for start in order:
        if not unreached[components[start][0]]:
            continue
        queue = list(components[start])
        unreached[queue] = False
        others = np.flatnonzero(unreached)
        while queue and len(others):
            i = queue.pop()
            allowed = (sizes[others] + sizes[i]) * (100 - PERCENT) / (100 + PERCENT)
            # So many bits differ, on average, when the allowed number of shingles does.
            expected = SKETCH_BITS / 2 * -np.expm1(-2 * allowed / SKETCH_BITS)
            near = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(1) <= expected]
            if len(near):
                joined, first = np.unique(owner[near], return_index=True)
                found += [(i, j) for j in near[first].tolist()]
                for number in joined.tolist():
                    queue += components[number]
                    unreached[components[number]] = False
                others = others[unreached[others]]
    return np.array(found, np.int64).reshape(-1, 2)


def _possible_pairs(roots: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Positions of all pairs from different components whose sketches do not rule out that they are similar."""
    values, counts = np.unique(roots, return_counts=True)
    found = [np.empty((0, 2), np.int64)]
    for i in np.flatnonzero(roots != values[counts.argmax()]):
        allowed = (sizes + sizes[i]) * (100 - PERCENT) // (100 + PERCENT)
        near = np.flatnonzero((roots != roots[i]) & (np.bitwise_count(sketches ^ sketches[i]).sum(1) <= allowed))
        found.append(np.stack([near, np.full(len(near), i)], 1))
    return np.concatenate(found)


def _between_components(choose: Callable[..., np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs that ``choose`` finds in every group of sets under one key, from rows in the order of keys."""

    def pairs(held: list[tuple]) -> pa.RecordBatch:
        _, sets, roots, sizes, sketches = zip(*held)
        sets, roots, sizes = (np.array(c, np.int64) for c in (sets, roots, sizes))
        chosen = choose(roots, sizes, np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, SKETCH_BITS // 64))
        a, b = np.unique(np.sort(sets[chosen], 1), axis=0).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != group:
                    if held:
                        yield pairs(held)
                    group, held = row[0], []
                held.append(row)
        if held:
            yield pairs(held)

    return grouped


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar, from rows with the shingles of both."""
    for batch in batches:
        kept = []
        for one, other in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (one, other))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            kept.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _linked_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id, ``document``, ``n_shingles`` and ``root`` of every row; linked rows share a root, and without words it is null.

    ``document`` is a hash of id and text, since ids may be null or repeated.
    """
    spark, folder = docs.sparkSession, fresh_run_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select(id_column, text_column, F.xxhash64(id_column, text_column).alias("document"))
    common = common_shingles(docs, text_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch.column(1)]
            keys = [set_key(f) if len(f) else None for f in found]
            sketches = pa.array([parity_sketch(f) for f in found], pa.binary())
            columns = [batch.column(0), batch.column(2), pa.array(map(len, found), pa.int64()), pa.array(keys, pa.int64()), sketches]
            yield pa.RecordBatch.from_arrays(columns, names=measured.names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies in one task are indexed once
        for batch in batches:
            keys, sets = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column(1):
                found = shingles(text.as_py())
                if len(found) and (own := set_key(found)) not in seen:
                    if len(seen) < 1_000_000:
                        seen.add(own)
                    keys.append(segment_keys(found, common))
                    sets.append(np.full(len(keys[-1]), own))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (keys, sets)], names=["key", "set"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch.column(1)]
            details = [parity_sketch(f, max(SKETCH_BITS, 1 << (4 * len(f)).bit_length())) for f in found]
            columns = [pa.array(map(len, found), pa.int64()), pa.array(details, pa.binary()), pa.array([f.tobytes() for f in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["set", "size", "detail", "shingles"])

    measured = T.StructType(
        [
            T.StructField(id_column, docs.schema[id_column].dataType),
            T.StructField("document", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set", T.LongType()),
            T.StructField("sketch", T.BinaryType()),
        ]
    )

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = stored(texts.mapInArrow(measure, measured), "members")
    keyed = texts.mapInArrow(index, "key long, set long").repartition("key").sortWithinPartitions("key", "set")
    met = stored(keyed.mapInArrow(_meetings, "key long, a long, b long").distinct(), "met")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones of distinct ``pairs``. Whole sets move only for pairs that two sketches, a short and a long one, leave over."""

        def joined(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
            side = lambda c: sets.select(F.col("set").alias(c), *(F.col(column).alias(f"{column}_{c}") for column in columns))
            return pairs.join(side("a"), "a").join(side("b"), "b")

        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        short = members.join(wanted, "set").groupBy("set").agg(F.first("sketch").alias("sketch"), F.first("n_shingles").alias("size"))
        pairs = stored(joined(pairs, short, "sketch", "size").mapInArrow(_may_be_alike, "a long, b long"), f"{name}_likely")

        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        named = members.join(wanted, "set").groupBy("set").agg(F.min("document").alias("document"))
        found = texts.join(named, "document").select("set", text_column).dropDuplicates(["set"])
        sets = stored(found.mapInArrow(contents, "set long, size long, detail binary, shingles binary"), f"{name}_sets")
        pairs = stored(joined(pairs, sets, "detail", "size").mapInArrow(_may_be_alike_in_detail, "a long, b long"), f"{name}_probable")
        return stored(joined(pairs, sets, "shingles").mapInArrow(_alike, "a long, b long"), name)

    links = compared(met.select("a", "b").distinct(), "links")
    roots = connected_components(links, f"{folder}/first")

    # In large groups only links to the first set are known so far. One likely pair
    # for each two components there joins nearly all that belong together; then
    # every pair that is still apart and may be similar is compared.
    large = met.where("key IS NOT NULL").select("key", F.explode(F.array("a", "b")).alias("set")).distinct()
    placed = members.groupBy("set").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    within = stored(large.join(placed, "set"), "large_groups")
    for name, choose in (("likely", _spanning_pairs), ("possible", _possible_pairs)):
        rooted = within.join(roots.withColumnRenamed("node", "set"), "set", "left")
        ordered = rooted.select("key", "set", F.coalesce("root", "set").alias("root"), "size", "sketch").repartition("key").sortWithinPartitions("key", "set")
        apart = stored(ordered.mapInArrow(_between_components(choose), "a long, b long").distinct(), name)
        if not apart.isEmpty():
            links = links.union(compared(apart, f"{name}_links"))
            roots = connected_components(links, f"{folder}/{name}_components")

    linked = members.join(roots.withColumnRenamed("node", "set"), "set", "left")
    return linked.select(id_column, "document", "n_shingles", F.coalesce("root", "set").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The number of shingles of every document and its group of near duplicates.

    ``component_id`` is the smallest id that the document is linked with, over
    any number of links, or its own. Documents without words are linked with
    nothing. Repeated rows are in one group; a null id never names a group unless
    the group has no other. Other columns are ignored; an empty table gives no rows.
    """
    grouped = _linked_documents(docs, id_column, text_column)
    least = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min(id_column).alias("component_id"))
    return grouped.join(least, "root", "left").select(id_column, "n_shingles", F.coalesce("component_id", id_column).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    A null id counts as the largest. Rows that repeat the id and text of the
    document that stays are the same document and stay too.
    """
    grouped = _linked_documents(docs, id_column, text_column)
    order = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), "document")
    first = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min(order)["document"].alias("first"))
    dropped = grouped.join(first, "root").where("document <> first").select("document")
    return docs.join(dropped, F.xxhash64(docs[id_column], docs[text_column]) == dropped["document"], "left_anti").select(docs.columns)
