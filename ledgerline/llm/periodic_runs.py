"""Stretches of a text in which the same words come again and again.

In a stretch with period ``q``, the words that follow a place also follow the
place ``q`` words later. So the suffixes of a text are sorted, and classes of
suffixes are united in the order of falling common lengths. Every class keeps
its places in order. When two places first become neighbours in a class, the
words from the first on repeat as far as their common length reaches, and no
shorter period is possible, since a place between them would be in the class.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A run has at least this many words and this many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words that a run's first place and the place a period later have in common at least.
COMMON = min(max(LEAST_WORDS, LEAST_PERIODS * q) - q for q in range(1, LEAST_WORDS + 1))
#: Words of short documents that are sorted together.
STEP = 1 << 19


def suffix_neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of places that are neighbours in the order of suffixes, and how many words they have in common.

    The last word must occur once. Places are ranked by their first word, then by two, four and so on; only places
    that still share their rank are sorted again. Pairs with fewer than ``COMMON`` words in common are left out.
    """
    order = np.argsort(words, kind="stable")
    new = np.diff(words[order], prepend=-1) != 0
    shared = np.arange(len(words))
    ranks, levels, size = np.zeros(len(words), np.int32), [], 1
    while True:
        ranks[order[shared]] = np.maximum.accumulate(np.where(new, shared, 0))
        levels.append((size, ranks.copy()))
        open_ = ~new  # a place that shares its rank with the one before it or after it
        open_[:-1] |= ~new[1:]
        shared = shared[open_]
        if not len(shared):
            break
        places = order[shared]
        keys = ranks[places].astype(np.int64) << 32 | ranks[places + size]
        sorted_ = np.argsort(keys, kind="stable")
        order[shared] = places[sorted_]
        new = np.diff(keys[sorted_], prepend=-1) != 0
        size *= 2
    first, second = order[:-1], order[1:]
    common = np.zeros(len(first), np.int64)
    alike = np.arange(len(first))
    for size, ranks in levels:
        if size <= COMMON:
            alike = alike[ranks[first[alike]] == ranks[second[alike]]]
    first, second, common = first[alike], second[alike], common[alike]
    for size, ranks in reversed(levels):
        common += size * (ranks[first + common] == ranks[second + common])
    enough = common >= COMMON
    return first[enough], second[enough], common[enough]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, in this order; the last word must occur once.

    A run can't be made longer with the same period, which is its smallest.
    """
    pairs = suffix_neighbours(words)
    falling = np.argsort(-pairs[2], kind="stable")
    parent: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    runs = []

    def root(place: int) -> int:
        while (above := parent.setdefault(place, place)) != place:
            parent[place] = place = parent[above]
        return place

    def meet(first: int, second: int, common: int) -> None:
        period = second - first
        length = common + period
        if length >= LEAST_PERIODS * period and length >= LEAST_WORDS and words[first - 1] != words[second - 1]:
            runs.append((first, length, period))

    for a, b, common in zip(*(column[falling].tolist() for column in pairs)):
        a, b = root(a), root(b)
        few, many = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        parent[a], classes[b] = b, many
        before = -1
        for place, following in zip(few, [*few[1:], len(words)]):
            at = bisect(many, place)
            if at and many[at - 1] != before:
                meet(many[at - 1], place, common)
            if at < len(many) and many[at] < following:
                meet(place, many[at], common)
            many.insert(at, place)
            before = place
    return sorted(runs)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside all repetitions, joined by one space; the first period of a run stays."""
    parts, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        parts += words[done:start]
        done = max(done, end)
    return b" ".join(parts + words[done:])


def _number_words(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers, which differ between texts, with a number of its own after each text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = pa.array([word for text in texts for word in (*text, b"")], pa.binary()).dictionary_encode()
    numbers = flat.indices.to_numpy().astype(np.int64)
    return numbers + np.repeat(np.arange(len(texts)), sizes + 1) * len(flat.dictionary)


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every document, and its text without their repetitions.

    Words are divided by ASCII white space. ``runs`` lists ``start`` (the number
    of the run's first word, from 0), ``length`` and ``period`` in words, in
    this order, and ``collapsed`` holds the words that are left, joined by one
    space. A null or empty text has no runs and an empty rest. Repeated rows are
    treated alike, other columns are ignored, and an empty table gives no rows.
    A document is handled by one task, in some 200 bytes a word.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType(
        [T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())]
    )
    arrow_runs = pa.list_(pa.struct([(name, pa.int64()) for name in run.names]))

    def rows(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, length, period in find_runs(_number_words(texts)):
            text = int(np.searchsorted(starts, start, "right")) - 1
            found[text].append((start - int(starts[text]), length, period))
        listed = pa.array([[dict(zip(run.names, r)) for r in runs] for runs in found], arrow_runs)
        collapsed = pa.array([collapse(text, runs).decode() for text, runs in zip(texts, found)], pa.string())
        return pa.RecordBatch.from_arrays([ids, listed, collapsed], names=schema.names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[list[bytes]] = []
            start = size = 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= STEP or i == len(batch):
                    yield rows(batch.column(0).slice(start, i - start), texts)
                    texts, start, size = [], i, 0

    return docs.select(id_column, text_column).mapInArrow(search, schema)
