"""Quality rules: plain limits on document statistics, then boosted trees over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.boosting import BoostedTrees, fit_trees

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Rows with a label that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
#: Documents go when the trees give good quality less than this chance.
MIN_CHANCE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees, and whether good quality may only fall with them.
FEATURES = {
    "words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "repeated_lines": -1,
    "repeated_windows": -1,
    "distinct_words": 0,
    "capitals": 0,
    "exclamations": -1,
    "words_per_line": 0,
}
_MIX = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of 8 words that occur twice or more, the first time included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = hashes[:n] * _MIX[0]
    for k in range(1, WINDOW):
        windows += hashes[k : k + n] * _MIX[k]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    change = np.zeros(len(words) + 1, int)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change)[:-1] > 0).sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and the tree features of a whole text; a null text has no words."""
    text = text or ""
    data = text.encode()
    words = data.split()  # at space and code points 9 to 13
    n, in_words = len(words), sum(map(len, words))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    capitals = sum(map(str.isupper, text)) / max(1, len(text))
    counts = [n, len(text) - len(data) + in_words, symbols, repeated_lines, repeats]
    per_word = 1 / max(1, n)
    features = [
        float(n),
        counts[1] * per_word,
        symbols * per_word,
        repeated_lines / max(1, len(lines)),
        repeats * per_word,
        len(set(words)) * per_word,
        capitals,
        data.count(b"!") * per_word,
        n / max(1, len(lines)),
    ]
    return counts, features


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _judge(texts: pa.Array, model: BoostedTrees | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, whether the plain limits fail, and whether the document stays."""
    found = [statistics(text.as_py()) for text in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    failed = base_failed(counts[:, 0], counts[:, 4])
    kept = ~failed
    if model is not None and len(found):
        kept &= model.probability(np.array([f for _, f in found])) >= MIN_CHANCE
    return counts, failed, kept


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows: int = TRAINING_ROWS
) -> BoostedTrees | None:
    """Trees fitted on at most ``rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has the id and ``quality`` (1 good, 0 bad). Without both kinds
    of label there is no model and only the plain limits hold.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(id_column, "quality")
    sample = known.orderBy(F.xxhash64(id_column), id_column, "quality").limit(rows)
    texts = docs.select(id_column, text_column).join(F.broadcast(sample), id_column).select("quality", text_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [statistics(text.as_py())[1] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], names=["quality", "features"])

    measured = texts.mapInArrow(measure, "quality int, features array<double>").orderBy("features", "quality").toPandas()
    if measured["quality"].nunique() < 2:
        return None
    return fit_trees(np.stack(measured["features"]), measured["quality"].to_numpy(float), list(FEATURES.values()))


def judge_documents(docs: DataFrame, model: BoostedTrees | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The statistics of every document and whether it is ``kept``.

    A document fails the plain limits (``base_failed``) with fewer than 20
    words or with more than 30% of its words in repeated windows; null and
    empty texts do. Of the others the trees decide. Repeated rows are judged
    alike, other columns are ignored, and an empty table gives no rows.
    """
    fields = [T.StructField(id_column, docs.schema[id_column].dataType)]
    fields += [T.StructField(name, T.LongType()) for name in COUNTS]
    schema = T.StructType([*fields, T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept = _judge(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T), pa.array(failed), pa.array(kept)], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, model: BoostedTrees | None, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch.column(at), model)[2]))

    return docs.mapInArrow(keep, docs.schema)
