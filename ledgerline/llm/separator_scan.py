"""Token counts of the documents in flat token files that have no index.

A file is one long run of token ids with a separator after each document.
Blocks of it are searched side by side: a first pass counts the separators of
every block and notes the last one, a running sum over those few numbers tells
each block how many documents began before it and where its first one starts,
and a second pass lists the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.files import read_part

#: Tokens that one search reads at a time.
BLOCK_TOKENS = 1 << 21


def _separators(path: str, first: int, tokens: int, separator: int, kind: np.dtype) -> np.ndarray:
    """Positions in the file of the separators in one block."""
    data = read_part(path, first * kind.itemsize, tokens * kind.itemsize)
    return first + np.flatnonzero(np.frombuffer(data, kind) == separator)


def count_document_tokens(files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in ``files`` (``path``, ``tokens``).

    Returns ``path``, ``document`` (its number in the file, from 0), ``start``
    and ``n_tokens``, both without the separator, and ``ended``: false for tokens
    after the last separator of a file. Two separators in a row hold an empty
    document. Files without tokens give no rows. Other columns of ``files`` are
    ignored; a path must occur once.
    """
    kind = np.dtype(dtype)
    size = F.lit(block_tokens)
    blocks = (
        files.where("tokens > 0")
        .select("path", "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / size))).alias("block"))
        .select("path", (F.col("block") * size).alias("first"), F.least(size, F.col("tokens") - F.col("block") * size).alias("size"), "tokens")
        .repartition("path", "first")
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_separators(r["path"], r["first"], r["size"], separator, kind) for r in batch.to_pylist()]
            counts, last = pa.array([len(f) for f in found], pa.int64()), pa.array([int(f[-1]) if len(f) else None for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts, last], names=[*batch.schema.names, "separators", "last"])

    summary = blocks.mapInArrow(summarise, "path string, first long, size long, tokens long, separators long, last long")
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = summary.select(
        "path", "first", "size", "tokens",
        F.coalesce(F.sum("separators").over(earlier), F.lit(0)).alias("document"),
        (F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.lit(-1)) + 1).alias("begin"),
    )

    def list_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ends = _separators(r["path"], r["first"], r["size"], separator, kind)
                starts = np.concatenate([[r["begin"]], ends + 1]).astype(np.int64)
                open_end = r["first"] + r["size"] == r["tokens"] > starts[-1]
                if open_end:
                    ends = np.append(ends, r["tokens"])
                starts = starts[: len(ends)]
                ended = np.ones(len(ends), bool)
                ended[len(ends) - open_end :] = False
                columns = [pa.array([r["path"]] * len(ends), pa.string()), r["document"] + np.arange(len(ends)), starts, ends - starts, ended]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["path", "document", "start", "n_tokens", "ended"])

    spread = stitched.repartition("path", "first")
    return spread.mapInArrow(list_documents, "path string, document long, start long, n_tokens long, ended boolean")
