"""Rare spellings of frequent words: words one letter apart, and the form that each most likely stands for.

A single inserted, deleted or replaced letter leaves two thirds of a word as they
are. So words meet in groups that share two thirds of their letters. Each group
is a sorted list, and every word is compared with the words after it: rows
of the edit matrix, of which only the three middle cells matter, stay valid for
the letters that a word shares with the one before it, and all words that share
a beginning which is already more than one edit away are passed over.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_run_dir

#: Latin letters; two signs among them, × and ÷, are taken as letters too.
LETTERS = re.compile("[a-zA-ZÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent a form is at least as its variant.
FACTOR = 5
#: Different words that a task counts before it passes them on.
MAX_COUNTED = 400_000


def lower_ascii(text: str) -> str:
    """A text with the letters A to Z in lower case and all others as they are."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts, for words of enough letters.

    A word is a longest run of Latin letters; upper-case A to Z count as lower-case.
    Null and empty texts have no words, other columns are ignored, and repeated rows count again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            words = [word for word in counts if len(word) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[word] for word in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(LETTERS.findall(lower_ascii(text.as_py() or "")))
                if len(counts) >= MAX_COUNTED:
                    yield table()
                    counts.clear()
        yield table()

    return docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_letters(word: str, size: int, part: int) -> str:
    """A word without its first, middle or last part, laid out for pairs whose shorter word has ``size`` letters.

    If the pair is one edit apart, this is equal for at least one part.
    """
    third = size // 3
    before, after = ((0, size - third), (third, third), (size - third, 0))[part]
    return word[:before] + word[len(word) - after :]


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """The places of all pairs of words in a sorted list that are exactly one edit apart."""
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for i, query in enumerate(words):
        size = len(query)
        # rows[d]: edits between the first d letters of a listed word and the first d - 1, d and d + 1 of the query, up to 2.
        rows = [(2, 0, 1), *[(1, 0, 1)] * size]
        lost = size + 2  # a beginning of this length is too far away
        for j in range(i + 1, len(words)):
            if shared[j] >= lost:
                continue
            lost = size + 2
            word = words[j]
            del rows[shared[j] + 1 :]
            less, same, more = rows[-1]
            for d in range(shared[j], len(word)):
                letter = word[d]
                less = min(less + (not 0 < d <= size or letter != query[d - 1]), same + 1, 2)
                same = min(same + (d >= size or letter != query[d]), more + 1, less + 1, 2)
                more = min(more + (d + 1 >= size or letter != query[d + 1]), same + 1, 2)
                rows.append((less, same, more))
                if less + same + more == 6:
                    lost = d + 1
                    break
            else:
                if abs(size - len(word)) <= 1 and rows[-1][size - len(word) + 1] == 1:
                    yield i, j


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word once for each group that it belongs to: with words as long or longer, and with shorter ones."""
    for batch in batches:
        rows = [
            {"size": size, "part": part, "key": shared_letters(word, size, part), "word": word, "n": n}
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for size in (len(word), len(word) - 1)
            for part in range(3)
        ]
        yield pa.RecordBatch.from_pylist(rows, _GROUPED)


_GROUPED = pa.schema([("size", pa.int32()), ("part", pa.int32()), ("key", pa.string()), ("word", pa.string()), ("n", pa.int64())])
_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word with near words in a group: their number and the most frequent one. Rows come in the order of groups."""
    group: tuple = ()
    words: list[str] = []
    counts: list[int] = []

    def near() -> list[dict]:
        size, part, _ = group
        found: dict[int, list] = {}
        for i, j in near_pairs(words):
            a, b = words[i], words[j]
            # A pair counts where its shorter word fits the group's size, and in its first common group.
            if min(len(a), len(b)) == size and all(shared_letters(a, size, p) != shared_letters(b, size, p) for p in range(part)):
                for this, other in ((i, j), (j, i)):
                    row = found.setdefault(this, [0, (0, "")])
                    row[0] += 1
                    row[1] = min(row[1], (-counts[other], words[other]))
        return [{"word": words[i], "n_near": number, "near": best, "near_n": -n} for i, (number, (n, best)) in found.items()]

    for batch in batches:
        rows: list[dict] = []
        for *key, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            if tuple(key) != group:
                rows += near() if len(words) > 1 else []
                group, words, counts = tuple(key), [], []
            words.append(word)
            counts.append(n)
        yield pa.RecordBatch.from_pylist(rows, _NEAR)
    yield pa.RecordBatch.from_pylist(near() if len(words) > 1 else [], _NEAR)


def group_variants(counts: DataFrame, least_count: int = LEAST_COUNT, factor: int = FACTOR) -> DataFrame:
    """For every frequent enough word of ``counts`` (``word``, ``n``), each listed once: the form that it is a variant of.

    Adds ``n_near`` (words exactly one inserted, deleted or replaced letter away), ``form`` (the most frequent of them,
    the first in code-point order if several are, if it is at least ``factor`` times as frequent; else null), its
    ``form_n``, and ``root``, where the chain of forms ends, which is the word itself if it has none. Words need 3
    letters or more. An empty table gives no rows.
    """
    spark, folder = counts.sparkSession, fresh_run_dir(counts.sparkSession, "spelling_variants")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(counts.where(F.col("n") >= least_count).select("word", "n"), "words")
    grouped = words.mapInArrow(_spread, "size int, part int, key string, word string, n long")
    grouped = grouped.repartition("size", "part", "key").sortWithinPartitions("size", "part", "key", "word")
    near = grouped.mapInArrow(_compare, "word string, n_near long, near string, near_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), "best.near", F.expr("-best.col1").alias("form_n"))
    joined = words.join(best, "word", "left")
    has_form = F.col("form_n") >= factor * F.col("n")
    forms = stored(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(F.when(has_form, F.col(c)).alias(c) for c in ("form", "form_n"))),
        "forms",
    )
    # Every pass doubles the steps taken along the chains, which are short: each step leads to a much more frequent word.
    roots, number, going = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0, True
    while going:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), f"roots-{number}")
        roots, number, going = further.select("word", "root"), number + 1, bool(further.where("next IS NOT NULL").head(1))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
