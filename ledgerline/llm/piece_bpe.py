"""SentencePiece BPE in vectorised merge rounds, and decoding.

New words of many texts are encoded together. Their characters lie in one flat
array of symbols. A round finds the best pair of every word, joins all its
occurrences from the left, and closes the gaps; words without a pair left are
done. Python workers keep the ids of words they have met.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

#: What the model's files write for a space.
SPACE = "▁"
#: How texts are cut into words; a model that has pieces across such a cut takes whole texts as words.
WORD, WHOLE = r" *[^ ]+| +", r"(?s).+"
MAX_CACHED_WORDS = 400_000
MAX_CACHED_LENGTH = 48
#: Characters of text that are cut into words at a time.
STEP = 1 << 19
#: Bytes of text whose ids are returned together.
BATCH_BYTES = 4 << 20
NEXT_WORD = re.compile(r"(?<=[^ ]) ")


class PieceModel:
    """The pieces of a BPE model file that takes texts as they are, with a space put in front."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size, self.end = len(model), model.eos_id()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(self.size)]
        self.bytes_at = model.piece_to_id("<0x00>")
        pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in range(self.size) if not special[i] and not model.is_byte(i)}
        #: What each id stands for in a decoded text.
        self.surfaces = [b""] * self.size
        for piece, i in pieces.items():
            self.surfaces[i] = piece.encode()
        self.surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte in range(256):
            self.surfaces[self.bytes_at + byte] = bytes((byte,))
        self.words = re.compile(WORD if all(map(re.compile(WORD).fullmatch, pieces)) else WHOLE).findall

        # The rank of every piece, the best first, and of no piece at the end. Pieces of equal score share a rank.
        _, ranks, holders = np.unique([-model.get_score(i) for i in range(self.size)], return_inverse=True, return_counts=True)
        self.none = len(holders)
        self.ranks = np.append(ranks, self.none).astype(np.int32)
        self.shared = np.append(holders > 1, False)
        #: The id of every character; those without one are numbered after all pieces.
        self.characters = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        joins = {
            pieces[piece[:k]] << 32 | pieces[piece[k:]]: i
            for piece, i in pieces.items()
            for k in range(1, len(piece))
            if piece[:k] in pieces and piece[k:] in pieces
        }
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[pair] for pair in self.pairs.tolist()], np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space that encoding puts in front."""
        data = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if self.surfaces[i]), self.bytes_at)
        if not self.bytes_at <= first < self.bytes_at + 256:
            data = data.removeprefix(b" ")
        return data.decode(errors="replace-each")

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or the number of pieces if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.joined[at], self.size)

    def _packed(self, symbols: np.ndarray) -> bytes:
        """Symbols as ids; a character without a piece becomes its UTF-8 bytes."""
        ids: list[int] = []
        for symbol in symbols.tolist():
            ids += [symbol] if symbol < self.size else [self.bytes_at + byte for byte in chr(symbol - self.size).encode()]
        return np.array(ids, np.int32).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of every word; no word may be empty."""
        found = [b""] * len(words)
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        sizes, open_words = np.fromiter(map(len, words), np.int64, len(words)), np.arange(len(words))
        pieces = self._join(symbols, np.append(symbols[1:], -1))
        while len(open_words):
            ends = np.cumsum(sizes)
            pieces[ends - 1] = self.size
            ranks = self.ranks[pieces]
            least = np.minimum.reduceat(ranks, ends - sizes)
            done = least == self.none
            if done.any():
                going = np.repeat(done, sizes)
                final = symbols[going]
                packed, strange = final.tobytes(), final >= self.size
                stops = np.cumsum(sizes[done])
                for word, start, stop in zip(open_words[done].tolist(), (stops - sizes[done]).tolist(), stops.tolist()):
                    found[word] = packed[4 * start : 4 * stop]
                if strange.any():
                    for k in np.unique(np.searchsorted(stops, np.flatnonzero(strange), "right")).tolist():
                        word = open_words[done][k]
                        found[word] = self._packed(np.frombuffer(found[word], np.int32))
                symbols, pieces, ranks = symbols[~going], pieces[~going], ranks[~going]
                sizes, open_words, least = sizes[~done], open_words[~done], least[~done]
            chosen = np.flatnonzero(ranks == np.repeat(least, sizes))
            if not len(chosen):
                continue
            # Of pairs that overlap in a row, every second one is free when the left ones go first.
            first = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            chosen = chosen[(chosen - np.repeat(chosen[first], np.diff(first, append=len(chosen)))) % 2 == 0]
            word = np.searchsorted(np.cumsum(sizes), chosen, "right")
            # A join can open a pair of the same rank further left when pieces share it, so those are joined one by one.
            alone = ~self.shared[least[word]] | (np.diff(word, prepend=-1) != 0)
            chosen, word = chosen[alone], word[alone]
            symbols[chosen] = pieces[chosen]
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            symbols, pieces = symbols[kept], pieces[kept]
            sizes = sizes - np.bincount(word, minlength=len(sizes))
            at = chosen - np.arange(len(chosen))
            at = np.concatenate([at, at[at > 0] - 1])
            pieces[at] = self._join(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
        return found


class TextEncoder:
    """Encodes texts word by word; the new words of many texts together."""

    def __init__(self, path: str):
        self.model = PieceModel(path)
        self.known: dict[str, bytes] = {}
        spaces = self.model.encode_words([" " * n for n in range(1, 65)])
        #: The longest piece of spaces, if a long run of spaces begins with a row of these.
        self.widest = next((n for n in range(32, 1, -1) if len(spaces[n - 1]) == 4 and spaces[2 * n - 1] == 2 * spaces[n - 1]), 0)

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, stretch by stretch."""
        start = 0
        while start < len(text):
            cut = NEXT_WORD.search(text, start + STEP)
            end = cut.start() if cut else len(text)
            words = self.model.words(text, start, end)
            yield list(self._without_long_runs(words)) if self.widest and " " * 3 * self.widest in text else words
            start = end

    def _without_long_runs(self, words: list[str]) -> Iterator[str]:
        """Words whose long runs of leading spaces, which would take a round for each space, are cut off in pieces."""
        for word in words:
            spaces = len(word) - len(word.lstrip(" "))
            for _ in range(spaces // self.widest - 2):
                yield " " * self.widest
                word = word[self.widest :]
            yield word

    def _packed(self, words: list[list[str]]) -> list[bytes]:
        """The packed ids of every list of words."""
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > MAX_CACHED_WORDS:
            self.known, new = {}, set().union(*words)
        if new:
            self.known.update(zip(new, self.model.encode_words(list(new))))
        packed = [b"".join(map(self.known.__getitem__, row)) for row in words]
        for word in new:
            if len(word) > MAX_CACHED_LENGTH:
                del self.known[word]
        return packed

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of whole texts, each with the end id; a null or empty text has no other."""
        parts: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def flush() -> None:
            for (n, _), packed in zip(waiting, self._packed([words for _, words in waiting])):
                parts[n].append(packed)
            waiting.clear()

        for n, text in enumerate(texts):
            for words in self._words(" " + text.replace(SPACE, " ") if text else ""):
                waiting.append((n, words))
                size += len(words)
                if size >= STEP // 8:
                    flush()
                    size = 0
        flush()
        end = np.array([self.model.end], np.int32).tobytes()
        return [np.frombuffer(b"".join(part) + end, np.int32) for part in parts]


def _replace_each(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for every byte that is not UTF-8."""
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("replace-each", _replace_each)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker."""
    return TextEncoder(path)


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of every document and the token ids of its whole text with the end id, as ``ids``.

    Names of control pieces in a text are ordinary text. A null or empty text
    has the end id alone. Repeated rows are encoded alike, other columns are
    ignored, and an empty table gives no rows.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(model_path)
        for batch in batches:
            start = 0
            while start < len(batch):  # a few documents at a time, whose ids together stay small
                size, stop = 0, start
                while stop < len(batch) and size < BATCH_BYTES:
                    size, stop = size + len(batch.column(1)[stop].as_buffer() or b""), stop + 1
                rows = encoder.encode(batch.column(1).slice(start, stop - start).to_pylist())
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), ids], names=schema.names)
                start = stop

    return docs.select(id_column, text_column).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text that its ids stand for in place of the ids.

    Control ids, no ids and null stand for nothing. All other columns are kept.
    """
    others = [c for c in encoded.columns if c not in (ids_column, text_column)]
    schema = T.StructType([*(encoded.schema[c] for c in others), T.StructField(text_column, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = text_encoder(model_path).model.decode
        for batch in batches:
            texts = [decode_ids(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(ids_column, *others).mapInArrow(decode, schema)
