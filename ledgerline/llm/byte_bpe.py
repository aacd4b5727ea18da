"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is what BPE makes of a text exactly when every two neighbours
stay apart on their own. So the tokens are the transducer's states: reading the
bytes of a token leads from any token that stays apart from it, and writes its
id. A text has exactly one such path, and so has each of its prefixes. The path
is looked for with the longest tokens first; no place is reached twice.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The split pattern of the tokenizer; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern always begins a new match at a space before a visible character.
CUT = re.compile(r" (?=\S)")
#: Texts in which some space comes before no visible character, for Arrow.
OTHER_SPACES = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
MAX_PAIRS = 400_000
MAX_CACHED_MATCHES = 500_000
MAX_CACHED_CHUNKS = 200_000
MAX_CACHED_LENGTH = 64
#: Bytes of text that are encoded together.
BATCH_BYTES = 8 << 20
BATCH_TEXTS = 1_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Turns the bytes of one match of the pattern into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.unfinished = {token[:i] for token in ranks for i in range(1, len(token))}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        #: Whether a move leads from one token to another, by both ids.
        self.moves: dict[int, bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that the last merge of a token joins; none for a single byte."""
        if token not in self.halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge reaches across the border of two neighbouring tokens.

        The parts at the border are followed back in time: the younger part is
        undone first, and a pair that once met there must not have had a rank
        that comes before the merge which took one of its parts away.
        """
        ranks = self.ranks
        left_gone = right_gone = len(ranks)
        while True:
            rank = ranks.get(left + right)
            if rank is not None and rank < left_gone and rank <= right_gone:
                return False
            old_left, old_right = self._halves(left), self._halves(right)
            if old_left and (not old_right or ranks[left] > ranks[right]):
                left_gone, left = ranks[left], old_left[1]
            elif old_right:
                right_gone, right = ranks[right], old_right[0]
            else:
                return True

    def _move(self, left: int, right: int) -> bool:
        """Finds out whether a move leads from one token to another, and remembers it."""
        if len(self.moves) >= MAX_PAIRS:
            self.moves.clear()
        found = self.moves[left << 32 | right] = self._stay_apart(self.bytes[left], self.bytes[right])
        return found

    def encode(self, data: bytes) -> list[int]:
        ranks, unfinished, moves = self.ranks, self.unfinished, self.moves
        if data in ranks:
            return [ranks[data]]
        ids, begins, size = [], [], len(data)
        begin, end, last = 0, None, None
        while begin < size:
            if end is None:  # no token from here is longer
                end = begin + 1
                while end < size and data[begin:end] in unfinished:
                    end += 1
            while end > begin:
                token = ranks.get(data[begin:end])
                if token is not None:
                    if last is None:
                        break
                    allowed = moves.get(last << 32 | token)
                    if allowed or allowed is None and self._move(last, token):
                        break
                end -= 1
            if end > begin:
                ids.append(token)
                begins.append(begin)
                begin, end, last = end, None, token
            else:  # a dead end: the token before must be shorter
                begin, end = begins.pop(), begin - 1
                ids.pop()
                last = ids[-1] if ids else None
        return ids


class TextEncoder(dict):
    """Maps the part of a text after a cut to its packed ids."""

    def __init__(self, path: str):
        super().__init__()
        self.transducer = Transducer(read_ranks(path))
        self.matches = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode_part(self, part: str) -> bytes:
        packed = b""
        for match in self.matches(part):
            ids = self.known.get(match)
            if ids is None:
                ids = array("i", self.transducer.encode(match.encode())).tobytes()
                if len(self.known) >= MAX_CACHED_MATCHES:
                    self.known.clear()
                if len(match) <= MAX_CACHED_LENGTH:
                    self.known[match] = ids
            packed += ids
        return packed

    def __missing__(self, part: str) -> bytes:
        packed = self.encode_part(" " + part)
        if len(self) >= MAX_CACHED_CHUNKS:
            self.clear()
        if len(part) <= MAX_CACHED_LENGTH:
            self[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        first, *parts = CUT.split(text)
        return self.encode_part(first) + b"".join(map(self.__getitem__, parts))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of whole texts; none for a null or empty text. A part that several texts share is looked up once."""
        texts = texts.fill_null("")
        apart = pc.match_substring_regex(texts, OTHER_SPACES)
        parts = pc.split_pattern(pc.if_else(apart, "", texts), " ")
        starts, words = parts.offsets.to_numpy(), parts.values.dictionary_encode()
        # Before the first part of a text there is no space, so it has an entry of its own.
        firsts = [self.encode(text) for text in pc.if_else(apart, texts, parts.values.take(parts.offsets[:-1])).to_pylist()]
        packed = [*map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), *firsts]
        entries = words.indices.to_numpy().astype(np.int64)
        entries[starts[:-1]] = np.arange(len(packed) - len(texts), len(packed))

        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        lengths = sizes[entries]
        ends = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes)[entries] - ends + lengths, lengths) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(packed), np.int32)[places]
        return pa.ListArray.from_arrays(np.append(0, ends[starts[1:] - 1]).astype(np.int32), ids)


class Utf8Stream:
    """Decodes UTF-8 that arrives in pieces, holding back a character that is not complete."""

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        missing = 0
        for back in range(1, min(4, len(data) + 1)):
            byte = data[-back]
            if byte >= 0xC0:  # the first byte of a character of 2, 3 or 4 bytes
                missing = back if back < 2 + (byte >= 0xE0) + (byte >= 0xF0) else 0
            if byte >= 0xC0 or byte < 0x80:
                break
        cut = len(data) - missing
        self.held = data[cut:]
        return data[:cut].decode(errors="replace")

    def close(self) -> str:
        """What is left of a text that ends inside a character."""
        rest, self.held = self.held, b""
        return rest.decode(errors="replace")


def decode_ids(tokens: list[bytes], ids: list[int], step: int = 4096) -> str:
    stream = Utf8Stream()
    parts = [stream.feed(b"".join(map(tokens.__getitem__, ids[i : i + step]))) for i in range(0, len(ids), step)]
    return "".join(parts) + stream.close()


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker."""
    return TextEncoder(path)


@lru_cache(maxsize=1)
def token_table(path: str) -> list[bytes]:
    """The bytes of every token, by id."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encode_documents(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of every document and the token ids of its whole text, as ``ids``.

    Strings of special tokens are ordinary text. A null or empty text has no
    ids. Repeated rows are encoded alike, other columns are ignored, and an
    empty table gives no rows.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(rank_path)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
            begin = 0
            while begin < len(batch):
                done = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, done + BATCH_BYTES)))
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([part.column(0), encoder.encode_all(part.column(1))], names=schema.names)
                begin = end

    return docs.select(id_column, text_column).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, rank_path: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text that its ids stand for in place of the ids.

    No ids, or null, give an empty text; bytes that are not UTF-8 become the
    replacement character. All other columns are kept.
    """
    others = [c for c in encoded.columns if c not in (ids_column, text_column)]
    schema = T.StructType([*(encoded.schema[c] for c in others), T.StructField(text_column, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_table(rank_path)
        for batch in batches:
            for begin in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(begin, BATCH_TEXTS)
                texts = [decode_ids(tokens, ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in part.column(0)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(ids_column, *others).mapInArrow(decode, schema)
