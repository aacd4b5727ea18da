"""Token ids of whole texts from a word-end BPE tokenizer file.

The tokenizer drops white space and never joins characters across it, so the
ids of a text are the ids of its space-separated words in order. Each Python
worker keeps the ids of words it has met, which is many times faster than
running the tokenizer over every text again.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 60_000
MAX_CACHED_STEMS = 600_000
MAX_CACHED_LENGTH = 64
#: Lower-case letters and the marks after them, which the tokenizer always splits.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?%$#*&|]*)")


class WordEncoder(dict):
    """Maps a word to its ids, packed as little-endian integers of ``dtype``."""

    def __init__(self, path: str, dtype: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.dtype = dtype
        self.stems: dict[str, bytes] = {"": b""}

    def _packed(self, stem: str) -> bytes:
        packed = self.stems.get(stem)
        if packed is None:
            packed = np.array(self.tokenizer.encode(stem, add_special_tokens=False).ids, self.dtype).tobytes()
            if len(self.stems) >= MAX_CACHED_STEMS:
                self.stems = {"": b""}
            if len(stem) <= MAX_CACHED_LENGTH:
                self.stems[stem] = packed
        return packed

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word.lower())
        packed = self._packed(plain[1]) + self._packed(plain[2]) if plain else self._packed(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_LENGTH:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; nothing for a null text."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str, dtype: str = "<u4") -> WordEncoder:
    """One encoder per Python worker and kind of output."""
    return WordEncoder(path, dtype)
