"""Token ids of many texts by a public word-level BPE tokenizer, each distinct word encoded once.

The tokenizer lower-cases, drops white space and never lets a token cross it, so
the ids of a text are those of its words in a row. Words are cut further where
letters meet digits or punctuation, since no token crosses there either; words
with an apostrophe, ``<`` or rarer characters are left whole, because their
rules look further. The tokenizer itself encodes every word, once per Python
worker; numpy puts the ids of the texts together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cardlake.llm.words import SPACED, Words, text_blocks

#: Words kept per Python worker; when there are more, it starts anew.
KEPT_WORDS = 1_500_000
#: New words given to the tokenizer at once; its results take far more memory than the ids kept of them.
_LEARNED_AT_ONCE = 20_000

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
# Apostrophes (contractions), "<" (special tokens) and lead bytes outside the Latin letters U+00C0 to U+027F.
_WHOLE = np.array([b in (0x27, 0x3C, 0xC2) or b >= 0xCA for b in range(256)])
# In that range: the signs for times and divided by, and a capital whose lower case has a separate dot.
_WHOLE_PAIRS = ((0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0))


def _split(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes inside words where letters meet other characters."""
    whole = _WHOLE[data]
    for a, b in _WHOLE_PAIRS:
        whole[1:] |= (data[:-1] == a) & (data[1:] == b)
    whole = np.flatnonzero(whole)
    letter = _LETTER[data]
    turns = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    word = np.searchsorted(starts, turns, side="right") - 1
    inside = (word >= 0) & (turns > starts[word]) & (turns < ends[word])
    turns, word = turns[inside], word[inside]
    return turns[np.searchsorted(whole, starts[word]) == np.searchsorted(whole, ends[word])]


class Encoder:
    """Encodes texts with a ``tokenizers`` file, keeping the ids of the words it has met."""

    def __init__(self, path: str):
        # Spark runs a task per core already; the tokenizer's own threads would only hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)  # sorted hashes
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        counts, ids = [], [self.ids]
        for first in range(0, len(texts), _LEARNED_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch(texts[first : first + _LEARNED_AT_ONCE], add_special_tokens=False)]
            counts += map(len, found)
            ids.append(np.array([i for x in found for i in x], dtype=np.uint32))
        count = np.array(counts, dtype=np.int64)
        start = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate(ids)
        at = np.searchsorted(self.words, hashes)
        self.words, self.start, self.count = (np.insert(old, at, new) for old, new in (
            (self.words, hashes), (self.start, start), (self.count, count)))

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null is empty."""
        for _, data, offsets in text_blocks(column):
            words = Words(data, offsets, SPACED, fold=False, split=_split)
            order = np.argsort(words.hashes)
            ranked = words.hashes[order]
            new = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
            distinct, one = ranked[new], order[new]
            if len(self.words) + len(distinct) > KEPT_WORDS:
                self.forget()
            at = np.searchsorted(self.words, distinct)
            known = np.append(self.words, np.uint64(0))[at] == distinct
            known &= at < len(self.words)
            if not known.all():
                lost = one[~known]
                self._learn(distinct[~known], [data[a:b].tobytes().decode() for a, b in zip(words.starts[lost], words.ends[lost])])
                at = np.searchsorted(self.words, distinct)
            entry = np.empty(len(order), np.int64)
            entry[order] = at[np.cumsum(new) - 1]
            count = self.count[entry]
            ends = np.append(0, np.cumsum(count))
            ids = self.ids[np.arange(ends[-1]) + np.repeat(self.start[entry] - ends[:-1], count)]
            bounds = ends[words.first]
            for a, b in zip(bounds, bounds[1:]):
                yield ids[a:b]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for this file; it stays for later tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
