"""Word boundaries and word hashes of many texts at once, in numpy.

The texts of an Arrow batch lie in one UTF-8 buffer. Word boundaries are found
with a byte table and every word gets a 64-bit polynomial hash from one running
sum over the buffer, so no Python object is made per word. Both word rules used
here separate words at ASCII characters only, which makes a byte table exact
for UTF-8. Letters A-Z count as a-z.

Hashes stand for words: two different words share one with a chance of about
2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19
#: Texts copied out of a record batch at once.
ROWS_AT_ONCE = 1024

_MULTIPLIER = 0x9E3779B97F4A7C1B  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but blanks, tabs and line ends.
SPACED = _byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
LETTERED = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@lru_cache(maxsize=2)
def _byte_codes(fold: bool) -> np.ndarray:
    codes = np.random.default_rng(20250301).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n, kept for the next block."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits, one to one."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, bytes, offsets)`` of runs of whole texts; a null text is empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        for start in range(0, len(chunk), ROWS_AT_ONCE):  # so that only few texts are copied at a time
            part = chunk.slice(start, ROWS_AT_ONCE).cast(pa.large_string()).fill_null("")
            _, offsets, data = part.buffers()
            offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
            data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
            row = 0
            while row < len(part):
                stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
                stop = min(len(part), max(stop, row + 1))
                yield first + row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
                row = stop
            first += len(part)


class Words:
    """The words of one block: byte ``starts`` and ``ends``, ``hashes``, and ``first``, each text's first word (one entry more than texts).

    ``fold=False`` tells capitals apart; ``split(data, starts, ends)`` may name bytes inside words where another word begins.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray, fold: bool = True, split=None):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = table[data]
        edge = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        edge[cuts] = inside[cuts + 1]  # a word ends with its text
        last[cuts] = inside[cuts]
        self.starts = np.flatnonzero(edge)
        self.ends = np.flatnonzero(last)
        if split is not None and len(self.starts):
            more = split(data, self.starts, self.ends)
            self.starts = np.sort(np.concatenate([self.starts, more]))
            self.ends = np.sort(np.concatenate([self.ends, more]))
        self.first = np.searchsorted(self.starts, offsets)
        self._total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_codes(fold)[data] * _powers(_MULTIPLIER, len(data)), out=self._total[1:])
        self.hashes = self.spans(self.starts, self.ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of the block; equal bytes have equal hashes."""
        sums = self._total[ends] - self._total[starts]
        return mixed(sums * _powers(_INVERSE, len(self._total))[starts])

    def prefixes(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes."""
        return self.spans(self.starts, np.minimum(self.starts + size, self.ends))

    def suffixes(self, size: int) -> np.ndarray:
        """Hash of each word's last ``size`` bytes."""
        return self.spans(np.maximum(self.ends - size, self.starts), self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words (``len(hashes) - n + 1`` of them)."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(0x2545F4914F6CDD1D) + hashes[k : k + size]
    return mixed(total)
