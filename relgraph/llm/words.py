"""Word hashes of many texts at once, as NumPy arrays over Arrow string columns.

A word is a run of bytes other than space and the five ASCII controls 9 to 13,
which UTF-8 never uses inside a longer character, so texts are cut on their raw
bytes. A batch is worked through in slices of a few megabytes; only a single
longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_MUL = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MUL)
_SEEDS = (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


class TextSlice:
    """Words of consecutive texts: byte spans, hashes and the first word of each text."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, lower: bool = False, spaces: np.ndarray = IS_SPACE):
        self.first = first  # row of the batch that the slice begins with
        self.data = data
        self.offsets = offsets  # byte offsets of the texts, one more than texts
        space = spaces[data]
        begins = ~space
        begins[1:] &= space[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = ~space[heads]
        ends = ~space
        ends[:-1] &= space[1:]
        tails = heads[1:] - 1
        ends[tails] = ~space[tails]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.word_at = np.searchsorted(self.starts, offsets)  # first word of each text
        self._lower = lower
        self._space = space

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> np.ndarray:
        """The texts' bytes as words compare them: in lower case, if that was asked for."""
        return LOWER[self.data] if self._lower else self.data

    def hashes(self, which: int = 0) -> np.ndarray:
        """A 64-bit hash per word; ``which`` 0 or 1 picks one of two independent functions."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        data = self.lowered()[~self._space]
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(data)) - np.repeat(first, lengths)
        values = _BYTE_VALUES[data] * _powers(_SEEDS[which] | np.uint64(1), int(lengths.max()))[place]
        return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64) * _MUL)


def runs(hashes: np.ndarray, k: int, which: int = 0) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, across text borders too."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out *= _SEEDS[1 - which]
        out += hashes[i : i + n]
    return mix(out)


def slices(texts: pa.Array, lower: bool = False, spaces: np.ndarray = IS_SPACE) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``SLICE_BYTES``; a null is an empty text.

    ``spaces`` tells for each byte value whether it parts words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        to = min(max(to, row + 1), len(texts))
        yield TextSlice(row, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row], lower, spaces)
        row = to
