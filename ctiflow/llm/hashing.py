"""Hashes of words and word runs, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text is taken alone.
CHUNK_BYTES = 500_000

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHash:
    """Hashes of any runs of a sequence, from sums of its weighted items."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, items: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(items):
            n = 2 * len(items) + 1
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, self.base, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, self.inverse, np.uint64)])
        return np.r_[np.uint64(0), np.cumsum(items * self.up[: len(items)])]

    def runs(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        at = self.down[: len(sums)][start]
        return mixed((sums[end] - sums[start]) * at)


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
OF_BYTES, OF_WORDS = RunHash(0x2545F4914F6CDD1D), RunHash(0xD6E8FEB86659FD93)


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A column of texts without nulls, some at a time.

    Gives the first row and the one after the last, the bytes of their texts,
    and where each begins, with the end.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES)) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins, the text it belongs to, and its hash."""
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = np.flatnonzero(word & (np.r_[True, ~word[:-1]] | edge[:-1]))
    ends = np.flatnonzero(word & (np.r_[~word[1:], True] | edge[1:])) + 1
    owner = np.searchsorted(bounds, begins, side="right") - 1
    return begins, owner, OF_BYTES.runs(OF_BYTES.sums(BYTE_CODES[data]), begins, ends)
