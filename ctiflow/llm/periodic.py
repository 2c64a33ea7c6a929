"""Stretches of a text that repeat with a period, such as looping output.

A run is a stretch of words in which the words one period apart are equal, at
least two periods and ``LEAST`` words long, and that no neighbour continues.

A word in a run recurs within it.  So a word that occurs once in a segment of the
text lies in no run and splits the segment; in the parts, other words may now
occur once, and so on until nothing changes.  Prose falls apart quickly.  What
survives is scanned lag by lag: of a run with period q, every q-th word of the
segment hits at least one word with an equal one q later, so a lag needs only
those looked at, and each hit is extended to both sides.

The work on a text of n words grows with n * log(n)^2, whatever its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import ship_code, text_or_empty
from .hashing import chunks, hashed_words

LEAST = 12  # words of the shortest run
PAIRS = 1_000_000  # pairs of words looked at together

RUN_FIELDS = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]
RUNS = T.ArrayType(T.StructType([T.StructField(f.name, T.LongType()) for f in RUN_FIELDS]))

# Stretches are compared by hashes modulo two primes just below 2**31.
PRIMES = (2147483647, 2147483629)
BASE = 1_000_003


def neighbours(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key occurs before and after, with -1 and the length for never."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, after = np.full(len(keys), -1), np.full(len(keys), len(keys))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def surviving(start: np.ndarray, end: np.ndarray, before: np.ndarray, after: np.ndarray) -> list[tuple[int, int]]:
    """The parts of some segments in which every word recurs."""
    # Together, as long as that takes away an eighth of the words each time.
    size = (end - start).sum()
    while True:
        start, end = start[end - start >= LEAST], end[end - start >= LEAST]
        n = end - start
        if n.sum() == 0 or n.sum() > size * 7 // 8:
            break
        size = n.sum()
        at = np.arange(size) + np.repeat(start - np.cumsum(n) + n, n)
        cut = at[(before[at] < np.repeat(start, n)) & (after[at] >= np.repeat(end, n))]
        start, end = np.sort(np.r_[start, cut + 1]), np.sort(np.r_[end, cut])
    # Then one by one, from both ends: a cut costs no more than its smaller part.
    left, found = list(zip(start.tolist(), end.tolist())), []
    while left:
        start, end = left.pop()
        if end - start < LEAST:
            continue
        low, high = start, end - 1
        while low <= high:
            if before[low] < start and after[low] >= end:
                high = low
                break
            if before[high] < start and after[high] >= end:
                low = high
                break
            low, high = low + 1, high - 1
        if low == high and before[low] < start and after[low] >= end:
            left += [(start, low), (low + 1, end)]
        else:
            found.append((start, end))
    return found


class Stretches:
    """Compares stretches of one segment."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime in PRIMES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                step = powers[-1] * BASE % prime
                powers = np.r_[powers, powers * step % prime]
            items = (words % np.uint64(prime)).astype(np.int64) * powers[: len(words)] % prime
            self.sums.append(np.r_[0, np.cumsum(items) % prime])
            self.powers.append(powers)

    def equal(self, at: np.ndarray, lag: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the n words from ``at`` equal those a lag later."""
        same = np.ones(len(at), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            here = (sums[at + n] - sums[at]) % prime * powers[lag] % prime
            same &= here == (sums[at + lag + n] - sums[at + lag]) % prime
        return same

    def reach(self, at: np.ndarray, lag: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on, or before it, equal those a lag later."""
        low, high = np.zeros_like(at), most
        while (low < high).any():
            n = (low + high + 1) // 2
            same = self.equal(at - n if back else at, lag, n)
            low, high = np.where(same, n, low), np.where(same, high, n - 1)
        return low


def shortest(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period; the longest come last."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], runs[:, 1]))]
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]


def scan(words: np.ndarray) -> np.ndarray:
    """The runs of one segment: rows of start, length and smallest period."""
    size = len(words)
    lags = np.arange(1, size // 2 + 1)
    looks = (size - 1) // lags
    total = np.r_[0, np.cumsum(looks)]
    stretches, found, first = None, [np.empty((0, 3), np.int64)], 0
    # Of the run known at each word: its period and where it ends.
    period, until = np.ones(size, np.int64), np.zeros(size, np.int64)
    while first < len(lags):
        # No lag is a multiple of another one looked at together with it.
        last = min(2 * first + 1, len(lags), int(np.searchsorted(total, total[first] + PAIRS)))
        last = max(first + 1, last)
        lag = np.repeat(lags[first:last], looks[first:last])
        at = (np.arange(len(lag)) - np.repeat(total[first:last] - total[first], looks[first:last])) * lag
        first = last
        hit = words[at] == words[at + lag]
        at, lag = at[hit], lag[hit]
        # A run is found again at every multiple of its period.
        new = (at + lag >= until[at]) | (lag % period[at] != 0)
        at, lag = at[new], lag[new]
        if len(at) == 0:
            continue
        stretches = stretches or Stretches(words)
        on = stretches.reach(at, lag, size - at - lag, back=False)
        start = at - stretches.reach(at, lag, at, back=True)
        length = at + on + lag - start
        runs = np.stack([start, length, lag], axis=1)[length >= np.maximum(LEAST, 2 * lag)]
        runs = shortest(runs)
        for begin, n, q in runs.tolist():
            period[begin : begin + n], until[begin : begin + n] = q, begin + n
        found.append(runs)
    return shortest(np.concatenate(found))


def runs_of(words: np.ndarray, owner: np.ndarray, texts: int) -> dict[int, np.ndarray]:
    """The runs of those texts that have any, by start and period."""
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    keys = words ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    found: dict[int, list[np.ndarray]] = {}
    for start, end in surviving(bounds[:-1], bounds[1:], *neighbours(keys)):
        runs = scan(words[start:end])
        if len(runs):
            text = int(owner[start])
            found.setdefault(text, []).append(runs + [start - bounds[text], 0, 0])
    merged = {text: np.concatenate(parts) for text, parts in found.items()}
    return {text: runs[np.lexsort((runs[:, 2], runs[:, 0]))] for text, runs in merged.items()}


def collapsed(text: str, runs: np.ndarray | None) -> str:
    """The words of a text, joined by spaces, with one period left of each run."""
    words = text.encode().split()
    if runs is not None:
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, data, bounds in chunks(batch.column(1)):
            _, owner, words = hashed_words(data, bounds)
            found = runs_of(words, owner, to - at)
            texts = batch.column(1)[at:to].to_pylist()
            offsets = np.cumsum([0] + [len(found.get(k, ())) for k in range(len(texts))])
            runs = np.concatenate([np.empty((0, 3), np.int64)] + [found[k] for k in sorted(found)])
            rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=RUN_FIELDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[at:to],
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows),
                    pa.array([collapsed(text, found.get(k)) for k, text in enumerate(texts)], pa.string()),
                ],
                names=["id", "runs", "text"],
            )


def periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The runs of every text, and what is left of it without repeats.

    Returns a row for each of ``docs`` with its ``id``, null or repeated ones
    included.  ``runs`` lists its runs by start and period: the number of the first
    word, from 0, the length in words and the smallest period; it is empty for texts
    without runs.  ``text`` has the words, joined by single spaces, without those that
    a run repeats: its first period stays.  A null text counts as empty.
    """
    ship_code()
    rows = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    found = T.StructType([rows.schema["id"], T.StructField("runs", RUNS), rows.schema["text"]])
    return rows.mapInArrow(look, found)
