"""Removal of passages that an earlier document already has.

Every run of ``WINDOW`` words is hashed and looked up in an index of all
documents' windows.  Each text is cut into blocks at anchors: of the short word
runs inside a window, the one with the smallest hash.  Equal windows have the same
anchor, so one index for each range of anchors finds every match.  Windows of a
block that match one after another make a factor, and each factor is a duplicate.
Where a phrase is so common that its range would be far larger than others, the
range's windows are dealt one by one, by their own hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import ship_code, stored, text_or_empty
from .hashing import OF_WORDS, chunks, hashed_words

WINDOW = 13  # words that must repeat
ANCHOR = 5  # words in an anchor
# Bytes of text whose blocks one task indexes.
INDEX_BYTES = 8_000_000
# Parts of the index with so many times the mean of distinct windows are split.
CROWDED = 4
# Share of documents that part sizes are estimated from.  They decide only which task
# compares what, never the result.
MEASURED = 0.01
# Documents whose blocks a task holds before it sends them to the index.
HELD_DOCUMENTS = 1500

BLOCKS = T.StructType(
    [
        T.StructField("part", T.LongType()),
        # A block is some consecutive windows: their document, the place of the
        # first word, their number and their hashes.  A negative number marks
        # windows that are already known as duplicates and carry no hashes.
        T.StructField("docs", T.ArrayType(T.LongType())),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("counts", T.ArrayType(T.ByteType())),
        T.StructField("windows", T.ArrayType(T.LongType())),
    ]
)
FACTORS = T.StructType(
    [
        T.StructField("doc", T.LongType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("n", T.IntegerType()),
    ]
)


def blocks_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The blocks of texts that lie one after another in ``data``.

    ``bounds`` has where each text begins, and the end.  Returns each block's
    text, first word, number of windows and anchor hash, and all windows'
    hashes in that order.
    """
    none = np.empty(0, np.int64)
    begins, owner, words = hashed_words(data, bounds)
    n = len(begins) - WINDOW + 1
    if n <= 0:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = OF_WORDS.sums(words)
    grams = OF_WORDS.runs(sums, slice(0, len(words) - ANCHOR + 1), slice(ANCHOR, None))
    # The smallest gram of each window; its place in the low bits breaks ties.
    grams &= np.uint64(0xFFFFFFFFFFFFFFF0)
    least = grams[:n].copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        np.minimum(least, grams[k : n + k] | np.uint64(k), out=least)
    inside = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
    if not len(inside):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchor = inside + (least[inside] & np.uint64(15)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) != 0)
    first = inside[new]
    counts = np.diff(new, append=len(inside))
    windows = OF_WORDS.runs(sums, slice(0, n), slice(WINDOW, None))[inside]
    text = owner[first]
    before = np.searchsorted(begins, bounds[:-1])  # words before each text
    return text, first - before[text], counts, least[first] >> np.uint64(4), windows


def earlier(docs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether each window also stands in a document with a smaller id."""
    order = np.lexsort((docs, windows))
    sorted_windows, sorted_docs = windows[order], docs[order]
    new = np.flatnonzero(np.r_[True, sorted_windows[1:] != sorted_windows[:-1]])
    first = np.repeat(sorted_docs[new], np.diff(new, append=len(order)))
    found = np.empty(len(order), bool)
    found[order] = sorted_docs > first
    return found


def list_column(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = pa.array(np.r_[0, ends].astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values).cast(kind))


def index_blocks(parts: int, crowded: tuple[int, ...] = (), more: int = 0):
    """A function for ``mapInArrow`` that deals the blocks of texts to index parts.

    The windows of ``crowded`` parts go to ``more`` further parts.
    """

    def of_batch(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        ids = batch.column(0).to_numpy()
        found = []
        for at, to, data, bounds in chunks(batch.column(1)):
            text, *rest = blocks_of(data, bounds)
            found.append((ids[at:to][text], *rest))
        if not found:
            return None
        docs, starts, counts, anchors, windows = (np.concatenate(c) for c in zip(*found))
        if not len(docs):
            return None
        # Blocks that repeat inside the batch are settled here, so a passage
        # that a third of all documents share is sent once for each batch.
        known = np.logical_and.reduceat(
            earlier(np.repeat(docs, counts), windows), np.cumsum(counts) - counts
        )
        part = ((anchors >> np.uint64(8)) % np.uint64(parts)).astype(np.int64)
        split = np.isin(part, crowded) & ~known
        if split.any():
            pieces = np.where(split, counts, 1)
            block = np.repeat(np.arange(len(counts)), pieces)
            place = np.arange(len(block)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            docs, starts, known, split = docs[block], starts[block] + place, known[block], split[block]
            counts, part = np.where(split, 1, counts[block]), part[block]
            alone = windows[(np.cumsum(counts) - counts)[split]]
            part[split] = parts + ((alone >> np.uint64(8)) % np.uint64(more)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sent = np.where(known, 0, counts)
        offset = (np.cumsum(counts) - counts)[order]
        sizes = sent[order]
        ends = np.cumsum(sizes)
        pick = np.repeat(offset - (ends - sizes), sizes) + np.arange(ends[-1])
        last = np.flatnonzero(np.diff(part[order], append=-1) != 0)
        rows = last + 1
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part[order][last]),
                list_column(docs[order], rows, pa.int64()),
                list_column(starts[order], rows, pa.int32()),
                list_column(np.where(known, -counts, counts)[order], rows, pa.int8()),
                list_column(windows[pick].view(np.int64), ends[last], pa.int64()),
            ],
            BLOCKS.names,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, HELD_DOCUMENTS):
                if (out := of_batch(batch.slice(at, HELD_DOCUMENTS))) is not None:
                    yield out

    return run


def factors(part: pa.Table) -> pa.Table:
    """The factors among the blocks of one part of the index."""
    docs, starts, counts, windows = (
        pa.chunked_array(part.column(c)).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for c in BLOCKS.names[1:]
    )
    counts = counts.astype(np.int64)
    known = counts < 0
    size = np.where(known, 0, counts)
    owner = np.repeat(np.arange(len(docs)), size)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    hit = np.flatnonzero(earlier(docs[owner], windows))
    # Neighbouring windows of a block join into one factor.
    new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owner[hit], prepend=-1) != 0))
    block, n = owner[hit][new], np.diff(new, append=len(hit))
    return pa.table(
        {
            "doc": np.r_[docs[known], docs[block]],
            "start": np.r_[starts[known], starts[block] + place[hit][new]].astype(np.int32),
            "n": (np.r_[-counts[known], n] + WINDOW - 1).astype(np.int32),
        }
    )


def crowded_parts(source: DataFrame, parts: int) -> tuple[tuple[int, ...], int]:
    """Parts of the index that would be far too large, and how many parts they fill."""
    windows = source.sample(MEASURED, seed=0).mapInArrow(index_blocks(parts), BLOCKS)
    distinct = windows.select("part", F.explode("windows").alias("window")).distinct()
    sizes = stored(distinct.groupBy("part").count())
    mean = (sizes.agg(F.sum("count")).first()[0] or 0) / parts
    large = sizes.where(F.col("count") > CROWDED * mean).collect()
    return tuple(r["part"] for r in large), sum(round(r["count"] / mean) for r in large)


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Word runs that also start in a document with a smaller id.

    Returns ``doc``, ``start`` (words before the run) and ``n`` (words); runs
    of a document may overlap.
    """
    ship_code()
    source = docs.select(F.col(key).cast("long").alias("doc"), text_or_empty(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // INDEX_BYTES
    # With fewer parts, none can be so many times the mean.
    split = crowded_parts(source, parts) if parts > CROWDED else ()
    blocks = source.mapInArrow(index_blocks(parts, *split), BLOCKS)
    return blocks.groupBy("part").applyInArrow(factors, FACTORS)


def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the runs in ``cuts`` out of ``text``, each word with the white space after it."""
    parts = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
    for batch in batches:
        kept = []
        for text, cuts in zip(batch.column("text"), batch.column("cuts")):
            text, cuts = text.as_py(), cuts.as_py()
            if cuts:
                words = parts.findall(text)
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, [c["start"] for c in cuts], 1)
                np.add.at(gone, [c["start"] + c["n"] for c in cuts], -1)
                text = "".join(w for w, g in zip(words, np.cumsum(gone).tolist()) if not g)
            kept.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(kept, pa.string()))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has.

    A word goes if any ``WINDOW`` consecutive words that include it also stand
    in a document with a smaller id; all windows are judged on the input.  The
    first document to have a passage keeps it, and repeats inside one document
    stay.  Words are separated by ASCII white space.

    Returns all rows and columns of ``docs`` with the shortened ``text``.  A
    null text, or one of fewer words than a window, stays as it is.  Rows with
    equal ids must have equal texts, and then none is earlier than the other.
    """
    cuts = (
        repeated_passages(docs, text, key)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "n")).alias("cuts"))
    )
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c != text}
    joined = docs.select(
        F.col(key).cast("long").alias("doc"),
        F.col(text).alias("text"),
        *[F.col(c).alias(name) for c, name in others.items()],
    ).join(cuts, "doc", "left")
    plain = joined.select("text", "cuts", *others.values())
    cut = plain.mapInArrow(without, plain.schema)
    return cut.select(*[F.col(others.get(c, "text")).alias(c) for c in docs.columns])
