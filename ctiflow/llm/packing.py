"""Packing of tokenized documents into as few sequences as possible.

Documents are dealt into groups of bounded size and each group is packed best
fit decreasing.  Dual-feasible functions give a number of sequences that no
packing of the group can beat.  A group that meets its bound is settled; the
others exchange their documents with each other and are packed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import encoder
from .common import ship_code, stored

PIECE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


def cut(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize every row and cut what is longer than ``capacity``.

    A row's ids are those of its text, then ``end_id``.  Returns one row for
    each piece: the integer ``key`` as ``doc_id``, ``piece`` from 0, ``start``
    in the row's ids, ``length`` and ``ids`` as little-endian 32-bit integers.
    A null text counts as empty and gives one piece, the end; equal rows give
    equal pieces; other columns are ignored.  ``tokenizer`` is the path of a
    tokenizer file that exists on every machine.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(tokenizer, by_trie=False), np.array([end_id], "<i4")
        for batch in batches:
            rows: list[tuple] = []
            texts = (t.as_py() for t in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), own.encode(texts)):
                whole = np.concatenate([ids, end])
                for k, at in enumerate(range(0, len(whole), capacity)):
                    part = whole[at : at + capacity]
                    rows.append((doc, k, at, len(part), part.tobytes()))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(c, t)
                    for c, t in zip(
                        columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    )
                ],
                PIECE.names,
            )

    ship_code()
    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(pieces, PIECE)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    The best of two families of dual-feasible functions.  The first drops
    pieces under a threshold and counts those over its complement as full
    sequences; the second rounds to multiples of 1 / k.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    above = np.concatenate([np.cumsum(count[::-1])[::-1], [0]])  # pieces of at least this length
    total = np.concatenate([np.cumsum((count * size)[::-1])[::-1], [0]])
    small = np.arange(0, capacity // 2 + 1)
    full = above[capacity - small + 1]
    middle = total[small] - total[capacity - small + 1]
    best = int((full + -(-middle // capacity)).max())
    for k in range(1, 21):
        scaled = (k + 1) * size
        exact = scaled % capacity == 0
        value = np.where(exact, size * k, scaled // capacity * capacity)
        best = max(best, int(-(-(count * value).sum() // (capacity * k))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best fit decreasing: each piece's sequence and offset, and their number.

    Open sequences are kept by free room, and the bits of one integer tell
    which amounts of room exist.
    """
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        where[i], offset[i] = at, capacity - room
        if room > n:
            by_room[room - n].append(at)
            rooms |= 1 << (room - n)
    return where, offset, used


def pack(
    pieces: DataFrame, capacity: int = 4096, group_size: int = 20_000, rounds: int = 4
) -> DataFrame:
    """Place every row of ``pieces`` in a sequence.

    Adds ``sequence_id`` and ``offset`` to the columns of ``pieces``, whose
    ``length`` is between 1 and ``capacity``.  No sequence exceeds the
    capacity or has gaps.  Groups hold about ``group_size`` pieces, so a task
    needs the same memory for any input; after ``rounds`` exchanges the groups
    keep their packing even if it isn't certified.  An empty table stays empty.
    """
    names = pieces.columns
    placed = T.StructType(
        [
            *pieces.schema.fields,
            T.StructField("bin", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("group", T.LongType()),
            T.StructField("certified", T.BooleanType()),
        ]
    )

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        where, offset, used = best_fit(lengths, capacity)
        return rows.drop(columns="group").assign(
            bin=where,
            offset=offset,
            group=key[0],
            certified=used <= least_bins(lengths, capacity),
        )

    ship_code()
    left, settled, first = stored(pieces), [], 0
    for turn in range(rounds + 1):
        groups = max(1, -(-left.count() // group_size))
        # The stored rows keep their order, so each draws the same number again.
        dealt = left.withColumn("group", F.floor(F.rand(turn) * groups) + first)
        packed = stored(dealt.groupBy("group").applyInPandas(fill, placed))
        first += groups
        last = turn == rounds or groups == 1
        settled.append(packed if last else packed.where("certified"))
        left = packed.where("not certified").select(*names)
        if last or left.isEmpty():
            break
    whole = settled[0]
    for more in settled[1:]:
        whole = whole.unionByName(more)
    sequence = F.shiftleft(F.col("group"), 32) + F.col("bin")
    return whole.select(*names, sequence.alias("sequence_id"), "offset")
