"""Near-duplicate documents by BagMinHash signatures and verified overlap.

A text is the bag of its five-word runs.  For every run and every level of its
weight, a Poisson process throws marks at the fields of the signature, and the
earliest mark in a field stays.  Two texts agree in a field with a probability
that equals the weighted Jaccard similarity of their bags.  The levels form a
hierarchy of intervals that double in width, so a run that occurs a thousand
times costs ten processes, and a process stops as soon as its next mark comes
later than all the fields hold.

Signatures are cut into bands; texts that share a band are compared run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import ship_code, stored, text_or_empty, written
from .hashing import OF_WORDS, chunks, hashed_words, mixed

RUN = 5  # words in a run
# At similarity 0.8 a pair shares no band once in 20,000 times.
BANDS, ROWS = 25, 5
FIELDS = BANDS * ROWS
# Members of a group up to which its pairs are rows; larger groups meet in
# blocks of texts, whose overlaps are summed up for some runs at a time.
SMALL_GROUP, BLOCK, SLAB = 30, 2000, 1000
# Counters that tell common runs from rare ones, however many runs there are.
# Only runs that texts of different classes share are counted.
COUNTERS = 1 << 18

SIGNATURES = T.StructType(
    [
        T.StructField("doc", T.LongType()),
        # Two hashes of all words: texts that agree in both are copies.
        T.StructField("copy_a", T.LongType()),
        T.StructField("copy_b", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)
BAGS = T.StructType(
    [T.StructField("node", T.LongType()), T.StructField("bag", T.ArrayType(T.IntegerType()))]
)


def bags(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The word runs of some texts, each text's equal ones together.

    Returns the text and hash of every run, and two hashes of each text's
    words.  A text of fewer words than a run is one run.
    """
    texts = len(bounds) - 1
    begins, owner, words = hashed_words(data, bounds)
    sums = OF_WORDS.sums(words)
    first = np.searchsorted(owner, np.arange(texts))
    n = np.diff(first, append=len(owner))
    runs = np.where(n > 0, np.maximum(n - RUN + 1, 1), 0)
    text = np.repeat(np.arange(texts), runs)
    start = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    hashes = OF_WORDS.runs(sums, start, np.minimum(start + RUN, (first + n)[text]))
    order = np.lexsort((hashes, text))
    whole = OF_WORDS.runs(sums, first, first + n)
    other = OF_WORDS.runs(OF_WORDS.sums(mixed(words)), first, first + n)
    return text[order], hashes[order], whole, other


def signatures(text: np.ndarray, runs: np.ndarray, texts: int) -> np.ndarray:
    """A row of ``FIELDS`` numbers for each text, from its sorted runs."""
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | np.r_[True, runs[1:] != runs[:-1]][: len(runs)])
    count = np.diff(new, append=len(runs))
    owner, seed = text[new], runs[new]
    # Level 0 is the weight up to 1, level k that from 2**(k-1) to 2**k.
    low, width, level = np.zeros(len(new)), np.ones(len(new)), 0
    parts = []
    while len(owner):
        parts.append((owner, mixed(seed + np.uint64(level)), low, width, count))
        level += 1
        more = count > 2 ** (level - 1)
        owner, seed, count = owner[more], seed[more], count[more]
        low = width = np.full(len(owner), 2.0 ** (level - 1))
    fields = np.full(texts * FIELDS, np.inf)
    if not parts:
        return fields.reshape(texts, FIELDS)
    owner, state, low, width, count = (np.concatenate(c) for c in zip(*parts))
    time = np.zeros(len(owner))
    latest = np.full(texts, np.inf)
    while len(owner):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = (state >> np.uint64(11)) * 2.0**-53
        time = time - np.log1p(-uniform) / (width * FIELDS)
        draw = mixed(state ^ np.uint64(0xA0761D6478BD642F))
        field = ((draw >> np.uint64(32)) % np.uint64(FIELDS)).astype(np.int64)
        # A mark counts if it falls on a level of weight that the run reaches.
        weight = low + np.floor((draw & np.uint64(0xFFFFFFFF)) * 2.0**-32 * width) + 1
        hit = weight <= count
        np.minimum.at(fields, owner[hit] * FIELDS + field[hit], time[hit])
        active = np.unique(owner)
        latest[active] = fields.reshape(texts, FIELDS)[active].max(axis=1)
        on = time < latest[owner]
        owner, state, low, width, count, time = (
            x[on] for x in (owner, state, low, width, count, time)
        )
    return fields.reshape(texts, FIELDS)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, data, bounds in chunks(batch.column(1)):
            text, runs, whole, other = bags(data, bounds)
            bits = signatures(text, runs, to - at).view(np.uint64)
            sums = np.zeros((to - at, BANDS), np.uint64)
            for k in range(ROWS):
                sums = mixed(sums + bits[:, k::ROWS] + np.uint64(k))
            sums = mixed(sums + np.arange(BANDS, dtype=np.uint64))
            filled = np.bincount(text, minlength=to - at) > 0
            offsets = np.r_[0, np.cumsum(np.where(filled, BANDS, 0))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[at:to],
                    pa.array(whole.view(np.int64)),
                    pa.array(other.view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(offsets), pa.array(sums[filled].ravel().view(np.int64))
                    ),
                ],
                SIGNATURES.names,
            )


def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's runs, numbered by occurrence, as 32-bit hashes.

    Numbered runs turn the overlap of bags into that of sets.
    """
    for batch in batches:
        for at, to, data, bounds in chunks(batch.column(1)):
            text, runs, _, _ = bags(data, bounds)
            same = np.r_[False, (text[1:] == text[:-1]) & (runs[1:] == runs[:-1])][: len(runs)]
            place = np.arange(len(runs))
            number = place - np.maximum.accumulate(np.where(same, 0, place))
            short = (mixed(runs + number.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            offsets = np.searchsorted(text, np.arange(to - at + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[at:to],
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(short.view(np.int32))),
                ],
                BAGS.names,
            )


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with.

    Every node points to its smallest neighbour, and neighbours of a node are
    linked to that one, until nothing changes.  Returns ``node`` and ``root``.
    """
    edges = stored(links.select("a", "b").distinct())
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("root")
        )
        # Each neighbour, and the node itself, now hangs on the smallest one.
        hung = both.join(least, both["a"] == least["node"]).select(
            F.col("b").alias("a"), F.col("root").alias("b")
        )
        after = stored(
            hung.union(least.select("node", "root")).where("a != b").select(
                F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
            ).distinct()
        )
        # Done when all links are stars: every greater end has one smaller end
        # that is itself never a greater end.
        ends = after.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        crossed = after.join(ends.select(F.col("a").alias("b")), "b", "left_semi")
        if ends.where("n > 1").isEmpty() and crossed.isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def similar(pairs: DataFrame, bagged: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose bags overlap by ``least`` or more."""
    left = bagged.select(F.col("node").alias("a"), F.col("bag").alias("bag_a"))
    right = bagged.select(F.col("node").alias("b"), F.col("bag").alias("bag_b"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    total = F.size("bag_a") + F.size("bag_b")
    return (
        pairs.join(left, "a").join(right, "b").where(shared >= least * (total - shared)).select("a", "b")
    )


def rarest_runs(bagged: DataFrame, least: float) -> DataFrame:
    """Some runs (node, root, run) of each text, its rarest, of which similar texts share one.

    A text of n runs has at least ``least * n`` in common with a similar one, so it
    can't miss that one in more than the others.  This holds for any order of runs that
    is the same for all texts; the order by frequency keeps common phrases out.

    Runs that no text of another root has come first in that order.  They can't
    connect anything, so they count among the rarest but make no rows.
    """
    slot = F.pmod("run", F.lit(COUNTERS)).alias("slot")
    shared = (
        bagged.select("root", F.explode("bag").alias("run"))
        .groupBy("run")
        .agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low < high")
    )
    found = shared.groupBy(slot).agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTERS, np.int64)
    often[found.column("slot").to_numpy()] = found.column("n").to_numpy()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for runs in batch.column("bag"):
                runs = runs.values.to_numpy()
                use = len(runs) - int(np.ceil(least * len(runs) - 1e-6)) + 1
                n = often[runs & (COUNTERS - 1)]
                rarest = np.lexsort((runs, n))[:use]
                chosen.append(runs[rarest[n[rarest] > 0]])
            if chosen:
                sizes = [len(c) for c in chosen]
                node, root = (pa.array(np.repeat(batch.column(c).to_numpy(), sizes)) for c in ("node", "root"))
                yield pa.RecordBatch.from_arrays(
                    [node, root, pa.array(np.concatenate(chosen))], ["node", "root", "run"]
                )

    return bagged.select("node", "root", "bag").mapInArrow(choose, "node long, root long, run int")


def pairs_apart(members: DataFrame, group: str) -> DataFrame:
    """The pairs (a, b) of nodes that share a group but not a root."""
    other = members.select(group, F.col("node").alias("b"), F.col("root").alias("root_b"))
    return (
        members.join(other, group)
        .where("root != root_b and node < b")
        .select(F.col("node").alias("a"), "b")
    )


def linked_blocks(members: DataFrame, bagged: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect the similar texts of large groups.

    A group is dealt into blocks, and every two blocks meet in one task.  It
    compares their texts with each other but returns one link for each text at
    most, however many are alike.
    """

    def link(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        nodes = part.column("node").to_numpy()
        bags_ = part.column("bag").combine_chunks()
        sizes = np.diff(bags_.offsets.to_numpy())
        owner = np.repeat(np.arange(len(nodes)), sizes)
        runs, place, count = np.unique(bags_.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Runs of one text only add nothing to any overlap.
        column = np.cumsum(count > 1) - 1
        use = (count > 1)[place]
        owner, column = owner[use], column[place[use]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(nodes), len(nodes)), np.float32)
        # Rows are taken some at a time, so no other array is as large as this.
        rows = [slice(at, at + 250) for at in range(0, len(nodes), 250)]
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, SLAB):
            at, to = np.searchsorted(column, (low, low + SLAB))
            slab = np.zeros((len(nodes), SLAB), np.float32)
            slab[owner[at:to], column[at:to] - low] = 1
            for some in rows:
                shared[some] += slab[some] @ slab.T
        alike = np.empty(shared.shape, bool)
        for some in rows:
            total = sizes[some, None] + sizes[None, :] - shared[some]
            alike[some] = shared[some] >= least * total
        del shared
        np.fill_diagonal(alike, True)
        # Each text takes the smallest id among those alike, until none changes.
        root = nodes
        while True:
            lower = np.array([root[row].min() for row in alike])
            if (lower == root).all():
                break
            root = lower
        apart = root != nodes
        return pa.table({"a": root[apart], "b": nodes[apart]})

    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node", "band"), blocks)
    met = members.select(
        "band", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    return (
        met.select("band", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(bagged, "node")
        .groupBy("band", "low", "high")
        .applyInArrow(link, "a long, b long")
    )


def near_copies(
    docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8, trials: int = 2
) -> DataFrame:
    """The class of every document: those that a chain of near copies connects.

    Returns ``doc`` and ``root``, the smallest id of its class, for each row.
    Texts with the same words are copies, the empty ones among them; a null
    text counts as empty.  Equal rows share a class.

    In a group of texts that share a band, pairs inside one class need no
    comparison.  So each text is first compared with one other, ``trials``
    times, which settles most groups of copies of any size; then texts that are
    still in different classes are compared with each other, so that no link is
    missed.
    """
    ship_code()
    source = docs.select(F.col(key).cast("long").alias("doc"), text_or_empty(text).alias("text"))
    signed = stored(source.mapInArrow(sign, SIGNATURES))
    same = signed.groupBy("copy_a", "copy_b").agg(F.min("doc").alias("node"))
    member = signed.join(same, ["copy_a", "copy_b"])
    banded = member.where("doc = node").select("node", F.explode("bands").alias("band"))
    shared = (
        banded.groupBy("band")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .where("first < last")
        .select("band")
    )
    groups = stored(banded.join(shared, "band").distinct())
    wanted = written(groups.select(F.col("node").alias("doc")).distinct(), "near-copies")
    bagged = stored(
        source.join(wanted, "doc").dropDuplicates(["doc"]).select("doc", "text").mapInArrow(bag, BAGS)
    )

    links = roots = None
    for turn in range(trials + 1):
        here = groups.withColumn("root", F.col("node"))
        if roots is not None:
            here = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = (
            here.groupBy("band")
            .agg(
                F.min("root").alias("low"),
                F.max("root").alias("high"),
                F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node")).alias("pivot")
                if turn
                else F.min(F.struct("node")).alias("pivot"),
            )
            .where("low < high")
            .select("band", F.col("pivot.node").alias("pivot"))
        )
        if turn < trials:
            pairs = (
                here.join(split, "band")
                .where("node != pivot")
                .groupBy("node")
                .agg(F.min("pivot").alias("pivot"))
                .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
                .distinct()
            )
        else:
            members = stored(here.join(split.select("band"), "band"))
            sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
            members = members.join(sizes, "band")
            pairs = pairs_apart(members.where(F.col("n") <= SMALL_GROUP), "band")
            large = members.where(F.col("n") > SMALL_GROUP)
            if not large.isEmpty():
                # Most texts of a large group share common phrases only, and no rare run.
                nodes = written(large.select("node", "root").distinct(), "large-groups")
                rare = stored(rarest_runs(bagged.join(nodes, "node"), least))
                sharing = rare.groupBy("run").agg(
                    F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")
                )
                rare = stored(rare.join(sharing.where("low < high").select("run", "n"), "run"))
                pairs = pairs.union(pairs_apart(rare.where(F.col("n") <= SMALL_GROUP), "run"))
                often = rare.where(F.col("n") > SMALL_GROUP).select("node").distinct()
                blocks = linked_blocks(large.join(often, "node", "left_semi"), bagged, least)
                links = links.union(stored(blocks))
            pairs = pairs.distinct()
        found = stored(similar(pairs, bagged, least))
        links = found if links is None else links.union(found)
        roots = components(links)
    return (
        member.join(roots, "node", "left").select("doc", F.coalesce("root", "node").alias("root"))
    )
