"""The trie of all openings that conversations share.

A node is a distinct sequence of first turns.  What it counts, such as the words
that its copies would repeat, is summed over the subtree below it.

The trie is built by van Emde Boas recursion: sequences are cut at half their
depth, the openings above a cut are named, and the upper trie and the forest below
it are cut again in the same way.  All cuts are known from the start: depth m
stands between a block of as many turns above it as the greatest power of two that
divides m, and one of as many below it.  So the blocks of all levels are named
together, and later their totals are grafted onto the nodes above together.  That
takes as many shuffles for conversations of a million turns as for short ones, and
a turn takes part in about log2(depth) blocks.

Texts stay where they are read: only hashes and word counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import stored, text_or_empty, words_of, written

SPAN = 1024  # turn numbers that one task puts in order
IDS = 4096  # range of conversation ids that are joined into text together

# The cuts whose upper blocks make up the first ``depth`` turns, and the cuts up to
# ``size`` whose upper blocks hold turn number ``place``.
CUTS_ABOVE = """transform(
    filter(sequence(0, length(bin(depth)) - 1), k -> shiftright(depth, k) % 2 = 1),
    k -> shiftleft(shiftright(depth, k), k))"""
CUTS_AFTER = """filter(transform(
    filter(sequence(0, length(bin(size)) - 1), k -> shiftright(place, k) % 2 = 0),
    k -> shiftleft(shiftright(place, k) + 1, k)), m -> m <= size)"""

NODE = ["depth", "a", "b"]


def numbered(turns: DataFrame, ties: list[str]) -> DataFrame:
    """turns with ``place``, their number within the conversation, from 0.

    They go by ``turn``, null first, and then by the columns ``ties``.  A long
    conversation is ordered in spans of ``SPAN`` turn numbers, each in a task of
    its own.
    """
    spans = turns.withColumn("span", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))))
    earlier = Window.partitionBy("conv_id").orderBy("span")
    skipped = written(
        spans.groupBy("conv_id", "span")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("conv_id", "span", (F.sum("n").over(earlier) - F.col("n")).alias("skipped"))
        .where("skipped > 0"),
        "turn-spans",
    )
    order = Window.partitionBy("conv_id", "span").orderBy(F.asc_nulls_first("turn"), *ties)
    place = F.row_number().over(order) - 1 + F.coalesce("skipped", F.lit(0))
    return spans.join(skipped, ["conv_id", "span"], "left").select(
        *turns.columns, place.cast("long").alias("place")
    )


def openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of its first turns, none included.

    ``depth`` is that number; ``a`` and ``b`` are equal for equal openings of one
    depth.  ``words`` is the length of the last turn, and ``ends`` tells whether the
    conversation has no more.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    said = turns.select(
        "conv_id",
        "turn",
        F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256).alias("said"),
        F.size(words_of(text)).cast("long").alias("words"),
    )
    items = stored(
        numbered(said, ["said"]).select(
            "conv_id",
            "place",
            "words",
            # Turns are hashed with their place, so the sum of a block tells their order.
            F.xxhash64(F.lit(1), "place", "said").alias("a"),
            F.xxhash64(F.lit(2), "place", "said").alias("b"),
        )
    )
    sizes = items.groupBy("conv_id").agg(F.count(F.lit(1)).alias("size"))
    sized = items.join(sizes, "conv_id")
    combined = [F.bit_xor(name).alias(name) for name in "ab"]
    blocks = (
        sized.select("conv_id", "a", "b", F.explode(F.expr(CUTS_AFTER)).alias("cut"))
        .groupBy("conv_id", "cut")
        .agg(*combined)
    )
    names = (
        items.select("conv_id", (F.col("place") + 1).alias("depth"))
        .select("conv_id", "depth", F.explode(F.expr(CUTS_ABOVE)).alias("cut"))
        .join(blocks, ["conv_id", "cut"])
        .select("conv_id", "depth", "a", "b", F.lit(0).cast("long").alias("words"), F.lit(False).alias("ends"))
    )
    zero = F.lit(0).cast("long")
    last_turns = sized.select(
        "conv_id", F.col("place") + 1, zero, zero, "words", F.col("place") + 1 == F.col("size")
    )
    starts = conversations.join(sizes, "conv_id", "left").select(
        "conv_id", zero, zero, zero, zero, F.col("size").isNull()
    )
    return (
        names.union(last_turns)
        .union(starts)
        .groupBy("conv_id", "depth")
        .agg(*combined, F.max("words").alias("words"), F.max("ends").alias("ends"))
    )


def endings(points: DataFrame) -> DataFrame:
    """The conversations that end at each node: ids, ascending, joined by commas."""
    some = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return (
        points.where("ends")
        .groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("range"))
        .agg(some.alias("ids"))
        .groupBy(*NODE)
        .agg(F.sort_array(F.collect_list(F.struct("range", "ids"))).alias("parts"))
        .select(*NODE, F.array_join("parts.ids", ",").alias("ends"))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Null roles and texts count as empty; turns of one number go by a hash of
    what they say, repeated rows are turns of their own.  ``conversations`` names
    them all in ``conv_id``, so that those without turns count; without it, those
    with turns do.  Without any conversation there is no node.

    Returns for each node ``conv_id``, the smallest that begins with it; ``depth``,
    its number of turns; ``parent_conv_id``, its parent's, null for the root;
    ``n_convs`` that begin with it; ``n_children``; ``n_leaves``, the childless nodes
    of its subtree; ``saved_tokens``, the words that its subtree needn't repeat; and
    ``ends``, the ids of conversations that end with it.
    """
    known = turns if conversations is None else conversations
    points = stored(openings(turns, known.select("conv_id").distinct()))
    nodes = points.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"),
    )
    above = points.select(
        "conv_id", (F.col("depth") + 1).alias("depth"), F.struct(*NODE).alias("parent")
    )
    linked = stored(nodes.join(above, ["conv_id", "depth"], "left"))
    children = (
        linked.where("depth > 0").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    )
    tree = stored(
        linked.join(children.select("parent.*", "n_children"), NODE, "left").select(
            *linked.columns,
            F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
            F.col("n_children").isNull().cast("long").alias("leaves"),
        )
    )
    totals = [F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")]
    # What every cut has in the block below each of its nodes ...
    below = (
        tree.where("depth > 0")
        .select("conv_id", "saved", "leaves", F.explode(F.expr(CUTS_ABOVE)).alias("depth"))
        .join(points.drop("words", "ends"), ["conv_id", "depth"])
        .groupBy(*NODE)
        .agg(F.min("conv_id").alias("conv_id"), *totals)
    )
    # ... is grafted onto their ancestors in the block above.
    grafted = (
        below.select(
            "conv_id",
            "saved",
            "leaves",
            F.explode(F.expr("sequence(depth - (depth & -depth), depth - 1)")).alias("depth"),
        )
        .join(points.drop("words", "ends"), ["conv_id", "depth"])
        .groupBy(*NODE)
        .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
    )
    zero = F.lit(0).cast("long")
    whole = stored(
        tree.join(grafted, NODE, "left")
        .join(endings(points), NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent",
            "n_convs",
            "n_children",
            (F.col("leaves") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved_tokens"),
            F.coalesce("ends", F.lit("")).alias("ends"),
        )
    )
    parents = tree.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends",
    )
