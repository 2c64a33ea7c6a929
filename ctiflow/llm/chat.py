"""Formatting of conversations into windows of a token budget.

Every window holds the system turn, some history and then new turns.  Running
sums of turn tokens choose where windows end, always between turns.  History is
repeated from earlier windows for context and masked, so that each assistant
text is a training target exactly once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import bpe
from .common import ship_code, text_or_empty, tokenizer_file

# A turn is: <s>[INST]role[/INST]text</s>
OPEN, MIDDLE, CLOSE = "<s>[INST]", "[/INST]", "</s>"
# Control strings inside texts get a backslash after their first character, in
# front of those that already stand there, so that taking one away restores them.
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.S)

WINDOWS = (
    "conversation long, window long, text string, first_new long, "
    "targets array<struct<start:long,end:long>>"
)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def formatted(role: str, text: str) -> Column:
    """A turn as windows hold it."""
    parts = [F.regexp_replace(part, CONTROL.pattern, r"$1\\$2$3") for part in (role, text)]
    return F.concat(F.lit(OPEN), parts[0], F.lit(MIDDLE), parts[1], F.lit(CLOSE))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def turns_of(text: str) -> list[tuple[str, str, int]]:
    """The turns of a formatted text: role, text and where the text begins."""
    return [(unescape(m[1]), unescape(m[2]), m.start(2)) for m in TURN.finditer(text)]


def windows(
    turns: Iterator[tuple[int, str, str, int]], budget: int, history: int
) -> Iterator[tuple]:
    """Windows of turns (conversation, role, text, tokens) that come in order.

    Memory is bounded by one window, whatever the length of a conversation.
    """
    current, system = None, None
    old: list[tuple] = []
    new: list[tuple] = []
    number = used = 0

    def close() -> tuple:
        shown = any(turn is system for turn in new)
        head = [] if system is None or shown else [system]
        parts, targets, at = [], [], 0
        for turn in (*head, *old, *new):
            role, text = escape(turn[1]), escape(turn[2])
            parts.append(f"{OPEN}{role}{MIDDLE}{text}{CLOSE}")
            start = at + len(OPEN) + len(role) + len(MIDDLE)
            if turn[1] == "assistant" and any(turn is t for t in new):
                targets.append({"start": start, "end": start + len(text)})
            at += len(parts[-1])
        return current, number, "".join(parts), len(head) + len(old), targets

    for turn in turns:
        if turn[0] != current:
            if new:
                yield close()
            current, system, old, new, number, used = turn[0], None, [], [], 0, 0
            if turn[1] == "system":
                system = turn
        elif new and used + turn[3] > budget:
            yield close()
            # The latest turns that fit the history budget and leave room for this one.
            used = system[3] if system else 0
            kept, tokens = [], 0
            for past in reversed(old + new):
                if past is system or tokens + past[3] > min(history, budget - used - turn[3]):
                    break
                kept.append(past)
                tokens += past[3]
            old, new, number = kept[::-1], [], number + 1
            used += tokens
        new.append(turn)
        used += turn[3]
    if new:
        yield close()


def format_windows(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history: int = 512,
    tokenizer: str | None = None,
) -> DataFrame:
    """Conversations as training windows.

    Tokens are those of ``tokenizer``, a file, for each turn as formatted; by default
    it is that of training sequences.  No window exceeds the budget but that of a turn
    which does so alone or with the system turn: it is never cut.  Null roles
    and texts count as empty; turns of equal number follow by role and text,
    and repeated rows stay.  Other columns are ignored.

    Returns ``conversation``, ``window`` from 0, the formatted ``text``,
    ``first_new``, the number of turns before the new ones, and ``targets``,
    the stretches of text under the loss mask in code points.
    """
    ship_code()
    ordered = (
        turns.select(
            F.col(conversation).cast("long").alias("conversation"),
            F.col(turn).alias("turn"),
            text_or_empty(role).alias("role"),
            text_or_empty(text).alias("text"),
        )
        .withColumn("tokens", F.size(bpe.encode(formatted("role", "text"), tokenizer or tokenizer_file())))
        .repartition("conversation")
        .sortWithinPartitions("conversation", "turn", "role", "text")
        .select("conversation", "role", "text", "tokens")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        yield from gathered(windows(rows, budget, history), kinds)

    stretch = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = pa.schema(
        [
            ("conversation", pa.int64()),
            ("window", pa.int64()),
            ("text", pa.string()),
            ("first_new", pa.int64()),
            ("targets", stretch),
        ]
    )
    return ordered.mapInArrow(run, WINDOWS)


def gathered(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``size``."""
    while block := list(islice(rows, size)):
        columns = [pa.array(c, t) for c, t in zip(zip(*block), schema.types)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def contents(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    Returns ``conversation``, ``n_turns``, ``turns_sha256`` over the role and
    text of each turn with a newline after both, ``loss_chars`` and
    ``loss_sha256`` of all text under the loss mask, unescaped, and
    ``formatted_chars``.  Windows stream by in order, so a conversation of any
    length takes the memory of one window.
    """
    ship_code()

    def read(rows: Iterator[dict]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda row: row["conversation"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for row in own:
                new = turns_of(row["text"])[row["first_new"] :]
                n_turns, chars = n_turns + len(new), chars + len(row["text"])
                for role, text, _ in new:
                    turns.update(f"{role}\n{text}\n".encode())
                for target in row["targets"]:
                    text = unescape(row["text"][target["start"] : target["end"]])
                    loss_chars += len(text)
                    loss.update(text.encode())
            digests = turns.hexdigest(), loss.hexdigest()
            yield conversation, n_turns, digests[0], loss_chars, digests[1], chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gathered(read(row for b in batches for row in b.to_pylist()), kinds)

    kinds = pa.schema(
        [
            ("conversation", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )
    return (
        formatted.repartition("conversation")
        .sortWithinPartitions("conversation", "window")
        .mapInArrow(
            run,
            "conversation long, n_turns long, turns_sha256 string, loss_chars long, "
            "loss_sha256 string, formatted_chars long",
        )
    )
