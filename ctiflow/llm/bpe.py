"""Byte-pair encoding of words that shares the work of common prefixes.

The encoding of a word ends in one token, and what stands before that token is
the encoding of a shorter prefix.  So a prefix needs one state only: its last
token.  The distinct words of a block are put into a trie; a depth-first walk
extends the states of the path by a character at a time, and all words below a
node share them.  Sorted words list a trie's paths in exactly that order, so
the sorted list stands for the trie and the walk keeps just the current path.

The vocabulary is read from a tokenizer file of the ``tokenizers`` library, and
the ids are those that the library gives.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from .common import ship_code
from .hashing import BYTE_CODES, OF_BYTES, mixed

# How byte-level tokenizers split a text when their file names no pattern.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Words that a worker remembers, and characters whose new words share a trie.
REMEMBERED_WORDS = 500_000
BLOCK_CHARS = 2_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in set(printable))
    return alphabet | {chr(256 + i): b for i, b in enumerate(others)}


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64))


class Table:
    """A map from spread 64-bit keys to numbers from 0, for whole arrays."""

    def __init__(self, bits: int):
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
        self.size, self.shift = 0, np.uint64(64 - bits)

    def _walk(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, or the free one where it would go."""
        place = (keys >> self.shift).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            at = place[left]
            left = left[(self.values[at] >= 0) & (self.keys[at] != keys[left])]
            place[left] = (place[left] + 1) & (len(self.keys) - 1)
        return place, self.values[place]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where there is none."""
        return self._walk(keys)[1]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Enter distinct new keys; the table doubles when half full."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            held = self.values >= 0
            old = self.keys[held], self.values[held]
            self.__init__(int(len(self.keys) + 2 * len(keys)).bit_length())
            self.add(*old)
        self.size += len(keys)
        while len(keys):
            place, _ = self._walk(keys)
            _, first = np.unique(place, return_index=True)
            self.keys[place[first]], self.values[place[first]] = keys[first], values[first]
            keys, values = np.delete(keys, first), np.delete(values, first)


def tokens_of(spec: dict) -> tuple[dict[bytes, int], dict[bytes, int], dict[str, int]]:
    """The ids of a tokenizer file's tokens by their bytes: those inside a word,
    those that close one, and added tokens by their text."""
    suffix = spec["model"]["end_of_word_suffix"] or ""
    alphabet = byte_alphabet()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    inner: dict[bytes, int] = {}
    closing: dict[bytes, int] = {}
    for token, i in spec["model"]["vocab"].items():
        if token not in added:
            ends = bool(suffix) and token.endswith(suffix)
            body = token[: -len(suffix)] if ends else token
            (closing if ends else inner)[bytes(alphabet[c] for c in body)] = i
    return inner, closing if suffix else inner, added


def read_file(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class Decoder:
    """The texts of all tokens, one after another."""

    def __init__(self, path: str):
        inner, closing, added = tokens_of(read_file(path))
        text_of = {i: t.encode() for t, i in added.items()}
        for tokens in (inner, closing):
            text_of.update((i, t) for t, i in tokens.items())
        texts = [text_of.get(i, b"") for i in range(max(text_of) + 1)]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 are replaced."""
        sizes = self.sizes[ids]
        places = np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        places += np.arange(len(places))
        return self.data[places].tobytes().decode("utf-8", "replace")


class Vocabulary:
    """Tokens of a byte-level BPE tokenizer file, and how it splits texts."""

    def __init__(self, path: str):
        spec = read_file(path)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.inner, self.closing, added = tokens_of(spec)
        self.text_of = {i: t.encode() for t, i in added.items()}
        for tokens in (self.inner, self.closing):
            self.text_of.update((i, t) for t, i in tokens.items())
        ids = model["vocab"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        self.added = added
        self.added_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")"
        )
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        kinds = [s["type"] for s in steps]
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        before = spec["pre_tokenizer"]
        splits = [s for s in before.get("pretokenizers", []) if s["type"] == "Split"]
        pattern = splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN
        self.pattern = regex.compile(pattern)
        self.drops_spaces = bool(splits)
        self.no_merge = len(self.merges)
        self.letter_ids = tuple(
            np.array([tokens.get(bytes([b]), 0) for b in range(256)], np.int32)
            for tokens in (self.inner, self.closing)
        )
        pairs = np.array(list(self.merges), np.int64)
        ranks = np.array(list(self.merges.values()), np.int32)
        self.by_pair = Table(18)
        self.by_pair.add(_pair(pairs[:, 0], pairs[:, 1]), ranks[:, 0])
        self.result_of = np.zeros(len(ranks), np.int32)
        self.result_of[ranks[:, 0]] = ranks[:, 1]
        # Tokens by the hash of their bytes, and the sizes that they have.
        self.by_hash = tuple(Table(18) for _ in range(2))
        for table, tokens in zip(self.by_hash, (self.inner, self.closing)):
            ends = np.cumsum([0, *map(len, tokens)])
            sums = OF_BYTES.sums(BYTE_CODES[np.frombuffer(b"".join(tokens), np.uint8)])
            table.add(OF_BYTES.runs(sums, ends[:-1], ends[1:]), np.array([*tokens.values()], np.int32))
        self.sizes = tuple(sorted({len(t) for t in x}) for x in (self.inner, self.closing))
        self.packed = {i: i.to_bytes(4, "little") for i in self.text_of}
        # Answers of _follow(), for tokens inside a word and closing ones.
        self.fits = (Table(16), Table(16))

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each distinct word, packed, from the walk over their trie.

        All nodes of a depth are extended together.  A node's last token is
        the only one that ends its prefix and may follow the last token of what
        stands before it.
        """
        words = sorted(w for w in words if w)
        if not words:
            return {}
        count = len(words)
        sizes = np.fromiter(map(len, words), np.int64, count)
        data = np.frombuffer(b"".join(words), np.uint8)
        offset = np.cumsum(sizes) - sizes
        # How many bytes each word shares with the one before.
        deepest = int(sizes.max())
        shared, alike = np.zeros(count, np.int64), np.r_[False, np.ones(count - 1, bool)]
        for depth in range(deepest):
            alike[1:] &= (sizes[1:] > depth) & (sizes[:-1] > depth)
            here = np.flatnonzero(alike)
            if not len(here):
                break
            same = data[offset[here] + depth] == data[offset[here - 1] + depth]
            alike[here[~same]] = False
            shared[here[same]] += 1
        if self.suffix:
            # A word's own end is another node than the same bytes inside others.
            shared[1:] = np.minimum(shared[1:], sizes[:-1] - 1)
        sums = OF_BYTES.sums(BYTE_CODES[data])
        # By node, which is the first word that has its prefix: the last token
        # and its size.  Nodes are numbered by their last byte in ``data``.
        token_at = np.full(len(data), -1, np.int32)
        size_at = np.zeros(len(data), np.int32)
        owner = np.zeros(len(data), np.int32)  # where the node of a prefix is kept
        alive = np.arange(count)
        for depth in range(1, deepest + 1):
            alive = alive[sizes[alive] >= depth]
            new = shared[alive] < depth
            at = offset[alive] + depth - 1
            owner[at] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
            final = (sizes[alive] == depth) & bool(self.suffix)
            for rows, closed in ((alive[new & ~final], False), (alive[final], True)):
                self._extend(rows, depth, closed, offset, sums, owner, token_at, size_at)
                if closed:
                    ends = offset[rows] + depth - 1
                    owner[ends] = ends
        # Back from the end of each word, one token a round.
        at, row, out = sizes.copy(), np.arange(count), []
        while len(row):
            node = owner[offset[row] + at[row] - 1]
            out.append((row, token_at[node]))
            at[row] -= size_at[node]
            row = row[at[row] > 0]
        owners = np.concatenate([r for r, _ in out])[::-1]
        order = np.argsort(owners, kind="stable")
        packed = np.concatenate([t for _, t in out])[::-1][order].astype("<i4").tobytes()
        bounds = [0, *(4 * np.cumsum(np.bincount(owners))).tolist()]
        return {w: packed[a:b] for w, a, b in zip(words, bounds, bounds[1:])}

    def _extend(self, rows, depth, closed, offset, sums, owner, token_at, size_at) -> None:
        """Find the last token of the prefixes of ``depth`` bytes of some words.

        Only one token fits what stands before it, so any order of sizes will do.
        """
        end = offset[rows] + depth
        for size in self.sizes[closed]:
            if size > depth or not len(rows):
                break
            token = self.by_hash[closed].find(OF_BYTES.runs(sums, end - size, end))
            could = np.flatnonzero(token >= 0)
            if not len(could):
                continue
            before = np.full(len(could), -1, np.int64)
            if size < depth:
                before = token_at[owner[end[could] - size - 1]].astype(np.int64)
            fits = could[self._follow(before, token[could].astype(np.int64), closed)]
            token_at[end[fits] - 1], size_at[end[fits] - 1] = token[fits], size
            left = np.ones(len(rows), bool)
            left[fits] = False
            rows, end = rows[left], end[left]

    def _follow(self, before: np.ndarray, token: np.ndarray, closed: bool) -> np.ndarray:
        """Whether merging leaves each token as it is after the one ``before``.

        ``before`` is -1 at the start of a word.  An encoding is right exactly
        when this holds for each two neighbours.  New pairs are tried out.
        """
        pairs = ((before + 1) << 20) | token
        known = self.fits[closed]
        answer = known.find(mixed(pairs.view(np.uint64)))
        if (answer < 0).any():
            tried = np.unique(pairs[answer < 0])
            both = [((p >> 20) - 1, p & 0xFFFFF) for p in tried.tolist()]
            words = [(self.text_of[a] if a >= 0 else b"") + self.text_of[b] for a, b in both]
            ids = self.merge_words(set(words), closed)
            right = [
                ids[w] == (self.packed[a] if a >= 0 else b"") + self.packed[b]
                for w, (a, b) in zip(words, both)
            ]
            known.add(mixed(tried.view(np.uint64)), np.array(right, np.int32))
            answer = known.find(mixed(pairs.view(np.uint64)))
        return answer == 1

    def merge_words(self, words: Iterable[bytes], closed: bool = True) -> dict[bytes, bytes]:
        """The ids of each distinct word, packed, by merging in all at once.

        Each round joins the lowest-ranked pair of every word: the definition
        of the encoding.  ``closed`` tells whether the words end here.
        """
        words = [w for w in words if w]
        if not words:
            return {}
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.letter_ids[0][letters]
        ends = np.cumsum(sizes) - 1
        if closed:
            symbols[ends] = self.letter_ids[1][letters[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done = []
        while len(symbols):
            rank = self._ranks(symbols, owner)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            counts = np.diff(starts, append=len(owner))
            least = np.repeat(lowest, counts)
            over = least == self.no_merge
            done.append((owner[over], symbols[over]))
            at = np.flatnonzero((rank == least) & ~over)
            at = at[np.diff(owner[at], prepend=-1) != 0]  # the leftmost of each word
            symbols[at] = self.result_of[rank[at]]
            keep = ~over
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate([o for o, _ in done])
        order = np.argsort(owner, kind="stable")
        packed = np.concatenate([s for _, s in done])[order].astype("<i4").tobytes()
        bounds = [0, *(4 * np.cumsum(np.bincount(owner))).tolist()]
        return {w: packed[a:b] for w, a, b in zip(words, bounds, bounds[1:])}

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The rank at which each symbol merges with the next of its word."""
        rank = np.full(len(symbols), self.no_merge, np.int32)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        found = self.by_pair.find(_pair(symbols[inside], symbols[inside + 1]))
        rank[inside] = np.where(found < 0, self.no_merge, found)
        return rank

    def pieces(self, text: str, space: str = "") -> list[bytes | int]:
        """The words of ``space + text`` as bytes, and the ids of added tokens."""
        if text.isascii():
            # The common cases: one word, perhaps with a comma or full stop.
            body = text.lower() if self.lower else text
            if body.isalpha():
                return [(space + body).encode()]
            if body[-1:] in ",." and body[:-1].isalpha():
                return [(space + body[:-1]).encode(), body[-1].encode()]
        return list(self.split(space + text))

    def split(self, text: str) -> Iterator[bytes | int]:
        parts = self.added_pattern.split(text) if "<" in text else [text]
        for part in parts:
            if part in self.added:
                yield self.added[part]
                continue
            if self.compose and not part.isascii():
                part = unicodedata.normalize("NFC", part)
            if self.lower:
                # By character: a final sigma is lowered like any other.
                part = part.lower() if part.isascii() else "".join(map(str.lower, part))
            for word in self.pattern.findall(part):
                yield word.encode()


class Encoder:
    """Encodes texts, remembering words that it has seen.

    ``by_trie`` chooses how new words are encoded; the ids are the same.
    """

    def __init__(self, path: str, by_trie: bool = True, remembered: int = REMEMBERED_WORDS):
        self.vocabulary, self.remembered = Vocabulary(path), remembered
        self.encode_words = (
            self.vocabulary.encode_words if by_trie else self.vocabulary.merge_words
        )
        self.known: dict[str, bytes | None] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit integers; a null counts as empty."""
        block, size = [], 0
        for text in texts:
            block.append((text or "").split(" "))
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > self.remembered:
            self.known.clear()
        known, keep = self.known, not self.vocabulary.drops_spaces
        # The first word of a text has no space before it.
        firsts = [parts[0] for parts in block] if keep else []
        new = set()
        for parts in block:
            new.update(filterfalse(known.__contains__, parts))
        known.update(self._encode_parts(new, " " if keep else ""))
        first = self._encode_parts(set(firsts), "") if keep else known
        for parts in block:
            ids = list(map(known.__getitem__, parts))
            ids[0] = first[parts[0]]
            try:
                packed = b"".join(ids)
            except TypeError:  # a part that depends on its neighbours
                packed = self._encode_whole(" ".join(parts))
            yield np.frombuffer(packed, dtype="<i4")

    def _encode_parts(self, parts: set[str], space: str) -> dict[str, bytes | None]:
        """The packed ids of each part with ``space`` before it.

        None where white space touches the part's edge: there the split of the
        text depends on its neighbours, and the whole text must be encoded.
        """
        pieces_of, keeps = self.vocabulary.pieces, not self.vocabulary.drops_spaces
        split = {
            part: None
            if keeps and (not part or part[0].isspace() or part[-1].isspace())
            else pieces_of(part, space)
            for part in parts
        }
        return self._packed(split)

    def _encode_whole(self, text: str) -> bytes:
        return self._packed({text: self.vocabulary.pieces(text)})[text]

    def _packed(self, split: dict[str, list | None]) -> dict[str, bytes | None]:
        words = set(chain.from_iterable(filter(None, split.values())))
        added = words.intersection(self.vocabulary.added.values())
        ids = self.encode_words(words - added)
        ids.update((i, self.vocabulary.packed[i]) for i in added)
        return {
            part: None
            if pieces is None
            else ids[pieces[0]]
            if len(pieces) == 1
            else b"".join(map(ids.__getitem__, pieces))
            for part, pieces in split.items()
        }


@lru_cache(maxsize=2)
def encoder(path: str, by_trie: bool = True, remembered: int = REMEMBERED_WORDS) -> Encoder:
    """One encoder for each process, so that its tasks share known words."""
    return Encoder(path, by_trie, remembered)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def parts(batches: Iterator[pa.Array], size: int = 1000) -> Iterator[pa.Array]:
    """Batches cut smaller, as ids and decoded texts take far more memory."""
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch[at : at + size]


def encode(text: Column, path: str, remembered: int = 250_000) -> Column:
    """The token ids of a text by the tokenizer file at ``path``.

    The file must exist on every machine.  Null texts give no ids.  Each Python
    worker keeps up to ``remembered`` words with their ids; other workers may
    run beside it to use the ids, so it is fewer than memory would hold.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(path, remembered=remembered)
        for batch in parts(batches):
            arrays = list(own.encode(s.as_py() for s in batch))
            offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
            values = np.concatenate([*arrays, np.empty(0, np.int32)])
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    ship_code()
    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of token ids, added tokens included; null for null.

    Bytes that are not UTF-8 become replacement characters.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoded = decoder(path).decode
        for batch in parts(batches):
            yield pa.array(
                (decoded(s.values.to_numpy()) if s.is_valid else None for s in batch), pa.string()
            )

    ship_code()
    return text(ids)
