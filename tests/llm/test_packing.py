import os
import zlib
from collections import defaultdict

import numpy as np
from plain import ODD, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ctiflow.llm.packing import best_fit, cut, least_bins, pack


def sequences(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append((r.offset, r.length))
    for parts in found.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        yield at


def test_pieces_and_places(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = [*ODD, sentence(0, 900), "end"]
    pieces = cut(documents(texts), path, capacity=100)
    rows = pack(pieces, capacity=100).collect()
    expected = set()
    for i, text in enumerate(texts):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 100):
            part = np.array(ids[k : k + 100], "<u4").tobytes()
            expected.add((i, k // 100, k, len(part) // 4, zlib.crc32(part)))
    assert {(r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in rows} == expected
    assert max(sequences(rows)) <= 100


def test_groups_exchange_until_certified(spark):
    rng = np.random.default_rng(5)
    lengths = rng.integers(20, 70, 600).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    rows = pack(pieces, capacity=100, group_size=100).collect()
    assert sorted(r.id for r in rows) == list(range(600))
    used = list(sequences(rows))
    assert max(used) <= 100
    assert len(used) <= 1.04 * least_bins(np.array(lengths), 100)


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 31, rng.integers(0, 40))
        assert -(-lengths.sum() // 30) <= least_bins(lengths, 30) <= best_fit(lengths, 30)[2]
    # Three pieces over half need three sequences, which their sum doesn't show.
    assert least_bins(np.array([16, 16, 16]), 30) == 3


def test_empty_table(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    assert pack(cut(documents(["x"]).where(F.lit(False)), path)).count() == 0
