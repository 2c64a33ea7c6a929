import os
from collections import defaultdict

import numpy as np
from plain import ODD, sentence
from tokenizers import Tokenizer

import corpus_pipeline


def test_sequences_hold_the_ids_of_all_texts(spark, documents, tokenizer_dir):
    texts = [*ODD, sentence(0, 3000), "end"]
    docs = documents(texts)
    # A repeated row and one without an id keep their pieces too.
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").selectExpr(
        "cast(null as long)", "text", "lang", "source", "words"
    ))
    sequences = defaultdict(list)
    for r in corpus_pipeline.packed_sequences(spark, docs, "").collect():
        sequences[r.sequence_id].append((r.offset, r.doc_id, r.piece, r.ids))
    found = defaultdict(list)
    for pieces in sequences.values():
        at = 0
        for offset, doc, piece, ids in sorted(pieces, key=lambda p: p[0]):
            assert offset == at
            at += len(ids) // 4
            found[doc].append((piece, np.frombuffer(ids, "<u4").tolist()))
        assert at <= 4096
    own = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    ids = {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert max(map(len, ids.values())) > 4096
    assert found.pop(None) == [(0, ids[4])]
    assert found.pop(3) == [(0, ids[3])] * 2
    assert {d: sum((x for _, x in sorted(p)), []) for d, p in found.items()} == {
        i: x for i, x in ids.items() if i != 3
    }


def test_repeated_rows_and_rows_without_an_id(spark):
    shared = sentence(500, 20)
    # A made-up credential.
    secret = "password = Zq83hTnv62LmXw"
    rows = [
        (1, sentence(0, 60)),
        (1, sentence(0, 60)),
        (2, f"{sentence(100, 40)} {shared}"),
        (None, sentence(0, 60)),
        (None, f"{shared} {sentence(200, 40)} {secret}"),
        (None, f"{shared} {sentence(200, 40)} {secret}"),
    ]
    # Columns may have names that the stages use themselves.
    docs = spark.createDataFrame(
        [(i, t, "en", "host", 7, "own", 8) for i, t in rows],
        "doc_id long, text string, lang string, source string, row_key int, spans string, live_spans int",
    )

    def left(docs):
        return sorted(((r.doc_id or 0, r.text.strip()) for r in docs.collect()))

    single = corpus_pipeline.near_duplicates(spark, docs, "")
    assert left(single) == [(0, rows[4][1]), (1, rows[0][1]), (2, rows[2][1])]
    shorter = corpus_pipeline.repeated_passages(spark, single, "")
    assert left(shorter) == [
        (0, f"{sentence(200, 40)} {secret}"), (1, rows[0][1]), (2, rows[2][1])
    ]
    last = corpus_pipeline.live_secrets(spark, shorter, "")
    assert {(r.row_key, r.spans, r.live_spans) for r in last.collect()} == {(7, "own", 8)}
    masked = dict(left(last))
    assert masked[0] == f"{sentence(200, 40)} [SECRET]"
