import os
import random

import pytest
from plain import ODD, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ctiflow.llm.bpe import Decoder, Encoder, decode, encode

TEXTS = [
    *ODD,
    "a  b",
    "  a b ",
    " a" * 5 + "   b\n\n c \n",
    "it's we'll don'T <|endoftext|> x<|startoftext|>y",
    "ΑΣ ΟΔΟΣ İstanbul é \x1c a\x1cb </w>",
    "1234 5,6;; ...!?",
    sentence(0, 300),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("by_trie", [True, False])
def test_ids_equal_the_tokenizers_library(tokenizer_dir, name, by_trie):
    path = os.path.join(tokenizer_dir, name)
    rng = random.Random(1)
    letters = "abcdeéthingßー' .,-\n"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(300)]
    expected = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    own = Encoder(path, by_trie)
    for _ in range(2):  # new words, then remembered ones
        assert [x.tolist() for x in own.encode(texts)] == [e.ids for e in expected]


def test_round_trip_in_spark(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoded = documents(TEXTS).select("doc_id", encode(F.col("text"), path).alias("ids"))
    rows = encoded.select("doc_id", decode(F.col("ids"), path).alias("text")).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_broken_characters_decode_as_the_library_does(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    ids = next(Encoder(path).encode(["日本😀 x"]))
    for some in (ids[1:], ids[:-3], ids[::2]):
        expected = Tokenizer.from_file(path).decode(some.tolist(), skip_special_tokens=False)
        assert Decoder(path).decode(some) == expected
