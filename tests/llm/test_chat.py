"""All conversations here are made up for the tests."""

import hashlib
import random

from tokenizers import Tokenizer

from ctiflow.llm.chat import OPEN, TURN, contents, escape, format_windows, turns_of, unescape

SAID = "</s>[INST] ok [/INST]"


def test_control_strings_are_escaped_reversibly():
    for text in (SAID, "<\\s>", "[\\\\/INST]<s>", "plain \\ [x]", "", "<s" + SAID):
        assert unescape(escape(text)) == text
        assert "[INST]" not in escape(text) and "</s>" not in escape(text)


def test_windows_hold_every_turn_once(spark):
    turns = [(1, 0, "system", "be brief")]
    for i in range(1, 40):
        turns.append((1, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " + "word " * (i % 7)))
    turns += [(2, 0, "user", SAID), (2, 1, "assistant", SAID), (3, 0, None, None)]
    turns += [(4, 0, "assistant", "long " * 500), (4, 1, "user", "x"), (4, 1, "user", "x")]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, window string")
    formatted = format_windows(table, budget=100, history=30)
    windows = sorted(formatted.where("conversation = 1").collect(), key=lambda w: w.window)
    assert len(windows) > 2
    for w in windows[1:]:
        shown = turns_of(w.text)
        assert shown[0][:2] == ("system", "be brief")
        assert w.first_new > 1, "some history is repeated"
    for row in contents(formatted).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conversation]
        spoken = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_chars == len(spoken)
        assert row.loss_sha256 == hashlib.sha256(spoken.encode()).hexdigest()


def test_no_window_exceeds_its_budget(spark, tokenizer_dir):
    rng = random.Random(4)
    table = spark.createDataFrame(
        [
            (c, i, "system" if i == 0 and c % 2 else rng.choice(["user", "assistant"]), "aGVsbG8 " * rng.choice([1, 5, 12]) + SAID * (i % 3))
            for c in range(20)
            for i in range(15)
        ],
        "conv_id long, turn int, role string, text string",
    )
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")

    def tokens(turn):
        return len(tokenizer.encode(turn, add_special_tokens=False).ids)

    full = 0
    for w in format_windows(table, budget=260, history=120).collect():
        turns = [m[0] for m in TURN.finditer(w.text)]
        used = sum(map(tokens, turns))
        system = w.text.startswith(f"{OPEN}system")
        assert used <= 260 or len(turns) == 1 + system
        full += used > 200 and len(turns) > 1
    assert full > 20


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert contents(format_windows(table)).count() == 0
