from collections import Counter

from plain import ODD, sentence, words
from pyspark.sql import functions as F

from ctiflow.llm.quality import beta_prior, judge, keep_good


def measured(text):
    w = words(text)
    runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if words(x)]
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(documents):
    texts = [*ODD, sentence(0, 30) + "\n" + sentence(5, 20), "a b # $ <tag> " * 9, sentence(0, 25)]
    rows = judge(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == measured(texts[row.doc_id]), texts[row.doc_id]
        failed = got[0] < 20 or 100 * got[4] > 30 * got[0]
        assert row.base_failed == failed
        assert not (failed and row.kept)


def test_a_bad_host_loses_good_documents_but_a_small_one_does_not(documents):
    bad = {i: "bad" for i in range(60)}
    texts = ["too short"] * 59 + [sentence(0, 40)] + [sentence(100 * i, 40) for i in range(1, 60)]
    texts += ["short", sentence(9000, 40)]
    hosts = bad | {i: "good" for i in range(60, 119)} | {119: "small", 120: "small"}
    docs = documents(texts, hosts)
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert 59 not in kept
    assert set(range(60, 119)) <= kept and 120 in kept
    assert {r.doc_id for r in keep_good(docs).collect()} == kept
    assert keep_good(docs).columns == docs.columns


def test_empty_table(documents):
    empty = documents(["x"]).where(F.lit(False))
    assert judge(empty).count() == 0
    assert keep_good(empty).count() == 0


def test_prior_follows_the_hosts():
    a, b = beta_prior(100, 10, 10 * 0.1 + 5)
    assert abs(a / (a + b) - 0.1) < 1e-9
    assert beta_prior(0, None, None) == beta_prior(10, 0, 0.0) == (1.0, 1.0)
