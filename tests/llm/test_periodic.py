"""Periodic runs against a search of every lag."""

import random

import pytest

from ctiflow.llm.periodic import periodic_runs
from plain import ODD, words


def runs(w):
    """All runs, from comparing every word with that at every distance."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def left(w, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def looping(rng):
    """A text of few or many different words, of which a part repeats."""
    text = [f"w{rng.randrange(rng.choice([1, 2, 3, 30]))}" for _ in range(rng.choice([11, 12, 40, 150]))]
    start, period = rng.randrange(len(text)), rng.randrange(1, 30)
    for i in range(start, rng.randrange(start, len(text)) + 1):
        text[i] = text[start + (i - start) % period]
    return rng.choice([" ", "\n", " \t "]).join(text)


def thue_morse(n):
    return " ".join("ab"[i.bit_count() % 2] for i in range(n))


def test_equals_search_of_every_lag(spark, documents):
    rng = random.Random(3)
    # The words of a chain recur once each, and each cut bares the next one.
    chain = " ".join(f"{i + 1} {i}" for i in range(500))
    texts = [*ODD, *(looping(rng) for _ in range(600)), thue_morse(700), "start " + chain, "a b c " * 300]
    got = {r.id: r for r in periodic_runs(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        expected = runs(words(text))
        assert [tuple(r) for r in got[i].runs] == expected, text
        assert got[i].text == left(words(text), expected)


@pytest.mark.parametrize("period", [1, 7, 40_000])
def test_long_texts(spark, documents, period):
    text = " ".join(f"w{i % period}" for i in range(100_000))
    row = periodic_runs(documents([text])).first()
    assert [tuple(r) for r in row.runs] == [(0, 100_000, period)]
    assert len(row.text.split()) == period


def test_rows_without_id_and_empty_table(spark, documents):
    docs = spark.createDataFrame([(None, None, 1), (None, "a " * 12, 2), (1, "b", 3), (1, "b", 4)], "doc_id long, text string, runs int")
    assert sorted(len(r.runs) for r in periodic_runs(docs).collect()) == [0, 0, 0, 1]
    assert periodic_runs(docs.where("false")).count() == 0
