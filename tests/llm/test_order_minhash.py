from plain import ODD, sentence
from pyspark.sql import functions as F

from ctiflow.llm.order_minhash import fingerprint, likeness


def alike(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a string, b string")
    prints = df.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [r[0] for r in prints.select(likeness(F.col("a"), F.col("b"))).collect()]


def test_order_counts_and_equal_texts_are_alike(spark):
    text = sentence(0, 400)
    w = text.split()
    moved = " ".join(x for i in range(0, 400, 5) for x in reversed([*w[i : i + 5]]))
    halves = " ".join(w[200:] + w[:200])
    edited = " ".join(w[:380] + ["new"] * 20)
    same, little, swapped, shuffled, other = alike(
        spark, [(text, text), (text, edited), (text, halves), (text, moved), (text, sentence(5000, 400))]
    )
    assert same == 1.0 and other == 0.0
    assert 0.7 < little < 1.0
    # The swapped halves have nearly the same runs of words, but not their order.
    assert 0.3 < swapped < 0.7 < little
    assert shuffled < 0.1


def test_occurrences_count(spark):
    once, often = alike(spark, [("a a a", "a a a"), ("a a a", "a a a a")])
    assert once == 1.0 and often < 1.0


def test_order_counts_in_short_texts(spark):
    pairs = []
    for i in range(30):
        w = sentence(1000 * i, 40).split()
        pairs.append((" ".join(w), " ".join(w[20:] + w[:20])))
    # Of 38 runs 36 are shared, and about half of their pairs keep their order.
    assert 0.3 < sum(alike(spark, pairs)) / len(pairs) < 0.5


def test_every_repeat_counts(spark):
    passages = [sentence(1000 * i, 100) + " " for i in range(20)]
    found = alike(spark, [(p * 2, p * 10) for p in passages])
    # A fifth of the numbered runs is shared, so a 25th of their pairs.
    assert sum(found) / len(found) < 0.1


def test_odd_texts(spark):
    texts = [t or "" for t in ODD]
    assert alike(spark, [(t, t) for t in texts]) == [1.0] * len(texts)
    assert alike(spark, [("", "one"), ("one", "two")]) == [0.0, 0.0]
