import random

import numpy as np
from plain import ODD, bag, sentence, similarity
from pyspark.sql import functions as F

from ctiflow.llm import near_dedup


def classes(texts):
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def edited(text, places):
    w = text.split()
    for i in places:
        w[i] = f"edit{i}"
    return " ".join(w)


def test_classes_equal_all_pairs(documents):
    base = sentence(0, 300)
    texts = [*ODD, "", base, base, edited(base, [10]), edited(base, [10, 100, 200])]
    texts += [edited(base, range(0, 300, 20)), sentence(150, 300), sentence(9000, 300), "one"]
    texts += [edited(sentence(5000, 100), [3 * k]) for k in range(12)]
    got = {r.doc: r.root for r in near_dedup.near_copies(documents(texts)).collect()}
    assert got == classes(texts)


def test_large_groups_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL_GROUP", 3)
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    rng = random.Random(3)
    base = sentence(0, 120)
    texts = [edited(base, rng.sample(range(120), 3)) for _ in range(40)]
    got = {r.doc: r.root for r in near_dedup.near_copies(documents(texts), trials=1).collect()}
    assert got == classes(texts)


def test_texts_that_share_a_common_phrase_only(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL_GROUP", 3)
    compared = []
    blocks = near_dedup.linked_blocks
    monkeypatch.setattr(
        near_dedup, "linked_blocks", lambda m, *a: compared.append(m.select("node").distinct().count()) or blocks(m, *a)
    )
    # Two thirds of each text are the same phrase; some texts have one near copy.
    texts = [f"{sentence(0, 140)} {sentence(1000 * k, 60)}" for k in range(1, 60)]
    texts += [edited(t, [199]) for t in texts[:20]]
    got = {r.doc: r.root for r in near_dedup.near_copies(documents(texts), trials=1).collect()}
    assert got == classes(texts)
    assert compared == [0]


def test_rarest_runs_of_similar_texts_meet(spark):
    rng = random.Random(5)
    bags = []
    for node in range(0, 120, 2):
        runs = rng.sample(range(-2000, 2000), rng.randint(1, 60))
        swapped = len(runs) // 10
        new = list(range(5000 + node * 10, 5000 + node * 10 + swapped))
        bags += [(node, node, runs), (node + 1, node + 1, runs[swapped:] + new)]
    table = spark.createDataFrame(bags, "node long, root long, bag array<int>")
    rare = {}
    for r in near_dedup.rarest_runs(table, 0.8).collect():
        rare.setdefault(r.node, set()).add(r.run)
    for node in range(0, 120, 2):
        assert rare[node] & rare[node + 1]
        assert len(rare[node]) <= 0.2 * len(bags[node][2]) + 1


def test_runs_of_one_class_make_no_rows(spark):
    # Half of each text is a common phrase; of the rest, only two texts share a part.
    common = list(range(100))
    bags = [(k, k, common + list(range(1000 * k, 1000 * k + 100))) for k in range(1, 41)]
    bags += [(41, 41, common + list(range(1000, 1095)) + list(range(41000, 41005)))]
    # These two are in one class already, so that their own runs connect nothing new.
    bags += [(k, 42, common + list(range(42000, 42100))) for k in (42, 43)]
    table = spark.createDataFrame(bags, "node long, root long, bag array<int>")
    rare = near_dedup.rarest_runs(table, 0.8).collect()
    assert {r.node for r in rare} == {1, 41}
    assert {r.run for r in rare} <= set(range(1000, 1095))
    assert {r.run for r in rare if r.node == 1} & {r.run for r in rare if r.node == 41}


def test_signatures_estimate_weighted_similarity():
    a = "to be or not to be that is " * 30 + sentence(0, 200)
    b = "to be or not to be that is " * 10 + sentence(0, 260)
    data = (a + b).encode()
    bounds = np.array([0, len(a.encode()), len(data)])
    text, runs, _, _ = near_dedup.bags(np.frombuffer(data, np.uint8), bounds)
    assert [int((text == i).sum()) for i in (0, 1)] == [bag(a).total(), bag(b).total()]
    agree = []
    for seed in range(20):
        signed = near_dedup.signatures(text, runs + np.uint64(seed), 2)
        agree.append((signed[0] == signed[1]).mean())
    assert abs(np.mean(agree) - similarity(a, b)) < 0.04


def test_empty_table(documents):
    assert near_dedup.near_copies(documents(["x"]).where(F.lit(False))).count() == 0
