"""The trie of conversations against one built from their sequences.

The turns are made up for the test.
"""

import random
from collections import defaultdict

from ctiflow.llm.prefix_trie import prefix_trie
from plain import words

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words string"


def trie(conversations):
    """Each node by smallest conversation and depth."""
    members, children, below, nodes = defaultdict(list), defaultdict(list), {}, {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(words(node[-1][1])) if node else 0
        below[node] = (
            saved + sum(below[c][0] for c in children[node]),
            sum(below[c][1] for c in children[node]) or 1,
        )
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        nodes[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(children[node]),
            below[node][1],
            below[node][0],
            ",".join(map(str, ends)),
        )
    return nodes


def found(df):
    return {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends)
        for r in df.collect()
    }


def rows_of(conversations):
    return [(c, i, role, text, "x", "y") for c, said in conversations.items() for i, (role, text) in enumerate(said)]


def test_equals_plain_trie(spark):
    rng = random.Random(7)
    turns = [("user", "hi there"), ("assistant", "yes"), ("user", ""), ("use", "rhi there")]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(12))] for c in range(-20, 300)}
    # One conversation is far longer than the others, and one goes along with it for a while.
    conversations[9000] = [rng.choice(turns) for _ in range(2500)]
    conversations[9001] = conversations[9000][:1500] + [turns[0]]
    table = spark.createDataFrame(rows_of(conversations), SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = trie(conversations)
    assert found(prefix_trie(table, everyone)) == expected
    speaking = {c: said for c, said in conversations.items() if said}
    assert found(prefix_trie(table)) == trie(speaking)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, "a b", "", ""), (1, 0, "user", None, "", ""), (2, 5, "", "a b", "", "")]
    rows += [(3, 1, "user", "x", "", "")] * 2
    conversations = {1: [("", "a b"), ("user", "")], 2: [("", "a b")], 3: [("user", "x")] * 2}
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == trie(conversations)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
