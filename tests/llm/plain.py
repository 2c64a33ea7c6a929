"""Plain versions of the corpus operators, and rows that tests build."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Odd texts: nothing, only white space, control characters, one long word,
# several alphabets, and a line that repeats.
ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "a\x0bb\x0cc\r\nd",
    "x" * 3000,
    "É è ß 日本語 😀 word",
    "same line here\n" * 40,
]


def sentence(start, n):
    return " ".join(f"w{start + i}" for i in range(n))


def words(text):
    return WORD.findall(text or "")


def bag(text, k=5):
    w = words(text)
    return Counter(tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))) if w else Counter()


def similarity(a, b):
    shared = (bag(a) & bag(b)).total()
    total = bag(a).total() + bag(b).total() - shared
    return shared / total if total else 1.0
