"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its leaf blocks.  Each block has a vector of its
tag path and one of its words, both hashed.  A bidirectional LSTM reads the
sequence both ways, so it judges a block by the whole page: a short line between
paragraphs is text, the same line between links is a menu.

The model is trained here, on pages that a generator lays out in many ways and
whose labels are therefore known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ctiflow.functions.markup import HIDDEN, VOID, attributes, read

from .common import ship_code

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 160, 48, 24
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 4
# Elements that flow inside a block; any other one begins or ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
# Opening one of these closes an open element of the same group.
SIBLINGS = {
    **dict.fromkeys(("li",), ("li",)),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("tr", "td", "th"),
    "option": ("option",),
}
DEEPEST = 64
# Blocks that a batch of pages has at most in one pass of the network; longer pages
# are read in as many.
PASS_BLOCKS = 20_000


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The leaf blocks of a page in order: tag path, text and characters in links.

    A path lists the tags from the outside, each with its classes and id, or the
    ``DEEPEST`` innermost ones, which count most; so nested tags take linear time.  White
    space in the text is single and trimmed; blocks without text are left out.
    """
    stack: list[str] = []
    path: list[str] = []  # the labels of the open elements that aren't inline
    count: Counter[str] = Counter()  # open elements by name
    found, parts, linked = [], [], 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not (count["head"] or count["title"]):
            found.append((tuple(path[-DEEPEST:]), text, linked))
        parts.clear()
        linked = 0

    def close(at: int) -> None:
        while len(stack) > at:
            name = stack.pop()
            count[name] -= 1
            if name not in INLINE:
                path.pop()

    for kind, value, rest in read(page):
        if kind == "text":
            parts.append(value)
            if count["a"]:
                linked += len(value)
        elif value in VOID:
            if value in INLINE:
                parts.append(" " if value == "br" else "")
            else:
                flush()
        elif kind == "open":
            if value not in INLINE:
                flush()
                closes = SIBLINGS.get(value, ())
                while stack and (stack[-1] == "p" or stack[-1] in INLINE or stack[-1] in closes):
                    close(len(stack) - 1)
                if value == "body":
                    close(0)
                own = attributes(rest) if rest else {}
                path.append(" ".join((value, own.get("class", ""), own.get("id", ""), own.get("role", ""))))
            stack.append(value)
            count[value] += 1
        else:
            inline = value in INLINE
            if not inline and (count[value] or value not in HIDDEN):
                flush()
            at = len(stack) - 1
            # An inline element ends only where no block has begun within it.
            while count[value] and at >= 0 and stack[at] != value and (not inline or stack[at] in INLINE):
                at -= 1
            if count[value] and at >= 0 and stack[at] == value:
                close(at)
    flush()
    return found


@lru_cache(maxsize=20_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed tags and name parts of a path; the innermost count most."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for depth, label in enumerate(reversed(path)):
        for part in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower()):
            if part:
                vector[crc32(part.encode()) % PATH_SIZE] += 1.0 / (1 + 0.2 * depth)
    return vector


def features(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """A row of inputs for each block."""
    rows = np.zeros((len(page), INPUT_SIZE), np.float32)
    for row, (path, text, linked) in zip(rows, page):
        row[:PATH_SIZE] = path_vector(path)
        words = text.lower().split()
        places = np.array([crc32(w.encode()) % WORD_SIZE for w in words])
        counts = np.bincount(places, minlength=WORD_SIZE)
        row[PATH_SIZE:-4] = np.sqrt(counts / len(words))
        row[-4:] = (
            np.log1p(len(words)) / 4,
            min(1.0, linked / len(text)),
            text[-1] in ".!?\"'”»:",
            sum(map(text.count, ",.")) / len(words),
        )
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Labeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        n, h = INPUT_SIZE, HIDDEN_SIZE

        def matrix(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {
            **{f"{k}_{d}": matrix(s, 4 * h) for d in "fb" for k, s in (("in", n), ("back", h))},
            **{f"bias_{d}": np.repeat(np.float32([0, 1, 0, 0]), h) for d in "fb"},
            "out": matrix(2 * h, 1),
            "bias": np.zeros(1, np.float32),
        }

    def _read(
        self, x: np.ndarray, mask: np.ndarray, side: str, begin: tuple | None = None, tape: list | None = None
    ) -> tuple[np.ndarray, tuple]:
        """States after each block, time first, and the last one, from which a later
        part can ``begin``; padding passes the state on.  ``tape`` records the way."""
        w, h = self.weights, HIDDEN_SIZE
        inputs = x @ w[f"in_{side}"] + w[f"bias_{side}"]
        state, cell = begin or [np.zeros((x.shape[1], h), np.float32)] * 2
        states = np.zeros((*x.shape[:2], h), np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            gates = inputs[t] + state @ w[f"back_{side}"]
            i, f, o = (sigmoid(gates[:, k * h : k * h + h]) for k in range(3))
            g, m = np.tanh(gates[:, 3 * h :]), mask[t][:, None]
            before = state, cell
            new = f * cell + i * g
            squashed = np.tanh(new)
            cell = m * new + (1 - m) * cell
            state = m * o * squashed + (1 - m) * state
            states[t] = state
            if tape is not None:
                tape.append((t, i, f, o, g, squashed, m, before))
        return states, (state, cell)

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(x, mask, d)[0] for d in "fb"], axis=2)
        return sigmoid(both @ self.weights["out"] + self.weights["bias"])[:, :, 0]

    def predict_long(self, page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
        """Like ``predict`` for one page, some blocks at a time."""
        h, total = HIDDEN_SIZE, np.zeros(len(page), np.float32)
        starts = range(0, len(page), PASS_BLOCKS)
        for side, order, out in (("f", starts, slice(0, h)), ("b", reversed(starts), slice(h, None))):
            state = None
            for at in order:
                x = features(page[at : at + PASS_BLOCKS])[:, None]
                states, state = self._read(x, np.ones(x.shape[:2], np.float32), side, state)
                total[at : at + PASS_BLOCKS] += (states[:, 0] @ self.weights["out"][out])[:, 0]
        return sigmoid(total + self.weights["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, by backpropagation through time."""
        w, h = self.weights, HIDDEN_SIZE
        tapes: dict[str, list] = {d: [] for d in "fb"}
        both = np.concatenate([self._read(x, mask, d, tape=tapes[d])[0] for d in "fb"], axis=2)
        error = (sigmoid(both @ w["out"] + w["bias"])[:, :, 0] - y) * mask / mask.sum()
        grads = {"out": np.einsum("tbh,tb->h", both, error)[:, None], "bias": error.sum(keepdims=True)[0]}
        upper = error[:, :, None] * w["out"][:, 0]
        for part, d in enumerate("fb"):
            d_in = np.zeros((*x.shape[:2], 4 * h), np.float32)
            d_back = np.zeros_like(w[f"back_{d}"])
            d_state = d_cell = np.zeros((x.shape[1], h), np.float32)
            for t, i, f, o, g, squashed, m, (state, cell) in reversed(tapes[d]):
                d_state = d_state + upper[t][:, part * h : part * h + h]
                d_new = m * (d_cell + d_state * o * (1 - squashed**2))
                gates = np.concatenate(
                    [
                        d_new * g * i * (1 - i),
                        d_new * cell * f * (1 - f),
                        m * d_state * squashed * o * (1 - o),
                        d_new * i * (1 - g**2),
                    ],
                    axis=1,
                )
                d_in[t] = gates
                d_back += state.T @ gates
                d_cell = d_new * f + (1 - m) * d_cell
                d_state = gates @ w[f"back_{d}"].T + (1 - m) * d_state
            grads |= {
                f"in_{d}": x.reshape(-1, INPUT_SIZE).T @ d_in.reshape(-1, 4 * h),
                f"back_{d}": d_back,
                f"bias_{d}": d_in.sum((0, 1)),
            }
        return grads


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array, time first, and a mask of the real blocks."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), INPUT_SIZE), np.float32)
    mask = np.zeros((longest, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


# Words and names that mark what surrounds an article on invented training pages.
FURNITURE = {
    "menu": (
        "nav|ul.menu|div#navigation|div.navbar|div.breadcrumbs|div.links",
        "home about news contact login search archive products next previous tags "
        "topics",
    ),
    "header": (
        "header|div#header|div.masthead|div.top-bar|div.site-title",
        "welcome to the official site of our daily journal sign in subscribe",
    ),
    "footer": (
        "footer|div#footer|div.copyright|div.bottom|div.colophon",
        "© copyright all rights reserved terms privacy imprint powered by ·",
    ),
    "sidebar": (
        "aside|div.sidebar|div#secondary|div.widget|div.related|section.recommended",
        "popular posts related articles recent most read categories follow us",
    ),
    "notice": (
        "div.cookie-notice|div#gdpr|div.alert|div.banner|div.popup|div.consent|"
        "div.notice",
        "we use cookies to improve your experience accept privacy policy please enable "
        "javascript",
    ),
    "advert": (
        "div.ad|div.ads|div.advert|aside.sponsored|div#advertisement|div.promo|"
        "ins.adsbygoogle",
        "advertisement sponsored buy now offer sale free shipping discount",
    ),
    "form": (
        "form|form.search|div.newsletter|form#subscribe|div.login-form",
        "enter your email address subscribe submit name password search",
    ),
    "comments": (
        "section.comments|div#comments|div.comment-list|ol.commentlist|div.disqus|"
        "div.reader-comments|div.replies",
        "reply says comment posted by i think thanks for this great article agree",
    ),
}
MAIN = (
    "article|main|div.content|div#main|div.post-body|div.entry-content|section.story|"
    "div.article-text|td|div|div.col-main|div.primary|div.body|div.text|section|div.post|div#article"
)
WRAPPERS = ("div", "div class='wrap'", "div class='container'", "div class='row'", "div id='page'")


SYLLABLES = [
    a + b
    for a in ("", *"bcdfghlmnprstvwz", "th", "sch", "é")
    for b in ("a", "e", "i", "on", "er", "ung", "ó")
]
INVENTED_WORDS = [
    "".join(random.Random(i).choices(SYLLABLES, k=1 + i % 4)) for i in range(4000)
]


def invented_page(rng: random.Random) -> tuple[str, list[bool]]:
    """An invented page and, for each of its blocks, whether it is main text."""
    html, labels = [], []

    def words(n: int) -> str:
        out = rng.choices(INVENTED_WORDS, k=n)
        for i in range(0, n, rng.randint(6, 14)):
            out[i] = out[i].capitalize()
            out[i - 1] += rng.choice(".,.")
        return " ".join(out)

    def tag(choices: str) -> tuple[str, str]:
        options = choices.split("|")
        one = options[0] if rng.random() < 0.4 else rng.choice(options)
        name, mark, value = re.match(r"(\w+)([.#]?)(.*)", one).groups()
        names = {".": f' class="{value}"', "#": f' id="{value}"', "": ""}
        return f"<{name}{names[mark]}>", f"</{name}>"

    def furniture(kind: str) -> None:
        places, typical = FURNITURE[kind]
        start, end = tag(places)
        html.append(start)
        typical = typical.split()
        prose = kind in ("advert", "comments", "notice", "footer", "sidebar") and rng.random() < 0.6
        for _ in range(rng.randint(1, 8 if kind in ("menu", "comments", "sidebar") else 2)):
            own = rng.sample(typical, min(len(typical), rng.randint(0 if prose else 1, 6)))
            if kind == "footer" and rng.random() < 0.5:
                own = ["©", f"www.{rng.choice(INVENTED_WORDS)}.example", "·"]
            text = " ".join(own + ([words(rng.randint(3, 60))] if prose or not own else []))
            if kind == "menu" or kind == "sidebar" and not prose:
                text = f"<a href='/x'>{text if rng.random() < 0.5 else words(rng.randint(1, 3))}</a>"
            inner = rng.choice(("li", "div", "p")) if kind != "menu" else rng.choice(("li", "li", "div"))
            html.append(f"<{inner}>{text}</{inner}>")
            labels.append(False)
        html.append(end)

    before = [k for k in ("notice", "header", "menu", "advert", "sidebar", "form") if rng.random() < 0.45]
    after = [k for k in ("comments", "sidebar", "advert", "form", "menu", "footer") if rng.random() < 0.45]
    for kind in before:
        furniture(kind)
    start, end = tag(MAIN)
    # Wrappers that say nothing, around the article or the whole page.
    around = rng.choices(WRAPPERS, k=rng.choice((0, 0, 0, 1, 1, 2, 3)))
    whole_page = rng.random() < 0.5
    html.insert(0 if whole_page else len(html), "".join(f"<{w}>" for w in around))
    html.append(start)
    if rng.random() < 0.7:
        html.append(f"<h1>{words(rng.randint(2, 14))}</h1>")
        labels.append(True)
    for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 14))):
        inner = rng.choice(("p",) * 8 + ("h2", "list", "blockquote", "pre", "div", "div"))
        if inner == "list":
            outer, inner = rng.choice((("ul", "li"), ("ol", "li"), ("table", "td"), ("dl", "dd")))
            items = [words(rng.randint(1, rng.choice((4, 30)))) for _ in range(rng.randint(1, 6))]
            html.append(f"<{outer}>{''.join(f'<{inner}>{x}</{inner}>' for x in items)}</{outer}>")
            labels.extend([True] * len(items))
            continue
        n = rng.randint(1, 8) if inner == "h2" or rng.random() < 0.15 else rng.randint(10, 120)
        text = words(n)
        if rng.random() < 0.15:
            text = f"<a href='/y'>{text[: n // 2 + 1]}</a>{text[n // 2 + 1 :]}"
        html.append(f"<{inner}>{text}</{inner}>")
        labels.append(True)
        if rng.random() < 0.06:
            furniture(rng.choice(("advert", "sidebar", "form", "notice")))
    if rng.random() < 0.2:
        furniture("comments")
    html.append(end + ("" if whole_page else "</div>" * len(around)))
    for kind in after:
        furniture(kind)
    html.append("</div>" * len(around) if whole_page else "")
    return "".join(html), labels


@lru_cache(maxsize=2)
def trained(pages: int = 4000, steps: int = 900, seed: int = 1) -> Labeller:
    """The labeller after training on ``pages`` invented pages.

    The same arguments always give the same model; it does not depend on the
    pages that it will read.
    """
    rng, model = random.Random(seed), Labeller(seed)
    examples = []
    for _ in range(pages):
        html, labels = invented_page(rng)
        examples.append((features(blocks(html)), np.array(labels, np.float32)))
    examples.sort(key=lambda e: len(e[0]))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        at = rng.randrange(len(examples) - 48)
        some = examples[at : at + 48]
        x, mask = padded([e[0] for e in some])
        y = np.zeros(mask.shape, np.float32)
        for k, (_, labels) in enumerate(some):
            y[: len(labels), k] = labels
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, grad in model.gradients(x, mask, y).items():  # Adam
            m, v = moments[name]
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            model.weights[name] -= (
                rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            ).astype(np.float32)
    return model


def main_texts(pages: Iterator[str | None], model: Labeller) -> list[str]:
    """The main text of each page, its blocks joined by newlines."""
    found = [blocks(page or "") for page in pages]
    texts = [""] * len(found)
    order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
    while order:
        # Pages of similar length together, the longest first.
        together = order[-max(1, min(256, PASS_BLOCKS // len(found[order[-1]]))) :]
        del order[-len(together) :]
        if len(found[together[0]]) > PASS_BLOCKS:
            chance = model.predict_long(found[together[0]])[:, None]
        else:
            chance = model.predict(*padded([features(found[i]) for i in together]))
        for k, i in enumerate(together):
            texts[i] = "\n".join(b[1] for b, p in zip(found[i], chance[:, k].tolist()) if p > 0.5)
    return texts


def main_text(html: Column) -> Column:
    """The main text of a page: articles without what surrounds them.

    A null or empty page, or one without main text, gives the empty text.
    """
    ship_code()
    model = trained()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), 500):
                out += main_texts(batch[at : at + 500].to_pylist(), model)
            yield pa.array(out, pa.string())

    return text(html)
