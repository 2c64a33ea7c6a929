from plain import ODD, sentence, words
from pyspark.sql import functions as F

from ctiflow.llm import substring_dedup
from ctiflow.llm.substring_dedup import WINDOW, remove_repeats


def kept_words(texts):
    seen, kept = set(), []
    for text in texts:
        w = words(text)
        windows = [tuple(w[i : i + WINDOW]) for i in range(len(w) - WINDOW + 1)]
        gone = {i + k for i, x in enumerate(windows) if x in seen for k in range(WINDOW)}
        seen.update(windows)
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return kept


def test_every_repeated_window_goes(documents):
    long = sentence(0, 400)
    texts = [
        *ODD,
        long,
        long,
        "new start " + sentence(50, WINDOW) + " new end",
        "one short " + sentence(50, WINDOW - 1) + " of a window",
        # Two factors from different documents that overlap.
        sentence(1000, 20) + " " + sentence(100, 6),
        sentence(1010, 10) + " " + sentence(100, 20),
        "x " * 50 + sentence(2000, 15) + " " + sentence(2000, 15),
    ]
    rows = {r.doc_id: r for r in remove_repeats(documents(texts)).collect()}
    assert {i: words(rows[i].text) for i in rows} == dict(enumerate(kept_words(texts)))
    assert rows[0].text is None and rows[8].text == long and rows[8].words == "extra"


def test_white_space_of_kept_words_stays(documents):
    part = sentence(0, WINDOW)
    texts = [part, f"a\n\nb {part}\n\tc  d"]
    rows = {r.doc_id: r.text for r in remove_repeats(documents(texts)).collect()}
    assert rows[1] == "a\n\nb c  d"


def test_repeated_rows_stay_and_empty_table(documents):
    docs = documents([sentence(0, 30)])
    assert [r.text for r in remove_repeats(docs.union(docs)).collect()] == [sentence(0, 30)] * 2
    assert remove_repeats(docs.where(F.lit(False))).count() == 0


def test_common_phrase_is_spread_over_the_index(documents, monkeypatch):
    # Twelve phrases that are in every text, between words that no other text has.
    texts = [
        " ".join(f"{sentence(1000 * i + 20 * k, 8)} {sentence(10**6 + 10 * k, 5)}" for k in range(12))
        for i in range(300)
    ]
    texts += [texts[7], "x " + texts[8][:400], texts[9][300:]]
    monkeypatch.setattr(substring_dedup, "MEASURED", 0.5)
    monkeypatch.setattr(substring_dedup, "INDEX_BYTES", 1500)
    docs = documents(texts)
    source = docs.select("doc_id", "text")
    size = sum(map(len, texts))
    parts = 1 + size // 1500

    def largest(*split):
        blocks = source.mapInArrow(substring_dedup.index_blocks(parts, *split), substring_dedup.BLOCKS)
        sizes = blocks.groupBy("part").agg(F.sum(F.size("windows")).alias("n"))
        found = sorted(r.n for r in sizes.collect())
        return found[-1] / found[len(found) // 2]

    crowded, more = substring_dedup.crowded_parts(source, parts)
    assert len(crowded) and more > len(crowded)
    assert largest() > 8
    assert largest(crowded, more) < 5
    rows = {r.doc_id: words(r.text) for r in remove_repeats(docs).collect()}
    assert rows == dict(enumerate(kept_words(texts)))
