"""Searches and the daily briefing against plain Python, and in several loads."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from ctiflow import jobs
from ctiflow.operators import search
from ctiflow.operators.increments import Increments
from ctiflow.sources.tables import Tables
from ctiflow.streaming import briefing, lookups
from test_store_brute_force import folders

each_folder = pytest.mark.parametrize("folder", folders())


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def tables(spark, scratch_dir):
    return Increments(spark, scratch_dir + "/tables")


def plain_words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


def plain_search(texts, queries):
    """``texts`` maps a hash to title and summary; scores of the best ten per query."""
    counts = {h: Counter(plain_words(f"{title or ''} {summary or ''}")) for h, (title, summary) in texts.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    spread = Counter(w for c in counts.values() for w in c)
    found = []
    for query in dict.fromkeys(queries):
        scores = defaultdict(float)
        for w in set(plain_words(query)):
            rarity = math.log(1 + (len(counts) - spread[w] + 0.5) / (spread[w] + 0.5))
            for h, c in counts.items():
                if c[w]:
                    scores[h] += rarity * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
        best = sorted(scores.items(), key=lambda e: (-round(e[1], 6), e[0]))[:10]
        found += [(query, i + 1, h, texts[h][0], round(s, 6)) for i, (h, s) in enumerate(best)]
    return sorted(found, key=repr)


def rounded(df):
    return rows(df.withColumn("score", F.round("score", 6)))


def test_index_grows_by_loads(spark, tables):
    # Made-up stories: no title or text, ties, repeated words, marks and capitals.
    texts = {
        "a": ("Worm, worm; WORM", "spreads"),
        "b": ("Worm", None),
        "c": ("worm", ""),
        "d": (None, "Ångström <b>worm</b>_x2"),
        "e": ("", ""),
        "f": ("ΟΔΟΣ 2026", "long " * 300),
    }
    stories = spark.createDataFrame([(h, *t) for h, t in texts.items()], "content_hash string, title string, summary string")
    asked = ["worm b", "ångström", "οδος", "worm b", "...", "", "absent", "X2 long long"]
    search.extend_index(tables, stories.where("content_hash < 'c'"))
    search.extend_index(tables, stories.where("content_hash > 'a'"))
    search.extend_index(tables, stories)
    expected = plain_search(texts, asked)
    assert len(expected) == 8
    assert rounded(search.search(tables, asked)) == expected
    assert search.search(tables, []).count() == 0


def test_search_of_an_empty_index(spark, tables):
    search.extend_index(tables, spark.createDataFrame([], "content_hash string, title string, summary string"))
    assert search.search(tables, ["worm"]).count() == 0


def test_briefing_of_batches_in_any_order(spark, data_dir, scratch_dir, tables):
    folder, path = data_dir + "/sf0.001", scratch_dir + "/payloads"
    t = Tables(spark, folder)
    whole = rows(jobs.daily_briefing(spark, folder))
    part = F.pmod(F.xxhash64("payload_id"), F.lit(3))
    # Later fetches come first, and the last batch comes twice.
    for k in (2, 0, 1, 1):
        t.payloads.where(part == k).coalesce(1).write.mode("append").parquet(path)
        lookups.follow_payloads(spark, path, tables, briefing.take_briefing(t.watchlist_lines))
    assert rows(briefing.read_briefing(tables)) == whole
    assert tables.read("briefing").where("load = 3").count() == 0
    assert tables.read("briefing").where("change < 0").count() > 0
    day = whole[len(whole) // 2][0]
    assert isinstance(day, dt.date)
    assert rows(briefing.read_briefing(tables, day)) == [r for r in whole if r[0] == day]
