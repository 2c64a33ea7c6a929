"""All pages here are made up for the tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

from ctiflow.llm import html_text
from ctiflow.llm.html_text import blocks, features, invented_page, main_text, main_texts, padded, trained

PROSE = "The river rose again last night, and most of the lower town was cut off until the morning."


@pytest.fixture(scope="module")
def model():
    return trained()


def test_blocks_split_and_clean():
    page = (
        "<!-- x --><title>t</title><script>a<b</script><p>one&amp;<b>two</b>\n three<br>four"
        "<p>five<ul><li><a href=x>six</a><li>seven</ul>eight < nine"
    )
    assert [b[1] for b in blocks(page)] == ["one&two three four", "five", "six", "seven", "eight < nine"]
    assert blocks("") == [] and blocks("<div><p></div>") == []


def test_hidden_elements_without_an_end_hide_nothing():
    page = '<p>one</p><svg class="i"/><p>two</p><object data=x><p>three</p><noscript><p>four</p><svg><text>no</text></svg>five'
    assert [b[1] for b in blocks(page)] == ["one", "two", "three", "four", "five"]


def test_nested_tags_take_linear_time():
    def seconds(n):
        start = time.process_time()
        assert len(blocks("<div>x" * n + "<b>" + "</i>" * n)) == n
        return time.process_time() - start

    assert min(seconds(40_000) for _ in range(3)) < 12 * min(seconds(10_000) for _ in range(3))


def test_a_long_page_is_read_in_parts(model, monkeypatch):
    page, _ = invented_page(random.Random(8))
    whole = model.predict(*padded([features(blocks(page))]))[:, 0]
    monkeypatch.setattr(html_text, "PASS_BLOCKS", 5)
    assert len(whole) > 10
    assert abs(model.predict_long(blocks(page)) - whole).max() < 1e-5


def test_held_out_pages(model):
    rng, right, total = random.Random(12345), 0, 0
    for _ in range(300):
        html, labels = invented_page(rng)
        chance = model.predict(*padded([features(blocks(html))]))[:, 0]
        right += sum((p > 0.5) == label for p, label in zip(chance, labels))
        total += len(labels)
    assert right / total > 0.98


def test_article_without_its_surroundings(model):
    page = f"""<html><body><header>The Daily Example</header>
    <nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies to improve your experience. Accept</p></div>
    <article><h1>The river rose</h1><p>{PROSE}</p><p>{PROSE} &quot;It was &eacute;norme.&quot;</p></article>
    <section class="comments"><p>Anna says: thanks for this great article</p></section>
    <form><p>Subscribe: enter your email</p></form>
    <footer>&copy; The Daily Example, all rights reserved</footer></body></html>"""
    expected = f'The river rose\n{PROSE}\n{PROSE} "It was énorme."'
    assert main_texts([page, None, ""], model) == [expected, "", ""]


def test_lists_and_pages_without_telling_tags(model):
    lists = f"<nav><a href=/>Home</a></nav><article><p>{PROSE}</p><ul><li>point one<li>point two</ul></article>"
    plain = f"""<div><a href=/>Home</a> <a href=/b>Blog</a></div><div class="row"><div class="col-main">
    <h2>The river rose</h2><div>{PROSE}</div><div>{PROSE}</div></div></div><div class="foot">Copyright</div>"""
    expected = [f"{PROSE}\npoint one\npoint two", f"The river rose\n{PROSE}\n{PROSE}"]
    assert main_texts([lists, plain], model) == expected


def test_column(spark):
    page = f"<nav><a href=/>Home</a></nav><article><p>{PROSE}</p><p>{PROSE}</p></article>"
    df = spark.createDataFrame([(page,), (None,), ("",), ("<![odd[ x ]]>",)], "html string")
    assert [r[0] for r in df.select(main_text(F.col("html"))).collect()][:3] == [f"{PROSE}\n{PROSE}", "", ""]
    assert df.where(F.lit(False)).select(main_text(F.col("html"))).count() == 0
