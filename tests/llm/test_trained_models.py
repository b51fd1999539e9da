"""Trained operators: accuracy on held-out or labelled rows, and odd inputs."""

from __future__ import annotations

import html
import os
import re
import subprocess
import sys
import time

import pytest
from made_texts import DOCUMENTS, documents
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tarmac.llm import language, main_text, quality, queries
from tarmac.llm.html_blocks import Block, blocks


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_language_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", "text")
    found = queries.document_languages(spark, tables).where("held_out").join(docs, "doc_id").where("lang is not null and lang_pred != 'und'")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.9


def test_language_of_odd_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = documents(spark, [None, "", "123 !?", "a", "the " * 100000]).withColumn("score", F.lit("clashing"))
    rows = sorted(language.identify(odd, language.train(docs.limit(200))).collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and rows[0].score == 0
    assert all(0 <= r.score <= 1 for r in rows)
    unlearned = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.identify(odd, unlearned).collect()} == {"und"}


def test_quality_keeps_clean_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = queries.document_quality(spark, tables).join(labels, "doc_id")
    cases = ("label = 1", "label = 1 and keep", "label = 0", "label = 0 and not keep")
    clean, kept, junk, dropped = found.agg(*[F.count_if(F.expr(case)) for case in cases]).first()
    assert kept / clean > 0.95 and dropped / junk > 0.7


def test_quality_of_odd_texts(spark, tables):
    weights = quality.train(spark.read.parquet(f"{tables}/documents.parquet"))
    odd = documents(spark, [None, "", " ", "\U0001f600", "a " * 200000]).withColumn("keep", F.lit("clashing"))
    rows = quality.score_quality(odd, weights).collect()
    assert len(rows) == 5 and all(0 <= r.quality <= 1 and r.keep == (r.quality >= 0.5) for r in rows)
    assert quality.score_quality(spark.createDataFrame([], DOCUMENTS), weights).count() == 0


def article(page: str | None) -> str:
    """Main text of the tables' pages, whose articles are marked as such."""
    inside = re.search(r"<article>(.*?)</article>", page or "", re.S)
    blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", inside[1].replace("<br>", " "))) if inside else []
    return "\n\n".join(text for text in (" ".join(html.unescape(b).split()) for b in blocks) if text)


@pytest.mark.parametrize("tag", ["<svg/>", '<svg class="a>b" />', "<svg viewBox='0 0 1 1'/>", "<button-group>", "<title-bar x='1'>", "<svg><path/>gone</svg>", "<script>gone</script>", "<TITLE\n>gone</TITLE>"])
def test_text_after_hidden_and_similar_tags_stays(tag):
    page = f"<p>one</p>{tag}<p>two</p><svg><path d=''/>gone</svg><button>gone</button><title>gone</title><p>three</p>"
    assert [block.text for block in blocks(page)] == ["one", "two", "three"]


def test_long_pages_are_learned(spark):
    """Made-up pages of more than 80 blocks each, with menus around the article."""
    pages = [(i, "u", "<nav>" + "<li>menu entry</li>" * 40 + "</nav><article>" + f"<p>Sentence {i} of the story goes on here.</p>" * 60 + "</article><footer>" + "<p>imprint</p>" * 9 + "</footer>") for i in range(12)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for row in main_text.extract(table, main_text.train(table)).collect():
        assert row.text == "\n\n".join([f"Sentence {row.page_id} of the story goes on here."] * 60)


@pytest.mark.parametrize(
    ("page", "label"),
    [
        ('<div class="comments"><div class="comment-content">x</div></div>', 0),
        ('<aside><div class="widget-content">x</div></aside>', 0),
        ('<div class="search"><div class="content">x</div></div>', -1),
        ('<main><div class="post-content">x</div></main>', 1),
        ('<article><div class="share">x</div></article>', 0),
        ("<div>x</div>", -1),
    ],
)
def test_labels_heed_outer_marks(page, label):
    assert [main_text.weak_label(block) for block in blocks(page)] == [label]


def test_every_word_of_a_block_counts():
    text = ["word"] * 40
    seen = {main_text.vector(Block(" ".join(text[:k] + ["other"] + text[k + 1 :]), ("p",), 0.0)).tobytes() for k in range(39)}
    assert len(seen) == 1 and main_text.vector(Block(" ".join(text), ("p",), 0.0)).tobytes() not in seen


def test_main_text_of_pages(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    weights = main_text.train(pages)
    rows = main_text.extract(pages, weights).join(pages.select("page_id", "html"), "page_id").collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    assert sum(r.text == article(r.html) for r in rows) > 0.98 * len(rows)
    odd = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p"), (None, "u", "<div>" * 5000)], "page_id long, url string, html string")
    assert sorted((r.page_id or 0, r.text) for r in main_text.extract(odd, weights).collect()) == [(0, ""), (1, ""), (2, ""), (3, "")]


ARTICLE = [
    "The council approved the new bridge on Tuesday after two years of debate.",
    "Work is expected to begin in spring, and the road will stay open for most of that time.",
    "Residents had asked for a wider path for bicycles, which the plan now includes.",
    "The mayor said that the costs would be shared by both towns, as the parties had agreed before the vote.",
]
MENU = '<a href="/">Home</a>', '<a href="/news">News</a>', '<a href="/sport">Sport</a>'


def in_tags(texts, tag):
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


#: Made-up pages in layouts that no page of the tables has.
LAYOUTS = [
    f"<div>{in_tags(MENU, 'div')}</div><div>{in_tags(ARTICLE, 'div')}</div><div>Copyright Example Media</div>",
    f"<table><tr>{in_tags(MENU, 'td')}</tr><tr><td>{in_tags(ARTICLE, 'p')}</td></tr><tr><td>Copyright Example Media</td></tr></table>",
    f"<nav>{''.join(MENU)}</nav><article><ul>{in_tags(ARTICLE, 'li')}</ul></article><footer><p>Copyright Example Media</p></footer>",
    f"<nav>{''.join(MENU)}</nav><main><div class='story-ad-free content'>{in_tags(ARTICLE, 'p')}</div></main><footer><p>Copyright Example Media</p></footer>",
]


def test_main_text_in_unseen_layouts(spark, tables):
    pages = spark.createDataFrame([(k, "u", f"<html><body>{page}</body></html>") for k, page in enumerate(LAYOUTS)], "page_id long, url string, html string")
    weights = main_text.train(spark.read.parquet(f"{tables}/pages.parquet"))
    found = [text for row in main_text.extract(pages, weights).collect() for text in row.text.split("\n\n")]
    assert set(found) <= set(ARTICLE) and len(found) >= 0.8 * len(LAYOUTS) * len(ARTICLE)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p title=don't>two</p><p>it's three</p>", ["two", "it's three"]),
        ("<p a=\"x>y\" b='>'>in</p>", ["in"]),
        ("a < b <p>one</p> if x <y and z", ["a < b", "one", "if x"]),
        ("<svg a='/'/>one", ["one"]),
    ],
)
def test_stray_quotes_and_signs_cost_no_text(page, texts):
    assert [block.text for block in blocks(page)] == texts


@pytest.mark.parametrize("part", ["if x <y and ", "<a b='", "<svg ", "<script", "= ", "<p a "])
def test_long_pages_without_tag_ends_take_seconds(part):
    started = time.monotonic()
    blocks(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 10


def test_workers_need_no_copy_of_the_package(tmp_path):
    sent = cloudpickle.dumps((blocks, main_text.vector, main_text.remembered_cells))
    code = "import pickle, sys; blocks, vector, cells = pickle.load(sys.stdin.buffer); print(len(vector(blocks('<p>one')[0], cells())))"
    bare = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=sent, cwd=tmp_path, env=bare, capture_output=True, check=True)
    assert int(done.stdout) == main_text.PATH_CELLS + main_text.WORD_CELLS + 3
