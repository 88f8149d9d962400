"""Tests for text extraction on pages with known article text. All pages here are synthetic."""

import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_rows
from velocensus.llm import queries
from velocensus.llm.extraction import extract_main_text, extract_article_text


def make_sentences(topic, count):
    return " ".join(
        f"The {topic} rose {n} times, and then, slowly, it fell." for n in range(count)
    )


def links(count):
    return "".join(
        f'<li><a href="/{n}">Another story, number {n}.</a>' for n in range(count)
    )


ARTICLE_LINES = [
    "Tides",
    make_sentences("sea", 7),
    "Ebb",
    "Yes.",
    "salt",
    "sand",
    make_sentences("moon", 5),
    "So it is",
]
TITLE = f"<h1>{ARTICLE_LINES[0]}</h1>"
ARTICLE_HTML = "<p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}<blockquote>{}</blockquote>".format(
    *ARTICLE_LINES[1:]
)
NOTE = make_sentences("cookie", 2)
BLURB = make_sentences("shop", 3)
READER_COMMENTS = [
    f"<p>reader {n}</p><p>{make_sentences('remark', 4)}</p>" for n in range(12)
]
COMMENTS_HTML = "".join(f"<div>{comment}</div>" for comment in READER_COMMENTS)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{links(9)}</ul></nav></header><main><article>
        <header>{TITLE}</header>{ARTICLE_HTML}<aside>{BLURB}</aside><footer>{NOTE}</footer></article>
        <section>{"".join(f"<article>{comment}</article>" for comment in READER_COMMENTS)}</section></main>
        <form><p>{BLURB}<input><button>Go</button></form>""",
    "named": f"""<div id="cookieNotice"><p>{NOTE}</div><div class="page has-sidebar">
        <div class="post">{TITLE}<div class="text">{ARTICLE_HTML}<p class="ad-slot">{BLURB}</div></div>
        <div class="sidebar"><p>{make_sentences("side", 9)}</div></div>""",
    "nameless": f"""<div><ul>{links(9)}</ul></div><div><p>{NOTE}</p></div><div><div>{TITLE}{ARTICLE_HTML}
        </div><div><h3>About</h3><p>{BLURB}</div></div><div>{COMMENTS_HTML}</div><div>{NOTE}</div>""",
    "scrambled": f"""<div class="q1">{NOTE}</div><div class="zz">{TITLE}{ARTICLE_HTML}
        <div class="k">Buy, now!</div><ul class="m">{links(4)}</ul></div><div class="w">
        {COMMENTS_HTML.replace("<div>", '<div class="c">')}</div>""",
    "table": f"""<form><table><tr><td><ul>{links(9)}</ul><td>{TITLE}{ARTICLE_HTML}<td><p>Offer<p>{BLURB}
        <tr><td>{NOTE}</table></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>{NOTE}</title></head><body>{LAYOUTS[layout]}"
    assert extract_article_text(page).split("\n") == ARTICLE_LINES


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text", "plain text"),
        ("<P>a <B>b</B>c\n\t d<BR>e", "a bc d\ne"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;1 < 2", "<p> &amp; é🙂 1 < 2"),
        (
            "<p>a<script>x = '<p>no</p>'</script><style>p {}</style><!-- <p>no -->b",
            "ab",
        ),
        (
            '<p title="a > b">a<span hidden><span>no</span>no</span><svg/>b<!-- cut',
            "ab",
        ),
        ('<p><b>a<p>b</b>c</div></i><a href="cut', "a\nbc"),
        ("<nav><p>Only a menu, nothing else.</p></nav><footer>And this.</footer>", ""),
        (
            f"<article><h1>a</h1><p>b</article><div class=ad>{BLURB}</div><div><p>{NOTE}",
            "a\nb",
        ),
        (
            "<article><section><p>One, two.</section><section><h2>b</h2></section>",
            "One, two.\nb",
        ),
        (f"<div><div><p>{NOTE}</div><div><p>b</div></div>", f"{NOTE}\nb"),
    ],
)
def test_converts_markup_to_text(html, text):
    assert extract_article_text(html) == text


def test_handles_deeply_nested_long_and_malformed_pages():
    assert extract_article_text("<div>" * 50_000 + "deep" + "</i>" * 50_000) == "deep"
    assert extract_article_text("<article>" + "<p><b>Again." * 50_000) == "\n".join(
        ["Again."] * 50_000
    )
    assert extract_article_text("a" + "<b c='" * 50_000) == "a"
    assert (
        extract_article_text("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";")
        == "A\ufffd"
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>a",), ("<p>a",)], "html string")
    extracted_df = extract_main_text(pages.withColumn("text", F.lit(1)))
    assert [row.text for row in extracted_df.collect()] == ["", "", "a", "a"]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_matches_reference_on_sample_data(spark, medium_dir):
    def extract_reference_text(html):
        inner_html = re.search("<article>(.*?)(</article>|$)", html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", inner_html))
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_reference_text(row["html"])
        for row in read_rows(medium_dir, "pages")
    }
    rows = queries.page_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
