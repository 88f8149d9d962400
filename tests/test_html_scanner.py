"""Tests for the HTML table scanner. All markup, valid or malformed, is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force.pages import table_of
from tests.helpers import at, collect_rows, write_tables
from velocensus.jobs.scans import html_table_scan
from velocensus.sources.html_scanner import scan_table

HTML_FRAGMENTS = [
    *(
        "<table class=t>",
        "<table class='t u'>",
        "</table>",
        "<div>",
        "</div>",
        "<p>",
        "</P >",
    ),
    *(
        "<tr>",
        "<tr>",
        "</tr>",
        "<td>",
        "<TD align=right>",
        "</td>",
        "<td/>",
        "<th>",
        "</th>",
    ),
    *(
        "<td></td>",
        "<td><a></a>&amp;</td>",
        '<td>&<span hidden>lt;<a title="t">x</a></span></td>',
    ),
    *(
        '<a title="x &amp; y">',
        "<A HREF=/a/ TITLE=b/>",
        "<a title>",
        "<a href='title=no'>",
        "</a>",
    ),
    *(
        "<a title='1' title='2'>",
        '<a title="a&copy=1 &copy;">',
        "<span>",
        "</span>",
        "</b>",
    ),
    *(
        "<br>",
        "<br/>",
        '<img alt="a > <td>">',
        "<!-- <td> -->",
        "<!DOCTYPE html>",
        "<?x y?>",
    ),
    *(
        "<script>'<td>'</script>",
        "<STYLE>td>a{}</style>",
        "text ",
        " 1 < 2 ",
        "&nbsp;",
        "&#x27;",
    ),
]


def scan(html):
    rows = scan_table(html, "t")
    return rows and [[(cell.text, cell.title) for cell in row] for row in rows]


def texts(html):
    return [[text for text, _ in row] for row in scan(html)]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=4),
    st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=9),
)
def test_matches_reference_tree_parser(prefix, suffix):
    html = "".join([*prefix, '<table class="t"><tr><td>', *suffix])
    assert scan(html) == table_of(html, "t")


def test_nested_rows_and_cells_are_included_in_ancestors():
    html = "<table class=t><tr><td>a<table><tr><td>b</td></tr></table></td><td>c</td></tr></table>"
    assert texts(html) == [["ab", "b", "c"], ["b"]]


def test_unclosed_table_ends_at_parent_end_tag():
    assert texts("<div><table class=t><tr><td>in</div><tr><td>out") == [["in"]]


@pytest.mark.parametrize(
    "ending", ["", "<a title='cu", "</t", "<!-- cut", "<script>cut"]
)
def test_truncated_page_retains_preceding_content(ending):
    assert scan(f"<table class=t><tr><td>kept{ending}") == [[("kept", None)]]


@pytest.mark.parametrize(
    "junk", ["<a ", "<a b='", "<!--", "<", "<script>", "<b>x</i>", "<script "]
)
@pytest.mark.parametrize("start", ["", "<table class=t><tr><td>"])
def test_scans_malformed_markup_in_linear_time(start, junk):
    start_time = time.process_time()
    scan(start + junk * 50_000)
    assert time.process_time() - start_time < 3


def test_table_class_is_configurable(spark, tmp_path):
    html = "<table class=other><tr><td><a title=T>x</a></td></tr></table>"
    input_dir = write_tables(tmp_path, city_pages=[(7, "u", at(), html)])
    assert collect_rows(html_table_scan(spark, input_dir, table_class="other")) == [
        (7, 0, 0, "x", "T")
    ]
