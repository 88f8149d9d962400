"""Reference implementations of the scraping jobs, using the standard library's HTML parser."""

import math
import re
from collections import namedtuple
from functools import cache
from html.parser import HTMLParser

from velocensus.sources.html_tables import CITY_TABLE_CLASS

Element = namedtuple("Element", "tag attributes children")
Record = namedtuple("Record", "city_key pos city state pop lon lat")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {}, [])]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs}, [])
        self.path[-1].children.append(element)
        if tag not in ("br", "hr", "img", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def _find_descendants(element, tag):
    for child in element.children:
        if isinstance(child, Element):
            if child.tag == tag:
                yield child
            yield from _find_descendants(child, tag)


def _extract_text(node):
    return node if isinstance(node, str) else "".join(map(_extract_text, node.children))


def _first_link_title(cell):
    return next(
        (link.attributes.get("title") for link in _find_descendants(cell, "a")), None
    )


@cache
def table_of(html, table_class=CITY_TABLE_CLASS):
    """Return the table's rows as lists of (text, title) cells, or None if no table matches."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    for table in _find_descendants(builder.path[0], "table"):
        if table.attributes.get("class") == table_class:
            rows = _find_descendants(table, "tr")
            return [
                [
                    (_extract_text(cell), _first_link_title(cell))
                    for cell in _find_descendants(row, "td")
                ]
                for row in rows
            ]
    return None


def _parse_number(text, kind):
    try:
        number = kind(text) if re.fullmatch(r"[-+.0-9eE]+", text) else None
    except ValueError:
        return None
    limit = 2**63 if kind is int else math.inf
    return number if number is not None and abs(number) < limit else None


def _parse_row(cells):
    """Return the row's (key, values), or a rejection reason if the row is invalid."""
    if cells[0][1] is None:
        return "no_title"
    pop = _parse_number(cells[3][0].strip().replace(",", ""), int)
    if pop is None:
        return "bad_population"
    if len(cells) < 10:
        return "short_row"
    lat_text, lon_text, *_ = cells[9][0].strip().split(" / ").pop().split() + ["", ""]
    lon_text = lon_text.replace("\N{ZERO WIDTH NO-BREAK SPACE}", "")
    point = _parse_number(lon_text, float), _parse_number(
        lat_text.replace(";", ""), float
    )
    if None in point:
        return "bad_coordinates"
    return cells[0][1].strip().partition(",")[0] + ", " + cells[1][0].strip(), (
        pop,
        *point,
    )


def _parse_data_rows(page):
    for row_idx, cells in enumerate(table_of(page.html) or []):
        if row_idx and len(cells) > 3:
            yield row_idx, len(cells), _parse_row(cells)


def split_city_and_state(label):
    parts = [part.strip() for part in label.split(",")]
    return parts[0], parts[1] if len(parts) > 1 else None


def html_table_scan(t):
    return [
        (page.page_id, row_idx, cell_idx, *cell)
        for page in t.pages
        for row_idx, cells in enumerate(table_of(page.html) or [])
        for cell_idx, cell in enumerate(cells)
    ]


def city_row_rejects(t):
    for page in t.pages:
        if table_of(page.html) is None:
            yield page.page_id, -1, page.url, 0, (
                "no_page" if page.html is None else "no_table"
            )
        for row_idx, cell_count, result in _parse_data_rows(page):
            if isinstance(result, str):
                yield page.page_id, row_idx, page.url, cell_count, result


@cache
def city_records(t):
    results = [result for page in t.pages for _, _, result in _parse_data_rows(page)]
    valid_rows = dict(result for result in results if not isinstance(result, str))
    return [
        Record(key, pos, *split_city_and_state(key), *values)
        for pos, (key, values) in enumerate(valid_rows.items())
    ]
