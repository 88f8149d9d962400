"""Lenient scanner that extracts the rows and cells of one table from an HTML page.

Spark's XML functions reject real-world HTML, so ``html_tables`` runs this scanner on each page.
An end tag closes the nearest open element with that name and all its descendants. Unmatched end
tags are ignored, and unclosed elements extend to the end of the page. Nested rows and cells also
belong to their ancestors, so both are stored as index ranges into the page's cells, texts and
links. This keeps memory usage linear in the page size regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

from velocensus.session import register_module_by_value

register_module_by_value(__name__)

# HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def _well_formed_content_pattern(max_depth: int) -> str:
    """Build a regex for text with properly closed links and spans, nested up to ``max_depth``."""
    if not max_depth:
        return "[^<]*+"
    attrs_and_content = (
        f'(?: [a-z]++(?:="[^"<>]*+")?)*+>{_well_formed_content_pattern(max_depth - 1)}'
    )
    return f"[^<]*+(?:<(?:a{attrs_and_content}</a>|span{attrs_and_content}</span>)[^<]*+)*+"


# Fast path: most cells are well-formed, and matching them whole cuts scan time by about a third.
_MARKUP = re.compile(
    "<(?:"
    rf"td>({_well_formed_content_pattern(3)})(</td>)"
    rf"|(?i:(script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\3(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>"  # any other tag
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"  # a comment
    r"|[!?/][^>]*+>?"  # a declaration
    r"|[a-zA-Z].*"  # a truncated tag at the end of the page
    r")([^<]*+(?:<(?![a-zA-Z!?/])[^<]*+)*+)",  # trailing text
    re.DOTALL | re.ASCII,
)
_WELL_FORMED_TAG = re.compile("<[^>]*>")
_WELL_FORMED_LINK = re.compile("<a([^>]*)>")


class Cell:
    """A ``td`` element. ``start`` and ``end`` are offsets into the texts, links and cells."""

    __slots__ = ("_page", "start", "end")

    def __init__(self, page: "_OpenElements"):
        self._page = page
        self.start = page.progress()
        self.end = (None, None, None)

    @property
    def text(self) -> str:
        """The text content of the cell, including that of nested elements."""
        return "".join(self._page.texts[self.start[0] : self.end[0]])

    @property
    def title(self) -> str | None:
        """The title of the first link, or None if there is no link or it has no title."""
        if self.start[1] in (self.end[1], len(self._page.links)):
            return None
        return _get_attribute(self._page.links[self.start[1]], "title")


class Row:
    """A ``tr`` element, holding all cells that start inside it, including nested ones."""

    __slots__ = ("_cells", "_start", "end")

    def __init__(self, cells: list[Cell]):
        self._cells = cells
        self._start = len(cells)
        self.end = None

    def __len__(self) -> int:
        return (len(self._cells) if self.end is None else self.end) - self._start

    def __iter__(self) -> Iterator[Cell]:
        return iter(self._cells[self._start : self.end])

    def outline(self, leading: int) -> list[Cell]:
        """Return the first ``leading`` cells, plus later cells not nested in an earlier one."""
        index, end = self._start, self._start + len(self)
        cells = self._cells[index : min(index + leading, end)]
        while self._start + leading < end and index < end:
            if index >= self._start + leading:
                cells.append(self._cells[index])
            index = self._cells[index].end[2] or end
        return cells


def scan_table(html: str, table_class: str) -> list[Row] | None:
    """Return the rows of the first table whose class equals ``table_class``, or None if absent."""
    page = _OpenElements(table_class)
    for (
        content,
        cell_end_tag,
        _,
        closing_slash,
        tag,
        attributes,
        text,
    ) in _MARKUP.findall(html):
        if cell_end_tag:
            page.add_tidy_cell(content)
        elif closing_slash:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
        if page.table_ended:
            break
        if text and page.open_cells:
            page.texts.append(unescape(text))
    return page.table


class _OpenElements:
    """Parser state for one page: the stack of open elements and the table parsed so far."""

    def __init__(self, table_class: str):
        self.table: list[Row] | None = None
        self.table_ended = False
        self.texts: list[str] = []
        self.links: list[str] = []
        self.open_cells: list[Cell] = []
        self._cells: list[Cell] = []
        self._open_rows: list[Row] = []
        self._table_class = table_class
        self._table_depth = 0
        self._names: list[str] = []
        self._counts: dict[str, int] = defaultdict(int)

    def progress(self) -> tuple[int, int, int]:
        """Return the number of texts, links and cells collected so far."""
        return len(self.texts), len(self.links), len(self._cells)

    def open(self, tag: str, attributes: str) -> None:
        """Handle a start tag."""
        self._names.append(tag)
        self._counts[tag] += 1
        if self.table is None:
            if (
                tag == "table"
                and _get_attribute(attributes, "class") == self._table_class
            ):
                self.table, self._table_depth = [], len(self._names)
        elif tag == "tr":
            self.table.append(row := Row(self._cells))
            self._open_rows.append(row)
        elif tag == "td":
            self._cells.append(cell := Cell(self))
            self.open_cells.append(cell)
        elif tag == "a":
            self.links.append(attributes)
        # A trailing slash makes the tag self-closing, unless it is part of an unquoted value.
        if tag in VOID_ELEMENTS or _ATTRIBUTE.sub(" ", attributes).endswith("/"):
            self.close(tag)

    def close(self, tag: str) -> None:
        """Handle an end tag."""
        closed_tag = None
        while self._counts[tag] and closed_tag != tag and not self.table_ended:
            closed_tag = self._names.pop()
            self._counts[closed_tag] -= 1
            self.table_ended = len(self._names) < self._table_depth
            if closed_tag == "tr" and self.table is not None:
                self._open_rows.pop().end = len(self._cells)
            elif closed_tag == "td" and self.table is not None:
                self.open_cells.pop().end = self.progress()

    def add_tidy_cell(self, content: str) -> None:
        """Handle a complete, well-formed cell containing only text, links and spans."""
        self._cells.append(cell := Cell(self))
        if "<" in content:
            self.texts += map(unescape, _WELL_FORMED_TAG.split(content))
            if link := _WELL_FORMED_LINK.search(content):
                self.links.append(link[1])
        else:
            self.texts.append(unescape(content))
        cell.end = self.progress()


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value_groups in reversed(_ATTRIBUTE.findall(attributes)):
        if name.lower() == attribute_name:
            return unescape("".join(value_groups))
    return None
