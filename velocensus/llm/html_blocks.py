"""Parse an HTML page into text blocks, each linked to its ancestor elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from velocensus.session import register_module_by_value

register_module_by_value(__name__)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Matches a comment, raw-text element, declaration or tag, any of which may be truncated.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(?P<raw>script|style|title|textarea|iframe|noscript|noframes)(?=[\s>]){_ATTRIBUTES}"
    r"(?<!/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)"
    r"|[!?][^>]*+>?"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Decimal character references too long to be valid, which can exceed Python's int parsing limit.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
# Void elements and document-level wrapper tags.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Elements whose text is excluded from extraction.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# The open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"caption", "td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds its class, id and role; counts include descendants."""

    tag: str
    names: str
    parent: "Element | None"
    blocks: int = 0
    characters: int = 0
    holds_title: bool = False
    holds_main: bool = False


class Block(NamedTuple):
    """The text between two block boundaries. ``linked`` counts the characters inside links."""

    text: str
    linked: int
    element: Element


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    silent: bool


class Page:
    """A page parsed in a single pass into ``elements`` and ``blocks``, in document order.

    Tolerates missing or unmatched end tags and arbitrarily deep nesting.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", "", None)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("body", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

        offset = 0
        for match in _MARKUP.finditer(html):
            if offset < match.start():
                self._add_text(html[offset : match.start()])
            offset = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
                    self._end_block()
                if closing:
                    self._close(tag)
                elif tag not in _BREAK_TAGS:
                    self._start(tag, attributes)
        self._add_text(html[offset:])
        self._end_block()

        for element in reversed(self.elements[1:]):
            element.parent.blocks += element.blocks
            element.parent.characters += element.characters
            element.parent.holds_title |= element.holds_title or element.tag == "h1"
            element.parent.holds_main |= element.holds_main or element.tag == "main"

    def _add_text(self, text: str) -> None:
        if not self._open[-1].silent:
            text = (
                unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) * self._open[-1].in_link

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._open[-1].element
                element.blocks += 1
                element.characters += len(text)
                self.blocks.append(Block(text, min(self._linked, len(text)), element))
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        _, element, in_link, skip_text = self._open[-1]
        if tag in _BLOCK_TAGS:
            self.elements.append(element := Element(tag, names, element))
        in_link = in_link or tag == "a" and "href" in attributes.lower()
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, element, in_link, skip_text or is_hidden or tag in _NON_TEXT_TAGS
            )
        )

    def _close(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if self._open[depth].element is not self._open[-1].element:
            if tag not in _BLOCK_TAGS and tag != "a" and not self._open[depth].silent:
                return
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role as one string, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool("style" in values and _HIDDEN_STYLE.search(values["style"]))
    )
    return (
        " ".join(values[name] for name in ("class", "id", "role") if name in values),
        is_hidden,
    )
