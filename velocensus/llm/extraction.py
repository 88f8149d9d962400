"""Main text extraction from web pages using tag-path ratios (after Wu, Li, Hu and Wu, 2013).

An article's blocks share a tag path from the root, and are long and punctuation-heavy. Character
and punctuation counts are therefore summed per path, and their per-block and per-container ratios
are fused into a score. Scores are smoothed over the path tree, which boosts headings and lists
near the best path and penalises text in other containers. Paths scoring above a threshold are
kept as content.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.llm.batches import text_slices
from velocensus.llm.html_blocks import HEADING_TAGS, Element, Page
from velocensus.session import register_module_by_value

register_module_by_value(__name__)

_PUNCTUATION = re.compile("[.,;:!?،।、。！，：；？]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Tags used for page layout rather than text structure.
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav "
    "section".split()
)
# Tags whose content belongs to the surrounding text, regardless of their wrapper elements.
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote figure h1 pre table".split())
# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar signup social sponsor sponsored subscribe toolbar".split()
)

_INSIDE_ARTICLE, _BESIDE_TITLE = 4.0, 2.5
_DECAY_PER_CONTAINER = 0.6
_OUTSIDE_ARTICLE_DISTANCE = 2


@dataclass(eq=False)
class _Path:
    """The elements sharing a path of tags and names, with aggregate counts for their own text."""

    parent: "_Path | None"
    tag: str
    is_box: bool
    is_furniture: bool
    article: "_Path | None" = None
    elements: int = 0
    blocks_inside: int = 0
    holds_title: bool = False
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    punctuation: int = 0


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.75
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding boilerplate and reader comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by newlines in page order; ``<br>`` also ends a block. A path is kept if its
    smoothed score is at least ``threshold`` times the best path's raw score.

    The text is empty if the HTML is null, empty or has no article. Malformed, truncated, deeply
    nested and long pages are read in full. Rows are processed independently, with no shuffle.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_slices(batches):
            yield pa.array(
                [extract_article_text(page, threshold) for page in batch.to_pylist()],
                pa.string(),
            )

    return pages.withColumn("text", extract_text_udf(html))


def extract_article_text(html: str, threshold: float = 0.75) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    path_by_element = _tag_paths(page)
    for text, link_chars, element in page.blocks:
        path = path_by_element[element]
        path.blocks += 1
        path.characters += len(text)
        path.linked += link_chars
        path.punctuation += len(_PUNCTUATION.findall(text))

    paths = list(dict.fromkeys(path_by_element.values()))
    if not (scores := _fused_scores(paths)):
        return ""
    titled_paths = [
        path for path in scores if path.article and path.article.holds_title
    ]
    best_path = max(titled_paths or scores, key=scores.get)
    distances = _container_distances(paths, best_path)
    best_score = scores[best_path]
    content_paths = {
        path
        for path, score in scores.items()
        if (min(score, best_score) + best_score)
        / (1 + _DECAY_PER_CONTAINER * distances[path])
        >= threshold * best_score
    }
    return "\n".join(
        block.text
        for block in page.blocks
        if path_by_element[block.element] in content_paths
    )


def _tag_paths(page: Page) -> dict[Element, _Path]:
    """Map elements to tag paths. Unnamed layout containers are distinguished by position."""
    body = page.elements[0]
    path_by_element = {body: _Path(None, "body", True, False, elements=1)}
    path_by_key: dict[tuple, _Path] = {}
    for index, element in enumerate(page.elements[1:]):
        if not element.blocks:
            continue
        parent_path = path_by_element[element.parent]
        tag = element.tag
        words = frozenset(map(str.lower, _NAME_WORD.findall(element.names)))
        is_container = tag in _CONTAINER_TAGS or tag == "td" and element.blocks > 1
        is_unnamed = (
            tag in ("div", "td")
            and not words
            and not parent_path.article
            and element.blocks > 1
        )
        is_boilerplate = _is_boilerplate(element, words, parent_path, body)
        key = (
            parent_path,
            tag,
            index if is_unnamed else words,
            is_container,
            is_boilerplate,
        )
        if key not in path_by_key:
            path_by_key[key] = path = _Path(
                parent_path, tag, is_container, is_boilerplate, parent_path.article
            )
            if tag == "article":
                path.article = path
        path_by_element[element] = path = path_by_key[key]
        path.elements += 1
        path.blocks_inside += element.blocks
        path.holds_title |= element.holds_title
    return path_by_element


def _is_boilerplate(
    element: Element, words: frozenset[str], parent_path: _Path, body: Element
) -> bool:
    """Check for boilerplate, ignoring markers on whole-article wrappers and the article's title."""
    if (
        element.tag == "h1"
        and parent_path.article
        and not parent_path.article.is_furniture
    ):
        return False
    has_marker = element.tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    wraps_article = element.holds_main or (
        element.holds_title
        and element.tag != "header"
        and element.blocks > 1
        and 2 * element.characters > body.characters
    )
    return parent_path.is_furniture or has_marker and not wraps_article


def _fused_scores(paths: list[_Path]) -> dict[_Path, float]:
    """Score prose paths by the geometric mean of text and punctuation per block and per container.

    An article's paragraphs share one container, whereas every comment or teaser has its own.
    """
    scores, container_by_path = {}, {}
    for path in paths:
        is_container = path.is_box and (
            path.elements == 1 or path.blocks_inside > path.elements
        )
        container_by_path[path] = container = (
            path if is_container else container_by_path[path.parent]
        )
        mostly_links = (
            2 * path.linked > path.characters and path.tag not in HEADING_TAGS
        )
        if path.blocks and not path.is_furniture and not mostly_links:
            product = 1.0
            for count in (path.blocks, container.elements):
                product *= (
                    (path.characters - path.linked)
                    / count
                    * (1 + path.punctuation / count)
                )
            near_title = any(
                node
                and node.parent
                and node.holds_title
                and node.elements == container.elements
                for node in (container, container.parent)
            )
            prior = _INSIDE_ARTICLE ** bool(path.article) * _BESIDE_TITLE**near_title
            scores[path] = prior * product**0.25
    return scores


def _container_distances(paths: list[_Path], best_path: _Path) -> dict[_Path, int]:
    """Count the layout containers between each path and the article containing ``best_path``."""
    ancestors = [best_path]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    unique_containers = [
        path for path in ancestors if path.is_box and path.elements == 1
    ]
    root = best_path.article or unique_containers[0]
    if not best_path.article and not root.holds_title and len(unique_containers) > 2:
        root = unique_containers[1] if unique_containers[1].holds_title else root

    distances = {}
    subtree = {root}
    ancestor_set = set(ancestors)
    for path in paths:
        if path.parent in subtree:
            subtree.add(path)
        if path in ancestor_set:
            distances[path] = 0 if path in subtree else _OUTSIDE_ARTICLE_DISTANCE
        elif path in subtree and path.tag in _EMBEDDED_CONTENT_TAGS:
            distances[path] = 0
        elif path.tag == "h1" and not root.holds_title and path.parent is root.parent:
            distances[path] = 0
        else:
            is_article_section = path.tag == "section" and path.article is root
            step_cost = (
                _OUTSIDE_ARTICLE_DISTANCE + 1
                if path.tag == "article"
                else path.is_box - is_article_section
            )
            distances[path] = distances[path.parent] + step_cost
    return distances
