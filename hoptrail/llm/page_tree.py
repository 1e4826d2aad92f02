"""Parse possibly malformed HTML into a tree of block elements whose node IDs are stable across a site's pages."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import xxhash

# Prose elements. Siblings of the same kind share one node, since their number varies from page to page.
PROSE_TAGS = frozenset("blockquote dd dt figure h1 h2 h3 h4 h5 h6 li p pre tr".split())
# Elements whose tag alone identifies them as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Inside an article, a header holds the title, and a nested article is a comment or a teaser.
BOILERPLATE_TAGS_IN_ARTICLE = BOILERPLATE_TAGS - {"header"} | {"article"}
CONTAINER_TAGS = frozenset(
    """address article caption center details div dl fieldset figcaption hr main ol section summary table td th
    ul""".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
# Elements that divide a page into regions, as opposed to dividing an article into sections.
REGION_TAGS = frozenset("article body div main td".split())
# Elements whose content isn't page text. Unclosed raw text elements extend to the end of the page.
RAW_TEXT_TAGS = frozenset("script style textarea title".split())
IGNORED_TAGS = RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share sidebar
    social sponsor sponsored subscribe""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(?:[!?][^>]*|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*))(?:>|\Z))""",
    re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(r"\shidden(?:=|\s*$)|display\s*:\s*none", re.IGNORECASE)


class Node(NamedTuple):
    """A node of a site's style tree, as observed on one page.

    Attributes:
        node: The node ID, shared by elements reached through the same styles on the same host.
        parent: The index of the parent in the page's node list, or -1 for the root.
        style: A hash of the sequence of its children's tags and names.
        route: A hash of the tags and names on the path from the root, shared by the parts of a split article.
        region: The ``route`` of the enclosing article, or of the nearest enclosing region if there is none.
        is_furniture: Whether the markup identifies it as boilerplate.
        is_heading: Whether it is a top-level heading, which may be the headline.
    """

    node: int
    parent: int
    style: int
    route: int
    region: int
    is_furniture: bool
    is_heading: bool


class Block(NamedTuple):
    """A block of ``text`` directly inside a ``node``, where ``linked`` is the fraction of it that is link text."""

    node: int
    text: str
    linked: float


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    label: str
    parent: "_Element | None" = None
    article: "_Element | None" = None
    is_furniture: bool = False
    children: list["_Element"] = field(default_factory=list)
    node: int = 0
    route: int = 0
    region: int = 0


def digest(text: str) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def parse_page(
    markup: str, host: str, trust_markup: bool = True
) -> tuple[list[Node], list[Block]]:
    """Return a page's distinct nodes, parents first, and its text blocks in document order.

    Character references are decoded, and runs of whitespace within a block are collapsed to one space.
    """
    elements, blocks = _parse(markup)
    elements[0].node = digest(host)
    _unmark_content_wrappers(elements)
    nodes: list[Node] = []
    index_by_node: dict[int, int] = {}
    for element in elements:
        labels = [
            child.label if child.tag in PROSE_TAGS else f"{child.label}#{n}"
            for n, child in _enumerate_children(element)
        ]
        style = digest(" ".join(label for label, _ in groupby(labels)))
        for child, label in zip(element.children, labels):
            child.is_furniture = trust_markup and (
                child.is_furniture or element.is_furniture
            )
            child.node = digest(f"{element.node} {style} {label} {child.is_furniture}")
        if element.node not in index_by_node:
            index_by_node[element.node] = len(nodes)
            parent_index = index_by_node[element.parent.node] if element.parent else -1
            flags = element.is_furniture, element.tag == "h1"
            nodes.append(
                Node(
                    element.node,
                    parent_index,
                    style,
                    element.route,
                    element.region,
                    *flags,
                )
            )
    return nodes, [Block(element.node, *content) for element, *content in blocks]


def _enumerate_children(element: _Element) -> Iterator[tuple[int, _Element]]:
    """Yield each child with a position that counts only non-prose children."""
    position = 0
    for child in element.children:
        position += child.tag not in PROSE_TAGS
        yield position, child


def _parse(markup: str) -> tuple[list[_Element], list[tuple[_Element, str, float]]]:
    current = _Element("body", "body")
    elements, blocks, open_tags = [current], [], Counter()

    def close_element() -> str:
        nonlocal current
        closed_tag, current = current.tag, current.parent
        open_tags[closed_tag] -= 1
        return closed_tag

    for raw_text, link_chars, is_end_tag, tag, attributes in _iter_block_tags(markup):
        if raw_text and (text := " ".join(raw_text.split())):
            blocks.append((current, text, link_chars / len(raw_text)))
        if is_end_tag:
            while open_tags[tag] and close_element() != tag:
                pass
            continue
        while current.tag == "p" or current.tag in IMPLIED_END_TAGS.get(tag, ()):
            close_element()
        if tag != "hr":
            current = _open_element(tag, attributes, current)
            elements.append(current)
            open_tags[tag] += 1
    return elements, blocks


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    label, is_boilerplate = _classify_element(tag, attributes)
    element = _Element(
        tag, label, parent, parent.article, route=digest(f"{parent.route} {label}")
    )
    element.is_furniture = is_boilerplate or tag in (
        BOILERPLATE_TAGS_IN_ARTICLE if parent.article else BOILERPLATE_TAGS
    )
    element.article = parent.article or (element if tag == "article" else None)
    nearest_region = parent.route if parent.tag in REGION_TAGS else parent.region
    element.region = element.article.route if element.article else nearest_region
    parent.children.append(element)
    return element


def _unmark_content_wrappers(elements: list[_Element]) -> None:
    """Clear the boilerplate flag on wrappers of the likely headline or ``main``, such as a form or ``has-sidebar``."""
    headings = [
        elem
        for elem in elements
        if elem.tag == "h1" and (elem.article or not elem.parent.is_furniture)
    ]
    headline = min(headings, key=lambda heading: heading.article is None, default=None)
    for element in (
        headline,
        next((elem for elem in elements if elem.tag == "main"), None),
    ):
        while element:
            element.is_furniture &= (
                element.tag in BOILERPLATE_TAGS and element.tag != "form"
            )
            element = element.parent


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label (tag plus class, id and role words) and whether its attributes indicate boilerplate."""
    words = re.findall(
        "[a-z]+", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)).lower()
    )
    return ".".join([tag, *words]), bool(
        BOILERPLATE_KEYWORDS.intersection(words) or _HIDDEN_PATTERN.search(attributes)
    )


def _iter_block_tags(markup: str) -> Iterator[tuple[str, int, bool, str, str]]:
    """Yield a tuple for each block-level start or end tag.

    The tuple is (decoded preceding text, its link character count, end tag flag, tag name, attributes).
    """
    position = 0
    parts = []
    link_chars = 0
    in_link = False
    unclosed_tags = set()
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            parts.append(html.unescape(markup[position : match.start()]))
            link_chars += in_link * len(parts[-1])
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            yield "".join(parts), link_chars, bool(slash), tag, attributes
            parts = []
            link_chars = 0
            in_link = in_link and not slash
        elif tag == "a":
            in_link = "href" in attributes.lower()
        elif tag == "br":
            parts.append(" ")
        elif tag in IGNORED_TAGS and not (
            slash or attributes.endswith("/") or tag in unclosed_tags
        ):
            if end_match := re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                markup, position
            ):
                position = end_match.start()
            elif tag in RAW_TEXT_TAGS:
                position = len(markup)
            else:
                unclosed_tags.add(tag)
    yield "".join(parts) + html.unescape(
        markup[position:]
    ), link_chars, True, "body", ""
