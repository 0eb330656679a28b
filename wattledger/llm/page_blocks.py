"""Split a web page into text blocks annotated with metadata from their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements (no end tag), and elements whose content is never rendered as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table td th tr ul
    """.split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget
    """.split()
)
# Keywords in a class or id that indicate an article, or the main content area that contains it.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
# A name such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_NAME = re.compile(r"\S*\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ContentMarker(Enum):
    """How an element is marked as main content: by semantic article or main markup, or only by a class or id name."""

    ARTICLE = auto()
    MAIN = auto()
    NAME = auto()


class Region(NamedTuple):
    """An element with a content marker, spanning blocks ``first`` (inclusive) to ``last`` (exclusive)."""

    mark: ContentMarker
    first: int
    last: int


class Boilerplate(NamedTuple):
    """A numbered boilerplate element. Forms and keyword matches are uncertain, since either may wrap a whole page."""

    number: int
    is_certain: bool


class Block(NamedTuple):
    text: str
    link_density: float
    heading: int
    # The innermost boilerplate element enclosing the block.
    furniture: Boilerplate | None
    in_article: bool = False


def split_blocks(html: str) -> tuple[list[Block], list[Region]]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed, and their regions."""
    parser = _BlockParser()
    truncated_tag = re.compile(r"<[A-Za-z/!]").search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    parser.end_page()
    return parser.blocks, parser.regions


class _Element(NamedTuple):
    tag: str = ""
    unseen: bool = False
    in_link: bool = False
    heading: int = 0
    in_article: bool = False
    furniture: Boilerplate | None = None
    mark: ContentMarker | None = None
    first_block: int = 0


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._elements = 0
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._elements += 1
            attributes = {name: value or "" for name, value in attrs}
            self._open.append(
                _build_child_element(
                    self._open[-1], tag, attributes, self._elements, len(self.blocks)
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost matching element and its open descendants. Ignore unmatched end tags."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._end_element()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            link_density = self._link_chars / len(text)
            self.blocks.append(
                Block(text, link_density, element.heading, element.furniture)
            )
        self._parts, self._link_chars = [], 0

    def end_page(self) -> None:
        self.end_block()
        while len(self._open) > 1:
            self._end_element()

    def _end_element(self) -> None:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS or element.mark:
            self.end_block()
        if element.mark:
            self.regions.append(
                Region(element.mark, element.first_block, len(self.blocks))
            )
        self._open_tags[self._open.pop().tag] -= 1


def _build_child_element(
    parent: _Element,
    tag: str,
    attributes: dict[str, str],
    element_id: int,
    first_block: int,
) -> _Element:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = (
        {word.lower() for word in _NAME_WORD.findall(_LAYOUT_NAME.sub("", names))}
        if attributes
        else set()
    )
    boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    marker = _detect_content_marker(tag, attributes, words)
    in_article = parent.in_article or (
        bool(words & _ARTICLE_WORDS)
        if marker is ContentMarker.NAME
        else marker is not None
    )
    if in_article:
        boilerplate_hints.discard("header")
    is_boilerplate = bool(boilerplate_hints) and tag not in ("html", "body", "main")
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    inherited = None if tag == "main" else parent.furniture
    return _Element(
        tag,
        unseen=parent.unseen
        or tag in _INVISIBLE_TAGS
        or is_hidden
        or (is_boilerplate and tag not in _BLOCK_TAGS),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        heading=_HEADING_LEVELS.get(tag, parent.heading),
        in_article=in_article,
        furniture=(
            Boilerplate(element_id, tag in _BOILERPLATE_TAGS and tag != "form")
            if is_boilerplate
            else inherited
        ),
        mark=marker,
        first_block=first_block,
    )


def _detect_content_marker(
    tag: str, attributes: dict[str, str], words: set[str]
) -> ContentMarker | None:
    tag_and_role = (tag, attributes.get("role"))
    if "article" in tag_and_role or attributes.get("itemprop") == "articleBody":
        return ContentMarker.ARTICLE
    if "main" in tag_and_role:
        return ContentMarker.MAIN
    has_content_name = tag in ("div", "section", "td") and (
        words & _ARTICLE_WORDS or words & _MAIN_WORDS
    )
    return ContentMarker.NAME if has_content_name else None
