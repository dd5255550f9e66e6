"""Lenient HTML parser that builds an element tree and collects the visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Standard HTML tags, grouped by parsing and rendering behaviour.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Python rejects integer strings with thousands of digits; browsers render such character references as U+FFFD.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{8,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Its text is ``fragments[first:end]`` of the containing page."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    first: int
    end: int = 0
    own_chars: int = 0
    children: list[Element] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: elements in document order (body first) and text fragments, with spaces between blocks."""

    elements: list[Element]
    fragments: list[str]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, ignoring unmatched end tags and closing open elements as a browser would."""
    builder = _TreeBuilder()
    builder.feed(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), html
        )
        + "\n"
    )
    return builder.finished()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._page = Page([Element("body", {}, None, 0)], [])
        self._open = [self._page.elements[0]]
        self._open_blocks = [self._page.elements[0]]
        self._n_open: Counter[str] = Counter()
        self._n_unshown = 0

    def finished(self) -> Page:
        """Close open elements and return the page. An unterminated final tag or comment is ignored, as in browsers."""
        while self._open:
            self._close_last()
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        is_block = tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS
        if is_block and tag not in VOID:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self._close_last()
        if is_block:
            self._page.fragments.append(" ")
        element = Element(tag, dict(attrs), self._open[-1], len(self._page.fragments))
        element.parent.children.append(element)
        self._page.elements.append(element)
        self._open.append(element)
        if tag not in INLINE_TAGS:
            self._open_blocks.append(element)
        self._n_open[tag] += 1
        self._n_unshown += tag in NON_TEXT_TAGS
        if tag in VOID:
            self._close_last()

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag] > 0:
            while self._close_last() != tag:
                pass
        elif tag in ("p", "br"):
            self._page.fragments.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._n_unshown:
            self._page.fragments.append(data)
            self._open[-1].own_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i)

    def _close_last(self) -> str:
        element = self._open.pop()
        element.end = len(self._page.fragments)
        if element.tag not in INLINE_TAGS:
            self._open_blocks.pop()
            if element.tag not in NON_TEXT_TAGS:
                self._page.fragments.append(" ")
        self._n_open[element.tag] -= 1
        self._n_unshown -= element.tag in NON_TEXT_TAGS
        return element.tag
