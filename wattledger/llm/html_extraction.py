"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011).
An element's density is its characters per tag, with a penalty for links. The article is the subtree
with the highest sum of child densities. The minimum density on its path to the body is the
threshold for including other parts of the article.

Density alone can't distinguish a long notice or comment from the article. Elements marked up as
boilerplate are therefore counted as links and never selected, a paragraph is selected only together
with its siblings, and text under the page title takes precedence over denser text that follows it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.cluster import make_batched_text_udf
from wattledger.llm.html_tree import (
    HEADING_TAGS,
    INLINE_TAGS,
    Element,
    Page,
    parse_page,
)

# Tags, ARIA roles, and words in class names and ids that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select textarea".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset("comment comments discussion replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar signup social sponsor sponsored subscribe widget".split()
)
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_TEXT_BLOCKS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_LINK_LISTS = frozenset("div ol section ul".split())
_LINK_LIST_RATIO = 2 / 3
_COMPETING_CANDIDATE_RATIO = 1 / 2
_TITLED_CANDIDATE_RATIO = 1 / 8


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's main text as ``text_column``, replacing any existing column of that name.

    Character references are decoded, whitespace is collapsed, and blocks are concatenated in document
    order. Null, empty and boilerplate-only pages produce an empty string. Pages are parsed in full,
    regardless of length, depth or malformed markup. Ties between subtrees go to the first one.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    """
    extract_udf = make_batched_text_udf(
        pages.sparkSession, _extract_main_text_batch, "string"
    )
    return pages.withColumn(text_column, extract_udf(pages[html_column].cast("string")))


def main_text(html: str | None) -> str:
    return _TextDensityAnalyzer(parse_page(html or "")).main_text()


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


@dataclass(slots=True)
class _SubtreeStats:
    """Character counts, tag counts and text density for an element's subtree."""

    chars: int
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    furniture_chars: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars


class _TextDensityAnalyzer:
    def __init__(self, page: Page) -> None:
        self._page, self._body = page, page.elements[0]
        self._headed = _find_elements_containing_tag(page, "h1")
        self._furniture = _furniture(page, self._headed)
        self._of = {
            element: _SubtreeStats(element.own_chars) for element in page.elements
        }
        for element in reversed(page.elements[1:]):
            self._count(element)
        link_ratio = self._of[self._body].link_chars / max(
            self._of[self._body].chars, 1
        )
        for element, stats in self._of.items():
            stats.density = _composite_density(stats, link_ratio)
            # Treat text directly inside an element as an additional child.
            stats.density_sum += _composite_density(
                _SubtreeStats(element.own_chars), link_ratio
            )
            if element.parent and element not in self._furniture:
                self._of[element.parent].density_sum += stats.density

    def main_text(self) -> str:
        fragments, cursor = [], 0
        for element in sorted(self._chosen(), key=lambda e: (e.first, -e.end)):
            if element.first >= cursor:
                fragments += self._fragments_of(element)
                cursor = element.end
        return " ".join("".join(fragments).split())

    def _count(self, element: Element) -> None:
        stats = self._of[element]
        parent_stats = self._of[element.parent]
        is_link = (
            element in self._furniture
            or element.tag == "a"
            and "href" in element.attributes
        )
        if is_link:
            stats.link_chars = stats.chars
        parent_stats.chars += stats.chars
        parent_stats.tags += stats.tags + 1
        parent_stats.link_chars += stats.link_chars
        parent_stats.link_tags += stats.link_tags + is_link
        parent_stats.furniture_chars += (
            stats.chars if element in self._furniture else stats.furniture_chars
        )

    def _chosen(self) -> list[Element]:
        """Select the subtree with the highest density sum, the other parts of that article, and their headings."""
        titles = [
            element
            for element in self._page.elements
            if element.tag == "h1" and element not in self._furniture
        ]
        best = self._whole_article(
            self._titled(self._densest(self._containers(self._body)), titles)
        )
        path = set(_path(best))
        threshold = min(self._of[element].density for element in path)
        selected, stack = [], [self._body]
        while stack:
            element = stack.pop()
            if (
                element is best
                or element not in path
                and self._continues(element, best)
            ):
                selected.append(element)
            else:
                dense_children = (
                    child
                    for child in element.children
                    if self._of[child].density >= threshold
                )
                stack += [
                    child for child in dense_children if child not in self._furniture
                ]
        if self._headed.isdisjoint(selected):
            start = min(element.first for element in selected)
            preceding_titles = [title for title in titles if title.end <= start]
            selected += [
                title for title in preceding_titles[-1:] if best.parent in _path(title)
            ]
        return selected

    def _densest(self, elements: Iterable[Element]) -> Element:
        return max(elements, key=lambda element: self._of[element].density_sum)

    def _titled(self, densest: Element, titles: list[Element]) -> Element:
        """Prefer a titled block that holds most of the text in ``densest``, or precedes it and is dense enough."""
        blocks = [
            t.parent
            for t in titles
            if self._of[t.parent].plain_chars >= 2 * self._of[t].plain_chars > 0
        ]
        if not blocks or densest in blocks:
            return densest
        block = self._densest(blocks)
        block_stats = self._of[block]
        densest_stats = self._of[densest]
        if densest in _path(block):
            return (
                block
                if 2 * block_stats.plain_chars > densest_stats.plain_chars
                else densest
            )
        is_competitive = (
            block.end <= densest.first
            and block_stats.density_sum
            >= _TITLED_CANDIDATE_RATIO * densest_stats.density_sum
        )
        return block if is_competitive else densest

    def _containers(self, root: Element) -> Iterator[Element]:
        """Yield the candidate article containers in the subtree at ``root``, in document order."""
        stack = [root]
        while stack:
            element = stack.pop()
            if _is_container(element):
                yield element
            stack += [
                child
                for child in reversed(element.children)
                if child not in self._furniture
            ]

    def _whole_article(self, densest: Element) -> Element:
        """Return the ``article`` that encloses ``densest`` or holds its main content, falling back to ``densest``."""
        enclosing_articles = [
            element for element in _path(densest) if element.tag == "article"
        ]
        if enclosing_articles:
            return enclosing_articles[0]
        nested_articles = [
            element for element in self._containers(densest) if element.tag == "article"
        ]
        is_main_content = len(nested_articles) == 1 and (
            nested_articles[0] in self._headed
            or 2 * self._of[nested_articles[0]].plain_chars
            > self._of[densest].plain_chars
        )
        return nested_articles[0] if is_main_content else densest

    def _continues(self, element: Element, best: Element) -> bool:
        """Check if a dense element has the same markup as ``best``, or is a comparable sibling of an untitled ``best``."""
        css_class = element.attributes.get("class")
        if (
            element.tag == best.tag
            and css_class == best.attributes.get("class")
            and (css_class or best.tag == "section")
        ):
            return True
        is_competitive = (
            self._of[element].density_sum
            >= _COMPETING_CANDIDATE_RATIO * self._of[best].density_sum
        )
        is_complete_article = best.tag in ("article", "main") or best in self._headed
        is_eligible_sibling = (
            element.parent is best.parent is not self._body and not is_complete_article
        )
        return is_eligible_sibling and (is_competitive or element.tag in _TEXT_BLOCKS)

    def _fragments_of(self, root: Element) -> list[str]:
        """Return an element's text fragments, excluding boilerplate and link lists."""
        fragments = []
        cursor = root.first
        stack = root.children[::-1]
        while stack:
            element = stack.pop()
            if element in self._furniture or self._is_link_list(element):
                fragments += self._page.fragments[cursor : element.first]
                cursor = element.end
            else:
                stack += reversed(element.children)
        return [*fragments, *self._page.fragments[cursor : root.end], " "]

    def _is_link_list(self, element: Element) -> bool:
        stats = self._of[element]
        is_mostly_links = (
            stats.link_chars - stats.furniture_chars
            > _LINK_LIST_RATIO * (stats.chars - stats.furniture_chars)
        )
        return element.tag in _LINK_LISTS and stats.link_tags > 1 and is_mostly_links


def _composite_density(stats: _SubtreeStats, link_ratio: float) -> float:
    """Compute characters per tag, scaled by a logarithmic link penalty. Zero denominators are treated as 1."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    base = math.log(
        stats.chars / max(stats.plain_chars, 1) * stats.link_chars
        + max(link_ratio * stats.chars, 1)
        + math.e
    )
    return (
        stats.chars
        / tags
        * math.log(
            stats.chars / max(stats.link_chars, 1) * tags / max(stats.link_tags, 1),
            base,
        )
    )


def _furniture(page: Page, h1_containers: set[Element]) -> set[Element]:
    """Return the elements marked up as boilerplate, including their descendants.

    A form tag or boilerplate class name is ignored on an article wrapper, and the article's own header is kept.
    """
    wrappers = _find_elements_containing_tag(page, "main")
    articles = [element for element in page.elements if element.tag == "article"]
    for article in articles:
        if (
            article in h1_containers
            or len(articles) == 1
            and not any(
                _COMMENT_WORDS & _get_id_and_class_words(e) for e in _path(article)
            )
        ):
            _add_with_ancestors(wrappers, article)
    char_counts = {element: element.own_chars for element in page.elements}
    for element in reversed(page.elements[1:]):
        char_counts[element.parent] += char_counts[element]
    total_chars = char_counts[page.elements[0]]
    boilerplate, article_elements = set(), set()
    for element in page.elements[1:]:
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
        has_title = element in h1_containers and element in article_elements
        has_most_text = 2 * char_counts[element] > total_chars and (
            element in h1_containers or char_counts[element] == total_chars
        )
        has_boilerplate_hint = (
            element.tag == "form"
            or not _BOILERPLATE_WORDS.isdisjoint(_get_id_and_class_words(element))
        )
        is_boilerplate = (
            _is_boilerplate_element(element)
            or has_boilerplate_hint
            and not (element in wrappers or has_most_text)
        )
        if element.parent in boilerplate or is_boilerplate and not has_title:
            boilerplate.add(element)
    return boilerplate


def _is_boilerplate_element(element: Element) -> bool:
    attributes = element.attributes
    is_hidden = (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(is_hidden)
    )


def _get_id_and_class_words(element: Element) -> set[str]:
    """Return the lowercased words in an element's id and class names, skipping names with a state prefix."""
    if not element.attributes or element.tag in HEADING_TAGS:
        return set()
    names = f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}".split()
    return {
        word.lower()
        for name in names
        if not name.startswith(_STATE_PREFIXES)
        for word in _NAME_WORD_PATTERN.findall(name)
    }


def _is_container(element: Element) -> bool:
    return element.tag not in INLINE_TAGS and element.tag not in _TEXT_BLOCKS


def _path(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors, up to the body."""
    while element:
        yield element
        element = element.parent


def _find_elements_containing_tag(page: Page, tag: str) -> set[Element]:
    """Return the elements with the given tag, and their ancestors."""
    containers: set[Element] = set()
    for element in page.elements:
        if element.tag == tag:
            _add_with_ancestors(containers, element)
    return containers


def _add_with_ancestors(elements: set[Element], element: Element | None) -> None:
    while element and element not in elements:
        elements.add(element)
        element = element.parent
