"""Extract features from a leaf block's DOM ancestors, text and position."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from stockflow.llm.arrays import offsets
from stockflow.llm.crf import Lattice, binned_features
from stockflow.llm.dom_blocks import Page
from stockflow.llm.page_regions import ARTICLE, HEADER, REGIONS, Regions, named_regions

FEATURES = 256

# Groups of tags with similar roles. Unlisted tags belong to group 0.
_SIMILAR_TAGS = (
    "p, h1, h2 h3 h4 h5 h6, li dt dd ul ol dl, td th tr table caption, blockquote pre,"
    " figure figcaption, div section, article, main, body html"
)
_TAG_GROUPS = {
    tag: n for n, tags in enumerate(_SIMILAR_TAGS.split(","), 1) for tag in tags.split()
}
_GROUPS = max(_TAG_GROUPS.values()) + 1
_TITLE = _TAG_GROUPS["h1"]
_BOILERPLATE_PATTERN = re.compile(
    "©|copyright|all rights|cookies|privacy policy|terms of|subscribe|newsletter|sign in|sign up"
    "|log in|advertis|sponsored|share this|read more|wrote:|says:|reply"
)
_SHORT_BLOCK_LENGTH = 160


class _BlockStats(NamedTuple):
    """Statistics for one block, or arrays of them for many. Region and group sets are bitmasks."""

    regions: int
    hint: int
    ancestor_groups: int
    group: int
    parent_group: int
    in_body: bool
    with_title: bool
    side_of_title: int
    words: int
    link_share: float
    ends_sentence: bool
    has_stock_phrase: bool
    parent_share_of_page: float
    parent_link_share: float


def build_block_lattice(pages: Sequence[Page]) -> Lattice:
    """Build a CRF lattice with one sequence per page and one position per block."""
    get_regions = cache(named_regions)
    rows = [row for page in pages for row in _PageStructure(page, get_regions).blocks()]
    stats = _BlockStats(*np.array(rows, float).reshape(-1, len(_BlockStats._fields)).T)
    regions = stats.regions.astype(int)
    ancestors = stats.ancestor_groups.astype(int)
    in_article = (ancestors >> _TAG_GROUPS["article"] & 1) + (regions & ARTICLE)
    context = np.where(regions & ~ARTICLE, 0, 1 + in_article + 3 * stats.in_body)
    is_text_element = np.isin(stats.group, (_TAG_GROUPS["p"], _TITLE)) & (
        stats.link_share < 0.7
    )
    hint = (context > 0) * stats.hint
    binary_edges = (0.5,)
    is_article_text = (context > 0) & (in_article > 0) & is_text_element & (hint == 0)
    features = [
        *((regions >> bit & 1, binary_edges) for bit in range(len(REGIONS))),
        *((ancestors >> group & 1, binary_edges) for group in range(1, _GROUPS)),
        (context > 0, binary_edges),
        (context, range(1, 7)),
        (2 * context + is_text_element, range(1, 14)),
        (is_article_text * in_article, (1, 2)),
        (stats.group, range(1, _GROUPS)),
        (stats.parent_group, range(1, _GROUPS)),
        ((context > 0) * stats.with_title * (1 + is_text_element), (1, 2)),
        (hint, (1, 2)),
        (np.where(hint, 2 * hint - is_text_element * stats.with_title, 0), range(1, 5)),
        (np.where(hint, 2 * hint - (stats.parent_link_share < 0.05), 0), range(1, 5)),
        (stats.side_of_title, (0, 1, 2)),
        (stats.words, (2, 4, 8, 16, 32, 64)),
        (stats.link_share, (0.01, 0.3, 0.7)),
        (stats.ends_sentence, binary_edges),
        (stats.has_stock_phrase * (1 + is_article_text), (1, 2)),
        (stats.parent_share_of_page, (0.1, 0.3, 0.6)),
        (stats.parent_link_share, (0.05, 0.3, 0.6)),
    ]
    return Lattice.chain(
        offsets([len(page.blocks) for page in pages]), binned_features(features)
    )


class _PageStructure:
    """Subtree totals and inherited properties for each DOM element of a page."""

    def __init__(self, page: Page, get_regions: Callable[[str, str], Regions]):
        self._page = page
        self._parents = [parent for parent, _, _ in page.elements]
        self._groups = [_TAG_GROUPS.get(tag, 0) for _, tag, _ in page.elements]
        self._prose = self._held(
            len(text) - link_chars for _, text, link_chars in page.blocks
        )
        self._titles = self._held(
            self._groups[element] == _TITLE for element, _, _ in page.blocks
        )
        self._regions, self._ancestors = [0] * len(self._parents), [0] * len(
            self._parents
        )
        self._hints = [0] * len(self._parents)
        for element, (parent, tag, attributes) in enumerate(page.elements):
            regions, strong, weak = get_regions(tag, attributes)
            hint = 2 if strong else 1 if weak else 0
            # Inside an article a region name may just be the topic, so only there is it a hint.
            if self._regions[parent] != ARTICLE:
                regions, hint = regions | strong | weak, 0
            # Ignore names such as "has-sidebar" on a wrapper of the whole article, as they do not
            # describe its text. Treat an article's own header as part of the article.
            if (regions or hint) and self._wraps_story(element, tag):
                regions, hint = regions & ARTICLE, 0
            elif self._regions[parent] == ARTICLE and self._titles[element]:
                regions &= ~HEADER
            self._regions[element] = self._regions[parent] | regions
            self._hints[element] = max(self._hints[parent], hint)
            self._ancestors[element] = (
                self._ancestors[parent] | 1 << self._groups[element]
            )

    def blocks(self) -> Iterator[_BlockStats]:
        blocks = self._page.blocks
        groups = self._groups
        prose = self._prose
        links = self._held(link_chars for _, _, link_chars in blocks)
        total_prose = max(prose[0], 1)
        is_content = [not self._regions[element] & ~ARTICLE for element, _, _ in blocks]
        in_body = self._body(is_content)
        title_indices = (
            i
            for i, block in enumerate(blocks)
            if groups[block[0]] == _TITLE and is_content[i]
        )
        title_index = next(title_indices, None)
        in_title_container = (
            in_body if title_index is None else self._around(blocks[title_index][0])
        )
        for index, (element, text, link_chars) in enumerate(blocks):
            parent = self._parents[element]
            yield _BlockStats(
                self._regions[element],
                self._hints[element],
                self._ancestors[parent],
                groups[element],
                groups[parent],
                in_body[element],
                in_title_container[element],
                (
                    2
                    if title_index is None
                    else (index > title_index) - (index < title_index)
                ),
                text.count(" ") + 1,
                link_chars / len(text),
                text[-1] in '.!?"”。',
                len(text) < _SHORT_BLOCK_LENGTH
                and bool(_BOILERPLATE_PATTERN.search(text.lower())),
                prose[parent] / total_prose,
                links[parent] / (links[parent] + prose[parent]),
            )

    def _held(self, block_values: Iterable[int]) -> list[int]:
        """Sum per-block values over each element's subtree."""
        totals = [0] * len(self._parents)
        for (element, _, _), value in zip(self._page.blocks, block_values):
            totals[element] += value
        for element in range(len(totals) - 1, 0, -1):
            totals[self._parents[element]] += totals[element]
        return totals

    def _wraps_story(self, element: int, tag: str) -> bool:
        if self._titles[0]:
            return (
                self._titles[element] > 0
                and self._prose[element] > 0.5 * self._prose[0]
            )
        return tag in ("div", "form") and self._prose[element] > 0.9 * self._prose[0]

    def _body(self, is_content: list[bool]) -> list[bool]:
        """Return the subtree mask of the innermost container with most of the non-link content."""
        flagged_blocks = zip(self._page.blocks, is_content)
        prose = self._held(
            (len(text) - link_chars) * include
            for (_, text, link_chars), include in flagged_blocks
        )
        return self._inside(max(p for p in self._parents if prose[p] >= 0.7 * prose[0]))

    def _around(self, title: int) -> list[bool]:
        """Return the subtree mask of the title's container, skipping headers and bare wrappers."""
        container = self._parents[title]
        while container and (
            self._page.elements[container][1] == "header"
            or self._prose[container] == self._prose[title]
        ):
            container = self._parents[container]
        return self._inside(container)

    def _inside(self, container: int) -> list[bool]:
        in_subtree = [False] * len(self._parents)
        for element, parent in enumerate(self._parents):
            in_subtree[element] = element == container or in_subtree[parent]
        return in_subtree
