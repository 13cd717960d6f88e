"""Parse an HTML page into an element tree and leaf text blocks.

The parser follows the parts of the HTML standard that determine which element text belongs to:
raw-text and void elements, and implied, unmatched or missing end tags. It runs in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from stockflow.llm.page_regions import INLINE_BOILERPLATE_MASK, named_regions

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, besides <p> and <head>, which all close.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")


@dataclass
class Page:
    """Elements ``(parent, tag, attributes)`` and leaf blocks ``(element, text, link_chars)``.

    Element 0 is the root, and parents precede their children. ``link_chars`` is the number of
    characters in the block that are inside links.
    """

    elements: list[tuple[int, str, str]] = field(default_factory=lambda: [(0, "", "")])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace and ``<br>`` to a space.

    Inline elements are merged into their block unless they are hidden or marked as boilerplate.
    """
    builder = _PageBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            builder.add_tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self._open = [(0, "")]
        self._open_by_tag = defaultdict(int)
        self._pieces = []
        self._linked = 0
        self._link_depth = 0
        self._plain_inside = defaultdict(int)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        self._linked += len(text.strip()) if self._link_depth else 0

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag in _INLINE_TAGS:
            if attributes or self._open_by_tag[tag]:
                self._add_inline(tag, is_end_tag, attributes)
            if tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
        else:
            if self._pieces:
                self.end_block()
            if not is_end_tag:
                self._begin(tag, attributes)
            elif self._open_by_tag[tag]:
                while self._close() != tag:
                    pass

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(
                (self._open[-1][0], text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def _add_inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Open or close the outermost inline boilerplate element, tracking same-tag nesting depth."""
        if not self._open_by_tag[tag]:
            is_boilerplate = (
                named_regions(tag, attributes).sure & INLINE_BOILERPLATE_MASK
            )
            if is_boilerplate and not is_end_tag and not _is_void(tag, attributes):
                self.end_block()
                self._push(tag, attributes)
                self._plain_inside[tag] = 0
        elif is_end_tag and not self._plain_inside[tag]:
            self.end_block()
            while self._close() != tag:
                pass
        else:
            self._plain_inside[tag] += -1 if is_end_tag else 1

    def _begin(self, tag: str, attributes: str) -> None:
        if _is_void(tag, attributes):
            return
        tags_to_close = ("p", "head", *_IMPLIED_END_TAGS.get(tag, ()))
        while (
            (current_tag := self._open[-1][1]) in tags_to_close
            or current_tag in _INLINE_TAGS
            and self._open_by_tag["p"]
        ):
            self._close()
        self._push(tag, attributes)

    def _push(self, tag: str, attributes: str) -> None:
        self.page.elements.append((self._open[-1][0], tag, attributes))
        self._open.append((len(self.page.elements) - 1, tag))
        self._open_by_tag[tag] += 1

    def _close(self) -> str:
        _, tag = self._open.pop()
        self._open_by_tag[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _is_void(tag: str, attributes: str) -> bool:
    return (
        tag in _VOID_TAGS
        or attributes.endswith((" /", '"/', "'/"))
        or attributes == "/"
    )
