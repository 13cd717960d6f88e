"""Map an element's tag, class, id and role to page regions, with a confidence level for each."""

import re
from typing import NamedTuple

# Maps each page region to the tags and the class, id or role keywords that identify it.
REGIONS = {
    "article": ("article main", "article content entry main post story"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot copyright colophon legal contentinfo"),
    "sidebar": (
        "aside",
        "aside sidebar side rail widget related recommended popular trending share sharing social"
        " tags complementary teaser",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert modal popup overlay dialog paywall disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement banner promo sponsor sponsored",
    ),
    "form": (
        "form button label select",
        "form search login signup subscribe subscription newsletter",
    ),
    "comments": (
        "",
        "comment comments commentlist reply replies respond responses discussion",
    ),
    "unseen": ("svg canvas object video audio", "hidden"),
}
ARTICLE, HEADER, _UNSEEN = (
    1 << list(REGIONS).index(n) for n in ("article", "header", "unseen")
)
# Boilerplate regions that can appear inline within article text.
INLINE_BOILERPLATE_MASK = sum(
    1 << list(REGIONS).index(n) for n in ("sidebar", "advert", "unseen")
)
_TAG_REGIONS, _WORD_REGIONS = (
    {name: 1 << bit for bit, names in enumerate(column) for name in names.split()}
    for column in zip(*REGIONS.values())
)
# Region keywords that are just as likely to be the topic of an article section.
AMBIGUOUS_WORDS = (
    "alert consent dialog discussion foot form legal notice popular rail recommended related"
    " responses search share sharing side social"
).split()
# Words that describe a container or its position rather than a topic.
LAYOUT_WORDS = (
    "area articles bar block body bottom box buttons col column container global inner is item left"
    " links list page panel posts primary right section site slot top unit visually wrap wrapper"
).split()
_NAME_ATTRIBUTE = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\A(?:"[^"]*+"|'[^']*+'|[^"'])*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)


class Regions(NamedTuple):
    """Bitmasks of matched regions, one per confidence level.

    A name is a ``sure`` match if it contains only region and layout words, like "related-posts".
    Otherwise a region keyword is only a hint: ``strong`` as in "promo-summer", or ``weak`` if the
    keyword is ambiguous, as in "related-work" and "discussion".
    """

    sure: int
    strong: int
    weak: int


def named_regions(tag: str, attributes: str) -> Regions:
    definite = _TAG_REGIONS.get(tag, 0) | (_UNSEEN if _HIDDEN.search(attributes) else 0)
    strong = weak = 0
    names = (
        []
        if tag in ("html", "body")
        else " ".join(_NAME_ATTRIBUTE.findall(attributes)).split()
    )
    for name in names:
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        all_words_known = all(
            word in _WORD_REGIONS or word in LAYOUT_WORDS for word in words
        )
        may_be_topic = all(
            word in AMBIGUOUS_WORDS or word == "section" for word in words
        )
        for word in filter(_WORD_REGIONS.get, words):
            region = _WORD_REGIONS[word]
            is_ambiguous = word in AMBIGUOUS_WORDS
            if region == ARTICLE or all_words_known and not may_be_topic:
                definite |= region
            elif is_ambiguous or region == _UNSEEN:
                weak |= region
            else:
                strong |= region
    return Regions(definite, strong, weak)
