"""Synthetic labelled pages for training the extraction model when no annotated pages are available.

Each page places filler text in a random layout and uses semantic tags, descriptive class names or
opaque class names, so that the model cannot rely on a single type of feature. Article sections
also have ids, which often contain a word associated with boilerplate.
"""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.filler import generate_filler_word, generate_filler_words
from stockflow.llm.page_regions import AMBIGUOUS_WORDS, LAYOUT_WORDS, REGIONS

EXAMPLE_SCHEMA = "html string, content array<string>"
# Terms that indicate boilerplate but can also appear in article text.
_BOILERPLATE_TERMS = ("copyright", "cookies", "reply", "terms of")


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1_200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``html`` and ``content`` block texts, deterministic per seed."""
    pages = [_PageGenerator(f"{seed}:{index}").page() for index in range(count)]
    return spark.createDataFrame(pages, EXAMPLE_SCHEMA)


class _PageGenerator(random.Random):
    def __init__(self, seed: str):
        super().__init__(seed)
        self._content: list[str] = []
        self._style = self.choice(("tags", "tags", "names", "names", "opaque"))
        self._clutter = self.uniform(0, 0.7)

    def page(self) -> tuple[str, list[str]]:
        top = self._some(self._notice, self._header, self._menu, self._advert)
        main_column = self._article() + self._some(
            self._sidebar, self._advert, self._comments
        )
        columns = [self._wrap(main_column), self._some(self._sidebar)]
        self.shuffle(columns)
        bottom = self._some(self._form, self._advert, self._footer, self._notice)
        body = top + self._wrap("".join(columns)) + bottom
        template = self.choice(("{}", "<html><body>{}</body></html>"))
        return template.format(self._wrap(body)), self._content

    def _article(self) -> str:
        if self._style != "opaque" and self.random() < 0.04:
            return ""
        heading_tag = self.choice(("h1", "h1", "h1", "h1", "h2", ""))
        title = heading_tag and self._block(
            heading_tag, self.choice((self._phrase, self._prose))(12)
        )
        # With opaque markup, only length distinguishes the article from boilerplate.
        min_size_idx = 2 if self._style == "opaque" else 0
        tag = self.choice(("p", "p", "p", "p", "div"))
        max_words = self.choice((3, 12, 40, 90)[min_size_idx:])
        body = self._block(tag, self._prose(max_words))
        for _ in range(self.choice((0, 1, 3, 6, 12)[min_size_idx:])):
            body += self._some(self._interruption)
            is_extra = self.random() < 0.2
            body += (
                self._extra() if is_extra else self._block(tag, self._prose(max_words))
            )
        if self._style != "opaque" and self.random() < 0.4:
            sections = "".join(self._section() for _ in range(self.randint(1, 3)))
            body += sections + (
                self._block(tag, self._prose(30)) if self.random() < 0.3 else ""
            )
        if self._style != "opaque" and self.random() < 0.3:
            body += self.choice(
                (self._sidebar, self._footer, self._comments, self._notice)
            )()
        if self.random() < 0.15:
            return title + self._region("article", body)
        if self._style == "tags" and heading_tag == "h1" and self.random() < 0.4:
            title = f"<header>{title}</header>"
        return self._region("article", title + self._wrap(body))

    def _section(self) -> str:
        word = self.choice(AMBIGUOUS_WORDS)
        topic = generate_filler_word(self) + "x"
        region_word = self.choice(self.choice(list(REGIONS.values()))[1].split())
        section_id = self.choice(
            (
                word,
                f"{word}-{topic}",
                f"{topic}-{word}",
                f"{topic}-{region_word}",
                topic,
            )
        )
        inner_html = self._block("h2", self._phrase(4)) if self.random() < 0.6 else ""
        inner_html += "".join(
            self._block("p", self._prose(70)) for _ in range(self.randint(1, 3))
        )
        if self.random() < 0.15:
            parts = self._phrase(20), self._prose(20)
            self._content += parts
            attribute = self.choice(
                ("hidden", 'class="advert"', 'class="share-buttons"')
            )
            inner_html += f"<p>{parts[0]} <span {attribute}>{self._prose(12)}</span> {parts[1]}</p>"
        tag = self.choice(("div", "section"))
        return f'<{tag} id="{section_id}">{inner_html}</{tag}>'

    def _interruption(self) -> str:
        if self._style == "opaque" or self.random() < 0.2:
            return self.choice(
                ("<div>Advertisement</div>", f"<div>{self._links()}</div>")
            )
        return self.choice((self._advert, self._sidebar, self._form, self._unseen))()

    def _extra(self) -> str:
        def render_items(tag: str) -> str:
            return "".join(
                self._block(tag, self._phrase(9)) for _ in range(self.randint(2, 4))
            )

        match self.randrange(7):
            case 0:
                return f"<ul>{render_items('li')}</ul>"
            case 1:
                return f"<table><tr>{render_items('td')}</tr></table>"
            case 2:
                return f"<blockquote>{self._block('p', self._prose(30))}</blockquote>"
            case 3:
                tag = self.choice(("pre", "blockquote", "figcaption"))
                return self._block(tag, self._prose(20))
            case 4:
                words = self._phrase(6), self.choice(_BOILERPLATE_TERMS), self._prose(6)
                return self._block("p", " ".join(words))
        return self._block(self.choice(("h2", "h3")), self._phrase(7))

    def _block(self, tag: str, text: str) -> str:
        self._content.append(text)
        first, space, rest = text.partition(" ")
        if len(rest) > 2 * len(first) and self.random() < 0.15:
            text = f'<a href="/">{first}</a>{space}{rest}'
        return f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        tag = self.choice(
            ("div", "p", "h2") if self._style == "opaque" else ("div", "p", "h1")
        )
        site_name = f"<{tag}>{self.choice((self._phrase(4), self._link(), self._prose(12)))}</{tag}>"
        return self._region("header", site_name + self._some(self._links, self._form))

    def _menu(self) -> str:
        return self._region("menu", self._links())

    def _sidebar(self) -> str:
        heading = self.choice(("", f"<h3>{self._phrase(3)}</h3>"))
        inner_html = self._some(self._links, self._blurb, self._blurb) or self._links()
        return self._region("sidebar", heading + inner_html)

    def _footer(self) -> str:
        prefix = self.choice(("", "© ", "© ", "Copyright ", "All rights reserved. "))
        return self._region("footer", self._some(self._links) + self._blurb(prefix))

    def _notice(self) -> str:
        button = self.choice(("", f"<button>{self._phrase(2)}</button>"))
        return self._region(
            "notice", self._blurb(self.choice(("", "We use cookies. "))) + button
        )

    def _advert(self) -> str:
        return self._region("advert", self._blurb(self.choice(("", "", "Sponsored: "))))

    def _unseen(self) -> str:
        return f'<div style="display:none">{self._blurb()}</div>'

    def _form(self) -> str:
        fields = (
            f"<label>{self._phrase(4)}</label><input><button>{self._phrase(2)}</button>"
        )
        return f"<form>{self._some(self._blurb)}{fields}</form>"

    def _comments(self) -> str:
        tag = self.choice(("div", "li", "article"))
        has_author = self.random() < 0.6
        entries = [self.choice(("", f"<h3>{self._phrase(2)}</h3>"))]
        for _ in range(self.randint(1, 6)):
            author = f"<div>{self._phrase(2)} says:</div>" if has_author else ""
            entries.append(
                f"<{tag}>{author}<p>{self._prose(self.choice((15, 60)))}</p></{tag}>"
            )
        return self._region("comments", "".join(entries))

    def _region(self, name: str, inner_html: str) -> str:
        tags, keywords = map(str.split, REGIONS[name])
        if self._style == "tags" and tags:
            return f"<{tags[0]}>{inner_html}</{tags[0]}>"
        class_name = (
            generate_filler_word(self) + "x"
            if self._style == "opaque"
            else self.choice(keywords)
        )
        class_name += self.choice(
            ("", "", f"-{self.choice(LAYOUT_WORDS)}", f"-{generate_filler_word(self)}x")
        )
        tag = self.choice(("div", "div", "section"))
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        tag = self.choice(("", "", "", "div", "div", 'div id="main"', "main", "td"))
        return f"<{tag}>{inner_html}</{tag.split()[0]}>" if tag else inner_html

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self.random() < self._clutter)

    def _links(self) -> str:
        links = [self._link() for _ in range(self.randint(2, 6))]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.choice((list_html, list_html, " | ".join(links)))

    def _link(self) -> str:
        return f'<a href="/">{self.choice((self._phrase(2), self._prose(2), self._prose(9)))}</a>'

    def _blurb(self, prefix: str = "") -> str:
        text = prefix + self._prose(self.choice((10, 20, 45)))
        return self.choice((f"{text} ", f"<p>{text}</p>"))

    def _phrase(self, max_words: int) -> str:
        return generate_filler_words(
            self, self.randint(1, max_words), opening=True
        ).rstrip(".,")

    def _prose(self, max_words: int) -> str:
        return self._phrase(max_words) + self.choice(".........?:") * (
            self.random() < 0.95
        )
