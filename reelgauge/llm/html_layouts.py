"""Generate synthetic labelled pages with common web layouts and placeholder text.

Labelled pages from a crawl tend to come from a few sites. Augmenting them with synthetic pages helps the
model recognize comments, cookie notices and sidebars, whether marked by tags, class names or neither.
"""

import random
from collections.abc import Iterator

# Maps each page section to its semantic element and common class names.
_MARKUP = {
    "header": ("header", ["header", "site-header", "masthead", "top"]),
    "menu": ("nav", ["nav", "menu", "main-menu", "breadcrumbs"]),
    "notice": ("dialog", ["cookie-notice", "consent", "banner", "newsletter"]),
    "advert": ("aside", ["ad", "advert", "sponsored", "promo"]),
    "main": ("main", ["main", "content", "primary"]),
    "article": ("article", ["post", "entry-content", "story", "article-body"]),
    "related": ("aside", ["related", "share", "tags"]),
    "comments": ('section id="comments"', ["comments", "discussion", "responses"]),
    "comment": ("article", ["comment", "reply", "item", "text"]),
    "sidebar": ("aside", ["sidebar", "widget", "side"]),
    "footer": ("footer", ["footer", "site-footer", "legal", "bottom"]),
}

_PASSAGE_WEIGHTS = {
    "prose": 22,
    "short": 5,
    "heading": 3,
    "list": 2,
    "quote": 1,
    "code": 1,
    "table": 1,
    "advert": 2,
}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()


class _PageGenerator:
    """Generates one random page and records its main text blocks as the ground truth."""

    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.style = rng.choice(
            ["tags", "tags", "classes", "classes", "mixed", "mixed", "bare"]
        )
        self.main_text: list[str] = []

    def words(self, min_words: int, max_words: int) -> str:
        count = self.chance.randint(min_words, max_words)
        return " ".join(
            "".join(self.chance.choices(_SYLLABLES, k=self.chance.randint(2, 3)))
            for _ in range(count)
        )

    def sentence(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + self.sometimes(0.85, ".")

    def sometimes(self, probability: float, markup: str) -> str:
        return markup if self.chance.random() < probability else ""

    def part(self, section: str, inner_html: str, announced: bool = False) -> str:
        tag, classes = _MARKUP[section]
        style = (
            self.chance.choice(["tags", "classes"])
            if self.style == "mixed" or announced
            else self.style
        )
        start_tag = {
            "tags": tag,
            "classes": f'div class="{self.chance.choice(classes)}"',
            "bare": "div",
        }[style]
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def links(self, max_words: int) -> str:
        anchors = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.chance.randint(2, 6))
        ]
        list_items = "".join(f"<li>{anchor}</li>" for anchor in anchors)
        return (
            f"<ul>{list_items}</ul>"
            if self.chance.random() < 0.7
            else " | ".join(anchors)
        )

    def main_block(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        first_word, space, rest = text.partition(" ")
        inner_html = self.chance.choice(
            [text] * 6
            + [f"<b>{text}</b>", f'<a href="/">{first_word}</a>{space}{rest}']
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def passage(self, paragraph_tag: str) -> str:
        [kind] = self.chance.choices(
            list(_PASSAGE_WEIGHTS), list(_PASSAGE_WEIGHTS.values())
        )
        if kind in ("prose", "short"):
            return self.main_block(
                paragraph_tag,
                self.sentence(12, 90) if kind == "prose" else self.sentence(1, 8),
            )
        if kind in ("heading", "code"):
            return self.main_block(
                "pre" if kind == "code" else self.chance.choice(["h2", "h3"]),
                self.words(2, 8),
            )
        if kind == "list":
            tag = self.chance.choice(["ul", "ol"])
            return f"<{tag}>{''.join(self.main_block('li', self.sentence(2, 14)) for _ in range(3))}</{tag}>"
        if kind == "quote":
            quote_text = self.sentence(6, 30)
            return f"<blockquote>{self.main_block(self.chance.choice(['p', 'span']), quote_text)}</blockquote>"
        if kind == "table":
            return f"<table><tr>{''.join(self.main_block(tag, self.words(2, 5)) for tag in ('th', 'td'))}</tr></table>"
        return self.part("advert", self.sentence(4, 25), announced=True)

    def article(self) -> str:
        headline = (
            self.main_block("h1", self.words(2, 10))
            if self.chance.random() < 0.85
            else ""
        )
        headline = self.sometimes(0.15, f"<header>{headline}</header>") or headline
        byline = self.sometimes(0.2, f'<p class="byline">{self.words(2, 6)}</p>')
        tag = self.chance.choice(["p"] * 5 + ["div"])
        body = self.main_block(
            tag,
            (
                self.sentence(1, 6)
                if self.chance.random() < 0.1
                else self.sentence(12, 90)
            ),
        )
        body += "".join(
            self.passage(tag)
            for _ in range(self.chance.randint(3 * (self.style == "bare"), 9))
        )
        body = self.sometimes(0.2, f"<section>{body}</section>") or body
        return self.part(
            "article",
            headline
            + byline
            + body
            + self.sometimes(0.3, self.part("related", self.links(6))),
        )

    def comments(self) -> str:
        comments_html = "".join(
            self.part(
                "comment",
                f'<a href="/">{self.words(1, 2)}</a><p>{self.sentence(3, 45)}</p>',
            )
            for _ in range(self.chance.randint(1, 4))
        )
        form = f"<form><p>{self.sentence(3, 15)}</p><label>{self.words(1, 3)}</label><input></form>"
        heading = self.sometimes(0.7, f"<h3>{self.words(1, 2)}</h3>")
        return self.part(
            "comments", heading + comments_html + self.sometimes(0.5, form)
        )

    def html(self) -> str:
        def maybe_wrap_paragraph(text: str) -> str:
            return self.sometimes(0.5, f"<p>{text}</p>") or text

        brand = self.sometimes(0.5, f'<h1><a href="/">{self.words(1, 3)}</a></h1>')
        brand += self.sometimes(0.6, maybe_wrap_paragraph(self.sentence(2, 10)))
        footer_content = self.sometimes(0.4, self.links(2)) + maybe_wrap_paragraph(
            self.sometimes(0.6, "© ") + self.sentence(2, 25)
        )
        teaser = f'<article><h3><a href="/">{self.words(3, 8)}</a></h3><p>{self.sentence(8, 30)}</p></article>'
        sidebar = self.part(
            "sidebar",
            "".join(
                [
                    self.sometimes(0.6, f"<h3>{self.words(1, 3)}</h3>"),
                    self.sometimes(0.7, self.links(6)),
                    self.sometimes(0.6, maybe_wrap_paragraph(self.sentence(8, 45))),
                    self.sometimes(0.3 * (self.style != "bare"), teaser),
                ]
            ),
        )
        boilerplate = [
            self.sometimes(
                0.4, self.part("notice", maybe_wrap_paragraph(self.sentence(8, 35)))
            ),
            self.sometimes(
                0.5, self.part("advert", maybe_wrap_paragraph(self.sentence(3, 25)))
            ),
            self.sometimes(
                0.25,
                f"<form>{maybe_wrap_paragraph(self.sentence(3, 20))}<input></form>",
            ),
            self.sometimes(0.6, sidebar),
        ]
        self.chance.shuffle(boilerplate)
        main_content = (
            self.article() + self.sometimes(0.5, self.comments()) + boilerplate[0]
        )
        return "".join(
            [
                self.sometimes(
                    0.7,
                    self.part(
                        "header",
                        brand + self.sometimes(0.5, self.part("menu", self.links(2))),
                    ),
                ),
                self.sometimes(0.7, self.part("menu", self.links(2))),
                *boilerplate[1:3],
                self.sometimes(0.5, self.part("main", main_content)) or main_content,
                boilerplate[3],
                self.sometimes(0.9, self.part("footer", footer_content)),
            ]
        )


def generate_example_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield the HTML and main text of ``n_pages`` synthetic pages."""
    rng = random.Random(seed)
    for _ in range(n_pages):
        page = _PageGenerator(rng)
        yield f"<html><body>{page.html()}</body></html>", "\n".join(page.main_text)
