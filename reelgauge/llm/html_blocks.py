"""Segment an HTML page into leaf text blocks and extract features from each block's ancestors and text."""

import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from reelgauge.llm.html_tokens import END, START, parse_attributes, tokenize_html

# Tags grouped by how browsers render them. Containers are block elements that group other blocks.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset("""
    audio button canvas iframe noscript object script select style svg template textarea title video
""".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset("""
    address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    legend li ol p pre summary table tbody tfoot th thead tr ul
""".split())

# Only these ancestor tags are tracked per element, since a page can contain any number of custom tags.
_TRACKED_TAGS = _BLOCK_TAGS | _HIDDEN_TAGS | {"a"}

# Maps a start tag to the open block elements it implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
}

# Tags and class, id or role keywords that commonly identify each page section. "furniture" means boilerplate.
_SECTION_BY_TAG = {
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "nav": "furniture",
    "menu": "furniture",
    "aside": "furniture",
    "footer": "furniture",
    "dialog": "furniture",
}
_SECTION_KEYWORDS = {
    "comments": frozenset(
        "comment commentlist comments discussion feedback replies reply respond responses".split()
    ),
    "furniture": frozenset("""
        ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner bottom breadcrumb
        breadcrumbs byline complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer foot
        footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination
        popular popup promo promotion rail recommended related search share sharing side sidebar signup social
        sponsor sponsored subscribe tags teaser teasers toolbar topbar trending widget widgets
    """.split()),
    "header": frozenset("head header top".split()),
    "article": frozenset("article articlebody entry post prose story".split()),
    "main": frozenset("body content main primary text".split()),
}
CONTENT_SECTIONS = frozenset({"article", "main"})

# Modifier classes such as ``has-sidebar`` or ``tag-social`` do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element(NamedTuple):
    """An open element. ``tags`` and ``parts`` (page sections, outermost first) include those of its ancestors."""

    tag: str
    depth: int
    tags: frozenset[str]
    parts: tuple[str, ...]
    unseen: bool
    block_tag: str
    block_depth: int
    container: int
    outer_container: int


class Block(NamedTuple):
    """A span of text between block boundaries, with its innermost enclosing element."""

    text: str
    link_share: float
    element: Element

    @property
    def container(self) -> int:
        """The ID of the element that contains this block and its siblings."""
        element = self.element
        return (
            element.outer_container
            if element.block_tag in _CONTAINER_TAGS
            else element.container
        )

    @property
    def prose(self) -> float:
        """The number of non-link characters, or 0 if the block is marked up as comments or boilerplate."""
        is_boilerplate = (
            "comments" in self.element.parts or "furniture" in self.element.parts
        )
        return 0 if is_boilerplate else len(self.text) * (1 - self.link_share)


@lru_cache(maxsize=4096)
def _classify_section(tag: str, names: str) -> str | None:
    if tag in ("html", "body"):
        return None
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    }
    tag_section = _SECTION_BY_TAG.get(tag)
    return next(
        (
            section
            for section, keywords in _SECTION_KEYWORDS.items()
            if words & keywords or section == tag_section
        ),
        tag_section,
    )


class _BlockBuilder:
    """Builds text blocks using a stack of open elements, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element("", 0, frozenset(), (), False, "body", 0, 0, 0)]
        self._n_open: Counter[str] = Counter()
        self._n_elements = 0
        self._pieces: list[tuple[str, Element]] = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].tags.isdisjoint(_HIDDEN_TAGS):
            self.end_block()
            while (
                parent := self._open[-1]
            ).block_tag == "p" or parent.block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                while len(self._open) > parent.block_depth:
                    self._close_innermost()
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(self._element(tag, attributes))
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        while self._n_open[tag]:
            closed = self._close_innermost()
            if closed.tag in _BLOCK_TAGS and not closed.unseen:
                self.end_block()
            if closed.tag == tag:
                return

    def add_text(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        raw_text = "".join(data for data, _ in fragments)
        if text := " ".join(raw_text.split()):
            n_link_chars = sum(
                len(data) for data, element in fragments if "a" in element.tags
            )
            enclosing = min(
                (element for data, element in fragments if data.strip()),
                key=lambda element: element.depth,
            )
            self.blocks.append(Block(text, min(n_link_chars / len(text), 1), enclosing))

    def _close_innermost(self) -> Element:
        closed = self._open.pop()
        self._n_open[closed.tag] -= 1
        return closed

    def _element(self, tag: str, attributes: str) -> Element:
        (
            _,
            depth,
            tags,
            sections,
            is_hidden,
            block_tag,
            block_depth,
            container,
            outer_container,
        ) = self._open[-1]
        self._n_elements += 1
        names = ""
        if attributes:
            attrs = parse_attributes(attributes)
            names = " ".join(
                [attrs.get(name, "") for name in ("class", "id", "role", "itemprop")]
            )
            is_hidden = (
                is_hidden
                or "hidden" in attrs
                or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
            )
        if section := _classify_section(tag, names):
            sections = (*(outer for outer in sections if outer != section), section)
        if tag in _BLOCK_TAGS:
            block_tag, block_depth = tag, depth + 1
        if tag in _CONTAINER_TAGS:
            container, outer_container = self._n_elements, container
        if tag in _TRACKED_TAGS and tag not in tags:
            tags |= {tag}
        is_hidden = is_hidden or tag in _HIDDEN_TAGS
        return Element(
            tag,
            depth + 1,
            tags,
            sections,
            is_hidden,
            block_tag,
            block_depth,
            container,
            outer_container,
        )


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return a page's visible text blocks, with character references decoded and whitespace collapsed."""
    builder = _BlockBuilder()
    for token_type, value, attributes in tokenize_html(html or ""):
        if token_type == START:
            builder.start(value, attributes)
        elif token_type == END:
            builder.end(value)
        else:
            builder.add_text(value)
    builder.end_block()
    return builder.blocks


@lru_cache(maxsize=4096)
def _markup_features(
    tags: frozenset[str], parts: tuple[str, ...], block_tag: str, page_has: str
) -> tuple[str, ...]:
    innermost = parts[-1] if parts else "none"
    return (
        *(f"under {tag}" for tag in sorted(tags & _BLOCK_TAGS - {"html", "body"})),
        *(f"in {section}" for section in parts),
        f"parts {' '.join(parts[-2:])}",
        f"leaf {block_tag} in {innermost}",
        f"in {innermost} on a page with {page_has}",
    )


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Extract features from each block's ancestors, text and position relative to the page's densest container."""
    if not blocks:
        return []
    containers = [block.container for block in blocks]
    prose_lengths = Counter()
    for container, block in zip(containers, blocks):
        prose_lengths[container] += block.prose
    densest, max_prose_length = prose_lengths.most_common(1)[0]
    densest_indices = [
        index for index, container in enumerate(containers) if container == densest
    ]
    densest_sections = blocks[densest_indices[0]].element.parts
    content_section = next(
        (section for section in ("article", "main") if section in densest_sections),
        "nothing",
    )

    features = []
    for index, (container, (text, link_density, element)) in enumerate(
        zip(containers, blocks)
    ):
        position = (
            "before"
            if index < densest_indices[0]
            else "after" if index > densest_indices[-1] else "amid"
        )
        position = "in" if container == densest else position
        is_content = CONTENT_SECTIONS.issuperset(element.parts)
        features.append(
            [
                "block",
                *_markup_features(
                    element.tags, element.parts, element.block_tag, content_section
                ),
                f"length {min(len(text).bit_length(), 10)}",
                f"links {round(link_density * 3)}",
                f"sentence {text[-1] in '.!?'}",
                f"copyright {'©' in text}",
                f"{position} densest, unannounced {is_content}",
                f"{position} densest, leaf {element.block_tag}",
                f"density {round(4 * prose_lengths[container] / max(max_prose_length, 1))}",
            ]
        )
    return features
