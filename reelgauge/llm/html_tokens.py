"""Tokenize HTML into tags and text in linear time, even for malformed input.

As in a browser, an unclosed tag, quote, comment or script extends to the end of the page, so matches
never fail partway and no input is rescanned. ``html.parser`` rescans after such markup, which lets a
single small page stall a task for minutes.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

_VALUE_PATTERN = r"""=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*)"""
_TAG_PATTERN = rf"<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|{_VALUE_PATTERN})*)>?"
_COMMENT_PATTERN = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?"
_MARKUP_PATTERN = re.compile(f"{_TAG_PATTERN}|{_COMMENT_PATTERN}", re.ASCII | re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(rf"([^\s/=]+)\s*({_VALUE_PATTERN})?", re.ASCII)

# The last two characters of a self-closing tag's attributes. Any other trailing slash is part of an unquoted value.
_SELF_CLOSING_SUFFIXES = frozenset({"/", " /", "\t/", "\n/", '"/', "'/"})

# End tag patterns for raw text elements, inside which ``<`` does not start a tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}

# Python rejects integer strings with thousands of digits, so long character references are truncated.
# Eight significant digits already exceed the maximum code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``START`` (tag, raw attributes), ``END`` (tag) and ``TEXT`` (decoded text) tokens in document order.

    Comments, declarations and the contents of ``script``, ``style`` and ``textarea`` elements are skipped.
    """
    html, pos = _LONG_CHARREF_PATTERN.sub(r"&#\1", html), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT, unescape(html[pos : match.start()]), ""
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if not is_end_tag:
            yield START, tag, attributes
        if is_end_tag or attributes[-2:] in _SELF_CLOSING_SUFFIXES:
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            pos = end_match.start() if end_match else len(html)
    yield TEXT, unescape(html[pos:]), ""


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    pairs = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    return {
        name.lower(): unescape(value[1:].strip().strip("\"'")) for name, value in pairs
    }
