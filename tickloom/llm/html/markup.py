"""Tokenize HTML into tags and text. Accepts any input and runs in linear time."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Raw text elements: markup inside them is not parsed, and their content is not page text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE)
    for name in ("iframe", "noscript", "script", "style", "textarea", "title")
}
# Numeric references that are far outside the Unicode range and may exceed the `int` digit limit.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


class Tag(NamedTuple):
    """A start or end tag, with lowercase tag and attribute names."""

    name: str
    is_end: bool
    attributes: dict[str, str]


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield tags and decoded text in order, skipping comments, declarations, scripts and styles."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        pos = match.end()
        slash, name, raw_attrs = match.groups("")
        name = name.lower()
        is_self_closing = raw_attrs.endswith((" /", '"/', "'/")) or raw_attrs == "/"
        if name in _RAW_TEXT_END_PATTERNS:
            if not slash and not is_self_closing:
                end_match = _RAW_TEXT_END_PATTERNS[name].search(html, pos)
                pos = end_match.end() if end_match else len(html)
        elif name:
            attrs = _ATTRIBUTE_PATTERN.findall(raw_attrs)
            yield Tag(
                name,
                bool(slash),
                {key.lower(): value.strip("\"'") for key, value in attrs},
            )
            if is_self_closing:
                yield Tag(name, True, {})
    yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )
