"""Parse HTML into a tree of block elements and their visible text, tolerating malformed markup."""

from typing import NamedTuple

from tickloom.llm.html.markup import tokenize_html
from tickloom.llm.html.roles import (
    Role,
    classify_block,
    is_hidden,
    is_inline_boilerplate,
    get_element_label,
)

# Layout containers, followed by the remaining block-level elements.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section table tbody td "
    "tr".split()
)
_BLOCK_TAGS = LAYOUT_TAGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup legend li ol p pre summary tfoot th thead ul".split()
)
_PARAGRAPH_TAGS = {"blockquote", "h2", "h3", "h4", "h5", "h6", "p", "pre"}
# Elements that are void or do not affect content, followed by those whose content is not page text.
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_SKIPPED_CONTENT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Deeper elements are merged into their ancestor, as browsers do. Their text is kept.
_MAX_DEPTH = 150


class Page(NamedTuple):
    """Elements and text blocks in document order. Element 0 is the root.

    Each element is (parent index, label, role), where the label is the tag and first class. Each
    block is (element index, text, number of characters inside links).
    """

    elements: list[tuple[int, str, Role]]
    blocks: list[tuple[int, str, int]]


def parse_page(html: str) -> Page:
    """Parse `html`, decode character references and collapse whitespace to single spaces."""
    builder = _PageBuilder()
    for token in tokenize_html(html):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.name in ("br", "hr"):
            builder.add_text(" ")
        elif token.is_end:
            builder.end(token.name)
        elif token.name not in _IGNORED_TAGS:
            builder.start(token.name, token.attributes)
    builder.end_block()
    return builder.page


class _OpenElement(NamedTuple):
    tag: str
    element: int = 0
    is_unread: bool = False
    in_link: bool = False
    in_section: bool = False


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page([(0, "", Role.PLAIN)], [])
        self._open = [_OpenElement("")]
        self._pieces: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and not self._within_unread_tag():
            self.end_block()
            self._end_implied(_IMPLIED_END_TAGS.get(tag, {"p"}))
        if len(self._open) < _MAX_DEPTH:
            self._enter(tag, attributes)

    def end(self, tag: str) -> None:
        depth = next(
            (i for i in range(len(self._open) - 1, 0, -1) if self._open[i].tag == tag),
            0,
        )
        closes_element = (
            depth and self._open[depth - 1].element != self._open[-1].element
        )
        if closes_element or (tag in _BLOCK_TAGS and not self._open[-1].is_unread):
            self.end_block()
        if depth:
            del self._open[depth:]

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open[-1].in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append((self._open[-1].element, text, link_chars))
        self._pieces, self._link_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        _, element, is_skipped, in_link, in_section = self._open[-1]
        is_skipped = is_skipped or tag in _SKIPPED_CONTENT_TAGS or is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            is_skipped = is_skipped or is_inline_boilerplate(tag, attributes)
        elif not is_skipped:
            role = classify_block(tag, attributes, in_section)
            label = get_element_label(
                "p" if tag in _PARAGRAPH_TAGS else tag, attributes
            )
            self.page.elements.append((element, label, role))
            element = len(self.page.elements) - 1
            in_section = in_section or role == Role.ARTICLE or tag == "section"
        in_link = in_link or (tag == "a" and "href" in attributes)
        # Plain inline tags are often unclosed or misnested, and do not need to be tracked.
        if tag in _BLOCK_TAGS or is_skipped or in_link != self._open[-1].in_link:
            self._open.append(
                _OpenElement(tag, element, is_skipped, in_link, in_section)
            )

    def _within_unread_tag(self) -> bool:
        return self._open[-1].is_unread and any(
            entry.tag in _SKIPPED_CONTENT_TAGS for entry in self._open
        )

    def _end_implied(self, tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
            elif self._open[depth].tag in _BLOCK_TAGS:
                return
