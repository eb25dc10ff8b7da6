"""Classify an element's role in a page from its tag and attributes."""

import re
from enum import IntEnum
from functools import lru_cache
from itertools import takewhile

# Keywords that commonly identify boilerplate in tags, roles, classes and ids.
_ADVERT_NAMES = set(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_HEADER_NAMES = {"header", "masthead"}
_BOILERPLATE_NAMES = _ADVERT_NAMES | set(
    "aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog footer form menu modal nav navbar navigation newsletter notice pagination "
    "popup related replies reply share sidebar social subscribe".split()
)
_BOILERPLATE_ROLES = {"alert", "alertdialog", "menubar", "search", "status", "toolbar"}
_ARTICLE_NAMES = {"article", "entry", "post", "story"}

# Prefixes and suffixes attached to those keywords, as in `commentlist` or `mainmenu`.
_AFFIX_PATTERN = re.compile(
    "^(?:main|site|sub|top)(?=nav|menu|header|footer)"
    "|(?<=..)(?:area|block|box|container|links|list|section|slot|unit|wrap|wrapper)$"
)
# Words that make a name describe an element's state or topic, as in `has-sidebar`, `tag-cookies`
# or `comments-open`. A qualifier excludes the words after it; a state excludes the whole name.
_QUALIFIERS = {"category", "has", "no", "tag", "topic", "with", "without"}
_STATES = {"allowed", "closed", "disabled", "enabled", "free", "open"}
# Longer section ids are assumed to be slugs generated from the heading.
_MAX_SECTION_NAME_WORDS = 3

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Role(IntEnum):
    """An element's role, inferred from its markup. Nested elements inherit the higher role."""

    PLAIN = 0
    ARTICLE = 1
    FURNITURE = 2


def classify_block(tag: str, attributes: dict[str, str], in_section: bool) -> Role:
    """Return a block element's role. Headers are boilerplate, except article or section headers."""
    if tag == "main" or attributes.get("role") == "main":
        return Role.ARTICLE
    # A heading's id is usually a slug of its text, so it does not indicate a role.
    keywords = (
        set()
        if re.fullmatch("h[1-6]", tag)
        else {tag, *_element_keywords(tag, attributes)}
    )
    is_page_header = (
        keywords & _HEADER_NAMES and not in_section and not keywords & _ARTICLE_NAMES
    )
    if (
        is_page_header
        or keywords & _BOILERPLATE_NAMES
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return Role.FURNITURE
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    return Role.ARTICLE if is_article else Role.PLAIN


def is_inline_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an inline element is an advert or a share link.

    Other boilerplate keywords do not apply: inline, `comment` usually marks highlighted code.
    """
    keywords = _element_keywords(tag, attributes)
    return "share" in keywords or not _ADVERT_NAMES.isdisjoint(keywords)


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its `hidden` attribute or inline style."""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def get_element_label(tag: str, attributes: dict[str, str]) -> str:
    """Return the tag, suffixed with the first word of the element's class, id or role, if any."""
    match = _WORD_PATTERN.search(
        " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    return f"{tag}.{match[0].lower()}" if match else tag


def _element_keywords(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the keywords in an element's class, id and role that are used to classify it."""
    if not attributes:
        return set()
    names = [*attributes.get("class", "").split(), attributes.get("role", "")]
    element_id = attributes.get("id", "")
    if (
        tag != "section"
        or len(_WORD_PATTERN.findall(element_id)) <= _MAX_SECTION_NAME_WORDS
    ):
        names.append(element_id)
    return set().union(*map(_extract_keywords, names))


@lru_cache(maxsize=4096)
def _extract_keywords(name: str) -> tuple[str, ...]:
    words = [word.lower() for word in _WORD_PATTERN.findall(name)]
    if not _STATES.isdisjoint(words[-1:]):
        return ()
    unqualified = takewhile(lambda word: word not in _QUALIFIERS, words)
    return tuple(_AFFIX_PATTERN.sub("", word) for word in unqualified)
