"""Resolve the roles of page elements when their markup and content disagree."""

from dataclasses import dataclass

from tickloom.llm.html.dom import Page
from tickloom.llm.html.roles import Role

# Minimum characters, excluding links and the headline, for an element to count as an article.
_MIN_ARTICLE_CHARS = 150


@dataclass(slots=True)
class _ContentStats:
    """Per-element statistics. `own_chars` excludes headlines, boilerplate and nested articles."""

    tag: str
    chars: int = 0
    own_chars: int = 0
    has_main: bool = False
    has_headline: bool = False


def resolve_roles(page: Page) -> list[Role]:
    """Return each element's role, inherited from its ancestors and adjusted for its content.

    An element that wraps the main content is not boilerplate, regardless of its name. If an article
    has the headline and enough body text, articles without one are treated as comments or teasers.
    """
    content_stats = _compute_content_stats(page)
    has_lead_article = any(
        stats.tag == "article"
        and stats.has_headline
        and stats.own_chars >= _MIN_ARTICLE_CHARS
        for stats in content_stats
    )
    roles = [Role.PLAIN]
    for (parent, label, role), stats in zip(
        page.elements[1:], content_stats[1:], strict=True
    ):
        if has_lead_article and stats.tag == "article" and not stats.has_headline:
            role = Role.FURNITURE
        if role == Role.FURNITURE and _is_content_wrapper(
            label, stats, content_stats[0].chars
        ):
            role = Role.PLAIN
        roles.append(max(roles[parent], role))
    return roles


def _is_content_wrapper(label: str, stats: _ContentStats, page_chars: int) -> bool:
    """Return whether an element contains `<main>` or the lead article, or is a page-wide form."""
    is_substantial = stats.tag == "article" or 2 * stats.chars > page_chars
    contains_article = stats.has_headline and is_substantial and "header" not in label
    wraps_page = stats.chars == page_chars and stats.own_chars >= _MIN_ARTICLE_CHARS
    return stats.has_main or contains_article or (stats.tag == "form" and wraps_page)


def _compute_content_stats(page: Page) -> list[_ContentStats]:
    content_stats = [
        _ContentStats(label.partition(".")[0]) for _, label, _ in page.elements
    ]
    for element, text, link_chars in page.blocks:
        content_stats[element].chars += len(text) - link_chars
        content_stats[element].own_chars += len(text) - link_chars
    for index in range(len(content_stats) - 1, 0, -1):
        parent, _, role = page.elements[index]
        stats = content_stats[index]
        parent_stats = content_stats[parent]
        parent_stats.chars += stats.chars
        if stats.tag not in ("article", "h1") and role != Role.FURNITURE:
            parent_stats.own_chars += stats.own_chars
        parent_stats.has_main |= stats.has_main or stats.tag == "main"
        parent_stats.has_headline |= stats.has_headline or stats.tag == "h1"
    return content_stats
