"""Wrapper induction: separate template from main content using the aligned pages of one site.

Text that is constant in its slot across pages is template. Among the slots whose text varies, the
main content is the subtree that holds most of that text. Ads and comments vary too, so elements
that the markup identifies as boilerplate are removed first.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from tickloom.llm.html.alignment import (
    POSITIONAL_LABELS,
    Part,
    Slot,
    align,
    build_outline,
)
from tickloom.llm.html.dom import LAYOUT_TAGS, Page
from tickloom.llm.html.furniture import resolve_roles
from tickloom.llm.html.roles import Role

# Near-duplicate pages are excluded from template detection. For a page to count, some slot that
# holds at least this share of its text must be mostly new.
_MIN_NOVEL_TEXT_SHARE = 0.1
# In an article, or in a slot whose text is mostly new, text is template only if it recurs on at
# least this number and this share of the slot's witnesses (non-duplicate pages).
_MIN_WITNESSES, _CONSTANT_SHARE = 3, 0.75
# A subtree with the first share of the varying text holds the main content, unless the prose next
# to it reaches the second share.
_DOMINANT_SHARE, _PROSE_SHARE = 0.6, 0.2
# Text is weighted up in a declared article and next to the headline. Additional containers in a
# list, such as comments and teasers, are weighted down relative to paragraphs in one container.
_DECLARED_ARTICLE_WEIGHT = 8
_HEADLINE_WEIGHT = 2
_FURTHER_BOX_WEIGHT = 0.25
_MENU_LINK_TO_TEXT_RATIO = 2


class _Block(NamedTuple):
    part: Part
    text: str
    link_chars: int
    in_article: bool


class _SubtreeStats(NamedTuple):
    """The weight of a subtree's varying text, in total and outside its child containers."""

    weight: float
    prose: float
    is_declared: bool
    has_headline: bool


def extract_site_texts(pages: Sequence[Page]) -> list[str]:
    """Induce a wrapper from a site's `pages` and use it to extract the main text of each page."""
    root_slot = Slot("")
    outlines = [build_outline(page) for page in pages]
    for root in outlines:
        align(root, root_slot)

    candidates = [_content_blocks(*pair) for pair in zip(pages, outlines, strict=True)]
    for blocks in candidates:
        _record_slot_texts(blocks)
    varying = [
        [block for block in blocks if not _is_template_text(block)]
        for blocks in candidates
    ]
    for blocks in varying:
        for part, text, link_chars, _ in blocks:
            part.slot.varying_chars += len(text) - link_chars
            part.slot.link_chars += link_chars
    return [_select_main_content(*pair) for pair in zip(outlines, varying, strict=True)]


def _content_blocks(page: Page, root: Part) -> list[_Block]:
    """Return the text blocks outside boilerplate elements."""
    roles = resolve_roles(page)
    part_by_element = {
        element: part for part in root.walk() for element in part.elements
    }
    return [
        _Block(
            part_by_element[element], text, link_chars, roles[element] == Role.ARTICLE
        )
        for element, text, link_chars in page.blocks
        if roles[element] != Role.FURNITURE
    ]


def _record_slot_texts(blocks: Sequence[_Block]) -> None:
    """Record a page's texts in their slots, skipping duplicate and near-duplicate pages."""
    texts = defaultdict(set)
    chars = Counter()
    new_chars = Counter()
    for part, text, _, _ in blocks:
        texts[part.slot].add(text)
        chars[part.slot] += len(text)
        new_chars[part.slot] += 0 if text in part.slot.texts else len(text)
    min_chars = _MIN_NOVEL_TEXT_SHARE * chars.total()
    if any(2 * new_chars[slot] >= size >= min_chars for slot, size in chars.items()):
        for slot, slot_texts in texts.items():
            slot.witnesses += 1
            slot.texts.update(slot_texts)


def _is_template_text(block: _Block) -> bool:
    slot = block.part.slot
    is_low_cardinality = 2 * len(slot.texts) <= slot.witnesses
    if is_low_cardinality and not block.in_article:
        return slot.texts[block.text] > 1
    return slot.texts[block.text] >= max(
        _MIN_WITNESSES, _CONSTANT_SHARE * slot.witnesses
    )


def _select_main_content(root: Part, blocks: Sequence[_Block]) -> str:
    """Extract the main text by descending into dominant containers and dropping their siblings.

    A sibling is retained if it is prose, has the same non-positional label as the dominant
    container, or has a headline that the container lacks.
    """
    in_article = {block.part: block.in_article for block in blocks}
    stats: dict[Part, _SubtreeStats] = {}
    for part in reversed(list(root.walk())):
        stats[part] = _aggregate_subtree(part, in_article.get(part), stats)

    current, selected = root, set()
    while dominant := _find_dominant_container(current, stats):
        if _continues_content(dominant, stats[dominant], in_article.get(current)):
            selected.add(current)
        for sibling in (child for child in current.children if child is not dominant):
            is_prose = _tag_from_label(sibling.label) not in LAYOUT_TAGS
            if (
                (
                    is_prose
                    and _continues_content(
                        dominant, stats[dominant], stats[sibling].is_declared
                    )
                )
                or (
                    sibling.label == dominant.label
                    and sibling.label not in POSITIONAL_LABELS
                )
                or (stats[sibling].has_headline and not stats[dominant].has_headline)
            ):
                selected |= _prune_menus(sibling)
        current = dominant
    selected = selected.union([current], *map(_prune_menus, current.children))
    return " ".join(block.text for block in blocks if block.part in selected)


def _continues_content(
    dominant: Part, subtree: _SubtreeStats, is_declared: bool | None
) -> bool:
    """Return whether no declared article boundary separates `dominant` from adjacent prose."""
    return _tag_from_label(dominant.label) != "article" and bool(
        is_declared or not subtree.is_declared
    )


def _aggregate_subtree(
    part: Part, in_article: bool | None, stats: dict[Part, _SubtreeStats]
) -> _SubtreeStats:
    """Compute subtree stats. `in_article` is None if `part` itself has no varying text on this page."""
    subtrees = [stats[child] for child in part.children]
    container_weights = sorted(
        stats[child].weight for child in part.children if _is_container(child)
    )
    prose = part.slot.varying_chars / part.slot.pages
    prose *= _DECLARED_ARTICLE_WEIGHT if in_article else 1
    prose += sum(
        stats[child].weight for child in part.children if not _is_container(child)
    )
    weight = (
        prose
        + sum(container_weights[-1:])
        + _FURTHER_BOX_WEIGHT * sum(container_weights[:-1])
    )
    if _is_container(part):
        weight *= _FURTHER_BOX_WEIGHT + (1 - _FURTHER_BOX_WEIGHT) / len(part.elements)
    if any(
        _tag_from_label(child.label) == "h1" and stats[child].has_headline
        for child in part.children
    ):
        weight *= _HEADLINE_WEIGHT
    is_headline = _tag_from_label(part.label) == "h1" and in_article is not None
    return _SubtreeStats(
        weight,
        prose,
        is_declared=bool(in_article)
        or any(subtree.is_declared for subtree in subtrees),
        has_headline=is_headline or any(subtree.has_headline for subtree in subtrees),
    )


def _find_dominant_container(
    part: Part, stats: dict[Part, _SubtreeStats]
) -> Part | None:
    weights = {
        child: stats[child].weight for child in part.children if _is_container(child)
    }
    prose = stats[part].prose
    total = prose + sum(weights.values())
    if _tag_from_label(part.label) == "article" or prose >= _PROSE_SHARE * total:
        return None
    return next(
        (
            child
            for child, weight in weights.items()
            if weight >= _DOMINANT_SHARE * total
        ),
        None,
    )


def _is_container(part: Part) -> bool:
    """Return whether `part` is a layout element. An unnamed text-only div counts as a paragraph."""
    is_paragraph = part.label == "div" and not part.children
    return _tag_from_label(part.label) in LAYOUT_TAGS and not is_paragraph


def _prune_menus(part: Part) -> set[Part]:
    """Return the subtree of `part` without containers and lists that are mostly links site-wide."""
    if _tag_from_label(part.label) not in ("p", "h1", "li"):
        slots = [node.slot for node in part.walk()]
        link_chars = sum(slot.link_chars for slot in slots)
        if link_chars > _MENU_LINK_TO_TEXT_RATIO * sum(
            slot.varying_chars for slot in slots
        ):
            return set()
    return {part}.union(*map(_prune_menus, part.children))


def _tag_from_label(label: str) -> str:
    return label.partition(".")[0]
