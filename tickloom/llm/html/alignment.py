"""Incremental alignment of pages to a site tree using simple tree matching (Yang, 1991)."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from tickloom.llm.html.dom import Page

# Siblings with these tags and no class, id or role are distinguished by position.
POSITIONAL_LABELS = {"div", "table", "td", "tr"}
# Above this count, siblings are treated as a list rather than a layout, so their order is ignored.
_MAX_LAYOUT_WIDTH = 48


@dataclass(eq=False)
class Slot:
    """A node in a site's layout tree, with content statistics across the site's pages.

    `witnesses` counts the independent pages with text at this node, and `texts` counts how many
    of those pages contain each text.
    """

    label: str
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    witnesses: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    varying_chars: int = 0
    link_chars: int = 0


@dataclass(eq=False)
class Part:
    """A node in a page outline: one element, or a run of similar elements such as paragraphs."""

    label: str
    elements: list[int]
    children: list["Part"]
    slot: Slot | None = None

    def __post_init__(self) -> None:
        self.shape = hash((self.label, *(child.shape for child in self.children)))

    def walk(self) -> Iterator["Part"]:
        """Yield this part and all its descendants."""
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += part.children


class Matching(NamedTuple):
    """The matched node count of two trees, and each matched child's slot index and sub-matching."""

    size: int
    children: dict[int, tuple[int, "Matching"]]


def build_outline(page: Page) -> Part:
    """Build the page tree, collapsing repeated siblings so article length does not affect shape."""
    children = defaultdict(list)
    for index, (parent, _, _) in enumerate(page.elements[1:], start=1):
        children[parent].append(index)

    def get_run_key(index: int) -> tuple[str, int | None]:
        label = page.elements[index][1]
        return label, index if label in POSITIONAL_LABELS else None

    def get_tag(index: int) -> str:
        return page.elements[index][1].partition(".")[0]

    def build_part(label: str, elements: list[int]) -> Part:
        child_indices = [child for element in elements for child in children[element]]
        runs = [(key[0], list(run)) for key, run in groupby(child_indices, get_run_key)]
        if len(runs) > _MAX_LAYOUT_WIDTH:
            runs = [
                (tag, list(run))
                for tag, run in groupby(sorted(child_indices, key=get_tag), get_tag)
            ]
        return Part(label, elements, [build_part(*run) for run in runs])

    return build_part("", [0])


def match_trees(part: Part, slot: Slot) -> Matching:
    """Return the maximum matching that preserves labels, parents and sibling order."""
    if part.label != slot.label or not (part.children and slot.children):
        return Matching(int(part.label == slot.label), {})
    # Siblings with the same shape, such as table rows, match identically, so compare them once.
    matchings_by_shape = {
        shape: [match_trees(part_child, slot_child) for slot_child in slot.children]
        for shape, part_child in {child.shape: child for child in part.children}.items()
    }
    child_matchings = [matchings_by_shape[child.shape] for child in part.children]
    scores = [[0] * (len(slot.children) + 1)]
    for matchings in child_matchings:
        prev_row, row = scores[-1], [0]
        for column, matching in enumerate(matchings):
            row.append(
                max(row[-1], prev_row[column + 1], prev_row[column] + matching.size)
            )
        scores.append(row)

    children = {}
    i = len(part.children)
    j = len(slot.children)
    while i and j:
        if scores[i][j] == scores[i][j - 1]:
            j -= 1
        elif scores[i][j] == scores[i - 1][j]:
            i -= 1
        else:
            i, j = i - 1, j - 1
            children[i] = (j, child_matchings[i][j])
    return Matching(scores[-1][-1] + 1, children)


def align(part: Part, slot: Slot, matching: Matching | None = None) -> None:
    """Assign each part a slot. An unmatched part gets a new slot after its previous sibling's."""
    matched = (matching or match_trees(part, slot)).children
    part.slot = slot
    slot.pages += 1
    existing_slots, position = list(slot.children), 0
    for index, child in enumerate(part.children):
        if index in matched:
            slot_index, child_matching = matched[index]
            position = slot.children.index(existing_slots[slot_index])
        else:
            child_matching = Matching(1, {})
            slot.children.insert(position, Slot(child.label))
        align(child, slot.children[position], child_matching)
        position += 1
