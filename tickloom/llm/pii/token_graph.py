"""Token graph construction for the skip-chain CRF: tokenisation, features and links.

A token is a run of letters and digits. Only tokens containing an uppercase letter or a digit, and
their lowercase repeats, can be part of an entity. These are the graph's nodes, and all other tokens
serve as context. All operations are vectorised over a batch of texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import IntEnum

import numpy as np

_BLANK, _LINE_BREAK, _MARK, _LOWER, _UPPER, _DIGIT = range(6)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(_HASH_BASE), -1, 2**64))

# Shorter tokens repeat by chance, and shorter lowercase ones are mostly function words.
_SHORTEST_REPEAT = 3
_SHORTEST_LOWER_CASE_REPEAT = 4


class LinkType(IntEnum):
    """Edge types: four separators between adjacent nodes, and two skip links between repeats."""

    BLANK = 0
    MARK = 1
    MARK_AND_BLANK = 2
    LINE_BREAK = 3
    SAME_TOKEN = 4
    OTHER_CASE = 5


# Each feature combines attributes of the tokens at these offsets from a node. `form` encodes letter
# case and presence of digits, `shape` adds the capped length, and `gap` is the preceding separator.
_FEATURE_TEMPLATES = (
    (("form", 0),),
    (("shape", 0),),
    (("word", 0), ("form", 0)),
    (("word", -1), ("form", 0)),
    (("word", -2), ("form", -1), ("form", 0)),
    (("word", -2), ("word", -1), ("form", 0)),
    (("form", 0), ("gap", 1), ("word", 1)),
    (("form", 0), ("form", 1), ("word", 2)),
    (("shape", -1), ("gap", 0), ("shape", 0)),
    (("shape", 0), ("gap", 1), ("shape", 1)),
    (("shape", -2), ("shape", -1), ("shape", 0)),
    (("shape", -1), ("shape", 0), ("shape", 1)),
    (("shape", 0), ("shape", 1), ("shape", 2)),
)


def _classify_char(char: str) -> int:
    if char.isalpha():
        return _UPPER if char.isupper() else _LOWER
    if char.isspace():
        return _LINE_BREAK if char == "\n" else _BLANK
    return _DIGIT if char.isdecimal() else _MARK


# Characters outside the Basic Multilingual Plane map to the last entry and count as punctuation.
_CHAR_CLASSES = np.uint8(
    [_classify_char(chr(code_point)) for code_point in range(2**16)]
)
_LOWER_CASE = np.uint16(
    [ord(chr(code_point).lower()[0]) for code_point in range(2**16)]
)


@dataclass(frozen=True)
class TokenGraph:
    """A token graph with nodes in text order and links sorted by type.

    `features` has a column per node, and `ends` has one per link. Occurrences of the same token in
    the same text share a case-insensitive `repeat_key`.
    """

    document: np.ndarray
    start: np.ndarray
    end: np.ndarray
    is_lower_case: np.ndarray
    repeat_key: np.ndarray
    features: np.ndarray
    ends: np.ndarray
    links: np.ndarray

    def with_skip_links(self, doubt: np.ndarray) -> "TokenGraph":
        """Link each repeated token to its anchor, the non-lowercase occurrence with lowest `doubt`.

        This keeps the link count linear rather than quadratic in the occurrences, and the anchor's
        evidence reaches all of them in one step. The anchor is the first endpoint of each link.
        """
        nodes = np.flatnonzero(self.end - self.start >= _SHORTEST_REPEAT)
        nodes = nodes[
            np.lexsort(
                [doubt[nodes], self.is_lower_case[nodes], self.repeat_key[nodes]]
            )
        ]
        anchors = nodes[np.searchsorted(self.repeat_key[nodes], self.repeat_key[nodes])]
        skip_ends = np.stack([anchors, nodes])[:, anchors != nodes]
        skip_types = np.where(
            self.is_lower_case[skip_ends[1]], LinkType.OTHER_CASE, LinkType.SAME_TOKEN
        )
        order = np.argsort(skip_types, kind="stable")
        ends = np.hstack([self.ends, skip_ends[:, order]])
        links = np.append(self.links, skip_types[order])
        return replace(self, ends=ends, links=links)


def build_chain_graph(texts: Sequence[str]) -> TokenGraph:
    """Build a graph that links adjacent nodes in `texts`. Links never cross text boundaries."""
    tokens = _Tokens(texts)
    repeat_key = tokens.word * _HASH_BASE + tokens.document.astype(np.uint64)
    is_node = tokens.form > 0
    lowercase_tokens = np.flatnonzero(
        ~is_node & (tokens.length >= _SHORTEST_LOWER_CASE_REPEAT)
    )
    is_node[lowercase_tokens] = _isin_sorted(
        repeat_key[lowercase_tokens], repeat_key[is_node]
    )
    nodes = np.flatnonzero(is_node)

    left_ends = np.flatnonzero(
        (np.diff(nodes) == 1) & (np.diff(tokens.document[nodes]) == 0)
    )
    left_ends = left_ends[
        np.argsort(tokens.gap_link[nodes[left_ends + 1]], kind="stable")
    ]
    return TokenGraph(
        document=tokens.document[nodes],
        start=tokens.start[nodes],
        end=(tokens.start + tokens.length)[nodes],
        is_lower_case=tokens.form[nodes] == 0,
        repeat_key=repeat_key[nodes],
        features=tokens.features(nodes),
        ends=np.stack([left_ends, left_ends + 1]),
        links=tokens.gap_link[nodes[left_ends + 1]],
    )


class _Tokens:
    """Columnar token data, with one array per attribute."""

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(["", *texts, ""])
        code_points = np.minimum(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), 2**16 - 1
        )
        classes = _CHAR_CLASSES[code_points]
        # Segments alternate between gaps and tokens, starting and ending with a gap.
        boundaries = np.flatnonzero(np.diff(classes >= _LOWER, prepend=True))
        gaps, words = slice(0, -1, 2), slice(1, None, 2)
        hashes = _hash_segments(_LOWER_CASE[code_points], boundaries)
        class_masks = np.bitwise_or.reduceat(np.uint8(1) << classes, boundaries)

        def has_class(segments: slice, char_class: int) -> np.ndarray:
            return (class_masks[segments] >> char_class) & 1

        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.document = np.searchsorted(text_starts, boundaries[words], "right") - 1
        self.start = boundaries[words] - text_starts[self.document]
        self.length = np.diff(boundaries)[words]
        self.word = hashes[words]
        self.gap = np.where(np.diff(self.document, prepend=-1), 0, hashes[gaps])
        same_line_links = has_class(gaps, _MARK) * (
            LinkType.MARK + has_class(gaps, _BLANK)
        )
        self.gap_link = np.where(
            has_class(gaps, _LINE_BREAK), LinkType.LINE_BREAK, same_line_links
        )

        # Lowercase words have form 0.
        self.form = (class_masks[words] >> _LOWER) ^ 1
        self.shape = self.form + 8 * np.minimum(
            self.length, 2 + 22 * has_class(words, _DIGIT)
        )

    def features(self, nodes: np.ndarray) -> np.ndarray:
        """Return a 64-bit feature hash per template and node, zero-padding at text boundaries."""
        values = {}
        for name, offset in {
            part for template in _FEATURE_TEMPLATES for part in template
        }:
            indices = np.clip(nodes + offset, 0, len(self.word) - 1)
            in_bounds = (indices == nodes + offset) & (
                self.document[indices] == self.document[nodes]
            )
            values[name, offset] = (
                getattr(self, name)[indices].astype(np.uint64) + 1
            ) * in_bounds
        keys = np.empty((len(_FEATURE_TEMPLATES), len(nodes)), np.uint64)
        for index, template in enumerate(_FEATURE_TEMPLATES):
            keys[index] = index + 1
            for part in template:
                keys[index] *= _HASH_BASE
                keys[index] ^= values[part] + (keys[index] >> 29)
        return keys


def _hash_segments(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each segment, rescaled to be position-independent."""
    terms = np.cumprod(np.broadcast_to(_HASH_BASE, len(code_points)))
    terms *= code_points
    inverse_powers = np.cumprod(np.broadcast_to(_INVERSE_BASE, len(code_points)))[
        starts
    ]
    return np.add.reduceat(terms, starts) * inverse_powers


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(np.append(lookup, np.uint64(0)))
    return lookup[np.searchsorted(lookup[:-1], values)] == values
