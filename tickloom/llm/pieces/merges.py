"""The merge order of a BPE model, expressed as a constraint on adjacent pieces.

BPE greedily merges the highest-scoring adjacent pair, so it has no global objective to maximise.
However, a sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
the BPE encoding of that pair's text (Berglund and van der Merwe, 2023). A Viterbi search that
forbids all other pairs therefore has exactly one valid path, which is the model's BPE encoding.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np


class MergeOrder:
    """The merge history of each piece when its text is encoded in isolation.

    A history has one state per merge plus a final state. Each state holds the current leftmost
    and rightmost symbols and the score of the next merge.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._size = len(scores)
        # State 0 is a sentinel for ids that take part in no merge.
        self._first_state = np.zeros(self._size, np.int32)
        states = [(self._size, self._size, -np.inf)]
        for piece, piece_id in ids.items():
            if history := _merge_history(piece, ids, scores):
                self._first_state[piece_id] = len(states)
                states += history
        leftmost, rightmost, next_score = zip(*states, strict=True)
        self._leftmost = np.int32(leftmost)
        self._rightmost = np.int32(rightmost)
        self._next_score = np.float32(next_score)

        merges = sorted(
            (self._pair(ids[piece[:split]], ids[piece[split:]]), scores[piece_id])
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        pairs, merge_scores = zip(
            *merges, (np.iinfo(np.int64).max, -np.inf), strict=True
        )
        self._pairs = np.int64(pairs)
        self._joint_scores = np.float32(merge_scores)

    def produces(self, piece_id: int) -> bool:
        """Return whether the piece is reachable by BPE merges."""
        return self._first_state[piece_id] > 0

    def forbids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether encoding each pair's concatenated text merges across the piece boundary.

        The two merge histories are replayed together, highest score first and leftmost on ties,
        until a cross-boundary merge takes priority or both pieces are complete.
        """
        pairs, inverse = np.unique(self._pair(left, right), return_inverse=True)
        left_state, right_state = (
            self._first_state[ids] for ids in np.divmod(pairs, self._size + 1)
        )
        forbidden = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            boundary_score = self._joint_score(
                self._rightmost[left_state], self._leftmost[right_state]
            )
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            forbidden[pending[crosses_boundary]] = True
            is_pending = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_state = (left_state + (left_score >= right_score))[is_pending]
            right_state = (right_state + (left_score < right_score))[is_pending]
            pending = pending[is_pending]
        return forbidden[inverse]

    def _pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        return np.int64(self._size + 1) * left + right

    def _joint_score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._joint_scores[indices], -np.inf
        )


def _merge_history(
    piece: str, ids: Mapping[str, int], scores: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return the merge states from characters to `piece`, or an empty list if it is unreachable."""
    symbols, states = list(piece), []
    if not all(symbol in ids for symbol in symbols):
        return []
    while len(symbols) > 1:
        merge_scores = [
            scores[ids[a + b]] if a + b in ids else -np.inf
            for a, b in pairwise(symbols)
        ]
        best_score = max(merge_scores)
        if best_score == -np.inf:
            return []
        states.append((ids[symbols[0]], ids[symbols[-1]], best_score))
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return [*states, (ids[piece], ids[piece], -np.inf)]
