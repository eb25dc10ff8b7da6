"""A SentencePiece model as arrays: sorted piece keys, scores and the bytes of each id."""

from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickloom.llm.pieces.merges import MergeOrder

NO_PIECE = -1
# Base of the polynomial hash over character codes, modulo 2**64. A character code is the code
# point plus one, which reserves zero for padding.
HASH_BASE = 0x9E3779B97F4A7C15

_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = "�".encode()
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """The vocabulary of a unigram or BPE model with byte fallback.

    `ids` maps normal pieces, written with literal spaces, to their ids. `scores` has an entry for
    every id, and `byte_ids` holds the ids of the 256 bytes. All other ids except `unknown_id` are
    control symbols.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        unknown_id: int,
        is_bpe: bool,
    ):
        self.unknown_id = unknown_id
        self.byte_ids = np.int32(byte_ids)
        self.longest = max(map(len, ids))
        self.merges = MergeOrder(ids, scores) if is_bpe else None

        # The extra entry at the end is the score of NO_PIECE.
        self.scores = np.array([*scores, -np.inf])
        self.scores[unknown_id] = min(scores) - _UNKNOWN_PENALTY

        texts = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        texts |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        texts[unknown_id] = _UNKNOWN_TEXT
        self.texts = pa.array(
            [texts.get(piece_id, b"") for piece_id in range(len(scores))]
        )

        # Two bytes that are never adjacent within a piece or a character mark a word boundary.
        self.ends_word = np.ones((256, 256), bool)
        self.ends_word[:, 0x80:0xC0] = False
        for byte_pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
            self.ends_word[byte_pair] = False

        # Index every prefix of each piece, so a lookup knows when to stop extending a substring.
        reachable = {
            piece: piece_id
            for piece, piece_id in ids.items()
            if self.merges is None or self.merges.produces(piece_id)
        }
        prefixes = list(
            {piece[:size] for piece in reachable for size in range(1, len(piece) + 1)}
        )
        self.keys, order = np.unique(
            np.uint64([_hash(prefix) for prefix in prefixes]), return_index=True
        )
        if len(self.keys) < len(prefixes):
            raise ValueError("Two pieces of this model have the same hash.")
        self.key_ids = np.int32(
            [reachable.get(prefix, NO_PIECE) for prefix in prefixes]
        )[order]
        self.key_last_letters = np.uint32([ord(prefix[-1]) + 1 for prefix in prefixes])[
            order
        ]


def load_vocabulary(model_file: str | Path) -> Vocabulary:
    """Load a `.model` file. The arrays ship with each task, so executors do not need the file.

    The model must be lossless: byte fallback, no normalisation, and a dummy prefix (leading space).
    """
    return _parse_vocabulary(Path(model_file).read_bytes())


@lru_cache(maxsize=4)
def _parse_vocabulary(serialized: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=serialized)
    all_ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = "A  ﬁ\t "
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
    if not preserves_text or not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "Only models with byte fallback and without normalisation are supported."
        )

    special_id_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_id_checks)
    }
    scores = [model.get_score(piece_id) for piece_id in all_ids]
    return Vocabulary(ids, scores, byte_ids, model.unk_id(), _is_bpe_model(model))


def _is_bpe_model(model: SentencePieceProcessor) -> bool:
    """Detect BPE by trying unigram-only n-best encoding, as the model type is not exposed."""
    try:
        return not model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True


def _hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value * HASH_BASE + ord(character) + 1) % 2**64
    return value
