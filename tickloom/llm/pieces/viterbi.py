"""Vectorized Viterbi search over words batched by length."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.pieces.vocabulary import HASH_BASE, NO_PIECE, Vocabulary

# Approximate limit on characters per lattice, which bounds the memory used by a search.
_MAX_LATTICE_CHARS = 2**15
# Longer words are rare, so they are bucketed by the next power of two and padded to one length.
_MAX_UNPADDED_LENGTH = 16


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets followed by the end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def segment(words: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the piece ids of each non-empty word, using byte fallback for unknown characters."""
    data, byte_offsets = utf8_bytes(words)
    char_codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4") + 1
    lengths = pc.utf8_length(words).to_numpy()
    starts = np.cumsum(lengths) - lengths
    padded_lengths = 2 ** np.ceil(np.log2(lengths)).astype(int)
    widths = np.where(lengths <= _MAX_UNPADDED_LENGTH, lengths, padded_lengths)

    piece_ending_at = np.full(len(char_codes), NO_PIECE, np.int32)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        batch_size = max(1, _MAX_LATTICE_CHARS // width)
        for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            columns = np.arange(lengths[rows].max())
            mask = columns < lengths[rows, None]
            positions = (starts[rows, None] + columns)[mask]
            matrix = np.zeros(mask.shape, np.uint32)
            matrix[mask] = char_codes[positions]
            piece_ending_at[positions] = _best_paths(matrix, lengths[rows], vocabulary)[
                mask
            ]

    is_char_start = data & 0xC0 != 0x80
    ids = piece_ending_at[np.cumsum(is_char_start) - 1]
    is_unknown = ids == vocabulary.unknown_id
    ids[is_unknown] = vocabulary.byte_ids[data[is_unknown]]
    emitted = np.flatnonzero(is_unknown | (is_char_start & (ids != NO_PIECE)))
    offsets = np.searchsorted(emitted, byte_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ids[emitted])


def _best_paths(
    char_codes: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the best path for each word (row), with each piece id stored at its last character."""
    num_words, width = char_codes.shape
    max_len = min(vocabulary.longest, width)
    rows = np.arange(num_words)
    sizes = np.arange(max_len)
    # Column `max_len + n` describes the best path through the first n characters: its score and
    # its backpointer (the length of its last piece minus one).
    best_scores = np.full((num_words, max_len + width + 1), -np.inf)
    best_scores[:, max_len] = 0
    backpointers = np.zeros(best_scores.shape, np.int16)
    last_piece = np.empty(char_codes.shape, np.int32)

    for start in range(0, width, _MAX_LATTICE_CHARS):
        offset = max(0, start - 2 * max_len)
        stop = min(width, start + _MAX_LATTICE_CHARS)
        lattice = _build_lattice(char_codes[:, offset:stop], max_len, vocabulary)
        forbidden = _forbidden_transitions(lattice, vocabulary)
        for end in range(start, stop):
            prev = slice(max_len + end, end, -1)
            candidates = lattice[:, end - offset]
            scores = best_scores[:, prev] + vocabulary.scores[candidates]
            scores[
                forbidden[rows[:, None], end - offset, sizes, backpointers[:, prev]]
            ] = -np.inf
            longest_best = max_len - 1 - scores[:, ::-1].argmax(axis=1)
            best_scores[:, max_len + end + 1] = scores[rows, longest_best]
            backpointers[:, max_len + end + 1] = longest_best
            last_piece[:, end] = candidates[rows, longest_best]

    path = np.full(char_codes.shape, NO_PIECE, np.int32)
    while len(rows):
        path[rows, lengths - 1] = last_piece[rows, lengths - 1]
        lengths = lengths - backpointers[rows, max_len + lengths] - 1
        rows = rows[lengths > 0]
        lengths = lengths[lengths > 0]
    return path


def _build_lattice(
    char_codes: np.ndarray, max_len: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Build a lattice where `[word, end, k]` is the piece of length k + 1 ending at `end`, if any.

    Substrings are extended one character at a time, and their hashes are looked up in the sorted
    keys. Also comparing the last character rules out hash collisions, as the prefix already matched.
    """
    num_words, width = char_codes.shape
    flat_codes = np.pad(char_codes, [(0, 0), (0, 1)]).ravel()
    lattice = np.full((len(flat_codes), max_len), NO_PIECE, np.int32)
    ends = np.flatnonzero(flat_codes)
    hashes = np.zeros(len(ends), np.uint64)
    for size in range(max_len):
        hashes = hashes * np.uint64(HASH_BASE) + flat_codes[ends]
        indices = np.searchsorted(vocabulary.keys[:-1], hashes)
        is_match = vocabulary.keys[indices] == hashes
        is_match &= vocabulary.key_last_letters[indices] == flat_codes[ends]
        lattice[ends[is_match], size] = vocabulary.key_ids[indices[is_match]]
        ends = ends[is_match] + 1
        hashes = hashes[is_match]
    lattice[lattice[:, 0] == NO_PIECE, 0] = vocabulary.unknown_id
    return lattice.reshape(num_words, width + 1, max_len)[:, :width]


def _forbidden_transitions(lattice: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Flag `[word, end, k, j]` where piece `[word, end, k]` may not follow one of length j + 1."""
    forbidden = np.zeros((*lattice.shape, lattice.shape[-1]), bool)
    if vocabulary.merges is not None:
        has_predecessor = np.arange(lattice.shape[1])[:, None] > np.arange(
            lattice.shape[2]
        )
        word, end, size = np.nonzero((lattice != NO_PIECE) & has_predecessor)
        prev_pieces = lattice[word, end - size - 1]
        edge, prev_size = np.nonzero(prev_pieces != NO_PIECE)
        word = word[edge]
        end = end[edge]
        size = size[edge]
        forbidden[word, end, size, prev_size] = vocabulary.merges.forbids(
            prev_pieces[edge, prev_size], lattice[word, end, size]
        )
    return forbidden
