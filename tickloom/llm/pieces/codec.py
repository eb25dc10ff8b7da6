"""Encode documents to SentencePiece ids and decode them. Neither requires a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, size

from tickloom.llm.pieces.viterbi import segment, utf8_bytes
from tickloom.llm.pieces.vocabulary import Vocabulary
from tickloom.llm.texts import make_batch_udf, sanitised_text

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_BYTES = 2**21
_CACHE_BYTES = 2**24


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for each document, without BOS or EOS tokens.

    With `verify`, the ids are decoded and `round_trip` reports whether the result equals the text.
    The ids match the SentencePiece library, with one exception that keeps encoding lossless: a
    literal U+2581, which the library treats as a space, is encoded with byte fallback.

    Null and empty texts have no ids. Texts and words are never truncated. Ties between paths go to
    the one with the longer last piece. Null ids and duplicate rows pass through, empty input gives
    no rows, and other columns are ignored.
    """
    encoder = Encoder(vocabulary)
    return_type = pa.struct(
        {"ids": _TOKEN_IDS_TYPE} | ({"round_trip": pa.bool_()} if verify else {})
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        fields = [encoder(texts)]
        if verify:
            fields.append(
                pc.equal(decode(fields[0], vocabulary), texts.cast(pa.binary()))
            )
        return pa.StructArray.from_arrays(fields, fields=list(return_type))

    encoded = make_batch_udf(encode_batch, return_type, _CHUNK_BYTES)(sanitised_text())
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", size("encoded.ids").cast("long").alias("n_tokens"), "encoded.*"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    A null list decodes to an empty string, and control symbols are dropped. Null or unknown ids
    and invalid UTF-8 bytes become U+FFFD.
    """
    decoded = make_batch_udf(lambda ids: decode(ids, vocabulary), pa.binary())(
        col("ids")
    )
    return encoded.select(
        "doc_id", make_valid_utf8(decoded.cast("string")).alias("text")
    )


def piece_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Count the tokens in `text` without sending the ids back to Spark."""
    encoder = Encoder(vocabulary)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return encoder(texts).value_lengths().cast(pa.int64())

    return make_batch_udf(count_tokens, pa.int64(), _CHUNK_BYTES)(text)


class Encoder:
    """Encodes arrays of texts, segmenting each distinct word once and caching the result.

    Above `memo_bytes`, the newer half of the cache is evicted, since frequent words appear early.
    """

    def __init__(self, vocabulary: Vocabulary, memo_bytes: int = _CACHE_BYTES):
        self._vocabulary = vocabulary
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]

        words, word_offsets = _split_words(
            texts.cast(pa.string()).fill_null(""), self._vocabulary
        )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, segment(self._words[num_cached:], self._vocabulary)]
        )
        ids_by_word = self._ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )


def decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode each list of ids to UTF-8 bytes, stripping the leading space added by encoding."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.texts)), ids, vocabulary.unknown_id
    )
    offsets = np.cumsum(
        [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.texts.take(ids)), b""
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def _split_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at boundaries no piece can span. Return the words and each text's word offset."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, offsets = utf8_bytes(pc.binary_join_element_wise(prefix, texts, ""))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.ends_word[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
