"""Tests for SentencePiece encoding: reference library parity, brute-force search and round trips."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    row_multiset,
    documents,
    executed_plan,
    prose,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.dataset import get_tokenizer_model_path
from tickloom.llm.pieces.codec import (
    Encoder,
    decode,
    decode_documents,
    encode_documents,
)
from tickloom.llm.pieces.vocabulary import Vocabulary, load_vocabulary
from tickloom.llm.queries import encoded_documents


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_tokenizer_model_path()))


def test_query_token_ids_match_reference_library(spark, library):
    texts = dict(sql_row_multiset("SELECT doc_id, text FROM documents").keys())
    encoded_df = encoded_documents(spark, dataset_path("sf0.01"))
    rows = encoded_df.collect()
    assert {row.doc_id: row.ids for row in rows} == {
        n: library.encode(texts[n]) for n in texts
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert executed_plan(encoded_df).count("evaluate(") == 1


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text() | st.text("ab e.-=_\r\n", max_size=200), min_size=1, max_size=8)
)
def test_arbitrary_text_matches_reference_library_and_round_trips(
    vocabulary, library, texts
):
    ids = Encoder(vocabulary)(pa.array(texts, pa.string()))
    assert decode(ids, vocabulary).to_pylist() == [text.encode() for text in texts]
    for text, actual_ids in zip(texts, ids.to_pylist(), strict=True):
        assert "▁" in text or actual_ids == library.encode(text)


def test_encodes_word_exceeding_lattice_size(vocabulary, library):
    word = "".join(Random(0).choices("aeint", k=40_000))
    assert Encoder(vocabulary)(pa.array([word])).to_pylist() == [library.encode(word)]


def test_cache_eviction_does_not_change_encoding(vocabulary, library):
    encoder = Encoder(vocabulary, memo_bytes=500)
    for seed in (1, 2, 1, 3, 2):
        assert encoder(pa.array([prose(seed)])).to_pylist() == [
            library.encode(prose(seed))
        ]


def test_unigram_selects_best_path_and_breaks_ties_by_longest_last_piece():
    scores = {
        " ": -1,
        "a": -3,
        "b": -3,
        "ab": -4,
        "ba": -4,
        "aa": -6,
        " a": -5,
        "bab": -6,
    }
    ids = {piece: 257 + index for index, piece in enumerate(scores)}
    model = Vocabulary(
        ids, [0] * 257 + list(scores.values()), range(1, 257), 0, is_bpe=False
    )

    def list_paths(text):
        prefixes = [piece for piece in scores if text.startswith(piece)]
        return (
            [[p, *rest] for p in prefixes for rest in list_paths(text[len(p) :])]
            if text
            else [[]]
        )

    def score_path(path):
        return sum(map(scores.get, path)), [len(piece) for piece in reversed(path)]

    words = [
        "".join(Random(seed).choices("ab", k=1 + seed % 12)) for seed in range(200)
    ]
    expected = [
        [ids[piece] for piece in max(list_paths(f" {word}"), key=score_path)]
        for word in words
    ]
    assert Encoder(model)(pa.array(words)).to_pylist() == expected
    assert Encoder(model)(pa.array(["é"])).to_pylist() == [
        [ids[" "], 1 + 0xC3, 1 + 0xA9]
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, " a  b "),
        (1, " a  b "),
        (None, "x▁y <s>\x00𐍈"),
        (2, ""),
        (3, prose(3, 200_000)),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, [*rows, (4, None)])), vocabulary
    )
    assert row_multiset(decode_documents(encoded_df, vocabulary)) == Counter(
        [*rows, (4, "")]
    )


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, [1, *library.encode("hi"), 2]),
        (3, [None, -5, 10**6, 0, 3 + 0xFF]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    decoded_df = decode_documents(encoded_df, vocabulary)
    assert dict(decoded_df.collect()) == {1: "", 2: "hi", 3: "\ufffd" * 5}


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).isEmpty()
