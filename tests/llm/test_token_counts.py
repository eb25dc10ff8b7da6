"""Tests for incremental token totals under inserts, upserts and deletes."""

from collections import Counter
from random import Random
from unittest.mock import patch

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import row_multiset, documents, prose, with_conflicting_columns
from tickloom.llm.dataset import get_tokenizer_model_path
from tickloom.llm.token_counts import (
    WORD_TOKENIZER,
    TokenLedger,
    count_tokens,
    load_sentencepiece_tokenizer,
)
from tickloom.sources.paths import SharedPath

COUNTS_SCHEMA = (
    "doc_id long, tokenizer_version string, source string, lang string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def reference_token_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, version, source, lang, count in rows:
        doc_counts[source, lang, version] += 1
        token_counts[source, lang, version] += count
    return Counter(
        (*group, doc_counts[group], token_counts[group]) for group in doc_counts
    )


def test_edge_case_counts_match_reference_tokenizers(spark, ledger):
    rows = [(1, "a b", "s", "en")] * 2
    rows += [(None, prose(1, 100_000), None, "en"), (2, None, "s", None)]
    tokenizer = load_sentencepiece_tokenizer(get_tokenizer_model_path())
    ledger.commit(
        0,
        inserted=count_tokens(
            with_conflicting_columns(documents(spark, rows)),
            [tokenizer, WORD_TOKENIZER],
        ),
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_model_path())
    )
    assert row_multiset(ledger.totals()) == reference_token_totals(
        (doc_id, version, source, lang, len(tokenize(text or "")))
        for doc_id, text, source, lang in rows
        for version, tokenize in [
            (tokenizer.version, reference_tokenizer.encode),
            ("words", str.split),
        ]
    )


def test_totals_match_full_recompute_after_each_batch(spark, ledger):
    rng, active_rows = Random(0), []

    def generate_rows():
        column_values = (range(12), ["v1", "v2"], ["a", None], ["en", "de"], range(100))
        return [tuple(map(rng.choice, column_values)) for _ in range(8)]

    for batch_id in range(0, 20, 5):
        inserted, upserted, deleted = (
            generate_rows() * 2,
            generate_rows(),
            generate_rows()[:3],
        )
        changes = [
            spark.createDataFrame(rows, COUNTS_SCHEMA)
            for rows in (inserted, upserted, deleted)
        ]
        assert ledger.commit(batch_id, *changes)
        removed_keys = {row[:1] for row in deleted} | {row[:2] for row in upserted}
        active_rows = (
            [row for row in active_rows if removed_keys.isdisjoint([row[:1], row[:2]])]
            + inserted
            + upserted
        )
        assert row_multiset(ledger.totals()) == reference_token_totals(active_rows)

    ledger.commit(20, deleted=spark.range(50).toDF("doc_id"))
    assert ledger.totals().isEmpty()


def test_batch_is_applied_exactly_once_across_crashes_and_retries(
    spark, ledger, tmp_path
):
    rows = [(1, "v1", "a", "en", 10)]
    counts_df = spark.createDataFrame(rows, COUNTS_SCHEMA)
    with patch.object(SharedPath, "touch", side_effect=OSError), pytest.raises(OSError):
        ledger.commit(3, inserted=counts_df)
    assert ledger.totals().isEmpty()

    reopened = TokenLedger(spark, str(tmp_path / "ledger"))
    assert reopened.commit(3, inserted=counts_df) and reopened.commit(4)
    assert not ledger.commit(3, inserted=counts_df)
    assert row_multiset(ledger.totals()) == reference_token_totals(rows)
    with pytest.raises(ValueError, match="cannot follow"):
        ledger.commit(2, inserted=counts_df)


def test_insert_only_commit_does_not_read_previous_entries(spark, ledger, tmp_path):
    rows = [(1, "v1", "a", "en", 10)]
    ledger.commit(0, inserted=spark.createDataFrame(rows, COUNTS_SCHEMA))
    (entries_path,) = tmp_path.glob("ledger/*/entries")
    reader_cls = type(spark.read)
    with patch.object(
        reader_cls, "parquet", autospec=True, side_effect=reader_cls.parquet
    ) as read_spy:
        ledger.commit(1, inserted=spark.createDataFrame(rows, COUNTS_SCHEMA))
    assert read_spy.called and not any(
        str(entries_path) in call.args for call in read_spy.call_args_list
    )
    assert row_multiset(ledger.totals()) == reference_token_totals(rows * 2)


def test_empty_input_produces_no_totals(spark, ledger):
    assert ledger.commit(
        0, inserted=count_tokens(documents(spark, []), [WORD_TOKENIZER])
    )
    assert ledger.totals().isEmpty()
