"""Tests for exact deduplication."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    row_multiset,
    documents,
    prose,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.keepers import filter_survivors
from tickloom.llm.queries import exact_duplicate_groups
from tickloom.llm.sieve import BloomFilter
from tickloom.llm.sql import EXACT_DUPLICATE_GROUPS

LONG_TEXT = prose(1, 100_000)
# Pairs of an input row and its expected `(keep_id, group_size, kept)`.
CASES = [
    ((1, "ab c"), (3, 4, False)),
    ((4, "a\tb\nc"), (3, 4, False)),
    ((3, "\rabc\x0b"), (3, 4, True)),
    ((None, " abc\x0c"), (3, 4, False)),
    ((5, "ab\u00a0c"), (5, 1, True)),
    ((6, "Abc"), (6, 1, True)),
    ((7, None), (9, 3, False)),
    ((8, ""), (9, 3, False)),
    ((9, " "), (9, 3, True)),
    ((10, "twice"), (10, 2, True)),
    ((10, "twice"), (10, 2, False)),
    ((1, "shares an id with a loser"), (1, 1, True)),
    ((None, "no id"), (None, 1, True)),
    ((11, LONG_TEXT + "x"), (13, 2, False)),
    ((12, LONG_TEXT + "y"), (12, 1, True)),
    ((13, LONG_TEXT + " x"), (13, 2, True)),
]


def test_query_matches_reference_sql(spark):
    assert row_multiset(
        exact_duplicate_groups(spark, dataset_path("sf0.01"))
    ) == sql_row_multiset(EXACT_DUPLICATE_GROUPS)


@pytest.mark.parametrize("settings", [{}, {"prefix_chars": 1, "sieve_words": 1}])
def test_edge_case_results_are_independent_of_settings(spark, settings):
    df = with_conflicting_columns(documents(spark, [row for row, _ in CASES]))
    actual = row_multiset(
        find_exact_duplicates(df, **settings), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual == Counter((row[0], *expected) for row, expected in CASES)


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    texts = [
        "same start, one",
        "same start, two",
        "else start, six",
        "a length of its own",
    ]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), prefix_chars=4
    )
    assert {row.doc_id for row in result_df.collect() if row.text_key is not None} == {
        0,
        1,
    }


def test_deduplication_preserves_all_columns(spark):
    df = with_conflicting_columns(documents(spark, [row for row, _ in CASES]))
    deduped_df = filter_survivors(df, find_exact_duplicates(df))
    assert deduped_df.dtypes == df.dtypes
    assert row_multiset(deduped_df, "doc_id", "text", "kept") == Counter(
        (*row, "extra") for row, expected in CASES if expected[-1]
    )


def test_handles_skewed_duplicate_group(spark):
    text = when(col("id") % 3 == 1, "hot").otherwise(col("id").cast("string"))
    result_df = find_exact_duplicates(
        spark.range(9000).select("id", text).toDF("doc_id", "text")
    )
    assert row_multiset(result_df, "group_size", "kept") == {
        (1, True): 6000,
        (3000, True): 1,
        (3000, False): 2999,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df, unmatched_df = BloomFilter(spark.range(100), ["id"], words=64).split(
        spark.range(5000)
    )
    assert matched_df.count() + unmatched_df.count() == 5000
    assert matched_df.filter("id < 100").count() == 100 and matched_df.count() < 400
