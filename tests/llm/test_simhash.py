"""Tests for SimHash near-deduplication against a brute-force pairwise reference."""

import re
from collections import Counter
from random import Random

import pytest
import xxhash

from tests.llm.support import (
    row_multiset,
    documents,
    prose,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.keepers import filter_survivors
from tickloom.llm.queries import near_duplicate_groups
from tickloom.llm.simhash import (
    choose_block_count,
    find_near_duplicate_edges,
    find_near_duplicates,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    votes = [
        2 * column.count("1") > len(hash_bits)
        for column in zip(*hash_bits, strict=True)
    ]
    return sum(vote << bit for bit, vote in enumerate(reversed(votes)))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def pairs_within_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force_reference(spark):
    rows = sql_row_multiset("SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_components(fingerprints, pairs_within_distance(fingerprints))
    result_df = near_duplicate_groups(spark, dataset_path("sf0.01"))
    assert row_multiset(result_df, "doc_id", "fingerprint", "component_id") == Counter(
        (doc_id, f"{bits:016x}", min(components[doc_id]))
        for doc_id, bits in fingerprints.items()
    )


@pytest.mark.parametrize(
    ("distance", "settings"),
    [(4, {}), (4, {"cell_size": 7}), (4, {"blocks": 7}), (2, {})],
)
def test_edges_yield_same_components_as_brute_force(spark, distance, settings):
    rng = Random(1)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    walk = [rng.getrandbits(64)]
    for _ in range(200):
        walk.append(
            flip_random_bits(walk[-1], rng.choice([distance, distance, distance + 1]))
        )
    cluster = [flip_random_bits(2**63, rng.randint(0, 5)) for _ in range(300)]
    fingerprints = {bits - 2**63: bits for bits in walk + cluster}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, **settings).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_dense_cluster_yields_linear_edge_count(spark):
    fingerprints = [(1 << a | 1 << b,) for a in range(60) for b in range(a)]
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(fingerprints, "fingerprint long")
    )
    assert len(fingerprints) - 1 <= edges_df.count() < 10 * len(fingerprints)


def test_block_count_grows_with_fingerprint_count():
    assert [choose_block_count(10**power, 4) for power in (0, 5, 8, 10, 11)] == [
        5,
        5,
        6,
        7,
        8,
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    survivors = [
        (1, None),
        (4, "Two words"),
        (6, "TWO WÖRDS"),
        (7, "two wörds"),
        (8, long_text),
    ]
    survivors += [(None, prose(2)), (5, prose(3))]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, "two\tWORDS"),
        (4, "Two words"),
        (None, "two words"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*duplicates, *survivors, (9, f"{long_text} more")])
    )
    verdicts_df = find_near_duplicates(docs_df)
    assert row_multiset(verdicts_df, "keep_id", "group_size") == {
        (1, 3): 3,
        (4, 4): 4,
        (8, 2): 2,
        **{(doc_id, 1): 1 for doc_id in (5, 6, 7, None)},
    }
    assert row_multiset(verdicts_df.filter("keep_id = 1"), "fingerprint") == {(0,): 3}
    assert row_multiset(
        filter_survivors(docs_df, verdicts_df), "doc_id", "text"
    ) == Counter(survivors)


def test_tied_bit_vote_resolves_to_zero(spark):
    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c d", b"b c d e")
    )
    row = find_near_duplicates(documents(spark, [(1, "a b c d e")])).first()
    assert row.fingerprint % 2**64 == first_hash & second_hash


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
