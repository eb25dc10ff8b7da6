"""Tests for source mixing: targets, quotas, tree-based quota splitting and sharding."""

from collections import Counter, defaultdict
from itertools import cycle, groupby
from math import comb, prod
from statistics import mean, pvariance

import numpy as np
import pytest

from tests.llm.support import (
    row_multiset,
    documents,
    prose,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.mixing import (
    sample_multivariate_hypergeometric,
    plan_mix,
    split_quotas,
)
from tickloom.llm.queries import source_mix


def reference_targets(sizes, volume=1.5, max_epochs=2):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2]), strict=False))
    targets = {}
    while True:
        scale = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = max_epochs * sizes[source]
            del weights[source]


def test_query_meets_targets_within_half_a_document(spark):
    rows = sql_row_multiset("SELECT doc_id, source, text FROM documents")
    doc_metadata = {
        doc_id: (source, len(text.encode().split())) for doc_id, source, text in rows
    }
    lengths = defaultdict(list)
    sampled_words = Counter()
    for source, size in doc_metadata.values():
        lengths[source].append(size)
    targets = reference_targets(
        {source: sum(sizes) for source, sizes in lengths.items()}
    )

    usage = source_mix(spark, dataset_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in usage) == sorted(doc_metadata)
    for row in usage:
        source, size = doc_metadata[row.doc_id]
        assert (row.size, row.source_size) == (size, sum(lengths[source]))
        assert row.target == pytest.approx(targets[source]) and row.taken in (
            0,
            size,
            2 * size,
        )
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[name] - targets[name]) <= max(lengths[name]) / 2
        for name in targets
    )
    assert sampled_words == pytest.approx(targets, rel=0.02)


def test_split_quotas_assigns_exact_disjoint_hypergeometric_ranges(spark):
    quotas = {0: 30_000, 1: 59_990, 2: 10}
    num_shards = 300
    quotas_df = spark.createDataFrame(list(quotas.items()), "source_no int, draws long")
    leaves = split_quotas(quotas_df, num_shards, seed=5).orderBy("shard").collect()
    draws, shard_totals = defaultdict(list), Counter()
    for leaf in leaves:
        draws[leaf.source_no] += range(leaf.first_draw, leaf.first_draw + leaf.draws)
        shard_totals[leaf.shard] += leaf.draws
    assert draws == {source: list(range(quota)) for source, quota in quotas.items()}
    assert shard_totals == dict.fromkeys(range(num_shards), 300)
    counts = [leaf.draws for leaf in leaves if leaf.source_no == 0]
    assert mean(counts) == 100 and pvariance(counts) == pytest.approx(
        300 * 2 / 9, rel=0.3
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([2, 0, 3, 5])
    trials = 20_000
    observed = Counter(
        tuple(sample_multivariate_hypergeometric(counts, 4, rng)) for _ in range(trials)
    )
    expected = {
        sample: trials * prod(map(comb, counts, sample)) / comb(10, 4)
        for sample in observed
    }
    assert {sum(sample) for sample in observed} == {4} and sum(
        expected.values()
    ) == pytest.approx(trials)
    assert all(
        abs(observed[sample] - mean) < 4 * mean**0.5
        for sample, mean in expected.items()
    )


@pytest.mark.parametrize("quotas", [{0: 3 * 10**10, 1: 10**10 - 8, 2: 8}, {0: 1, 1: 1}])
def test_split_quotas_handles_huge_quotas_and_fewer_blocks_than_shards(spark, quotas):
    quotas_df = spark.createDataFrame(list(quotas.items()), "source_no int, draws long")
    by_source, by_shard = Counter(), Counter()
    for leaf in split_quotas(quotas_df, 8).collect():
        by_source[leaf.source_no] += leaf.draws
        by_shard[leaf.shard] += leaf.draws
    assert by_source == quotas and len(set(by_shard.values())) == 1


def test_shards_match_usage_report_and_are_shuffled(spark):
    df = documents(
        spark, [(n, prose(n, 10), "hot" if n % 3 else "cold") for n in range(600)]
    )
    config = {"weights": {"hot": 1, "cold": 1}, "shard_words": 1000}
    mix = plan_mix(df, **config)
    rows = mix.rows(shard_column="shard").collect()
    assignments = Counter(
        (row.doc_id, shard) for row in mix.usage().collect() for shard in row.shards
    )
    assert Counter((row.doc_id, row.shard) for row in rows) == assignments
    assert Counter(row.source for row in rows) == pytest.approx(
        {"hot": 300, "cold": 300}, abs=1
    )
    assert sorted(shard for shard, _ in groupby(row.shard for row in rows)) == list(
        range(6)
    )
    assert len(list(groupby(row.source for row in rows))) > 200

    assert (
        row_multiset(
            plan_mix(df.repartition(7), **config).rows("shard"), "doc_id", "shard"
        )
        == assignments
    )
    assert (
        row_multiset(plan_mix(df, **config, seed=1).rows("shard"), "doc_id", "shard")
        != assignments
    )


def test_excludes_unweighted_sources_and_enforces_epoch_limit(spark):
    df = documents(
        spark, [(1, "a b", "wanted"), (2, "c d e f g h", "other"), (3, "i", None)]
    )
    usage_df = plan_mix(df, {"wanted": 1, None: 1}).usage()
    assert row_multiset(usage_df, "doc_id", "target", "taken") == Counter(
        [(1, 4, 4), (2, 0, 0), (3, 2, 2)]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "Z"),
        (1, "a b", "Z"),
        (None, "c", "a"),
        (2, None, "a"),
        (3, "", "é"),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (4, prose(4, 100_000), None), (5, "d", "")])
    )
    mix = plan_mix(df, (3, 1, 2), volume=2)
    assert row_multiset(
        mix.usage(), "doc_id", "source_size", "target", "taken"
    ) == Counter(
        [
            (1, 4, 8, 4),
            (1, 4, 8, 4),
            (None, 1, 2, 2),
            (2, 1, 2, 0),
            (3, 0, 0, 0),
            (5, 1, 2, 2),
        ]
        + [(4, 100_000, 200_000, 200_000)]
    )
    mixed_df = mix.rows()
    assert mixed_df.dtypes == df.dtypes
    assert row_multiset(mixed_df.filter("text != ''"), "doc_id") == {
        (1,): 4,
        (None,): 2,
        (4,): 2,
        (5,): 2,
    }


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uff21", "\U0001d400", None]
    df = documents(spark, [(n, "w " * 10, source) for n, source in enumerate(sources)])
    targets = dict(plan_mix(df, (3, 1, 2)).usage().select("doc_id", "target").collect())
    assert targets == {0: 15, 1: 5, 2: 10, 3: 15, 4: 5}


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, []), (1,))
    assert mix.usage().isEmpty() and mix.rows().isEmpty()


@pytest.mark.parametrize("weights", [(), {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents(spark, []), weights)
