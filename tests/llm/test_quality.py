"""Tests for the quality rules and their evaluation order."""

from collections import Counter

import pytest

from tests.llm.support import (
    row_multiset,
    documents,
    executed_plan,
    prose,
    sql_row_multiset,
    with_conflicting_columns,
)
from tests.support import dataset_path
from tickloom.llm.quality import (
    RuleProfile,
    evaluate_quality,
    filter_by_quality,
    order_rules,
    plan_cascade,
)
from tickloom.llm.quality_rules import PROSE_RULES, TextMetrics, Rule
from tickloom.llm.queries import quality_verdicts
from tickloom.llm.sql import QUALITY_METRICS

WORDS = prose(0, 100).split()
# Synthetic texts, each deliberately corrupted to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(0, 49),
    "repeated_phrases": " ".join(WORDS + WORDS[:34]),
    "short_words": " ".join(map(chr, range(0x4E00, 0x4E40))),
    "long_words": " ".join(word * 3 for word in WORDS),
    "symbols": " ".join(WORDS) + "#" * 11,
    "repeated_lines": " ".join(WORDS) + "\nhome" * 4,
    "bullet_list": "".join(f"• {prose(n, 20)}\n" for n in range(3)),
    "teasers": "".join(f"{prose(n, 20)}...\n" for n in range(3)),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "shouting": " ".join(WORDS).upper(),
    "few_letters": " ".join([*WORDS, *map(str, range(26))]),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    return quality_verdicts(spark, dataset_path("sf0.01"))


def test_metrics_match_reference_sql(verdicts):
    assert row_multiset(verdicts.drop("kept")) == sql_row_multiset(QUALITY_METRICS)


def test_filter_results_match_quality_labels(verdicts):
    labels = dict(sql_row_multiset("SELECT doc_id, quality = 1 FROM labels").keys())
    rows = verdicts.collect()
    eval_rows = [row for row in rows if row.doc_id in labels and row.n_words >= 50]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )
    assert not any(row.kept and row.base_failed for row in rows)


@pytest.mark.parametrize("name", LOW_QUALITY_TEXTS)
def test_low_quality_text_fails_only_expected_rule(name):
    metrics = TextMetrics(LOW_QUALITY_TEXTS[name].encode())
    assert [rule.name for rule in PROSE_RULES if rule.rejects(metrics)] == [name]


@pytest.mark.parametrize(
    "text",
    [prose(0, 50), " ".join(WORDS[:75] + WORDS[:25]), " ".join(WORDS) + "#" * 10],
)
def test_text_exactly_at_threshold_passes(text):
    assert not any(rule.rejects(TextMetrics(text.encode())) for rule in PROSE_RULES)


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, bool) for name in ("dear", "idle", "echo", "cheap")]
    outcomes = {(0, 0, 1, 1): 30, (1, 0, 0, 0): 40, (0, 0, 0, 0): 30}
    profiles = [
        RuleProfile(failed, n, [100 * n, n, 3 * n, 2 * n])
        for failed, n in outcomes.items()
    ]
    assert [rule.name for rule in order_rules(rules, profiles)] == [
        "cheap",
        "dear",
        "idle",
        "echo",
    ]


def test_profiles_cost_and_selectivity_on_input_documents(spark):
    rules = [
        Rule("never", lambda metrics: False),
        Rule("slow", lambda metrics: sum(range(10**6)) and metrics["text"] == b"b"),
        Rule("quick", lambda metrics: metrics["text"] == b"a"),
    ]
    cascade = plan_cascade(
        documents(spark, enumerate("abbc" * 20)), rules, sample_rows=40
    )
    assert [rule.name for rule in cascade] == ["quick", "slow", "never"]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        PROSE_RULES[0],
        Rule("fragile", lambda metrics: 1 / metrics["n_words"] > 1),
    ]
    result_df = evaluate_quality(documents(spark, [(1, ""), (2, prose(2))]), cascade)
    assert row_multiset(result_df) == Counter(
        [(1, False, "too_short"), (2, True, None)]
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2)),
        (3, prose(3, 200_000)),
    ]
    df = with_conflicting_columns(
        documents(spark, [*valid_rows, (4, None), (5, ""), (6, "x" * 10**6)])
    )
    cascade = plan_cascade(df)
    assert row_multiset(
        evaluate_quality(df, cascade, ["n_words"]), "doc_id", "kept", "n_words"
    ) == Counter(
        [(doc_id, True, len(text.split())) for doc_id, text in valid_rows]
        + [(4, False, 0), (5, False, 0), (6, False, 1)]
    )
    filtered_df = filter_by_quality(df, cascade)
    assert filtered_df.dtypes == df.dtypes and "Exchange" not in executed_plan(
        filtered_df
    )
    assert row_multiset(filtered_df, "doc_id", "text") == Counter(valid_rows)


def test_empty_input_preserves_rule_order(spark):
    df = documents(spark, [])
    assert plan_cascade(df) == list(PROSE_RULES)
    assert evaluate_quality(df, PROSE_RULES).isEmpty()
