"""Quality filtering with a short-circuit cascade of rules, ordered by rejections per unit cost."""

from collections.abc import Sequence
from time import perf_counter_ns
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull

from tickloom.llm.quality_rules import PROSE_RULES, TextMetrics, Rule
from tickloom.llm.texts import make_batch_udf, bounded_sample, sanitised_text

SAMPLE_ROWS = 1000


class RuleProfile(NamedTuple):
    """Document count and total runtime per rule for sampled documents that fail the same rules."""

    rejected: Sequence[bool]
    documents: int
    nanoseconds: Sequence[int]


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Order `rules` to minimise the cost of filtering `documents`.

    Every rule is profiled on a uniform sample of at most `sample_rows` documents. The order
    affects runtime and which of several failed rules is reported, but never whether a document
    is kept. Empty input preserves the original order.
    """
    profile_type = pa.struct(
        {"rejected": pa.list_(pa.bool_()), "nanoseconds": pa.list_(pa.int64())}
    )

    def profile_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_profile_rules(rules, text) for text in texts.to_pylist()], profile_type
        )

    sample_df = bounded_sample(documents.select("doc_id", "text"), sample_rows)
    profiled_df = sample_df.select(
        make_batch_udf(profile_batch, profile_type)(_utf8_text()).alias("outcome")
    )
    runtimes = [F.sum(col("outcome.nanoseconds")[index]) for index in range(len(rules))]
    rows = (
        profiled_df.groupBy("outcome.rejected")
        .agg(count("*"), array(*runtimes))
        .collect()
    )
    return order_rules(rules, [RuleProfile(*row) for row in rows])


def order_rules(rules: Sequence[Rule], profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules greedily by rejections per unit cost on the documents not yet rejected.

    Rates are recomputed after each selection, so redundant rules are deprioritised.
    """
    remaining = list(range(len(rules)))
    ordered_rules = []
    while remaining:
        best = max(remaining, key=lambda index: _rule_priority(index, profiles))
        remaining.remove(best)
        ordered_rules.append(rules[best])
        profiles = [profile for profile in profiles if not profile.rejected[best]]
    return ordered_rules


def evaluate_quality(
    documents: DataFrame, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, `kept`, `rejected_by` and the metrics named in `report` for each document.

    Evaluation stops at the first rule that rejects a document, recorded in `rejected_by`.
    Metrics that only later rules need are not computed unless listed in `report`.

    Null text is treated as empty, and texts are never truncated. Rows are evaluated independently,
    so null ids and duplicate rows pass through. Empty input returns no rows, and columns other than
    `doc_id` and `text` are ignored.
    """
    evaluated_df = documents.select(
        "doc_id", _build_verdict_column(cascade, report).alias("verdict")
    )
    return evaluated_df.select(
        "doc_id", isnull("verdict.rejected_by").alias("kept"), "verdict.*"
    )


def filter_by_quality(documents: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns and without a shuffle."""
    return documents.filter(
        _build_verdict_column(cascade, report=())["rejected_by"].isNull()
    )


def _build_verdict_column(cascade: Sequence[Rule], report: Sequence[str]) -> Column:
    verdict_type = pa.struct(
        {"rejected_by": pa.string()} | dict.fromkeys(report, pa.int64())
    )

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(metrics)), None
        )
        return rejected_by, *(metrics[name] for name in report)

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(text) for text in texts.to_pylist()], verdict_type
        )

    return make_batch_udf(evaluate_batch, verdict_type)(_utf8_text())


def _utf8_text() -> Column:
    return sanitised_text().cast("binary")


def _profile_rules(rules: Sequence[Rule], text: bytes) -> tuple[list[bool], list[int]]:
    rejected, nanoseconds = [], []
    for rule in rules:
        metrics = TextMetrics(text)
        start_ns = perf_counter_ns()
        rejected.append(bool(rule.rejects(metrics)))
        nanoseconds.append(perf_counter_ns() - start_ns)
    return rejected, nanoseconds


def _rule_priority(
    rule_index: int, profiles: Sequence[RuleProfile]
) -> tuple[float, int]:
    rejections = sum(
        profile.documents for profile in profiles if profile.rejected[rule_index]
    )
    cost = 1 + sum(profile.nanoseconds[rule_index] for profile in profiles)
    return rejections / cost, -cost
