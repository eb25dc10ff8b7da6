"""Tests for the physical plan properties that determine job performance on a cluster."""

import re

import pytest
from pyspark.sql.functions import desc

from tests.support import physical_plan
from tickloom.operators.messages import decode_valid_ticks
from tickloom.operators.responses import validate_responses, route_by_asset
from tickloom.operators.summaries import asset_summary, trailing_filter
from tickloom.operators.upkeep import dedupe_ticks, first_per_key
from tickloom.operators.verdicts import accepted
from tickloom.plans.dataset import AS_OF_MS, archived_ticks
from tickloom.plans.index import discover_queries
from tickloom.sources.captures import read_table

SHUFFLE_COUNTS = {
    "spot_quote_or_error": 0,
    "tick_anomaly_scores": 0,
    "message_decode_audit": 1,
    "approx_price_quantiles": 1,
    "asset_summary_rollup": 2,
    "archive_column_profile": 2,
    "reconcile_topics_with_archive": 2,
    "feed_gaps": 2,
    "price_outliers": 2,
    "time_weighted_price": 2,
    "resample_price_grid": 2,
    "rolling_tick_stats": 2,
    "moving_average_crossovers": 2,
    "realized_volatility": 2,
    "value_at_risk": 2,
    "top_movers": 2,
    "fit_return_autoregression": 2,
    "price_candles": 3,
    "frozen_price_runs": 3,
    "supply_changes": 3,
}


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def shuffle_column_counts(plan):
    return list(
        map(int, re.findall(r"^\(\d+\) Exchange\nInput \[(\d+)\]", plan, re.MULTILINE))
    )


def test_report_prunes_columns_and_pushes_down_time_filter(spark, odd_dir):
    plan = physical_plan(
        asset_summary(trailing_filter(archived_ticks(spark, odd_dir), AS_OF_MS))
    )
    assert f"LessThanOrEqual(timestamp,{AS_OF_MS})" in plan
    assert (
        "struct<timestamp:bigint,id:string,volumeUsd24Hr:double,priceUsd:double>"
        in plan
    )
    assert "partial_sum" in plan and parse_operators(plan).count("Exchange") == 1


@pytest.mark.parametrize("name, shuffles", SHUFFLE_COUNTS.items())
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, odd_dir, name, shuffles
):
    plan = physical_plan(discover_queries()[name](spark, odd_dir))
    assert parse_operators(plan).count("Exchange") == shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "source, transform",
    [
        (
            "asset_responses",
            lambda df: route_by_asset(accepted(validate_responses(df))),
        ),
        ("tick_messages", lambda df: decode_valid_ticks(df).filter("priceUsd > 0")),
    ],
)
def test_payload_is_parsed_once_and_never_shuffled(spark, odd_dir, source, transform):
    plan = physical_plan(transform(read_table(spark, odd_dir, source)))
    assert plan.count("from_json(StructField(items") == 1
    assert "Exchange" not in parse_operators(plan)


def test_first_per_key_applies_group_limit_before_shuffle(spark, odd_dir):
    latest_df = first_per_key(
        archived_ticks(spark, odd_dir), ["id"], [desc("timestamp")]
    )
    ops = parse_operators(physical_plan(latest_df))
    assert ops.index("WindowGroupLimit") < ops.index("Exchange")


@pytest.mark.parametrize("name", ["max_drawdown", "change_24h_check"])
def test_reused_price_points_are_scanned_once(spark, odd_dir, name):
    result = discover_queries()[name](spark, odd_dir)
    result.collect()
    final_plan = physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_change_24h_check_scans_once_and_shuffles_narrow_rows(spark, odd_dir):
    plan = physical_plan(discover_queries()["change_24h_check"](spark, odd_dir))
    assert shuffle_column_counts(plan) == [4, 5]
    assert "REPARTITION_BY_NUM" in plan and "Broadcast" not in plan
    ops = parse_operators(plan)
    assert ops.index("HashAggregate") < ops.index("Exchange")


def test_rolling_stats_shuffle_narrow_rows_and_sort_replicated_rows_once(
    spark, odd_dir
):
    plan = physical_plan(discover_queries()["rolling_tick_stats"](spark, odd_dir))
    assert shuffle_column_counts(plan) == [3, 4]
    assert "REPARTITION_BY_NUM" in plan and "Broadcast" not in plan
    ops = [op for op in parse_operators(plan) if op in ("Exchange", "Sort", "Filter")]
    assert ops[-4:] == ["Exchange", "Sort", "Filter", "Sort"]


def test_deduplication_shuffles_and_sorts_once(spark, odd_dir):
    ops = parse_operators(physical_plan(dedupe_ticks(archived_ticks(spark, odd_dir))))
    assert (ops.count("Exchange"), ops.count("Sort"), ops.count("SortAggregate")) == (
        1,
        1,
        0,
    )


def test_cross_rates_plan_has_no_join(spark, odd_dir):
    ops = parse_operators(
        physical_plan(discover_queries()["cross_rates"](spark, odd_dir))
    )
    assert ops.count("Exchange") == 3 and not any("Join" in op for op in ops)
