"""Tests that sliced operators match a plain Python reference regardless of slice boundaries."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array

from tests.support import assert_same_rows, lose_executor_data, physical_plan, table
from tickloom.functions.times import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    floor_to,
    shift_time,
)
from tickloom.operators.graph import connected_components, with_component
from tickloom.operators.joins import Lookback, LookupTable, asof_join, asof_lookup
from tickloom.operators.sequences import (
    detect_changes,
    collapse_runs,
    with_balanced_slices,
    with_preceding_max,
    with_running_sum,
)
from tickloom.schemas import LONG, STRING, record
from tickloom.scratch import cached

SCHEMA = record(key=STRING, timestamp=LONG, value=LONG)
parametrize_slice_ms = pytest.mark.parametrize("slice_ms", [1, 7, 60, 10_000])


def random_series(key, size, values):
    rng = random.Random(size)
    timestamps = sorted(rng.sample(range(-300, 700), size))
    return [(key, ts, rng.choice(values)) for ts in timestamps]


SERIES = [
    random_series("hot", 600, [1, 1, 1, 2]),
    random_series("sparse", 25, range(100)),
    random_series("constant", 90, [5]),
    random_series("single", 1, [3]),
]


def frame(spark, rows, schema=SCHEMA):
    return table(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


@pytest.fixture(scope="module")
def rows(spark):
    return frame(
        spark, [row for series in SERIES for row in reversed(series)]
    ).repartition(3)


@parametrize_slice_ms
def test_detect_changes(rows, slice_ms):
    pairs = [pair for series in SERIES for pair in pairwise(series)]
    expected = [
        (*row, *previous[1:]) for previous, row in pairs if previous[2] != row[2]
    ]
    result_df = detect_changes(
        rows, ["key"], floor_to("timestamp", slice_ms), "timestamp", "value"
    )
    assert_same_rows(result_df, expected)


@parametrize_slice_ms
def test_running_aggregates(rows, slice_ms):
    window_args = (
        ["key"],
        floor_to("timestamp", slice_ms),
        ["timestamp"],
        {"result": col("value")},
    )
    sums, maxima = [], []
    for series in SERIES:
        values = [row[2] for row in series]
        sums += [
            (*row, total) for row, total in zip(series, accumulate(values), strict=True)
        ]
        maxima += [
            (*row, max(values[:i], default=None)) for i, row in enumerate(series)
        ]
    assert_same_rows(with_running_sum(rows, *window_args), sums)
    assert_same_rows(with_preceding_max(rows, *window_args), maxima)


@parametrize_slice_ms
@pytest.mark.parametrize("min_size", [1, 4])
def test_collapse_runs(rows, slice_ms, min_size):
    expected = []
    for series in SERIES:
        runs = [list(run) for _, run in groupby(series, key=lambda row: row[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], run[-1][1], len(run), next_ms)
            for run, next_ms in zip(runs, next_starts, strict=True)
            if len(run) >= min_size
        ]
    size_filter = col("row_count") >= min_size
    slice_expr = floor_to("timestamp", slice_ms)
    result_df = collapse_runs(
        rows, ["key"], slice_expr, "timestamp", ["value"], keep=size_filter
    )
    columns = ["key", "start_ms", "value", "end_ms", "row_count", "next_ms"]
    assert_same_rows(result_df.select(columns), expected)


def test_balanced_slices_split_skewed_key_with_identical_timestamps(spark):
    skewed_df = spark.range(10**6).selectExpr(
        "'hot' AS key", "0L AS timestamp", "xxhash64(id) AS n"
    )
    slices = with_balanced_slices(skewed_df, ["key"], ["timestamp", "n"]).groupBy(
        "slice_no"
    )
    slice_stats = (
        slices.agg(F.min("n"), F.max("n"), count("*")).sort("slice_no").collect()
    )
    assert max(size for *_, size in slice_stats) < 300_000
    assert all(previous[2] < current[1] for previous, current in pairwise(slice_stats))


def test_cached_slices_are_stable_after_executor_loss(spark):
    df = spark.range(100_000).selectExpr("'hot' AS key", "xxhash64(id) AS n")
    with cached(with_balanced_slices(df, ["key"], ["n"])) as sliced_df:
        counts_before = sliced_df.groupBy("slice_no").count().collect()
        lose_executor_data(spark)
        assert_same_rows(sliced_df.groupBy("slice_no").count(), counts_before)
    assert len(counts_before) > 1


@parametrize_slice_ms
def test_asof_lookup(spark, rows, slice_ms):
    lookups = [
        (key, as_of)
        for key in ("hot", "sparse", "unknown", None)
        for as_of in range(-320, 740)
    ] * 2
    timestamps = {series[0][0]: [row[1] for row in series] for series in SERIES}
    expected = [
        (
            key,
            as_of,
            max(
                (ts for ts in timestamps.get(key, []) if as_of - 20 <= ts <= as_of),
                default=None,
            ),
        )
        for key, as_of in lookups
    ]
    lookups_df = frame(spark, lookups, record(key=STRING, at=LONG))
    result_df = asof_lookup(lookups_df, rows, ["key"], "at", 20, slice_ms)
    assert_same_rows(result_df.select("key", "at", "found.timestamp"), expected)


@parametrize_slice_ms
@pytest.mark.parametrize("lag_ms", [1, 3, 15, 120])
def test_asof_self_join_with_lookback(spark, slice_ms, lag_ms):
    offsets = [0, 3, 5, 15, 20, 119, 120, 125, 140, 245]
    extremes = [
        ts
        for offset in offsets
        for ts in (BEGINNING_OF_TIME + offset, END_OF_TIME - offset)
    ]
    edge_cases = [
        [(key, ts, None) for ts in (None, None, 0, *offsets, *extremes)]
        for key in ("odd", None)
    ]
    expected = []
    for series in SERIES + edge_cases:
        points = [(ts, value) for _, ts, value in series if ts is not None]
        for key, ts, value in series:
            candidates = (
                []
                if ts is None
                else [p for p in points if 0 <= ts - lag_ms - p[0] <= 20]
            )
            expected.append(
                (key, ts, value, "own", *max(candidates, default=(None, None)))
            )
    df = frame(spark, [row[:4] for row in expected], record(SCHEMA, note=STRING))
    joined_df = asof_join(
        df, df, ["key"], Lookback(lag_ms), 20, slice_ms, omit=["note"]
    )
    assert_same_rows(joined_df.select(*df.columns, "found.*"), expected)


@pytest.mark.parametrize("lag_ms", [-30, 0, 120])
def test_lookback_matches_shifted_timestamp_in_self_and_regular_joins(
    spark, rows, lag_ms
):
    expected = asof_join(
        rows, rows, ["key"], shift_time("timestamp", -lag_ms), 20, 60
    ).collect()
    for right_df in (rows, rows.select("*")):
        assert_same_rows(
            asof_join(rows, right_df, ["key"], Lookback(lag_ms), 20, 60), expected
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, rows, how, limit, join
):
    labels_df = frame(
        spark, [("hot", "x"), ("unused", None)], record(key=STRING, label=STRING)
    )
    joined_df = LookupTable(labels_df, ["key"], broadcast_limit_bytes=limit).join(
        rows, "timestamp", how
    )
    assert join in physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(labels_df, "key", how))


def test_connected_components_of_chain_star_cycle_and_isolated_nodes(
    spark, tiny_batches
):
    chain = [f"chain{i:03}" for i in range(120)]
    star = [f"star{i}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *((leaf, star[7]) for leaf in star),
        *pairwise("xyzx"),
        ("s", "s"),
    ]
    groups = [chain, star, ["x", "y", "z"], ["s"], ["unlinked"]]
    nodes_df = frame(
        spark, [(name,) for group in groups for name in group], record(name=STRING)
    )
    labelled_df = with_component(
        nodes_df, "name", frame(spark, edges, record(a=STRING, b=STRING))
    )
    components = (
        labelled_df.groupBy("component").agg(sort_array(collect_list("name"))).collect()
    )
    assert sorted(row[1] for row in components) == sorted(map(sorted, groups))


def test_connected_components_converge_when_edges_exceed_task_limit(
    spark, tiny_batches
):
    edges_df = spark.range(150).select(col("id").alias("a"), (col("id") + 2).alias("b"))
    labels_df = connected_components(edges_df, links_per_task=10)
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(row[1] for row in components) == [
        list(range(start, 152, 2)) for start in (0, 1)
    ]
