"""Change history of asset attributes, supply, rank and name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    try_variant_get,
)

from tickloom.functions.expressions import with_column_evaluated_once
from tickloom.functions.json_values import parse_object, variant_integer, variant_string
from tickloom.functions.numbers import is_finite, parse_digits, positive_or_null
from tickloom.operators.asset_lists import unwrap_list
from tickloom.operators.graph import with_component
from tickloom.operators.joins import LookupTable
from tickloom.operators.responses import filter_ok_responses
from tickloom.operators.sequences import (
    detect_changes,
    collapse_runs,
    time_slice,
    with_running_sum,
)
from tickloom.operators.series import has_tick_key
from tickloom.schemas import VARIANT, record
from tickloom.scratch import materialize

_ATTRIBUTE_COLUMNS = ("symbol", "name", "explorer")


def build_asset_history(ticks: DataFrame) -> DataFrame:
    """Build a versioned, gapless SCD Type 2 history of each asset's symbol, name and explorer."""
    attributes = (
        ticks.filter(has_tick_key())
        .groupBy("id", "timestamp")
        .agg(F.max(struct(*_ATTRIBUTE_COLUMNS)).alias("description"))
        .select("id", "timestamp", "description.*")
    )
    runs = collapse_runs(
        attributes, ["id"], time_slice("timestamp"), "timestamp", _ATTRIBUTE_COLUMNS
    )
    versioned = with_running_sum(
        materialize(runs),
        ["id"],
        time_slice("start_ms"),
        ["start_ms"],
        {"version": lit(1)},
    )
    return versioned.select(
        "id",
        col("version").cast("int"),
        *_ATTRIBUTE_COLUMNS,
        col("start_ms").alias("valid_from_ms"),
        col("next_ms").alias("valid_to_ms"),
    )


def detect_supply_changes(ticks: DataFrame) -> DataFrame:
    """Return every change in an asset's reported supply (coin issuance or burn)."""
    readings = (
        ticks.filter(has_tick_key() & is_finite("supply"))
        .groupBy("id", "timestamp")
        .agg(
            F.max("supply").alias("supply"),
            F.max(positive_or_null("maxSupply")).alias("limit"),
        )
    )
    return detect_changes(
        readings, ["id"], time_slice("timestamp"), "timestamp", "supply"
    ).select(
        "id",
        "timestamp",
        "previous_ms",
        "supply",
        (col("supply") - col("previous_value")).alias("supply_change"),
        (col("supply") / col("limit")).alias("issued_share"),
    )


def detect_rank_changes(list_responses: DataFrame) -> DataFrame:
    """Return every change in an asset's rank between consecutive asset lists from the feed."""
    asset_lists = unwrap_list(filter_ok_responses(list_responses)).select(
        variant_integer(col("envelope.timestamp")).alias("timestamp"), "envelope.data"
    )
    entries = asset_lists.select("timestamp", explode("data").alias("entry"))
    asset_id, rank = (
        try_variant_get("entry", path, "variant") for path in ("$.id", "$.rank")
    )
    rank_text = coalesce(variant_string(rank), variant_integer(rank).cast("string"))
    parsed_entry = struct(
        variant_string(asset_id).alias("id"),
        parse_digits(rank_text, max_digits=9).cast("int").alias("rank"),
    )
    ranks = (
        with_column_evaluated_once(entries, "sighting", parsed_entry)
        .select("timestamp", "sighting.*")
        .dropna()
        .groupBy("id", "timestamp")
        .agg(F.min("rank").alias("new_rank"))
    )
    return detect_changes(
        ranks, ["id"], time_slice("timestamp"), "timestamp", "new_rank"
    ).select(
        "id",
        "timestamp",
        "previous_ms",
        col("previous_value").alias("previous_rank"),
        "new_rank",
        (col("previous_value") - col("new_rank")).alias("places_gained"),
    )


def alias_groups(responses: DataFrame) -> DataFrame:
    """Group aliases of the same asset by linking requested names to the ids in their responses.

    A group's `canonical_id` is the id that the feed returned most often.
    """
    body = parse_object(col("body"), record(data=record(id=VARIANT)))
    parsed = with_column_evaluated_once(
        filter_ok_responses(responses), "id", body["data"]["id"]
    )
    pairs = parsed.select(col("asset").alias("a"), variant_string(col("id")).alias("b"))
    edges = materialize(pairs.dropna().groupBy("a", "b").count())

    endpoint_counts = edges.select("a", lit(0)).union(edges.select("b", "count"))
    vertices = (
        endpoint_counts.toDF("asset_name", "answers")
        .groupBy("asset_name")
        .agg(F.sum("answers").alias("answer_count"))
    )
    members = materialize(with_component(vertices, "asset_name", edges))
    most_frequent_id = F.min(struct(-col("answer_count"), "asset_name"))["asset_name"]
    groups = members.groupBy("component").agg(
        most_frequent_id.alias("canonical_id"), count("*").alias("group_size")
    )
    grouped = LookupTable(groups, ["component"]).join(members, spread_by="asset_name")
    return grouped.select("asset_name", "canonical_id", "group_size", "answer_count")
