"""Ingestion audits: failed polls, undecodable or late messages, and payload schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    posexplode_outer,
    try_subtract,
    when,
    zeroifnull,
)

from tickloom.functions.expressions import first_matching_label
from tickloom.functions.json_values import (
    parse_entries,
    variant_json_type,
    with_parsed_column,
    deduplicate_map_keys,
)
from tickloom.functions.times import HOUR, LATENESS, WINDOW, floor_to
from tickloom.operators.messages import (
    ARRIVAL_ORDER,
    decode_window_ticks,
    decode_valid_ticks,
    validate_messages,
    payload_text,
    union_feeds,
)
from tickloom.operators.responses import HTTP_OK, validate_responses, status_is_ok
from tickloom.operators.sequences import (
    collapse_runs,
    with_balanced_slices,
    with_preceding_max,
)
from tickloom.operators.series import has_tick_key
from tickloom.scratch import cached, materialize

_HTTP_TOO_MANY_REQUESTS = 429


def count_decode_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages by topic and outcome, showing what the lenient decoder nulls or mislabels."""
    validated = validate_messages(
        messages.withColumn("size", octet_length("value")), ["priceUsd"]
    )
    tick_outcomes = {
        "no_price": col("priceUsd").isNull(),
        "other_id": col("id") != col("topic"),
        "ok": lit(True),
    }
    return validated.groupBy(
        "topic",
        coalesce("reason", first_matching_label(tick_outcomes)).alias("outcome"),
    ).agg(
        count("*").alias("message_count"),
        F.sum(zeroifnull("size")).alias("total_bytes"),
        F.min("message_id").alias("first_message_id"),
    )


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Profile the top-level keys and value types observed in JSON objects, per `feed`."""
    parsed = with_parsed_column(messages, "entries", parse_entries(payload_text()))
    exploded_entries = posexplode_outer(deduplicate_map_keys(col("entries")))
    key_occurrences = parsed.filter(col("entries").isNotNull()).select(
        "feed", "arrived_ms", exploded_entries.alias("position", "key_name", "value")
    )
    # Count each object at its first key to get the per-feed totals in the same pass.
    counts = materialize(
        key_occurrences.groupBy(
            "feed", "key_name", variant_json_type(col("value")).alias("value_type")
        ).agg(
            count("*").alias("message_count"),
            count_if(zeroifnull("position") == 0).alias("objects"),
            F.min("arrived_ms").alias("first_arrived_ms"),
            F.max("arrived_ms").alias("last_arrived_ms"),
        )
    )
    feed_totals = counts.groupBy("feed").agg(F.sum("objects").alias("object_count"))
    key_counts = counts.filter(col("key_name").isNotNull())
    return key_counts.join(feed_totals, "feed").select(
        "feed",
        "key_name",
        "value_type",
        "message_count",
        (col("message_count") / col("object_count")).alias("share"),
        "first_arrived_ms",
        "last_arrived_ms",
    )


def lateness_by_topic(messages: DataFrame, limit_ms: int = LATENESS) -> DataFrame:
    """Summarize message lateness per topic, relative to the maximum event time seen so far."""
    with cached(decode_window_ticks(messages, fields=[])) as decoded:
        sliced = materialize(with_balanced_slices(decoded, ["topic"], ARRIVAL_ORDER))
    with_max_time = with_preceding_max(
        sliced,
        ["topic"],
        col("slice_no"),
        ARRIVAL_ORDER,
        {"newest_ms": col("timestamp")},
    )
    lateness = greatest(try_subtract("newest_ms", "timestamp"), lit(0))
    return with_max_time.groupBy("topic").agg(
        count("*").alias("message_count"),
        count_if(lateness > 0).alias("out_of_order_count"),
        count_if(lateness > limit_ms).alias("beyond_limit_count"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def summarize_poll_health(responses: DataFrame, size_ms: int = WINDOW) -> DataFrame:
    """Summarize poll outcomes and the age of the returned ticks per fetch-time window.

    This distinguishes rate limiting, which affects a few assets, from an outage or a stale feed.
    """
    status = col("status")
    is_tick = col("reason").isNull()
    age = when(is_tick, try_subtract("fetched_ms", "timestamp"))
    by_window = validate_responses(responses).groupBy(
        floor_to("fetched_ms", size_ms).alias("start_ms")
    )
    return by_window.agg(
        count("*").alias("poll_count"),
        count_if(is_tick).alias("tick_count"),
        count_if(status.isNull()).alias("unanswered_count"),
        count_if(status == _HTTP_TOO_MANY_REQUESTS).alias("throttled_count"),
        count_if(~status.isin(HTTP_OK, _HTTP_TOO_MANY_REQUESTS)).alias(
            "other_status_count"
        ),
        count_if(status_is_ok() & ~is_tick).alias("bad_body_count"),
        avg(age).alias("average_age_ms"),
        F.max(age).alias("max_age_ms"),
    )


def find_failure_streaks(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least `min_failures` consecutive failed requests for each asset."""
    polls = with_balanced_slices(
        responses.drop("body"), ["asset"], ["fetched_ms", "response_id"]
    )
    runs = collapse_runs(
        polls.withColumn("succeeded", status_is_ok()),
        ["asset"],
        col("slice_no"),
        "fetched_ms",
        ["succeeded"],
        tiebreak="response_id",
        sums={"throttled_count": col("status").eqNullSafe(_HTTP_TOO_MANY_REQUESTS)},
        keep=~col("succeeded") & (col("row_count") >= min_failures),
    )
    return runs.select(
        "asset",
        col("first_id").alias("first_response_id"),
        "start_ms",
        "end_ms",
        col("row_count").alias("failure_count"),
        "throttled_count",
        col("next_ms").alias("recovered_ms"),
    )


def reconciliation(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count matched, missing and mismatched ticks between topics and archive, per asset and hour.

    Unioning and grouping the two sources deduplicates and matches them in a single shuffle.
    """
    columns = ["id", "timestamp", "priceUsd"]
    combined = union_feeds(
        decode_valid_ticks(messages, columns).select(
            *columns, lit(True).alias("is_live")
        ),
        ticks.filter(has_tick_key()).select(*columns, lit(False).alias("is_live")),
    )
    is_live = col("is_live")
    price = col("priceUsd")
    comparisons = combined.groupBy("id", "timestamp").agg(
        bool_or(is_live).alias("in_topics"),
        bool_or(~is_live).alias("in_archive"),
        F.max(when(is_live, price))
        .eqNullSafe(F.max(when(~is_live, price)))
        .alias("agrees"),
    )
    in_both = col("in_topics") & col("in_archive")
    return comparisons.groupBy("id", floor_to("timestamp", HOUR).alias("hour_ms")).agg(
        count_if(in_both).alias("in_both"),
        count_if(~col("in_archive")).alias("only_topics"),
        count_if(~col("in_topics")).alias("only_archive"),
        count_if(in_both & ~col("agrees")).alias("price_mismatches"),
    )
