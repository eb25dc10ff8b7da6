"""Parse captured single-asset responses into typed ticks.

All transformations are row-level, support both batch and streaming DataFrames, and never raise
on bad input: an invalid response gets a rejection reason and does not affect other rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, when

from tickloom.functions.expressions import (
    first_matching_label,
    with_column_evaluated_once,
)
from tickloom.functions.json_values import (
    STRING_MAP,
    unquote_floats,
    has_key,
    parse_object,
    quote_floats,
    variant_epoch,
    with_parsed_column,
    deduplicate_map_keys,
)
from tickloom.functions.numbers import parse_decimal
from tickloom.operators.messages import encode_messages
from tickloom.schemas import NUMERIC_FIELDS, VARIANT, record

HTTP_OK = 200
# Asset object keys whose values remain strings in a tick.
TEXT_KEYS = ("id", "rank", "symbol", "name", "explorer")


def status_is_ok() -> Column:
    """Check whether the status is exactly 200; false if it is null (no response)."""
    return col("status").eqNullSafe(HTTP_OK)


def body_if_ok() -> Column:
    """Return the body if the status is 200, else null, to avoid parsing failed responses."""
    return when(status_is_ok(), col("body"))


def filter_ok_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with status 200."""
    return responses.filter(status_is_ok())


def watched_assets(watchlist: DataFrame) -> DataFrame:
    """Return the distinct watchlist `asset` values, without trimming or case normalisation."""
    return watchlist.select("asset").distinct()


def asset_requests(watchlist: DataFrame, base_url: str) -> DataFrame:
    """Return the polling URL and destination topic for each watched asset."""
    return watched_assets(watchlist).select(
        col("asset").alias("topic"), concat(lit(base_url), "asset").alias("url")
    )


def unwrap_asset(responses: DataFrame) -> DataFrame:
    """Parse the response envelope into `data`, a string map of asset fields, and `timestamp`.

    `is_object` indicates whether the body is a JSON object. Duplicate keys keep the last value.
    """
    body = quote_floats(body_if_ok(), TEXT_KEYS)
    schema = record(data=STRING_MAP, timestamp=VARIANT)
    parsed = with_parsed_column(responses, "envelope", parse_object(body, schema))
    envelope_cols = {
        "is_object": col("envelope").isNotNull(),
        "timestamp": variant_epoch(col("envelope.timestamp")),
    }
    data = deduplicate_map_keys(col("envelope.data"))
    return (
        with_column_evaluated_once(parsed, "data", data)
        .withColumns(envelope_cols)
        .drop("envelope")
    )


def rename_rank(assets: DataFrame) -> DataFrame:
    """Extract the tick's string columns from `data`, renaming `rank` to `asset_rank`."""
    string_cols = {key: unquote_floats(col("data")[key]) for key in TEXT_KEYS}
    return assets.withColumns(string_cols).withColumnRenamed("rank", "asset_rank")


def coerce_numerics(assets: DataFrame) -> DataFrame:
    """Parse the tick's numeric columns from `data`; `bad_field` names the first that fails."""
    data = col("data")
    numeric_struct = struct(
        [parse_decimal(data[name]).alias(name) for name in NUMERIC_FIELDS]
    )
    parse_errors = {
        name: data[name].isNotNull() & col(name).isNull() for name in NUMERIC_FIELDS
    }
    return (
        with_column_evaluated_once(assets, "numbers", numeric_struct)
        .select(*assets.columns, "numbers.*")
        .withColumn("bad_field", first_matching_label(parse_errors))
    )


def asset_error_conditions() -> dict[str, Column]:
    """Return asset error conditions keyed by reason. Apply them after numeric coercion."""
    return {
        "no_rank": ~has_key(col("data"), "rank"),
        "bad_number": col("bad_field").isNotNull(),
    }


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the tick columns and `reason`: the first failed check, or null for a valid response.

    The body is retained only for rejected responses.
    """
    reason = first_matching_label(
        {
            "bad_status": ~status_is_ok(),
            "bad_json": ~col("is_object"),
            "no_data": col("data").isNull(),
            "bad_timestamp": col("timestamp").isNull(),
            **asset_error_conditions(),
        }
    )
    validated = coerce_numerics(rename_rank(unwrap_asset(responses))).withColumn(
        "reason", reason
    )
    diagnostic_cols = {
        "body": when(col("reason").isNotNull(), col("body")),
        "bad_field": when(col("reason") == "bad_number", col("bad_field")),
    }
    return validated.withColumns(diagnostic_cols).drop("is_object", "data")


def route_by_asset(ticks: DataFrame) -> DataFrame:
    """Encode each accepted response as a message for the requested asset's topic.

    The topic can differ from the tick's id, as the feed resolves a retired name to its successor.
    """
    return encode_messages(ticks, col("asset"), col("response_id"), col("fetched_ms"))
