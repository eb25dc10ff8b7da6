"""Encode ticks as topic messages and decode them, for both batch and streaming DataFrames.

Decoding is permissive: a value of the wrong type becomes null, and a payload that is not a
UTF-8 JSON object produces an all-null row. Decoders accept the fields that the caller needs,
because skipping a field is much faster than converting it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    json_object_keys,
    lit,
    octet_length,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions.expressions import first_matching_label
from tickloom.functions.json_values import (
    unquote_floats,
    to_json_with_nulls,
    parse_object,
    quote_floats,
    variant_integer,
    variant_string,
    with_parsed_column,
)
from tickloom.functions.numbers import finite_or_null, parse_decimal, parse_digits
from tickloom.operators.verdicts import accepted
from tickloom.schemas import (
    LEGACY_COLUMN_MAPPING,
    LEGACY_TICK_SCHEMA,
    NUMERIC_FIELDS,
    RAW_ASSET_KEYS,
    STRING,
    TICK_SCHEMA,
    TICK_FIELDS,
    TICK_KEY,
    VARIANT,
    pick,
    record,
)

METADATA_COLUMNS = ("message_id", "topic", "arrived_ms")
ARRIVAL_ORDER = ("arrived_ms", "message_id")


def payload_text() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("value").cast("string"))


def key_count() -> Column:
    """Count the top-level JSON keys in the message value, including keys with null values."""
    return array_size(json_object_keys(payload_text()))


def with_payload(messages: DataFrame, fields: StructType) -> DataFrame:
    """Add the struct `payload`, which is null unless the value is a JSON object.

    Unquoted numbers parsed into string fields preserve their original text.
    """
    string_fields = [field.name for field in fields if field.dataType == STRING]
    json_text = quote_floats(payload_text(), string_fields)
    payload = col("payload")
    for name in string_fields:
        payload = payload.withField(name, unquote_floats(col("payload")[name]))
    parsed = with_parsed_column(messages, "payload", parse_object(json_text, fields))
    return parsed.withColumn("payload", payload)


def flatten_message(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns, followed by the payload fields as top-level columns."""
    return parsed.select(*keep, "payload.*")


def decode_ticks(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a row with the archive's tick schema."""
    return flatten_message(with_payload(messages, TICK_SCHEMA), keep)


def decode_legacy_ticks(messages: DataFrame) -> DataFrame:
    """Decode each message into a row with the legacy tick schema.

    The feed's raw asset objects share only `symbol`, `name` and `explorer` with that schema;
    `validate_variant_messages` recovers the remaining fields.
    """
    return flatten_message(with_payload(messages, LEGACY_TICK_SCHEMA))


def decode_views(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode messages from the three-topic layout into string columns and add `key_count`."""
    string_schema = record(**dict.fromkeys(RAW_ASSET_KEYS, STRING))
    parsed = with_payload(messages, string_schema)
    return flatten_message(
        parsed.withColumn("key_count", key_count()), [*keep, "key_count"]
    )


def decode_window_ticks(
    messages: DataFrame, fields: Sequence[str] = ("priceUsd", "volumeUsd24Hr")
) -> DataFrame:
    """Return metadata, `timestamp` and `fields` for messages with a non-null timestamp."""
    parsed = with_payload(messages, pick(TICK_SCHEMA, ["timestamp", *fields]))
    return flatten_message(parsed, METADATA_COLUMNS).filter(
        col("timestamp").isNotNull()
    )


def validate_messages(
    messages: DataFrame, fields: Sequence[str] = TICK_FIELDS
) -> DataFrame:
    """Add `id`, `timestamp`, `fields` and a rejection `reason`, which is null for valid ticks.

    A valid tick has a string id and an unquoted integer timestamp. Only rejected messages retain
    their raw `value`.
    """
    non_keys = [name for name in fields if name not in TICK_KEY]
    parsed = with_payload(
        messages, record(pick(TICK_SCHEMA, ["timestamp", *non_keys]), id=VARIANT)
    )
    columns = {name: col("payload")[name] for name in ["timestamp", *non_keys]}
    return _with_rejection_reason(
        parsed.withColumns({**columns, "id": variant_string(col("payload.id"))})
    )


def decode_valid_ticks(
    messages: DataFrame, fields: Sequence[str] = TICK_FIELDS
) -> DataFrame:
    """Return metadata, `id`, `timestamp` and `fields` for messages that are valid ticks."""
    return accepted(validate_messages(messages, fields)).drop("value", "reason")


def validate_variant_messages(messages: DataFrame) -> DataFrame:
    """Like `validate_messages`, for a topic that mixes raw assets with legacy-schema ticks.

    Numbers may be quoted. Raw assets have no timestamp, so they fall back to the arrival time
    and are flagged with `time_from_arrival`.
    """
    aliases = {
        name: LEGACY_COLUMN_MAPPING[name]
        for name in TICK_FIELDS
        if name not in TICK_KEY
    }
    aliases["asset_rank"] = "rank"
    string_fields = dict.fromkeys([*aliases, *aliases.values()], STRING)
    fields = record(id=VARIANT, asset_id=VARIANT, timestamp=VARIANT, **string_fields)

    payload = col("payload")
    columns = {
        name: coalesce(payload[name], payload[alias]) for name, alias in aliases.items()
    }
    columns |= {name: parse_decimal(columns[name]) for name in NUMERIC_FIELDS}
    event_time = coalesce(
        variant_integer(payload["timestamp"]),
        parse_digits(variant_string(payload["timestamp"])),
    )
    columns |= {
        "id": coalesce(
            variant_string(payload["id"]), variant_string(payload["asset_id"])
        ),
        "timestamp": coalesce(event_time, "arrived_ms"),
        "time_from_arrival": event_time.isNull(),
    }
    return _with_rejection_reason(with_payload(messages, fields).withColumns(columns))


def _with_rejection_reason(decoded: DataFrame) -> DataFrame:
    reason = first_matching_label(
        {
            "empty": coalesce(octet_length("value"), lit(0)) == 0,
            "unreadable": col("payload").isNull(),
            "no_time": col("timestamp").isNull(),
            "no_id": col("id").isNull(),
        }
    )
    rejected_value = when(col("reason").isNotNull(), col("value"))
    return (
        decoded.withColumn("reason", reason)
        .withColumn("value", rejected_value)
        .drop("payload")
    )


def encode_messages(
    ticks: DataFrame, topic: Column, message_id: Column, arrived_ms: Column
) -> DataFrame:
    """Encode each tick as a JSON message with all 13 fields.

    NaN and infinity become null because JSON cannot represent them.
    """
    fields = [
        finite_or_null(name).alias(name) if name in NUMERIC_FIELDS else col(name)
        for name in TICK_FIELDS
    ]
    return ticks.select(
        message_id.alias("message_id"),
        topic.alias("topic"),
        arrived_ms.alias("arrived_ms"),
        to_json_with_nulls(struct(fields)).cast("binary").alias("value"),
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union all feeds by column name, preserving duplicates."""
    return reduce(DataFrame.unionByName, feeds)
