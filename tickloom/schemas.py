"""Schemas for the price feed: captured responses, topic messages and ticks."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
VARIANT = VariantType()


def record(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` plus one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


def pick(schema: StructType, names: Iterable[str]) -> StructType:
    """Select the named fields from `schema`, in the order given."""
    return StructType([schema[name] for name in names])


# A snapshot of a single asset. Field names match the topic payload keys and the archive columns.
TICK_SCHEMA = record(
    timestamp=LONG,
    id=STRING,
    asset_rank=STRING,
    symbol=STRING,
    name=STRING,
    supply=DOUBLE,
    maxSupply=DOUBLE,
    marketCapUsd=DOUBLE,
    volumeUsd24Hr=DOUBLE,
    priceUsd=DOUBLE,
    changePercent24Hr=DOUBLE,
    vwap24Hr=DOUBLE,
    explorer=STRING,
)

# The legacy tick schema. Its columns map to those of TICK_SCHEMA by position.
LEGACY_TICK_SCHEMA = record(
    timestamp=STRING,
    asset_id=STRING,
    asset_rank=STRING,
    symbol=STRING,
    name=STRING,
    supply=DOUBLE,
    max_supply=DOUBLE,
    market_cap_usd=DOUBLE,
    volume_usd_24hr=DOUBLE,
    price_usd=DOUBLE,
    change_percent_24hr=DOUBLE,
    vwap_24hr=DOUBLE,
    explorer=STRING,
)

TICK_FIELDS = tuple(TICK_SCHEMA.names)
TICK_KEY = ("id", "timestamp")
NUMERIC_FIELDS = tuple(field.name for field in TICK_SCHEMA if field.dataType == DOUBLE)
LEGACY_COLUMN_MAPPING = dict(
    zip(TICK_SCHEMA.names, LEGACY_TICK_SCHEMA.names, strict=True)
)

# The feed's raw asset object has no timestamp and uses `rank` instead of `asset_rank`.
RAW_ASSET_KEYS = ("id", "rank", "symbol", "name", *NUMERIC_FIELDS, "explorer")

# The three-topic layout: topic names and the payload keys of the two partial views.
FULL_RECORD_TOPIC = "topic1"
SUPPLY_TOPIC = "topic2"
MARKET_TOPIC = "topic3"
SUPPLY_KEYS = ("id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd")
MARKET_KEYS = (
    "id",
    "name",
    "volumeUsd24Hr",
    "priceUsd",
    "changePercent24Hr",
    "vwap24Hr",
)

MESSAGE_SCHEMA = record(message_id=LONG, topic=STRING, arrived_ms=LONG, value=BINARY)
WATCHLIST_SCHEMA = record(launch_id=LONG, slot=INT, asset=STRING)
ASSET_RESPONSE_SCHEMA = record(
    response_id=LONG, asset=STRING, fetched_ms=LONG, status=INT, body=STRING
)
LIST_RESPONSE_SCHEMA = record(
    response_id=LONG, fetched_ms=LONG, status=INT, body=STRING
)
SPOT_RESPONSE_SCHEMA = record(
    response_id=LONG, pair=STRING, fetched_ms=LONG, status=INT, body=STRING
)
RELAY_REPLY_SCHEMA = record(reply_id=LONG, fetched_ms=LONG, status=INT, body=STRING)
