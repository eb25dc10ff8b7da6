"""Strict JSON parsing on top of Spark's permissive parser.

`from_json` stops after the first value and ignores trailing content. To detect this, these
functions parse `[<text>, <end marker>]`: the marker is the second element only if the text
is exactly one value. Markers are randomly generated on each run, so input cannot spoof them.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tickloom.functions.expressions import let, lookup_value, with_column_evaluated_once
from tickloom.functions.numbers import parse_digits
from tickloom.schemas import BOOLEAN, STRING, VARIANT, record

_END_MARKER = f"end_{secrets.token_hex(12)}"
_NUMBER_MARKER = f"number_{secrets.token_hex(12)}:"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_ZERO_PATTERN = r"-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?"
_FLOAT_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_EMPTY_VALUE_PATTERN = rf'\A{_WHITESPACE_PATTERN}(?:null|false|""|{_ZERO_PATTERN}|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}){_WHITESPACE_PATTERN}\z'
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_JSON_TYPE_BY_VARIANT_PREFIX = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}

STRING_MAP = MapType(STRING, STRING)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value. Never returns null."""
    wrapped_json = concat(lit("["), text, lit(f',"{_END_MARKER}"]'))
    return get(
        from_json(wrapped_json, ArrayType(STRING), _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_END_MARKER)


def is_empty_json(text: Column) -> Column:
    """Check whether `text` is JSON null, false, zero, or an empty string, array or object."""
    return text.rlike(_EMPTY_VALUE_PATTERN)


def json_type_of(text: Column) -> Column:
    """Classify `text` as `object`, `array`, `string`, `number`, `boolean`, `null` or `invalid`."""
    first_character = regexp_extract(text, r"[^ \t\r\n]", 0)
    json_type = lookup_value(
        first_character, _JSON_TYPE_BY_FIRST_CHAR, default="number"
    )
    return when(is_json(text), json_type).otherwise("invalid")


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one JSON object.

    Keys are case-sensitive, and a type mismatch nulls only the affected field. String fields
    accept any value as text. Variant fields preserve the value's type and distinguish a JSON
    null from a missing key.
    """
    wrapper_schema = record(
        items=ArrayType(record(schema, **{_END_MARKER: BOOLEAN})), flaw=STRING
    )
    wrapped_json = concat(lit('{"items":['), text, lit(f',{{"{_END_MARKER}":true}}]}}'))
    parsed = from_json(
        wrapped_json,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
    )

    def extract_valid_object(result: Column) -> Column:
        # Spark flags both type mismatches and syntax errors as corrupt, so revalidate those rows.
        has_end_marker = get(result["items"], 1)[_END_MARKER]
        is_well_formed = result["flaw"].isNull() | is_json(text)
        return when(
            has_end_marker & is_well_formed,
            get(result["items"], 0).dropFields(_END_MARKER),
        )

    return let(parsed, extract_valid_object)


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add `parse_expr` as the column `name`, evaluated once per row.

    Duplicate keys in variants resolve to the last value; by default Spark discards the whole
    field. The parser reads this session config at task execution time, so it is left enabled.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return with_column_evaluated_once(df, name, parse_expr)


def parse_entries(text: Column) -> Column:
    """Parse `text` into a map of top-level keys to variants, or null unless it is one object."""
    wrapped_json = concat(lit("["), text, lit(f',{{"{_END_MARKER}":true}}]'))
    parsed = from_json(
        wrapped_json, ArrayType(MapType(STRING, VARIANT)), _STRICT_JSON_OPTIONS
    )
    return let(
        parsed, lambda items: when(has_key(get(items, 1), _END_MARKER), get(items, 0))
    )


def deduplicate_map_keys(map_column: Column) -> Column:
    """Deduplicate a parsed map, keeping the last entry per key to match the typed decoders."""
    keys = map_keys(map_column)
    size = F.size(map_column)
    deduplicated_entries = F.filter(
        map_entries(map_column),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size), entry["key"]
        ),
    )
    has_unique_keys = F.size(array_distinct(keys)) == size
    return when(has_unique_keys, map_column).otherwise(
        map_from_entries(deduplicated_entries)
    )


def quote_floats(text: Column, keys: Sequence[str]) -> Column:
    """Replace JSON float literals under `keys` with marker-prefixed strings.

    Spark reformats floats when it reads them as strings: 19367265.50 becomes 1.93672655E7.
    Quoting preserves the original formatting. Use `unquote_floats` to remove the markers.
    """
    if not keys:
        return text
    key_pattern = f'"(?:{"|".join(keys)})"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}'
    quoted = regexp_replace(
        text, f"({key_pattern})({_FLOAT_PATTERN})", f'$1"{_NUMBER_MARKER}$2"'
    )
    # Few payloads contain float literals, and matching is much cheaper than replacing.
    return when(text.rlike(f":{_WHITESPACE_PATTERN}-?[0-9]++[.eE]"), quoted).otherwise(
        text
    )


def unquote_floats(text: Column) -> Column:
    """Undo `quote_floats` in JSON text or in a string value extracted from it."""
    unquoted = regexp_replace(
        text, f'"{_NUMBER_MARKER}({_FLOAT_PATTERN})"|{_NUMBER_MARKER}', "$1"
    )
    return when(text.contains(_NUMBER_MARKER), unquoted).otherwise(text)


def has_key(map_column: Column, key: str) -> Column:
    """Check whether the map contains `key`, even if its value is null."""
    return map_contains_key(map_column, key)


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or variant to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def variant_json_type(value: Column) -> Column:
    """Return the JSON type of a variant, using the same type names as `json_type_of`."""
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return lookup_value(type_prefix, _JSON_TYPE_BY_VARIANT_PREFIX, default="number")


def variant_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for other types."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_integer(value: Column) -> Column:
    """Extract an unquoted integer from a variant, returning null for other types."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def variant_string_map(value: Column) -> Column:
    """Cast a variant object to a map of strings, returning null for other types."""
    return value.try_cast(STRING_MAP)


def variant_epoch(value: Column) -> Column:
    """Parse an epoch timestamp from a digit string or a JSON number, truncating any fraction."""

    def cast_by_type(type_name: Column) -> Column:
        return when(type_name == "STRING", parse_digits(value.cast("string"))).when(
            type_name != "BOOLEAN", value.try_cast("long")
        )

    return let(schema_of_variant(value), cast_by_type)
