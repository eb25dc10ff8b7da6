"""Tests for column expressions. The malformed inputs are synthetic."""

import json
import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import array, col, concat, lit, struct, to_json

from tests.support import table
from tickloom.functions.json_values import (
    is_empty_json,
    json_type_of,
    parse_entries,
    parse_object,
    variant_epoch,
    deduplicate_map_keys,
)
from tickloom.functions.numbers import parse_decimal, parse_digits
from tickloom.functions.times import (
    DAY,
    ceil_to,
    floor_to,
    parse_duration,
    utc_day,
    utc_day_span,
)
from tickloom.schemas import DOUBLE, LONG, STRING, VARIANT, record

FIELDS = record(a=DOUBLE, b=STRING, c=record(d=LONG))
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def apply(spark, column_fn, values, data_type=STRING):
    df = table(spark, record(value=data_type), [{"value": value} for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def reference_json_type(text):
    try:
        return JSON_TYPE_NAMES.get(type(json.loads(text, parse_constant=int)), "number")
    except ValueError:
        return "invalid"


def generate_fuzzed_json():
    rng = random.Random(0)
    seed_docs = [
        '{"a": 1.5, "b": "x\\n", "c": {"d": 7, "e": [1, null]}, "f": true}',
        "[-0.5e3]",
        '"é"',
    ]
    tokens = [*"\"'\\,:{}[]\t\n 0x", "NaN", "{}", ""]
    for _ in range(4000):
        text = rng.choice(seed_docs + seed_docs[:1] * 4)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            delete_count = rng.choice([0, 1, 1, 9])
            text = text[:pos] + rng.choice(tokens) + text[pos + delete_count :]
        yield text


def test_json_validation_matches_strict_parser(spark):
    texts = [
        *generate_fuzzed_json(),
        "",
        "1,2",
        "1] junk",
        '{"a":2,"b":"x\\q,"f":1}',
        "{},{}]}",
    ]

    def classify_json(text):
        is_object = [
            parse_object(text, FIELDS).isNotNull(),
            parse_entries(text).isNotNull(),
        ]
        return struct(json_type_of(text), *is_object)

    for text, actual in zip(texts, apply(spark, classify_json, texts), strict=True):
        json_type = reference_json_type(text)
        assert tuple(actual) == (
            json_type,
            json_type == "object",
            json_type == "object",
        ), text


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '{"a":2,"b":7}': (2.0, "7", None),
        '{"a":"1.5","b":"x"}': (None, "x", None),
        '{"a":"NaN","b":[1, true]}': (None, "[1,true]", None),
        '{"A":1.0,"b":"x","z":1}': (None, "x", None),
        '{"a":{"b":"inner"},"c":{"d":1.5}}': (None, None, (None,)),
        '{"a":1,"a":2}': (2.0, None, None),
    }
    assert apply(spark, lambda text: parse_object(text, FIELDS), cases) == list(
        cases.values()
    )


def test_duplicate_keys_keep_last_value(spark):
    def deduplicate_json_keys(text):
        return to_json(deduplicate_map_keys(parse_entries(text)))

    assert apply(spark, deduplicate_json_keys, ['{"a":1,"b":2,"a":"x"}']) == [
        '{"b":2,"a":"x"}'
    ]


def test_empty_json_values(spark):
    empty = ["null", " false\n", "0", "-0.00", "0E-3", '""', "[\r\n]", "{ }"]
    non_empty = ['"0"', '" "', "[0]", "[{}]", "0.01", "true", '"null"']
    assert apply(spark, is_empty_json, empty + non_empty) == [True] * 8 + [False] * 7


def test_epoch_is_parsed_from_number_or_digit_string(spark):
    cases = {"12": 12, "12.9": 12, "1.2e3": 1200, '"012"': 12, "-3.5": -3}
    cases |= dict.fromkeys(['"1.5"', '" 1"', '""', "true", "null", "[1]", "{}", "1e30"])

    def parse_epoch(text):
        document = concat(lit('{"t":'), text, lit("}"))
        return variant_epoch(parse_object(document, record(t=VARIANT))["t"])

    assert apply(spark, parse_epoch, cases) == list(cases.values())


def test_parse_decimal_matches_grammar_on_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.e+- d", repeat=length)
    ]
    texts += ["NaN", "Infinity", "inf", "0x1p3", "1_000", "1,204.50", "1\n", "٣"]
    expected = [float(text) if grammar.fullmatch(text) else None for text in texts]
    assert apply(spark, parse_decimal, texts) == expected


def test_parse_digits(spark):
    texts = ["007", "1234", "1\n", "", "-1", "٣", None]
    assert apply(spark, lambda text: parse_digits(text, 3), texts) == [7] + [None] * 6


def test_floor_and_ceil_handle_negative_timestamps(spark):
    def get_bounds(timestamp):
        return array(floor_to(timestamp, 10), ceil_to(timestamp, 10))

    assert apply(spark, get_bounds, [-11, -10, 0, 1], LONG) == [
        [-20, -10],
        [-10, -10],
        [0, 0],
        [0, 10],
    ]


def test_utc_day_is_null_outside_supported_date_range(spark):
    min_ms, max_ms = utc_day_span(date.min, date.max)
    timestamps = [
        min_ms - 1,
        min_ms,
        -1,
        DAY - 1,
        max_ms,
        max_ms + 1,
        2**63 - 1,
        -(2**63),
        None,
    ]
    days = apply(
        spark, lambda timestamp: utc_day(timestamp).cast("string"), timestamps, LONG
    )
    assert (
        days
        == [None, "0001-01-01", "1969-12-31", "1970-01-01", "9999-12-31"] + [None] * 4
    )


def test_parse_duration():
    assert [parse_duration(text) for text in ("5ms", "2m", "1d")] == [5, 120_000, DAY]
    for text in ("0s", "2", "2 weeks"):
        with pytest.raises(ValueError, match="Not a duration"):
            parse_duration(text)
