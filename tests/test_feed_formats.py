"""Tests for response, list, message and JSON Lines formats. All payloads are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import T0, envelope, message, raw_asset, response, table, tick, ticks
from tickloom import schemas
from tickloom.operators.messages import (
    decode_legacy_ticks,
    decode_ticks,
    encode_messages,
    union_feeds,
)
from tickloom.operators.responses import validate_responses, route_by_asset
from tickloom.operators.verdicts import accepted
from tickloom.sources.captures import scan_json_lines

STRATEGIES_BY_TYPE = {
    schemas.LONG: st.integers(-(2**63), 2**63 - 1),
    schemas.DOUBLE: st.floats(allow_nan=False, allow_infinity=False),
    schemas.STRING: st.text(),
}
TICK_STRATEGY = st.fixed_dictionaries(
    {f.name: st.none() | STRATEGIES_BY_TYPE[f.dataType] for f in schemas.TICK_SCHEMA}
)


def encoded(spark, rows):
    return encode_messages(ticks(spark, rows), lit("topic"), lit(0), lit(T0))


def make_responses_df(spark, schema, bodies):
    return table(spark, schema, [response(i, body) for i, body in enumerate(bodies)])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(TICK_STRATEGY, min_size=5, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    assert [
        row.asDict() for row in decode_ticks(encoded(spark, rows)).collect()
    ] == rows


def test_encoding_keeps_nulls_and_converts_non_finite_values_to_null(spark):
    payload = json.loads(
        encoded(spark, [tick("a", 0, math.nan, supply=math.inf)]).first().value
    )
    assert payload == dict.fromkeys(schemas.TICK_FIELDS) | {"id": "a", "timestamp": T0}


def test_malformed_messages_decode_to_null_rows_and_union_keeps_duplicates(spark):
    values = [
        None,
        b"",
        b'{"id":"\xff"}',
        b'{"id":"a"} x',
        b'[{"id":"a"}]',
        b"{'id':'a'}",
    ]
    feed_df = decode_ticks(
        table(spark, schemas.MESSAGE_SCHEMA, [message(0, value) for value in values])
    )
    assert union_feeds(feed_df, feed_df, feed_df).collect() == [(None,) * 13] * 18


def test_raw_asset_populates_three_legacy_columns(spark):
    row = decode_legacy_ticks(
        table(spark, schemas.MESSAGE_SCHEMA, [message(0, raw_asset())])
    ).first()
    assert [name for name, value in row.asDict().items() if value] == [
        "symbol",
        "name",
        "explorer",
    ]


def test_validation_reports_first_error_per_response(spark):
    cases = [
        (envelope(raw_asset("supply", rank=None, priceUsd=" 1e2 ")), None, None),
        ('{"data": {"rank": "1",}, "timestamp": 1}', "bad_json", None),
        (None, "bad_json", None),
        (envelope([raw_asset()], None), "no_data", None),
        (envelope(raw_asset("rank", supply=""), "soon"), "bad_timestamp", None),
        (envelope(raw_asset("rank", supply="")), "no_rank", None),
        (
            envelope(raw_asset(vwap24Hr="n/a", maxSupply=True)),
            "bad_number",
            "maxSupply",
        ),
    ]
    validated_df = validate_responses(
        make_responses_df(
            spark, schemas.ASSET_RESPONSE_SCHEMA, [case[0] for case in cases]
        )
    )
    assert validated_df.select("reason", "bad_field").collect() == [
        case[1:] for case in cases
    ]


def test_tick_is_routed_to_requested_asset_topic(spark):
    body = envelope(
        raw_asset(id="successor", rank=2, extra="dropped", timestamp=5), T0 + 0.9
    )
    validated_df = validate_responses(
        table(spark, schemas.ASSET_RESPONSE_SCHEMA, [response(1, body, asset="old")])
    )
    routed_message = route_by_asset(accepted(validated_df)).first()
    payload = json.loads(routed_message.value)
    assert routed_message.topic == "old"
    assert tuple(payload) == schemas.TICK_FIELDS
    expected = {"id": "successor", "timestamp": T0, "asset_rank": "2", "priceUsd": 10.5}
    assert expected.items() <= payload.items()


def test_scan_json_lines_classifies_lines_by_json_type(spark, tmp_path):
    (tmp_path / "quotes.jsonl").write_bytes(b'{"a":1}\r\n\r\n{oops\n \r"\xff"\n[1]')
    json_types = [row.kind for row in scan_json_lines(spark, str(tmp_path)).collect()]
    assert json_types == ["object", "invalid", "invalid", "invalid", "array"]
