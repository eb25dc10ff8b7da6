"""JSON edge cases: duplicate keys, unquoted decimals and forged markers. Payloads are synthetic."""

import json

import pytest

from tests.odd_dataset import write_dataset
from tests.support import T0, assert_same_rows, message, raw_asset, response
from tickloom.plans.index import discover_queries
from tickloom.session import session_settings
from tickloom.sources.captures import scan_json_lines

FORGED_END_MARKER = '1,"tickloom_end_of_text"] <html>'
FORGED_NUMBER_MARKER = "tickloom_number:1.5"
TICK_PAYLOAD = b'{"id":"a","timestamp":5,"asset_rank":1e2,"symbol":19367265.50,"name":{"symbol":2.50}}'
EXPECTED_TEXT_FIELDS = (
    "asset_rank symbol name",
    [("1e2", "19367265.50", '{"symbol":2.50}')],
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    def build_list_response(response_id):
        first_asset = json.dumps(raw_asset(name=FORGED_NUMBER_MARKER))
        second_asset = f'{{"id":"b","rank":"9","rank":"{response_id}","symbol":1e2,"x":{{"y":1,"y":2}}}}'
        return response(
            response_id,
            f'{{"data":[{first_asset},{second_asset}],"timestamp":{response_id}}}',
        )

    asset = '{"id":"first","id":"last","rank":2.50,"priceUsd":"n/a","priceUsd":"2"}'
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = {
        "watchlist": [{"asset": "a"}, {"asset": "alpha"}],
        "list_responses": [build_list_response(2), build_list_response(3)],
        "asset_responses": [response(1, f'{{"data":{asset},"timestamp":5}}')],
        "spot_responses": [response(1, FORGED_END_MARKER)],
        "proxy_replies": [
            {"reply_id": 1, "fetched_ms": T0, "status": 200, "body": FORGED_END_MARKER}
        ],
        "tick_messages": [message(1, TICK_PAYLOAD)],
        "view_messages": [message(1, TICK_PAYLOAD, "topic1")],
    }
    write_dataset(data_dir, tables)
    return str(data_dir)


def test_fan_out_preserves_raw_values(spark, awkward_dir):
    rows = discover_queries()["fan_out_leading_asset"](spark, awkward_dir).collect()
    assert len(rows) == 6 and all(FORGED_NUMBER_MARKER in str(row) for row in rows)


def test_lines_are_numbered_per_file_across_input_splits(spark, tmp_path):
    for name in ("a.json", "b.json"):
        lines = ("" if line_no % 7 == 0 else str(line_no) for line_no in range(1, 301))
        (tmp_path / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines_df = scan_json_lines(spark, str(tmp_path)).select("line_no", "line_text")
        assert_same_rows(lines_df, [(n, str(n)) for n in range(1, 301) if n % 7] * 2)
