"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, and the malformed payloads are intentional.
Values are sampled from short lists, so ties, duplicates and window-boundary timestamps are common.
"""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import T0, arrow_table, envelope, message, raw_asset, response
from tickloom.functions.times import DAY, MINUTE, WINDOW
from tickloom.plans.dataset import AS_OF_MS
from tickloom.schemas import (
    LEGACY_COLUMN_MAPPING,
    MARKET_KEYS,
    NUMERIC_FIELDS,
    SUPPLY_KEYS,
    TICK_FIELDS,
)
from tickloom.sources.captures import DATASET_SCHEMAS

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = ["hot", "hot", "hot", "Hot", "hot ", "", "a/b=c%", "ｚ", "\U0001fa99"]
EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -2.0, math.nan, math.inf, -math.inf]
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "n/a",
    "1,2",
    " 2.5 ",
    "1e2",
    "1d",
    "NaN",
    "7",
    7,
    2.5,
    True,
    [1],
    {"k": 1},
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"x"',
    "[]",
    '[{"id":"hot"}]',
    "<html>",
    '{"id":"h',
]
SCALARS = [
    "{}",
    "{ }",
    "[ ]",
    "false",
    "true",
    "0",
    "-0.0",
    "0e5",
    '""',
    '"0"',
    "[0]",
    "0.5",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    """Generate all nine tables and write them as Parquet."""
    write_dataset(output_dir, _EdgeCaseRowGenerator(seed).tables())


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write every dataset table as Parquet, leaving those missing from `tables` empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        archive = (
            [self.archived_tick() for _ in range(2500)]
            + self.regular_series()
            + [{}] * 3
        )
        legacy = [self.legacy_row() for _ in range(200)]
        watchlist = ["hot", "hot", "Hot", "", "a/b=c%", "never-seen"]
        return {
            "crypto_assets": archive + archive[:200],
            "legacy_assets": legacy + legacy[:30],
            "watchlist": [
                {"launch_id": n // 3, "slot": n % 3, "asset": asset}
                for n, asset in enumerate(watchlist)
            ],
            "asset_responses": [self.response(n, self.asset()) for n in range(500)],
            "list_responses": [self.response(n, self.asset_list()) for n in range(300)],
            "spot_responses": [self.spot_response(n) for n in range(300)],
            "proxy_replies": [self.reply(n) for n in range(60)],
            "tick_messages": [self.tick_message(n) for n in range(900)],
            "view_messages": [self.view_message(n) for n in range(500)],
        }

    def sometimes(
        self, default: object, edge_cases: list, probability: float = 0.1
    ) -> object:
        return self.pick(edge_cases) if self.random.random() < probability else default

    def moment(self) -> int:
        minute_start_ms = AS_OF_MS + self.random.randint(-100, 5) * MINUTE
        return minute_start_ms + self.pick([0, 0, 0, 1, -1, 30_000])

    def tick(self) -> dict:
        return {
            "timestamp": self.sometimes(self.moment(), [None, T0 // 1000], 0.03),
            "id": self.sometimes(self.pick(IDS), [None], 0.03),
            "asset_rank": self.sometimes("3", [None, "", "3\n", "٣", "-1"]),
            "symbol": self.sometimes("HOT", [None, "", "ALT"]),
            "name": self.sometimes("Name", [None, 'q"\\\n\U0001fa99'], 0.05),
            "explorer": None,
            **{
                name: self.pick([1.0, 2.0, 2.0, 2.0, 2.1, 4.0])
                for name in NUMERIC_FIELDS
            },
        }

    def archived_tick(self) -> dict:
        row = self.tick()
        if row["timestamp"]:
            row["timestamp"] -= self.pick(
                [0, 0, DAY, DAY + 5 * MINUTE, 2 * DAY + 100 * MINUTE]
            )
        return row | {
            name: self.sometimes(row[name], EDGE_CASE_NUMBERS)
            for name in NUMERIC_FIELDS
        }

    def regular_series(self) -> list[dict]:
        """Build series spanning midnight: constant, doubling, two identical walks and their inverse."""
        walk = [self.random.uniform(1, 2) for _ in range(70)]
        prices = {
            "flat": [5.0] * len(walk),
            "doubling": [2.0**step for step in range(len(walk))],
            "twin-1": walk,
            "twin-2": walk,
            "mirror": [1 / price for price in walk],
            "single": [3.0],
        }
        return [
            {"id": asset, "timestamp": T0 + (step - 10) * WINDOW, "priceUsd": price}
            for asset, series in prices.items()
            for step, price in enumerate(series)
        ]

    def legacy_row(self) -> dict:
        row = self.archived_tick()
        timestamp_str = str(row["timestamp"])
        edge_case_timestamps = [
            None,
            "",
            f" {timestamp_str} ",
            f"{timestamp_str}\n",
            "2024-01-01",
            "9" * 19,
            "-5",
        ]
        renamed = {LEGACY_COLUMN_MAPPING[name]: row[name] for name in TICK_FIELDS}
        return renamed | {
            "timestamp": self.sometimes(timestamp_str, edge_case_timestamps, 0.3)
        }

    def mutated(self, fields: dict) -> dict:
        """Return `fields`, sometimes with a missing key, a wrong-case key or an edge-case value."""
        key = self.pick(list(fields))
        edge_value = self.pick(EDGE_CASE_JSON_VALUES)
        without_key = {name: value for name, value in fields.items() if name != key}
        with_extra_key = fields | {'e"é.x': edge_value}
        variants = [
            without_key,
            without_key | {key.upper(): 1},
            fields | {key: edge_value},
            with_extra_key,
        ]
        return self.sometimes(fields, variants, 0.5)

    def text_of(self, value: object) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )
        return self.sometimes(
            text, [*NON_OBJECT_PAYLOADS, "{}", text[:-1], text + " x", text + text]
        )

    def asset(self) -> object:
        ranks = ["1", "02", 3, "10", "1234567890", None]
        asset = raw_asset(id=self.pick(IDS), rank=self.pick(ranks))
        return self.sometimes(
            self.mutated(asset), [None, "text", [], '{"rank":"1"}'], 0.05
        )

    def asset_list(self) -> object:
        return self.sometimes(
            [self.asset() for _ in range(self.pick([0, 1, 2, 5]))], [None, {}]
        )

    def response(self, response_id: int, data: object) -> dict:
        edge_case_timestamps = [None, str(T0), T0 + 0.75, "1.5", "", "now", True]
        timestamp = self.sometimes(self.moment(), edge_case_timestamps)
        body = self.sometimes(envelope(data, timestamp), [{"data": data}])
        status = self.sometimes(200, [None, 203, 429, 429], 0.35)
        overrides = {
            "asset": self.sometimes(self.pick(IDS), ["old"]),
            "fetched_ms": self.moment(),
        }
        return response(response_id, self.text_of(body), status, **overrides)

    def spot_response(self, response_id: int) -> dict:
        quote = {
            "amount": "2.50",
            "base": self.pick(["HOT", "ALT", "", "hot"]),
            "currency": "USD",
        }
        body = self.sometimes(self.text_of({"data": self.mutated(quote)}), SCALARS, 0.2)
        status = self.pick([200, 404])
        return response(
            response_id, body, status, pair="HOT-USD", fetched_ms=self.moment()
        )

    def reply(self, reply_id: int) -> dict:
        lines = self.random.choices(
            [*NON_OBJECT_PAYLOADS[1:], *SCALARS, "1 2", "1,2", "{} x", " 1\t"], k=6
        )
        body = "".join(line + self.pick(["\n", "\r\n", "\r", "\n\n"]) for line in lines)
        status = self.sometimes(200, [None, 500])
        row = {"reply_id": reply_id, "fetched_ms": T0, "status": status}
        return row | {"body": self.sometimes(body, [None, "", "1"])}

    def message(
        self, message_id: int, payload: dict, topic: str, arrived_ms: int
    ) -> dict:
        text = self.text_of(self.mutated(payload))
        invalid_utf8 = b'{"id":"\xff","timestamp":%d}' % T0
        value = self.sometimes(
            None if text is None else text.encode(), [invalid_utf8], 0.02
        )
        return message(message_id, value, topic, arrived_ms)

    def tick_message(self, message_id: int) -> dict:
        payload = self.tick()
        payload["priceUsd"] = self.sometimes(self.pick([2, 2.0, 2.1, 3.0]), [0, -1.0])
        delay = self.pick([0, 0, 0, -MINUTE, WINDOW, 2 * WINDOW, 30 * MINUTE])
        sent_ms = max(payload["timestamp"] or T0, T0)
        return self.message(message_id, payload, self.pick(IDS), sent_ms + delay)

    def view_message(self, message_id: int) -> dict:
        asset = raw_asset(
            id=self.pick(IDS), supply=str(message_id), priceUsd=f"{message_id}.5"
        )
        topic, payload = self.pick(
            [
                ("topic1", asset),
                (
                    "topic1",
                    {
                        LEGACY_COLUMN_MAPPING[name]: value
                        for name, value in self.tick().items()
                    },
                ),
                ("topic2", {key: asset[key] for key in SUPPLY_KEYS}),
                ("topic3", {key: asset[key] for key in MARKET_KEYS}),
                ("Topic1", asset),
            ]
        )
        return self.message(message_id, payload, topic, self.moment())
