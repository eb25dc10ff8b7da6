"""Test data builders and assertion helpers."""

import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import accumulate
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.times import WINDOW
from tickloom.plans.index import with_views
from tickloom.schemas import TICK_SCHEMA
from tickloom.sources.captures import DATASET_SCHEMAS

# 2024-01-01 00:00 UTC.
T0 = 1_704_067_200_000


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing fields with null."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from `rows` so they can be written without Spark."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def tick(
    asset: str | None, offset_ms: int | None, price: float | None = 1.0, **overrides
) -> dict:
    """Build a tick row with a timestamp `offset_ms` after T0."""
    timestamp = None if offset_ms is None else T0 + offset_ms
    return {"id": asset, "timestamp": timestamp, "priceUsd": price, **overrides}


def ticks(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the tick schema."""
    return table(spark, TICK_SCHEMA, rows)


def message(
    message_id: int, payload: object, topic: str = "a", arrived_ms: int = T0
) -> dict:
    """Build a message row, serializing `payload` as JSON unless it is bytes or None."""
    is_raw = payload is None or isinstance(payload, bytes)
    value = payload if is_raw else json.dumps(payload).encode()
    return {
        "message_id": message_id,
        "topic": topic,
        "arrived_ms": arrived_ms,
        "value": value,
    }


def raw_asset(*omitted_keys: str, **overrides) -> dict:
    """Build a raw feed payload for a synthetic asset."""
    asset = {
        "id": "alpha",
        "rank": "1",
        "symbol": "ALP",
        "name": 'Alpha "α"',
        "supply": "1000.0",
        "maxSupply": None,
        "marketCapUsd": "10500.0",
        "volumeUsd24Hr": "200.0",
        "priceUsd": "10.50",
        "changePercent24Hr": "-1.25",
        "vwap24Hr": "10.4",
        "explorer": "https://example.org/alpha",
    }
    return {
        key: value
        for key, value in (asset | overrides).items()
        if key not in omitted_keys
    }


def response(
    response_id: int, body: object, status: int | None = 200, **overrides
) -> dict:
    """Build a captured response row, serializing `body` as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {"response_id": response_id, "asset": "alpha", "fetched_ms": T0 + response_id}
    return row | {"status": status, "body": text} | overrides


def envelope(data: object, timestamp: object = T0) -> dict:
    """Wrap `data` in a response envelope."""
    return {"data": data, "timestamp": timestamp}


def random_walks(
    log_returns: dict[str, Sequence[float]], start_ms: int = 0
) -> list[dict]:
    """Build one tick per window for each asset, with prices derived from `log_returns`."""
    return [
        tick(asset, start_ms + step * WINDOW, math.exp(log_price))
        for asset, series in log_returns.items()
        for step, log_price in enumerate(accumulate(series, initial=0.0))
    ]


def dataset_path(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset table."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.read_parquet(files).create_view(name)
    return connection


def query_duckdb_rows(
    data_dir: str, sql: str, expected_columns: Sequence[str]
) -> list[tuple]:
    """Run `sql` in DuckDB, assert that its columns equal `expected_columns` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert result.columns == list(expected_columns)
        return result.fetchall()


def query_duckdb_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run `sql` in DuckDB with the shared views available and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_views(sql)).df()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, wanted in zip(actual_rows, expected_rows, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if not _is_number(value) or isinstance(value, int)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if _is_number(value)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_number(value: object) -> bool:
    return isinstance(value, int | float)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


@contextmanager
def crash_in(function: str) -> Iterator[None]:
    """Patch `function` (a dotted path) to raise, and assert that the block fails with that error."""
    error = RuntimeError("simulated crash")
    with patch(function, side_effect=error), pytest.raises(Exception, match=str(error)):
        yield


def lose_executor_data(spark: SparkSession) -> None:
    """Simulate losing the only executor by removing all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
