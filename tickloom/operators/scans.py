"""Stateful scans over ordered rows, for recurrences that window functions cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import tickloom
from tickloom.schemas import record

Batches = Iterable[pa.RecordBatch]

# Called with consecutive chunks of one series. Maintains its own state between calls and
# returns one array per output column.
Recurrence = Callable[[np.ndarray], Sequence[np.ndarray]]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(tickloom)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, pickling this package's code by value."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    recurrence_factory: Callable[[], Recurrence],
    output_fields: StructType,
) -> DataFrame:
    """Run a new recurrence over each key's ordered `value_col` and append its `output_fields`.

    After the shuffle and sort, each series is processed in Arrow batches, so memory usage is
    independent of series length. Keys and values must not be null.
    """
    schema = record(df.schema, output_fields)
    column_names = schema.names

    def scan_partition(batches: Batches) -> Batches:
        current_key, recurrence = None, None
        for batch in batches:
            values = batch[value_col].to_numpy()
            chunks = []
            for key, start, stop in key_segments(batch, keys):
                if key != current_key:
                    current_key = key
                    recurrence = recurrence_factory()
                chunks.append(recurrence(values[start:stop]))
            outputs = [
                pa.array(np.concatenate(column)) for column in zip(*chunks, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *outputs], column_names)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, order), scan_partition, schema
    )


def key_segments(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, int, int]]:
    """Yield `(key, start, stop)` for each key's rows in a sorted batch; `stop` is exclusive."""
    is_key_start = np.zeros(batch.num_rows, dtype=bool)
    is_key_start[:1] = True
    for name in keys:
        column = batch[name]
        is_key_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    starts = np.flatnonzero(is_key_start)
    key_values = zip(
        *(batch[name].take(starts).to_pylist() for name in keys), strict=True
    )
    for key, (start, stop) in zip(
        key_values, pairwise([*starts, batch.num_rows]), strict=True
    ):
        yield key, start, stop
