"""Shared helpers for corpus operators: text sanitisation, training samples and batched UDFs."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickloom.operators.scans import register_pickle_by_value
from tickloom.scratch import materialize

# ASCII whitespace: space and the five control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_CHUNK_SIZE = 2**20


def sanitised_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in `text`."""
    return regexp_count(text, lit(WORD)).cast("long")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a uniform sample of at most `max_rows` rows, independent of partitioning.

    Selects the rows with the lowest hashes. A pre-filter limits the sort input to about twice
    `max_rows`; without it, the sort would receive `max_rows` rows from every partition.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    hashed = df.select(
        (xxhash64("*") / 2.0**64 + 0.5).alias("lot"), struct("*").alias("row")
    )
    sampled = hashed.where(col("lot") <= fraction).orderBy("lot").limit(max_rows)
    return materialize(sampled).select("row.*")


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_size: int = _CHUNK_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function mapping an array of texts or lists to one result each.

    `func` receives about `chunk_size` bytes or list items per call, so its memory usage does not
    depend on the session's batch size. Values are never split across chunks. Each task has its
    own copy of `func`, so it can keep state between calls.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_chunks(batch, chunk_size))

    register_pickle_by_value()
    return arrow_udf(evaluate, from_arrow_type(return_type))


def _iter_chunks(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // chunk_size
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (values[start:stop] for start, stop in pairwise([*starts, len(values)]))
