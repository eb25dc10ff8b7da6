"""Small helpers for composing column expressions."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def reversed_order(number: Column | str) -> Column:
    """Reverse integer sort order with bitwise NOT, which is its own inverse and cannot overflow."""
    return bitwise_not(number)


def lookup_value(key: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Look up `key` in `mapping`, falling back to `default`."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(lookup_map[key], lit(default))


def create_null_row_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a single-row DataFrame with every column set to null."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1, numPartitions=1).select(null_columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with nullable columns that the optimizer can prune from plans."""
    return create_null_row_df(spark, schema).where(lit(False))


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small single-partition DataFrame via Arrow, so executors do not need Python."""
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
    ).coalesce(1)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, ensuring `value` is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it, which would
    parse a JSON payload once per condition. Wrapping it in a generator prevents that inlining.
    """
    return df.withColumn(name, explode(array(value)))
