"""Batch and streaming readers for captured feed data.

Collectors poll the feed over HTTP and save each response with its status. Spark reads only
those files, so a rerun sees the same input and never puts load on the feed.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.json_values import json_type_of
from tickloom.operators.sequences import with_running_sum
from tickloom.sources.paths import SharedPath

FileFormat = Literal["parquet", "json"]

# By default a file stream skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

# A dataset directory contains a `<name>.parquet` file or directory for each of these tables.
DATASET_SCHEMAS = {
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "asset_responses": schemas.ASSET_RESPONSE_SCHEMA,
    "list_responses": schemas.LIST_RESPONSE_SCHEMA,
    "spot_responses": schemas.SPOT_RESPONSE_SCHEMA,
    "proxy_replies": schemas.RELAY_REPLY_SCHEMA,
    "tick_messages": schemas.MESSAGE_SCHEMA,
    "view_messages": schemas.MESSAGE_SCHEMA,
    "crypto_assets": schemas.TICK_SCHEMA,
    "legacy_assets": schemas.LEGACY_TICK_SCHEMA,
}


def read_capture(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read a file or directory, discovering partition columns from `column=value` subdirectories."""
    reader = spark.read.schema(schema).options(**_get_file_lookup_options(spark, path))
    return reader.load(path, file_format).select(schema.names)


def stream_capture(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read a file or directory as a stream, including files that arrive later."""
    reader = spark.readStream.schema(schema).options(
        **_get_file_lookup_options(spark, path)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if SharedPath(spark, path).is_file():
        # The file stream source rejects a single file path, but accepts a glob matching only that file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.load(path, file_format).select(schema.names)


def _get_file_lookup_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Enable recursive file lookup only for unpartitioned paths, as it disables partition discovery."""
    return {"recursiveFileLookup": not SharedPath(spark, path).names_after("*=")}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset directory."""
    return read_capture(spark, f"{data_dir}/{name}.parquet", DATASET_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset directory as a stream."""
    return stream_capture(spark, f"{data_dir}/{name}.parquet", DATASET_SCHEMAS[name])


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-empty lines from the JSON Lines files at `path`, with line numbers and JSON types."""
    return number_json_lines(_select_lines_with_file_metadata(spark.read.text(path)))


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files under `input_dir`, recursively, reading each file in full.

    A file must be complete when it appears. It is read even if its modification time is old.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_lines_with_file_metadata(reader.text(input_dir))


def number_json_lines(lines: DataFrame) -> DataFrame:
    """Return `file`, `line_no`, `line_text` and `kind` (the JSON type) for each non-empty line.

    `lines` must be in read order. Lines end at CRLF, LF or CR, and empty lines count toward the
    numbering. Large files are numbered in parallel, by input split.
    """
    lines = lines.withColumn("serial", monotonically_increasing_id())
    numbered_lines = with_running_sum(
        lines, ["file"], col("block"), ["serial"], {"line_no": lit(1)}
    )
    json_type = json_type_of(try_validate_utf8("line_text")).alias("kind")
    return numbered_lines.filter(col("line_text") != "").select(
        "file", "line_no", "line_text", json_type
    )


def _select_lines_with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )
