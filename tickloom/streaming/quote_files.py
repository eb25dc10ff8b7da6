"""Load the spot relay's JSON Lines logs into a typed table of quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.spot import validate_quote_lines
from tickloom.operators.verdicts import accepted, rejected
from tickloom.scratch import materialize
from tickloom.sources import catalog
from tickloom.sources.captures import number_json_lines
from tickloom.sources.stores import FolderStore
from tickloom.streaming.runner import StreamRun


def start_quote_load(
    lines: DataFrame, store: FolderStore, run: StreamRun
) -> StreamingQuery:
    """Append quotes from `stream_lines`, and quarantine other lines with file and line number.

    The checkpoint tracks which files have been loaded, and an interrupted batch is written
    exactly once to each table, so a rerun loads no file twice. Lines are not deduplicated.
    """

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        validated_df = materialize(validate_quote_lines(number_json_lines(batch_df)))
        rejected_df = rejected(validated_df).withColumnRenamed("reason", "outcome")
        store.log(catalog.SPOT_QUOTES).append(accepted(validated_df), load_id)
        store.log(catalog.QUOTE_QUARANTINE).append(rejected_df, load_id)

    return run.start(lines, load_batch)


def read_loaded_lines(store: FolderStore) -> DataFrame:
    """Read every line loaded so far with its `outcome`: `quote`, `no_quote` or `invalid`."""
    quotes = store.log(catalog.SPOT_QUOTES).read().withColumn("outcome", lit("quote"))
    return (
        store.log(catalog.QUOTE_QUARANTINE)
        .read()
        .unionByName(quotes, allowMissingColumns=True)
    )
