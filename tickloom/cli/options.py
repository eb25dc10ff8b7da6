"""Shared CLI options and helpers that resolve them to sources, stores and settings."""

import os
from argparse import Namespace
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from tickloom import schemas
from tickloom.functions.times import (
    LATENESS,
    LOOKBACK,
    WINDOW,
    Span,
    now_ms,
    parse_duration,
    utc_day_span,
)
from tickloom.jobs.retention import RETENTION
from tickloom.plans.index import discover_queries
from tickloom.session import build_session
from tickloom.sources import catalog
from tickloom.sources.captures import read_capture, stream_capture
from tickloom.sources.layout import BY_DAY
from tickloom.sources.stores import (
    FolderStore,
    ExternalTickSource,
    Store,
    TickSource,
    open_store,
)
from tickloom.sources.topics import Topics, open_topics
from tickloom.streaming.runner import StreamRun

# Read the password from the environment to keep it out of the process list and shell history.
PASSWORD_ENV_VAR = "TICKLOOM_JDBC_PASSWORD"


def key_value(text: str) -> tuple[str, str]:
    """Parse a `KEY=VALUE` argument into a (key, value) tuple."""
    key, value = text.split("=", 1)
    return key, value


def _option(flag: str, text: str, **kwargs: Any) -> tuple[str, dict[str, Any]]:
    return flag, {"help": text, **kwargs}


_KEY_VALUE_KWARGS = {
    "type": key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_DURATION_KWARGS = {"type": parse_duration, "metavar": "DURATION"}

OPTIONS = {
    "assets": _option("assets", "the assets to watch", nargs="*"),
    "watchlist": _option(
        "--watchlist", "Parquet table of the assets to watch, instead of names"
    ),
    "names": _option("names", "the topics to read (default: all)", nargs="*"),
    "topic": _option(
        "--topic", "the topic (default: %(default)s)", default=schemas.FULL_RECORD_TOPIC
    ),
    "source": _option("--source", "file or folder of captured input", required=True),
    "format": _option(
        "--format", "of --source", choices=["parquet", "json"], default="parquet"
    ),
    "topics": _option(
        "--topics", "folder of messages, or kafka://host:port", required=True
    ),
    "kafka": _option(
        "--kafka-option", "setting for the Kafka connector", **_KEY_VALUE_KWARGS
    ),
    "store": _option(
        "--store", "folder or jdbc: URL for the tables written", required=True
    ),
    "folder": _option("--store", "folder for the tables written", required=True),
    "target": _option(
        "--store", "folder or jdbc: URL to write to (default: the console)"
    ),
    "archive": _option(
        "--archive",
        "store that holds the archive, or a .parquet dump of it (default: --store)",
    ),
    "archive_only": _option(
        "--archive", "store or .parquet dump of the archive", required=True
    ),
    "legacy": _option(
        "--legacy", "store or .parquet dump of the legacy archive", required=True
    ),
    "jdbc": _option(
        "--jdbc-option",
        f"such as user=me; the password comes from ${PASSWORD_ENV_VAR}",
        **_KEY_VALUE_KWARGS,
    ),
    "checkpoint": _option(
        "--checkpoint", "shared folder for the stream's progress", required=True
    ),
    "every": _option(
        "--every", "keep running, with a batch every so often", **_DURATION_KWARGS
    ),
    "limit": _option("--batch-limit", "files, or Kafka messages, per batch", type=int),
    "quiet": _option(
        "--quiet", "write to the store only, not to the console", action="store_true"
    ),
    "window": _option(
        "--window", "window size (default: 2m)", default=WINDOW, **_DURATION_KWARGS
    ),
    "lateness": _option(
        "--lateness", "time allowed (default: 2m)", default=LATENESS, **_DURATION_KWARGS
    ),
    "unit": _option(
        "--time-unit", "unit of payload timestamps", choices=["ms", "s"], default="ms"
    ),
    "mode": _option(
        "--mode",
        "emit all windows, the changed ones or the closed ones",
        choices=["complete", "update", "append"],
        default="complete",
    ),
    "as_of": _option(
        "--as-of-ms", "the present, in epoch milliseconds (default: now)", type=int
    ),
    "lookback": _option(
        "--lookback",
        "time covered (default: 15m)",
        default=LOOKBACK,
        **_DURATION_KWARGS,
    ),
    "keep": _option(
        "--keep",
        "age at which to fold (default: 1d)",
        default=RETENTION,
        **_DURATION_KWARGS,
    ),
    "handover": _option(
        "--handover-ms",
        "where the stream takes over from the archive",
        type=int,
        required=True,
    ),
    "days": _option(
        "--days",
        "UTC dates to recompute (default: all)",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
    ),
    "base_url": _option(
        "--base-url", "what precedes the asset's name in a request", required=True
    ),
    "query": _option(
        "query",
        "a name from `queries`",
        choices=list(discover_queries()),
        metavar="NAME",
    ),
    "data": _option("--data", "the dataset folder", required=True),
    "output": _option(
        "--output", "new Parquet folder for the whole result (default: print it)"
    ),
    "rows": _option(
        "--rows", "rows to print (default: %(default)s)", type=int, default=20
    ),
}


@dataclass(frozen=True)
class Invocation:
    """Parsed CLI arguments with lazy access to the configured sources, stores and settings."""

    args: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created on first access."""
        return build_session(f"tickloom-{self.args.command}")

    def capture(self, schema: StructType) -> DataFrame:
        """Read `--source` as a batch DataFrame."""
        return read_capture(self.spark, self.args.source, schema, self.args.format)

    def capture_stream(self, schema: StructType) -> DataFrame:
        """Read `--source` as a streaming DataFrame."""
        args = self.args
        return stream_capture(
            self.spark, args.source, schema, args.batch_limit, args.format
        )

    def watchlist(self) -> DataFrame:
        """Load the watchlist from either the positional arguments or the `--watchlist` table."""
        if bool(self.args.assets) == bool(self.args.watchlist):
            self.args.fail("name the assets or give --watchlist, but not both")
        if self.args.watchlist:
            return read_capture(
                self.spark, self.args.watchlist, schemas.WATCHLIST_SCHEMA
            )
        return self.spark.createDataFrame(
            [(asset,) for asset in self.args.assets], "asset string"
        )

    def topics(self) -> Topics:
        """Open the topics at `--topics`."""
        batch_limit = getattr(self.args, "batch_limit", None)
        return open_topics(
            self.spark, self.args.topics, batch_limit, dict(self.args.kafka_option)
        )

    def messages(self) -> DataFrame:
        """Subscribe to the selected topics and return the message stream."""
        return self.topics().subscribe(self.args.names)

    def store(self) -> Store:
        """Open the store at `--store`."""
        return self._open(self.args.store)

    def folder_store(self) -> FolderStore:
        """Open `--store` and require a folder store, for jobs that partially overwrite tables."""
        store = self.store()
        if not isinstance(store, FolderStore):
            self.args.fail("--store must be a folder for this job")
        return store

    def archive(self) -> TickSource:
        """Open the archive at `--archive`, falling back to `--store`."""
        location = self.args.archive or self.args.store
        if _is_parquet_path(location):
            partitioned_schema = schemas.record(
                schemas.TICK_SCHEMA, **{BY_DAY.column: DateType()}
            )
            return ExternalTickSource(
                read_capture(self.spark, location, partitioned_schema)
            )
        return self._open(location).log(catalog.ARCHIVE)

    def legacy_rows(self) -> DataFrame:
        """Read the legacy archive at `--legacy`."""
        if _is_parquet_path(self.args.legacy):
            return read_capture(
                self.spark, self.args.legacy, schemas.LEGACY_TICK_SCHEMA
            )
        return self._open(self.args.legacy).log(catalog.LEGACY_ARCHIVE).read()

    def run(self) -> StreamRun:
        """Return the checkpoint location and trigger interval for a streaming query."""
        return StreamRun(self.args.checkpoint, self.args.every)

    def as_of_ms(self) -> int:
        """Return `--as-of-ms`, defaulting to the current time."""
        return now_ms() if self.args.as_of_ms is None else self.args.as_of_ms

    def days(self) -> Span | None:
        """Return the time span for `--days`, or None if the option is not set."""
        return utc_day_span(*self.args.days) if self.args.days else None

    def deliver(self, df: DataFrame) -> None:
        """Write `df` to `--output`, which must not exist yet, or print its first rows."""
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.rows, truncate=False)

    def _open(self, location: str) -> Store:
        jdbc_options = dict(self.args.jdbc_option)
        if PASSWORD_ENV_VAR in os.environ:
            jdbc_options["password"] = os.environ[PASSWORD_ENV_VAR]
        return open_store(self.spark, location, jdbc_options)


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
