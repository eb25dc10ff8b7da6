"""Storage backends for tables: a directory or a relational database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tickloom.functions.times import DAY, Span, in_any_span
from tickloom.sources.folders import FolderLog, FolderTable
from tickloom.sources.jdbc import JdbcConfig, JdbcTable
from tickloom.sources.layout import BY_DAY, TableSpec
from tickloom.sources.paths import SharedPath


class TickSource(Protocol):
    """Ticks readable in full or by time range: a table in any store, or `ExternalTickSource`."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def read_spans(self, spans: Sequence[Span]) -> DataFrame:
        """Read the rows within any of `spans`."""


@dataclass(frozen=True)
class ExternalTickSource:
    """Ticks from outside a store, such as a Parquet dump or a catalog table."""

    ticks: DataFrame

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.ticks.drop(BY_DAY.column)

    def read_spans(self, spans: Sequence[Span]) -> DataFrame:
        """Read the rows within any of `spans`, with partition pruning for day-partitioned data."""
        ticks = self.ticks
        if BY_DAY.column in ticks.columns:
            epoch_day = unix_date(BY_DAY.column)
            day_spans = [
                Span(span.first_ms // DAY, span.last_ms // DAY) for span in spans
            ]
            ticks = ticks.filter(
                epoch_day.isNull() | in_any_span(epoch_day, day_spans)
            ).drop(BY_DAY.column)
        return ticks.filter(in_any_span("timestamp", spans))


@dataclass(frozen=True)
class FolderStore:
    """Tables stored as subdirectories of `root`. Nothing else in `root` is ever modified."""

    spark: SparkSession
    root: str

    def log(self, spec: TableSpec) -> FolderLog:
        """Return a table that supports appends."""
        return FolderLog(SharedPath(self.spark, self.root), spec)

    def table(self, spec: TableSpec) -> FolderTable:
        """Return a table that supports overwrites and upserts."""
        return FolderTable(SharedPath(self.spark, self.root), spec)


@dataclass(frozen=True)
class JdbcStore:
    """Tables in a database. They support reads, appends and overwrites, but not upserts."""

    spark: SparkSession
    database: JdbcConfig

    def log(self, spec: TableSpec) -> JdbcTable:
        """Return a table that supports appends."""
        return JdbcTable(self.spark, self.database, spec)

    def table(self, spec: TableSpec) -> JdbcTable:
        """Return a table that supports overwrites."""
        return JdbcTable(self.spark, self.database, spec)


Store = FolderStore | JdbcStore


def replaced(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Overwrite the table with `df` and read it back."""
    table = store.table(spec)
    table.replace(df)
    return table.read()


def open_store(
    spark: SparkSession, location: str, jdbc_options: Mapping[str, str] | None = None
) -> Store:
    """Return a `JdbcStore` for a `jdbc:` URL, otherwise a `FolderStore` rooted at `location`."""
    if location.startswith("jdbc:"):
        return JdbcStore(spark, JdbcConfig(location, jdbc_options or {}))
    return FolderStore(spark, location)
