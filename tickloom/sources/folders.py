"""Tables stored as plain Parquet directories, readable by any other tool.

Writes never shuffle: each task writes one file per time partition it has rows for.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, lit

from tickloom.functions.expressions import create_empty_df, create_small_df
from tickloom.functions.times import Span, in_any_span
from tickloom.schemas import STRING, record
from tickloom.scratch import cached, materialize, scratch_scope
from tickloom.sources.layout import TableSpec
from tickloom.sources.paths import SharedPath
from tickloom.sources.redo import RedoLog

# Load ID prefix for loads written by compaction.
MERGED_LOAD_PREFIX = "merged-"

_LOAD_ID_COLUMN = "load_id"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _TableDirectory:
    """Shared read and partitioning logic for the directory `<store>/<table name>`."""

    def __init__(self, store: SharedPath, spec: TableSpec):
        self.spark = store.spark
        self.spec = spec
        self.path = store / spec.name
        self.redo_folder = store / "_redo" / spec.name
        self._split = [spec.period.column] if spec.time else []
        self.stored_schema = spec.schema

    def read(self) -> DataFrame:
        """Read all rows. A non-source table that has not been written yet reads as empty."""
        return self._scan([self.path] if self._is_written() else []).select(
            self.spec.schema.names
        )

    def read_spans(self, spans: Sequence[Span]) -> DataFrame:
        """Read the rows within any of `spans`, without listing the files of other partitions."""
        return self._scan_spans(spans).select(self.spec.schema.names)

    def read_periods(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions, identified by the values that `count_by_period` returns."""
        return self._scan_periods(partitions).select(self.spec.schema.names)

    def count_by_period(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of `df` for each time partition, keyed by partition value."""
        return dict(self._counts(df).collect())

    def _is_written(self) -> bool:
        exists = self.path.exists()
        if self.spec.is_source and not exists:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return exists

    def _counts(self, df: DataFrame) -> DataFrame:
        partition_col = self.spec.period.value_of(self.spec.time).alias("period")
        return (
            df.groupBy(partition_col)
            .count()
            .withColumn("period", _format_partition_value("period"))
        )

    def _scan(self, paths: Sequence[SharedPath]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.stored_schema)
        reader = self.spark.read.schema(self.stored_schema).option(
            "basePath", str(self.path)
        )
        return reader.parquet(*map(str, paths))

    def _scan_spans(self, spans: Sequence[Span]) -> DataFrame:
        # Always read the default partition: it holds out-of-range timestamps as well as nulls.
        partitions = [_HIVE_DEFAULT_PARTITION, *self._periods_overlapping(spans)]
        return self._scan_periods(partitions).filter(in_any_span(self.spec.time, spans))

    def _scan_periods(self, partitions: Iterable[str]) -> DataFrame:
        existing = sorted(set(partitions) & set(self._stored_periods()))
        return self._scan([self._period_folder(partition) for partition in existing])

    def _periods_overlapping(self, spans: Sequence[Span]) -> set[str]:
        partition_spans = self._dated_periods().items()
        return {
            partition
            for partition, span in partition_spans
            if any(map(span.overlaps, spans))
        }

    def _dated_periods(self) -> dict[str, Span]:
        partitions = sorted(set(self._stored_periods()) - {_HIVE_DEFAULT_PARTITION})
        return {
            partition: self.spec.period.span_of(partition) for partition in partitions
        }

    def _stored_periods(self) -> list[str]:
        return (
            self.path.names_after(f"{self.spec.period.column}=")
            if self._is_written()
            else []
        )

    def _period_folder(self, partition: str) -> SharedPath:
        return self.path / f"{self.spec.period.column}={partition}"

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = df.select(
            [col(field.name).cast(field.dataType) for field in self.spec.schema]
        )
        if not self.spec.time:
            return df
        return df.withColumn(
            self.spec.period.column, self.spec.period.value_of(self.spec.time)
        )


def _format_partition_value(column: str) -> Column:
    """Format a partition column's value as Spark writes it in a directory name."""
    return coalesce(col(column).cast("string"), lit(_HIVE_DEFAULT_PARTITION))


def _build_overwrite_writer(
    df: DataFrame, partition_cols: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    """Build a writer that overwrites everything (`static`) or the partitions in `df` (`dynamic`)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    return writer.partitionBy(*partition_cols)


class FolderTable(_TableDirectory):
    """A table that supports full overwrites, partition overwrites and upserts by key."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, keeping the existing rows until `df` is materialized."""
        with scratch_scope():
            self.overwrite(materialize(df) if self.path.exists() else df)

    def overwrite(self, df: DataFrame) -> None:
        """Like `replace`, for data that is already materialized elsewhere."""
        self._write(df, "static")

    def fill_once(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless an earlier call has completed."""
        completion_marker = self.path / "_FILLED"
        if not completion_marker.exists():
            self.replace(df)
            completion_marker.touch()

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._write(df, "dynamic")

    def replace_span(self, df: DataFrame, span: Span) -> None:
        """Make `rows` the content of `span`, a run of whole periods, some of which may be empty."""
        if any(
            bound % self.spec.period.length_ms
            for bound in (span.first_ms, span.last_ms + 1)
        ):
            raise ValueError(
                f"{span} does not consist of whole periods of {self.spec.name}."
            )
        stale_partitions = self._periods_overlapping([span])
        with scratch_scope():
            self.rewrite_periods(
                stale_partitions, materialize(df) if stale_partitions else df
            )

    def rewrite_periods(self, partitions: Collection[str], df: DataFrame) -> None:
        """Like `replace_periods`, but also truncate any of `partitions` with no rows in `df`."""
        self.replace_periods(df)
        for partition in set(partitions) - set(
            self.count_by_period(df) if partitions else ()
        ):
            empty_df = create_empty_df(self.spark, self.spec.schema)
            _build_overwrite_writer(empty_df, [], "static").parquet(
                str(self._period_folder(partition))
            )

    def merge(
        self, df: DataFrame, load_id: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert `df`, rewriting only the affected partitions.

        `combine` reduces the union of existing and new rows to one row per key. Retrying the
        latest load is idempotent, even if its first attempt failed partway through.
        """
        redo_log = RedoLog(
            self.redo_folder,
            self.spec.schema,
            lambda staged_df, _: self.replace_periods(staged_df),
        )
        with cached(df):
            affected = self.count_by_period(df) if self.spec.time else df.count()
            if affected:
                redo_log.recover()
                existing_df = (
                    self.read_periods(affected) if self.spec.time else self.read()
                )
                redo_log.commit(load_id, lambda: combine(existing_df.unionByName(df)))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        _build_overwrite_writer(
            self._laid_out(df), self._split, overwrite_mode
        ).parquet(str(self.path))


class FolderLog(_TableDirectory):
    """A table with idempotent appends: each load is written to its own `load_id` subdirectories."""

    def __init__(self, store: SharedPath, spec: TableSpec):
        super().__init__(store, spec)
        self.stored_schema = record(spec.schema, **{_LOAD_ID_COLUMN: STRING})

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.path.make_folder()

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df` as one load.

        An already completed load is skipped, and a partially written one is overwritten.
        """
        load_id = load_id or uuid.uuid4().hex
        completion_marker = self.path / "_loads" / load_id
        if completion_marker.exists():
            # A stateful stream commits its state only if the batch is evaluated in full.
            df.write.format("noop").mode("append").save()
            return
        load_df = self._laid_out(df).withColumn(_LOAD_ID_COLUMN, lit(load_id))
        _build_overwrite_writer(
            load_df, [*self._split, _LOAD_ID_COLUMN], "dynamic"
        ).parquet(str(self.path))
        completion_marker.touch()

    def read_other_loads(self, spans: Sequence[Span], load_id: str) -> DataFrame:
        """Like `read_spans`, but exclude any rows written by an earlier attempt at `load_id`."""
        other_loads_df = self._scan_spans(spans).filter(col(_LOAD_ID_COLUMN) != load_id)
        return other_loads_df.select(self.spec.schema.names)

    def read_loads(self, partitions: Iterable[str]) -> DataFrame:
        """Like `read_periods`, but include the `load_id` column."""
        return self._scan_periods(partitions).select(self.stored_schema.names)

    def loads_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct (`period`, `load_id`) pairs scanned by a `read_loads` result."""
        file_partitions = map(_parse_partition_values, df.inputFiles())
        loads = {
            (values[self.spec.period.column], values.get(_LOAD_ID_COLUMN))
            for values in file_partitions
        }
        return create_small_df(self.spark, record(period=STRING, load_id=STRING), loads)

    def fragmented_periods(self, before_ms: int) -> list[str]:
        """List the multi-file partitions that end before `before_ms` and have uncompacted loads."""
        return [
            partition
            for partition, span in self._dated_periods().items()
            if span.last_ms < before_ms
            and not all(
                load_id.startswith(MERGED_LOAD_PREFIX)
                for load_id in self._loads_in(partition)
            )
            and self.file_count(partition) > 1
        ]

    def file_count(self, partition: str) -> int:
        """Return the number of data files in a partition."""
        return len(self._scan([self._period_folder(partition)]).inputFiles())

    def file_counts(self) -> dict[str | None, int]:
        """Return the `file_count` of every partition, with the default partition keyed by None."""
        return {
            (
                None if partition == _HIVE_DEFAULT_PARTITION else partition
            ): self.file_count(partition)
            for partition in self._stored_periods()
        }

    def rewrite_period(
        self, partition: str, old_load_ids: set[str], df: DataFrame, load_id: str
    ) -> None:
        """Replace `old_load_ids` in a partition with one load of that partition's rows from `df`.

        Loads appended in the meantime are merged into the new load. The call is idempotent.
        """
        partition_dir = self._period_folder(partition)
        existing_load_ids = self._loads_in(partition)
        if load_id in existing_load_ids and (partition_dir / "_SUCCESS").exists():
            return
        if newer_load_ids := sorted(existing_load_ids - old_load_ids - {load_id}):
            newer_df = (
                self.read_loads([partition])
                .filter(col(_LOAD_ID_COLUMN).isin(newer_load_ids))
                .drop(_LOAD_ID_COLUMN)
            )
            df = df.unionByName(materialize(newer_df))
        partition_value = _format_partition_value(self.spec.period.column)
        partition_df = (
            self._laid_out(df).filter(partition_value == partition).drop(*self._split)
        )
        load_df = partition_df.withColumn(_LOAD_ID_COLUMN, lit(load_id))
        _build_overwrite_writer(load_df, [_LOAD_ID_COLUMN], "static").parquet(
            str(partition_dir)
        )

    def _loads_in(self, partition: str) -> set[str]:
        return set(self._period_folder(partition).names_after(f"{_LOAD_ID_COLUMN}="))


def _parse_partition_values(file_uri: str) -> dict[str, str]:
    """Parse the Hive-style `<column>=<value>` directories in a file URI into a dict."""
    segments = map(unquote, file_uri.split("/")[:-1])
    return dict(segment.split("=", 1) for segment in segments if "=" in segment)
