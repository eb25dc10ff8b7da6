"""Crash recovery for jobs that overwrite their own input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.sources.paths import SharedPath

_SAVED_MARKER_PREFIX = "_SAVED_"
_APPLIED = "_APPLIED"


@dataclass(frozen=True)
class RedoLog:
    """A write-ahead log that stages the result of a change before any table is modified.

    An interrupted run is replayed from the staged rows instead of being recomputed from
    partially updated tables. `apply` receives those rows and the change ID, and must be
    idempotent. Only the latest change is retained, and only one job at a time may use the log.
    """

    folder: SharedPath
    schema: StructType
    apply: Callable[[DataFrame, str], None]

    def commit(self, change_id: str, compute_result: Callable[[], DataFrame]) -> None:
        """Stage and apply `compute_result()`, unless `change_id` is already the latest change."""
        if self.recover() == change_id:
            return
        compute_result().select(self.schema.names).write.mode("overwrite").parquet(
            str(self.folder)
        )
        (self.folder / f"{_SAVED_MARKER_PREFIX}{change_id}").touch()
        self.recover()

    def recover(self) -> str | None:
        """Apply the staged change if it is still pending, and return its ID."""
        change_id = next(iter(self.folder.names_after(_SAVED_MARKER_PREFIX)), None)
        if change_id is not None and not (self.folder / _APPLIED).exists():
            staged_df = self.folder.spark.read.schema(self.schema).parquet(
                str(self.folder)
            )
            self.apply(staged_df, change_id)
            (self.folder / _APPLIED).touch()
        return change_id
