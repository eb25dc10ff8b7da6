"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local_mode
from tickloom.sources.paths import SharedPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may fall back on the machine's temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique scratch directory under the shared directory.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    scratch_dir = (
        SharedPath(spark, get_shared_dir(spark))
        / f"tickloom-{label}-{uuid.uuid4().hex}"
    )
    cleanup = scratch_dir.make_temporary_folder()
    if scope := _scope.get():
        scope.callback(cleanup)
    return str(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a new scratch directory as Parquet and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "rows")
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created inside the block on exit.

    Yields a function that materializes a DataFrame in the outer scope so it outlives the block.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield lambda rows: outer_context.run(materialize, rows)


class IterationCheckpointer:
    """Checkpoints a DataFrame across iterations, deleting each checkpoint once the next is written."""

    def __init__(self) -> None:
        self._removals = ExitStack()
        if scope := _scope.get():
            scope.enter_context(self._removals)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as the next checkpoint. They may be derived from the previous one."""
        context = copy_context()
        context.run(_scope.set, self._removals)
        with self._removals.pop_all():
            return context.run(materialize, rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
