"""Tables in a relational database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tickloom.functions.expressions import create_empty_df
from tickloom.functions.times import (
    DAY,
    EARLIEST_PLAUSIBLE_MS,
    Span,
    in_any_span,
    now_ms,
)
from tickloom.scratch import materialize, scratch_scope
from tickloom.sources.layout import TableSpec


@dataclass(frozen=True)
class JdbcConfig:
    """A JDBC URL, options such as `user` and `password`, and the number of connections to use."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def spark_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        return {"url": self.url, "numPartitions": str(self.connections), **self.options}

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return f"{quote}{column}{quote}"


@dataclass(frozen=True)
class JdbcTable:
    """A database table, read and written over parallel JDBC connections."""

    spark: SparkSession
    database: JdbcConfig
    spec: TableSpec

    def read(self) -> DataFrame:
        """Read all rows, in parallel if the table has a time column."""
        return self._scan(self._plausible_span() if self.spec.time else None)

    def read_spans(self, spans: Sequence[Span]) -> DataFrame:
        """Read the rows within any of `spans`, pushing the filter down to the database."""
        plausible_spans = list(filter(_get_plausible_time_span().overlaps, spans))
        df = self._scan(Span.around(plausible_spans) if plausible_spans else None)
        return df.filter(in_any_span(self.spec.time, spans))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._write(create_empty_df(self.spark, self.spec.schema), "ignore")

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df`, creating the table on the first write.

        Each task commits independently and `load_id` is not recorded, so delivery is
        at-least-once: a task or batch that is retried after its commit inserts duplicates.
        """
        self.create()
        # Spark would enforce the connection limit by coalescing the whole stage, including
        # decoding. Repartition so that only the inserts run with reduced parallelism.
        num_connections = int(self.database.spark_options()["numPartitions"])
        self._write(
            df.select(self.spec.schema.names).repartition(num_connections), "append"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, keeping the existing rows until `df` is materialized."""
        with scratch_scope():
            materialized_df = materialize(df.select(self.spec.schema.names))
            self._write(create_empty_df(self.spark, self.spec.schema), "overwrite")
            self._write(materialized_df, "append")

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.format("jdbc").mode(mode)
        writer.options(**self.database.spark_options(), dbtable=self.spec.name).save()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.database.spark_options())

    def _scan(self, partition_bounds: Span | None) -> DataFrame:
        """Read the whole table. The first and last partitions are unbounded, so no row is lost."""
        reader = self._reader().option("dbtable", self.spec.name)
        if partition_bounds:
            reader = reader.options(
                partitionColumn=self.spec.time,
                lowerBound=partition_bounds.first_ms,
                upperBound=partition_bounds.last_ms,
            )
        return reader.load().select(self.spec.schema.names)

    def _plausible_span(self) -> Span | None:
        """Query the range of the table's plausible timestamps. Return None if there are none."""
        time_col, (earliest, latest) = (
            self.database.quoted(self.spec.time),
            _get_plausible_time_span(),
        )
        query = (
            f"SELECT MIN({time_col}) AS first_ms, MAX({time_col}) AS last_ms "
            f"FROM {self.spec.name} WHERE {time_col} BETWEEN {earliest} AND {latest}"
        )
        first_ms, last_ms = self._reader().option("query", query).load().first()
        return None if first_ms is None else Span(first_ms, last_ms)


def _get_plausible_time_span() -> Span:
    """Return the limits for JDBC partition bounds.

    Without them, one timestamp in the wrong unit would skew all rows into a single partition.
    """
    return Span(EARLIEST_PLAUSIBLE_MS, now_ms() + DAY)
