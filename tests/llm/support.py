"""Helpers for building small test corpora. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import dataset_path, table
from tickloom.schemas import LONG, STRING, record

DOCUMENT_SCHEMA = record(doc_id=LONG, text=STRING, source=STRING, lang=STRING)
PAGE_SCHEMA = record(page_id=LONG, url=STRING, html=STRING)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    _bits _salt _word block cohort content copy count fingerprint group_size host ids keep_id kept
    key length lot note row rule score serial shard size spans text_key tree verdict
""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a `(doc_id, text, source, lang)` DataFrame, padding short rows with nulls."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a `(page_id, url, html)` DataFrame, padding short rows with nulls."""
    return table(
        spark,
        PAGE_SCHEMA,
        [dict(zip(PAGE_SCHEMA.names, row, strict=False)) for row in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, and a map that Spark cannot hash or compare."""
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    }
    return df.withColumns({**extra_columns, "meta": create_map(lit("a"), lit(1))})


def prose(seed: int, words: int = 80) -> str:
    """Generate deterministic pseudo-word text to use as a clean document."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))


def row_multiset(df: DataFrame, *columns: Column | str) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def sql_row_multiset(sql: str, scale: str = "sf0.01") -> Counter:
    """Run a DuckDB query on a sample dataset and return its rows as a multiset of tuples."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels"):
            connection.read_parquet(
                f"{dataset_path(scale)}/{name}.parquet"
            ).create_view(name)
        return Counter(connection.sql(sql).fetchall())


def executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
