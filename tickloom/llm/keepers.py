"""Select one surviving document per duplicate group and drop the rest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.sieve import BloomFilter
from tickloom.operators.joins import salted_join


def dedup_member_columns() -> list[Column]:
    """Return the columns `mark_survivors` requires. Materialize them to keep `serial` stable.

    `text_key` distinguishes rows with the same id, and `serial` rows with the same id and text.
    """
    serial = monotonically_increasing_id()
    return [col("doc_id"), _text_hash().alias("text_key"), serial.alias("serial")]


def mark_survivors(
    members: DataFrame, group_column: str, preference: Sequence[Column] = ()
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, which is true for exactly one row of each group.

    The survivor is the first row ordered by `preference` and then `doc_id`, null ids last. Groups
    are partially aggregated before the shuffle and joined back with a salted join, so group sizes
    may be arbitrarily skewed.
    """
    sort_key = struct(
        *preference, col("doc_id").isNull(), "doc_id", "text_key", "serial"
    )
    groups = members.groupBy(group_column).agg(
        F.min(sort_key).alias("winner"), count("*").alias("rivals")
    )
    joined = salted_join(
        members, groups.filter(col("rivals") > 1), [group_column], "serial"
    )
    is_singleton = col("rivals").isNull()
    return joined.select(
        *members.columns,
        when(is_singleton, col("doc_id"))
        .otherwise(col("winner.doc_id"))
        .alias("keep_id"),
        coalesce("rivals", lit(1)).alias("group_size"),
        (is_singleton | (col("winner.serial") == col("serial"))).alias("kept"),
    )


def filter_survivors(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of `documents` that survived deduplication, with all their columns.

    Documents without duplicates skip the shuffle, except for Bloom filter false positives.
    """
    duplicates = dedup_results.filter(col("group_size") > 1)
    packed = documents.select("doc_id", "text", struct("*").alias("row"))
    candidates, singletons = BloomFilter(duplicates, ["doc_id"]).split(packed)

    # Hashing a long causes no collisions and makes the join key null-safe.
    join_keys = {"id_key": xxhash64("doc_id"), "text_key": _text_hash()}
    kept_by_key = duplicates.groupBy(
        join_keys["id_key"].alias("id_key"), "text_key"
    ).agg(bool_or("kept"))
    dropped_keys = kept_by_key.toDF(*join_keys, "kept").filter(~col("kept"))
    survivors = (
        candidates.withColumns(join_keys)
        .join(dropped_keys, list(join_keys), "left_anti")
        .dropDuplicates([*join_keys])
    )
    return singletons.select("row").union(survivors.select("row")).select("row.*")


def _text_hash() -> Column:
    return xxhash64("text")
