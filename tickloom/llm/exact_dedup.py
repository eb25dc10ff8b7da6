"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    unhex,
    xxhash64,
)

from tickloom.llm.keepers import mark_survivors, dedup_member_columns
from tickloom.llm.sieve import BLOOM_FILTER_WORDS, BloomFilter
from tickloom.llm.texts import WHITE_SPACE, sanitised_text
from tickloom.scratch import materialize, scratch_scope


def remove_whitespace(text: Column) -> Column:
    """Remove all whitespace to normalise text for comparison."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(
    documents: DataFrame,
    note: Column | None = None,
    prefix_chars: int = 256,
    sieve_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_key`.

    Texts are duplicates if they are equal ignoring whitespace. Each group keeps the document with
    the most code points, breaking ties by smallest id. Pass the result to `filter_survivors` to
    drop the rest. `note`, an expression on `documents`, is returned as a column of that name.

    The first scan computes each text's length and the hash of its first `prefix_chars` characters.
    Rows with a unique length are pruned, then rows with a unique length and prefix hash. A second
    scan selects only the remaining candidates, which are hashed in full with SHA-256 and grouped.
    No text is shuffled. `prefix_chars` and `sieve_words` (see `BloomFilter`) affect speed only.

    Null text is treated as empty, so it matches any blank text. Null ids rank last in ties.
    Identical rows are duplicates, and exactly one is kept. Empty input returns no rows, and
    columns other than `doc_id` and `text` are ignored.
    """
    extra_cols = {} if note is None else {"note": note}
    texts = documents.withColumns(extra_cols).select("doc_id", "text", *extra_cols)
    content = remove_whitespace(sanitised_text())
    with scratch_scope() as persist:
        fingerprints = materialize(
            texts.select("doc_id", content.alias("content")).select(
                "doc_id",
                octet_length("content").alias("length"),
                xxhash64(left("content", lit(prefix_chars))).alias("prefix_hash"),
            )
        )
        same_length = _filter_duplicate_candidates(
            fingerprints, ["length"], sieve_words
        )
        same_prefix = _filter_duplicate_candidates(
            same_length, ["length", "prefix_hash"], sieve_words
        )
        candidates, unique_docs = BloomFilter(
            same_prefix, ["doc_id"], sieve_words
        ).split(texts)

        hashed = materialize(
            candidates.select(
                *dedup_member_columns(),
                *extra_cols,
                length(sanitised_text()).alias("code_points"),
                unhex(sha2(content, 256)).alias("full_hash"),
            )
        )
        grouped = mark_survivors(hashed, "full_hash", preference=[-col("code_points")])
        singletons = unique_docs.select(
            "doc_id",
            col("doc_id").alias("keep_id"),
            lit(1).cast("long").alias("group_size"),
            lit(True).alias("kept"),
            lit(None).cast("long").alias("text_key"),
            *extra_cols,
        )
        return persist(singletons.union(grouped.select(singletons.columns)))


def _filter_duplicate_candidates(
    fingerprints: DataFrame, keys: Sequence[str], sieve_words: int
) -> DataFrame:
    """Return rows that may share `keys` with another row, without collecting any group's rows."""
    duplicate_keys = fingerprints.groupBy(*keys).count().filter(col("count") > 1)
    return BloomFilter(duplicate_keys, keys, sieve_words).split(fingerprints)[0]
