"""Near-duplicate detection with SimHash and pigeonhole blocks (Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tickloom.llm.keepers import mark_survivors, dedup_member_columns
from tickloom.llm.texts import make_batch_udf, sanitised_text
from tickloom.operators.graph import (
    EDGES_PER_TASK,
    connected_components,
    find_component_roots,
)
from tickloom.operators.joins import LookupTable, salted_join
from tickloom.operators.scans import Batches, map_batches
from tickloom.scratch import materialize, scratch_scope

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 4096

_BITS = 64
_HASH_SEED = 42
# Comparing a fingerprint with this many others is cheaper than shuffling it again.
_MAX_EXPECTED_COLLISIONS = 128
_CHUNK_ROWS = 128


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents and mark one survivor per group.

    Returns one row per document with `doc_id`, `fingerprint`, `keep_id`, `group_size`, `kept` and
    `text_key`. Pass the result to `filter_survivors` to drop the duplicates.

    Documents share an edge if the Hamming distance between their fingerprints is at most
    `max_distance`. Each connected component is a group, and its smallest id is the `keep_id`.
    Fingerprints are deduplicated before the search.

    Null and blank texts have fingerprint zero and are grouped together. Null ids sort last.
    Identical rows count as duplicates, and exactly one row per group is kept. Empty input returns
    no rows, and columns other than `doc_id` and `text` are ignored.
    """
    with scratch_scope() as save:
        fingerprint = simhash(sanitised_text(), shingle_words).alias("fingerprint")
        members = materialize(documents.select(*dedup_member_columns(), fingerprint))
        edges = find_near_duplicate_edges(
            materialize(members.select("fingerprint").distinct()), max_distance
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = salted_join(members, components, ["fingerprint"], "serial")
        grouped = labelled.withColumn("component", coalesce("component", "fingerprint"))
        marked = mark_survivors(materialize(grouped), "component")
        return save(
            marked.select(
                "doc_id", "fingerprint", "keep_id", "group_size", "kept", "text_key"
            )
        )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of `text` as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. A shingle is
    `shingle_words` consecutive words joined by spaces, with ASCII letters lowercased. A shorter
    text forms a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text or b"", shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return make_batch_udf(fingerprint_batch, pa.int64())(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    blocks: int | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting the near-duplicates among distinct `fingerprints`.

    The edges form the same connected components as all pairs within `max_distance` bits would.

    Fingerprints are split into `blocks` blocks, by default the fewest the table size allows.
    Near-duplicates differ in at most `max_distance` blocks, so they share a bucket keyed on the
    remaining blocks. Buckets are joined as arrays of up to about `cell_size` fingerprints. Larger
    buckets are split into cells of that size, and each pair of cells (a tile) gets its own join
    key. Tasks verify the Hamming distance and emit a spanning forest instead of all pairs.
    Neither `blocks` nor `cell_size` affects the resulting components.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}.")
    masks = _bucket_masks(
        blocks or choose_block_count(fingerprints.count(), max_distance), max_distance
    )
    bucket_keys = ["mask", "bits"]
    entries = fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    ).withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))

    cell_counts = entries.groupBy(bucket_keys).agg(
        ceil(count("*") / cell_size).alias("cells")
    )
    skewed_buckets = LookupTable(cell_counts.filter(col("cells") > 1), bucket_keys)
    cells = (
        skewed_buckets.join(entries, "fingerprint", "left")
        .fillna({"cells": 1})
        .groupBy(
            *bucket_keys, "cells", pmod(xxhash64("fingerprint"), "cells").alias("cell")
        )
        .agg(collect_list("fingerprint").alias("members"))
        .filter((col("cells") > 1) | (size("members") > 1))
    )
    tile_column = explode(sequence("cell", col("cells") - 1))
    tile_row = explode(sequence(lit(0), "cell"))
    tile_keys = [*bucket_keys, "row", "column"]
    left = cells.select(*bucket_keys, "cell", tile_column, "members").toDF(
        *tile_keys, "left"
    )
    right = cells.select(*bucket_keys, tile_row, "cell", "members").toDF(
        *tile_keys, "right"
    )

    def build_edges(tiles: Batches) -> Batches:
        return _iter_spanning_edges(_find_close_pairs(tiles, max_distance))

    return map_batches(
        left.join(right, tile_keys).select("left", "right"),
        build_edges,
        "a long, b long",
    )


def choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest block count that keeps buckets small, assuming random fingerprints."""
    for blocks in range(max_distance + 1, _BITS):
        bucket_bits = _BITS * (blocks - max_distance) // blocks
        if num_fingerprints >> bucket_bits < _MAX_EXPECTED_COLLISIONS:
            return blocks
    return _BITS


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _bucket_masks(blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of `blocks - max_distance` blocks."""
    bounds = [_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << bounds[block + 1]) - (1 << bounds[block]) for block in range(blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_close_pairs(tiles: Batches, max_distance: int) -> Iterator[np.ndarray]:
    """Yield near-duplicate pairs as (2, n) arrays, processing each tile in chunks of rows."""
    for batch in tiles:
        for sides in zip(batch["left"], batch["right"], strict=True):
            left, right = (side.values.to_numpy() for side in sides)
            for start in range(0, len(left), _CHUNK_ROWS):
                chunk = left[start : start + _CHUNK_ROWS]
                distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
                rows, columns = np.nonzero(
                    (distances > 0) & (distances <= max_distance)
                )
                if len(rows):
                    yield np.stack([chunk[rows], right[columns]])


def _iter_spanning_edges(pair_arrays: Iterable[np.ndarray]) -> Batches:
    """Incrementally reduce pairs to a spanning forest, flushing above `EDGES_PER_TASK` edges."""
    buffer, edge_count = [], 0
    for pairs in pair_arrays:
        buffer.append(pairs)
        edge_count += pairs.shape[1]
        if edge_count > 2 * EDGES_PER_TASK:
            forest = _build_spanning_forest(buffer)
            buffer, edge_count = [forest], forest.shape[1]
            if edge_count > EDGES_PER_TASK:
                yield pa.record_batch(list(forest), ["a", "b"])
                buffer, edge_count = [], 0
    if buffer:
        yield pa.record_batch(list(_build_spanning_forest(buffer)), ["a", "b"])


def _build_spanning_forest(pair_arrays: list[np.ndarray]) -> np.ndarray:
    nodes, endpoints = np.unique(np.hstack(pair_arrays), return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return np.stack([nodes[roots != nodes], roots[roots != nodes]])
