"""Exact pairwise correlations between all assets, without materialising a row per pair.

Each pair is correlated over exactly its overlapping windows, so no sketch can prune pairs and
the computation is quadratic in the number of assets. Assets are hash-partitioned into blocks and
tasks process block pairs, so every return is shuffled once per block. The block count is just
enough to give every task a pair, unless more blocks are needed to fit in task memory. Each task
computes its part of the correlation matrix in tiles and emits only the caller's reduced output.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations_with_replacement, groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickloom.functions.times import DAY, WINDOW, floor_to
from tickloom.operators.scans import Batches, key_segments, map_batches
from tickloom.operators.series import MIN_RETURNS
from tickloom.scratch import materialize
from tickloom.session import get_shuffle_partitions

# A tile stores six sums per pair: 50 MB at this size.
TILE_SIZE = 1024
# Blocks wider than a tile are buffered in memory (12 bytes per return). Others stream by day.
BLOCK_RETURNS = 8_000_000

_MIN_BLOCK_SIZE = 64
_WINDOWS_PER_DAY = DAY // WINDOW
# Variance below this fraction of the centred sum of squares is rounding error in a constant series.
_VARIANCE_TOLERANCE = 1e-12


class Tile(NamedTuple):
    """Correlation submatrix of `assets` (rows) and `peers` (columns), both ascending indices.

    A correlation is NaN for an asset with itself, for a pair with too few overlapping windows,
    and where either series is constant over the overlap.
    """

    assets: np.ndarray
    peers: np.ndarray
    shared: np.ndarray
    correlation: np.ndarray


# Receives a block pair's sorted asset ids and all its tiles. Tile indices refer to those ids.
TileReducer = Callable[[pa.Array, Iterator[Tile]], Sequence[pa.Array | np.ndarray]]


def daily_return_arrays(returns: DataFrame) -> DataFrame:
    """Materialise returns as arrays, one row per asset and day, for use by `map_tiles`."""
    day = floor_to("start_ms", DAY)
    slot = (pmod("start_ms", DAY) / WINDOW).cast("int").alias("slot")
    days = returns.groupBy("id", day.alias("day_ms")).agg(
        F.sum("log_return").alias("total"),
        collect_list(struct(slot, "log_return")).alias("entries"),
    )
    return materialize(
        days.select("id", "day_ms", "total", "entries.slot", "entries.log_return")
    )


def map_tiles(
    days: DataFrame,
    reducer: TileReducer,
    schema: StructType,
    tile_size: int = TILE_SIZE,
    block_returns: int = BLOCK_RETURNS,
) -> DataFrame:
    """Apply `reducer` to each block pair's tiles. Every ordered asset pair is in one tile."""
    num_tasks = get_shuffle_partitions(days.sparkSession)
    return_count = F.sum(size("slot"))
    num_assets, num_returns = days.agg(
        count_distinct("id"), zeroifnull(return_count)
    ).first()
    min_blocks = math.ceil(min(num_assets / tile_size, num_returns / block_returns))
    num_blocks = max(
        min_blocks, min(math.isqrt(2 * num_tasks), num_assets // _MIN_BLOCK_SIZE), 1
    )

    # These rows have no day, so they sort first and provide each block pair's asset list.
    asset_means = days.groupBy("id").agg((F.sum("total") / return_count).alias("mean"))
    replicated = (
        days.drop("total")
        .unionByName(asset_means, allowMissingColumns=True)
        .withColumn("block", pmod(F.hash("id"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("turn", coalesce(col("day_ms") / DAY, lit(-math.inf)))
    )
    output_columns = schema.names

    def reduce_block_pairs(batches: Batches) -> Batches:
        segments = (
            (key, batch[start:stop])
            for batch in batches
            for key, start, stop in key_segments(batch, ["low", "high", "turn"])
        )
        for (low, high), pair_segments in groupby(
            segments, key=lambda segment: segment[0][:2]
        ):
            by_day = groupby(pair_segments, key=lambda segment: segment[0])
            day_batches = (
                pa.concat_batches([chunk for _, chunk in group]) for _, group in by_day
            )
            asset_info = next(day_batches)
            tiles = _iter_tiles(asset_info, low, high, day_batches, tile_size)
            yield pa.record_batch(
                list(reducer(asset_info["id"], tiles)), output_columns
            )

    # This stage is CPU-bound, so its partitions must not be coalesced based on data size.
    pairs = replicated.repartition(
        min(num_blocks * (num_blocks + 1) // 2, num_tasks), "low", "high"
    )
    sorted_pairs = pairs.sortWithinPartitions("low", "high", "turn", "id")
    return map_batches(sorted_pairs, reduce_block_pairs, schema)


def _iter_tiles(
    asset_info: pa.RecordBatch,
    low: int,
    high: int,
    days: Iterable[pa.RecordBatch],
    tile_size: int,
) -> Iterator[Tile]:
    def split_block(block: int) -> list[np.ndarray]:
        # Hash partitioning is uneven, and a slightly oversized block should still stream.
        indices = np.flatnonzero(asset_info["block"].to_numpy() == block)
        return np.array_split(
            indices, max(1, math.ceil(len(indices) / tile_size - 0.2))
        )

    pairs = list(
        combinations_with_replacement(split_block(low), 2)
        if low == high
        else product(split_block(low), split_block(high))
    )
    indexed_days = (
        (pc.index_in(day["id"], asset_info["id"]).to_numpy(), day) for day in days
    )
    indexed_days = list(indexed_days) if len(pairs) > 1 else indexed_days
    means = asset_info["mean"].to_numpy()
    for assets, peers in pairs:
        sums = np.zeros((6, len(assets), len(peers)))
        for indices, day in indexed_days:
            _add_products(
                sums,
                *(_to_dense(day, indices, side, means) for side in (assets, peers)),
            )
        overlap_counts, correlation = _correlations(sums)
        if assets is peers:
            np.fill_diagonal(correlation, np.nan)
        else:
            yield Tile(peers, assets, overlap_counts.T, correlation.T)
        yield Tile(assets, peers, overlap_counts, correlation)


def _to_dense(
    day: pa.RecordBatch, indices: np.ndarray, selected: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return dense centred returns and a presence mask, shaped `selected` assets by windows."""
    positions = np.searchsorted(indices[:-1], selected)
    matched = np.flatnonzero(indices[positions] == selected)
    slots, returns = (
        day[name].take(positions[matched]) for name in ("slot", "log_return")
    )
    rows = np.repeat(matched, slots.value_lengths().to_numpy())
    columns = slots.flatten().to_numpy()
    dense = np.zeros((2, len(selected), _WINDOWS_PER_DAY))
    dense[0, rows, columns] = returns.flatten().to_numpy() - means[selected[rows]]
    dense[1, rows, columns] = 1.0
    return dense


def _add_products(sums: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Accumulate each pair's count and sums of x, y, x^2, y^2 and xy over overlapping windows."""
    overlap_mask = left[1].any(axis=0) & right[1].any(axis=0)
    (x, has_x), (y, has_y) = (
        side.compress(overlap_mask, axis=2) for side in (left, right)
    )
    factors = [
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    ]
    for total, (first, second) in zip(sums, factors, strict=True):
        total += first @ second.T


def _correlations(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        ss_x = sum_xx - sum_x**2 / counts
        ss_y = sum_yy - sum_y**2 / counts
        pearson = (sum_xy - sum_x * sum_y / counts) / np.sqrt(ss_x * ss_y)
    has_variance = (ss_x > _VARIANCE_TOLERANCE * sum_xx) & (
        ss_y > _VARIANCE_TOLERANCE * sum_yy
    )
    is_valid = (counts >= MIN_RETURNS) & has_variance
    return counts.astype(np.int64), np.where(is_valid, pearson.clip(-1, 1), np.nan)
