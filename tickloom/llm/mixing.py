"""Mix sources to target weights with a multivariate hypergeometric splitting tree.

Each source is split into blocks of whole documents, and the blocks are randomly permuted for each
epoch. A source's *quota* is the number of leading blocks in that order needed to reach its target.
A binary tree recursively bisects the output shards and splits the quotas by sampling blocks from a
single pool without replacement. Each shard therefore gets a disjoint range of each source's block
order, and the ranges sum exactly to the quotas.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.texts import sanitised_text, word_count
from tickloom.operators.joins import LookupTable
from tickloom.operators.scans import register_pickle_by_value
from tickloom.scratch import materialize, scratch_scope
from tickloom.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

# Use at least this many blocks per source, so that even a small source's quota is near its target.
_MIN_BLOCKS = 4096
_LEVELS_PER_STAGE = 6
_NODE_COLUMNS = ("first_shard", "shards", "source_no", "first_draw", "draws")


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document blocks to shards, created by `plan_mix`."""

    documents: DataFrame
    sizes: DataFrame
    sources: LookupTable
    draws: DataFrame
    shards: int
    seed: int

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `shards` per document.

        Sizes are in words. `shards` lists each copy's shard, and `taken` is the copies' total size.
        """
        return self._placed(self.sizes, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * zeroifnull(array_size("shards"))).alias("taken"),
            coalesce("shards", array().cast("array<long>")).alias("shards"),
        )

    def rows(self, shard_column: str | None = None) -> DataFrame:
        """Return one row per sampled copy with all document columns, shuffled within shards.

        Each shard is in a single partition. If `shard_column` is set, it holds the shard number.
        """
        packed = self.documents.select(
            *_sampling_key_columns(self.seed), struct("*").alias("row")
        )
        copies = self._placed(packed, "inner").select(
            "row", "lot", posexplode("shards").alias("copy", "shard")
        )
        # Assign shards round-robin rather than by hash, so equal shards give balanced partitions.
        num_partitions = min(self.shards, get_shuffle_partitions(copies.sparkSession))
        partitioned = copies.repartitionById(num_partitions, col("shard").cast("int"))
        mixed = partitioned.sortWithinPartitions("shard", xxhash64("lot", "copy"))
        if shard_column:
            mixed = mixed.withColumn(
                "row", col("row").withField(shard_column, col("shard"))
            )
        return mixed.select("row.*")

    def _placed(self, df: DataFrame, how: str) -> DataFrame:
        block_keys = ["source_no", "block"]
        shards = sort_array(collect_list("shard")).alias("shards")
        # Blocks are small by construction, so this join needs no salting.
        shard_lookup = LookupTable(
            self.draws.groupBy(block_keys).agg(shards), block_keys, salts=1
        )
        return shard_lookup.join(_with_block(df, self.sources), "lot", how)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    shard_words: int = 2**22,
    block_words: int = 2**16,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `volume` times the word count of `documents`, allocated to sources by weight.

    `weights` maps sources to weights; unlisted sources are excluded. A sequence is assigned
    cyclically to the sources in code-point order. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed to the others by weight. A source's word count
    is within half a block of its target. A block is about `block_words` words in a large source
    and one document in a small one. Texts are never truncated. The same rows and `seed` give the
    same mix regardless of partitioning.

    Null is treated as a separate source and sorts last. A null text has zero words. Ids may be
    null or duplicated; rows with the same source, id and text share a block and are all counted.
    Empty input gives an empty mix. Other columns pass through, whatever their names.
    """
    values = weights.values() if isinstance(weights, Mapping) else weights
    if min(values, default=-1) < 0 or volume < 0 or max_epochs <= 0:
        raise ValueError(
            "Give weights and a volume of zero or more, and max_epochs above zero."
        )

    size = word_count(sanitised_text()).alias("size")
    sizes = materialize(documents.select("doc_id", *_sampling_key_columns(seed), size))
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = _with_target(_with_weight(totals, weights), volume, max_epochs)
    num_blocks = greatest(F.ceil(col("source_size") / block_words), lit(_MIN_BLOCKS))
    sources = LookupTable(targets.withColumn("blocks", num_blocks), ["source_key"])

    with scratch_scope() as keep:
        permuted = _permuted_blocks(_with_block(sizes, sources), ceil(max_epochs), seed)
        sampled = keep(_filter_within_quota(materialize(permuted)))
    num_shards = ceil((sampled.agg(F.sum("words")).first()[0] or 1) / shard_words)
    quotas = sampled.groupBy("source_no").agg(count("*").alias("draws"))
    last_draw = col("first_draw") + col("draws") - 1
    assignments = split_quotas(quotas, num_shards, seed).select(
        "shard", "source_no", explode(sequence("first_draw", last_draw)).alias("draw")
    )
    draws = assignments.join(sampled, ["source_no", "draw"]).select(
        "source_no", "block", "shard"
    )
    return MixPlan(documents, sizes, sources, draws, num_shards, seed)


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Distribute each `source_no`'s `draws` across shards whose totals differ by at most one.

    The result has `shard`, `source_no`, and the shard's range as `first_draw` and `draws`. Each
    tree node has one row per source and an RNG seeded by its position, so a retried task produces
    the same split. Nodes are redistributed across the cluster every few levels.
    """

    def split_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("source_no")
        first_shard, shard_count, *ranges = (
            node[name].to_numpy() for name in _NODE_COLUMNS
        )
        splits = _split(
            int(first_shard[0]), int(shard_count[0]), *ranges, seed, _LEVELS_PER_STAGE
        )
        return pa.table(list(np.hstack(list(splits))), names=_NODE_COLUMNS)

    register_pickle_by_value()
    root = quotas.withColumns(
        {"first_shard": lit(0), "shards": lit(num_shards), "first_draw": lit(0)}
    )
    nodes = root.select([col(name).cast("long") for name in _NODE_COLUMNS])
    for _ in range(0, (num_shards - 1).bit_length(), _LEVELS_PER_STAGE):
        nodes = nodes.groupBy("first_shard").applyInArrow(split_node, nodes.schema)
    return nodes.withColumnRenamed("first_shard", "shard").drop("shards")


def sample_multivariate_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per category.

    NumPy's sampler rejects populations of a billion items or more. This one takes a Bernoulli
    sample, then adds or removes a few uniformly chosen items to reach the exact size. Every step
    treats all items alike, so all subsets of the requested size are equally likely.
    """
    sampled = rng.binomial(counts, sample_size / max(int(counts.sum()), 1))
    excess = int(sampled.sum()) - sample_size
    pool = sampled if excess > 0 else counts - sampled
    indices = rng.choice(int(pool.sum()), abs(excess), replace=False)
    delta = np.bincount(
        np.searchsorted(pool.cumsum(), indices, "right"), minlength=len(counts)
    )
    return sampled - np.sign(excess) * delta


def _split(
    first_shard: int,
    num_shards: int,
    sources: np.ndarray,
    offsets: np.ndarray,
    draws: np.ndarray,
    seed: int,
    levels: int,
) -> Iterator[np.ndarray]:
    if num_shards == 1 or levels == 0:
        node = np.stack(
            np.broadcast_arrays(first_shard, num_shards, sources, offsets, draws)
        )
        yield node[:, draws > 0]
        return
    half = num_shards // 2
    rng = np.random.default_rng([seed, first_shard, num_shards])
    left = sample_multivariate_hypergeometric(
        draws, int(draws.sum()) * half // num_shards, rng
    )
    yield from _split(first_shard, half, sources, offsets, left, seed, levels - 1)
    yield from _split(
        first_shard + half,
        num_shards - half,
        sources,
        offsets + left,
        draws - left,
        seed,
        levels - 1,
    )


def _source_key(source: Column) -> Column:
    """Return a non-null key that sorts like `source`, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _sampling_key_columns(seed: int) -> list[Column]:
    sampling_hash = xxhash64(lit(seed), "doc_id", "text")
    return [_source_key(col("source")).alias("source_key"), sampling_hash.alias("lot")]


def _with_block(df: DataFrame, sources: LookupTable) -> DataFrame:
    return sources.join(df, "lot").withColumn("block", pmod("lot", "blocks"))


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    source_index = row_number().over(Window.orderBy("source_key")) - 1
    if isinstance(weights, Mapping):
        keys = array([_source_key(lit(source)) for source in weights])
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        weight = zeroifnull(weight_map[col("source_key")])
    else:
        weight = lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    return sources.withColumn("source_no", source_index).withColumn("weight", weight)


def _with_target(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` by closed-form water-filling. Expects one row per source.

    Sources reach their caps in order of cap per unit weight. Assuming that a prefix of them is
    capped gives the words per unit weight left for the rest; the true level is the maximum over
    all prefixes.
    """
    cap = col("source_size") * float(max_epochs)
    window = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source_no")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    remaining_words = volume * F.sum("source_size").over(all_rows) - zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding)
    )
    allocation = zeroifnull(F.max("level").over(all_rows)) * col("weight")
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    return levels.withColumn("target", least(cap, allocation)).drop("level", "weight")


def _permuted_blocks(sizes: DataFrame, epochs: int, seed: int) -> DataFrame:
    """Permute each source's blocks per epoch, adding position `draw` and remaining budget `room`.

    Running sums are computed per slice of the permutation, so a task processes only about the
    square root of a source's block count.
    """
    blocks = (
        sizes.groupBy("source_no", "target", "blocks", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .withColumn("turn", xxhash64(lit(seed), "source_no", "epoch", "block"))
        .withColumn("slice", pmod("turn", F.ceil(sqrt("blocks"))))
    )
    slice_keys = ["source_no", "epoch", "slice"]
    slices = blocks.groupBy(slice_keys).agg(
        F.sum("words").alias("words"), count("*").alias("n")
    )
    slice_offsets = slices.select(
        *slice_keys,
        _exclusive_running_sum(col("words"), ["source_no"], ["epoch", "slice"]).alias(
            "first_word"
        ),
        _exclusive_running_sum(col("n"), ["source_no"], ["epoch", "slice"]).alias(
            "first_draw"
        ),
    )
    word_offset = col("first_word") + _exclusive_running_sum(
        col("words"), slice_keys, ["turn", "block"]
    )
    draw = col("first_draw") + _exclusive_running_sum(
        lit(1), slice_keys, ["turn", "block"]
    )
    budget = (col("target") - word_offset).alias("room")
    return blocks.join(slice_offsets, slice_keys).select(
        "source_no", "epoch", draw.alias("draw"), "block", "words", budget
    )


def _filter_within_quota(blocks: DataFrame) -> DataFrame:
    """Return the blocks within each source's word budget, plus the best fit for the remainder.

    The final block may be any remaining block of that epoch, so one long document cannot push a
    small source far from its target.
    """
    budget, words = col("room"), col("words")
    gaps = blocks.filter((budget > 0) & (budget < words)).select(
        "source_no", "epoch", col("draw").alias("last_draw"), budget.alias("gap")
    )
    fit_error = F.abs(words - col("gap"))
    final_blocks = (
        LookupTable(gaps, ["source_no", "epoch"])
        .join(blocks, spread_by="block")
        .filter((col("draw") >= col("last_draw")) & (fit_error < col("gap")))
        .groupBy("source_no", "last_draw")
        .agg(min_by(struct("block", "words"), struct(fit_error, "draw")).alias("best"))
    )
    within_budget = blocks.filter((budget > 0) & (words <= budget)).select(
        "source_no", "draw", "block", words
    )
    return within_budget.union(final_blocks.select("source_no", "last_draw", "best.*"))


def _exclusive_running_sum(
    value: Column, partition_by: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value).over(window))
