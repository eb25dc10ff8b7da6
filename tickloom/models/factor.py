"""The common factor of all asset returns, computed as their first principal component."""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, try_divide

from tickloom.functions.expressions import create_empty_df
from tickloom.operators.scans import Batches, key_segments, map_batches
from tickloom.operators.series import MIN_RETURNS, window_returns
from tickloom.schemas import DOUBLE, LONG, STRING, record
from tickloom.scratch import cached, materialize, scratch_scope

_LOADINGS_SCHEMA = record(
    id=STRING, return_count=LONG, loading=DOUBLE, variance_share=DOUBLE
)

# Trial vectors have one entry per window (263,000 a year), regardless of the asset or tick count.
# Long histories use fewer vectors per iteration to keep the broadcast within budget.
_MAX_TRIAL_VECTORS = 24
_BROADCAST_BUDGET_BYTES = 64 * 2**20
# Partial products are aggregated in blocks of this many windows (one day).
_BLOCK_WINDOWS = 720
_MAX_PRODUCTS = 500
# With a 1% gap to the next eigenvalue, this bounds the eigenvector error at 0.0002.
_RESIDUAL_TOLERANCE = 2e-6


def factor_loadings(ticks: DataFrame) -> DataFrame:
    """Return each asset's factor loading and the factor's explained variance ratio.

    The loadings are the leading unit eigenvector of Z Z^T, where Z is the distributed matrix of
    standardised returns (assets by windows). Neither Z Z^T nor Z^T Z is materialised: the solver
    finds the leading eigenvector of Z^T Z from products Z^T (Z V), one scan each, and the
    loadings are Z times that vector, normalised.
    """
    with scratch_scope() as keep, cached(_standardise_returns(ticks)) as z_scores:
        sums = F.sum("z").alias("total"), F.sum(col("z") * col("z")).alias("squares")
        per_window = materialize(z_scores.groupBy("start_ms").agg(*sums))
        size = per_window.count()
        if not size:
            return create_empty_df(ticks.sparkSession, _LOADINGS_SCHEMA)
        # Reserve space for the window timestamps, which are broadcast with the vectors.
        num_vectors = min(_BROADCAST_BUDGET_BYTES // (8 * size) - 1, _MAX_TRIAL_VECTORS)
        if num_vectors < 1:
            raise ValueError(
                f"A vector of {size} windows is too large. Choose a shorter history."
            )

        windows, totals, squares = map(
            np.asarray, per_window.toArrow().sort_by("start_ms").columns
        )
        eigenvalue, factor = leading_eigenpair(
            lambda trial: _multiply_gram_matrix(z_scores, windows, trial),
            size,
            num_vectors,
        )
        sign = -1.0 if totals @ factor < 0 else 1.0
        loadings = _multiply_by_vector(
            z_scores, windows, sign * factor / np.sqrt(eigenvalue)
        )
        return keep(
            loadings.withColumn(
                "variance_share", lit(eigenvalue / float(squares.sum()))
            )
        )


def leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, num_vectors: int
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenpair of a positive semi-definite matrix with a matrix-free solver.

    Uses restarted block Lanczos iteration. When the two largest eigenvalues are close, this
    converges in a few matrix products where power iteration would need hundreds.
    """
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((size, num_vectors))
    ).Q
    image = multiply(basis)
    for _ in range(_MAX_PRODUCTS):
        eigenvalues, rotation = np.linalg.eigh(basis.T @ image)
        eigenvalues = eigenvalues[::-1]
        rotation = rotation[:, ::-1][:, : 4 * num_vectors]
        basis, image = basis @ rotation, image @ rotation
        residuals = (
            image[:, :num_vectors] - basis[:, :num_vectors] * eigenvalues[:num_vectors]
        )
        if np.linalg.norm(residuals[:, 0]) <= _RESIDUAL_TOLERANCE * eigenvalues[0]:
            return float(eigenvalues[0]), basis[:, 0]
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        image = np.hstack([image, multiply(new_vectors)])
    raise ArithmeticError(
        f"The eigenvector has not settled after {_MAX_PRODUCTS} products."
    )


def _standardise_returns(ticks: DataFrame) -> DataFrame:
    """Return the sparse entries of Z, sorted by asset within each partition.

    Assets with too few returns or constant returns are excluded.
    """
    by_asset = Window.partitionBy("id")
    log_return = col("log_return")
    mean = avg(log_return).over(by_asset)
    stddev = stddev_pop(log_return).over(by_asset)
    has_variance = F.min(log_return).over(by_asset) < F.max(log_return).over(by_asset)
    is_eligible = has_variance & (count("*").over(by_asset) >= MIN_RETURNS)
    return (
        window_returns(ticks)
        .withColumns(
            {"z": try_divide(log_return - mean, stddev), "counts": is_eligible}
        )
        .filter("counts")
        .select("id", "start_ms", "z")
        .sortWithinPartitions("id")
    )


def _multiply_gram_matrix(
    z_scores: DataFrame, windows: np.ndarray, trial: np.ndarray
) -> np.ndarray:
    """Compute Z^T (Z `trial`) by summing each partition's partial product block by block."""
    broadcast = z_scores.sparkSession.sparkContext.broadcast((windows, trial))

    def compute_partial_product(batches: Batches) -> Batches:
        window_starts, vectors = broadcast.value
        total = np.zeros_like(vectors)
        for _, counts, columns, z in _iter_asset_batches(batches, window_starts):
            by_asset = np.add.reduceat(
                z[:, None] * vectors[columns], counts.cumsum() - counts
            )
            order = columns.argsort()
            unique_columns, group_starts = np.unique(columns[order], return_index=True)
            terms = z[:, None] * by_asset.repeat(counts, axis=0)
            total[unique_columns] += np.add.reduceat(terms[order], group_starts)
        for offset in range(0, len(total), _BLOCK_WINDOWS):
            if (block := total[offset : offset + _BLOCK_WINDOWS]).any():
                yield pa.record_batch({"first": [offset], "block": [block.ravel()]})

    partials = map_batches(
        z_scores, compute_partial_product, "first long, block array<double>"
    )
    by_block = partials.repartition("first").sortWithinPartitions("first")
    blocks = map_batches(by_block, _sum_blocks, partials.schema).toArrow()
    broadcast.unpersist()
    product = np.zeros(trial.shape)
    for offset, block in zip(blocks["first"].to_pylist(), blocks["block"], strict=True):
        product[offset : offset + _BLOCK_WINDOWS] = np.reshape(
            block.values, (-1, trial.shape[1])
        )
    return product


def _sum_blocks(batches: Batches) -> Batches:
    partial_sums = (
        (
            offset,
            np.reshape(batch["block"][start:stop].flatten(), (stop - start, -1)).sum(
                axis=0
            ),
        )
        for batch in batches
        for (offset,), start, stop in key_segments(batch, ["first"])
    )
    for offset, partials in groupby(partial_sums, key=lambda item: item[0]):
        yield pa.record_batch(
            {"first": [offset], "block": [sum(block for _, block in partials)]}
        )


def _multiply_by_vector(
    z_scores: DataFrame, windows: np.ndarray, vector: np.ndarray
) -> DataFrame:
    broadcast = z_scores.sparkSession.sparkContext.broadcast((windows, vector))

    def multiply(batches: Batches) -> Batches:
        window_starts, weights = broadcast.value
        for ids, counts, columns, z in _iter_asset_batches(batches, window_starts):
            loadings = np.add.reduceat(z * weights[columns], counts.cumsum() - counts)
            yield pa.record_batch(
                {"id": ids, "return_count": counts, "loading": loadings}
            )

    return map_batches(z_scores, multiply, _LOADINGS_SCHEMA[:3])


def _iter_asset_batches(
    batches: Batches, windows: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (ids, entry counts, column indices, values) for batches of complete assets."""

    def unpack(chunks: list[pa.RecordBatch]) -> tuple:
        rows = pa.concat_batches(chunks)
        ids, counts = pc.value_counts(rows["id"]).flatten()
        return (
            ids,
            counts.to_numpy(),
            windows.searchsorted(rows["start_ms"]),
            rows["z"].to_numpy(),
        )

    buffer = []
    for batch in batches:
        last_asset_offset = batch["id"].index(batch["id"][-1]).as_py()
        if last_asset_offset:
            yield unpack([*buffer, batch[:last_asset_offset]])
            buffer = []
        buffer.append(batch[last_asset_offset:])
    if buffer:
        yield unpack(buffer)
