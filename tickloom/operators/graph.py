"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tickloom.operators.joins import salted_join
from tickloom.operators.scans import Batches, map_batches
from tickloom.scratch import IterationCheckpointer, materialize, scratch_scope

EDGES_PER_TASK = 250_000
_EDGE_COLUMNS = ("a", "b")


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for each node connected to another by `edges` (`a`, `b`).

    Each iteration relabels every node with the lowest-hash member of its neighbourhood and drops
    the resulting self-loops. The graph shrinks by a constant factor on average, so even a long
    path takes a logarithmic number of iterations, and a task never holds more than about
    `links_per_task` edges. The node chosen as a component's label is arbitrary.
    """
    with scratch_scope() as keep:
        checkpointer = IterationCheckpointer()
        label_maps = []
        edges = checkpointer.advance(_canonicalise_edges(edges))
        while edge_count := edges.count():
            seed = len(label_maps)
            coalesced = edges.coalesce(ceil(edge_count / links_per_task))
            stars = checkpointer.advance(
                _to_star_edges(coalesced, seed, links_per_task)
            )
            label_maps.append(materialize(_min_hash_neighbour(stars, seed)))
            edges = checkpointer.advance(
                _canonicalise_edges(_contract_edges(stars, label_maps[-1]))
            )

        labels = label_maps.pop() if label_maps else edges.toDF("node", "component")
        for label_map in reversed(label_maps):
            labels = _relabel_nodes(label_map, "component", labels, spread_by="node")
        return keep(labels)


def with_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add each node's connected `component` label. Isolated nodes use their own key."""
    labelled = nodes.join(
        connected_components(edges).withColumnRenamed("node", key), key, "left"
    )
    return labelled.select(
        *nodes.columns, coalesce("component", key).alias("component")
    )


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given the edges `a[i]`-`b[i]`."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[a], roots[b]):
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _priority(column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column)


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        least(*_EDGE_COLUMNS).alias("a"), greatest(*_EDGE_COLUMNS).alias("b")
    ).distinct()


def _to_star_edges(edges: DataFrame, seed: int, batch_size: int) -> DataFrame:
    """Convert each batch-local component to a star centred on its lowest-hash node.

    This reduces the number of iterations. In the result, `a` is the leaf and `b` the centre.
    """

    def build_stars(batches: Batches) -> Batches:
        for batch in _coalesce_batches(batches, batch_size):
            endpoints = pa.concat_arrays([batch[col] for col in _EDGE_COLUMNS])
            priorities = np.concatenate(
                [batch[f"{col}_priority"] for col in _EDGE_COLUMNS]
            )
            nodes = endpoints.take(priorities.argsort()).unique()
            a, b = (pc.index_in(batch[col], nodes).to_numpy() for col in _EDGE_COLUMNS)
            centres = find_component_roots(len(nodes), a, b)
            leaves = np.flatnonzero(centres != np.arange(len(nodes)))
            yield pa.record_batch(
                {"a": nodes.take(leaves), "b": nodes.take(centres[leaves])}
            )

    ranked = edges.withColumns(
        {f"{col}_priority": _priority(col, seed) for col in _EDGE_COLUMNS}
    )
    return map_batches(ranked, build_stars, edges.schema)


def _coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(_priority(col, seed), F.col(col).alias("name")) for col in _EDGE_COLUMNS
    ]
    candidates = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _contract_edges(stars: DataFrame, label_map: DataFrame) -> DataFrame:
    """Relabel both endpoints. Only star centres can be skewed, so only their join is salted."""
    relabelled = _relabel_nodes(stars, "b", label_map, spread_by="a")
    return (
        relabelled.join(label_map, F.col("a") == F.col("node"))
        .select("component", "b")
        .toDF(*_EDGE_COLUMNS)
    )


def _relabel_nodes(
    df: DataFrame, column: str, label_map: DataFrame, spread_by: str
) -> DataFrame:
    joined = salted_join(df, label_map.toDF(column, "_new"), [column], spread_by)
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)
