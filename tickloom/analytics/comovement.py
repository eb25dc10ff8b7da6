"""Return correlations between assets: most correlated peers and correlated groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from tickloom.operators.correlation import Tile, daily_return_arrays, map_tiles
from tickloom.operators.graph import find_component_roots, with_component
from tickloom.operators.joins import LookupTable
from tickloom.operators.series import window_returns
from tickloom.schemas import DOUBLE, LONG, STRING, record
from tickloom.scratch import materialize, scratch_scope

# Correlations equal to this many decimals are tied, so floating-point noise does not affect ranks.
_RANKING_DECIMALS = 9


def closest_peers(ticks: DataFrame, places: int = 5, **tiling: int) -> DataFrame:
    """Return the top `places` peers for each asset, ranked by correlation of returns.

    Each task maintains a running top-k per asset across its tiles and emits only those rows.
    `tiling` is forwarded to `map_tiles`.
    """

    def select_top_peers(ids: pa.Array, tiles: Iterator[Tile]) -> list:
        # Per asset and rank: the peer index, the shared window count and the correlation.
        top_k = np.full((3, len(ids), places), np.nan)
        for tile in tiles:
            candidates = np.concatenate(
                [top_k[:, tile.assets], _top_k_in_tile(tile, places)], axis=2
            )
            order = np.lexsort([candidates[0], -candidates[2].round(_RANKING_DECIMALS)])
            top_k[:, tile.assets] = np.take_along_axis(
                candidates, order[None, :, :places], axis=2
            )
        assets, ranks = np.nonzero(~np.isnan(top_k[2]))
        peers, shared_counts, correlation = top_k[:, assets, ranks]
        id_columns = [ids.take(assets), ids.take(peers.astype(int))]
        return [
            *id_columns,
            shared_counts.astype(np.int64),
            correlation,
            correlation.round(_RANKING_DECIMALS),
        ]

    schema = record(
        id=STRING, peer_id=STRING, shared_count=LONG, correlation=DOUBLE, score=DOUBLE
    )
    return_arrays = daily_return_arrays(window_returns(ticks))
    rank_window = Window.partitionBy("id").orderBy(desc("score"), "peer_id")
    return (
        map_tiles(return_arrays, select_top_peers, schema, **tiling)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("id", "place", "peer_id", "shared_count", "correlation")
    )


def _top_k_in_tile(tile: Tile, places: int) -> np.ndarray:
    """Select each asset's top peers in a tile by repeated argmax, far cheaper than sorting rows."""
    scores = np.nan_to_num(tile.correlation.round(_RANKING_DECIMALS), nan=-2.0)
    rows, candidates = np.arange(len(scores)), []
    for _ in range(min(places, len(tile.peers))):
        max_index = rows, scores.argmax(axis=1)
        candidates.append(
            [
                tile.peers[max_index[1]],
                tile.shared[max_index],
                tile.correlation[max_index],
            ]
        )
        scores[max_index] = -np.inf
    return np.reshape(candidates, (len(candidates), 3, len(rows))).transpose(1, 2, 0)


def correlated_groups(
    ticks: DataFrame, threshold: float = 0.7, **tiling: int
) -> DataFrame:
    """Group assets into connected components, with an edge where correlation >= `threshold`.

    In a highly correlated market, nearly every pair has an edge. Each task therefore emits only
    each asset's edge count and a single edge that preserves its connectivity.
    """

    def summarize_edges(ids: pa.Array, tiles: Iterator[Tile]) -> list:
        roots = np.arange(len(ids))
        degrees = np.zeros(len(ids), np.int64)
        for tile in tiles:
            rows, columns = np.nonzero(tile.correlation >= threshold)
            degrees[tile.assets] += np.bincount(rows, minlength=len(tile.assets))
            endpoints = roots[tile.assets[rows]], roots[tile.peers[columns]]
            roots = find_component_roots(len(ids), *endpoints)[roots]
        connected = np.flatnonzero(degrees)
        return [ids.take(connected), ids.take(roots[connected]), degrees[connected]]

    with scratch_scope() as keep:
        return_arrays = daily_return_arrays(window_returns(ticks))
        schema = record(a=STRING, b=STRING, links=LONG)
        edges = materialize(map_tiles(return_arrays, summarize_edges, schema, **tiling))
        partial_degrees = return_arrays.select("id", lit(0).alias("links")).union(
            edges.select("a", "links")
        )
        vertices = partial_degrees.groupBy("id").agg(F.sum("links").alias("link_count"))
        members = keep(with_component(vertices, "id", edges))
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    grouped = LookupTable(groups, ["component"]).join(members, spread_by="id")
    return grouped.select("id", "group_id", "group_size", "link_count")
