"""Distributed connected components for graphs that may not fit in a single task."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, min_by

from crosstick.llm.arrays import mix64
from crosstick.llm.batches import Batches, map_batches
from crosstick.llm.scratch import Stage


def connected_components(
    edges: DataFrame, stage: Stage, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``a, b``. A component's id is its smallest node.

    At each level, tasks contract their partition of the edges to stars, and each node is assigned to its
    lowest-ranked star centre. Only centres that share a node continue to the next level. The first level
    ranks nodes by id. Later levels rank them pseudorandomly, keeping the number of levels logarithmic even
    for long chains. No task needs to load a whole component.
    """
    edges, levels = stage(edges), []
    while (n_edges := edges.count()) or not levels:
        partitioned_edges = (edges.distinct() if levels else edges).coalesce(
            n_edges // edges_per_task + 1
        )
        aggregates = min_by("centre", "rank").alias("component"), collect_set(
            "centre"
        ).alias("centres")
        levels.append(
            stage(
                _contract_to_stars(partitioned_edges, len(levels), edges_per_task)
                .groupBy("node")
                .agg(*aggregates)
            )
        )
        edges = (
            levels[-1]
            .selectExpr("component AS a", "explode(centres) AS b")
            .filter("a != b")
        )

    def relabel_components(labels: DataFrame, level: DataFrame) -> DataFrame:
        joined = level.join(labels.toDF("component", "name"), "component", "left")
        return stage(
            joined.selectExpr("node", "coalesce(name, component) AS component")
        )

    first_level, *later_levels = (level.select("node", "component") for level in levels)
    if not later_levels:
        return first_level
    centres = reduce(relabel_components, reversed(later_levels))
    return reduce(
        relabel_components,
        [centres, first_level],
        stage(centres.groupBy("component").min("node")),
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, computed in memory."""
    root = np.arange(n_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
    return root


def _contract_to_stars(edges: DataFrame, level: int, limit: int) -> DataFrame:
    def coalesce_batches(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= limit:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def contract_batch(batch: pa.RecordBatch):
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        endpoint_ranks = (
            mix64(mix64(endpoints) + np.uint64(level)).view(np.int64)
            if level
            else endpoints
        )
        ranks, first_idx, local_ids = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        centre = local_connected_components(*local_ids.reshape(2, -1), len(ranks))
        return endpoints[first_idx], endpoints[first_idx[centre]], ranks[centre]

    return map_batches(
        edges, contract_batch, "node long, centre long, rank long", coalesce_batches
    )
