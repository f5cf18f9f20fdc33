"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Candidates get an extra dimension that equalizes their norms, so maximizing the inner product amounts to
minimizing distance on a sphere. Queries and candidates are partitioned into cells by nearest pivot.
Per-cell summaries bound the distance from each query to its nearest neighbours. A candidate is replicated
only to the cell groups where it could be a neighbour, and each group is searched exactly in bounded blocks.

Only pivots and summaries are collected to the driver; their size depends on ``n_pivots``, ``k`` and
the number of dimensions. They affect performance but never the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from crosstick.llm.arrays import to_list_array, lengths_to_offsets, list_offsets, owners
from crosstick.llm.batches import map_batches
from crosstick.llm.scratch import materialize
from crosstick.session import empty_dataframe

# Distances are on the unit sphere. Bounds include a tolerance far larger than any rounding error.
_SLACK, _ANYWHERE = 1e-5, 4.0
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_QUERIES_PER_BATCH = 256


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each element of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if the embedding is null or contains a null or non-finite element.
    """
    is_finite = "forall(embedding, x -> abs(CAST(x AS double)) < CAST('inf' AS double))"
    vector_expr = (
        f"transform(embedding, x -> floor({scale} * CAST(x AS double))) AS vector"
    )
    return embeddings.filter(is_finite).selectExpr(
        "CAST(vec_id AS long) AS vec_id", vector_expr
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties
    go to the smaller id. Rows with any null are dropped, and duplicate ids keep only their smallest
    vector. Shorter vectors are zero-padded. Scores that overflow are clamped to the int64 range.
    If either input is empty, the result is empty.
    """
    queries = _clean_vectors(queries)
    candidates = materialize(_clean_vectors(candidates), "candidates")
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + pow(x, 2))"
    dims, max_norm = candidates.selectExpr(
        "max(size(vector))", f"sqrt(max({squared_norm}))"
    ).first()
    if dims is None:
        return empty_dataframe(candidates.sparkSession, _RESULT_SCHEMA)

    sphere = _SphereTransform(dims, max_norm or 1.0)
    pivots = sphere.candidates(
        _collect_vectors(
            candidates.orderBy(xxhash64("vec_id"), "vec_id").limit(n_pivots)
        )
    )
    cell_stats, representatives = _summarize_candidates(
        candidates, sphere, pivots, k + 1
    )
    queries = materialize(
        _assign_query_cells(queries, sphere, pivots, representatives, k + 1), "queries"
    )
    groups = _Groups.plan(queries, cell_stats, pivots, block_rows)

    def assign_groups(batch: pa.RecordBatch):
        group_mask = groups.needing(sphere.candidates(batch["vector"]))
        return (
            batch["vec_id"],
            batch["vector"],
            to_list_array(
                np.nonzero(group_mask)[1], lengths_to_offsets(group_mask.sum(axis=1))
            ),
        )

    grouped_candidates = map_batches(
        candidates, assign_groups, "vec_id long, vector array<long>, groups array<long>"
    )
    grouped_candidates = grouped_candidates.select(
        "vec_id", "vector", explode("groups").alias("group")
    )
    grouped_queries = queries.select(
        "vec_id", "vector", _look_up(groups.of_cell, "cell").alias("group")
    )
    grouped_queries = _replicate_blocks(
        grouped_queries,
        ("query_block", groups.query_blocks),
        ("data_block", groups.data_blocks),
    )
    grouped_candidates = _replicate_blocks(
        grouped_candidates,
        ("data_block", groups.data_blocks),
        ("query_block", groups.query_blocks),
    )

    matches = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda query_block, candidate_block: _block_top_k(
            query_block, candidate_block, dims, k
        ),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _SphereTransform:
    """Transforms vectors so that ranking candidates by distance matches ranking them by inner product."""

    dims: int
    longest: float

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.dims) / self.longest
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.dims).astype(float)
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        return np.column_stack([points, np.zeros(len(points))])


@dataclass(frozen=True)
class _Groups:
    """Groups of nearby query cells, with per-cell pruning bounds. Cells without queries have negative bounds.

    Every top-k neighbour is within ``theta`` of its query and within ``reach`` of the query's pivot.
    """

    pivots: np.ndarray
    theta: np.ndarray
    reach: np.ndarray
    of_cell: np.ndarray
    query_blocks: np.ndarray
    data_blocks: np.ndarray

    @classmethod
    def plan(
        cls,
        queries: DataFrame,
        cell_stats: np.ndarray,
        pivots: np.ndarray,
        block_rows: int,
    ) -> "_Groups":
        n_queries, theta, reach = _aggregate_by_cell(
            queries, len(pivots), F.max("theta"), F.max("reach")
        )
        theta, reach = (
            np.where(n_queries > 0, bound + _SLACK, -_ANYWHERE)
            for bound in (theta, reach)
        )
        pivot_distances = _pairwise_distances(pivots, pivots)

        cell_to_group = np.zeros(len(pivots), np.int64)
        group_sizes = [0]
        unassigned, cell = n_queries > 0, 0
        while unassigned.any():
            cell = np.where(unassigned, pivot_distances[cell], np.inf).argmin()
            if group_sizes[-1] and group_sizes[-1] + n_queries[cell] > block_rows:
                group_sizes.append(0)
            cell_to_group[cell], unassigned[cell] = len(group_sizes) - 1, False
            group_sizes[-1] += n_queries[cell]

        n_candidates, radius = cell_stats
        in_reach = pivot_distances - radius <= reach[:, None]
        max_candidates = [
            n_candidates[in_reach[cell_to_group == group].any(axis=0)].sum()
            for group in range(len(group_sizes))
        ]
        block_counts = (
            np.maximum(np.ceil(np.divide(n_rows, block_rows)), 1).astype(np.int64)
            for n_rows in (group_sizes, max_candidates)
        )
        return cls(pivots, theta, reach, cell_to_group, *block_counts)

    def needing(self, points: np.ndarray) -> np.ndarray:
        """Return a candidate-by-group mask: true if within a member cell's ``reach`` and within ``theta`` of the separating hyperplane."""
        distances = _pairwise_distances(points, self.pivots)
        pivot_distances = _pairwise_distances(self.pivots, self.pivots)[
            distances.argmin(axis=1)
        ]
        sq_distance_diff = distances**2 - distances.min(axis=1, keepdims=True) ** 2
        cell_mask = (distances <= self.reach) & (
            sq_distance_diff <= 2 * pivot_distances * self.theta + _SLACK
        )
        membership = self.of_cell[:, None] == np.arange(len(self.query_blocks))
        return cell_mask.astype(np.float32) @ membership.astype(np.float32) > 0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    typed = non_null.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _summarize_candidates(
    candidates: DataFrame,
    sphere: _SphereTransform,
    pivots: np.ndarray,
    n_representatives: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's size and radius, and its representatives: the cell's points nearest to its pivot."""

    def summarize_batch(batch: pa.RecordBatch):
        distances = _pairwise_distances(sphere.candidates(batch["vector"]), pivots)
        cell = distances.argmin(axis=1)
        distance = distances.min(axis=1)
        order = np.lexsort((distance, cell))
        offsets = np.searchsorted(cell[order], np.arange(len(pivots) + 1))
        rank = np.arange(len(order)) - offsets[cell[order]]
        rows = order[rank < n_representatives]
        rank = rank[rank < n_representatives]
        size = np.diff(offsets)[cell[rows]] * (rank == 0)
        radius = distance[order[offsets[cell[rows] + 1] - 1]]
        return cell[rows], size, radius, distance[rows], batch["vector"].take(rows)

    schema = "cell long, size long, radius double, distance double, vector array<long>"
    partial_stats = materialize(
        map_batches(candidates, summarize_batch, schema), "cells"
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    representatives = _collect_vectors(
        partial_stats.withColumn("place", rank).filter(
            col("place") <= n_representatives
        )
    )
    return _aggregate_by_cell(
        partial_stats, len(pivots), F.sum("size"), F.max("radius")
    )[1:], sphere.candidates(representatives)


def _assign_query_cells(
    queries: DataFrame,
    sphere: _SphereTransform,
    pivots: np.ndarray,
    representatives: np.ndarray,
    n: int,
) -> DataFrame:
    """Add each query's cell and distance bounds from its ``n`` nearest representatives. ``n`` must allow for a self-match."""

    def assign_cells(batch: pa.RecordBatch):
        points = sphere.queries(batch["vector"])
        distances = _pairwise_distances(points, pivots)
        theta = np.full(len(points), _ANYWHERE)
        if len(representatives) >= n:
            theta = np.partition(_pairwise_distances(points, representatives), n - 1)[
                :, n - 1
            ]
        return (
            batch["vec_id"],
            batch["vector"],
            distances.argmin(axis=1),
            theta,
            distances.min(axis=1) + theta,
        )

    def rebatch(batches):
        return (
            batch[start : start + _QUERIES_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _QUERIES_PER_BATCH)
        )

    return map_batches(
        queries,
        assign_cells,
        "vec_id long, vector array<long>, cell long, theta double, reach double",
        rebatch,
    )


def _replicate_blocks(
    df: DataFrame, this_side: tuple[str, np.ndarray], other_side: tuple[str, np.ndarray]
):
    """Hash each row to a block on its side of the join, replicate it for each block on the other, and group by block pair."""
    block = pmod(xxhash64("vec_id"), _look_up(this_side[1], "group"))
    other_blocks = sequence(lit(0).cast("long"), _look_up(other_side[1], "group") - 1)
    replicated = df.select(
        "*", block.alias(this_side[0]), explode(other_blocks).alias(other_side[0])
    )
    return replicated.groupBy("group", "query_block", "data_block")


def _block_top_k(
    queries: pa.Table, candidates: pa.Table, dims: int, k: int
) -> pa.Table:
    """Select each query's top ``k + 1`` candidates within one block pair, then drop self-matches."""
    candidates = candidates.sort_by("vec_id")
    query_ids, candidate_ids = (
        side["vec_id"].to_numpy() for side in (queries, candidates)
    )
    left, right = (
        _to_matrix(side["vector"].combine_chunks(), dims)
        for side in (queries, candidates)
    )
    score_bound = dims * np.prod(
        [np.abs(side.astype(float)).max(initial=0) for side in (left, right)]
    )
    exact_dtype = float if score_bound < 2**53 else object
    right, limits = right.astype(exact_dtype).T, np.iinfo(np.int64)

    matches = [np.zeros((3, 0), np.int64)]
    n = min(k + 1, len(candidate_ids))
    for start in range(0, len(left) if n else 0, _QUERIES_PER_BATCH):
        scores = left[start : start + _QUERIES_PER_BATCH].astype(exact_dtype) @ right
        scores = np.clip(scores, limits.min, limits.max).astype(np.int64)
        cutoff = np.partition(scores, -n)[:, [-n]]
        above, tied = scores > cutoff, scores == cutoff
        remaining_slots = n - above.sum(axis=1, keepdims=True)
        query_idx, candidate_idx = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
        matches.append(
            [
                query_ids[start + query_idx],
                candidate_ids[candidate_idx],
                scores[query_idx, candidate_idx],
            ]
        )
    result = np.hstack(matches)
    return pa.table(
        list(result[:, result[0] != result[1]]), names=["query_id", "vec_id", "score"]
    )


def _aggregate_by_cell(df: DataFrame, n_cells: int, *aggregates: Column) -> np.ndarray:
    """Collect the row count and each aggregate as arrays indexed by cell."""
    stats = np.zeros((1 + len(aggregates), n_cells))
    for cell, *values in df.groupBy("cell").agg(count("*"), *aggregates).collect():
        stats[:, cell] = values
    return stats


def _look_up(values: np.ndarray, column: str) -> Column:
    return expr(
        f"CAST(array({', '.join(map(str, values))})[CAST(`{column}` AS int)] AS long)"
    )


def _collect_vectors(df: DataFrame) -> pa.Array:
    return df.select("vector").toArrow()["vector"].combine_chunks()


def _to_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    offsets = list_offsets(vectors)
    row = owners(offsets)
    column = np.arange(len(row)) - offsets[row]
    matrix = np.zeros((len(vectors), dims), np.int64)
    in_bounds = column < dims
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))
