"""Test top-k search against a brute-force reference implementation."""

import math

import numpy as np

from crosstick.llm import definitions, knn_join, queries
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import run_reference_sql, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_knn(query_rows, candidate_rows, k: int) -> list[tuple]:
    expected = []
    for query_id, query in query_rows:
        inner_products = (
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in inner_products
        )[:k]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return expected


def test_clustered_search_is_exact_and_prunes_block_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    plans = []
    original_plan = knn_join._Groups.plan
    centroids = np.vstack([np.eye(4), -np.eye(4)]) * 200
    points = (
        centroids[rng.integers(0, 8, 900)] + rng.integers(-6, 7, (900, 4))
    ).astype(int)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    monkeypatch.setattr(
        knn_join._Groups,
        "plan",
        lambda *args: plans.append(original_plan(*args)) or plans[0],
    )

    actual = knn_join.top_inner_products(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows),
        3,
        40,
        block_rows=40,
    )

    assert_rows_equal(actual, brute_force_knn(rows[::4], rows, 3))
    assert (plans[0].query_blocks * plans[0].data_blocks).sum() < 0.6 * plans[
        0
    ].query_blocks.sum() * 900 / 40


def test_matches_brute_force_with_varying_norms_and_ties(spark):
    rng = np.random.default_rng(6)
    rows = list(
        enumerate(
            (rng.integers(-3, 4, (500, 3)) * rng.integers(1, 9, (500, 1))).tolist()
        )
    )

    actual = knn_join.top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 4, 60, block_rows=50
    )

    assert_rows_equal(actual, brute_force_knn(rows, rows, 4))


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [1]),
        (4, [1, 2, *[0] * 3_000, 5]),
        (5, [2**53 + 1, -3]),
        (6, [-(2**62), 1]),
    ]
    null_or_duplicate_rows = [
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
        (3, [1]),
        (3, [9, 9]),
    ]
    vectors = make_vectors_df(spark, valid_rows + null_or_duplicate_rows)
    empty_df = make_vectors_df(spark, [])

    assert_rows_equal(
        knn_join.top_inner_products(vectors, vectors, k=9),
        brute_force_knn(valid_rows, valid_rows, 9),
    )
    assert knn_join.top_inner_products(empty_df, vectors, k=1).collect() == []
    assert knn_join.top_inner_products(vectors, empty_df, k=1).collect() == []


def test_quantize_rounds_down_and_drops_null_or_non_finite_vectors(spark):
    rows = enumerate(
        [[0.999, -0.001, 3e38], None, [math.nan], [0.0, -math.inf], [None]]
    )

    vectors = knn_join.quantize(
        with_conflicting_columns(
            make_df(spark, "vec_id long, embedding array<float>", rows)
        )
    )

    assert_rows_equal(vectors, [(0, [255, -1, 2**63 - 1])])


def test_sample_results_match_sql_definition(spark, sample_dir):
    assert_rows_equal(
        queries.nearest_vectors(spark, sample_dir),
        run_reference_sql(definitions.NEAREST_VECTORS, sample_dir),
    )
