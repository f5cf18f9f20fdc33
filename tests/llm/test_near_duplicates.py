"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest

from crosstick.llm import definitions, queries
from crosstick.llm.bottom_k import SimilarityConfig
from crosstick.llm.components import connected_components
from crosstick.llm.near_duplicates import (
    _BlockMatcher,
    drop_near_duplicates,
    find_near_duplicates,
)
from crosstick.llm.scratch import scratch
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    run_reference_sql,
    make_documents_df,
    generate_text,
    split_words,
)


def brute_force_near_duplicates(rows, threshold_pct: int) -> list[tuple]:
    def get_shingles(text) -> set:
        words = split_words(text, lower=True)
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets, 2):
        if (
            None not in (id_a, id_b)
            and shingles_a
            and 100 * len(shingles_a & shingles_b)
            >= threshold_pct * len(shingles_a | shingles_b)
        ):
            low, high = sorted((cluster_ids[id_a], cluster_ids[id_b]))
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return [
        (
            key,
            len(shingles),
            cluster_ids[key],
            key is not None and key == cluster_ids[key],
        )
        for key, shingles in shingle_sets
    ]


def mutate_words(text: str, seed: int, n_changes: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"change{rng.randrange(2)}"
    return " ".join(words)


def test_clusters_edge_cases_threshold_ties_and_transitive_matches(spark):
    words = [f"w{i}" for i in range(400)]
    long_text = generate_text(1, 60_000)
    boundary_texts = [
        " ".join(words[:104]),
        " ".join(words[:84]),
        " ".join(words[21:104]),
    ]
    chained_texts = [
        " ".join(words[start : start + 100]) for start in range(300, 200, -10)
    ]
    texts = [
        *boundary_texts,
        *chained_texts,
        "ONE",
        "one\n",
        "ÉTÉ",
        "été",
        "x " * 99,
        "x " * 5,
        long_text,
        mutate_words(long_text, 1, 50),
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(texts),
        (99, "two different texts"),
        (98, "a text without an id"),
    ]

    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows)),
        brute_force_near_duplicates(rows, 80),
    )


def test_finds_all_matches_in_clusters_spanning_many_blocks(spark):
    base_text = generate_text(2, 120)
    passage = generate_text(3, 70)
    texts = [mutate_words(base_text, seed, 1 + seed % 4) for seed in range(150)] + [
        generate_text(4, 50)
    ] * 120
    texts += [
        f"{passage} {generate_text(seed // 2, 6 + seed % 25)}" for seed in range(90)
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))

    clusters_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(threshold=0.85), block_size=12
    )

    assert_rows_equal(clusters_df, brute_force_near_duplicates(rows, 85))


@pytest.mark.parametrize("with_original", [False, True])
def test_avoids_all_pairs_comparison_just_below_threshold(
    spark, monkeypatch, with_original
):
    """The variants have a pairwise similarity of 0.75, and each has a similarity of 0.86 to the template."""
    template = generate_text(5, 124)
    block_row_counts = []
    original_compare = _BlockMatcher._compare
    rows = list(
        enumerate(
            [f"{template} {generate_text(seed, 20)}" for seed in range(100, 400)]
            + [template] * with_original
        )
    )
    monkeypatch.setattr(
        _BlockMatcher,
        "_compare",
        lambda *args: block_row_counts.append(args[1].count())
        or original_compare(*args),
    )

    clusters_df = find_near_duplicates(make_documents_df(spark, rows), block_size=10)

    assert clusters_df.where("kept").count() == (1 if with_original else 300)
    assert sum(block_row_counts) < 5 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_DOCS,
                (2, generate_text(1, 200)),
                (1, mutate_words(generate_text(1, 200), 1, 1)),
            ],
        )
    )

    assert deduplicated_df.columns == make_documents_df(spark, []).columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -7,
        -6,
        -5,
        -4,
        -3,
        -2,
        -1,
        1,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_sketches():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0.05)


def test_finds_connected_components_across_tasks(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(400, 460)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    random.Random(3).shuffle(edges)

    with scratch(spark, "test") as stage:
        labels_pdf = connected_components(
            make_df(spark, "a long, b long", edges), stage, edges_per_task=50
        ).toPandas()

    components = {
        component_id: sorted(nodes)
        for component_id, nodes in labels_pdf.groupby("component").node
    }
    assert components == {
        0: list(range(100)),
        400: [*range(400, 460), 500],
        700: [700, 701],
        800: [800],
    }


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(definitions.NEAR_DUPLICATE_CLASSES, sample_dir)

    assert_rows_equal(queries.near_duplicate_classes(spark, sample_dir), expected)
