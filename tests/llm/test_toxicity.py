"""Test the toxicity classifier on held-out texts. Invented words stand in for toxic terms."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crosstick.frames import derive
from crosstick.llm import queries, toxicity
from crosstick.llm.scratch import scratch
from crosstick.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from crosstick.session import configured
from tests.builders import make_df
from tests.comparing import assert_rows_equal, get_query_plan
from tests.counting import counted
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SUFFIXES = ["", "s", "y", "ish", "ed"]
LABELLED_DOCS = [
    (n, generate_text(n, 40) + (f" quaxjow{SUFFIXES[n % 5]}" if n % 4 == 0 else ""))
    for n in range(160)
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    edge_case_labels = [
        (None, 1),
        (-1, 0),
        (-2, None),
        (-4, 7),
        (-6, 0),
        (-6, 0),
        (-7, 0),
        (-7, 1),
        (999, 1),
    ]
    labels_df = make_labels_df(
        spark, [*edge_case_labels, *((n, int(n % 4 == 0)) for n, _ in LABELLED_DOCS)]
    )
    return ToxicityModel.fit(
        make_documents_df(spark, [*EDGE_CASE_DOCS, *LABELLED_DOCS]), labels_df
    )


def test_detects_unseen_spellings_at_any_position(spark, model):
    long_text = generate_text(1_002, 400_000)
    toxic_docs = [
        (1, generate_text(1_001, 60) + " QUAXJOWNESS!"),
        (2, long_text + "\nquaxjowing" * 4_000),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            (-8, generate_text(1_003, 60)),
            (-9, f"{long_text} quaxjow"),
            *toxic_docs,
        ],
    )

    scores_df = score_toxicity(docs_df, model)
    filtered_df = drop_toxic(docs_df, model)

    assert_rows_equal(scores_df.where("predicted = 1").select("doc_id"), [(1,), (2,)])
    assert scores_df.where("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert_rows_equal(filtered_df, docs_df.where("doc_id IS NULL OR doc_id < 0"))
    assert "Exchange" not in get_query_plan(filtered_df)


def test_score_is_independent_of_adjacent_rows(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "qu"), (2, "axjow"), (1, "qu"), (3, ""), (3, None)]
    ).coalesce(1)

    assert score_toxicity(docs_df, model).distinct().count() == 3


@pytest.mark.parametrize("stretch", [1, 5, 64, 10_000])
def test_counts_ngrams_across_chunk_boundaries(monkeypatch, stretch):
    def hash_to_bucket(ngram: str) -> int:
        state = 0
        for char in ngram:
            state = (
                (state ^ state >> 15 ^ max(ord(char), 32))
                * int(toxicity._HASH_FACTOR)
                % 2**32
            )
        return state >> (32 - toxicity._BUCKET_BITS)

    texts = ["", "a", None, "Ab\tab ab ab 漢字 😀", generate_text(1, 30), ""]
    ngram_sizes = (2, 4)
    expected = [
        Counter(
            hash_to_bucket(padded[i : i + size])
            for size in ngram_sizes
            for i in range(len(padded) - size + 1)
        )
        for padded in (f" {(text or '').lower()} " for text in texts)
    ]
    selected_buckets = sorted(set().union(*expected))[::2]
    extractor = toxicity._FeatureExtractor(ngram_sizes, np.array(selected_buckets))
    text_array = pa.array(texts)
    counts = np.array(
        [[doc_counts[bucket] for bucket in selected_buckets] for doc_counts in expected]
    )
    monkeypatch.setattr(toxicity, "_STRETCH", stretch)

    assert [
        list(buckets)
        for _, buckets in toxicity._distinct_ngram_buckets(text_array, ngram_sizes)
    ] == list(map(sorted, expected))
    assert np.array_equal(
        extractor.densities(text_array), [*counts.nonzero(), counts[counts > 0]]
    )


@pytest.mark.parametrize(
    ("colliding", "max_broadcast"), [(False, 100), (True, 100), (False, 0)]
)
def test_deduplicates_examples_by_text_and_label(
    spark, monkeypatch, colliding, max_broadcast
):
    rows = [
        *((text, label) for _, text in EDGE_CASE_DOCS for label in (0.0, 1.0, 1.0)),
        *[("a crowd", 0.0)] * 50,
    ]
    examples_df = make_df(spark, "text string, label double", rows)
    if colliding:
        monkeypatch.setattr(
            toxicity,
            "derive",
            lambda df, **exprs: derive(df, **exprs | {"hash": "hash(text) % 2"}),
        )

    with scratch(spark, "examples") as stage:
        assert_rows_equal(
            toxicity._deduplicate_examples(examples_df, stage, max_broadcast).drop(
                "n_bytes"
            ),
            set(rows),
        )


def test_unique_texts_are_not_shuffled(spark):
    texts = [generate_text(n, 2_000) for n in range(40)]
    docs_df = make_documents_df(spark, enumerate([*texts, texts[0]]))
    labels_df = make_labels_df(spark, [(n, 0) for n in range(41)])

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), counted(
        spark
    ) as metrics:
        model = ToxicityModel.fit(docs_df, labels_df)

    assert model.intercept == pytest.approx(-np.log(len(texts) + 1))
    assert metrics.bytes_shuffled < sum(map(len, texts)) / 10


@pytest.mark.parametrize("tasks", [1, 5])
def test_aggregates_counts_exactly_across_partitions(spark, tasks):
    rows = [
        *((text, 0.0) for _, text in EDGE_CASE_DOCS),
        *((text, float(n % 4 == 0)) for n, text in LABELLED_DOCS),
    ] * 3
    texts, labels = zip(*rows, strict=True)
    n_non_toxic = labels.count(0)
    n_toxic = labels.count(1)
    ngram_sizes = (2, 4)
    row_buckets = toxicity._distinct_ngram_buckets(pa.array(texts), ngram_sizes)
    doc_freqs = Counter(
        (bucket, labels[row_index])
        for row_index, buckets in row_buckets
        for bucket in buckets
    )
    observed_buckets = np.unique([bucket for bucket, _ in doc_freqs])
    counts_by_label = np.array(
        [[doc_freqs[bucket, 0], doc_freqs[bucket, 1]] for bucket in observed_buckets]
    )
    expected_ratios, g_stats = toxicity._association_stats(
        counts_by_label, np.array([n_non_toxic, n_toxic])
    )
    examples_df = make_df(spark, "text string, label double", rows).repartition(tasks)

    buckets, ratios = toxicity._log_count_ratios(
        examples_df, ngram_sizes, n_toxic, n_non_toxic, len(observed_buckets)
    )

    assert (
        len(buckets)
        and np.array_equal(buckets, observed_buckets[g_stats > 10.83])
        and np.array_equal(ratios, expected_ratios[g_stats > 10.83])
    )


def test_avoids_shuffling_one_count_per_ngram(spark):
    texts = [generate_text(n, 4_000) for n in range(100)]
    ngram_sizes = (4, 6, 8)
    examples_df = make_df(
        spark,
        "text string, label double",
        [(text, float(n == 0)) for n, text in enumerate(texts)],
    )
    observed_buckets = np.unique(
        np.concatenate(
            [
                buckets
                for _, buckets in toxicity._distinct_ngram_buckets(
                    pa.array(texts), ngram_sizes
                )
            ]
        )
    )

    with counted(spark) as metrics:
        toxicity._log_count_ratios(
            examples_df.coalesce(1), ngram_sizes, 1, len(texts) - 1, 10
        )

    assert 0 < metrics.bytes_shuffled < 3 * len(observed_buckets)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    model = ToxicityModel.fit(
        make_documents_df(spark, LABELLED_DOCS), make_labels_df(spark, labels)
    )

    assert_rows_equal(
        score_toxicity(
            make_documents_df(spark, LABELLED_DOCS[:1]), model, threshold=0.5
        ),
        [(0, score, int(score == 0.5))],
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")

    held_out_pdf = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )

    assert (
        held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.7
        and held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.02
    )
