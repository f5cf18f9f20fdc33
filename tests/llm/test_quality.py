"""Test quality metrics against a pure Python reference, and the label model against votes of known accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from crosstick.llm import quality, queries
from crosstick.llm.label_model import BAD, LabelModel
from tests.builders import make_df
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    split_words,
)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_edge_case_counts_match_reference(spark):
    half_repeated = " ".join(["a b c"] * 10 + [f"w{n}" for n in range(30)])
    texts = [
        "a\n a\na\n\n \n \na\r\na",
        "x x x x",
        "<b>$5 & #1</b>",
        half_repeated,
        f"a b c {half_repeated}",
        generate_text(1, 49),
        generate_text(2, 50),
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate([*texts, generate_text(3, 400_000)])]

    scores_df = quality.score_quality(make_documents_df(spark, rows))

    assert_rows_equal(
        scores_df.drop("kept", "quality", "votes"),
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows],
    )
    assert scores_df.where(
        "kept AND base_failed OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()
    assert quality.score_quality(make_documents_df(spark, [])).collect() == []
    assert quality.filter_by_quality(make_documents_df(spark, [])).collect() == []


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)

    model = LabelModel.fit(
        make_df(spark, "votes array<byte>", [(row,) for row in votes.tolist()]), 5
    )

    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracies] * 2, abs=0.025
    )
    # One accurate labeling function outweighs two weak ones.
    assert (
        spark.range(1).select(model.probability_good(lit([-1, 0, 0, 1, 1]))).first()[0]
        < 0.3
    )


def test_filter_drops_low_quality_documents_and_tolerates_one_failed_rule(spark):
    good_texts = [generate_text(seed, 200) for seed in range(60)] + [
        "Note\n" * 9 + generate_text(60, 300)
    ]
    bad_texts = [
        separator.join(split_words(generate_text(seed, 200)))
        for seed in range(4)
        for separator in ("### ", " | ")
    ]
    bad_texts += [
        "!! ".join(split_words(generate_text(seed, 200))).upper() for seed in range(4)
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCS, *enumerate(good_texts + bad_texts)]
    )

    filtered_df = quality.filter_by_quality(docs_df)
    scores_df = quality.score_quality(docs_df)

    assert_rows_equal(filtered_df, docs_df.where("doc_id BETWEEN 0 AND 60"))
    assert_rows_equal(
        scores_df.where("kept").select("doc_id"), filtered_df.select("doc_id")
    )
    assert scores_df.where("doc_id = 60").first().votes.count(BAD) == 1
    assert get_query_plan(filtered_df).count(
        "run("
    ) == 1 and "Exchange" not in get_query_plan(filtered_df)


def test_predictions_match_sample_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )

    scores_pdf = (
        queries.quality_verdicts(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )

    assert (
        scores_pdf[scores_pdf.good].kept.mean() > 0.99
        and scores_pdf[~scores_pdf.good].kept.mean() < 0.05
    )
