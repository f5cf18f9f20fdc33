"""Model tests: check labels and features against brute-force results, and model quality on held-out days."""

import json
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from crosstick.learning import examples, regimes, scoring
from crosstick.plans import research
from crosstick.plans.inputs import Inputs
from tests.builders import TUESDAY_MS, make_df
from tests.comparing import assert_rows_equal, run_sql_definition

HOLDOUT_START_SEC = int(research.HOLDOUT_START.timestamp())


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float(np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2)


def within_cluster_sum_of_squares(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        points[clusters == cluster].var(axis=0).sum() * (clusters == cluster).sum()
        for cluster in set(clusters)
    )


def test_persistence_model_auc_beats_roi_baseline(spark, sample_dir):
    scored_pdf = research.learn_signal_persistence(spark, sample_dir).toPandas()

    assert area_under_roc(scored_pdf.score, scored_pdf.persisted) > area_under_roc(
        scored_pdf.roi_pct, scored_pdf.persisted
    )


def test_persistence_labels_and_model_quality(spark, mixed_dir):
    """The edge-case rows have random prices, so their labels only add noise."""
    spreads = {
        (row["symbol"], row["time_sec"]): row
        for row in run_sql_definition("venue_spreads", mixed_dir).to_pylist()
    }
    labelled = [
        (
            symbol,
            time_sec,
            current["roi_pct"],
            later["roi_pct"] > 0 and later["direction"] == current["direction"],
        )
        for (symbol, time_sec), current in spreads.items()
        if current["roi_pct"] > 0 and (later := spreads.get((symbol, time_sec + 2)))
    ]
    train_positive_rate = np.mean(
        [row[3] for row in labelled if row[1] < HOLDOUT_START_SEC]
    )

    scored_df = research.learn_signal_persistence(spark, mixed_dir)

    assert_rows_equal(
        scored_df.drop("score"),
        [row for row in labelled if row[1] >= HOLDOUT_START_SEC],
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert (
        area_under_roc(scored_pdf.score, scored_pdf.persisted)
        > area_under_roc(scored_pdf.roi_pct, scored_pdf.persisted) - 0.05
    )
    assert ((scored_pdf.score - scored_pdf.persisted) ** 2).mean() < (
        (train_positive_rate - scored_pdf.persisted) ** 2
    ).mean()


def test_features_do_not_leak_future_data(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    cutoff_sec = TUESDAY_MS // 1_000 - 5
    spreads_df = inputs.spreads()
    trades_df = inputs.distinct_trades()
    flipped_future_df = spreads_df.selectExpr(
        "* EXCEPT (gap_bps, forward)",
        f"if(time_sec > {cutoff_sec}, -gap_bps, gap_bps) AS gap_bps",
        f"forward != (time_sec > {cutoff_sec}) AS forward",
    )

    def build_persistence_features(df):
        return (
            examples.build_persistence_examples(df)
            .where(f"time_sec <= {cutoff_sec}")
            .select(*examples.PERSISTENCE_FEATURES)
        )

    def build_confirmation_features(df):
        examples_df = examples.build_confirmation_examples(inputs.opportunities(), df)
        return examples_df.where(f"time_sec <= {cutoff_sec}").select(
            *examples.CONFIRMATION_FEATURES
        )

    assert_rows_equal(
        build_persistence_features(flipped_future_df),
        build_persistence_features(spreads_df),
    )
    assert_rows_equal(
        build_confirmation_features(trades_df.where(f"time_sec <= {cutoff_sec}")),
        build_confirmation_features(trades_df),
    )


@pytest.mark.parametrize("training_rows", [0, 1, 300])
def test_saved_model_reproduces_reported_scores(spark, output, training_rows):
    rng = random.Random(5)
    rows = [
        (time_sec, size := rng.random(), rng.random() < size) for time_sec in range(600)
    ]
    labelled_df = make_df(spark, "time_sec bigint, size double, outcome boolean", rows)

    scored_df = scoring.train_and_score(
        labelled_df, "outcome", ["size"], training_rows, output
    )

    saved_model = PipelineModel.load(f"{output}/model")
    assert_rows_equal(
        scoring.score(saved_model, labelled_df.where(f"time_sec >= {training_rows}")),
        scored_df,
    )
    scored_pdf = scored_df.toPandas()
    report = json.loads(Path(output, "quality.json").read_text())
    assert report["examples"] == 600 - training_rows
    assert report["area_under_roc"] == pytest.approx(
        area_under_roc(scored_pdf.score, scored_pdf.outcome), abs=0.001
    )
    assert report["mean_squared_error"] == pytest.approx(
        ((scored_pdf.score - scored_pdf.outcome) ** 2).mean()
    )


def test_regime_features_and_cluster_quality(spark, mixed_dir):
    metrics_by_minute = defaultdict(list)
    for row in run_sql_definition("venue_spreads", mixed_dir).to_pylist():
        spread_bps = 10_000 * row["binance_spread"] / row["binance_mid"]
        metrics = spread_bps, min(abs(row["gap_bps"]), 100), row["roi_pct"] > 0
        metrics_by_minute[row["symbol"], row["time_sec"] // 60 * 60].append(metrics)
    means = {
        key: np.mean(samples, axis=0)
        for key, samples in metrics_by_minute.items()
        if len(samples) >= 10
    }

    clustered_df = research.learn_market_regimes(spark, mixed_dir)

    assert_rows_equal(
        clustered_df.drop("regime"),
        [(*key, *np.log1p(mean[:2]), mean[2]) for key, mean in means.items()],
    )
    clustered_pdf = clustered_df.toPandas()
    points = clustered_pdf[list(regimes.FEATURES)].to_numpy()
    points, clusters = points / points.std(axis=0), clustered_pdf.regime.to_numpy()
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
        )
        >= 0.95
    )
    gap_quartiles = (
        clustered_pdf.gap_level.to_numpy().argsort().argsort() * 4 // len(clustered_pdf)
    )
    assert within_cluster_sum_of_squares(
        points, clusters
    ) <= within_cluster_sum_of_squares(points, gap_quartiles)


def test_regime_model_is_saved_and_ignores_constant_feature(spark, output):
    corner_points = [
        (x + n / 100, y, 0.5, 2 * x + y)
        for x in (0, 1)
        for y in (0, 1)
        for n in range(5)
    ]
    features_df = make_df(
        spark,
        "spread_level double, gap_level double, open_share double, corner int",
        corner_points,
    )

    clustered_df = regimes.cluster_regimes(features_df, output)

    assert (
        clustered_df.select("corner", "regime").distinct().count()
        == clustered_df.select("regime").distinct().count()
        == 4
    )
    assert_rows_equal(
        PipelineModel.load(f"{output}/model")
        .transform(features_df)
        .select(*clustered_df.columns),
        clustered_df,
    )
