"""Statistics and models of when opportunities occur and their outcomes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from crosstick.learning import examples, regimes, scoring
from crosstick.operators import estimates, gap, quotes
from crosstick.plans.inputs import Inputs
from crosstick.session import new_work_dir

# Models are trained on data before this timestamp and evaluated on the rest.
HOLDOUT_START = datetime(2024, 3, 8, tzinfo=UTC)


def approx_roi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the quote job's ROI, per symbol and direction."""
    return estimates.estimate_roi_quantiles(
        quotes.find_opportunities_per_second(
            Inputs(spark, data_dir).quotes(), per_day=True
        )
    )


def gap_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seconds in which the cross-venue price gap is an outlier against its one-minute rolling baseline.

    An alert requires at least ten seconds of baseline data and an absolute z-score above three.
    """
    return gap.detect_breakouts(Inputs(spark, data_dir).spreads())


def gap_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price gap and its exponentially weighted moving average (EWMA) with a ten-second half-life."""
    return gap.add_gap_ewma(Inputs(spark, data_dir).spreads())


def gap_robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline price gap and standard deviation after three-sigma clipping.

    Clipping repeats until no more outliers are removed, leaving ``kept_values`` out of ``total_values``.
    """
    return gap.compute_robust_baseline(Inputs(spark, data_dir).spreads())


def gap_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear mean-reversion model to each symbol's price gap.

    Each second's gap is regressed on the previous second's. ``half_life_sec`` is null unless the
    slope is between 0 and 1.
    """
    return gap.fit_mean_reversion(Inputs(spark, data_dir).spreads())


def venue_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate the venues' returns per symbol and lag. A peak at a positive lag means the first venue leads.

    Uses one-second log returns of the mid price. Moves of 1% or more are treated as bad ticks and
    excluded.
    """
    return gap.compute_lead_lag(Inputs(spark, data_dir).spreads())


def learn_signal_persistence(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Score held-out quote opportunities by their probability of still being open two seconds later.

    A logistic regression is trained on data before ``held_out_from``. ``persisted`` is the ground-truth
    label.
    """
    scored_df = scoring.train_and_score(
        examples.build_persistence_examples(Inputs(spark, data_dir).spreads()),
        "persisted",
        examples.PERSISTENCE_FEATURES,
        int(held_out_from.timestamp()),
        new_work_dir(spark, "persistence-model"),
    )
    return scored_df.selectExpr("symbol", "time_sec", "roi_pct", "persisted", "score")


def learn_confirmation(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Score held-out depth opportunities by their probability of confirmation, without the 20-second wait.

    A logistic regression is trained on both legs' trading activity before ``held_out_from``.
    ``confirmed`` is the ground-truth label, and ``recent_trades`` counts the symbol's trades in the
    preceding minute.
    """
    inputs = Inputs(spark, data_dir)
    scored_df = scoring.train_and_score(
        examples.build_confirmation_examples(
            inputs.opportunities(), inputs.distinct_trades()
        ),
        "confirmed",
        examples.CONFIRMATION_FEATURES,
        int(held_out_from.timestamp()),
        new_work_dir(spark, "confirmation-model"),
    )
    return scored_df.selectExpr(
        "rowkey", "symbol", "recent_trades", "confirmed", "score"
    )


def learn_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-minutes into four market regimes by spread, price gap and share of seconds with an opportunity.

    Uses k-means on standardized features. Cluster IDs are arbitrary.
    """
    features_df = regimes.compute_minute_features(Inputs(spark, data_dir).spreads())
    return regimes.cluster_regimes(features_df, new_work_dir(spark, "regime-model"))
