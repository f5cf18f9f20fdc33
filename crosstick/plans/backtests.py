"""Full-history backtests with varying fees, order sizes, windows, horizons, delays and limits."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.operators import backtests
from crosstick.plans.inputs import Inputs, with_venue_names


def backtest_fee_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining signals and profit per symbol at fees from 0 to 10 basis points per leg.

    Every second of ``venue_spreads`` is priced at each fee. ``outlay_usdt`` is the cost of the signals'
    buy legs, including fees.
    """
    return backtests.fee_sweep(Inputs(spark, data_dir).spreads(), (0, 1, 2, 5, 10))


def backtest_notional_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth opportunities and their profit per symbol at order sizes from 100 to 10,000.

    ``short_fills`` counts partial fills, where the asks were exhausted before the notional was spent.
    """
    return backtests.notional_sweep(
        Inputs(spark, data_dir).book_pairs(), (100, 500, 2_500, 10_000)
    )


def backtest_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and crossed quotes per symbol at matching windows from 250 ms to 5 s.

    The three ``_quotes`` columns count the first venue's valid quotes: all, those with a match, and
    those that cross a matched quote.
    """
    return with_venue_names(
        backtests.window_sweep(
            Inputs(spark, data_dir).quotes(), (250, 500, 1_000, 2_000, 5_000)
        )
    )


def backtest_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of depth opportunities confirmed by trades per symbol at horizons from 0 to 60 seconds."""
    inputs = Inputs(spark, data_dir)
    return backtests.horizon_sweep(
        inputs.opportunities(), inputs.distinct_trades(), (0, 1, 5, 10, 20, 60)
    )


def backtest_execution_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining signal profit per symbol at execution delays from 100 ms to 5 s.

    Uses the signals of ``bbo_asof_signals``. A signal is ``priced`` if both venues have a fresh quote
    after the delay; only priced signals count towards expected profit, gains and losses.
    """
    return backtests.delay_sweep(
        Inputs(spark, data_dir).quotes(), (100, 500, 1_000, 5_000)
    )


def backtest_lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of live signals retained per symbol at lateness limits from 500 ms to 10 minutes.

    ``possible_signals`` counts the keys that the live job would store with no lateness limit.
    """
    return backtests.lateness_sweep(
        Inputs(spark, data_dir).quotes(), (500, 2_000, 5_000, 20_000, 60_000, 600_000)
    )


def backtest_position_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate which depth opportunities are taken under a net position limit of three lots in either direction.

    Buying on the first venue adds a lot and buying on the second subtracts one. ``net_lots`` and
    ``running_profit_usdt`` are the symbol's running totals after each decision.
    """
    return backtests.apply_position_limit(Inputs(spark, data_dir).opportunities())
