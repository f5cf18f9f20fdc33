"""Queries over trades, including trade confirmation of depth opportunities."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.operators import confirmation, market, trades
from crosstick.plans.inputs import Inputs
from crosstick.sources.schemas import TRADES

_OPPORTUNITY_COLUMNS = (
    "rowkey",
    "symbol",
    "time_sec",
    "direction",
    "profit_depth_500_usdt",
)


def trades_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trades, removing duplicates caused by overlapping polls and redelivered messages.

    The deduplication key is venue, symbol and trade ID. Other columns come from the first valid message.
    """
    deduplicated_df = Inputs(spark, data_dir).distinct_trades()
    return deduplicated_df.selectExpr(
        "exchange",
        "symbol",
        "trade_id",
        "msg_id",
        "ts_event_ms",
        "ts_ingest_ms",
        "price",
        "qty",
        "side",
        "copies",
    )


def trade_second_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, volume and average price of raw trade lines per symbol, venue, second and side.

    No deduplication or validation is applied, matching the buckets used by the daily confirmation job.
    """
    return trades.aggregate_trades_per_second(Inputs(spark, data_dir).lines(TRADES))


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hourly and daily OHLCV bars for each market.

    Trades are deduplicated and bucketed by ingest time. Intervals without trades have no bar.
    """
    return trades.build_ohlcv_bars(
        Inputs(spark, data_dir).distinct_trades(), (60, 3_600, 86_400)
    )


def trade_effective_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trade prices with the prevailing quote per market and date, to check whether quotes are executable.

    ``effective_bps`` is twice the distance between trade price and mid, and ``quoted_bps`` is the quoted
    spread. Both are volume-weighted. A trade is ``matched`` if a valid quote precedes it by at most two
    seconds.
    """
    inputs = Inputs(spark, data_dir)
    return market.compute_effective_spreads(
        inputs.distinct_trades(), inputs.sound_quotes()
    )


def confirm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade activity for each depth opportunity where both legs traded within 20 seconds.

    Unlike the daily job, this combines all archive days and deduplicates trades.
    """
    inputs = Inputs(spark, data_dir)
    opportunities_df = inputs.opportunities().selectExpr(
        *_OPPORTUNITY_COLUMNS, "forward"
    )
    activity_cols = (
        f"{leg}_trade_{metric}"
        for leg in confirmation.LEGS
        for metric in ("count", "qty", "vwap")
    )
    return confirmation.summarize_confirmed_activity(
        opportunities_df, inputs.distinct_trades()
    ).selectExpr(*_OPPORTUNITY_COLUMNS, *activity_cols)


def unconfirmed_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unconfirmed depth opportunities, with the missing leg and each leg's wait until its next trade.

    The wait time is null if the leg never traded again. Together with ``confirm_summary``, this covers
    every opportunity.
    """
    inputs = Inputs(spark, data_dir)
    opportunities_df = inputs.opportunities().selectExpr(
        *_OPPORTUNITY_COLUMNS, "forward"
    )
    unconfirmed_df = confirmation.find_unconfirmed(
        opportunities_df, inputs.distinct_trades()
    )
    return unconfirmed_df.selectExpr(
        *_OPPORTUNITY_COLUMNS, "missing_leg", "buy_wait_sec", "sell_wait_sec"
    )


def confirm_fill_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whether and how quickly each leg of a confirmed opportunity traded the full quantity.

    Fill times are measured from the start of the opportunity's second. ``fill_share`` is the lower of
    the two legs' fill ratios within the horizon.
    """
    inputs = Inputs(spark, data_dir)
    opportunities_df = inputs.opportunities().selectExpr(
        "rowkey", "symbol", "base_qty", "time_sec", "forward"
    )
    return confirmation.compute_fill_times(
        opportunities_df, inputs.distinct_trades()
    ).drop("time_sec", "forward")
