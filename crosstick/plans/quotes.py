"""Queries over best bid and offer (BBO) quotes."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.functions import clock
from crosstick.operators import market, quotes
from crosstick.plans.inputs import Inputs, with_venue_names
from crosstick.settings import Settings
from crosstick.sources.events import parse_lines
from crosstick.sources.schemas import QUOTE_FIELDS, QUOTES

TAKER_FEE = 0.001

# The two primary venues and the two under evaluation.
ALL_VENUES = ("binance", "kraken", "ondrava", "pelquix")


def bbo_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quote line into typed columns. Malformed lines and values yield nulls instead of errors."""
    return parse_lines(Inputs(spark, data_dir).lines(QUOTES), QUOTES.fields).selectExpr(
        "msg_id",
        "dt",
        "readable",
        "event_type",
        "exchange",
        "symbol",
        "source_symbol",
        "ingest_id",
        "ts_event_ms",
        "ts_ingest_ms",
        f"{clock.to_epoch_second('ts_ingest_ms')} AS time_sec",
        "timestamp_millis(ts_ingest_ms) AS event_time",
        *QUOTE_FIELDS,
    )


def bbo_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes by venue, symbol and millisecond, adding an occurrence count and a validity flag.

    Keeps the message with the lowest ID that has a bid. A quote is valid (``sound``) if its prices and
    sizes are positive and its bid does not exceed its ask. Most other queries use only valid quotes.
    """
    return quotes.deduplicate_quotes(Inputs(spark, data_dir).quotes()).selectExpr(
        "exchange",
        "symbol",
        "ts_ms AS ts_ingest_ms",
        "msg_id",
        *QUOTE_FIELDS,
        "copies",
        "sound",
    )


def venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both venues' mid prices and spreads, their price gap and the best route for each second.

    Uses each venue's last valid quote of the second. ``gap_bps`` is positive when the second venue's
    price is higher. The route is included even if it is unprofitable.
    """
    venue_cols = ("a_mid", "b_mid", "a_spread", "b_spread", "gap_bps")
    route_cols = (
        "direction",
        "buy_price",
        "sell_price",
        "cross_spread",
        "trade_qty",
        "roi_pct",
    )
    return with_venue_names(
        Inputs(spark, data_dir)
        .spreads()
        .selectExpr("symbol", "time_sec", *venue_cols, *route_cols)
    )


def bbo_interval_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live rule applied to the whole archive at a fee of 0.1 % a leg; a re-sent quote signals again.

    One row per pair of lines within two seconds that earns something after fees. ``roi_pct`` is before
    fees.
    """
    return with_venue_names(
        quotes.compute_interval_signals(
            Inputs(spark, data_dir).quotes(), Settings(fee_rate=TAKER_FEE)
        )
    )


def bbo_asof_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an as-of signal whenever the two venues' latest known quotes cross, without look-ahead bias.

    Neither quote may be more than two seconds old; ``age_ms`` is the age of the older one.
    """
    return quotes.compute_asof_signals(Inputs(spark, data_dir).quotes()).selectExpr(
        "symbol",
        "ts_ms",
        "direction",
        "buy_price",
        "sell_price",
        "trade_qty",
        "profit_usdt",
        "roi_pct",
        "age_ms",
    )


def multi_venue_best_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest ask and highest bid across all four venues, for each second in which they cross.

    ``venues`` is the number of venues with a valid quote in that second.
    """
    return quotes.find_best_routes(Inputs(spark, data_dir).quotes(), ALL_VENUES)


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mid price and spread per market and minute.

    A valid quote stays in effect until the next one, for at most five seconds. ``covered_ms`` is how
    much of the minute had a quote in effect.
    """
    return market.compute_time_weighted_spreads(Inputs(spark, data_dir).sound_quotes())
