"""Per-market liquidity metrics: effective, quoted and time-weighted spreads."""

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock, routes
from crosstick.functions.values import snap_to_zero, total
from crosstick.operators.timeline import BLOCK_MS, asof_join, assign_time_blocks, over

MARKET_KEYS = ["exchange", "symbol"]


def compute_effective_spreads(
    distinct_trades: DataFrame, valid_quotes: DataFrame, max_age_ms: int = 2_000
) -> DataFrame:
    """Compute volume-weighted effective and quoted spreads at trade time, per market and date."""
    # Trades from one poll share a timestamp, so pre-aggregate them before sorting them with the quotes.
    grouped_trades = aggregate_by(
        distinct_trades,
        [*MARKET_KEYS, "ts_ms", "price"],
        trades="count(*)",
        qty="sum(qty)",
    )
    quotes = valid_quotes.selectExpr(*MARKET_KEYS, "ts_ms", "bid_price", "ask_price")
    matched = derive(
        asof_join(grouped_trades, quotes, MARKET_KEYS, "ts_ms", max_age_ms),
        mid=routes.mid_price("fact"),
    )
    matched_qty = "sum(qty) FILTER (WHERE mid IS NOT NULL)"
    return aggregate_by(
        matched,
        [*MARKET_KEYS, f"{clock.utc_date('ts_ms')} AS dt"],
        trades="sum(trades)",
        matched=total("trades", "mid IS NOT NULL"),
        outside_quote=total(
            "trades", "price > fact.ask_price OR price < fact.bid_price"
        ),
        effective_bps=snap_to_zero(
            f"sum(qty * 20000 * abs(price - mid) / mid) / {matched_qty}"
        ),
        quoted_bps=snap_to_zero(
            f"sum(qty * 10000 * (fact.ask_price - fact.bid_price) / mid) / {matched_qty}"
        ),
    )


def compute_time_weighted_spreads(
    valid_quotes: DataFrame, max_duration_ms: int = 5_000
) -> DataFrame:
    """Compute the mean mid price and spread per market and minute, weighted by quote duration."""
    blocks = assign_time_blocks(valid_quotes, "ts_ms", BLOCK_MS, ahead=max_duration_ms)
    quote_intervals = derive(
        blocks,
        until_ms=f"least(lead(ts_ms) {over([*MARKET_KEYS, 'block'], 'ts_ms')}, ts_ms + {max_duration_ms})",
        mid="(bid_price + ask_price) / 2",
    ).filter("own")
    bucket_ms = clock.MINUTE_MS
    minute_buckets = quote_intervals.selectExpr(
        "*",
        f"explode(sequence({clock.floor_to('ts_ms', bucket_ms)}, until_ms - 1, {bucket_ms}L)) AS minute_ms",
    )
    return aggregate_by(
        derive(
            minute_buckets,
            stood=f"least(until_ms, minute_ms + {bucket_ms}) - greatest(ts_ms, minute_ms)",
        ),
        [*MARKET_KEYS, "minute_ms"],
        covered_ms="sum(stood)",
        mean_mid="sum(stood * mid) / sum(stood)",
        mean_spread_bps="sum(stood * 10000 * (ask_price - bid_price) / mid) / sum(stood)",
    )
