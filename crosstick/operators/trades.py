"""Trade deduplication, per-second aggregation and OHLCV bars."""

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock
from crosstick.functions.values import snap_to_zero, explode_values, total
from crosstick.settings import CLOCKS, DEFAULTS, Settings
from crosstick.sources.events import parse_market_events
from crosstick.sources.schemas import TRADE_FIELDS

IS_VALID_TRADE = "trade_id IS NOT NULL AND ts_ingest_ms IS NOT NULL AND price > 0 AND qty > 0 AND side IN ('buy', 'sell')"


def read_trades(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse trade lines into typed rows, keeping invalid and duplicate trades."""
    return parse_market_events(lines, [*CLOCKS, *TRADE_FIELDS], settings)


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate trades, keeping the first valid message of each and counting its ``copies``.

    Successive polls overlap, so the same trade is redelivered with a new ingest time.
    """
    first_value_exprs = {
        name: f"min_by({name}, msg_id)" for name in ("ts_ms", *CLOCKS, "price", "qty")
    }
    deduplicated = aggregate_by(
        trades.filter(IS_VALID_TRADE),
        ["exchange", "symbol", "trade_id"],
        msg_id="min(msg_id)",
        **first_value_exprs,
        side="if(min_by(side = 'buy', msg_id), 'buy', 'sell')",
        copies="count(*)",
    )
    return derive(deduplicated, time_sec=clock.to_epoch_second("ts_ms"))


def aggregate_trades_per_second(
    lines: DataFrame, settings: Settings = DEFAULTS, per_day: bool = False
) -> DataFrame:
    """Compute trade count, volume and VWAP per market, second and side, without validating or deduplicating."""
    buckets = aggregate_by(
        parse_market_events(lines, ["price", "qty", "side"], settings).filter(
            "side IS NOT NULL"
        ),
        ["symbol", "exchange", "time_sec", "side", *(["input_dt"] if per_day else [])],
        trade_count="count(*)",
        qty=snap_to_zero("sum(qty)"),
        turnover="sum(price * qty)",
    )
    return derive(buckets, vwap="try_divide(turnover, qty)").drop("turnover")


def build_ohlcv_bars(trades: DataFrame, bar_seconds: tuple[int, ...]) -> DataFrame:
    """Build OHLCV bars from deduplicated trades for each interval in ``bar_seconds``.

    Trades are aggregated once at the shortest interval; longer bars are rolled up from those.
    """
    base_interval = min(bar_seconds)
    if any(interval % base_interval for interval in bar_seconds):
        raise ValueError("every bar length must be a multiple of the shortest")
    sort_key = "struct(ts_ms, ts_event_ms, msg_id)"
    base_bars = aggregate_by(
        trades,
        [
            "exchange",
            "symbol",
            f"{clock.floor_to('ts_ms', base_interval * clock.SECOND_MS)} AS short_ms",
        ],
        opening=f"min_by(price, {sort_key})",
        high="max(price)",
        low="min(price)",
        closing=f"max_by(price, {sort_key})",
        trades="count(*)",
        qty="sum(qty)",
        buy_qty=total("qty", "side = 'buy'"),
        turnover="sum(price * qty)",
    )
    return aggregate_by(
        base_bars.selectExpr("*", f"{explode_values(bar_seconds)} AS bar_sec"),
        [
            "exchange",
            "symbol",
            "bar_sec",
            f"{clock.floor_to('short_ms', 'bar_sec * 1000L')} AS start_ms",
        ],
        open_price="min_by(opening, short_ms)",
        high_price="max(high)",
        low_price="min(low)",
        close_price="max_by(closing, short_ms)",
        trades="sum(trades)",
        volume="sum(qty)",
        buy_volume="sum(buy_qty)",
        vwap="sum(turnover) / sum(qty)",
    )
