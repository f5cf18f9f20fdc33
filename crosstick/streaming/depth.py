"""Streaming order-book signals and their confirmation against the trade stream."""

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock
from crosstick.operators import books, quotes
from crosstick.operators.confirmation import LEGS, ROUTE_KEYS, assign_trade_routes
from crosstick.sinks.cells import LIVE_DEPTH_CELLS
from crosstick.sources.events import parse_market_events
from crosstick.sources.schemas import BOOKS, TRADES
from crosstick.streaming.job import KeyedJob, LiveJob
from crosstick.streaming.pairing import book_pairs, explode_message_pairs, interval_join
from crosstick.streaming.signals import BestSignals
from crosstick.streaming.thinning import partial_aggregate

_PAIR_KEYS = ("a_msg_id", "b_msg_id")


def _compute_depth_signals(job: LiveJob, messages: DataFrame) -> DataFrame:
    """Return one row per profitable book pair. Identical books are grouped so each pair is evaluated once."""
    return books.find_profitable_routes(
        book_pairs(job, messages), job.settings
    ).selectExpr(
        "* EXCEPT (a, b)",
        "a.msg_ids AS a_msg_ids",
        "b.msg_ids AS b_msg_ids",
        "greatest(a.ts_ms, b.ts_ms) AS ts_ms",
    )


class DepthSignals(KeyedJob):
    """Stores every pair of order books within the join window that is profitable at the target notional."""

    name = "depth_signals"
    inputs = (BOOKS.capture,)
    schema = """
        a_msg_id bigint, b_msg_id bigint, symbol string, ts_ms bigint, direction string, cost_used_usdt double,
        base_qty double, vwap_buy double, vwap_sell double, roi_depth_500_pct double, profit_depth_500_usdt double"""
    key = _PAIR_KEYS
    time_column = "ts_ms"

    def transform(self, messages: DataFrame) -> DataFrame:
        return explode_message_pairs(_compute_depth_signals(self, messages)).selectExpr(
            *self.table.columns
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.put(batch_df.distinct())


class BestDepthSignals(BestSignals):
    """Keeps the most profitable depth signal per symbol and timestamp, encoded as cells for the external store."""

    name = "depth_realtime"
    inputs = (BOOKS.capture,)
    schema = """
        rowkey string, readable_time string, symbol string, ts_ms bigint, direction string, cost_used_usdt double,
        base_qty double, vwap_buy double, vwap_sell double, levels_buy bigint, levels_sell bigint,
        roi_depth_500_pct double, profit_depth_500_usdt double, a_msg_id bigint, b_msg_id bigint,
        cells map<string, string>"""
    layout = LIVE_DEPTH_CELLS
    figures = ("profit_depth_500_usdt", "roi_depth_500_pct")

    def transform(self, messages: DataFrame) -> DataFrame:
        signals = derive(
            _compute_depth_signals(self, messages),
            **{key: f"array_min({key}s)" for key in _PAIR_KEYS},
        )
        return signals.select(
            [column for column in self.table.columns if column in signals.columns]
        )

    def best(self, signals: DataFrame) -> DataFrame:
        return quotes.select_best_signals(signals, "profit_depth_500_usdt")


class ConfirmedSignals(KeyedJob):
    """Records the first trade on each leg of a depth signal and confirms the signal once both legs have traded.

    The book and trade streams may drift apart in event time, so state eviction follows the slower one.
    State grows while either stream is idle, and each micro-batch logs a warning.
    """

    name = "confirmed_signals"
    inputs = (BOOKS.capture, TRADES.capture)
    watermark_policy = "min"
    schema = """
        a_msg_id bigint, b_msg_id bigint, symbol string, ts_ms bigint, direction string,
        profit_depth_500_usdt double, first_buy_ms bigint, first_sell_ms bigint"""
    key = _PAIR_KEYS
    time_column = "ts_ms"

    _SIGNAL = ("symbol", "ts_ms", "direction", "profit_depth_500_usdt")

    @property
    def settles_ms(self) -> int:
        return (self.settings.horizon_sec + 1) * clock.SECOND_MS

    def transform(
        self, book_messages: DataFrame, trade_messages: DataFrame
    ) -> DataFrame:
        signal_columns = (*self._SIGNAL, "a_msg_ids", "b_msg_ids")
        signals = _compute_depth_signals(self, book_messages).selectExpr(
            *signal_columns, "forward", "a_time"
        )
        trades = assign_trade_routes(
            self.admit(parse_market_events(trade_messages, ["side"], self.settings)),
            self.settings,
        )
        # The horizon has one-second granularity, so only the first trade in each second is needed.
        first_trades = self.watermarked(
            partial_aggregate(
                trades, [*ROUTE_KEYS, "side", "time_sec"], {"ts_ms": "min"}
            ),
            name="trade_time",
        )
        first_trades = first_trades.withColumnsRenamed(
            {"ts_ms": "trade_ms", "time_sec": "trade_sec"}
        )
        # Join bounds are relative to the first venue's book: the signal's second may start up to
        # one second earlier, and the other book may be up to one join window later.
        horizon_sec = self.settings.horizon_sec
        join_bounds_ms = (
            -clock.SECOND_MS,
            self.settings.window_ms + (horizon_sec + 1) * clock.SECOND_MS,
        )
        joined = interval_join(
            signals, first_trades, ROUTE_KEYS, ("a_time", "trade_time"), join_bounds_ms
        )
        delay_expr = f"trade_sec - {clock.to_epoch_second('ts_ms')}"
        leg_exprs = (
            f"if(side = '{leg}', trade_ms, NULL) AS first_{leg}_ms" for leg in LEGS
        )
        return explode_message_pairs(
            joined.filter(
                f"{delay_expr} >= 0 AND {delay_expr} <= {horizon_sec}"
            ).selectExpr(*signal_columns, *leg_exprs)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        first_trade_aggs = {f"first_{leg}_ms": f"min(first_{leg}_ms)" for leg in LEGS}
        self.table.merge(
            batch_df,
            lambda df: aggregate_by(
                df, [*_PAIR_KEYS, *self._SIGNAL], **first_trade_aggs
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(
            "first_buy_ms IS NOT NULL AND first_sell_ms IS NOT NULL"
        )
