"""Live views implemented as standard streaming aggregations."""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock, routes
from crosstick.functions.values import total
from crosstick.operators import trades
from crosstick.sources.events import parse_market_events
from crosstick.sources.schemas import QUOTES, TRADE_FIELDS, TRADES
from crosstick.streaming.enclosed import MAX_BUFFERED_ROWS, split_interior_rows
from crosstick.streaming.job import KeyedJob
from crosstick.streaming.thinning import partial_aggregate, deduplicate_stream


class TradeWindows(KeyedJob):
    """Computes volume and VWAP per market and minute over deduplicated trades.

    A refetched trade gets a new ingest time, so this job uses the venue's event time.
    """

    name = "trade_windows"
    inputs = (TRADES.capture,)
    output_mode = "update"
    schema = """
        exchange string, symbol string, minute_ms bigint, trades bigint, buy_qty double, sell_qty double, vwap double"""
    key = ("exchange", "symbol", "minute_ms")
    time_column = "minute_ms"
    settles_ms = clock.MINUTE_MS

    def transform(self, messages: DataFrame) -> DataFrame:
        trades_df = trades.read_trades(
            messages, replace(self.settings, clock="ts_event_ms")
        )
        windowed_df = aggregate_by(
            self._once(self.admit(trades_df.filter(trades.IS_VALID_TRADE))),
            ["exchange", "symbol", "window(event_time, '1 minute')"],
            trades="count(*)",
            buy_qty=total("qty", "side = 'buy'"),
            sell_qty=total("qty", "side = 'sell'"),
            vwap="sum(price * qty) / sum(qty)",
        )
        return windowed_df.selectExpr(
            "*", "unix_millis(window.start) AS minute_ms"
        ).drop("window")

    def _once(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate trades. Minutes fully contained in a micro-batch need no streaming state."""
        trade_cols, dedup_keys = (
            ["exchange", "symbol", time_col, *TRADE_FIELDS]
            for time_col in ("ts_ms", "event_time")
        )

        def deduplicate(table: pa.Table) -> Iterator[pa.RecordBatch]:
            yield from table.group_by(trade_cols, use_threads=False).aggregate(
                []
            ).to_batches(MAX_BUFFERED_ROWS)

        partial_df = partial_aggregate(valid_df, trade_cols, {})
        minute_start = clock.floor_to("ts_ms", clock.MINUTE_MS)
        time_bounds = minute_start, f"{minute_start} + {clock.MINUTE_MS}"
        interior_df, boundary_df = split_interior_rows(
            partial_df,
            trade_cols,
            time_bounds,
            self.watermark_delay_ms,
            deduplicate,
            partial_df.schema,
        )
        interior_df = derive(interior_df, event_time="timestamp_millis(ts_ms)")
        return deduplicate_stream(
            self.watermarked(boundary_df).select(dedup_keys), dedup_keys
        ).union(interior_df.select(dedup_keys))


class LatestSpread(KeyedJob):
    """Tracks each symbol's latest quote on both venues, keeping one state row per symbol."""

    name = "latest_spread"
    inputs = (QUOTES.capture,)
    output_mode = "update"
    needs_order = False
    schema = """
        symbol string, a_ts_ms bigint, a_bid double, a_ask double, b_ts_ms bigint, b_bid double, b_ask double,
        cross_spread double, fresh boolean"""
    key = ("symbol",)
    time_column = None

    def transform(self, messages: DataFrame) -> DataFrame:
        quotes = self.admit(
            parse_market_events(messages, ["bid_price", "ask_price"], self.settings)
        )
        latest_quote_expr = "max_by(struct(ts_ms, bid_price AS bid, ask_price AS ask), struct(ts_ms, ~msg_id))"
        latest_df = aggregate_by(
            quotes.filter(
                f"{routes.is_compared_venue(self.settings)} AND bid_price > 0 AND ask_price > 0"
            ),
            ["symbol"],
            a=f"{latest_quote_expr} FILTER (WHERE {routes.is_first_venue(self.settings)})",
            b=f"{latest_quote_expr} FILTER (WHERE {routes.is_second_venue(self.settings)})",
        )
        return latest_df.selectExpr(
            "symbol",
            *(
                f"{venue}.{field} AS {venue}_{field}"
                for venue in "ab"
                for field in ("ts_ms", "bid", "ask")
            ),
            "greatest(b.bid - a.ask, a.bid - b.ask) AS cross_spread",
            f"coalesce(abs(a.ts_ms - b.ts_ms) <= {self.settings.window_ms}, false) AS fresh",
        )
