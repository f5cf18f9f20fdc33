"""Streaming best-quote signals and their dashboard aggregates."""

import logging
from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame

from crosstick.frames import cached, derive, aggregate_by
from crosstick.functions import clock
from crosstick.operators import quotes
from crosstick.sinks import keyed_server
from crosstick.sinks.cells import SIGNAL_CELLS, CellLayout
from crosstick.sources.schemas import QUOTES
from crosstick.streaming.job import KeyedJob
from crosstick.streaming.pairing import join_quote_streams

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class BestSignals(KeyedJob):
    """Upserts the best signal and its cells per rowkey, and publishes updates to the external store, if any.

    The best signal is kept regardless of arrival order, so writes are idempotent across duplicates and restarts.
    """

    key = ("rowkey",)
    time_column = "ts_ms"
    publishes = True
    layout: ClassVar[CellLayout]
    # Names of the profit and ROI columns.
    figures: ClassVar[tuple[str, str]]

    @abstractmethod
    def best(self, signals: DataFrame) -> DataFrame:
        """Return the best signal per key, with its ``rowkey`` and ``readable_time``."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.best(batch_df)) as signals:
            partition_counts = self.table.rows_by_part(signals)
            log.info(
                "%s batch %d: %d signals",
                self.name,
                batch_id,
                sum(partition_counts.values()),
            )
            if not partition_counts:
                return
            for row in signals.select(
                "readable_time", "symbol", "direction", *self.figures
            ).take(PREVIEW_ROWS):
                log.info("  %s %s %s profit %.2f roi %.4f %%", *row)
            self.table.merge(
                signals,
                lambda combined_df: self.layout.attach(self.best(combined_df)),
                parts=partition_counts,
            )
            if self.options.store:
                upserted_df = self.table.read(partition_counts).join(
                    signals, ["rowkey", "a_msg_id", "b_msg_id"], "left_semi"
                )
                keyed_server.publish(upserted_df, self.layout.store, self.options.store)

    def result(self) -> DataFrame:
        return self.table.read().drop("a_msg_id", "b_msg_id", "cells")


class QuoteSignals(BestSignals):
    """Keeps the best signal per symbol and first-venue quote timestamp.

    Signals without an ROI cannot be displayed and are dropped; the rest of the batch is still stored.
    """

    name = "bbo_signals"
    inputs = (QUOTES.capture,)
    schema = """
        rowkey string, symbol string, ts_ms bigint, readable_time string, direction string, exec_volume double,
        profit_usdt double, roi_pct double, a_msg_id bigint, b_msg_id bigint, cells map<string, string>"""
    layout = SIGNAL_CELLS
    figures = ("profit_usdt", "roi_pct")

    def transform(self, messages: DataFrame) -> DataFrame:
        return quotes.build_signal_candidates(
            join_quote_streams(self, messages), self.settings
        )

    def best(self, signals: DataFrame) -> DataFrame:
        return quotes.select_best_signals(signals)


class SignalRollup(KeyedJob):
    """Aggregates signals per symbol and direction over sliding windows.

    Each micro-batch is pre-aggregated by minute and added to the stored windows. Windows are never kept
    in streaming state, and a table partition is not read again once it can no longer receive signals.
    """

    name = "signal_rollup"
    inputs = (QUOTES.capture,)
    schema = """
        symbol string, direction string, window_start_ms bigint, signals bigint,
        total_profit_usdt double, max_profit_usdt double, max_roi_pct double"""
    key = ("symbol", "direction", "window_start_ms")
    time_column = "window_start_ms"

    length_ms = 5 * clock.MINUTE_MS
    slide_ms = clock.MINUTE_MS
    settles_ms = length_ms

    def transform(self, messages: DataFrame) -> DataFrame:
        signals = quotes.compute_storable_signals(
            join_quote_streams(self, messages, counted=True), self.settings
        )
        weighted = derive(signals, pairs="a.copies * b.copies")
        return weighted.select(
            "symbol", "direction", "a.ts_ms", "profit_usdt", "roi_pct", "pairs"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        slide_totals = aggregate_by(
            batch_df,
            [
                "symbol",
                "direction",
                f"{clock.floor_to('ts_ms', self.slide_ms)} AS slide_ms",
            ],
            signals="sum(pairs)",
            total_profit_usdt="sum(pairs * profit_usdt)",
            max_profit_usdt="max(profit_usdt)",
            max_roi_pct="max(roi_pct)",
        )
        window_starts = f"sequence(slide_ms - {self.length_ms - self.slide_ms}, slide_ms, {self.slide_ms}L)"
        self.table.accumulate(
            slide_totals.selectExpr(
                "*", f"explode({window_starts}) AS window_start_ms"
            ),
            self.batch_name(batch_id),
            signals="sum(signals)",
            total_profit_usdt="sum(total_profit_usdt)",
            max_profit_usdt="max(max_profit_usdt)",
            max_roi_pct="max(max_roi_pct)",
        )

    def result(self) -> DataFrame:
        rollup_df = derive(
            self.table.read(), mean_profit_usdt="total_profit_usdt / signals"
        )
        return rollup_df.selectExpr(
            *self.key, "signals", "mean_profit_usdt", "max_profit_usdt", "max_roi_pct"
        )
