"""The three daily batch jobs: best quotes, order-book depth, and trade confirmation."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Container
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstick.frames import max_row_per_key, derive
from crosstick.functions.values import is_one_of
from crosstick.operators import books, confirmation, quotes, trades
from crosstick.session import map_concurrently
from crosstick.settings import DEFAULTS, Settings
from crosstick.sinks import keyed_server
from crosstick.sinks.cells import (
    CONFIRMATION_CELLS,
    DEPTH_RESULT_CELLS,
    QUOTE_RESULT_CELLS,
    CellLayout,
)
from crosstick.sinks.history import PARTITION_COLUMNS, HistoryTable
from crosstick.sinks.table import VersionedTable, partition_value_in
from crosstick.sources.archive import Archive
from crosstick.sources.days import ALL_DAYS, DateRange, today
from crosstick.sources.schemas import BOOKS, QUOTES, TRADES, EventDataset

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = "time_sec bigint, processed_at timestamp, input_dt date"

StoreClientFactory = Callable[[], keyed_server.StoreClient]


class DailyJob(ABC):
    """Base class for jobs that load archive days into a ``history`` table and a ``keyed`` serving table.

    The keyed table holds one history row per rowkey, together with its string-encoded ``cells``.

    A late-arriving record produces a result dated before its archive day. Both tables are therefore
    partitioned by result date ``dt`` and then by archive day ``input_dt``, so rerunning a day
    overwrites exactly its previous output.

    If a ``store`` client factory is given, every change to the keyed table is replicated to that store.
    """

    name: ClassVar[str]
    history_name: ClassVar[str]
    datasets: ClassVar[tuple[EventDataset, ...]]
    layout: ClassVar[CellLayout]
    # DDL for the user-facing columns, and for the extra history columns used for lineage and ranking.
    shown: ClassVar[str]
    traced: ClassVar[str]
    # Tie-breakers for results with the same rowkey and archive day. The row with the greatest values is served.
    preference: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        archive: Archive,
        output: str,
        settings: Settings = DEFAULTS,
        store: StoreClientFactory | None = None,
    ):
        self.spark = archive.spark
        self.archive = archive
        self.settings = settings
        self.store = store
        self.history = self.history_table(self.spark, output)
        self.keyed = self.keyed_table(self.spark, output)

    @classmethod
    def history_table(cls, spark: SparkSession, output: str) -> HistoryTable:
        """Return the job's history table under ``output``. Readers can open it without an archive."""
        return HistoryTable(
            spark,
            f"{output}/history",
            cls.history_name,
            f"{cls.shown}, {cls.traced}, {_AUDIT_SCHEMA}",
        )

    @classmethod
    def keyed_table(cls, spark: SparkSession, output: str) -> VersionedTable:
        """Return the job's keyed table under ``output``."""
        schema = (
            f"{cls.shown}, {cls.traced}, {_AUDIT_SCHEMA}, cells map<string, string>"
        )
        return VersionedTable(
            spark, f"{output}/keyed/{cls.layout.store}", schema, PARTITION_COLUMNS
        )

    @abstractmethod
    def compute(self, days: DateRange, per_day: bool = True) -> DataFrame:
        """Compute results for the given archive days, either per day or across all of them."""

    def run(self, days: DateRange | None = None) -> list[str]:
        """Process ``days`` (today by default) and return the days that had input.

        Days without input are skipped, and their existing results are left unchanged.
        """
        input_days = self.days_with_input(days or DateRange.only(today()))
        if not input_days:
            log.info("%s job: there is no input", self.name)
            return []
        self.record(self.compute(DateRange.listed(input_days)), input_days)
        self.publish(input_days)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s job: %d results for %s",
                self.name,
                self.recorded(input_days).count(),
                ", ".join(input_days),
            )
        return input_days

    def days_with_input(self, days: DateRange) -> list[str]:
        """Return the subset of ``days`` for which every required dataset has data."""
        days_by_dataset = map_concurrently(
            self.spark,
            self.datasets,
            lambda dataset: set(self.archive.stored_days(dataset, days)),
        )
        return sorted(set.intersection(*days_by_dataset.values()))

    def record(self, results_df: DataFrame, days: Container[str]) -> None:
        """Overwrite the history partitions of the given archive days with ``results_df``."""
        self.history.replace(
            derive(results_df, processed_at="current_timestamp()"),
            partition_value_in("input_dt", days),
        )

    def publish(self, days: Container[str]) -> None:
        """Merge the history rows of the given archive days into the keyed table.

        The latest archive day takes precedence for each rowkey, so days can be published in any order.
        Date partitions that already contain rows from these days are rebuilt from history instead,
        because a rerun may have removed some of those rows.
        """
        rebuild_dates = self.keyed.partitions(
            "dt", partition_value_in("input_dt", days)
        )
        merge_dates = (
            self.history.partitions("dt", partition_value_in("input_dt", days))
            - rebuild_dates
        )
        if not rebuild_dates and not merge_dates:
            return
        history_df = self.history.read(
            lambda partition: partition["dt"] in rebuild_dates
            or partition["input_dt"] in days
        )
        existing_df = self.keyed.read(partition_value_in("dt", merge_dates)).drop(
            "cells"
        )
        latest_df = self.layout.attach(
            max_row_per_key(
                history_df.union(existing_df),
                ["rowkey"],
                ["input_dt", *self.preference],
            )
        )
        if self.store:
            # Sync the store before updating the table, so a retry can still determine which keys to delete.
            self._send_changes(
                self.keyed.read(partition_value_in("dt", rebuild_dates | merge_dates)),
                latest_df,
                days,
            )
        self.keyed.replace(
            latest_df, partition_value_in("dt", rebuild_dates | merge_dates)
        )
        for database in self.history.databases():
            self.keyed.expose(database, self.layout.store)

    def _send_changes(
        self, before_df: DataFrame, after_df: DataFrame, days: Container[str]
    ) -> None:
        """Upsert keys that come from ``days`` or now fall back to another day, and delete keys that no longer exist."""
        unaffected_days = [
            day for day in self.keyed.partitions("input_dt") if day not in days
        ]
        unaffected_df = before_df.filter(is_one_of("string(input_dt)", unaffected_days))
        keyed_server.publish(
            after_df.join(unaffected_df, ["rowkey", "input_dt"], "left_anti"),
            self.layout.store,
            self.store,
        )
        keyed_server.delete_keys(
            before_df.join(after_df, "rowkey", "left_anti"),
            self.layout.store,
            self.store,
        )

    def expose(self, database: str) -> None:
        """Register the history as a catalog table and the keyed table as a view. Later runs keep both up to date."""
        self.history.register(database)
        self.keyed.expose(database, self.layout.store)

    def recorded(self, days: Container[str] = ALL_DAYS) -> DataFrame:
        """Return the history rows for the given archive days, with all columns."""
        return self.history.read(partition_value_in("input_dt", days))

    def results(self, days: Container[str] = ALL_DAYS) -> DataFrame:
        """Return the history rows for the given archive days, with only the user-facing columns."""
        return self.recorded(days).selectExpr(
            *StructType.fromDDL(self.shown).fieldNames()
        )

    def served(self, days: Container[str] = ALL_DAYS) -> DataFrame:
        """Return ``rowkey`` and ``cells`` for the keys currently served from the given archive days."""
        return self.keyed.read(partition_value_in("input_dt", days)).selectExpr(
            "rowkey", "cells"
        )


class QuoteJob(DailyJob):
    """Pairs the two venues' best quotes within each second and keeps the crossed pairs."""

    name = "bbo"
    history_name = "arbitrage_bbo_batch"
    datasets = (QUOTES,)
    layout = QUOTE_RESULT_CELLS
    shown = """
        rowkey string, symbol string, direction string, buy_price double, sell_price double, trade_qty double,
        profit_usdt double, roi_pct double, readable_time string, dt date"""
    traced = "a_ts_ms bigint, b_ts_ms bigint, net_roi_pct double"
    preference = ("profit_usdt", "-a_ts_ms", "-b_ts_ms")

    def compute(self, days: DateRange, per_day: bool = True) -> DataFrame:
        quotes_df = quotes.read_quotes(self.archive.read(QUOTES, days), self.settings)
        return quotes.find_opportunities_per_second(quotes_df, self.settings, per_day)


class DepthJob(DailyJob):
    """Simulates filling the notional against both venues' order books each second and keeps profitable results."""

    name = "depth"
    history_name = "arbitrage_depth_batch"
    datasets = (BOOKS,)
    layout = DEPTH_RESULT_CELLS
    shown = """
        rowkey string, readable_time string, symbol string, direction string, cost_used_usdt double, base_qty double,
        vwap_buy double, vwap_sell double, levels_buy bigint, levels_sell bigint,
        roi_depth_500_pct double, profit_depth_500_usdt double, dt date"""
    traced = "forward boolean, unsold_qty double"

    def compute(self, days: DateRange, per_day: bool = True) -> DataFrame:
        books_df = books.read_books(self.archive.read(BOOKS, days), self.settings)
        return books.find_depth_opportunities(books_df, self.settings, per_day)


class ConfirmJob(DailyJob):
    """Matches each depth opportunity to the one-second trade buckets that confirm both of its legs."""

    name = "confirm"
    history_name = "arbitrage_trades_confirmed_batch"
    datasets = (BOOKS, TRADES)
    layout = CONFIRMATION_CELLS
    shown = """
        rowkey string, readable_time string, symbol string, direction string, buy_exchange string, sell_exchange string,
        cost_used_usdt double, base_qty double, depth_vwap_buy double, depth_vwap_sell double,
        levels_buy bigint, levels_sell bigint, roi_depth_500_pct double, profit_depth_500_usdt double,
        buy_trade_count bigint, buy_trade_qty double, buy_trade_vwap double,
        sell_trade_count bigint, sell_trade_qty double, sell_trade_vwap double, both_sides_traded boolean, dt date"""
    traced = "buy_trade_sec bigint, sell_trade_sec bigint"
    preference = ("buy_trade_sec", "sell_trade_sec")

    def compute(self, days: DateRange, per_day: bool = True) -> DataFrame:
        books_df = books.read_books(self.archive.read(BOOKS, days), self.settings)
        return self.confirm(
            books.find_depth_opportunities(books_df, self.settings, per_day),
            days,
            per_day,
        )

    def confirm(
        self, opportunities_df: DataFrame, days: DateRange, per_day: bool = True
    ) -> DataFrame:
        """Confirm precomputed opportunities without rereading the order books."""
        buckets_df = trades.aggregate_trades_per_second(
            self.archive.read(TRADES, days), self.settings, per_day
        )
        confirmed_df = confirmation.join_bucket_combinations(
            opportunities_df, buckets_df, self.settings
        )
        return confirmed_df.withColumnsRenamed(
            {"vwap_buy": "depth_vwap_buy", "vwap_sell": "depth_vwap_sell"}
        )


DAILY_JOBS: dict[str, type[DailyJob]] = {
    job_cls.name: job_cls for job_cls in (QuoteJob, DepthJob, ConfirmJob)
}
