"""The serving layer: key-value stores and dashboard views."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.functions import clock
from crosstick.jobs.cell_store import CellStore
from crosstick.jobs.rollup import Rollup
from crosstick.operators import books, quotes, reports, serving
from crosstick.plans.inputs import Inputs
from crosstick.plans.quotes import TAKER_FEE
from crosstick.session import repartition_if_narrow, stage, new_work_dir
from crosstick.settings import DEFAULTS
from crosstick.sources.archive import CaptureArchive
from crosstick.sources.captures import read_optional_capture
from crosstick.sources.days import today
from crosstick.sources.schemas import QUOTE_FIELDS, QUOTES


def _read_cell_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.puts_to_cell_writes(
        repartition_if_narrow(read_optional_capture(spark, data_dir, "store_puts"))
    )


def store_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Upsert the write log into empty stores in batches, and return the latest version of each cell.

    The latest timestamp wins, with ties broken by the highest put ID. A put updates only the cells it specifies.
    """
    store = CellStore(spark, new_work_dir(spark, "store"))
    store.apply_log(Inputs(spark, data_dir).table("store_puts"), batches)
    return store.cells.read().selectExpr(*serving.CELL_KEY, "val", "version.put_id")


def serve_latest_signals(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each symbol's last live signals in row key order, with placeholders for missing cells.

    ``place`` 1 is the highest key. Values are returned as the stored strings.
    """
    return serving.latest_signals(_read_cell_writes(spark, data_dir), limit)


def serve_newest_signals(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the most recent live signals across all symbols, ranked by the timestamp in the row key."""
    return serving.latest_signals(
        _read_cell_writes(spark, data_dir), limit, by_time=True, per_symbol=False
    )


def serve_confirmed_trades(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each symbol's first trade-confirmed opportunities in row key order.

    ``place`` 1 is the lowest key. Values are returned as the stored strings, or null for missing cells.
    """
    return serving.confirmed_trades(_read_cell_writes(spark, data_dir), limit)


def serve_symbol_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest entry and totals per store and symbol.

    Only row keys of the form ``symbol|epoch_ms`` are included, and their timestamp determines the latest entry.
    """
    return serving.summarize_symbols(_read_cell_writes(spark, data_dir))


def opportunity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly, daily and overall totals of the quote and depth jobs' results, and return the rollup table.

    ``grain`` is ``hour``, ``day`` or ``all``. ``active_seconds`` counts the seconds with at least one
    opportunity.
    """
    inputs = Inputs(spark, data_dir)
    quote_results_df = quotes.find_opportunities_per_second(
        inputs.quotes(), per_day=True
    )
    depth_results_df = books.find_depth_opportunities(inputs.books(), per_day=True)
    rollup = Rollup(spark, new_work_dir(spark, "rollup"))
    rollup.refresh(quote_results_df, depth_results_df)
    return rollup.read()


def merged_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities by second, merging batch results for closed days with live signals for the latest day.

    ``layer`` identifies the source of each second. The two layers never overlap.
    """
    archive = CaptureArchive(spark, data_dir)
    open_day = max(archive.stored_days(QUOTES), default=today())
    # Filter each layer's input before parsing. An on-time quote never arrives before its timestamp,
    # so the speed layer can skip anything that arrived more than one join window before the open day.
    lines_df = archive.read(QUOTES)
    closed_days_df = lines_df.filter(f"dt < '{open_day}'")
    recent_df = lines_df.filter(
        f"arrived_at >= timestamp_millis({clock.day_start_ms(open_day)} - {DEFAULTS.window_ms})"
    )
    batch_results_df = quotes.find_opportunities_per_second(
        quotes.read_quotes(closed_days_df), per_day=True
    )
    # Without staging, the view's cutoff filter would be pushed down to only one side of the join,
    # and each side would parse the input separately.
    live_signals_df = stage(
        quotes.replay_signals(quotes.read_quotes(recent_df)), "signals"
    )
    return reports.build_merged_view(batch_results_df, live_signals_df, open_day)


def speed_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch and speed layers per symbol and date, reporting the seconds that only one detected.

    ``recall`` is the fraction of the batch job's seconds that also produced a live signal.
    ``missed_profit_usdt`` sums the best profit of each second that the speed layer missed.
    """
    required_cols = (
        "msg_id",
        "arrived_at",
        "input_dt",
        "exchange",
        "symbol",
        "ts_ms",
        *QUOTE_FIELDS,
    )
    quotes_df = stage(
        Inputs(spark, data_dir).quotes().selectExpr(*required_cols), "quotes"
    )
    return reports.reconcile_layers(
        quotes.find_opportunities_per_second(quotes_df, per_day=True),
        quotes.replay_signals(quotes_df),
    )


def opportunity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order book pairs that reach each funnel stage, per symbol and date.

    The stages are crossed, profitable at depth, confirmed and profitable after fees (0.1% per leg).
    Each stage counts only the pairs that passed all previous stages.
    """
    inputs = Inputs(spark, data_dir)
    return reports.compute_opportunity_funnel(
        inputs.book_pairs(), inputs.distinct_trades(), TAKER_FEE
    )


def top_opportunities(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each date's most profitable depth opportunities across all symbols, with their share of daily profit."""
    return reports.get_daily_top_opportunities(
        Inputs(spark, data_dir).opportunities(), limit
    ).selectExpr(
        "dt",
        "place",
        "rowkey",
        "symbol",
        "direction",
        "roi_depth_500_pct",
        "profit_depth_500_usdt",
        "day_share",
    )


def opportunity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive profitable seconds into episodes to show how often and how long a route is profitable.

    Episodes tolerate one-second gaps and can span midnight.
    """
    return reports.find_profitable_episodes(Inputs(spark, data_dir).spreads())
