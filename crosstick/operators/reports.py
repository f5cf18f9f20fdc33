"""Summary reports on the opportunities detected by the batch and live jobs."""

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock, routes
from crosstick.functions.values import EPSILON, total
from crosstick.operators.books import is_crossed, walk_routes
from crosstick.operators.confirmation import add_confirmation_delays
from crosstick.operators.timeline import BLOCK_SEC, over, sessionize
from crosstick.settings import DEFAULTS, Settings


def compute_period_totals(
    quote_results: DataFrame, depth_results: DataFrame, prior_daily_totals: DataFrame
) -> DataFrame:
    """Compute hourly, daily and all-time totals per result kind, symbol and direction.

    ``prior_daily_totals`` holds daily totals from earlier calls, which contribute only to the all-time totals.
    """
    common_columns = ("symbol", "direction", "time_sec")
    results = quote_results.selectExpr(
        "'bbo' AS kind", *common_columns, "profit_usdt AS profit", "roi_pct AS roi"
    ).union(
        depth_results.selectExpr(
            "'depth'", *common_columns, "profit_depth_500_usdt", "roi_depth_500_pct"
        )
    )
    group_keys = ["kind", "symbol", "direction"]
    # An hour's active seconds fit in a small bitmap, which avoids the extra shuffle of a distinct count.
    hourly_totals = aggregate_by(
        results,
        [*group_keys, f"{clock.floor_to('time_sec * 1000', clock.HOUR_MS)} AS hour_ms"],
        results="count(*)",
        seconds="bitmap_count(bitmap_construct_agg(time_sec % 3600))",
        profit="sum(profit)",
        best_profit="max(profit)",
        roi="sum(roi)",
        best_roi="max(roi)",
    )
    periods = derive(
        hourly_totals, start=clock.format_utc_timestamp("hour_ms")
    ).selectExpr(
        "*",
        "stack(3, 'hour', left(start, 13), 'day', left(start, 10), 'all', 'all') AS (grain, period)",
    )
    prior_totals = prior_daily_totals.selectExpr(
        *group_keys,
        "'all' AS grain",
        "'all' AS period",
        "opportunities AS results",
        "active_seconds AS seconds",
        "total_profit AS profit",
        "max_profit AS best_profit",
        "mean_roi_pct * opportunities AS roi",
        "max_roi_pct AS best_roi",
    )
    return aggregate_by(
        periods.select(prior_totals.columns).union(prior_totals),
        [*group_keys, "grain", "period"],
        opportunities="sum(results)",
        active_seconds="sum(seconds)",
        total_profit="sum(profit)",
        max_profit="max(best_profit)",
        mean_roi_pct="sum(roi) / sum(results)",
        max_roi_pct="max(best_roi)",
    )


def _union_layers(batch_results: DataFrame, live_signals: DataFrame) -> DataFrame:
    batch = batch_results.selectExpr(
        "symbol", "time_sec", "'batch' AS layer", "profit_usdt", "roi_pct"
    )
    return batch.union(
        live_signals.selectExpr(
            "symbol",
            clock.to_epoch_second("ts_ms"),
            "'speed'",
            "profit_usdt",
            "roi_pct",
        )
    )


def build_merged_view(
    batch_results: DataFrame, live_signals: DataFrame, open_day: str
) -> DataFrame:
    """Build a per-second view from batch results before ``open_day`` and live signals from that day on."""
    closed_day_results = batch_results.filter(
        f"dt < DATE'{open_day}' AND input_dt < DATE'{open_day}'"
    )
    recent_signals = live_signals.filter(f"ts_ms >= {clock.day_start_ms(open_day)}")
    return aggregate_by(
        _union_layers(closed_day_results, recent_signals),
        ["symbol", "time_sec", "layer"],
        signals="count(*)",
        best_profit_usdt="max(profit_usdt)",
        best_roi_pct="max(roi_pct)",
    )


def reconcile_layers(batch_results: DataFrame, live_signals: DataFrame) -> DataFrame:
    """Per symbol and date, count the seconds found by both layers or only one, and sum the profit the live job missed."""
    per_second = aggregate_by(
        _union_layers(batch_results, live_signals),
        ["symbol", "time_sec"],
        batch="bool_or(layer = 'batch')",
        live="bool_or(layer = 'speed')",
        best="max(profit_usdt)",
    )
    daily_totals = aggregate_by(
        per_second,
        ["symbol", f"{clock.DATE_OF_SECOND} AS dt"],
        in_both="count_if(batch AND live)",
        batch_only="count_if(NOT live)",
        speed_only="count_if(NOT batch)",
        missed_profit_usdt=total("best", "NOT live"),
    )
    return derive(daily_totals, recall="try_divide(in_both, in_both + batch_only)")


def summarize_daily_quotes(quote_events: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize ingested quote counts and the quote job's results per symbol and date."""
    quote_counts = aggregate_by(
        quote_events,
        ["symbol", f"{clock.utc_date('ts_ingest_ms')} AS dt"],
        quotes="count(*)",
    )
    opportunity_stats = aggregate_by(
        results,
        ["symbol", "dt"],
        opportunities="count(*)",
        opportunity_seconds="count(DISTINCT time_sec)",
        total_profit_usdt="sum(profit_usdt)",
        best_roi_pct="max(roi_pct)",
    )
    joined = quote_counts.join(opportunity_stats, ["symbol", "dt"], "left")
    return joined.fillna(
        0, ["opportunities", "opportunity_seconds", "total_profit_usdt"]
    )


def compute_opportunity_funnel(
    pairs: DataFrame,
    distinct_trades: DataFrame,
    fee_rate: float,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Per symbol and date, count the book pairs that are crossed, profitable, confirmed and profitable after fees."""
    # Null out the route of unprofitable pairs to skip their trade lookup.
    priced_pairs = walk_routes(pairs, settings).selectExpr(
        "symbol",
        "time_sec",
        "if(profitable, forward, NULL) AS forward",
        f"{is_crossed('a', 'b')} OR {is_crossed('b', 'a')} AS crossed",
        "profitable AS pays",
        f"{routes.net_of_fees('revenue_usdt', 'cost_used_usdt', fee_rate)} AS net",
    )
    is_confirmed = "crossed AND pays AND confirmed_after_sec IS NOT NULL"
    return aggregate_by(
        add_confirmation_delays(priced_pairs, distinct_trades, settings),
        ["symbol", f"{clock.DATE_OF_SECOND} AS dt"],
        pairs="count(*)",
        top_crossed="count_if(crossed)",
        profitable="count_if(crossed AND pays)",
        confirmed=f"count_if({is_confirmed})",
        after_fee=f"count_if({is_confirmed} AND net > {EPSILON})",
        after_fee_profit_usdt=total("net", f"{is_confirmed} AND net > {EPSILON}"),
    )


def get_daily_top_opportunities(opportunities: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most profitable depth opportunities per date, with their rank (``place``) and ``day_share``.

    The top rows and total profit are computed per minute first, to avoid ranking a full day in one partition.
    """
    profit_column = "profit_depth_500_usdt"
    order_by = f"round({profit_column}, 6) DESC, time_sec, symbol"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    candidates = derive(
        derive(opportunities, minute="time_sec div 60"),
        minute_place=f"row_number() {over(['minute'], order_by)}",
        minute_profit=f"sum({profit_column}) {over(['minute'], order_by, unbounded_frame)}",
    ).filter(f"minute_place <= {int(limit)}")
    ranked = derive(
        candidates,
        place=f"row_number() {over(['dt'], order_by)}",
        day_share=f"{profit_column} / sum(if(minute_place = 1, minute_profit, 0)) {over(['dt'], order_by, unbounded_frame)}",
    )
    return ranked.filter(f"place <= {int(limit)}").drop(
        "minute", "minute_place", "minute_profit"
    )


def find_profitable_episodes(spreads: DataFrame, max_gap_sec: int = 2) -> DataFrame:
    """Sessionize profitable seconds per symbol and direction, splitting where they are over ``max_gap_sec`` apart."""
    profitable_seconds = spreads.filter("roi_pct > 0").selectExpr(
        "symbol",
        "direction",
        "time_sec",
        "1L AS open_seconds",
        "roi_pct AS peak_roi_pct",
        "trade_qty * cross_spread AS first_profit_usdt",
    )
    aggregates = {
        "open_seconds": "sum(open_seconds)",
        "peak_roi_pct": "max(peak_roi_pct)",
        "first_profit_usdt": "min_by(first_profit_usdt, run_start)",
    }
    episodes = sessionize(
        profitable_seconds,
        ["symbol", "direction"],
        "time_sec",
        BLOCK_SEC,
        max_gap_sec,
        aggregates,
    )
    return episodes.withColumnsRenamed({"run_start": "start_sec", "run_end": "end_sec"})
