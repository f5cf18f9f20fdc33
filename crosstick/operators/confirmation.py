"""Confirm depth opportunities against trades made in the same direction shortly afterwards.

A buy on the first venue or a sell on the second can only confirm the forward route, and the
opposite trades only the backward route. Trades are therefore keyed by route, so a single range
join finds both legs of an opportunity.
"""

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import routes
from crosstick.functions.values import EPSILON
from crosstick.operators.timeline import (
    BLOCK_SEC,
    FRAME_THROUGH_CURRENT_ROW,
    range_join,
    over,
    running,
)
from crosstick.settings import DEFAULTS, Settings

LEGS = ("buy", "sell")
ROUTE_KEYS = ["symbol", "forward"]


def assign_trade_routes(trades: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to buys and sells on the compared venues and add the route (``forward``) each can confirm."""
    eligible_trades = trades.filter(
        f"{routes.is_compared_venue(settings)} AND side IN ('buy', 'sell')"
    )
    return derive(
        eligible_trades, forward=f"{routes.is_first_venue(settings)} = (side = 'buy')"
    )


def _join_within_horizon(
    opportunities: DataFrame, trades: DataFrame, horizon_sec: int, how: str = "inner"
) -> DataFrame:
    """Join each opportunity to the trades on its route within the horizon, with their time as ``trade_sec``."""
    join_keys = [key for key in (*ROUTE_KEYS, "input_dt") if key in trades.columns]
    trades = trades.withColumnRenamed("time_sec", "trade_sec")
    return range_join(
        opportunities,
        trades,
        join_keys,
        ("time_sec", "trade_sec"),
        (0, horizon_sec),
        how,
    )


def _aggregate_per_opportunity(
    joined: DataFrame, opportunities: DataFrame, /, **aggregates: str
) -> DataFrame:
    """Aggregate the range join result to one row per opportunity. Including ``band`` in the keys avoids a shuffle."""
    return aggregate_by(joined, [*opportunities.columns, "band"], **aggregates).drop(
        "band"
    )


def _per_leg_aggregates(**aggregates: str) -> dict[str, str]:
    return {
        f"{leg}_{name}": f"{aggregate} FILTER (WHERE side = '{leg}')"
        for leg in LEGS
        for name, aggregate in aggregates.items()
    }


def join_bucket_combinations(
    opportunities: DataFrame, buckets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per opportunity and combination of one-second buy and sell buckets within the horizon.

    Each leg has at most ``horizon_sec + 1`` buckets, and their cross product is only expanded after
    the join. Buckets computed per day only confirm opportunities with the same archive date.
    """
    bucket_struct = "struct(trade_sec, trade_count, coalesce(qty, 0D) AS trade_qty, coalesce(vwap, 0D) AS trade_vwap)"
    joined = _join_within_horizon(
        opportunities, assign_trade_routes(buckets, settings), settings.horizon_sec
    )
    legs = _aggregate_per_opportunity(
        joined,
        opportunities,
        **_per_leg_aggregates(buckets=f"collect_list({bucket_struct})"),
    )
    for leg in LEGS:
        aliases = ", ".join(
            f"{leg}_trade_{name}" for name in ("sec", "count", "qty", "vwap")
        )
        legs = legs.selectExpr("*", f"inline({leg}_buckets) AS ({aliases})").drop(
            f"{leg}_buckets"
        )
    first_venue, second_venue = settings.venues
    return derive(
        legs,
        buy_exchange=f"if(forward, '{first_venue}', '{second_venue}')",
        sell_exchange=f"if(forward, '{second_venue}', '{first_venue}')",
        both_sides_traded="buy_trade_count > 0 AND sell_trade_count > 0",
    )


def _aggregate_route_seconds(
    distinct_trades: DataFrame, settings: Settings, /, **aggregates: str
) -> DataFrame:
    return aggregate_by(
        assign_trade_routes(distinct_trades, settings),
        [*ROUTE_KEYS, "side", "time_sec"],
        trades="count(*)",
        **aggregates,
    )


def summarize_confirmed_activity(
    opportunities: DataFrame, distinct_trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return opportunities with distinct trades on both legs, adding each leg's trade count, quantity and VWAP."""
    buckets = _aggregate_route_seconds(
        distinct_trades, settings, qty="sum(qty)", turnover="sum(price * qty)"
    )
    totals = _per_leg_aggregates(
        trade_count="sum(trades)", trade_qty="sum(qty)", turnover="sum(turnover)"
    )
    legs = _aggregate_per_opportunity(
        _join_within_horizon(opportunities, buckets, settings.horizon_sec),
        opportunities,
        **totals,
    )
    vwap_exprs = {
        f"{leg}_trade_vwap": f"{leg}_turnover / {leg}_trade_qty" for leg in LEGS
    }
    return derive(
        legs.filter("buy_trade_count > 0 AND sell_trade_count > 0"), **vwap_exprs
    )


def add_confirmation_delays(
    opportunities: DataFrame, distinct_trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``confirmed_after_sec``: the delay until both legs have traded, or null if not within the horizon."""
    wait_exprs = _per_leg_aggregates(wait="min(trade_sec - time_sec)")
    joined = _join_within_horizon(
        opportunities,
        _aggregate_route_seconds(distinct_trades, settings),
        settings.horizon_sec,
        "left",
    )
    legs = _aggregate_per_opportunity(joined, opportunities, **wait_exprs)
    confirmation_delay = (
        "if(buy_wait IS NULL OR sell_wait IS NULL, NULL, greatest(buy_wait, sell_wait))"
    )
    return derive(legs, confirmed_after_sec=confirmation_delay).drop(*wait_exprs)


def find_unconfirmed(
    opportunities: DataFrame, distinct_trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find opportunities where at least one leg did not trade within the horizon.

    Includes each leg's wait until its next trade, which is not capped at the horizon.
    """
    trade_seconds = _aggregate_route_seconds(distinct_trades, settings).drop("trades")
    next_trade_aggs = {
        f"next_{leg}": ("min", f"if(side = '{leg}', time_sec, NULL)") for leg in LEGS
    }
    merged = running(
        opportunities.unionByName(trade_seconds, True),
        ROUTE_KEYS,
        "time_sec",
        BLOCK_SEC,
        next_trade_aggs,
        backward=True,
    )
    with_waits = merged.filter("side IS NULL").selectExpr(
        *opportunities.columns,
        *(f"next_{leg} - time_sec AS {leg}_wait_sec" for leg in LEGS),
    )
    no_buy, no_sell = (
        f"coalesce({leg}_wait_sec > {settings.horizon_sec}, true)" for leg in LEGS
    )
    missing_leg = f"CASE WHEN {no_buy} AND {no_sell} THEN 'both' WHEN {no_buy} THEN 'buy' WHEN {no_sell} THEN 'sell' END"
    return derive(with_waits, missing_leg=missing_leg).filter("missing_leg IS NOT NULL")


def compute_fill_times(
    opportunities: DataFrame, distinct_trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time until each leg's cumulative volume reaches ``base_qty``, for confirmed opportunities.

    Trades are pre-aggregated by millisecond to bound the join fan-out per opportunity.
    """
    ticks = aggregate_by(
        assign_trade_routes(distinct_trades, settings),
        [*ROUTE_KEYS, "side", "time_sec", "ts_ms"],
        qty="sum(qty)",
    )
    leg_window = over(
        [*ROUTE_KEYS, "band", "time_sec", "side"], "ts_ms", FRAME_THROUGH_CURRENT_ROW
    )
    cumulative_volume = derive(
        _join_within_horizon(opportunities, ticks, settings.horizon_sec),
        so_far=f"sum(qty) {leg_window}",
    )
    fill_exprs = _per_leg_aggregates(
        fill_ms=f"min(if(so_far >= base_qty - {EPSILON}, ts_ms - time_sec * 1000, NULL))",
        qty="sum(qty)",
    )
    legs = _aggregate_per_opportunity(
        cumulative_volume, opportunities, **fill_exprs
    ).filter("buy_qty > 0 AND sell_qty > 0")
    return legs.selectExpr(
        *opportunities.columns,
        "buy_fill_ms",
        "sell_fill_ms",
        "buy_fill_ms IS NOT NULL AND sell_fill_ms IS NOT NULL AS filled",
        "least(1D, buy_qty / base_qty, sell_qty / base_qty) AS fill_share",
    )
