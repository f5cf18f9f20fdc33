"""Build labelled examples. To avoid look-ahead bias, features use no data after the example's own second."""

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.operators.confirmation import LEGS, assign_trade_routes
from crosstick.operators.gap import BAD_TICK_BPS
from crosstick.operators.timeline import BLOCK_SEC, assign_time_blocks, range_window
from crosstick.settings import DEFAULTS, Settings

PERSISTENCE_FEATURES = ("edge", "bad_tick", "was_open", "recent_edge")
CONFIRMATION_FEATURES = ("activity", "slower_leg", "slower_leg_lately", "legs_done")

_BLOCK_KEYS = ["symbol", "block"]


def build_persistence_examples(
    spreads_df: DataFrame, horizon_sec: int = 2, lookback_sec: int = 10
) -> DataFrame:
    """Return profitable seconds, labelled ``persisted`` if the same route is profitable ``horizon_sec`` later.

    Seconds with an unknown label are dropped. The features are the current return, a bad-tick flag,
    how consistently the route has been profitable, and its mean return over the last few seconds.
    Return features are in basis points and log-scaled.
    """
    signed_df = derive(
        spreads_df,
        open_route="CASE WHEN roi_pct <= 0 THEN 0 WHEN forward THEN 1 ELSE -1 END",
        sane_gap=f"if(abs(gap_bps) < {BAD_TICK_BPS}, gap_bps, NULL)",
        hurdle_bps="5000 * (a_spread / a_mid + b_spread / b_mid)",
    )
    windowed_df = derive(
        assign_time_blocks(
            signed_df,
            "time_sec",
            BLOCK_SEC,
            back=max(lookback_sec, horizon_sec),
            ahead=horizon_sec,
        ),
        later_route=f"max(open_route) {range_window(_BLOCK_KEYS, 'time_sec', horizon_sec, horizon_sec)}",
        recent_route=f"avg(open_route) {range_window(_BLOCK_KEYS, 'time_sec', -lookback_sec, -1)}",
        recent_gap=f"avg(sane_gap) {range_window(_BLOCK_KEYS, 'time_sec', -horizon_sec, 0)}",
    )
    return windowed_df.filter(
        "own AND roi_pct > 0 AND later_route IS NOT NULL"
    ).selectExpr(
        "symbol",
        "time_sec",
        "roi_pct",
        "later_route = open_route AS persisted",
        "if(sane_gap IS NULL, 0, log1p(100 * roi_pct)) AS edge",
        "double(sane_gap IS NULL) AS bad_tick",
        "coalesce(open_route * recent_route, 0) AS was_open",
        "asinh(coalesce(open_route * recent_gap - hurdle_bps, 0)) AS recent_edge",
    )


def build_confirmation_examples(
    opportunities_df: DataFrame,
    distinct_trades_df: DataFrame,
    settings: Settings = DEFAULTS,
    lookback_sec: int = 60,
) -> DataFrame:
    """Return depth opportunities with a ``confirmed`` label and features for their legs' recent trading activity.

    Past and future trades are both counted with window functions over a single combined timeline per symbol.
    """
    leg_conditions = {
        f"{leg}_{route}": f"side = '{leg}' AND forward = {route}"
        for leg in LEGS
        for route in ("true", "false")
    }
    count_exprs = {
        name: f"count_if({condition})" for name, condition in leg_conditions.items()
    }
    trade_counts_df = aggregate_by(
        assign_trade_routes(distinct_trades_df, settings),
        ["symbol", "time_sec"],
        **count_exprs,
    )
    timeline_df = opportunities_df.selectExpr(
        "rowkey", "symbol", "time_sec", "forward"
    ).unionByName(trade_counts_df, True)
    window_bounds = {
        "past": (-lookback_sec, -1),
        "lately": (-10, 0),
        "now": (0, 0),
        "next": (0, settings.horizon_sec),
    }
    blocks_df = assign_time_blocks(
        timeline_df,
        "time_sec",
        BLOCK_SEC,
        back=max(lookback_sec, 10),
        ahead=settings.horizon_sec,
    )
    window_exprs = {
        f"{window}_{column}": f"coalesce(sum({column}) {range_window(_BLOCK_KEYS, 'time_sec', *bounds)}, 0)"
        for window, bounds in window_bounds.items()
        for column in leg_conditions
    }

    def build_leg_count_exprs(window: str) -> list[str]:
        return [
            f"if(forward, {window}_{leg}_true, {window}_{leg}_false)" for leg in LEGS
        ]

    def build_min_count_expr(window: str) -> str:
        return f"least({', '.join(build_leg_count_exprs(window))})"

    recent_trades_expr = " + ".join(f"past_{column}" for column in leg_conditions)
    windowed_df = derive(blocks_df, **window_exprs).filter("own AND rowkey IS NOT NULL")
    return windowed_df.selectExpr(
        "rowkey",
        "symbol",
        "time_sec",
        f"{recent_trades_expr} AS recent_trades",
        f"{build_min_count_expr('next')} > 0 AS confirmed",
        f"log1p({recent_trades_expr}) AS activity",
        f"log1p({build_min_count_expr('past')}) AS slower_leg",
        f"log1p({build_min_count_expr('lately')}) AS slower_leg_lately",
        f"{' + '.join(f'sign({count_expr})' for count_expr in build_leg_count_exprs('now'))} AS legs_done",
    )
