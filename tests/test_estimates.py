"""Tests that compare approximate aggregates with exact values computed by brute force."""

import math
from collections import defaultdict

from crosstick.jobs.upkeep import TradeSketches
from crosstick.operators import estimates
from crosstick.plans import research
from tests.comparing import run_sql_definition

VENUES = ("binance", "kraken")


def assert_quantiles(
    values: list[float], estimates_by_quantile: dict[float, float], rank_error: float
) -> None:
    sorted_values = sorted(values)

    def get_value_at_rank(rank: int) -> float:
        return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]

    for quantile, estimate in estimates_by_quantile.items():
        lower_bound = get_value_at_rank(
            math.floor((quantile - rank_error) * len(sorted_values))
        )
        upper_bound = get_value_at_rank(
            math.ceil((quantile + rank_error) * len(sorted_values))
        )
        assert lower_bound <= estimate <= upper_bound


def test_roi_quantiles(spark, mixed_dir):
    roi_by_group = defaultdict(list)
    for row in run_sql_definition("bbo_batch_job", mixed_dir).to_pylist():
        roi_by_group[row["symbol"], row["direction"]].append(row["roi_pct"])

    actual_rows = research.approx_roi_quantiles(spark, mixed_dir).collect()

    assert len(actual_rows) == len(roi_by_group)
    for row in actual_rows:
        values = roi_by_group[row.symbol, row.direction]
        assert (row.opportunities, row.max_roi_pct) == (len(values), max(values))
        assert_quantiles(values, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.005)


def test_quantiles_stay_within_tolerance_after_sketch_compression(spark):
    num_rows = 300_007
    permuted_roi_expr = f"double(id * 7919 % {num_rows}) AS roi_pct"
    results_df = spark.range(num_rows).selectExpr(
        "'S' AS symbol", "'d' AS direction", permuted_roi_expr
    )

    [row] = estimates.estimate_roi_quantiles(results_df).collect()

    assert_quantiles(
        list(range(num_rows)), {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.001
    )


def assert_distinct_trades(actual_rows: list, trades: list[dict]) -> None:
    trades = [
        trade
        for trade in trades
        if trade["exchange"] in VENUES
        and None not in (trade["symbol"], trade["trade_id"])
    ]
    assert len(actual_rows) == len(
        {(trade["exchange"], trade["dt"]) for trade in trades}
    )
    for row in actual_rows:
        cumulative_trades = [
            trade
            for trade in trades
            if trade["exchange"] == row.exchange and trade["dt"] <= row.dt
        ]
        daily_trades = [trade for trade in cumulative_trades if trade["dt"] == row.dt]
        assert row.messages == len(daily_trades)
        for estimate, period_trades in (
            (row.day_trades, daily_trades),
            (row.trades_to_date, cumulative_trades),
        ):
            exact_count = len(
                {(trade["symbol"], trade["trade_id"]) for trade in period_trades}
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
