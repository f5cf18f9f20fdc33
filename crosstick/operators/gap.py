"""Statistics of the gap between the venues' mid prices.

Every public function takes ``spreads``, with at most one row per symbol and second.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by, union_all
from crosstick.functions.values import EPSILON, snap_to_zero, double_literal
from crosstick.operators.timeline import (
    BLOCK_SEC,
    FRAME_THROUGH_CURRENT_ROW,
    assign_time_blocks,
    over,
    range_window,
)
from crosstick.session import stage

# A gap of this size or more is treated as a bad tick rather than a real market move.
BAD_TICK_BPS = 100

_BLOCK_KEYS = ["symbol", "block"]


def _seconds_window(first: int, last: int) -> str:
    return range_window(_BLOCK_KEYS, "time_sec", first, last)


def detect_breakouts(
    spreads: DataFrame,
    lookback_sec: int = 60,
    min_samples: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the seconds whose gap is more than ``threshold`` standard deviations from its rolling mean.

    Baselines with too few samples or near-zero variance produce no alert.
    """
    blocks = assign_time_blocks(
        spreads.selectExpr("symbol", "time_sec", "gap_bps"),
        "time_sec",
        BLOCK_SEC,
        lookback_sec,
    )
    lookback_window = _seconds_window(-lookback_sec, -1)
    with_baseline = derive(
        blocks,
        baseline_rows=f"count(*) {lookback_window}",
        mean=f"avg(gap_bps) {lookback_window}",
        sd_bps=f"stddev_samp(gap_bps) {lookback_window}",
    ).filter(f"own AND baseline_rows >= {min_samples} AND sd_bps >= 0.01D")
    scored = derive(
        derive(with_baseline, mean_bps=snap_to_zero("mean")),
        zscore="try_divide(gap_bps - mean_bps, sd_bps)",
    )
    return scored.filter(f"abs(zscore) > {double_literal(threshold)}").selectExpr(
        "symbol", "time_sec", "gap_bps", "baseline_rows", "mean_bps", "sd_bps", "zscore"
    )


# EWMA block length in half-lives, chosen to keep the weights within the range of a double.
_HALF_LIVES_PER_BLOCK = 360


def _decayed_prefix_sums(blocks: pa.Table) -> pa.Table:
    """For each block of one symbol, sum the weighted gaps and weights of all earlier blocks, decayed to its end."""
    rows = blocks.sort_by("block").to_pylist()
    running_sums = {"gaps": 0.0, "weights": 0.0}
    previous_block = rows[0]["block"]
    for row in rows:
        for name, previous_sum in running_sums.items():
            decayed = math.ldexp(
                previous_sum, _HALF_LIVES_PER_BLOCK * (previous_block - row["block"])
            )
            running_sums[name], row[name] = decayed + row[name], decayed
        previous_block = row["block"]
    return pa.Table.from_pylist(rows, blocks.schema)


def add_gap_ewma(spreads: DataFrame, half_life_sec: int = 10) -> DataFrame:
    """Add ``smoothed_bps``, the gap's exponentially weighted moving average with half-life ``half_life_sec``.

    Weights are relative to the end of each block, which reduces the average to two running sums.
    Each block's sums are carried into all later blocks, so the history is never truncated.
    """
    block_sec = _HALF_LIVES_PER_BLOCK * half_life_sec
    weighted = derive(
        stage(spreads.selectExpr("symbol", "time_sec", "gap_bps"), "gaps"),
        block=f"time_sec div {block_sec}",
        weight=f"pow(2, (time_sec % {block_sec} - {block_sec}) / {half_life_sec})",
    )
    sum_exprs = {"gaps": "sum(weight * gap_bps)", "weights": "sum(weight)"}
    blocks = aggregate_by(weighted, _BLOCK_KEYS, **sum_exprs)
    prefix_sums = blocks.groupBy("symbol").applyInArrow(
        _decayed_prefix_sums, blocks.schema
    )
    gap_sum, weight_sum = (
        f"({name} + {sql} {over(_BLOCK_KEYS, 'time_sec', FRAME_THROUGH_CURRENT_ROW)})"
        for name, sql in sum_exprs.items()
    )
    smoothed = derive(
        weighted.join(prefix_sums, _BLOCK_KEYS),
        smoothed_bps=f"{gap_sum} / {weight_sum}",
    )
    return smoothed.selectExpr("symbol", "time_sec", "gap_bps", "smoothed_bps")


def compute_lead_lag(
    spreads: DataFrame,
    max_lag_sec: int = 5,
    bad_tick_threshold: float = 0.01,
    min_samples: int = 10,
) -> DataFrame:
    """Correlate the first venue's one-second log returns with the second venue's returns ``lag_sec`` later."""
    mids = spreads.selectExpr("symbol", "time_sec", "a_mid", "b_mid")
    blocks = assign_time_blocks(
        mids, "time_sec", BLOCK_SEC, back=max_lag_sec + 1, ahead=max_lag_sec
    )
    log_returns = derive(
        blocks,
        **{
            venue: f"ln({venue}_mid / max({venue}_mid) {_seconds_window(-1, -1)})"
            for venue in "ab"
        },
    )
    valid_returns = derive(
        log_returns,
        **{
            venue: f"if(abs({venue}) < {double_literal(bad_tick_threshold)}, {venue}, NULL)"
            for venue in "ab"
        },
    )
    lagged_returns_expr = f"collect_list(if(b IS NULL, NULL, struct(time_sec AS b_sec, b))) {_seconds_window(-max_lag_sec, max_lag_sec)}"
    samples = derive(valid_returns, nearby=lagged_returns_expr).filter(
        "own AND a IS NOT NULL"
    )
    correlation = "covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b))"
    return aggregate_by(
        samples.selectExpr("symbol", "time_sec", "a", "inline(nearby)"),
        ["symbol", "int(b_sec - time_sec) AS lag_sec"],
        samples="count(*)",
        correlation=f"if(least(stddev_pop(a), stddev_pop(b)) < {EPSILON}, NULL, {correlation})",
    ).filter(f"samples >= {min_samples}")


def fit_mean_reversion(
    spreads: DataFrame, bad_tick_bps: float = BAD_TICK_BPS, min_samples: int = 10
) -> DataFrame:
    """Fit a least-squares AR(1) model to each symbol's per-second gap and compute its half-life."""
    gaps = spreads.filter(f"abs(gap_bps) < {double_literal(bad_tick_bps)}").selectExpr(
        "symbol", "time_sec", "gap_bps AS y"
    )
    lagged = derive(
        assign_time_blocks(gaps, "time_sec", BLOCK_SEC, back=1),
        x=f"max(y) {_seconds_window(-1, -1)}",
    )
    moments = aggregate_by(
        lagged.filter("own AND x IS NOT NULL"),
        ["symbol"],
        examples="count(*)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        var_x="var_pop(x)",
        var_y="var_pop(y)",
        covariance="covar_pop(x, y)",
    ).filter(f"examples >= {min_samples} AND sqrt(var_x) >= 0.01D")
    return derive(moments, slope="covariance / var_x").selectExpr(
        "symbol",
        "examples",
        "mean_y - slope * mean_x AS intercept",
        "slope",
        "sqrt(greatest(var_y - slope * covariance, 0D)) AS rmse_bps",
        "if(slope > 0 AND slope < 1, ln(0.5D) / ln(slope), NULL) AS half_life_sec",
    )


_TRIM_SCHEMA = (
    "symbol string, total_values bigint, rounds bigint, kept_values bigint,"
    " mean double, sd double, low double, high double, done boolean, zones array<bigint>"
)
# Number of consecutive bins per zone. Selected zones are expanded into individual values.
_ZONE_BINS = 8


def _trimming_steps(bins: pa.Table, deviations: float) -> Iterator[tuple[dict, bool]]:
    """Yield each iteration's statistics and whether a bound splits a bin. Iterations after a split are approximate."""
    bin_count, bin_mean, bin_variance, bin_min, bin_max = (
        bins[name].to_numpy()
        for name in ("count", "centre", "scatter", "least", "greatest")
    )
    low = bin_min.min()
    high = bin_max.max()
    is_retained = np.ones(len(bin_count), bool)
    while is_retained.any():
        retained_count = bin_count[is_retained].sum()
        mean = (bin_count * bin_mean)[is_retained].sum() / retained_count
        sd = np.sqrt(
            (bin_count * (bin_variance + (bin_mean - mean) ** 2))[is_retained].sum()
            / retained_count
        )
        max_deviation = deviations * sd + float(EPSILON)
        low = max(low, mean - max_deviation)
        high = min(high, mean + max_deviation)
        has_outliers = is_retained & ((bin_min < low) | (bin_max > high))
        stats = {
            "kept_values": retained_count,
            "mean": mean,
            "sd": sd,
            "low": low,
            "high": high,
            "done": not has_outliers.any(),
        }
        yield stats, (has_outliers & (bin_max >= low) & (bin_min <= high)).any()
        is_dropped = has_outliers & (
            (bin_mean.clip(bin_min, bin_max) < low)
            | (bin_mean.clip(bin_min, bin_max) > high)
        )
        if not is_dropped.any():
            return
        is_retained &= ~is_dropped


def _trim_bins(bins: pa.Table, deviations: float, resolution: int) -> pa.Table:
    """Trim one symbol's histogram while the result stays exact, and predict the ``zones`` containing later bounds."""
    symbol, total_values, rounds = (
        bins[name][0].as_py() for name in ("symbol", "total_values", "rounds")
    )
    steps = _trimming_steps(bins, deviations)
    for stats, splits_bin in steps:
        rounds += not stats["done"]
        if splits_bin:
            break
    bounds = [
        (step_stats["low"], step_stats["high"])
        for step_stats, _ in [(stats, True), *steps]
    ]
    zones = np.unique(
        np.floor(np.arcsinh(bounds).reshape(-1, 1) * resolution / _ZONE_BINS)
        + [-1, 0, 1]
    )
    result = {
        "symbol": symbol,
        "total_values": max(total_values, bins["count"].to_numpy().sum()),
        "rounds": rounds,
    }
    return pa.Table.from_pylist([result | stats | {"zones": zones.astype(np.int64)}])


def _trim_pass(gaps: DataFrame, deviations: float, resolution: int) -> DataFrame:
    """Run one trimming pass and return one row per symbol.

    Outside the ``zones``, histogram size depends only on the range of the gaps.
    """
    bin_position = f"asinh(gap_bps) * {resolution}"
    exact_value_expr = f"if(array_contains(zones, floor({bin_position} / {_ZONE_BINS})), gap_bps, NULL) AS value"
    bins = aggregate_by(
        gaps,
        [
            "symbol",
            "total_values",
            "rounds",
            f"floor({bin_position}) AS bin",
            exact_value_expr,
        ],
        count="count(*)",
        centre="avg(gap_bps)",
        scatter="var_pop(gap_bps)",
        least="min(gap_bps)",
        greatest="max(gap_bps)",
    )
    return bins.groupBy("symbol").applyInArrow(
        lambda table: _trim_bins(table, deviations, resolution), _TRIM_SCHEMA
    )


def compute_robust_baseline(
    spreads: DataFrame, deviations: float = 3.0, resolution: int = 4096
) -> DataFrame:
    """Compute the gap's mean and standard deviation per symbol, sigma clipping until no outliers remain.

    Each pass aggregates the remaining gaps into a histogram with ``resolution`` bins per factor of e
    and trims it for as long as the bounds fall between bins. It then estimates the remaining bounds,
    and the next pass keeps individual values around them. The result is exact and takes one or two
    passes; another is needed only when a bound falls outside the predicted zones.
    """
    if deviations < 1:
        raise ValueError("trimming at less than one deviation could drop every value")
    gaps = stage(spreads.selectExpr("symbol", "gap_bps"), "gaps")
    remaining = derive(
        gaps, total_values="0L", rounds="0L", zones="CAST(array() AS array<bigint>)"
    )
    converged = []
    while True:
        pass_result = stage(_trim_pass(remaining, deviations, resolution), "trimming")
        converged.append(pass_result.filter("done"))
        pending = pass_result.filter("NOT done")
        if pending.isEmpty():
            break
        remaining = gaps.join(pending, "symbol").filter(
            "gap_bps >= low AND gap_bps <= high"
        )
    return union_all(converged).selectExpr(
        "symbol",
        "total_values",
        "kept_values",
        "int(rounds) AS rounds",
        f"{snap_to_zero('mean')} AS mean_bps",
        f"{snap_to_zero('sd')} AS sd_bps",
    )
