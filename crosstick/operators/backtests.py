"""Backtests and parameter sweeps over historical data.

Each sweep reads its input once and evaluates all parameter values together.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock, routes
from crosstick.functions.values import EPSILON, explode_values, total
from crosstick.operators.books import TOLERANCE, walk_routes
from crosstick.operators.confirmation import add_confirmation_delays
from crosstick.operators.quotes import (
    compute_asof_signals,
    join_quotes_within_window,
    sound_quotes,
    compute_storable_signals,
)
from crosstick.operators.timeline import BLOCK_MS, BLOCK_SEC, assign_time_blocks
from crosstick.session import stage
from crosstick.settings import DEFAULTS, Settings


def fee_sweep(spreads: DataFrame, fees_bps: tuple[int, ...]) -> DataFrame:
    """Count the seconds that are profitable after fees and compute their net ROI, per symbol and fee."""
    fee_rate = "fee_bps / 10000"
    with_fees = derive(
        spreads.selectExpr("*", f"{explode_values(fees_bps)} AS fee_bps"),
        net=f"trade_qty * {routes.net_of_fees('sell_price', 'buy_price', fee_rate)}",
        outlay=f"trade_qty * buy_price * (1 + {fee_rate})",
    )
    is_profitable = f"net > {EPSILON}"
    totals = aggregate_by(
        with_fees,
        ["symbol", "fee_bps"],
        paired_seconds="count(*)",
        signals=f"count_if({is_profitable})",
        net_profit_usdt=total("net", is_profitable),
        outlay_usdt=total("outlay", is_profitable),
    )
    return derive(totals, net_roi_pct="try_divide(100 * net_profit_usdt, outlay_usdt)")


def notional_sweep(
    pairs: DataFrame, notionals: tuple[int, ...], settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize profitable book pairs and count their partial fills, per symbol and notional."""
    fills = walk_routes(
        pairs.selectExpr("*", f"{explode_values(notionals)} AS notional"),
        settings,
        "notional",
    )
    return aggregate_by(
        fills,
        ["symbol", "notional"],
        pairs="count(*)",
        opportunities="count_if(profitable)",
        short_fills=f"count_if(profitable AND cost_used_usdt < notional - {TOLERANCE})",
        total_cost_usdt=total("cost_used_usdt", "profitable"),
        total_profit_usdt=total("profit_depth_500_usdt", "profitable"),
        mean_levels="avg(levels_buy + levels_sell) FILTER (WHERE profitable)",
    )


def horizon_sweep(
    opportunities: DataFrame,
    distinct_trades: DataFrame,
    horizons_sec: tuple[int, ...],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of depth opportunities confirmed by trades, per symbol and horizon."""
    projected = opportunities.selectExpr(
        "symbol", "time_sec", "forward", "profit_depth_500_usdt"
    )
    delays = add_confirmation_delays(
        projected, distinct_trades, replace(settings, horizon_sec=max(horizons_sec))
    )
    within_horizon = "confirmed_after_sec <= horizon_sec"
    return aggregate_by(
        delays.selectExpr("*", f"{explode_values(horizons_sec)} AS horizon_sec"),
        ["symbol", "horizon_sec"],
        opportunities="count(*)",
        confirmed=f"count_if({within_horizon})",
        confirmed_share=f"count_if({within_horizon}) / count(*)",
        confirmed_profit_usdt=total("profit_depth_500_usdt", within_horizon),
    )


def delay_sweep(
    quotes: DataFrame, delays_ms: tuple[int, ...], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute signal PnL using prices as of the delayed execution time, per symbol and delay."""
    signals = compute_asof_signals(quotes, settings, delays_ms)
    delayed = signals.selectExpr(
        "symbol", "ts_ms", "forward", "trade_qty", "profit_usdt", "inline(later)"
    )
    revenue = "if(forward, b.bid_price, a.bid_price)"
    cost = "if(forward, a.ask_price, b.ask_price)"
    executed = derive(
        delayed,
        fresh=f"ts_ms + delay_ms - least(a.ts_ms, b.ts_ms) <= {settings.window_ms}",
        outcome=f"trade_qty * {routes.net_of_fees(revenue, cost, settings.fee_rate)}",
    )
    return aggregate_by(
        executed,
        ["symbol", "delay_ms"],
        signals="count(*)",
        priced="count_if(fresh)",
        winners="count_if(fresh AND outcome > 0)",
        expected_usdt=total("profit_usdt", "fresh"),
        gains_usdt=total("outcome", "fresh AND outcome > 0"),
        losses_usdt=total("-outcome", "fresh AND outcome < 0"),
    )


def lateness_sweep(
    quotes: DataFrame, limits_ms: tuple[int, ...], settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how many storable signal keys the live job would retain, per symbol and lateness limit."""
    arrived = quotes.filter(f"{clock.delay_ms('ts_ms')} >= 0")
    signals = compute_storable_signals(
        join_quotes_within_window(arrived, settings, merge_resent=True), settings
    )
    signal_keys = aggregate_by(
        signals,
        ["symbol", "band", "a.ts_ms"],
        needed_ms="min(greatest(a.delay_ms, b.delay_ms))",
    )
    return aggregate_by(
        signal_keys.selectExpr("*", f"{explode_values(limits_ms)} AS lateness_ms"),
        ["symbol", "lateness_ms"],
        possible_signals="count(*)",
        kept_signals="count_if(needed_ms <= lateness_ms)",
        kept_share="count_if(needed_ms <= lateness_ms) / count(*)",
    )


def count_below(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the elements of each ``values[start:stop]`` slice that are below that slice's limit.

    Uses wavelet matrix range counting: values are ranked, then processed in one vectorized pass
    per rank bit, so the cost is independent of slice length.
    """
    unique_values, ranks = np.unique(values, return_inverse=True)
    limit_ranks = np.searchsorted(unique_values, limits)
    counts = np.zeros_like(start)
    for bit in reversed(range(len(unique_values).bit_length())):
        is_zero = (ranks >> bit) & 1 == 0
        zeros_before = np.concatenate(([0], np.cumsum(is_zero)))
        limit_bit_set = (limit_ranks >> bit) & 1 == 1
        zero_start = zeros_before[start]
        zero_stop = zeros_before[stop]
        counts += limit_bit_set * (zero_stop - zero_start)
        start = np.where(
            limit_bit_set, zeros_before[-1] + start - zero_start, zero_start
        )
        stop = np.where(limit_bit_set, zeros_before[-1] + stop - zero_stop, zero_stop)
        ranks = np.concatenate((ranks[is_zero], ranks[~is_zero]))
    return counts


def window_sweep(
    quotes: DataFrame, windows_ms: tuple[int, ...], settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total and crossed quote pairs, per symbol and matching window.

    The number of pairs is quadratic in the quote rate, so they are counted without being
    materialized: each time block of a few minutes computes its range counts in ``O(n log n)``.
    """
    count_columns = (
        "a_quotes",
        "matched_quotes",
        "signal_quotes",
        "pairs",
        "crossed_pairs",
    )

    def count_block_pairs(block: pa.Table) -> pa.Table:
        times, bids, asks, is_venue_a = (
            block[name].to_numpy()
            for name in ("ts_ms", "bid_price", "ask_price", "first")
        )
        b_indices = np.flatnonzero(~is_venue_a)
        b_indices = b_indices[np.argsort(times[b_indices])]
        window_sizes = np.array(windows_ms)[:, None]
        start = np.searchsorted(
            times[b_indices], times[is_venue_a] - window_sizes, "left"
        )
        stop = np.searchsorted(
            times[b_indices], times[is_venue_a] + window_sizes, "right"
        )
        # Two valid quotes cannot cross in both directions, so no pair is counted twice.
        crossed = count_below(asks[b_indices], start, stop, bids[is_venue_a])
        crossed += count_below(-bids[b_indices], start, stop, -asks[is_venue_a])
        per_quote_counts = (
            np.ones_like(start),
            stop > start,
            crossed > 0,
            stop - start,
            crossed,
        )
        return pa.table(
            {
                "symbol": pa.repeat(block["symbol"][0], len(windows_ms)),
                "window_ms": pa.array(windows_ms, pa.int32()),
            }
            | {
                name: counts.sum(axis=1)
                for name, counts in zip(count_columns, per_quote_counts, strict=True)
            }
        )

    valid_quotes = sound_quotes(quotes.filter(routes.is_compared_venue(settings)))
    flagged = valid_quotes.selectExpr(
        "symbol",
        "ts_ms",
        "bid_price",
        "ask_price",
        f"{routes.is_first_venue(settings)} AS first",
    )
    blocks = assign_time_blocks(
        flagged, "ts_ms", BLOCK_MS, back=max(windows_ms), ahead=max(windows_ms)
    )
    schema = "symbol string, window_ms int, " + ", ".join(
        f"{name} bigint" for name in count_columns
    )
    block_counts = (
        blocks.filter("own OR NOT first")
        .groupBy("symbol", "block")
        .applyInArrow(count_block_pairs, schema)
    )
    totals = aggregate_by(
        block_counts,
        ["symbol", "window_ms"],
        **{name: f"sum({name})" for name in count_columns},
    )
    return totals.filter("a_quotes > 0")


def _scan_array(array_expr: str, initial_state: str, step_expr: str) -> str:
    """Build a SQL scan: like ``aggregate``, but returning ``initial_state`` and every subsequent state.

    ``step_expr`` can reference ``state`` and ``item``.
    """
    next_state = f"transform(slice(states, -1, 1), state -> {step_expr})"
    return f"aggregate({array_expr}, array({initial_state}), (states, item) -> states || {next_state})"


def _position_struct(net_lots: str, profit: str) -> str:
    return f"named_struct('net_lots', {net_lots}, 'profit', {profit})"


def _compute_opening_positions(hours: pa.Table) -> pa.Table:
    """Compute one symbol's hourly opening positions from each hour's ``outcomes``, indexed by opening lots."""
    rows = hours.sort_by("block").to_pylist()
    position = {"net_lots": np.int32(0), "profit": 0.0}
    for row in rows:
        outcomes, row["opening"] = row.pop("outcomes"), position
        outcome = outcomes[len(outcomes) // 2 + position["net_lots"]]
        position = {
            "net_lots": np.int32(outcome["net_lots"]),
            "profit": position["profit"] + outcome["profit"],
        }
    return pa.Table.from_pylist(rows)


def apply_position_limit(opportunities: DataFrame, max_lots: int = 3) -> DataFrame:
    """Simulate each symbol's opportunities in time order, skipping those that would exceed ``max_lots``.

    Each decision depends on all earlier ones, but there are only ``2 * max_lots + 1`` possible
    positions. Every hour is therefore first simulated in parallel from each of them. Chaining the
    hourly outcomes gives each hour's actual opening position, from which the hour is replayed.
    """
    order_struct = "struct(time_sec, direction, if(forward, 1, -1) AS lots, profit_depth_500_usdt AS profit)"
    hour_keys = ["symbol", f"time_sec div {BLOCK_SEC} AS block"]
    hours = stage(
        aggregate_by(
            opportunities, hour_keys, moves=f"sort_array(collect_list({order_struct}))"
        ),
        "moves",
    )
    updated_position = _position_struct(
        "state.net_lots + item.lots", "state.profit + item.profit"
    )
    step_expr = (
        f"if(abs(state.net_lots + item.lots) <= {max_lots}, {updated_position}, state)"
    )

    closing_position = f"aggregate(moves, {_position_struct('opening', '0D')}, (state, item) -> {step_expr})"
    outcomes = derive(
        hours,
        outcomes=f"transform(sequence({-max_lots}, {max_lots}), opening -> {closing_position})",
    )
    schema = (
        "symbol string, block bigint, opening struct<net_lots: int, profit: double>"
    )
    openings = (
        outcomes.drop("moves")
        .groupBy("symbol")
        .applyInArrow(_compute_opening_positions, schema)
    )

    replayed = derive(
        hours.join(openings, ["symbol", "block"]),
        path=_scan_array("moves", "opening", step_expr),
    )
    transitions = (
        "arrays_zip(moves, slice(path, 1, size(moves)), slice(path, 2, size(moves)))"
    )
    return replayed.selectExpr(
        "symbol", f"inline({transitions}) AS (move, before, after)"
    ).selectExpr(
        "symbol",
        "move.time_sec",
        "move.direction",
        "after.net_lots != before.net_lots AS taken",
        "after.net_lots",
        "after.profit AS running_profit_usdt",
    )
