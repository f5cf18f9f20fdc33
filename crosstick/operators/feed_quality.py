"""Data quality checks for feed faults that can create false opportunities or hide real ones."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock, routes
from crosstick.functions.values import EPSILON, total, parse_bigint
from crosstick.operators.gap import BAD_TICK_BPS
from crosstick.operators.market import MARKET_KEYS
from crosstick.operators.timeline import (
    BLOCK_MS,
    asof_join,
    find_gaps,
    assign_time_blocks,
    running,
    sessionize,
)
from crosstick.settings import DEFAULTS, Settings
from crosstick.sources.schemas import QUOTE_FIELDS


def find_quote_gaps(
    quotes: DataFrame, settings: Settings = DEFAULTS, gap_threshold_ms: int = 5_000
) -> DataFrame:
    """Find gaps in each venue's quote feed and count the other venue's quotes during each gap.

    Distinct quote timestamps are numbered sequentially across both venues. All timestamps inside a gap
    belong to the other venue, so subtracting sequence numbers counts them regardless of gap length.
    """
    timestamps = aggregate_by(
        quotes.where(f"{routes.is_compared_venue(settings)} AND bid_price IS NOT NULL"),
        ["symbol", "ts_ms"],
        a=f"bool_or({routes.is_first_venue(settings)})",
        b=f"bool_or({routes.is_second_venue(settings)})",
    )
    numbered = running(
        timestamps, ["symbol"], "ts_ms", BLOCK_MS, {"moment": ("sum", "1")}
    )
    venue_a, venue_b = settings.venues
    feeds = numbered.selectExpr(
        "*", f"stack(2, '{venue_a}', a, '{venue_b}', b) AS (exchange, quoted)"
    ).where("quoted")
    return find_gaps(
        feeds, MARKET_KEYS, "ts_ms", gap_threshold_ms, [BLOCK_MS], carry=["moment"]
    ).selectExpr(
        *MARKET_KEYS,
        "before.ts_ms AS from_ms",
        "after.ts_ms AS to_ms",
        "after.ts_ms - before.ts_ms AS gap_ms",
        "after.moment - before.moment - 1 AS other_quotes",
    )


def compute_quote_coverage(
    valid_quotes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the seconds with a valid quote from both venues or from only one, per symbol and date."""
    coverage_by_second = aggregate_by(
        valid_quotes.where(routes.is_compared_venue(settings)),
        ["symbol", "time_sec"],
        a=f"bool_or({routes.is_first_venue(settings)})",
        b=f"bool_or({routes.is_second_venue(settings)})",
    )
    return aggregate_by(
        coverage_by_second,
        ["symbol", f"{clock.DATE_OF_SECOND} AS dt"],
        both_seconds="count_if(a AND b)",
        a_only_seconds="count_if(NOT b)",
        b_only_seconds="count_if(NOT a)",
        comparable_share="count_if(a AND b) / count(*)",
    )


def summarize_opportunity_causes(opportunities: DataFrame) -> DataFrame:
    """Aggregate quote opportunities by symbol and ``cause`` (``unsound_quote``, ``bad_tick`` or ``market``)."""
    cause_expr = f"""CASE WHEN NOT (a.sound AND b.sound) THEN 'unsound_quote'
        WHEN abs({routes.gap_bps("a", "b")}) >= {BAD_TICK_BPS} THEN 'bad_tick' ELSE 'market' END"""
    return aggregate_by(
        opportunities,
        ["symbol", f"{cause_expr} AS cause"],
        opportunities="count(*)",
        total_profit_usdt=total("profit_usdt"),
        max_roi_pct="max(roi_pct)",
    )


def find_stale_quote_periods(
    valid_quotes: DataFrame, min_duration_ms: int = 3_000, max_gap_ms: int = 5_000
) -> DataFrame:
    """Find periods of at least ``min_duration_ms`` in which a venue repeated an identical quote."""
    stale_periods = sessionize(
        derive(valid_quotes, quotes="1L"),
        MARKET_KEYS,
        "ts_ms",
        BLOCK_MS,
        max_gap_ms,
        totals={"quotes": "sum(quotes)"},
        same=list(QUOTE_FIELDS),
        keep=f"run_end - run_start >= {min_duration_ms}",
    )
    return stale_periods.selectExpr(
        *MARKET_KEYS,
        "run_start AS from_ms",
        "run_end AS to_ms",
        "quotes",
        "bid_price",
        "ask_price",
    )


def detect_price_spikes(
    valid_quotes: DataFrame,
    lookback_ms: int = 30_000,
    min_samples: int = 5,
    threshold_pct: float = 2.0,
) -> DataFrame:
    """Return quotes whose mid price deviates from the exact rolling median by more than ``threshold_pct``.

    Spark would re-sort the whole window frame for every row. The pandas rolling median updates in
    logarithmic time, so each time block of a few minutes is processed in pandas.
    """

    def detect_block_spikes(block: pa.Table) -> pa.Table:
        block = block.sort_by("ts_ms")
        timestamps = block["ts_ms"].to_numpy()
        mids = block["mid"].to_numpy()
        sample_counts = timestamps.searchsorted(timestamps) - timestamps.searchsorted(
            timestamps - lookback_ms
        )
        medians = mids
        # Skip the rolling median when the block's entire price range is within the threshold.
        if 100 * (mids.max() - mids.min()) > threshold_pct * mids.min():
            series = pd.Series(
                mids, pd.to_timedelta(timestamps - timestamps[0], unit="ms")
            )
            medians = (
                series.rolling(pd.Timedelta(milliseconds=lookback_ms), closed="left")
                .median()
                .to_numpy()
            )
        deviations = 100 * (mids - medians) / medians
        is_spike = block["own"].to_numpy() & (sample_counts >= min_samples)
        is_spike &= abs(deviations) > threshold_pct + float(EPSILON)
        metrics = {
            "neighbours": sample_counts,
            "median_mid": medians,
            "deviation_pct": deviations,
        }
        return pa.table(
            {name: block[name] for name in (*MARKET_KEYS, "ts_ms", "mid")} | metrics
        ).filter(is_spike)

    mids = valid_quotes.selectExpr(
        *MARKET_KEYS, "ts_ms", "(bid_price + ask_price) / 2 AS mid"
    )
    schema = (
        "exchange string, symbol string, ts_ms bigint, mid double,"
        " neighbours bigint, median_mid double, deviation_pct double"
    )
    return (
        assign_time_blocks(mids, "ts_ms", BLOCK_MS, back=lookback_ms)
        .groupBy(*MARKET_KEYS, "block")
        .applyInArrow(detect_block_spikes, schema)
    )


def compare_books_to_quotes(
    top_of_book: DataFrame, valid_quotes: DataFrame, max_offset_ms: int = 1_000
) -> DataFrame:
    """Compare each order book's best bid and ask with the nearest quote in time for the same market."""
    quotes = valid_quotes.selectExpr(*MARKET_KEYS, "ts_ms", "bid_price", "ask_price")
    return asof_join(
        top_of_book, quotes, MARKET_KEYS, "ts_ms", max_offset_ms, nearest=True
    ).selectExpr(
        *MARKET_KEYS,
        "time_sec",
        "best_bid AS book_bid",
        "best_ask AS book_ask",
        "fact.ts_ms - ts_ms AS offset_ms",
        "best_bid - fact.bid_price AS bid_diff",
        "best_ask - fact.ask_price AS ask_diff",
    )


def find_missing_trade_ids(distinct_trades: DataFrame) -> DataFrame:
    """Find the missing ranges in each market's sequence of numeric trade IDs."""
    trade_ids = distinct_trades.selectExpr(
        *MARKET_KEYS, f"{parse_bigint('trade_id', 18)} AS number"
    )
    # These block widths limit each window partition to about two million of the 10**18 possible IDs.
    id_gaps = find_gaps(
        trade_ids.where("number IS NOT NULL").distinct(),
        MARKET_KEYS,
        "number",
        1,
        [2**20, 2**40],
    )
    return id_gaps.selectExpr(
        *MARKET_KEYS,
        "before.number + 1 AS first_missing",
        "after.number - 1 AS last_missing",
        "after.number - before.number - 1 AS missing_count",
    )
