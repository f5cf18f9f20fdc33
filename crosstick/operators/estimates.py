"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from crosstick.frames import all_not_null, derive, aggregate_by, union_all
from crosstick.functions import clock, routes
from crosstick.functions.values import quoted
from crosstick.operators.timeline import FRAME_THROUGH_CURRENT_ROW, over
from crosstick.settings import DEFAULTS, Settings
from crosstick.sources.events import parse_lines

# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 kB.
SKETCH_BITS = 14


def estimate_roi_quantiles(results: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 ROI per symbol and direction."""
    stats = aggregate_by(
        results,
        ["symbol", "direction"],
        opportunities="count(*)",
        max_roi_pct="max(roi_pct)",
        cuts=f"percentile_approx(roi_pct, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})",
    )
    return stats.selectExpr(
        "*", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
    ).drop("cuts")


def estimate_feed_latency(
    feeds: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate venue-to-broker latency quantiles per dataset and venue, by day and overall."""
    lines = union_all(
        derive(feed, dataset=quoted(name)) for name, feed in feeds.items()
    )
    events = parse_lines(lines, ["exchange", "ts_event_ms"])
    events = events.filter(
        f"{routes.is_compared_venue(settings)} AND ts_event_ms IS NOT NULL"
    )
    delays = events.selectExpr(
        "dataset", "exchange", "dt", f"{clock.delay_ms('ts_event_ms')} AS delay"
    )
    feed_keys = ["dataset", "exchange"]
    stats = delays.groupingSets([[*feed_keys, "dt"], feed_keys], *feed_keys, "dt").agg(
        count("*").alias("messages"),
        F.max("delay").alias("max_ms"),
        percentile_approx(
            col("delay").cast("double"), [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
        ).alias("cuts"),
    )
    return stats.selectExpr(
        *feed_keys,
        "coalesce(dt, 'all') AS period",
        "messages",
        "max_ms",
        "cuts[0] AS p50_ms",
        "cuts[1] AS p95_ms",
        "cuts[2] AS p99_ms",
    )


def build_daily_trade_sketches(
    lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count trade messages and build an HLL sketch of distinct trades per venue and archive day."""
    trades = parse_lines(lines, ["exchange", "symbol", "trade_id"])
    return aggregate_by(
        trades.filter(
            f"{routes.is_compared_venue(settings)} AND {all_not_null('symbol', 'trade_id')}"
        ),
        ["exchange", "dt"],
        messages="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(symbol, trade_id), {SKETCH_BITS})",
    )


def estimate_distinct_trades_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct trade counts using only the daily sketches."""
    return sketches.selectExpr(
        "exchange",
        "dt",
        "messages",
        "hll_sketch_estimate(sketch) AS day_trades",
        f"hll_sketch_estimate(hll_union_agg(sketch) {over(['exchange'], 'dt', FRAME_THROUGH_CURRENT_ROW)}) AS trades_to_date",
    )
