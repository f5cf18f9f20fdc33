"""Streaming alerts for throttled signals and stale feeds.

Both are emitted immediately, based on the data received so far. An out-of-order event within the
allowed lateness can invalidate an alert, which is then updated or retracted in the keyed table.
Per-key state covers only those last few seconds, regardless of micro-batch size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crosstick.frames import derive
from crosstick.functions import routes
from crosstick.operators import quotes
from crosstick.sources.events import parse_market_events
from crosstick.sources.schemas import QUOTES
from crosstick.streaming.job import KeyedJob
from crosstick.streaming.pairing import join_quote_streams
from crosstick.streaming.thinning import partial_aggregate

_ROUTE_KEYS = ["symbol", "direction"]
_FEED_KEYS = ["exchange", "symbol"]


@dataclass
class Alert:
    """An emitted signal and the number of later signal timestamps it has suppressed."""

    alert_ms: int
    profit_usdt: float
    muted_times: int = 0


def _throttle_alerts(
    finalized: Sequence[Alert],
    timestamps: np.ndarray,
    profits: np.ndarray,
    quiet_ms: int,
) -> list[Alert]:
    """Extend the ``finalized`` alerts with later, ascending timestamps, skipping each cooldown by binary search."""
    alerts = [replace(alert) for alert in finalized]
    idx = 0
    while idx < len(timestamps):
        if not alerts or timestamps[idx] - alerts[-1].alert_ms >= quiet_ms:
            alerts.append(Alert(int(timestamps[idx]), float(profits[idx])))
            idx += 1
        next_idx = int(timestamps.searchsorted(alerts[-1].alert_ms + quiet_ms))
        alerts[-1].muted_times += next_idx - idx
        idx = next_idx
    return alerts


def throttle(
    route: tuple,
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
    quiet_ms: int,
    straggle_ms: int,
    count_lost: Callable[[int], None],
) -> Iterator[pd.DataFrame]:
    """Update one route's alerts with new signals, dropping any more than ``straggle_ms`` behind an earlier batch.

    State holds the last alert before the ``open_from`` cutoff and the maximum profit per timestamp from the cutoff on.
    """
    cutoff_ms, last_finalized, timestamps, profits = (
        state.get if state.exists else (0, [], [], [])
    )
    finalized, timestamps, profits = (
        [Alert(*alert) for alert in last_finalized],
        [np.array(timestamps, np.int64)],
        [np.array(profits)],
    )
    previous_alerts = _throttle_alerts(finalized, *timestamps, *profits, quiet_ms)

    for chunk in chunks:
        timestamps.extend(chunk["ts_ms"])
        profits.extend(chunk["profit_usdt"])
    max_profits = (
        pd.Series(np.concatenate(profits)).groupby(np.concatenate(timestamps)).max()
    )
    count_lost(num_dropped := int(max_profits.index.searchsorted(cutoff_ms)))
    timestamps, profits = (
        max_profits.index.to_numpy()[num_dropped:],
        max_profits.to_numpy()[num_dropped:],
    )
    current_alerts = _throttle_alerts(finalized, timestamps, profits, quiet_ms)
    changes = {
        alert.alert_ms: (*route, *astuple(alert), True) for alert in previous_alerts
    }
    changes |= {
        alert.alert_ms: (*route, *astuple(alert), False) for alert in current_alerts
    }

    cutoff_ms = max(cutoff_ms, int(timestamps[-1]) - straggle_ms)
    cutoff_idx = timestamps.searchsorted(cutoff_ms)
    last_finalized = [
        astuple(alert)
        for alert in _throttle_alerts(
            finalized, timestamps[:cutoff_idx], profits[:cutoff_idx], quiet_ms
        )[-1:]
    ]
    state.update(
        (
            cutoff_ms,
            last_finalized,
            timestamps[cutoff_idx:].tolist(),
            profits[cutoff_idx:].tolist(),
        )
    )
    yield pd.DataFrame(
        changes.values(),
        columns=[*_ROUTE_KEYS, "alert_ms", "profit_usdt", "muted_times", "withdrawn"],
    )


class SignalAlerts(KeyedJob):
    """Emits at most one alert per symbol and direction every 20 seconds of event time."""

    name = "signal_alerts"
    inputs = (QUOTES.capture,)
    schema = "symbol string, direction string, alert_ms bigint, profit_usdt double, muted_times bigint"
    key = (*_ROUTE_KEYS, "alert_ms")
    time_column = "alert_ms"

    quiet_ms = settles_ms = 20_000

    _STATE = """
        open_from bigint, last array<struct<alert_ms: bigint, profit_usdt: double, muted_times: bigint>>,
        times array<bigint>, profits array<double>"""

    def transform(self, messages: DataFrame) -> DataFrame:
        signals = quotes.build_signal_candidates(
            join_quote_streams(self, messages), self.settings
        )
        partial_aggs = partial_aggregate(
            signals,
            [*_ROUTE_KEYS, "ts_ms"],
            {"profit_usdt": "max"},
            bundle_by=_ROUTE_KEYS,
        )
        # A signal can arrive as late as its second quote, which may be one join window newer than the signal.
        straggle_ms = self.watermark_delay_ms + self.settings.window_ms
        return partial_aggs.groupBy(*_ROUTE_KEYS).applyInPandasWithState(
            partial(
                throttle,
                quiet_ms=self.quiet_ms,
                straggle_ms=straggle_ms,
                count_lost=self.stragglers.add,
            ),
            f"{self.schema}, withdrawn boolean",
            self._STATE,
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.put(batch_df, delete_when="withdrawn")


def _find_feed_gaps(timestamps: Sequence[int], limit_ms: int) -> dict[int, int | None]:
    """Map each gap's start to its end. The last of the ascending ``timestamps`` starts an open-ended gap."""
    return {
        start: end
        for start, end in pairwise([*timestamps, None])
        if end is None or end - start > limit_ms
    }


def watch_feed(
    feed: tuple,
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
    limit_ms: int,
    watermark_delay_ms: int,
    count_lost: Callable[[int], None],
) -> Iterator[pd.DataFrame]:
    """Update one feed's gaps when new activity intervals arrive or its state times out.

    State holds the timestamps that an out-of-order event could still fall between. The gap after the
    latest timestamp is always emitted; ``raised`` indicates whether it has exceeded ``limit_ms``.
    """
    stored_timestamps = state.get[0] if state.exists else []
    timestamp_arrays = (
        array
        for chunk in chunks
        for column in ("first_ms", "last_ms")
        for array in chunk[column]
    )
    new_timestamps = {ms for array in timestamp_arrays for ms in array.tolist()}
    timestamps = sorted(
        {
            *stored_timestamps,
            *(
                ms
                for ms in new_timestamps
                if not stored_timestamps
                or ms >= stored_timestamps[-1] - watermark_delay_ms
            ),
        }
    )
    count_lost(len(new_timestamps.difference(timestamps)))
    cutoff_ms = timestamps[-1] - watermark_delay_ms
    state.update(
        (
            [
                start
                for start, end in pairwise([*timestamps, None])
                if end is None or end >= cutoff_ms
            ],
        )
    )

    # The watermark lags the latest quote across all feeds by a fixed delay, so it serves as an event-time clock.
    timeout_ms = max(timestamps[-1] + limit_ms - watermark_delay_ms, 1)
    is_stale = state.getCurrentWatermarkMs() > timeout_ms
    if not is_stale:
        state.setTimeoutTimestamp(timeout_ms)

    changes = {
        start: (*feed, start, None, False, True)
        for start in _find_feed_gaps(stored_timestamps, limit_ms)
    }
    for start, end in _find_feed_gaps(timestamps, limit_ms).items():
        changes[start] = (*feed, start, end, is_stale or end is not None, False)
    columns = [*_FEED_KEYS, "last_seen_ms", "resumed_ms", "raised", "withdrawn"]
    yield pd.DataFrame(changes.values(), columns=columns).astype(
        {"resumed_ms": "Int64"}
    )


class StaleFeedAlerts(KeyedJob):
    """Raises an alert when a venue has not quoted a symbol for over 20 seconds and resolves it when quotes resume."""

    name = "silence_alerts"
    inputs = (QUOTES.capture,)
    output_mode = "update"
    has_timers = True
    schema = "exchange string, symbol string, last_seen_ms bigint, resumed_ms bigint, raised boolean"
    key = (*_FEED_KEYS, "last_seen_ms")
    time_column = "last_seen_ms"

    limit_ms = settles_ms = 20_000

    def transform(self, messages: DataFrame) -> DataFrame:
        events = self.admit(parse_market_events(messages, [], self.settings)).where(
            routes.is_compared_venue(self.settings)
        )
        # A gap over limit_ms cannot fit in a bucket of that width, so each bucket's first and last quote suffice.
        bucketed = derive(
            events, slot=f"ts_ms div {self.limit_ms}", first_ms="ts_ms", last_ms="ts_ms"
        )
        intervals = partial_aggregate(
            bucketed,
            [*_FEED_KEYS, "slot"],
            {"first_ms": "min", "last_ms": "max"},
            bundle_by=_FEED_KEYS,
        )
        grouped_by_feed = self.watermarked(intervals, "array_max(last_ms)").groupBy(
            *_FEED_KEYS
        )
        thresholds = {
            "limit_ms": self.limit_ms,
            "watermark_delay_ms": self.watermark_delay_ms,
        }
        return grouped_by_feed.applyInPandasWithState(
            partial(watch_feed, **thresholds, count_lost=self.stragglers.add),
            f"{self.schema}, withdrawn boolean",
            "times array<bigint>",
            self.output_mode,
            GroupStateTimeout.EventTimeTimeout,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.put(batch_df, delete_when="withdrawn")

    def result(self) -> DataFrame:
        """Return the raised alerts. Open alerts are measured up to the latest quote across all feeds."""
        return self.spark.sql(
            """SELECT exchange, symbol, last_seen_ms, resumed_ms,
                   coalesce(resumed_ms, (SELECT max(last_seen_ms) FROM {silences})) - last_seen_ms AS silent_ms
               FROM {silences} WHERE raised""",
            silences=self.table.read(),
        )
