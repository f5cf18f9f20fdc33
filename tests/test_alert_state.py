"""Tests for the stateful alert functions under arbitrary arrival orders and micro-batch boundaries."""

import sys
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstick.streaming.alerts import throttle, watch_feed

LATENESS, LIMIT = 6, 5

# Each event is (event time, profit, arrival delay, end-of-batch flag).
EVENT = st.tuples(
    st.integers(100, 160), st.integers(1, 3), st.integers(0, LATENESS), st.booleans()
)
EVENTS = st.lists(EVENT, min_size=1, max_size=30)


class FakeGroupState:
    """The subset of Spark's ``GroupState`` API that the alert functions use."""

    def __init__(self):
        self.exists = False
        self.get = None
        self.watermark = 0
        self.timeout = None

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self) -> int:
        return self.watermark

    def setTimeoutTimestamp(self, timestamp_ms: int) -> None:
        self.timeout = timestamp_ms


def batches(events: list[tuple]) -> Iterator[np.ndarray]:
    """Split events into micro-batches of (event times, profits), in arrival order."""
    sorted_events = np.array(sorted(events, key=lambda event: event[0] + event[2]))
    return (
        batch.T[:2]
        for batch in np.split(sorted_events, np.flatnonzero(sorted_events[:-1, 3]) + 1)
    )


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(EVENTS)
def test_throttle_matches_brute_force(events):
    state = FakeGroupState()
    alerts = {}
    dropped_counts = []
    for times, profits in batches(events):
        batch_pdf = pd.DataFrame({"ts_ms": [times], "profit_usdt": [profits]})
        for change in next(
            throttle(
                ("S", "d"),
                iter([batch_pdf]),
                state,
                LIMIT,
                LATENESS,
                dropped_counts.append,
            )
        ).itertuples():
            alerts[change.alert_ms] = change
        assert len(state.get[2]) <= LATENESS + 1 and not any(dropped_counts)

    remaining, expected = {event[0] for event in events}, {}
    while remaining:
        alert_ms = min(remaining)
        window_times = {time for time in remaining if time < alert_ms + LIMIT}
        expected[alert_ms] = (
            max(event[1] for event in events if event[0] == alert_ms),
            len(window_times) - 1,
        )
        remaining -= window_times
    assert {
        ms: (row.profit_usdt, row.muted_times)
        for ms, row in alerts.items()
        if not row.withdrawn
    } == expected


def test_throttle_python_overhead_scales_with_alerts_not_signals():
    rng = np.random.default_rng(1)
    state = FakeGroupState()
    dropped_counts = []
    step_counter = count()
    times = rng.choice(3_000_000, 1_000_000, replace=False)
    profits = rng.random(1_000_000)
    batch_pdf = pd.DataFrame(
        {"ts_ms": np.split(times, 8), "profit_usdt": np.split(profits, 8)}
    )

    def count_steps(*_):
        next(step_counter)
        return count_steps

    original_tracer = sys.gettrace()
    sys.settrace(count_steps)
    try:
        changes = next(
            throttle(
                ("S", "d"),
                iter([batch_pdf]),
                state,
                20_000,
                22_000,
                dropped_counts.append,
            )
        )
    finally:
        sys.settrace(original_tracer)

    expected = []
    for ms, profit in sorted(zip(times.tolist(), profits.tolist(), strict=True)):
        if expected and ms - expected[-1][0] < 20_000:
            expected[-1][2] += 1
        else:
            expected.append([ms, profit, 0])
    assert (
        changes[["alert_ms", "profit_usdt", "muted_times"]].values.tolist() == expected
    )
    assert next(step_counter) < 50_000
    late_pdf = pd.DataFrame({"ts_ms": [[5]], "profit_usdt": [[1]]})
    next(
        throttle(
            ("S", "d"), iter([late_pdf]), state, 20_000, 22_000, dropped_counts.append
        )
    )
    assert dropped_counts == [0, 1]


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(EVENTS, st.integers(0, 2 * LIMIT))
def test_watch_feed_detects_gaps(events, idle_ms):
    state = FakeGroupState()
    alerts = {}
    dropped_counts = []

    def process_batch(*time_arrays: np.ndarray) -> None:
        batch_pdf = pd.DataFrame(
            {"first_ms": list(time_arrays), "last_ms": list(time_arrays)}
        )
        for change in next(
            watch_feed(
                ("v", "S"),
                iter([batch_pdf]),
                state,
                LIMIT,
                LATENESS + 1,
                dropped_counts.append,
            )
        ).itertuples():
            alerts[change.last_seen_ms] = change

    for times, _ in batches(events):
        process_batch(times)
    event_times = sorted({event[0] for event in events})
    state.watermark = event_times[-1] + idle_ms - (LATENESS + 1)
    if state.watermark > state.timeout:
        process_batch()

    raised = {
        ms: row.resumed_ms
        for ms, row in alerts.items()
        if row.raised and not row.withdrawn
    }
    assert (raised.pop(event_times[-1], None) is pd.NA) == (idle_ms > LIMIT)
    assert raised == {
        start: end for start, end in pairwise(event_times) if end - start > LIMIT
    }
