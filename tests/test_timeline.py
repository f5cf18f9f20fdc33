"""Compare block-wise operators with brute-force results, using small blocks so most rows lie near a boundary."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstick.frames import derive
from crosstick.operators import backtests, gap, timeline
from tests.builders import make_df
from tests.comparing import assert_rows_equal


def generate_time_series(
    seed: int, span: int = 400, step: int = 1
) -> list[tuple[str, int, int]]:
    """Return sorted (key, time, value) rows for a dense key, a sparse key and a single-row key."""
    rng = random.Random(seed)
    sizes = {"dense": span // 2, "single": 1, "sparse": 12}
    times = (
        (key, time)
        for key, size in sizes.items()
        for time in sorted(rng.sample(range(span), size))
    )
    return [(key, time * step, rng.choice((1, 1, 1, 2))) for key, time in times]


def create_time_series_df(spark, rows, prefix: str = ""):
    return make_df(
        spark, f"key string, {prefix}time bigint, {prefix}value bigint", rows
    )


@pytest.mark.parametrize("reach", [(-3, 3), (0, 20), (0, 0), (-9, -4)])
def test_range_join(spark, reach):
    left_rows = generate_time_series(1)
    right_rows = generate_time_series(2)

    joined_df = timeline.range_join(
        create_time_series_df(spark, left_rows),
        create_time_series_df(spark, right_rows, "other_"),
        ["key"],
        ("time", "other_time"),
        reach,
        "left",
    )

    def find_matching_times(key: str, time: int) -> list[int | None]:
        return [
            other
            for name, other, _ in right_rows
            if name == key and reach[0] <= other - time <= reach[1]
        ] or [None]

    expected = [
        (key, time, other)
        for key, time, _ in left_rows
        for other in find_matching_times(key, time)
    ]
    assert_rows_equal(joined_df.select("key", "time", "other_time"), expected)


@pytest.mark.parametrize("nearest", [False, True])
def test_asof_join(spark, nearest):
    step = timeline.BLOCK_MS // 5
    left_rows = generate_time_series(3, step=step) * 2
    right_rows = generate_time_series(4, step=step)

    joined_df = timeline.asof_join(
        create_time_series_df(spark, left_rows),
        create_time_series_df(spark, right_rows),
        ["key"],
        "time",
        2 * step,
        nearest,
    )

    def find_asof_time(key: str, time: int) -> int | None:
        candidates = [
            t
            for name, t, _ in right_rows
            if name == key and abs(t - time) <= 2 * step and (nearest or t <= time)
        ]
        return min(candidates, key=lambda t: (abs(t - time), t), default=None)

    assert_rows_equal(
        joined_df.select("key", "time", "fact.time"),
        [(key, time, find_asof_time(key, time)) for key, time, _ in left_rows],
    )


@pytest.mark.parametrize("backward", [False, True])
def test_running_aggregates(spark, backward):
    rows = generate_time_series(5) + generate_time_series(6)
    aggregates = {
        "total": ("sum", "value"),
        "rare": ("min", "if(value = 2, time, NULL)"),
    }

    result_df = timeline.running(
        create_time_series_df(spark, rows), ["key"], "time", 16, aggregates, backward
    )

    expected = []
    for key, time, _ in rows:
        window_rows = [
            (t, value)
            for name, t, value in rows
            if name == key and (t >= time if backward else t <= time)
        ]
        expected.append(
            (
                key,
                time,
                sum(v for _, v in window_rows),
                min((t for t, v in window_rows if v == 2), default=None),
            )
        )
    assert_rows_equal(result_df.select("key", "time", "total", "rare"), expected)


@pytest.mark.parametrize("widths", [[8], [4, 32], [1_000]])
def test_find_gaps(spark, widths):
    rows = generate_time_series(7)

    gaps_df = timeline.find_gaps(
        create_time_series_df(spark, rows), ["key"], "time", 2, widths
    )

    expected = [
        (a[0], a[1], b[1])
        for a, b in pairwise(rows)
        if a[0] == b[0] and b[1] - a[1] > 2
    ]
    assert_rows_equal(gaps_df.select("key", "before.time", "after.time"), expected)


@pytest.mark.parametrize("width", [2, 16, 1_000])
def test_sessionize(spark, width):
    rows = generate_time_series(8)
    input_df = derive(create_time_series_df(spark, rows), size="1L")

    sessions_df = timeline.sessionize(
        input_df,
        ["key"],
        "time",
        width,
        3,
        {"size": "sum(size)"},
        ["value"],
        keep="size > 1",
    )

    sessions = []
    for key, time, value in rows:
        if (
            sessions
            and sessions[-1][:2] == [key, value]
            and time - sessions[-1][3] <= 3
        ):
            sessions[-1][3:] = time, sessions[-1][4] + 1
        else:
            sessions.append([key, value, time, time, 1])
    assert_rows_equal(sessions_df, [session for session in sessions if session[4] > 1])


def test_positions_carry_over_from_hour_to_hour(spark):
    rng = random.Random(9)
    signals = [
        (key, time, "any", rng.random() < 0.55, float(value))
        for key, time, value in generate_time_series(9, step=400)
    ]
    schema = "symbol string, time_sec bigint, direction string, forward boolean, profit_depth_500_usdt double"

    result_df = backtests.apply_position_limit(
        make_df(spark, schema, signals), max_lots=2
    )

    expected, positions = [], {}
    for symbol, time, direction, forward, profit in signals:
        lots, cumulative_profit = positions.get(symbol, (0, 0.0))
        if executed := abs(target_lots := lots + (1 if forward else -1)) <= 2:
            positions[symbol] = target_lots, cumulative_profit + profit
        expected.append((symbol, time, direction, executed, *positions[symbol]))
    assert_rows_equal(result_df, expected)


def test_ewma_spans_blocks_and_long_time_gaps(spark):
    values = {
        (key, time): value
        for key, time, value in generate_time_series(10, step=45)
        + generate_time_series(11, step=7_001)
    }
    rows = [
        (key, time, 1e4 if value == 2 else -3.0)
        for (key, time), value in values.items()
    ]

    result_df = gap.add_gap_ewma(
        make_df(spark, "symbol string, time_sec bigint, gap_bps double", rows)
    )

    def compute_ewma(key: str, now: int) -> float:
        history = [
            (0.5 ** ((now - time) / 10), value)
            for name, time, value in rows
            if name == key and time <= now
        ]
        return sum(weight * value for weight, value in history) / sum(
            weight for weight, _ in history
        )

    assert_rows_equal(
        result_df,
        [(key, time, value, compute_ewma(key, time)) for key, time, value in rows],
    )


def test_ewma_includes_old_values_with_nonzero_weight(spark):
    rows = [("S", 5_399, 1e60), ("S", 7_200, 1.0), ("T", 0, 1e300), ("T", 9_000, 1.0)]

    result_df = gap.add_gap_ewma(
        make_df(spark, "symbol string, time_sec bigint, gap_bps double", rows)
    )

    assert_rows_equal(
        result_df.select("smoothed_bps"),
        [(1e60,), (1 + 1e60 * 0.5**180.1,), (1e300,), (1e300 * 0.5**900,)],
    )


def compute_trimmed_stats(values: np.ndarray) -> tuple:
    inliers, iterations = values, 0
    while (
        outlier_mask := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
    ).any():
        inliers = inliers[~outlier_mask]
        iterations = iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        float(inliers.mean()),
        float(inliers.std()),
    )


@pytest.mark.parametrize("resolution", [8, 4_096])
def test_trimming_is_exact_regardless_of_histogram_resolution(spark, resolution):
    samples = {
        "heavy": np.random.default_rng(12).standard_t(2, 600),
        "flat": np.full(20, 0.1),
        "single": np.ones(1),
    }
    rows = [
        (symbol, float(value)) for symbol, values in samples.items() for value in values
    ]

    baseline_df = gap.compute_robust_baseline(
        make_df(spark, "symbol string, gap_bps double", rows), resolution=resolution
    )

    assert_rows_equal(
        baseline_df,
        [
            (symbol, *compute_trimmed_stats(values))
            for symbol, values in samples.items()
        ],
    )


def test_trims_week_of_heavy_tailed_per_second_data_in_two_passes(spark, monkeypatch):
    values = np.random.default_rng(13).standard_t(2, 600_000)
    passes = []
    original_trim_pass = gap._trim_pass
    monkeypatch.setattr(
        gap, "_trim_pass", lambda *args: passes.append(1) or original_trim_pass(*args)
    )

    baseline_df = gap.compute_robust_baseline(
        spark.createDataFrame(pa.table({"gap_bps": values})).selectExpr(
            "*", "'S' AS symbol"
        )
    )

    assert_rows_equal(baseline_df, [("S", *compute_trimmed_stats(values))])
    assert len(passes) == 2 and compute_trimmed_stats(values)[2] > 8


@settings(database=None, derandomize=True)
@given(st.lists(st.integers(0, 9), max_size=40), st.data())
def test_range_counts(values, data):
    index_strategy = st.integers(0, len(values))
    queries = data.draw(
        st.lists(
            st.tuples(index_strategy, index_strategy, st.integers(-1, 10)), min_size=1
        )
    )
    start, stop, limits = np.array(
        [(min(a, b), max(a, b), limit) for a, b, limit in queries]
    ).T

    counts = backtests.count_below(np.array(values), start, stop, limits)

    assert list(counts) == [
        sum(v < limit for v in values[a:b])
        for a, b, limit in zip(start, stop, limits, strict=True)
    ]
