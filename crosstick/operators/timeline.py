"""Time-series operators that stay parallel under key skew.

A window or range join keyed by symbol alone would send the busiest symbol's entire history to
one task, so these operators also partition by time block. Block boundaries are handled in one
of two ways: for a bounded range, rows near a boundary are replicated into neighbouring blocks;
for an unbounded range, one or two rows per block are merged in a later pass.

Times are non-negative integers in any unit.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstick.frames import derive, struct_of, aggregate_by
from crosstick.session import stage

# Block widths for series with at most a few rows per millisecond and per second, respectively.
BLOCK_MS = 300_000
BLOCK_SEC = 3_600

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(keys: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build a SQL window clause partitioned by ``keys``."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def range_window(
    keys: Sequence[str], time_col: str, start_offset: int, end_offset: int
) -> str:
    """Build a range window between two time offsets from the current row; negative offsets precede it."""
    start, end = (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        for offset in (start_offset, end_offset)
    )
    return over(keys, time_col, f"RANGE BETWEEN {start} AND {end}")


def assign_time_blocks(
    df: DataFrame, time_col: str, width: int, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign each row a time ``block``, replicating rows near a boundary into neighbouring blocks.

    A window over a block then covers ``back`` before to ``ahead`` after each of its original
    rows, which are flagged as ``own``. Filter on ``own`` afterwards to drop the replicas.
    """
    block_expr = f"explode(sequence(({time_col} - {ahead}) div {width}, ({time_col} + {back}) div {width})) AS block"
    return derive(df.selectExpr("*", block_expr), own=f"block = {time_col} div {width}")


def range_join_keys(
    left_time: str, right_time: str, low: int, high: int
) -> tuple[str, str]:
    """Build join keys that match each pair with ``low <= right_time - left_time <= high`` exactly once.

    Each left row falls in one time band; each right row is exploded into the one or two bands it can match.
    """
    width = 2 * (high - low + 1)
    candidate_bands = f"sequence(({right_time} - ({high})) div {width}, ({right_time} - ({low})) div {width})"
    # A nullable band would cause a filter to be pushed down on the left side only, which prevents
    # scan reuse when both sides read the same source.
    return f"coalesce({left_time} div {width}, -1)", f"explode({candidate_bands})"


def range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    bounds: tuple[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys`` where the right time minus the left time lies within ``bounds``, inclusive.

    The two sides must not share column names other than the keys. The result keeps the left
    row's ``band``, so a grouping that includes the keys and the band needs no further shuffle.
    """
    left_band, right_bands = range_join_keys(*time_cols, *bounds)
    right_aliases = {key: f"right_{key}" for key in (*keys, "band")}
    right = right.selectExpr("*", f"{right_bands} AS band").withColumnsRenamed(
        right_aliases
    )
    keys_match = " AND ".join(
        f"{key} = {alias}" for key, alias in right_aliases.items()
    )
    offset = f"{time_cols[1]} - {time_cols[0]}"
    condition = F.expr(
        f"{keys_match} AND {offset} >= {bounds[0]} AND {offset} <= {bounds[1]}"
    )
    return (
        derive(left, band=left_band)
        .join(right, condition, how)
        .drop(*right_aliases.values())
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    nearest: bool = False,
) -> DataFrame:
    """Add a ``fact`` struct to each left row: the latest right row at most ``tolerance`` older, or null.

    With ``nearest``, a later right row within the tolerance is used if it is strictly closer. Right rows
    must be unique per key and time. The inputs are unioned and sorted, so no candidate pairs are generated.
    """
    value_columns = [column for column in right.columns if column not in keys]
    merged = left.unionByName(
        right.selectExpr(*keys, time_col, f"{struct_of(value_columns)} AS given"), True
    )
    blocks = assign_time_blocks(
        merged, time_col, BLOCK_MS, back=tolerance, ahead=tolerance if nearest else 0
    )
    matched = derive(
        blocks, fact=f"last(given, true) {over([*keys, 'block'], time_col)}"
    )
    if nearest:
        matched = derive(
            matched,
            later=f"last(given, true) {over([*keys, 'block'], f'{time_col} DESC')}",
        )
        is_later_closer = f"fact IS NULL OR later.{time_col} - {time_col} < {time_col} - fact.{time_col}"
        matched = derive(matched, fact=f"if({is_later_closer}, later, fact)")
    match_within_tolerance = (
        f"if(abs(fact.{time_col} - {time_col}) <= {tolerance}, fact, NULL) AS fact"
    )
    return matched.filter("own AND given IS NULL").selectExpr(
        *left.columns, match_within_tolerance
    )


_COMBINE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def running(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    aggregates: Mapping[str, tuple[str, str]],
    backward: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's whole history, up to and including the row's time.

    ``aggregates`` maps a new column to ``("sum" | "min" | "max", expression)``. With
    ``backward`` they cover the row's time and everything later. The result also includes ``block``.
    """
    df = derive(stage(df, "running"), block=f"{time_col} div {width}")
    block_keys = [*keys, "block"]
    sort_direction = " DESC" if backward else ""
    block_totals = aggregate_by(
        df,
        block_keys,
        **{name: f"{func}({expr})" for name, (func, expr) in aggregates.items()},
    )
    prefix_totals = derive(
        block_totals,
        **{
            name: f"{func}({name}) {over(keys, 'block' + sort_direction, FRAME_BEFORE_CURRENT_ROW)}"
            for name, (func, _) in aggregates.items()
        },
    )
    running_exprs = {
        name: _COMBINE_EXPRS[func].format(
            name, f"{func}({expr}) {over(block_keys, time_col + sort_direction)}"
        )
        for name, (func, expr) in aggregates.items()
    }
    return derive(df.join(prefix_totals, block_keys), **running_exprs)


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    threshold: int,
    widths: Sequence[int],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find consecutive rows of a key that are more than ``threshold`` apart.

    Returns the keys and the structs ``before`` and ``after`` with the position and the ``carry``
    columns. Positions must be unique per key. ``widths`` must be ascending, each a multiple of
    the previous one. Each pass finds the gaps within blocks of one width; only the first and
    last row of each block are compared in the next pass.
    """
    is_gap = f"after.{position} - before.{position} > {threshold}"
    # ``after`` is the current row and ``before`` its predecessor. A row stays ``unsettled`` while it is
    # first in its block with no predecessor yet, or last and so may precede a later block's first row.
    df = df.selectExpr(
        *keys,
        position,
        f"{struct_of([position, *carry])} AS after",
        "true AS unsettled",
    )
    df = derive(df, before="if(false, after, NULL)")
    for block in (*(f"{position} div {width}" for width in widths), "0"):
        # Gaps found in earlier passes stay partitioned by the smallest block width to avoid skew.
        window = over(
            [*keys, "unsettled", f"if(unsettled, {block}, {position} div {widths[0]})"],
            position,
        )
        df = derive(
            df,
            before=f"coalesce(before, lag(after) {window})",
            last=f"lead(true) {window} IS NULL",
        )
        df = derive(df, unsettled="unsettled AND (before IS NULL OR last)").drop("last")
        df = df.filter(f"unsettled OR {is_gap}")
    return df.filter(is_gap).selectExpr(*keys, "before", "after")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    max_gap: int,
    totals: Mapping[str, str],
    same: Sequence[str] = (),
    keep: str = "true",
) -> DataFrame:
    """Group consecutive rows into sessions while they are at most ``max_gap`` apart and match on ``same``.

    Returns the sessions that satisfy ``keep``, with ``run_start``, ``run_end`` and ``totals``. Each
    entry in ``totals`` must aggregate the column of the same name (``{"peak": "max(peak)"}``), since it
    is applied twice: within blocks, then across the partial sessions at block boundaries.
    """

    def merge_intervals(
        intervals: DataFrame, partition_keys: list[str], merge_condition: str
    ) -> DataFrame:
        window = over(partition_keys, "run_start")
        values_match = "".join(
            f" AND {column} = lag({column}) {window}" for column in same
        )
        continues_session = f"run_start - lag(run_end) {window} <= {max_gap} AND {merge_condition.format(window)}{values_match}"
        flagged = derive(
            intervals,
            opens=f"if({continues_session}, 0, 1)",
            at_edge=f"lag(true) {window} IS NULL OR lead(true) {window} IS NULL",
        )
        with_session_ids = derive(
            flagged,
            run=f"sum(opens) {over(partition_keys, 'run_start', FRAME_THROUGH_CURRENT_ROW)}",
        )
        bounds = {
            "run_start": "min(run_start)",
            "run_end": "max(run_end)",
            "at_edge": "bool_or(at_edge)",
        }
        return aggregate_by(
            with_session_ids, [*partition_keys, "run", *same], **bounds, **totals
        )

    point_intervals = derive(
        df, run_start=time_col, run_end=time_col, block=f"{time_col} div {width}"
    )
    block_sessions = merge_intervals(point_intervals, [*keys, "block"], "true").filter(
        f"at_edge OR {keep}"
    )
    # Interior sessions are complete and stay partitioned by block; boundary sessions are merged under ``lane = -1``.
    with_merge_key = derive(block_sessions, lane="if(at_edge, -1, block)")
    sessions = merge_intervals(
        with_merge_key, [*keys, "lane"], "block != lag(block) {}"
    ).filter(keep)
    return sessions.selectExpr(*keys, *same, "run_start", "run_end", *totals)
