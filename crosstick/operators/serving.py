"""Dashboard queries over the keyed stores.

The queries take *writes*: rows of ``store_name``, ``rowkey``, ``cell``, ``val`` and ``version``,
where the highest version of each cell is its current value. A write log, a merged store and a
job's keyed table can all be represented in this schema.
"""

from pyspark.sql import DataFrame

from crosstick.frames import max_row_per_key, derive, aggregate_by
from crosstick.functions.values import number, total
from crosstick.operators.timeline import over
from crosstick.sinks.cells import CONFIRMATION_CELLS, QUOTE_RESULT_CELLS, SIGNAL_CELLS

CELL_KEY = ["store_name", "rowkey", "cell"]

# The timestamp of a well-formed row key, ``symbol|epoch_ms``; null for malformed keys.
KEY_MS = r"try_cast(regexp_extract(rowkey, r'^[^|]+\|([0-9]{1,13})\z', 1) AS bigint)"
KEY_SYMBOL = "substring_index(rowkey, '|', 1)"

_VALID_ENTRY = "entry.cell IS NOT NULL AND entry.val IS NOT NULL"
_DEPTH_PROFIT = "'profit_metrics:profit_depth_500_usdt'"


def get_rejected_puts(puts: DataFrame) -> DataFrame:
    """Return the puts that cannot be applied to a store, with a ``reason`` of ``no_key`` or ``no_cells``."""
    reason = f"""CASE WHEN coalesce(rowkey, '') = '' THEN 'no_key'
        WHEN exists(cells, entry -> {_VALID_ENTRY}) IS NOT TRUE THEN 'no_cells' END"""
    return derive(puts, reason=reason).filter("reason IS NOT NULL")


def puts_to_cell_writes(puts: DataFrame) -> DataFrame:
    """Explode a put log into valid cell writes, versioned by write time, then put ID, then entry position."""
    entries = puts.filter("rowkey != ''").selectExpr(
        "*", "posexplode(cells) AS (position, entry)"
    )
    return entries.filter(_VALID_ENTRY).selectExpr(
        "store_name",
        "rowkey",
        "entry.cell",
        "entry.val",
        "struct(written_at, put_id, position) AS version",
    )


def table_to_cell_writes(keyed_table: DataFrame, store_name: str) -> DataFrame:
    """Explode a job's keyed table into one write per non-null cell."""
    cells = keyed_table.selectExpr(
        f"'{store_name}' AS store_name",
        "rowkey",
        "explode(cells) AS (cell, val)",
        "0 AS version",
    )
    return cells.filter("val IS NOT NULL")


def current_cells(writes: DataFrame) -> DataFrame:
    """Return the latest version of each cell."""
    return max_row_per_key(writes, CELL_KEY, ["version"])


def _pivot_latest_cells(writes: DataFrame, /, **cells: str) -> DataFrame:
    """Pivot to one row per store and row key, with the latest value of each named cell as a column."""
    columns = {
        name: f"max_by(val, version) FILTER (WHERE cell = {cell})"
        for name, cell in cells.items()
    }
    return aggregate_by(writes, ["store_name", "rowkey"], **columns)


def _scan_top_keys(
    df: DataFrame, limit: int, newest: bool, by_time: bool, per_symbol: bool
) -> DataFrame:
    """Return the top ``limit`` keys with their rank (``place``). Each task emits only its local top rows."""
    sort_direction = "DESC" if newest else "ASC"
    order_by = (
        f"{KEY_MS} {sort_direction} NULLS LAST, rowkey {sort_direction}"
        if by_time
        else f"rowkey {sort_direction}"
    )
    partition_key = "key_symbol" if per_symbol else "store_name"
    ranked = derive(
        derive(df, key_symbol=KEY_SYMBOL),
        place=f"row_number() {over([partition_key], order_by)}",
    )
    return ranked.filter(f"place <= {int(limit)}")


def latest_signals(
    writes: DataFrame, limit: int = 5, by_time: bool = False, per_symbol: bool = True
) -> DataFrame:
    """Return the latest live signals, with a placeholder for each missing cell.

    Keys are sorted lexicographically, like a reverse scan of the store, or by their timestamp if
    ``by_time`` is set. If ``per_symbol`` is false, the limit applies to the whole store.
    """
    signals = _pivot_latest_cells(
        writes.filter(f"store_name = '{SIGNAL_CELLS.store}'"),
        readable_time="'time:val'",
        symbol="'info:sym'",
        direction="'info:dir'",
        profit_usdt="'signal:profit_usdt'",
    )
    return _scan_top_keys(signals, limit, True, by_time, per_symbol).selectExpr(
        "rowkey",
        "key_symbol",
        "place",
        "coalesce(readable_time, 'N/A') AS readable_time",
        "coalesce(symbol, 'Unknown') AS symbol",
        "coalesce(direction, '--') AS direction",
        "coalesce(profit_usdt, '0.0') AS profit_usdt",
    )


def confirmed_trades(
    writes: DataFrame, limit: int = 5, newest: bool = False, per_symbol: bool = True
) -> DataFrame:
    """Return the first confirmed opportunities in key order, or the most recent ones if ``newest`` is set."""
    cells = {
        "symbol": "'info:sym'",
        "buy_count": "'trade_info:buy_count'",
        "sell_count": "'trade_info:sell_count'",
        "profit_usdt": _DEPTH_PROFIT,
    }
    confirmations = _pivot_latest_cells(
        writes.filter(f"store_name = '{CONFIRMATION_CELLS.store}'"), **cells
    )
    return _scan_top_keys(confirmations, limit, newest, newest, per_symbol).selectExpr(
        "rowkey", "key_symbol", "place", *cells
    )


def summarize_symbols(writes: DataFrame) -> DataFrame:
    """Summarize well-formed keys per store and symbol: key count, latest record and total profit."""
    profit_cell = f"""CASE store_name WHEN '{SIGNAL_CELLS.store}' THEN 'signal:profit_usdt'
        WHEN '{QUOTE_RESULT_CELLS.store}' THEN 'profit_metrics:profit' ELSE {_DEPTH_PROFIT} END"""
    pivoted = _pivot_latest_cells(
        writes, direction="'info:dir'", profit_text=profit_cell
    )
    valid_rows = derive(pivoted, key_ms=KEY_MS, profit=number("profit_text")).filter(
        "key_ms IS NOT NULL"
    )
    return aggregate_by(
        valid_rows,
        ["store_name", f"{KEY_SYMBOL} AS symbol"],
        key_count="count(*)",
        latest_ms="max(key_ms)",
        latest_direction="max_by(direction, struct(key_ms, rowkey))",
        latest_profit="max_by(profit, struct(key_ms, rowkey))",
        total_profit=total("profit"),
    )
