"""Mappings from result columns to serving store cells, which are strings named ``family:qualifier``."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from crosstick.frames import derive
from crosstick.functions.values import is_one_of


@dataclass(frozen=True)
class CellLayout:
    """Maps each cell name in a store to the SQL expression that computes its value."""

    store: str
    texts: Mapping[str, str]
    numbers: Mapping[str, str]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add a ``cells`` column that maps cell names to string values."""
        entries = ", ".join(
            f"'{cell}', string({expr})"
            for cell, expr in {**self.texts, **self.numbers}.items()
        )
        return derive(df, cells=f"map({entries})")

    def read_back(self, keyed_df: DataFrame) -> DataFrame:
        """Explode ``cells`` into one row per row key and cell, casting numeric cells to double."""
        is_numeric = is_one_of("cell", self.numbers)
        return keyed_df.selectExpr(
            "rowkey", "explode(cells) AS (cell, val)"
        ).selectExpr(
            f"'{self.store}' AS store_name",
            "rowkey",
            "cell",
            f"if({is_numeric}, NULL, val) AS text_val",
            f"if({is_numeric}, try_cast(val AS double), NULL) AS num_val",
        )


# Cell names that dashboards read from the stores, mapped to their source columns.
_IDENTITY_CELLS = {
    "time:val": "readable_time",
    "info:sym": "symbol",
    "info:dir": "direction",
}

QUOTE_RESULT_CELLS = CellLayout(
    "bbo_results",
    _IDENTITY_CELLS,
    {
        "trade_info:buy": "buy_price",
        "trade_info:sell": "sell_price",
        "trade_info:qty": "trade_qty",
        "profit_metrics:profit": "profit_usdt",
        "profit_metrics:roi": "roi_pct",
    },
)
DEPTH_RESULT_CELLS = CellLayout(
    "depth_results",
    _IDENTITY_CELLS,
    {
        "trade_info:cost_used_usdt": "cost_used_usdt",
        "trade_info:base_qty": "base_qty",
        "depth_metrics:vwap_buy": "vwap_buy",
        "depth_metrics:vwap_sell": "vwap_sell",
        "depth_metrics:levels_buy": "levels_buy",
        "depth_metrics:levels_sell": "levels_sell",
        "profit_metrics:roi_depth_500_pct": "roi_depth_500_pct",
        "profit_metrics:profit_depth_500_usdt": "profit_depth_500_usdt",
    },
)
LIVE_DEPTH_CELLS = replace(DEPTH_RESULT_CELLS, store="depth_realtime")
CONFIRMATION_CELLS = CellLayout(
    "trade_confirmed",
    _IDENTITY_CELLS
    | {"confirm:both_sides_traded": "if(both_sides_traded, 'True', 'False')"},
    {
        "profit_metrics:profit_depth_500_usdt": "profit_depth_500_usdt",
        "trade_info:buy_count": "buy_trade_count",
        "trade_info:sell_count": "sell_trade_count",
    },
)
SIGNAL_CELLS = CellLayout(
    "bbo_signals",
    _IDENTITY_CELLS,
    {
        "signal:roi": "bround(roi_pct, 4)",
        "signal:profit_usdt": "bround(profit_usdt, 2)",
        "info:volume": "exec_volume",
    },
)
