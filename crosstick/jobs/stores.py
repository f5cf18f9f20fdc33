"""Read the four serving stores that the daily jobs and a streaming job maintain under one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from crosstick.frames import union_all
from crosstick.jobs.daily import DAILY_JOBS
from crosstick.operators import serving
from crosstick.sinks.cells import CONFIRMATION_CELLS, SIGNAL_CELLS
from crosstick.sinks.table import everything, partition_value_in
from crosstick.streaming.signals import QuoteSignals


class StoreReader:
    """Dashboard queries over the serving stores. Top-N queries avoid a full table scan."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        signals_of: type[QuoteSignals] = QuoteSignals,
    ):
        self.signals = signals_of(spark, output).table
        self.tables = {
            job_cls.layout.store: job_cls.keyed_table(spark, output)
            for job_cls in DAILY_JOBS.values()
        }
        self.tables[SIGNAL_CELLS.store] = self.signals.table

    def entries(self) -> DataFrame:
        """Return one row per store and key, with the columns common to all stores."""

        def select_common_columns(store: str, df: DataFrame) -> DataFrame:
            profit_expr = (
                "profit_usdt"
                if "profit_usdt" in df.columns
                else "profit_depth_500_usdt AS profit_usdt"
            )
            return df.selectExpr(
                f"'{store}' AS store_name",
                "rowkey",
                "symbol",
                "readable_time",
                "direction",
                profit_expr,
            )

        return union_all(
            select_common_columns(store, table.read())
            for store, table in self.tables.items()
        )

    def writes(self) -> DataFrame:
        """Return all cells in the cell-write schema that ``operators.serving`` expects."""
        return union_all(
            serving.table_to_cell_writes(table.read(), store)
            for store, table in self.tables.items()
        )

    def latest_signals(self, limit: int = 5, by_time: bool = False) -> DataFrame:
        """Return the signals with the greatest rowkeys, or the most recent ones if ``by_time`` is set."""
        partition_values = sorted(self.signals.table.partitions("part"), key=int)
        writes_df = self._end(
            SIGNAL_CELLS.store,
            "part",
            partition_values,
            "ts_ms" if by_time else "rowkey",
            limit,
            greatest=True,
        )
        return serving.latest_signals(writes_df, limit, by_time, per_symbol=False)

    def confirmed_trades(self, limit: int = 5, newest_first: bool = False) -> DataFrame:
        """Return the confirmed opportunities with the smallest rowkeys, or the most recent if ``newest_first`` is set."""
        store = CONFIRMATION_CELLS.store
        days = sorted(self.tables[store].partitions("dt"))
        writes_df = self._end(
            store,
            "dt",
            days,
            "time_sec" if newest_first else "rowkey",
            limit,
            greatest=newest_first,
        )
        return serving.confirmed_trades(
            writes_df, limit, newest_first, per_symbol=False
        )

    def _end(
        self,
        store: str,
        partition_column: str,
        partition_values: list[str],
        sort_column: str,
        limit: int,
        greatest: bool,
    ) -> DataFrame:
        """Return the cells of a small superset of the top or bottom ``limit`` rows by ``sort_column``.

        ``partition_values`` must be in chronological order. The newest or oldest partitions are read first
        to find a cutoff value. When sorting by time, all other partitions can be pruned. When sorting by
        rowkey, they are scanned with the cutoff predicate pushed down, so Parquet statistics skip nearly all rows.
        """
        table = self.tables[store]
        sort_order = desc(sort_column) if greatest else asc(sort_column)
        ordered_partitions = partition_values[::-1] if greatest else partition_values
        num_partitions = 1
        while True:
            partition_filter = partition_value_in(
                partition_column, ordered_partitions[:num_partitions]
            )
            top_rows = (
                table.read(partition_filter)
                .select(sort_column)
                .orderBy(sort_order)
                .take(limit)
            )
            if len(top_rows) == limit or num_partitions >= len(ordered_partitions):
                break
            num_partitions *= 4
        df = table.read(everything if sort_column == "rowkey" else partition_filter)
        if top_rows:
            df = df.filter(
                col(sort_column) >= top_rows[-1][0]
                if greatest
                else col(sort_column) <= top_rows[-1][0]
            )
        return serving.table_to_cell_writes(df, store)
