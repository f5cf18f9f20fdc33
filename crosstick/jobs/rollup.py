"""Dashboard aggregates over the daily jobs' results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crosstick.frames import derive
from crosstick.operators import reports
from crosstick.sinks.table import VersionedTable
from crosstick.sources.days import ALL_DAYS, DateRange

_SCHEMA = """
    kind string, symbol string, direction string, grain string, period string, opportunities bigint,
    active_seconds bigint, total_profit double, max_profit double, mean_roi_pct double, max_roi_pct double"""


class Rollup:
    """A serving table with one row per result kind, symbol, direction, grain and period."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = VersionedTable(
            spark, f"{output}/keyed/rollup", f"{_SCHEMA}, day string", ["day"]
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def refresh(
        self,
        quote_results_df: DataFrame,
        depth_results_df: DataFrame,
        days: DateRange = ALL_DAYS,
    ) -> None:
        """Recompute hourly and daily aggregates for the given result dates, reusing stored totals for other dates.

        All grains are replaced atomically, so hourly, daily and overall totals always stay consistent.
        """

        def should_replace(partition: Mapping[str, str]) -> bool:
            return partition["day"] == "all" or partition["day"] in days

        stored_totals_df = self.table.read(
            lambda partition: not should_replace(partition)
        ).filter("grain = 'day'")
        result_dfs = (
            df.filter(days.condition("dt"))
            for df in (quote_results_df, depth_results_df)
        )
        self.table.replace(
            derive(
                reports.compute_period_totals(*result_dfs, stored_totals_df),
                day="left(period, 10)",
            ),
            should_replace,
        )
