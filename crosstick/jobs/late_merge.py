"""Incrementally update depth results with the late-arriving order books in each new archive day."""

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock, routes
from crosstick.functions.books import LEVELS
from crosstick.operators import books
from crosstick.session import stage
from crosstick.settings import DEFAULTS, Settings
from crosstick.sinks.keyed import KeyedTable
from crosstick.sinks.table import VersionedTable, partition_value_in
from crosstick.sources.archive import Archive
from crosstick.sources.days import ALL_DAYS, DateRange
from crosstick.sources.schemas import BOOKS

_BOOK_SCHEMA = f"""
    exchange string, symbol string, time_sec bigint, msg_id bigint, ts_ms bigint,
    bids {LEVELS}, asks {LEVELS}, dt date, input_dt date"""
_RESULT_SCHEMA = """
    rowkey string, symbol string, direction string, base_qty double, profit_depth_500_usdt double,
    a_msg_id bigint, b_msg_id bigint, last_input_dt string, dt date"""


class LateBookMerge:
    """Incrementally maintains ``results`` to match a full depth job run over all days merged so far.

    Each day's candidate order books are parsed once and stored partitioned by event date.
    Merging a day recomputes only the seconds for which it has books, then inserts, updates
    or deletes the corresponding keys.
    """

    def __init__(self, archive: Archive, output: str, settings: Settings = DEFAULTS):
        self.archive = archive
        self.settings = settings
        self.books = VersionedTable(
            archive.spark,
            f"{output}/merged_depth/books",
            _BOOK_SCHEMA,
            ["dt", "input_dt"],
        )
        self.results = KeyedTable(
            archive.spark,
            f"{output}/merged_depth/results",
            _RESULT_SCHEMA,
            ["rowkey"],
            "dt",
        )

    @property
    def merged_until(self) -> str:
        """The high-water mark: the latest merged archive day, or an empty string before the first merge."""
        return self.results.table.progress or ""

    def catch_up(self, days: DateRange = ALL_DAYS) -> None:
        """Merge the archived ``days`` after the high-water mark. This also resumes an interrupted run."""
        merged_until = self.merged_until
        if pending_days := [
            day for day in self.archive.stored_days(BOOKS, days) if day > merged_until
        ]:
            self.feed(*pending_days)

    def feed(self, *days: str) -> None:
        """Merge the given days in order, with one commit per day. Merging a day is idempotent."""
        books_df = books.read_books(
            self.archive.read(BOOKS, DateRange.listed(days)), self.settings
        )
        candidates_df = books.deduplicate_books(
            books_df.filter(routes.is_compared_venue(self.settings)),
            self.settings,
            per_day=True,
        )
        self.books.replace(
            derive(candidates_df, dt=clock.DATE_OF_SECOND),
            partition_value_in("input_dt", days),
        )

        # A reprocessed day is evaluated against all data up to the high-water mark.
        start_day = self.merged_until or min(days)
        changes_df = stage(self._changes(days, start_day), "depth-changes", "step")
        dates_by_step = dict(
            aggregate_by(
                changes_df, ["step"], dates="collect_set(string(dt))"
            ).collect()
        )
        for step in sorted({max(day, start_day) for day in days}):
            self.results.put(
                changes_df.filter(f"step = '{step}'"),
                "NOT profitable",
                progress=step,
                parts=set(dates_by_step.get(step, ())),
            )

    def _changes(self, days: tuple[str, ...], start_day: str) -> DataFrame:
        """For each merge ``step``, recompute every second in which one of that step's order books is selected."""
        affected_dates = self.books.partitions(
            "dt", partition_value_in("input_dt", days)
        )
        stored_books_df = self.books.read(
            lambda partition: partition["dt"] in affected_dates
            and max(partition["input_dt"], start_day) in (start_day, *days)
        )
        step_expr = f"greatest(input_dt, DATE'{start_day}')"
        affected_seconds_df = self.books.read(
            partition_value_in("input_dt", days)
        ).selectExpr("symbol", "time_sec", f"{step_expr} AS step")
        candidates_df = stored_books_df.join(
            affected_seconds_df.distinct(), ["symbol", "time_sec"]
        ).filter("input_dt <= step")
        pairs_df = books.book_pairs(
            candidates_df, self.settings, within=["step"]
        ).filter(f"{step_expr} = step")
        return books.walk_routes(pairs_df, self.settings).selectExpr(
            *clock.SECOND_LABELS,
            "symbol",
            "direction",
            "base_qty",
            "profit_depth_500_usdt",
            "a.msg_id AS a_msg_id",
            "b.msg_id AS b_msg_id",
            "string(input_dt) AS last_input_dt",
            "profitable",
            "string(step) AS step",
        )
