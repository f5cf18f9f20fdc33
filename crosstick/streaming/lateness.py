"""Best-quote signals that measure lateness against stream time rather than broker arrival time.

The rule is defined in ``operators.lateness``. Spark's watermark advances only between micro-batches,
which would make results depend on batch boundaries. These jobs advance stream time row by row
instead, and keep quotes that can still be matched in a small state table.
"""

import logging
from collections import Counter
from functools import cached_property

from pyspark.sql import DataFrame

from crosstick.frames import cached, aggregate_by
from crosstick.functions import routes
from crosstick.operators import lateness, quotes
from crosstick.sinks.table import VersionedTable, everything
from crosstick.sources.schemas import QUOTE_FIELDS
from crosstick.streaming.delivery import SideOutput
from crosstick.streaming.signals import QuoteSignals

log = logging.getLogger(__name__)

_COLUMNS = ["msg_id", "exchange", "symbol", "ts_ms", *QUOTE_FIELDS]
_SCHEMA = "msg_id bigint, exchange string, symbol string, ts_ms bigint" + "".join(
    f", {column} double" for column in QUOTE_FIELDS
)


class MaxWatermarkSignals(QuoteSignals):
    """Computes best-quote signals, measuring lateness against the latest quote from either venue.

    Late and early quotes are counted and written to ``dropped``.
    """

    name = "bbo_signals_newest_clock"

    # How far stream time may lag the faster venue while waiting for the slower one.
    patience_ms = 0

    @cached_property
    def dropped(self) -> SideOutput:
        """Side output for dropped quotes, with their lateness status in ``verdict``."""
        return SideOutput(
            self, "dropped", f"{_SCHEMA}, arrived_at timestamp, verdict string"
        )

    @cached_property
    def recent(self) -> VersionedTable:
        """State table of quotes that an on-time quote can still match. Its latest timestamps determine stream time."""
        return VersionedTable(
            self.spark,
            f"{self.folder}/recent/{self.options.checkpoint}",
            _SCHEMA,
            ["exchange"],
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        venue_quotes = quotes.read_quotes(messages, self.settings).filter(
            routes.is_compared_venue(self.settings)
        )
        return venue_quotes.select(*_COLUMNS, "arrived_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write signals and dropped quotes, committing ``recent`` last so that a retry sees the same stream time."""
        batch_name = self.batch_name(batch_id)
        if self.recent.progress == batch_name:
            return
        stored_quotes = self.recent.read()
        with cached(batch_df.distinct()) as new_quotes, cached(
            self._judged(new_quotes, stored_quotes)
        ) as classified:
            counts = Counter(dict(classified.groupBy("verdict").count().collect()))
            log.info(
                "%s batch %d: %d late, %d early",
                self.name,
                batch_id,
                counts["late"],
                counts["early"],
            )
            self.dropped.add(batch_name, classified.filter("verdict != 'timely'"))

            on_time_quotes = classified.filter("verdict = 'timely'").unionByName(
                stored_quotes, allowMissingColumns=True
            )
            pairs = quotes.join_quotes_within_window(
                on_time_quotes, self.settings, merge_resent=True
            )
            new_pairs = pairs.filter("a.delay_ms IS NOT NULL OR b.delay_ms IS NOT NULL")
            super().write_batch(
                quotes.build_signal_candidates(new_pairs, self.settings), batch_id
            )

            retention_ms = self.settings.lateness_ms + self.settings.window_ms
            stream_time = lateness.stream_clock(
                *self._newest(on_time_quotes), self.patience_ms
            )
            retained_quotes = on_time_quotes.filter(
                f"ts_ms >= {stream_time} - {retention_ms}"
            )
            self.recent.replace(
                aggregate_by(retained_quotes, _COLUMNS[1:], msg_id="min(msg_id)"),
                everything,
                batch_name,
            )

    def _newest(self, df: DataFrame) -> tuple[int, int]:
        max_ts_by_venue = dict(df.groupBy("exchange").max("ts_ms").collect())
        return tuple(
            max_ts_by_venue.get(venue, lateness.NO_TIMESTAMP)
            for venue in self.settings.venues
        )

    def _judged(self, new_quotes: DataFrame, stored_quotes: DataFrame) -> DataFrame:
        with_max_times = lateness.with_max_event_times(
            new_quotes, self.settings, self._newest(stored_quotes)
        )
        return with_max_times.selectExpr(
            *new_quotes.columns,
            f"{lateness.classify_lateness(self.settings, self.patience_ms)} AS verdict",
        )


class MinWatermarkSignals(MaxWatermarkSignals):
    """Computes best-quote signals using the slower venue's event time, so a uniformly delayed feed loses no quotes.

    The faster venue's quotes are retained until the slower one catches up. A 15-minute idle timeout
    prevents unbounded state growth when a venue stops sending quotes.
    """

    name = "bbo_signals_slowest_clock"
    patience_ms = lateness.IDLE_TIMEOUT_MS
