"""Streaming jobs that supply the batch and speed layers with validated events from a single mixed feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crosstick.frames import cached, derive, partitioned_writer
from crosstick.operators import validation
from crosstick.sinks.batch_files import MicroBatchFileSink
from crosstick.sources.archive import CaptureArchive
from crosstick.sources.captures import MIXED_FEED, capture_path
from crosstick.sources.schemas import DATASETS, QUOTES
from crosstick.streaming.delivery import REJECT_SCHEMA, SideOutput
from crosstick.streaming.job import LiveJob
from crosstick.streaming.signals import QuoteSignals


class FeedArchiver(LiveJob):
    """Validates a mixed stream, archives valid events by dataset and date, and dead-letters the rest.

    Unlike a text archive, this archive keeps each message's ID and arrival time, which serve as tiebreakers.
    """

    name = "feed_archiver"
    inputs = (MIXED_FEED,)
    needs_order = False

    @cached_property
    def archive(self) -> CaptureArchive:
        """Destination archive. Pass its ``data_dir`` to the batch jobs as their capture directory."""
        return CaptureArchive(self.spark, f"{self.folder}/archive")

    @cached_property
    def dead_letters(self) -> SideOutput:
        """Side output for messages that failed validation, with the original payload and rejection reason."""
        return SideOutput(self, "dead_letters", REJECT_SCHEMA)

    @cached_property
    def _events(self) -> MicroBatchFileSink:
        def get_target_path(relative_path: str) -> str:
            capture, subpath = relative_path.removeprefix("capture=").split("/", 1)
            return f"{capture_path(self.archive.data_dir, capture)}/{subpath}"

        return MicroBatchFileSink(
            self.spark,
            f"{self.folder}/_staging/events",
            "capture=*/dt=*/part-*",
            get_target_path,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        validated = validation.validate_and_classify_messages(
            messages, DATASETS, self.settings
        )
        return derive(validated, payload="if(reason IS NULL, NULL, payload)")

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.write_batch)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = self.batch_name(batch_id)
        with cached(batch_df):
            valid_events = batch_df.filter("reason IS NULL").drop("payload", "reason")
            self._events.publish(
                batch_name,
                partitioned_writer(valid_events, "capture", "dt").format("parquet"),
            )
            self.dead_letters.add(
                batch_name,
                batch_df.filter("reason IS NOT NULL").drop("line", "capture", "dt"),
            )

    def result(self) -> DataFrame:
        return self.archive.scan_all()


class FeedSignals(QuoteSignals):
    """Computes best-quote signals from the valid quotes in a mixed stream."""

    name = "feed_signals"
    inputs = (MIXED_FEED,)

    def transform(self, messages: DataFrame) -> DataFrame:
        return super().transform(
            validation.validate_and_classify_messages(
                messages, [QUOTES], self.settings
            ).filter("reason IS NULL")
        )
