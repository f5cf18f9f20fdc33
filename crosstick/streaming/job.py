"""Base classes for streaming jobs: output paths, triggers, checkpoints and event-time handling."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import ClassVar

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crosstick.files import Files
from crosstick.frames import derive
from crosstick.functions import clock
from crosstick.session import configured
from crosstick.settings import DEFAULTS, Settings
from crosstick.sinks.keyed import KeyedTable, TimePartitionedTable
from crosstick.sinks.keyed_server import StoreClient

log = logging.getLogger(__name__)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Use RocksDB because join state outgrows the heap on a busy stream. Session settings override these defaults,
# and none apply if the session sets another provider. State format 3 uses one RocksDB instance per join
# partition instead of four. Most stores stay small, so disk preallocation is disabled.
STATE_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# A watermark this far behind a batch's earliest event is considered stalled by an idle input.
_STALL_TIMEOUT = timedelta(minutes=10)


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        trigger: processing-time trigger interval; ``None`` processes the available data and stops.
        checkpoint: name of the checkpoint to resume from. A new name starts from scratch.
        partition_ms: minimum time range of a keyed table partition. Each micro-batch rewrites
            the latest partition, so a shorter range writes less data but creates more directories.
        disorder_ms: how far out of arrival order the source may deliver messages, for example
            across the partitions of a topic. State retention is extended by this amount.
        store: client factory for an external keyed store that also receives the best signal per key.
        broker: Kafka bootstrap servers that the router publishes to instead of writing files.
    """

    trigger: str | None = "0 seconds"
    checkpoint: str = "main"
    partition_ms: int = 20_000
    disorder_ms: int = 0
    store: Callable[[], StoreClient] | None = None
    broker: str | None = None


CONTINUOUS = StreamOptions()


class LiveJob(ABC):
    """A streaming query over broker messages, with its checkpoint and tables under ``output``."""

    name: ClassVar[str]
    # Capture tables used as the job's input streams during replay.
    inputs: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"
    # Whether the job uses a watermark and therefore requires messages in arrival order.
    needs_order: ClassVar[bool] = True
    # With multiple watermarks, whether the global watermark follows the fastest ("max") or slowest ("min").
    watermark_policy: ClassVar[str] = "max"
    # Whether timeouts can change the output without new input.
    has_timers: ClassVar[bool] = False
    # Whether the job supports publishing to an external store.
    publishes: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: Settings = DEFAULTS,
        options: StreamOptions = CONTINUOUS,
    ):
        if options.store and not self.publishes:
            raise ValueError(f"{self.name} sends nothing to an external store")
        self.spark = spark
        self.folder = f"{output}/live/{self.name}"
        self.settings = settings
        self.options = options
        self._query: StreamingQuery | None = None

    @abstractmethod
    def transform(self, *input_streams: DataFrame) -> DataFrame:
        """Transform the input streams into a stream of output changes."""

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the writer for the output stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *input_streams: DataFrame) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        writer = self.sink(self.transform(*input_streams)).outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", self.checkpoint_folder)
        interval = self.options.trigger
        writer = (
            writer.trigger(availableNow=True)
            if interval is None
            else writer.trigger(processingTime=interval)
        )
        with configured(self.spark, self._query_options()):
            self._query = writer.start()
        return self._query

    @contextmanager
    def running(self, *input_streams: DataFrame) -> Iterator[StreamingQuery]:
        """Run the query for the duration of a ``with`` block."""
        query = self.start(*input_streams)
        try:
            yield query
        finally:
            query.stop()
            self.report_losses()

    @cached_property
    def stragglers(self) -> Accumulator:
        """Count of records that custom stateful operators dropped for exceeding the out-of-order tolerance."""
        return self.spark.sparkContext.accumulator(0)

    def report_losses(self) -> None:
        """Warn if the last micro-batch had dropped or out-of-order rows, or if state eviction has stalled."""
        if not (progress := self._query and self._query.lastProgress):
            return
        num_dropped = self.stragglers.value + sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        self.stragglers.value = 0
        if num_dropped:
            log.warning(
                "%s dropped %d rows that came out of order; raise disorder_ms",
                self.name,
                num_dropped,
            )
        event_times = {
            name: datetime.fromisoformat(value)
            for name, value in progress.eventTime.items()
        }
        if (
            not num_dropped
            and "min" in event_times
            and event_times["min"] < event_times["watermark"]
        ):
            log.warning(
                "%s took rows that came out of order and may have miscounted; raise disorder_ms",
                self.name,
            )
        if self.watermark_policy == "min" and progress.batchId and "min" in event_times:
            if event_times["min"] - event_times["watermark"] > _STALL_TIMEOUT:
                log.warning(
                    "%s holds all state since %s for an input that is silent",
                    self.name,
                    event_times["watermark"],
                )

    @property
    def checkpoint_folder(self) -> str:
        return f"{self.folder}/_checkpoints/{self.options.checkpoint}"

    def batch_name(self, batch_id: int) -> str:
        """Return a unique micro-batch name. Batch IDs alone restart at 0 with every new checkpoint."""
        return f"{self._query_id}-{batch_id}"

    @property
    def watermark_delay_ms(self) -> int:
        """Watermark delay, with an extra millisecond because Spark also drops rows exactly at the watermark."""
        return self.settings.lateness_ms + self.options.disorder_ms + 1

    def admit(self, events: DataFrame) -> DataFrame:
        """Filter to on-time events using their own arrival times, so the result is independent of batch boundaries."""
        return events.filter(clock.is_on_time("ts_ms", self.settings.lateness_ms))

    def watermarked(
        self, events: DataFrame, epoch_ms_expr: str = "ts_ms", name: str = "event_time"
    ) -> DataFrame:
        """Add an event-time column with a watermark that never drops an on-time event."""
        timestamped = derive(events, **{name: f"timestamp_millis({epoch_ms_expr})"})
        return timestamped.withWatermark(
            name, f"{self.watermark_delay_ms} milliseconds"
        )

    @cached_property
    def _query_id(self) -> str:
        """Query ID that Spark generates when it creates the checkpoint. It is stable for the checkpoint's lifetime."""
        return json.loads(
            Files(self.spark, self.folder).read_text(
                f"{self.checkpoint_folder}/metadata"
            )
        )["id"]

    def _query_options(self) -> dict[str, str]:
        # State partitions are never coalesced, so default to one per core.
        defaults = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) in (
            None,
            STATE_DEFAULTS[_STATE_STORE_PROVIDER_KEY],
        ):
            defaults |= STATE_DEFAULTS
        return {
            name: self.spark.conf.get(name, None) or value
            for name, value in defaults.items()
        } | {
            "spark.sql.streaming.multipleWatermarkPolicy": self.watermark_policy,
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.has_timers
            ).lower(),
        }


class KeyedJob(LiveJob):
    """A streaming job that upserts every micro-batch into one keyed table."""

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]
    # Epoch-millisecond column used to partition the table, if it grows over time.
    time_column: ClassVar[str | None]
    # How long after its key's timestamp a row can still be updated, excluding allowed lateness.
    settles_ms: ClassVar[int] = 0

    @cached_property
    def table(self) -> KeyedTable:
        table_args = self.spark, f"{self.folder}/table", self.schema, self.key
        if not self.time_column:
            return KeyedTable(*table_args, "'all'")
        update_window_ms = (
            self.watermark_delay_ms + self.settings.window_ms + self.settles_ms
        )
        return TimePartitionedTable(
            *table_args, self.time_column, self.options.partition_ms, update_window_ms
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.report_losses()
            self.write_batch(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_batch)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a batch may be replayed after a restart."""
        self.table.put(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
