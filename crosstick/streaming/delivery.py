"""Streaming jobs that forward messages unchanged to a topic, the archive or a side output."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crosstick.frames import cached, derive, partitioned_writer, aggregate_by
from crosstick.functions import clock, routes
from crosstick.operators import validation
from crosstick.session import read_if_present
from crosstick.sinks import broker
from crosstick.sinks.batch_files import MicroBatchFileSink
from crosstick.sources.archive import TextArchive
from crosstick.sources.captures import CAPTURE_SCHEMAS, MESSAGE_SCHEMA, MIXED_FEED
from crosstick.sources.events import parse_lines
from crosstick.sources.schemas import QUOTES
from crosstick.streaming.job import KeyedJob, LiveJob

REJECT_SCHEMA = f"{CAPTURE_SCHEMAS[MIXED_FEED]}, reason string"


class SideOutput:
    """A plain Parquet directory that a job appends each micro-batch to exactly once."""

    def __init__(self, job: LiveJob, name: str, schema: str):
        self._spark = job.spark
        self._path = f"{job.folder}/{name}"
        self._schema = schema
        self._files = MicroBatchFileSink(
            job.spark, f"{job.folder}/_staging/{name}", "part-*", self._place
        )

    def add(self, batch_name: str, df: DataFrame) -> None:
        self._files.publish(batch_name, partitioned_writer(df).format("parquet"))

    def read(self) -> DataFrame:
        return read_if_present(self._spark, self._path, self._schema)

    def _place(self, name: str) -> str:
        return f"{self._path}/{name}"


class EventRouter(LiveJob):
    """Validates a mixed stream and routes each payload to its topic or the dead-letter topic.

    By default, topics are ``topics/CHECKPOINT/topic=NAME`` directories, written exactly once. If the
    ``broker`` option is set, they are Kafka topics and a restart may redeliver a micro-batch.
    """

    name = "router"
    inputs = (MIXED_FEED,)
    needs_order = False

    @property
    def _topics(self) -> str:
        """Output path, unique per checkpoint because Spark's file sink skips batch IDs already committed to a path."""
        return f"{self.folder}/topics/{self.options.checkpoint}"

    def transform(self, messages: DataFrame) -> DataFrame:
        return validation.route_messages(messages, self.settings)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        if self.options.broker:
            return broker.topic_writer(stream_df, self.options.broker)
        return (
            stream_df.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self._topics)
        )

    def result(self) -> DataFrame:
        return read_if_present(
            self.spark, self._topics, f"{REJECT_SCHEMA}, topic string"
        )


class EventArchiver(LiveJob):
    """Writes a mixed stream to a text archive for the batch jobs and dead-letters rejected messages.

    A single query handles all three datasets, so each message is fetched and parsed once.
    """

    name = "archiver"
    inputs = (MIXED_FEED,)
    needs_order = False

    @cached_property
    def archive(self) -> TextArchive:
        """Destination text archive. Pass its ``root`` to the batch jobs as their archive path."""
        return TextArchive(self.spark, f"{self.folder}/archive")

    @cached_property
    def dead_letters(self) -> SideOutput:
        """Side output for rejected messages, with the original payload and rejection reason."""
        return SideOutput(self, "dead_letters", REJECT_SCHEMA)

    @cached_property
    def _lines(self) -> MicroBatchFileSink:
        return MicroBatchFileSink(
            self.spark,
            f"{self.folder}/_staging/lines",
            "dataset=*/dt=*/part-*",
            lambda name: f"{self.archive.root}/{name.removeprefix('dataset=')}",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return derive(
            validation.assign_archive_partitions(messages),
            payload="if(reason IS NULL, NULL, payload)",
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.write_batch)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = self.batch_name(batch_id)
        with cached(batch_df):
            lines = batch_df.filter("reason IS NULL").select("line", "dataset", "dt")
            self._lines.publish(
                batch_name, partitioned_writer(lines, "dataset", "dt").format("text")
            )
            self.dead_letters.add(
                batch_name,
                batch_df.filter("reason IS NOT NULL").drop("line", "dataset", "dt"),
            )

    def result(self) -> DataFrame:
        return self.archive.scan_all()


class LateDataReport(KeyedJob):
    """Counts messages by venue, arrival hour and lateness status, and stores those that are not on time."""

    name = "late_report"
    inputs = (QUOTES.capture,)
    needs_order = False
    schema = """
        venue string, hour_ms bigint, timely bigint, late bigint, early bigint, untimed bigint, max_delay_ms bigint"""
    key = ("venue", "hour_ms")
    time_column = "hour_ms"

    _VERDICTS = ("timely", "late", "early", "untimed")

    @cached_property
    def not_timely(self) -> SideOutput:
        """Side output for messages the other streaming jobs drop, stored unchanged for the batch layer."""
        return SideOutput(
            self,
            "not_timely",
            f"{MESSAGE_SCHEMA}, venue string, delay_ms bigint, verdict string",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        delay_expr = clock.delay_ms(self.settings.clock)
        return parse_lines(messages, ["exchange", self.settings.clock]).selectExpr(
            "msg_id",
            "msg_key",
            "arrived_at",
            "dt",
            f"if({clock.is_on_time(self.settings.clock, self.settings.lateness_ms)}, NULL, line) AS line",
            f"if({routes.is_compared_venue(self.settings)}, exchange, 'other') AS venue",
            f"{delay_expr} AS delay_ms",
            f"""CASE WHEN {delay_expr} IS NULL THEN 'untimed' WHEN {delay_expr} < 0 THEN 'early'
                WHEN {delay_expr} > {self.settings.lateness_ms} THEN 'late' ELSE 'timely' END AS verdict""",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = self.batch_name(batch_id)
        with cached(batch_df):
            self.not_timely.add(batch_name, batch_df.filter("verdict != 'timely'"))
            hourly_stats = aggregate_by(
                batch_df,
                [
                    "venue",
                    f"{clock.floor_to('unix_millis(arrived_at)', clock.HOUR_MS)} AS hour_ms",
                ],
                **{
                    status: f"count_if(verdict = '{status}')"
                    for status in self._VERDICTS
                },
                max_delay_ms="max(delay_ms)",
            )
            sum_exprs = {status: f"sum({status})" for status in self._VERDICTS}
            self.table.accumulate(
                hourly_stats, batch_name, **sum_exprs, max_delay_ms="max(max_delay_ms)"
            )
