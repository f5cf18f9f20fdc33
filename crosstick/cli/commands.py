"""CLI command handlers. If a handler returns a DataFrame, the CLI prints it."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crosstick.jobs import upkeep
from crosstick.jobs.batch_layer import BatchLayer
from crosstick.jobs.cell_store import CellStore
from crosstick.jobs.daily import DAILY_JOBS, DailyJob, DepthJob, QuoteJob
from crosstick.jobs.ingest import Ingest
from crosstick.jobs.late_merge import LateBookMerge
from crosstick.jobs.rollup import Rollup
from crosstick.jobs.stores import StoreReader
from crosstick.operators import reports, serving
from crosstick.plans.catalog import QUERIES
from crosstick.settings import Settings
from crosstick.sinks import keyed_server
from crosstick.sources import broker
from crosstick.sources.archive import Archive, CaptureArchive, TextArchive
from crosstick.sources.captures import read_capture, stream_capture
from crosstick.sources.catalog import CatalogArchive
from crosstick.sources.days import DateRange
from crosstick.sources.schemas import DATASETS
from crosstick.streaming.catalog import LIVE_JOBS
from crosstick.streaming.job import LiveJob, StreamOptions
from crosstick.streaming.replay import replay

Arguments = argparse.Namespace


def daily(spark: SparkSession, args: Arguments) -> None:
    """Run one daily job for one day, today by default."""
    job = DAILY_JOBS[args.job](
        _build_archive(spark, args),
        args.output,
        _build_settings(args),
        _store_client_factory(args),
    )
    _register_job_tables([job], args)
    job.run(DateRange.only(args.day) if args.day else None)


def catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill all daily jobs for archived days missing from the ledger, and show the ledger."""
    return _build_batch_layer(spark, args).catch_up(_days(args)).orderBy("dt", "job")


def reprocess(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recompute a date range from the combined input of all its days, and show what changed."""
    return _build_batch_layer(spark, args).reprocess(_days(args)).orderBy("dt", "job")


def merge_late(spark: SparkSession, args: Arguments) -> None:
    """Incrementally merge new archive days, including late-arriving order books, into the depth results."""
    LateBookMerge(
        _build_archive(spark, args), args.output, _build_settings(args)
    ).catch_up(_days(args))


def rollup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the rollups for a range of result dates from the history tables, and show the overall totals."""
    rollup_job = Rollup(spark, args.output)
    rollup_job.refresh(
        *(
            job_cls.history_table(spark, args.output).read()
            for job_cls in (QuoteJob, DepthJob)
        ),
        _days(args),
    )
    return (
        rollup_job.read().filter("grain = 'all'").orderBy("kind", "symbol", "direction")
    )


def normalize(spark: SparkSession, args: Arguments) -> None:
    """Append normalized venue responses to the text archive, and unparseable ones to the dead-letter table."""
    Ingest(args.captures, TextArchive(spark, args.archive), args.output).run()


def register(spark: SparkSession, args: Arguments) -> None:
    """Register the text archive in the catalog, or add new date partitions if it is already registered."""
    catalog_archive = CatalogArchive(spark, args.database)
    for dataset in DATASETS:
        catalog_archive.register(dataset, TextArchive(spark, args.archive))
        upkeep.log_table_preview(catalog_archive, dataset)


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine archived records that fail schema validation, and show the counts."""
    quarantine = upkeep.Quarantine(
        _build_archive(spark, args), args.output, _build_settings(args)
    )
    quarantine.run(_days(args))
    return (
        quarantine.counts.read()
        .filter(_days(args).condition("dt"))
        .orderBy("dt", "dataset")
    )


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a compacted copy of the archive with few files per day, dropping blank and duplicate lines."""
    return upkeep.compact_archive(
        _build_archive(spark, args), TextArchive(spark, args.output), _days(args)
    ).orderBy("dt", "dataset")


def sketch_trades(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a distinct-count sketch of each day's trades, and show the estimates."""
    sketches = upkeep.TradeSketches(
        _build_archive(spark, args), args.output, _build_settings(args)
    )
    sketches.run(_days(args))
    return sketches.distinct_trades().orderBy("dt", "exchange")


def apply_puts(spark: SparkSession, args: Arguments) -> None:
    """Upsert a log of puts into the cell store."""
    CellStore(spark, args.output).apply_log(
        read_capture(spark, args.captures, "store_puts"), args.batches
    )


def live(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job that reads from Kafka or from incoming capture files."""
    options = StreamOptions(
        trigger=None if args.once else args.trigger,
        checkpoint=args.checkpoint,
        partition_ms=args.partition_ms,
        disorder_ms=args.disorder_ms,
        store=_store_client_factory(args),
        broker=args.route_to,
    )
    job = LIVE_JOBS[args.job](spark, args.output, _build_settings(args), options)
    with job.running(*_read_streams(job, args)) as streaming_query:
        streaming_query.awaitTermination()


def replay_captures(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replay captured messages through a streaming job in arrival order, and show the result."""
    return replay(
        spark, args.captures, LIVE_JOBS[args.job], args.output, _build_settings(args)
    ).result()


def serve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a serving view of the tables written by the daily and streaming jobs."""
    reader = StoreReader(spark, args.output, LIVE_JOBS[args.signals_of])
    signals = reader.signals
    history = QuoteJob.history_table(spark, args.output)
    if args.view == "merged":
        merged_df = reports.build_merged_view(
            history.read(), signals.read(), args.open_day
        )
        return merged_df.orderBy("time_sec", "symbol", ascending=False)
    if args.view == "agreement":
        return reports.reconcile_layers(history.read(), signals.read()).orderBy(
            "dt", "symbol"
        )

    if args.view != "overview" and not args.from_puts and not args.per_symbol:
        lookup_fn = (
            reader.latest_signals if args.view == "signals" else reader.confirmed_trades
        )
        return lookup_fn(args.limit, args.by_time).orderBy("place")

    writes_df = (
        CellStore(spark, args.output).cells.read()
        if args.from_puts
        else reader.writes()
    )
    if args.view == "overview":
        return serving.summarize_symbols(writes_df).orderBy("store_name", "symbol")
    scan_fn = (
        serving.latest_signals if args.view == "signals" else serving.confirmed_trades
    )
    return scan_fn(writes_df, args.limit, args.by_time, args.per_symbol).orderBy(
        "place", "key_symbol"
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a predefined query, and show or save its result."""
    result = QUERIES[args.name](spark, args.captures)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return None


def _build_settings(args: Arguments) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _days(args: Arguments) -> DateRange:
    return DateRange(args.first, args.last)


def _build_archive(spark: SparkSession, args: Arguments) -> Archive:
    if args.archive:
        return TextArchive(spark, args.archive)
    return (
        CaptureArchive(spark, args.captures)
        if args.captures
        else CatalogArchive(spark, args.database)
    )


def _store_client_factory(
    args: Arguments,
) -> Callable[[], keyed_server.StoreClient] | None:
    if not args.hbase:
        return None
    return partial(
        keyed_server.HBaseClient,
        args.hbase,
        args.hbase_port,
        dict(args.hbase_table or ()),
    )


def _register_job_tables(jobs: Sequence[DailyJob], args: Arguments) -> None:
    for job in jobs if args.expose else ():
        job.expose(args.expose)


def _build_batch_layer(spark: SparkSession, args: Arguments) -> BatchLayer:
    layer = BatchLayer(
        _build_archive(spark, args),
        args.output,
        _build_settings(args),
        _store_client_factory(args),
    )
    _register_job_tables(layer.jobs, args)
    return layer


def _read_streams(job: LiveJob, args: Arguments) -> list[DataFrame]:
    if args.captures:
        return [stream_capture(job.spark, args.captures, name) for name in job.inputs]
    topics = args.topic or [
        dataset.topic
        for name in job.inputs
        for dataset in DATASETS
        if dataset.capture == name
    ]
    if len(topics) != len(job.inputs):
        raise SystemExit(
            f"{job.name} needs a --topic for each of: {', '.join(job.inputs)}"
        )
    return [
        broker.subscribe(job.spark, args.broker, topic, args.offsets, args.batch_limit)
        for topic in topics
    ]
