"""Archive ingestion, validation and maintenance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crosstick.jobs import upkeep
from crosstick.jobs.daily import QuoteJob
from crosstick.jobs.ingest import Ingest
from crosstick.operators import reports
from crosstick.session import (
    configured,
    map_concurrently,
    stage,
    temporary_database,
    new_work_dir,
)
from crosstick.sources.archive import CaptureArchive, StagedPartitions, TextArchive
from crosstick.sources.catalog import CatalogArchive
from crosstick.sources.days import ALL_DAYS, DateRange
from crosstick.sources.schemas import BOOKS, DATASETS, QUOTES, TRADES, EventDataset

# A dataset's shuffle files are not reused after export, so delete them without waiting for garbage collection.
_EXPORT_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _create_ingest(spark: SparkSession, data_dir: str) -> Ingest:
    output_dir = new_work_dir(spark, "ingest")
    return Ingest(
        data_dir,
        TextArchive(spark, f"{output_dir}/archive", id_field="response_id"),
        output_dir,
    )


def _normalize_dataset(
    spark: SparkSession, data_dir: str, dataset: EventDataset
) -> DataFrame:
    ingest = _create_ingest(spark, data_dir)
    ingest.archive_events(dataset)
    return ingest.archived_events(dataset)


def normalize_bbo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and archive best bid and offer (BBO) responses, and return the archived events.

    Venues do not timestamp quotes, so the poll's end time is used as both event time and ingest time.
    """
    return _normalize_dataset(spark, data_dir, QUOTES)


def normalize_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and archive order book responses, and return the archived events.

    All levels are preserved in their original order, and invalid numbers become null. ``depth`` is the
    number of levels on the deeper side.
    """
    return _normalize_dataset(spark, data_dir, BOOKS)


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and archive each trade in the venue responses, and return the archived events.

    ``side`` is always the taker side, regardless of venue convention. ``item_no`` is the trade's position
    in its response. A trade returned by several polls appears once per poll.
    """
    return _normalize_dataset(spark, data_dir, TRADES)


def response_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store responses that fail normalization as dead letters, and return the rejection reason for each.

    Reasons, in evaluation order: ``http``, ``unreadable``, ``venue_error``, ``unmapped`` (symbol) and
    ``shape``.
    """
    ingest = _create_ingest(spark, data_dir)
    ingest.store_dead_letters()
    return ingest.dead_letters().selectExpr(
        "response_id", "venue", "endpoint", "reason"
    )


def responses_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest quote responses into the archive, run the quote job, and summarize by symbol and day.

    Symbols with quotes but no opportunities are reported with zeros.
    """
    ingest = _create_ingest(spark, data_dir)
    ingest.run((QUOTES,))
    job = QuoteJob(ingest.archive, new_work_dir(spark, "batch"))
    job.record(job.compute(ALL_DAYS), ALL_DAYS)
    return reports.summarize_daily_quotes(
        ingest.archived_events(QUOTES), job.recorded()
    )


def register_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the captures to a text archive, register external tables, and summarize the tables by day.

    All days are exported in one pass. Partitions for closed days are published before the table is created.
    The latest day is published afterwards and picked up by partition discovery, as future days will be.
    """
    capture_archive = CaptureArchive(spark, data_dir)
    text_archive = TextArchive(spark, new_work_dir(spark, "raw"))
    days_by_dataset = map_concurrently(spark, DATASETS, capture_archive.stored_days)

    def publish_dataset(
        catalog: CatalogArchive, staged: StagedPartitions, dataset: EventDataset
    ) -> None:
        days = days_by_dataset[dataset]
        if closed_days := days[:-1]:
            staged.land(dataset, DateRange.listed(closed_days))
        catalog.register(dataset, text_archive)
        if days:
            staged.land(dataset, DateRange.only(days[-1]))
        catalog.discover(dataset)
        upkeep.log_table_preview(catalog, dataset)

    with temporary_database(spark) as database, StagedPartitions(
        text_archive
    ) as staged:
        # Export datasets sequentially so that only one shuffle uses disk space alongside the text output.
        for dataset in filter(days_by_dataset.get, DATASETS):
            with configured(spark, _EXPORT_CONF):
                staged.add_days(
                    dataset,
                    capture_archive.scan(
                        dataset, DateRange.listed(days_by_dataset[dataset])
                    ),
                )
        catalog = CatalogArchive(spark, database)
        map_concurrently(spark, DATASETS, partial(publish_dataset, catalog, staged))
        return stage(upkeep.summarize_archive(catalog), "inventory")


def _run_quarantine(spark: SparkSession, data_dir: str) -> upkeep.Quarantine:
    quarantine = upkeep.Quarantine(
        CaptureArchive(spark, data_dir), new_work_dir(spark, "validation")
    )
    quarantine.run()
    return quarantine


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived messages that fail schema validation, and return the rejection reason for each.

    Reasons, in evaluation order: ``unreadable``, ``event_type``, ``exchange``, ``identity``, ``time`` and
    ``value``.
    """
    return (
        _run_quarantine(spark, data_dir)
        .messages.read()
        .selectExpr("dataset", "msg_id", "dt", "reason")
    )


def archive_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive and return the number of accepted and rejected lines per dataset and day."""
    return _run_quarantine(spark, data_dir).counts.read()


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the archive without blank or duplicate lines, and return row counts.

    Per dataset and day, ``rows_in`` is the sum of ``blank_rows``, ``repeats_removed`` and
    ``lines_out``, which is counted from the compacted output.
    """
    return upkeep.compact_archive(
        CaptureArchive(spark, data_dir),
        TextArchive(spark, new_work_dir(spark, "compacted")),
    )
