"""Queries that run the batch layer over every archived day."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.frames import aggregate_by, union_all
from crosstick.functions.values import total
from crosstick.jobs.batch_layer import BatchLayer
from crosstick.jobs.daily import (
    ConfirmJob,
    StoreClientFactory,
    DailyJob,
    DepthJob,
    QuoteJob,
)
from crosstick.jobs.late_merge import LateBookMerge
from crosstick.plans.inputs import with_venue_names
from crosstick.session import run_concurrently, stage, temporary_database, new_work_dir
from crosstick.sinks.keyed_server import build_publish_plan
from crosstick.sinks.put_log import PutLog
from crosstick.sources.archive import CaptureArchive
from crosstick.sources.days import ALL_DAYS, DateRange


def _create_job[Job](kind: type[Job], spark: SparkSession, data_dir: str) -> Job:
    return kind(CaptureArchive(spark, data_dir), new_work_dir(spark, "batch"))


def _run_and_read_history(job: DailyJob) -> DataFrame:
    job.run(ALL_DAYS)
    return job.results()


def _upsert_daily_and_read_cells(job: DailyJob) -> DataFrame:
    for day in sorted(job.history.partitions("input_dt")):
        job.publish([day])
    return job.layout.read_back(job.keyed.read())


def bbo_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quote job and return its history: each same-second pair of quotes with a positive return.

    Each archive day is processed independently. Quotes are not validated, so invalid ones can produce
    false opportunities; ``false_signal_causes`` counts them. All pairs in a second share one row key.
    """
    return _run_and_read_history(_create_job(QuoteJob, spark, data_dir))


def depth_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the depth job and return its history: each second in which trading a notional of 500 was profitable.

    Each archive day is processed independently, using each venue's first book per second. The quantity
    bought on one venue is sold into the other's bids; any unfilled remainder is written off.
    """
    return _run_and_read_history(_create_job(DepthJob, spark, data_dir))


def trade_confirm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the confirmation job and return its history.

    Each row joins a depth opportunity with one second of buys on its buy venue and one second
    of sells on its sell venue, both within 20 seconds.
    """
    return _run_and_read_history(_create_job(ConfirmJob, spark, data_dir))


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs and return the run ledger: status and rows read and written, per job and day.

    The status is ``no_input`` if one of the job's input datasets is empty, ``no_result`` if the job
    produced no rows, and ``written`` otherwise.
    """
    return _create_job(BatchLayer, spark, data_dir).catch_up()


def reprocess_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history day by day, reprocess all days as one batch, and report the keys added and removed.

    Returns one row per job and result date. A key is added when a late record or a trade after midnight
    completes a result, and removed when a late record supersedes the one that produced it.
    """
    layer = _create_job(BatchLayer, spark, data_dir)
    layer.run(serve=False)
    return layer.reprocess()


def history_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three histories as catalog tables and summarize them by date after each stage.

    The stages are ``loaded`` (all days but the latest), ``extended`` (the latest day added), ``rerun``
    (the latest day again, which is idempotent) and ``reprocessed`` (all days as one batch).
    """
    layer = _create_job(BatchLayer, spark, data_dir)
    days, reports = layer.archived_days(), []
    stages = {
        "loaded": days[:-1],
        "extended": days[-1:],
        "rerun": days[-1:],
        "reprocessed": days,
    }
    with temporary_database(spark) as database:
        for job in layer.jobs:
            job.history.register(database)
        for stage_name, stage_days in stages.items():
            if stage_days:
                layer.run(
                    DateRange.listed(stage_days),
                    per_day=stage_name != "reprocessed",
                    serve=False,
                )
            reports.append(
                stage(
                    union_all(
                        _summarize_table(job, database, stage_name)
                        for job in layer.jobs
                    ),
                    "totals",
                )
            )
    return union_all(reports)


def _summarize_table(job: DailyJob, database: str, stage_name: str) -> DataFrame:
    table = job.spark.table(f"{database}.{job.history_name}")
    return aggregate_by(
        table,
        [f"'{stage_name}' AS stage", f"'{job.history_name}' AS table_name", "dt"],
        row_count="count(*)",
        opportunity_seconds="count(DISTINCT symbol, readable_time)",
        total_profit_usdt=total(
            "profit_usdt" if "profit_usdt" in table.columns else "profit_depth_500_usdt"
        ),
    )


def bbo_keyed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quote job's results into its keyed table one day at a time, and return the stored cells.

    Each key holds the most profitable pair from its latest archive day. Cells are stored as text; numeric
    cells are read back as ``num_val`` and all others as ``text_val``.
    """
    job = _create_job(QuoteJob, spark, data_dir)
    job.record(job.compute(ALL_DAYS), ALL_DAYS)
    return _upsert_daily_and_read_cells(job).drop("store_name")


def depth_keyed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert depth results and confirmations into their keyed tables one day at a time, and return the cells.

    Each key holds the result from its latest archive day; a confirmation holds its latest buy and sell
    seconds. Numeric cells are read back as ``num_val`` and all others as ``text_val``.
    """
    layer = _create_job(BatchLayer, spark, data_dir)
    depth_job = layer.depth
    confirm_job = layer.confirm
    depth_job.record(depth_job.compute(ALL_DAYS), ALL_DAYS)

    def build_confirmation_cells() -> DataFrame:
        confirm_job.record(
            confirm_job.confirm(depth_job.recorded(), ALL_DAYS), ALL_DAYS
        )
        return _upsert_daily_and_read_cells(confirm_job)

    return union_all(
        run_concurrently(
            spark,
            lambda: _upsert_daily_and_read_cells(depth_job),
            build_confirmation_cells,
        )
    )


def depth_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the book archive into a result table one day at a time, and return the final table.

    The result matches running the depth job over all days as one batch. Each row identifies its two source
    books, and ``last_input_dt`` is the archive day on which the later one arrived.
    """
    merge_job = _create_job(LateBookMerge, spark, data_dir)
    merge_job.catch_up()
    return with_venue_names(merge_job.results.read())


def publish_to_keyed_server(
    spark: SparkSession, data_dir: str, connect: StoreClientFactory | None = None
) -> DataFrame:
    """Publish the three keyed tables to an external store as binary cells, and return a receipt for each.

    If ``connect`` is omitted, puts are written to a log in the shared directory. With ``DryRunClient``
    they are discarded, and the receipt's ``dry_run`` flag is set.
    """
    connect = connect or PutLog(spark, new_work_dir(spark, "puts")).connect
    layer = _create_job(BatchLayer, spark, data_dir)
    layer.run()
    receipts = union_all(
        build_publish_plan(job.served(), job.layout.store, connect)
        for job in layer.jobs
    )
    return stage(receipts, "receipts")
