"""Orchestration of the three daily jobs for backfilling and reprocessing date ranges."""

import logging
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by, union_all
from crosstick.jobs.daily import (
    ConfirmJob,
    StoreClientFactory,
    DailyJob,
    DepthJob,
    QuoteJob,
)
from crosstick.session import map_concurrently, run_concurrently, stage
from crosstick.settings import DEFAULTS, Settings
from crosstick.sinks.table import VersionedTable, partition_value_in
from crosstick.sources.archive import Archive
from crosstick.sources.days import ALL_DAYS, DateRange
from crosstick.sources.schemas import DATASETS, EventDataset

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "job string, dt string, status string, input_rows bigint, history_rows bigint, keyed_rows bigint"


class BatchLayer:
    """Runs the daily jobs over shared input and records the status of each job and day in a ledger table."""

    def __init__(
        self,
        archive: Archive,
        output: str,
        settings: Settings = DEFAULTS,
        store: StoreClientFactory | None = None,
    ):
        self.spark = archive.spark
        self.archive = archive
        self.quotes = QuoteJob(archive, output, settings, store)
        self.depth = DepthJob(archive, output, settings, store)
        self.confirm = ConfirmJob(archive, output, settings, store)
        self.jobs = (self.quotes, self.depth, self.confirm)
        self.ledger = VersionedTable(
            self.spark, f"{output}/ledger", _LEDGER_SCHEMA, ["dt"]
        )

    def catch_up(self, days: DateRange = ALL_DAYS, days_per_step: int = 7) -> DataFrame:
        """Backfill archived ``days`` missing from the ledger, and return the ledger for the whole range.

        Days in the same batch share Spark jobs and are committed to the ledger together, after their
        tables are written. An interruption therefore loses at most one batch, and retries are idempotent.
        A recorded day is only rerun once a job marked ``no_input`` has all of its input datasets, so
        ``days`` should end before today.
        """
        days_by_dataset = self._stored_days(days)
        complete_days = {
            job.name: set.intersection(
                *(days_by_dataset[dataset] for dataset in job.datasets)
            )
            for job in self.jobs
        }
        no_input_entries = (
            self.ledger.read(partition_value_in("dt", days))
            .filter("status = 'no_input'")
            .collect()
        )
        pending_days = set.union(*days_by_dataset.values()) - self.ledger.partitions(
            "dt"
        )
        pending_days |= {
            entry.dt
            for entry in no_input_entries
            if entry.dt in complete_days[entry.job]
        }
        for batch_days in batched(sorted(pending_days), days_per_step):
            ready_days = {
                job: complete_days[job.name].intersection(batch_days)
                for job in self.jobs
            }
            self._run(
                {
                    job: DateRange.listed(job_days)
                    for job, job_days in ready_days.items()
                    if job_days
                }
            )
            self.ledger.replace(
                self._outcomes(DateRange.listed(batch_days)),
                partition_value_in("dt", batch_days),
            )
            log.info("batch layer finished %s", ", ".join(batch_days))
        return self.ledger.read(partition_value_in("dt", days))

    def run(
        self, days: DateRange = ALL_DAYS, per_day: bool = True, serve: bool = True
    ) -> None:
        """Run the jobs for ``days``, ignoring the ledger. If ``serve`` is false, write only the history tables."""
        self._run(self._all_jobs_on(days), per_day, serve)

    def reprocess(self, days: DateRange = ALL_DAYS) -> DataFrame:
        """Recompute ``days`` from their combined input, overwrite the results and return a diff report.

        Combining days lets late-arriving records be joined and trades after midnight confirm earlier
        opportunities. The report compares row counts and row keys before and after, per job and result date.
        """
        before_df = derive(
            stage(self._history_keys(days), "history-keys"), pooled="false"
        )
        self.run(days, per_day=False)
        combined_df = before_df.union(derive(self._history_keys(days), pooled="true"))
        key_counts_df = aggregate_by(
            combined_df,
            ["job", "dt", "rowkey"],
            old="count_if(NOT pooled)",
            new="count_if(pooled)",
        )
        return aggregate_by(
            key_counts_df,
            ["job", "dt"],
            daily_rows="sum(old)",
            pooled_rows="sum(new)",
            keys_gained="count_if(old = 0)",
            keys_lost="count_if(new = 0)",
            keys_kept="count_if(old > 0 AND new > 0)",
        )

    def archived_days(self, days: DateRange = ALL_DAYS) -> list[str]:
        """Return the sorted dates in ``days`` for which any dataset has records."""
        return sorted(set.union(*self._stored_days(days).values()))

    def _stored_days(self, days: DateRange) -> dict[EventDataset, set[str]]:
        return map_concurrently(
            self.spark,
            DATASETS,
            lambda dataset: set(self.archive.stored_days(dataset, days)),
        )

    def _all_jobs_on(self, days: DateRange) -> dict[DailyJob, DateRange]:
        """Map each job to ``days``, skipping days no longer in the archive so their results are not overwritten."""
        archived = self.archived_days(days)
        return dict.fromkeys(self.jobs, DateRange.listed(archived)) if archived else {}

    def _run(
        self,
        days_by_job: Mapping[DailyJob, DateRange],
        per_day: bool = True,
        serve: bool = True,
    ) -> None:
        """Run the jobs concurrently. Confirmation reuses the depth history, so order books are read only once."""

        def publish(job: DailyJob) -> None:
            if serve:
                job.publish(days_by_job[job])

        def run_quote_branch() -> None:
            if days := days_by_job.get(self.quotes):
                self.quotes.record(self.quotes.compute(days, per_day), days)
                publish(self.quotes)

        def run_confirm_branch() -> None:
            if days := days_by_job.get(self.confirm):
                self.confirm.record(
                    self.confirm.confirm(self.depth.recorded(days), days, per_day), days
                )
                publish(self.confirm)

        def run_depth_branch() -> None:
            if days := days_by_job.get(self.depth):
                self.depth.record(self.depth.compute(days, per_day), days)
                run_concurrently(
                    self.spark, lambda: publish(self.depth), run_confirm_branch
                )

        run_concurrently(self.spark, run_depth_branch, run_quote_branch)

    def _history_keys(self, days: DateRange) -> DataFrame:
        return union_all(
            job.recorded(days).selectExpr(
                f"'{job.name}' AS job", "dt", "input_dt", "rowkey"
            )
            for job in self.jobs
        )

    def _outcomes(self, days: DateRange) -> DataFrame:
        """Build the ledger entries for ``days``, with each job's status and input and output row counts."""

        def build_stack_args(job: DailyJob) -> str:
            count_columns = [dataset.name for dataset in job.datasets]
            return f"'{job.name}', {' + '.join(count_columns)}, 0 NOT IN ({', '.join(count_columns)})"

        count_exprs = {
            dataset.name: f"count_if(dataset = '{dataset.name}')"
            for dataset in DATASETS
        }
        input_counts_df = aggregate_by(
            self.archive.scan_all(days), ["dt"], **count_exprs
        ).selectExpr(
            "dt",
            f"stack({len(self.jobs)}, {', '.join(map(build_stack_args, self.jobs))}) AS (job, input_rows, has_input)",
        )
        output_counts_df = aggregate_by(
            self._history_keys(days),
            ["job", "string(input_dt) AS dt"],
            history_rows="count(*)",
            keyed_rows="count(DISTINCT rowkey)",
        )
        status_expr = "CASE WHEN NOT has_input THEN 'no_input' WHEN history_rows = 0 THEN 'no_result' ELSE 'written' END"
        return derive(
            input_counts_df.join(output_counts_df, ["job", "dt"], "left").fillna(0),
            status=status_expr,
        )
