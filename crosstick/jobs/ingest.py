"""Ingest raw venue responses into the archive as canonical lines."""

from functools import cached_property

from pyspark.sql import DataFrame

from crosstick.files import Files
from crosstick.frames import derive, partitioned_writer
from crosstick.functions import clock
from crosstick.operators import normalize
from crosstick.session import map_concurrently, run_concurrently, repartition_if_narrow
from crosstick.sources.archive import TextArchive
from crosstick.sources.captures import read_capture
from crosstick.sources.schemas import DATASETS, EventDataset

# Key columns that identify a response, or a single trade within a response.
_RECORD_KEYS = ("response_id", "ingest_id", "item_no")


class Ingest:
    """Normalizes a directory's captured ``venue_responses`` using its ``symbol_map``.

    Only new records are appended to the archive and the dead-letter table. A capture can therefore be
    re-ingested after an interruption, after it grows, or once a rejected symbol is mapped. Captures may overlap.
    """

    def __init__(self, data_dir: str, archive: TextArchive, output: str):
        self.spark = archive.spark
        self.archive = archive
        self._dead_letter_path = f"{output}/rejected_responses"
        responses_df, symbol_map_df = (
            read_capture(self.spark, data_dir, name)
            for name in ("venue_responses", "symbol_map")
        )
        self._screened = normalize.validate_responses(
            repartition_if_narrow(responses_df), symbol_map_df
        )
        self._responses = responses_df

    def run(self, datasets: tuple[EventDataset, ...] = DATASETS) -> None:
        """Archive the events of ``datasets`` and dead-letter every response that cannot be normalized."""
        run_concurrently(
            self.spark,
            lambda: map_concurrently(self.spark, datasets, self.archive_events),
            self.store_dead_letters,
        )

    def archive_events(self, dataset: EventDataset) -> None:
        """Append one dataset's valid responses to the archive, partitioned by poll date."""
        new_events_df = self._missing(
            self._events(dataset), self.archive.folder(dataset), "json"
        )
        self.archive.append(dataset, normalize.to_canonical_lines(new_events_df))

    def store_dead_letters(self) -> None:
        """Append rejected responses to the dead-letter table, partitioned by poll date."""
        rejected_df = self._missing(self._rejected(), self._dead_letter_path, "parquet")
        partitioned_writer(rejected_df, "dt").mode("append").parquet(
            self._dead_letter_path
        )

    def archived_events(self, dataset: EventDataset) -> DataFrame:
        """Read events back from the archive files, each with a reference to its source response."""
        schema = self._events(dataset).schema
        return (
            self.spark.read.schema(schema)
            .json(self.archive.folder(dataset))
            .selectExpr(*schema.names)
        )

    def dead_letters(self) -> DataFrame:
        """Read the dead-letter table, which holds each response's original body and rejection reason."""
        return self.spark.read.schema(self._rejected().schema).parquet(
            self._dead_letter_path
        )

    def _events(self, dataset: EventDataset) -> DataFrame:
        return normalize.NORMALIZERS_BY_DATASET[dataset](self._screened)

    def _rejected(self) -> DataFrame:
        return derive(
            normalize.rejected_responses(self._screened),
            dt=clock.utc_date("ts_ingest_ms"),
        )

    def _missing(self, df: DataFrame, base_path: str, file_format: str) -> DataFrame:
        """Return the rows not yet stored in ``base_path``, reading only the partitions for the capture's poll dates."""
        stored_days = (
            name.removeprefix("dt=")
            for name in Files(self.spark, base_path).find(base_path, "dt=*")
        )
        if not (
            paths := [
                f"{base_path}/dt={day}" for day in stored_days if day in self._days
            ]
        ):
            return df
        join_keys = [column for column in _RECORD_KEYS if column in df.columns]
        existing_keys_df = (
            self.spark.read.schema(df.select(join_keys).schema)
            .format(file_format)
            .load(paths)
        )
        return df.join(existing_keys_df, join_keys, "left_anti").select(df.columns)

    @cached_property
    def _days(self) -> set[str]:
        poll_dates_df = self._responses.selectExpr(
            f"string({clock.utc_date('ts_ingest_ms')}) AS dt"
        )
        return {row.dt for row in poll_dates_df.distinct().collect()}
