"""The raw archive: one JSON line per message, partitioned by dataset and day."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crosstick.files import Files
from crosstick.frames import partitioned_writer, union_all
from crosstick.functions.values import is_one_of, quoted
from crosstick.session import empty_dataframe, repartition_if_narrow
from crosstick.sources.captures import read_optional_capture
from crosstick.sources.days import ALL_DAYS, DateRange
from crosstick.sources.schemas import DATASETS, EventDataset

# Text files have no message ID. Use a hash as a surrogate so that tie-breaking
# between lines stays deterministic across runs.
LINE_HASH = "xxhash64(dt, line)"


class Archive(ABC):
    """A storage-independent source of ``msg_id``, ``dt`` and ``line`` rows for batch jobs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def _open(self, dataset: EventDataset, date_range: DateRange) -> DataFrame | None:
        """Return lines covering at least ``date_range``, or ``None`` if there is no data."""

    @abstractmethod
    def stored_days(
        self, dataset: EventDataset, date_range: DateRange = ALL_DAYS
    ) -> list[str]:
        """List the days in ``date_range`` that have data, in ascending order, without reading any lines."""

    def scan(
        self, dataset: EventDataset, date_range: DateRange = ALL_DAYS
    ) -> DataFrame:
        """Read the lines in ``date_range``. A missing dataset or day yields no rows."""
        lines_df = self._open(dataset, date_range)
        if lines_df is None:
            return empty_dataframe(self.spark, "msg_id bigint, dt string, line string")
        return lines_df.filter(date_range.condition("dt"))

    def scan_all(self, date_range: DateRange = ALL_DAYS) -> DataFrame:
        """Union all three datasets into rows of ``dataset``, ``dt`` and ``line``."""
        return union_all(
            self.scan(dataset, date_range).selectExpr(
                f"'{dataset.name}' AS dataset", "dt", "line"
            )
            for dataset in DATASETS
        )

    def read(
        self, dataset: EventDataset, date_range: DateRange = ALL_DAYS
    ) -> DataFrame:
        """Like ``scan``, but repartition if needed so that parsing uses all cores."""
        return repartition_if_narrow(self.scan(dataset, date_range))


class CaptureArchive(Archive):
    """An archive backed by the Parquet tables ``raw_bbo``, ``raw_depth`` and ``raw_trades``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.data_dir = data_dir

    def _open(self, dataset: EventDataset, date_range: DateRange) -> DataFrame | None:
        return read_optional_capture(self.spark, self.data_dir, dataset.capture)

    def stored_days(
        self, dataset: EventDataset, date_range: DateRange = ALL_DAYS
    ) -> list[str]:
        return sorted(
            row.dt
            for row in self.scan(dataset, date_range).select("dt").distinct().collect()
        )


class TextArchive(Archive):
    """An archive of UTF-8 text files under ``root/DATASET/dt=DAY``.

    ``id_field`` names a numeric JSON field to use as the message ID when present.
    """

    def __init__(self, spark: SparkSession, root: str, id_field: str | None = None):
        super().__init__(spark)
        self.root = root
        self._files = Files(spark, root)
        self._msg_id = LINE_HASH
        if id_field:
            id_expr = (
                f"try_cast(get_json_object(line, {quoted(f'$.{id_field}')}) AS bigint)"
            )
            self._msg_id = f"coalesce({id_expr}, {LINE_HASH})"

    def folder(self, dataset: EventDataset) -> str:
        return f"{self.root}/{dataset.name}"

    def stored_days(
        self, dataset: EventDataset, date_range: DateRange = ALL_DAYS
    ) -> list[str]:
        dataset_dir = self.folder(dataset)
        partition_days = (
            folder.removeprefix("dt=")
            for folder in self._files.find(dataset_dir, "dt=????-??-??")
        )
        return [
            day
            for day in partition_days
            if day in date_range and self._files.size(f"{dataset_dir}/dt={day}")
        ]

    def _open(self, dataset: EventDataset, date_range: DateRange) -> DataFrame | None:
        # Pass explicit partition paths so that Spark does not list the files of every other day.
        dataset_dir = self.folder(dataset)
        partition_paths = [
            f"{dataset_dir}/dt={day}" for day in self.stored_days(dataset, date_range)
        ]
        if not partition_paths:
            return None
        reader = self.spark.read.schema("line string, dt string").option(
            "basePath", dataset_dir
        )
        return reader.text(partition_paths, lineSep="\n").selectExpr(
            f"{self._msg_id} AS msg_id", "dt", "line"
        )

    def append(self, dataset: EventDataset, lines_df: DataFrame) -> None:
        """Append rows of ``dt`` and ``line``, writing few files per day. Null lines are stored as empty strings."""
        _daily_partition_writer(lines_df).mode("append").save(self.folder(dataset))

    def add_days(self, dataset: EventDataset, lines_df: DataFrame) -> int:
        """Like ``append``, but add each daily partition atomically and skip those that already exist.

        Return the number of partitions added.
        """
        staging_dir = self._files.fresh(f"{self.root}/_landing/")
        _daily_partition_writer(
            lines_df.filter(f"NOT {is_one_of('dt', self.stored_days(dataset))}")
        ).save(staging_dir)
        new_folders = self._files.find(staging_dir, "dt=*")
        for folder in new_folders:
            self._files.rename(
                f"{staging_dir}/{folder}", f"{self.folder(dataset)}/{folder}"
            )
        self._files.discard(staging_dir)
        return len(new_folders)


class StagedPartitions(TextArchive):
    """Daily partitions that are staged together but committed to ``target`` at different times.

    They are written to a new directory that is hidden from the target's readers and deleted on context exit.
    """

    def __init__(self, target: TextArchive):
        self._target = target
        self._scratch = Files(target.spark, target.root)
        super().__init__(target.spark, self._scratch.fresh(f"{target.root}/_landing/"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self._scratch.discard(self.root)

    def land(self, dataset: EventDataset, date_range: DateRange) -> None:
        """Atomically move each partition in ``date_range`` to the target, skipping existing ones. Reads no data."""
        existing_days = set(self._target.stored_days(dataset, date_range))
        for day in self.stored_days(dataset, date_range):
            if day not in existing_days:
                self._files.rename(
                    f"{self.folder(dataset)}/dt={day}",
                    f"{self._target.folder(dataset)}/dt={day}",
                )


def _daily_partition_writer(lines_df: DataFrame) -> DataFrameWriter:
    text_df = lines_df.selectExpr("coalesce(line, '') AS line", "dt")
    return partitioned_writer(text_df, "dt", writers=2).format("text")
