"""A partitioned Parquet table with atomic multi-partition overwrites."""

import json
from collections import deque
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstick.files import Files
from crosstick.frames import partitioned_writer
from crosstick.functions.values import quote_identifier, is_one_of, quoted
from crosstick.session import empty_dataframe

# A predicate on partition values, given as the strings that appear in the directory names.
PartitionFilter = Callable[[Mapping[str, str]], bool]

# A reader can lag this many commits behind a long-running writer before its files are deleted.
KEPT_VERSIONS = 100


def everything(partition: Mapping[str, str]) -> bool:
    """Match all partitions."""
    return True


def partition_value_in(column: str, values: Container[str]) -> PartitionFilter:
    """Return a filter that matches partitions whose ``column`` value is in ``values``."""
    return lambda partition: partition[column] in values


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    progress: str | None = None


def _values(folder: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in folder.split("/")[1:])


class VersionedTable:
    """A table that writes each change to ``path/write=ID/KEY=VALUE/...`` and then commits a
    manifest listing the live partition directories.

    Spark's built-in partition overwrite is unsuitable: it deletes before renaming, retains
    partitions that receive no new rows, and cannot read the files it replaces. This table never
    overwrites files, so an interrupted job leaves the previous version readable. Only one writer
    is supported at a time; if two writes overlap, the later commit fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.partition_by = list(partition_by)
        self._files = Files(spark, path)
        self._folder_pattern = "/".join(f"{column}=*" for column in partition_by)
        self._written: set[str] = set()
        self._superseded: deque[set[str]] = deque()
        self._pointer, self._version = None, _Version()

    @property
    def progress(self) -> str | None:
        """The progress marker committed with the data, such as a micro-batch ID."""
        return self._current().progress

    def partitions(
        self, column: str, partition_filter: PartitionFilter = everything
    ) -> set[str]:
        """Return the distinct values of a partition column in the matching partitions."""
        return {
            values[column]
            for values in map(_values, self._current().folders)
            if partition_filter(values)
        }

    def read(self, partition_filter: PartitionFilter = everything) -> DataFrame:
        """Read the matching partitions of the current snapshot, which is empty if the table has never been written."""
        paths = [
            f"{self.path}/{folder}"
            for folder in self._current().folders
            if partition_filter(_values(folder))
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, write string").option(
            "basePath", self.path
        )
        return reader.parquet(*paths).selectExpr(*self.columns)

    def replace(
        self,
        rows: DataFrame,
        partition_filter: PartitionFilter,
        progress: str | None = None,
    ) -> None:
        """Atomically overwrite the matching partitions with ``rows``, dropping any that receive no new rows."""
        base_version = self._current()
        write_dir = self._files.fresh(f"{self.path}/write=")
        partitioned_writer(rows.selectExpr(*self.columns), *self.partition_by).parquet(
            write_dir
        )
        new_folders = self._files.find(
            self.path, f"{write_dir.rpartition('/')[2]}/{self._folder_pattern}"
        )
        if unexpected_folders := [
            folder for folder in new_folders if not partition_filter(_values(folder))
        ]:
            self._files.discard(write_dir)
            raise ValueError(
                f"rows lie outside the partitions being replaced: {unexpected_folders}"
            )
        retained_folders = [
            folder
            for folder in base_version.folders
            if not partition_filter(_values(folder))
        ]
        self._written.add(write_dir)
        self._commit(
            _Version(
                base_version.number + 1,
                retained_folders + new_folders,
                progress or base_version.progress,
            )
        )

    def expose(self, database: str, name: str) -> None:
        """Create or refresh a catalog view of the current snapshot for SQL users.

        The view selects the live partitions of the external table ``NAME_files``.
        """
        view, files_table = (
            f"{quote_identifier(database)}.{quote_identifier(name + suffix)}"
            for suffix in ("", "_files")
        )
        partition_columns = ["write", *self.partition_by]
        self._files.make_folder(self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {files_table} ({self.schema}, write string) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {quoted(self._files.absolute(self.path))}"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {files_table} SYNC PARTITIONS")
        folder_expr = " || '/' || ".join(
            f"'{column}=' || string({column})" for column in partition_columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(self.columns)}"
            f" FROM {files_table} WHERE {is_one_of(folder_expr, self._current().folders)}"
        )

    def leftovers(self) -> list[str]:
        """List partition directories not in the current version. They are safe to delete while no job is running."""
        all_folders = self._files.find(self.path, f"write=*/{self._folder_pattern}")
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(all_folders) - set(self._current().folders))
        ]

    def _current(self) -> _Version:
        manifest_path = self._files.find_last(self.path, "_versions/*.json")
        if manifest_path != self._pointer:
            self._version = _Version(
                **json.loads(self._files.read_text(f"{self.path}/{manifest_path}"))
            )
            self._pointer = manifest_path
        return self._version

    def _commit(self, version: _Version) -> None:
        temp_path = self._files.fresh(f"{self.path}/_versions/draft-")
        manifest_path = f"{self.path}/_versions/{version.number:012d}.json"
        self._files.write_text(temp_path, json.dumps(asdict(version)))
        self._files.rename(temp_path, manifest_path)
        self._written.add(manifest_path)
        self._tidy(
            live={
                manifest_path,
                *(
                    f"{self.path}/{folder.partition('/')[0]}"
                    for folder in version.folders
                ),
            }
        )

    def _tidy(self, live: set[str]) -> None:
        """Delete files superseded ``KEPT_VERSIONS`` commits ago, but only those written by this instance."""
        self._superseded.append(self._written - live)
        self._written &= live
        if len(self._superseded) > KEPT_VERSIONS:
            for path in self._superseded.popleft():
                self._files.discard(path)
