"""Daily job results, stored as plain Parquet that any engine can read and exposed as catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstick.files import Files
from crosstick.frames import partitioned_writer
from crosstick.functions.values import quote_identifier, quoted
from crosstick.session import empty_dataframe
from crosstick.sinks.table import PartitionFilter, everything

PARTITION_COLUMNS = ("dt", "input_dt")
_PARTITION_GLOB = "/".join(f"{column}=*" for column in PARTITION_COLUMNS)


class HistoryTable:
    """A Parquet table at ``parent_dir/name``, partitioned by result date ``dt`` and then archive date ``input_dt``.

    The directory contains only current rows. Spark's dynamic partition overwrite would retain stale
    partitions that receive no new rows and destroy an earlier run's results. Replaced partitions are
    instead moved to ``parent_dir/_replaced``, where an operator can restore or delete them.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, name: str, schema: str):
        self.spark = spark
        self.name = name
        self.path = f"{parent_dir}/{name}"
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._parent = parent_dir
        self._files = Files(spark, parent_dir)

    def partitions(
        self, column: str, partition_filter: PartitionFilter = everything
    ) -> set[str]:
        """Return the distinct values of a partition column in the matching partitions."""
        return {_values(folder)[column] for folder in self._folders(partition_filter)}

    def read(self, partition_filter: PartitionFilter = everything) -> DataFrame:
        """Read the matching partitions. Return an empty DataFrame if the table has never been written."""
        if not (
            paths := [
                f"{self.path}/{folder}" for folder in self._folders(partition_filter)
            ]
        ):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(self.columns)
        )

    def replace(self, rows: DataFrame, partition_filter: PartitionFilter) -> None:
        """Overwrite the matching partitions with ``rows``, dropping any that receive no new rows.

        The table is unchanged until all rows are staged. A failure after that may leave partitions
        missing, but never duplicated, and the next run restores them.
        """
        staging_dir = self._files.fresh(f"{self._parent}/_landing-")
        try:
            partitioned_writer(rows.select(self.columns), *PARTITION_COLUMNS).parquet(
                staging_dir
            )
            new_folders = self._files.find(staging_dir, _PARTITION_GLOB)
            if unexpected_folders := [
                folder
                for folder in new_folders
                if not partition_filter(_values(folder))
            ]:
                raise ValueError(
                    f"rows lie outside the partitions being replaced: {unexpected_folders}"
                )
            backup_dir = self._files.fresh(f"{self._parent}/_replaced/{self.name}-")
            for folder in self._folders(partition_filter):
                self._files.rename(f"{self.path}/{folder}", f"{backup_dir}/{folder}")
            for folder in new_folders:
                self._files.rename(f"{staging_dir}/{folder}", f"{self.path}/{folder}")
        finally:
            self._files.discard(staging_dir)
            for database in self.databases():
                self.register(database)

    def register(self, database: str) -> None:
        """Register the external table ``database.name``. Later writes from any process keep its partitions in sync."""
        table_name = f"{quote_identifier(database)}.{quote_identifier(self.name)}"
        self._files.make_folder(self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING parquet"
            f" PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION {quoted(self._files.absolute(self.path))}"
        )
        self._files.make_folder(f"{self._parent}/_databases/{self.name}/{database}")
        self.spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")

    def databases(self) -> list[str]:
        """List the databases in the session's catalog where this table has been registered."""
        registered = self._files.find(f"{self._parent}/_databases/{self.name}", "*")
        return [
            database
            for database in registered
            if self.spark.catalog.databaseExists(quote_identifier(database))
        ]

    def _folders(self, partition_filter: PartitionFilter) -> list[str]:
        return [
            folder
            for folder in self._files.find(self.path, _PARTITION_GLOB)
            if partition_filter(_values(folder))
        ]


def _values(folder: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in folder.split("/"))
