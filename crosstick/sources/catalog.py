"""Expose the text archive as external catalog tables so that SQL users can query it by day."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.files import Files
from crosstick.functions.values import quote_identifier, quoted
from crosstick.sources.archive import LINE_HASH, Archive, TextArchive
from crosstick.sources.days import ALL_DAYS, DateRange
from crosstick.sources.schemas import EventDataset


class CatalogArchive(Archive):
    """An archive backed by the tables ``raw_DATASET_json (line) PARTITIONED BY (dt)`` in one database."""

    def __init__(self, spark: SparkSession, database: str = "default"):
        super().__init__(spark)
        self._database = quote_identifier(database)

    def table_name(self, dataset: EventDataset) -> str:
        return f"{self._database}.raw_{dataset.name}_json"

    def create_database(self, location: str) -> None:
        """Create the database if it does not exist. Archive files are not stored under its ``location``."""
        absolute_path = Files(self.spark, location).absolute(location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {quoted(absolute_path)}"
        )

    def register(self, dataset: EventDataset, text_archive: TextArchive) -> None:
        """Create an external table over the dataset's text files if it does not exist, then discover its partitions."""
        files = Files(self.spark, text_archive.root)
        location = files.absolute(text_archive.folder(dataset))
        files.make_folder(location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(dataset)} (line string, dt string)"
            f" USING text OPTIONS (lineSep '\\n') PARTITIONED BY (dt) LOCATION {quoted(location)}"
        )
        self.discover(dataset)

    def discover(self, dataset: EventDataset) -> None:
        """Register the daily partitions added since the last call."""
        self.spark.catalog.recoverPartitions(self.table_name(dataset))

    def preview(self, dataset: EventDataset, num_rows: int = 5) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows from the dataset's table."""
        return self.spark.table(self.table_name(dataset)).limit(num_rows)

    def stored_days(
        self, dataset: EventDataset, date_range: DateRange = ALL_DAYS
    ) -> list[str]:
        table = self.table_name(dataset)
        if not self.spark.catalog.tableExists(table):
            return []
        partition_days = (
            row.partition.removeprefix("dt=")
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        )
        return sorted(day for day in partition_days if day in date_range)

    def _open(self, dataset: EventDataset, date_range: DateRange) -> DataFrame | None:
        table = self.table_name(dataset)
        if not self.spark.catalog.tableExists(table):
            return None
        return self.spark.table(table).selectExpr(
            f"{LINE_HASH} AS msg_id", "dt", "line"
        )
