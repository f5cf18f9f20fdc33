"""Intermediate tables in the shared directory, which truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crosstick.files import Files
from crosstick.session import configured, get_shared_dir, stage

Stage = Callable[[DataFrame], DataFrame]

# A step's shuffle files are never read again once its result is written, so clean them up without
# waiting for garbage collection.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to Parquet and reads it back. The tables are deleted on exit."""
    shared_dir = get_shared_dir(spark)
    files, staged_paths = Files(spark, shared_dir), []

    def checkpoint(df: DataFrame) -> DataFrame:
        staged_paths.append(path := files.fresh(f"{shared_dir}/crosstick-{purpose}-"))
        with configured(spark, _WRITE_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield checkpoint
    finally:
        for path in staged_paths:
            files.discard(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a table that persists until the application ends, and read it back."""
    with configured(df.sparkSession, _WRITE_CONF):
        return stage(df, purpose)
