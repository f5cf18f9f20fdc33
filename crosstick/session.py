"""Shared storage, configuration and concurrency helpers for a caller-owned SparkSession."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crosstick.files import Files
from crosstick.frames import partitioned_writer
from crosstick.functions.values import quoted

_CONF_LOCK = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="crosstick-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output location."""
    return f"{get_shared_dir(spark)}/crosstick-{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and read it back.

    Use this when several branches of a query reuse an expensive result. The staged copy survives executor
    loss, supports column and partition pruning, and is deleted when the application exits.
    """
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    files = Files(spark, shared_dir)
    path = files.fresh(f"{shared_dir}/crosstick-{label}-")
    (partitioned_writer(df, *partition_by) if partition_by else df.write).parquet(path)
    files.discard_on_exit(path)
    return spark.read.schema(df.schema).parquet(path)


def is_narrow(df: DataFrame) -> bool:
    """Return whether a scan has at least one partition but too few to use all cores."""
    return (
        0 < df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame evenly across all cores before compute-intensive work.

    Adaptive query execution sizes partitions by bytes and would otherwise run this work in only a few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_narrow(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use all cores. Otherwise return it without a shuffle."""
    return repartition_across_cores(df) if is_narrow(df) else df


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Files(spark, path).exists(path)
        else empty_dataframe(spark, schema)
    )


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override session options for the duration of a ``with`` block, then restore the previous values."""
    with _CONF_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in options}
        try:
            for key, value in options.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a database, yield its name, and drop it on exit. Files of external tables are preserved."""
    name = f"crosstick_{uuid.uuid4().hex}"
    location = new_work_dir(spark, "database")
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quoted(Files(spark, location).absolute(location))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve core utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently[K, T](
    spark: SparkSession, items: Iterable[K], action: Callable[[K], T]
) -> dict[K, T]:
    """Run a Spark action concurrently for each item in a small collection, and return the results by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(action, item) for item in items)),
            strict=True,
        )
    )
