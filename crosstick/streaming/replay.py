"""Replay captured messages through a streaming job in broker arrival order."""

import math
import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from crosstick.files import Files
from crosstick.frames import derive, union_all
from crosstick.session import repartition_across_cores, is_narrow, new_work_dir
from crosstick.settings import DEFAULTS, Settings
from crosstick.sources.captures import capture_path, read_capture, stream_capture
from crosstick.streaming.job import CONTINUOUS, LiveJob, StreamOptions

# Compressed input bytes per core per micro-batch. This bounds memory and state, since each task
# buffers its partition until it knows which rows can match rows in another micro-batch.
BATCH_BYTES_PER_CORE = 16 * 2**20


def replay[Job: LiveJob](
    spark: SparkSession,
    data_dir: str,
    kind: type[Job],
    output: str | None = None,
    settings: Settings = DEFAULTS,
    options: StreamOptions = CONTINUOUS,
    batches: int | None = None,
) -> Job:
    """Run a job of class ``kind`` over all its captured messages and return it after it terminates.

    Spark's file source splits the input into roughly ``batches`` micro-batches. The default is derived
    from the input size, and the count never affects the result. An interrupted replay resumes when
    given the same ``output``, which must not have been used for this job in any other way.
    """
    job = kind(
        spark,
        output or new_work_dir(spark, kind.name),
        settings,
        replace(options, trigger=None),
    )
    input_bytes = sum(
        Files(spark, data_dir).size(capture_path(data_dir, name))
        for name in kind.inputs
    )
    batches = batches or math.ceil(
        max(input_bytes, 1)
        / (BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    if kind.needs_order:
        _run_by_arrival(job, data_dir, batches)
    else:
        _run(
            job,
            [
                _stream_in_storage_order(
                    spark, data_dir, name, math.ceil(input_bytes / batches)
                )
                for name in kind.inputs
            ],
        )
    return job


def _run(job: LiveJob, streams: list[DataFrame]) -> None:
    with job.running(*streams) as query:
        query.awaitTermination()


def _stream_in_storage_order(
    spark: SparkSession, data_dir: str, capture_name: str, batch_bytes: int
) -> DataFrame:
    stream = stream_capture(spark, data_dir, capture_name, batch_bytes)
    return (
        repartition_across_cores(stream)
        if is_narrow(read_capture(spark, data_dir, capture_name))
        else stream
    )


def _run_by_arrival(job: LiveJob, data_dir: str, batches: int) -> None:
    """Stage the unordered captures as files range-partitioned by arrival time, then run the job over them.

    All inputs share the staged files, which keeps the streams synchronized.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/_arrivals"
    success_marker = f"{job.folder}/_replayed"
    files = Files(spark, staging_dir)
    cores = spark.sparkContext.defaultParallelism
    messages = union_all(
        derive(read_capture(spark, data_dir, name), capture=f"'{name}'")
        for name in job.inputs
    )
    is_resuming = files.exists(staging_dir)
    if not is_resuming:
        if files.exists(success_marker) and files.read_text(success_marker) == data_dir:
            return
        if files.exists(job.checkpoint_folder):
            raise FileExistsError(
                f"{job.folder} holds a job that has read other messages"
            )
        temp_dir = files.fresh(f"{staging_dir}-")
        # The row ID spreads a heavily duplicated message across partitions to avoid skew.
        indexed_df = derive(messages, row_no="monotonically_increasing_id()")
        partitioned_df = indexed_df.repartitionByRange(
            batches * cores, "arrived_at", "msg_id", "row_no"
        )
        partitioned_df.drop("row_no").write.parquet(f"{temp_dir}/spans")
        # The file source processes files in order of modification time.
        base_mtime_s = int(time.time()) - batches * cores
        for name in files.find(temp_dir, "spans/part-*"):
            files.set_time(
                f"{temp_dir}/{name}", 1_000 * (base_mtime_s + int(name.split("-")[1]))
            )
        files.rename(temp_dir, staging_dir)

    stream = (
        spark.readStream.schema(messages.schema)
        .option("maxFilesPerTrigger", cores)
        .parquet(f"{staging_dir}/spans")
    )
    _run(
        job,
        [stream.filter(f"capture = '{name}'").drop("capture") for name in job.inputs],
    )
    if not is_resuming:
        files.write_text(success_marker, data_dir)
        files.discard(staging_dir)
