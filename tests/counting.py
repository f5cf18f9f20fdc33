"""Measure input rows and shuffle bytes for a block of code using Spark's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    bytes_shuffled: int = 0


@contextmanager
def counted(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for the Spark jobs started in a ``with`` block. They are populated when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
