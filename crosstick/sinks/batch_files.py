"""Exactly-once file output for micro-batches written to multiple destinations."""

from collections.abc import Callable

from pyspark.sql import DataFrameWriter, SparkSession

from crosstick.files import Files


class MicroBatchFileSink:
    """Stages a micro-batch, commits it with a single rename, then moves its files to their destinations.

    A retried batch finds its committed directory and only moves the remaining files, so no file
    is lost or duplicated regardless of where the previous attempt failed. Each file whose path
    relative to the batch directory matches ``pattern`` is moved to ``place(relative_path)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        pattern: str,
        place: Callable[[str], str],
    ):
        self._staging = staging_dir
        self._pattern = pattern
        self._place = place
        self._files = Files(spark, staging_dir)
        self._last_sealed: str | None = None

    def publish(self, batch_id: str, writer: DataFrameWriter) -> None:
        """Write and commit the batch unless ``batch_id`` is already committed, then move its files into place."""
        committed_dir = f"{self._staging}/batch-{batch_id}"
        if not self._files.exists(committed_dir):
            attempt_dir = self._files.fresh(f"{self._staging}/attempt-")
            writer.save(attempt_dir)
            self._files.rename(attempt_dir, committed_dir)
            # Spark starts a batch only after committing the previous one, so the emptied directory
            # that this sink last committed is no longer needed as a commit marker.
            if self._last_sealed:
                self._files.discard(self._last_sealed)
            self._last_sealed = committed_dir
        for relative_path in self._files.find(committed_dir, self._pattern):
            self._files.rename(
                f"{committed_dir}/{relative_path}", self._place(relative_path)
            )
