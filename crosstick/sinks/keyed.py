"""Tables with one row per key, maintained by upserts."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from crosstick.frames import cached, derive, aggregate_by
from crosstick.functions import clock
from crosstick.sinks.table import VersionedTable, everything, partition_value_in

PartitionValues = Collection[str]

_MIN_TIME_MS = -(2**62)


class KeyedTable:
    """A table partitioned by ``part``, an expression that must be constant for each key.

    An upsert rewrites only the affected partitions. With time-based partitioning, its cost scales
    with the size of the change rather than the table's history. Callers that already know the
    affected partitions can pass them as ``parts`` to avoid an extra pass over the input.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], part: str
    ):
        self.key = list(key)
        self.table = VersionedTable(spark, path, f"{schema}, part string", ["part"])
        self.columns = self.table.columns[:-1]
        self._part = f"string({part})"

    def read(self, parts: PartitionValues | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of all partitions by default."""
        return self.table.read(
            everything if parts is None else partition_value_in("part", parts)
        ).drop("part")

    def rows_by_part(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by target partition."""
        return dict(
            aggregate_by(rows, [f"{self._part} AS part"], found="count(*)").collect()
        )

    def put(
        self,
        rows: DataFrame,
        delete_when: str = "false",
        progress: str | None = None,
        parts: PartitionValues | None = None,
    ) -> None:
        """Upsert ``rows``, which must have unique keys. Rows matching ``delete_when`` delete their key instead."""

        def upsert(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                rows.selectExpr(*self.key), self.key, "left_anti"
            )
            return unchanged_df.unionByName(
                rows.filter(f"NOT ({delete_when})").selectExpr(*self.columns)
            )

        self._change(rows, upsert, progress, parts)

    def merge(
        self,
        rows: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        progress: str | None = None,
        parts: PartitionValues | None = None,
    ) -> None:
        """Union the existing and new rows, then reduce them to one row per key with ``reduce_fn``.

        ``reduce_fn`` must derive any table columns that are missing from ``rows``.
        """
        common_columns = [column for column in self.columns if column in rows.columns]

        def union_and_reduce(existing_df: DataFrame) -> DataFrame:
            return reduce_fn(
                existing_df.selectExpr(*common_columns).union(
                    rows.selectExpr(*common_columns)
                )
            )

        self._change(rows, union_and_reduce, progress, parts)

    def accumulate(self, rows: DataFrame, batch: str, /, **aggregates: str) -> None:
        """Merge a micro-batch's partial ``aggregates`` into the stored aggregates exactly once.

        The batch ID is committed with the data, so a batch that is replayed after a
        restart is not counted twice.
        """
        if self.table.progress == batch:
            # Upstream stateful operators only commit their state when the batch is evaluated.
            rows.write.format("noop").mode("append").save()
        else:
            self.merge(
                rows,
                lambda combined_df: aggregate_by(combined_df, self.key, **aggregates),
                batch,
            )

    def _change(
        self,
        rows: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        progress: str | None,
        parts: PartitionValues | None,
    ) -> None:
        if parts is None:
            with cached(rows):
                self._change(rows, update_fn, progress, self.rows_by_part(rows))
        elif parts or progress:
            updated_df = derive(
                update_fn(self.read(parts)), part=self._part_among(parts)
            )
            self.table.replace(updated_df, partition_value_in("part", parts), progress)

    def _part_among(self, parts: PartitionValues) -> str:
        """Return the partition expression for rows known to belong to one of ``parts``."""
        return self._part


class TimePartitionedTable(KeyedTable):
    """A streaming keyed table, range-partitioned by time. Partitions are named by start ms and end at the next start.

    Rows more than ``open_ms`` behind the latest ``time`` are not expected to change, so a new partition starts
    at that point, aligned to ``step_ms``. An upsert therefore rewrites its own rows plus a few seconds of earlier
    data, whether the batch spans a second or a week. Older rows can still be updated, at a higher cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time: str,
        step_ms: int,
        open_ms: int,
    ):
        super().__init__(spark, path, schema, key, time)
        self._time = time
        self._step_ms = step_ms
        self._open_ms = open_ms

    def rows_by_part(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by target partition, including a partition about to be split even if it receives no rows."""
        boundaries = sorted(
            set(map(int, self.table.partitions("part"))) - {_MIN_TIME_MS}
        )
        bucket_expr = clock.floor_to(self._time, math.gcd(self._step_ms, *boundaries))
        bucket_counts = dict(
            aggregate_by(rows, [f"{bucket_expr} AS step"], found="count(*)").collect()
        )
        boundaries = [_MIN_TIME_MS, *boundaries]
        row_counts = Counter()
        if (
            bucket_counts
            and (
                split_ms := (max(bucket_counts) - self._open_ms)
                // self._step_ms
                * self._step_ms
            )
            > boundaries[-1]
        ):
            row_counts[str(boundaries[-1])] = 0
            boundaries.append(split_ms)
        for bucket_start, count in bucket_counts.items():
            row_counts[
                str(boundaries[bisect_right(boundaries, bucket_start) - 1])
            ] += count
        return row_counts

    def _part_among(self, parts: PartitionValues) -> str:
        boundaries = sorted({_MIN_TIME_MS, *map(int, parts)}, reverse=True)
        return (
            "CASE "
            + " ".join(
                f"WHEN {self._time} >= {start} THEN '{start}'" for start in boundaries
            )
            + " END"
        )
