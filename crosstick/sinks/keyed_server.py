"""Publish keyed results to an external wide-column store."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from crosstick.functions.values import quoted, total

log = logging.getLogger(__name__)

BATCH_ROWS = 500
THRIFT_PORT = 9090

Put = tuple[bytes, dict[bytes, bytes]]

_COUNTERS = ("rows_sent", "rows_skipped", "cells_sent", "bytes_sent")


class StoreClient(Protocol):
    """A single connection to a store. Failed calls must raise so that Spark retries the task."""

    def send(self, store: str, puts: Sequence[Put]) -> None: ...

    def delete(self, store: str, keys: Sequence[bytes]) -> None: ...

    def close(self) -> None: ...


class DryRunClient:
    """Accepts everything and sends nothing, to see what a publication would amount to."""

    def send(self, store: str, puts: Sequence[Put]) -> None:
        pass

    def delete(self, store: str, keys: Sequence[bytes]) -> None:
        pass

    def close(self) -> None:
        pass


class HBaseClient:
    """Writes through HBase's Thrift gateway. Requires the ``happybase`` package on the executors.

    The HBase table name defaults to the store name and can be overridden in ``tables``.
    """

    def __init__(
        self,
        host: str,
        port: int = THRIFT_PORT,
        tables: Mapping[str, str] | None = None,
    ):
        try:
            import happybase
        except ImportError as error:
            raise RuntimeError(
                "publishing to HBase needs the happybase package"
            ) from error
        self._connection = happybase.Connection(host, port)
        self._tables = tables or {}

    def send(self, store: str, puts: Sequence[Put]) -> None:
        batch = self._connection.table(self._tables.get(store, store)).batch()
        for key, cells in puts:
            batch.put(key, cells)
        batch.send()

    def delete(self, store: str, keys: Sequence[bytes]) -> None:
        batch = self._connection.table(self._tables.get(store, store)).batch()
        for key in keys:
            batch.delete(key)
        batch.send()

    def close(self) -> None:
        self._connection.close()


def encode_cells(keyed_df: DataFrame) -> DataFrame:
    """Encode ``rowkey`` and ``cells`` as UTF-8 bytes, dropping null cells.

    ``mappable`` is false for rows with a null or empty key, or with no non-null cells.
    """
    non_null_entries = "filter(map_entries(cells), entry -> entry.value IS NOT NULL)"
    encoded_df = keyed_df.selectExpr(
        "binary(rowkey) AS rowkey",
        f"transform({non_null_entries}, entry -> struct(binary(entry.key) AS name, binary(entry.value) AS value)) AS cells",
    )
    return encoded_df.selectExpr(
        "*", "coalesce(length(rowkey) > 0 AND size(cells) > 0, false) AS mappable"
    )


def build_publish_plan(
    keyed_df: DataFrame,
    store: str,
    connect: Callable[[], StoreClient],
    batch_size: int = BATCH_ROWS,
) -> DataFrame:
    """Build a single-row metrics DataFrame that publishes ``keyed_df`` when evaluated, using one connection per task.

    Rows that cannot be mapped to a put are counted and skipped. Keys are unique and puts
    overwrite, so task retries are idempotent. When the ``dry_run`` column is true, the
    metrics describe what would have been sent.
    """

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        metrics = dict.fromkeys(_COUNTERS, 0)

        def iter_puts() -> Iterator[Put]:
            for record_batch in record_batches:
                valid_rows = record_batch.filter(record_batch["mappable"])
                metrics["rows_skipped"] += record_batch.num_rows - valid_rows.num_rows
                for row in valid_rows.to_pylist():
                    yield row["rowkey"], {
                        cell["name"]: cell["value"] for cell in row["cells"]
                    }

        with closing(connect()) as client:
            for batch in batched(iter_puts(), batch_size):
                client.send(store, batch)
                metrics["rows_sent"] += len(batch)
                metrics["cells_sent"] += sum(len(cells) for _, cells in batch)
                metrics["bytes_sent"] += sum(
                    len(value) for _, cells in batch for value in cells.values()
                )
        yield pa.RecordBatch.from_pylist([metrics])

    metrics_df = encode_cells(keyed_df).mapInArrow(
        send_partition, ", ".join(f"{name} bigint" for name in _COUNTERS)
    )
    totals = (f"{total(name)} AS {name}" for name in _COUNTERS)
    return metrics_df.selectExpr(
        f"{quoted(store)} AS store_name",
        *totals,
        f"{connect is DryRunClient} AS dry_run",
    )


def publish(
    keyed_df: DataFrame,
    store: str,
    connect: Callable[[], StoreClient],
    batch_size: int = BATCH_ROWS,
) -> Row:
    """Publish ``keyed_df`` immediately, then log and return the write metrics."""
    [metrics] = build_publish_plan(keyed_df, store, connect, batch_size).collect()
    log.info(
        "sent %d rows to %s and skipped %d",
        metrics.rows_sent,
        store,
        metrics.rows_skipped,
    )
    return metrics


def delete_keys(
    keyed_df: DataFrame,
    store: str,
    connect: Callable[[], StoreClient],
    batch_size: int = BATCH_ROWS,
) -> int:
    """Delete each ``rowkey`` from the store and return the number of keys submitted."""

    def delete_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as client:
            for record_batch in record_batches:
                for keys in batched(record_batch["rowkey"].to_pylist(), batch_size):
                    client.delete(store, keys)
                yield record_batch

    deleted_count = (
        keyed_df.selectExpr("binary(rowkey) AS rowkey")
        .mapInArrow(delete_partition, "rowkey binary")
        .count()
    )
    log.info("withdrew %d rows from %s", deleted_count, store)
    return deleted_count
