"""An offline store client that logs writes to Parquet for loading elsewhere when no server is reachable."""

import time
import uuid
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crosstick.files import Files, open_filesystem
from crosstick.frames import derive, aggregate_by
from crosstick.session import read_if_present
from crosstick.sinks.keyed_server import Put

_SCHEMA = (
    "store_name string, rowkey binary, written_ns bigint, cells map<binary, binary>"
)
_ARROW_SCHEMA = pa.schema(
    {
        "store_name": "string",
        "rowkey": "binary",
        "written_ns": "int64",
        "cells": pa.map_(pa.binary(), pa.binary()),
    }
)


class PutLog:
    """A write log in a shared directory, with one file per connection. A row without cells is a tombstone."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._folder = Files(spark, log_dir).absolute(log_dir)

    def connect(self) -> "PutLogClient":
        return PutLogClient(self._folder)

    def contents(self, spark: SparkSession, store: str) -> DataFrame:
        """Rebuild a store's ``rowkey`` and ``cells`` from each cell's latest write since its key was last deleted."""
        log_df = read_if_present(spark, self._folder, _SCHEMA)
        writes_df = log_df.filter(log_df["store_name"] == store).selectExpr(
            "*", "explode_outer(cells) AS (cell, val)"
        )
        group_keys = ["string(rowkey) AS rowkey", "string(cell) AS cell"]
        latest_df = aggregate_by(
            writes_df,
            group_keys,
            val="string(max_by(val, written_ns))",
            written_ns="max(written_ns)",
        )
        with_delete_time_df = derive(
            latest_df,
            deleted_ns="max(if(cell IS NULL, written_ns, 0)) OVER (PARTITION BY rowkey)",
        )
        cells_expr = "map_from_entries(collect_list(struct(cell, val)))"
        return aggregate_by(
            with_delete_time_df.filter("written_ns > deleted_ns"),
            ["rowkey"],
            cells=cells_expr,
        )


class PutLogClient:
    """Logs puts and deletes to a Parquet file that stays hidden from readers until the client is closed."""

    def __init__(self, log_dir: str):
        self._files, self._folder = open_filesystem(log_dir)
        self._name = f"{uuid.uuid4().hex}.parquet"
        self._writer = None

    def send(self, store: str, puts: Sequence[Put]) -> None:
        self._log(store, [key for key, _ in puts], [cells for _, cells in puts])

    def delete(self, store: str, keys: Sequence[bytes]) -> None:
        self._log(store, list(keys), [None] * len(keys))

    def close(self) -> None:
        if self._writer:
            self._writer.close()
            self._files.move(
                f"{self._folder}/.{self._name}", f"{self._folder}/{self._name}"
            )

    def _log(self, store: str, keys: list[bytes], cells: list) -> None:
        if not self._writer:
            self._files.create_dir(self._folder)
            self._writer = pq.ParquetWriter(
                f"{self._folder}/.{self._name}", _ARROW_SCHEMA, self._files
            )
        columns = [[store] * len(keys), keys, [time.time_ns()] * len(keys), cells]
        self._writer.write_batch(pa.record_batch(columns, schema=_ARROW_SCHEMA))
