"""Apply a log of keyed writes to the serving stores."""

from pyspark.sql import DataFrame, SparkSession

from crosstick.frames import derive
from crosstick.functions import clock
from crosstick.operators import serving
from crosstick.session import run_concurrently, repartition_if_narrow
from crosstick.sinks.keyed import KeyedTable
from crosstick.sinks.table import VersionedTable, partition_value_in
from crosstick.sources.captures import CAPTURE_SCHEMAS

_CELL_SCHEMA = """
    store_name string, rowkey string, cell string, val string,
    version struct<written_at: timestamp, put_id: bigint, position: int>"""


class CellStore:
    """A single table for all serving stores, with one row per store, key and cell.

    Each cell stores the version of its latest write, so applying batches is idempotent and
    order-independent.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        partition_expr = (
            f"coalesce(string({clock.utc_date(serving.KEY_MS)}), 'undated')"
        )
        self.cells = KeyedTable(
            spark,
            f"{output}/store/cells",
            _CELL_SCHEMA,
            serving.CELL_KEY,
            partition_expr,
        )
        reject_schema = f"{CAPTURE_SCHEMAS['store_puts']}, reason string, batch bigint"
        self.rejects = VersionedTable(
            spark, f"{output}/store/rejects", reject_schema, ["batch"]
        )

    def apply(self, puts_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch of puts, writing those with no key or no valid cell to the rejects table."""
        rejected_df = derive(serving.get_rejected_puts(puts_df), batch=f"{batch_id}L")
        writes_df = serving.puts_to_cell_writes(repartition_if_narrow(puts_df))
        run_concurrently(
            self.spark,
            lambda: self.rejects.replace(
                rejected_df, partition_value_in("batch", [str(batch_id)])
            ),
            lambda: self.cells.merge(
                writes_df, serving.current_cells, parts=self.cells.rows_by_part(puts_df)
            ),
        )

    def apply_log(self, puts_df: DataFrame, num_batches: int) -> None:
        """Apply a full log in roughly equal batches split by write time, using each start time as the batch ID.

        Keys are written soon after their event time, so each batch rewrites only a few date partitions.
        """
        write_times_df = puts_df.selectExpr("unix_millis(written_at) AS written_ms")
        quantiles = write_times_df.approxQuantile(
            "written_ms", [n / num_batches for n in range(num_batches)], 0.01
        )
        starts = sorted({int(ms) for ms in quantiles})
        for start, end in zip(starts, [*starts[1:], None], strict=False):
            batch_df = puts_df.filter(f"written_at >= timestamp_millis({start})")
            self.apply(
                (
                    batch_df
                    if end is None
                    else batch_df.filter(f"written_at < timestamp_millis({end})")
                ),
                start,
            )
