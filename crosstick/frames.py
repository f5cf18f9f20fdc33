"""Helpers for building DataFrames from named SQL expressions."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import expr


def struct_of(columns: Iterable[str]) -> str:
    """Build a SQL struct from column names or ``expression AS name`` strings."""
    return f"struct({', '.join(columns)})"


def all_not_null(*columns: str) -> str:
    """Build a SQL predicate that is true when all columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_columns_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Catalyst pushes filters through projections by inlining the projected expressions, which
    would re-parse a line or re-walk an order book for every predicate. Emitting the columns
    from a single-row generator blocks that predicate pushdown.
    """
    struct_expr = struct_of(f"{sql} AS {name}" for name, sql in columns.items())
    return rows.selectExpr("*", f"inline(array({struct_expr}))")


def aggregate_by(
    rows: DataFrame, keys: Iterable[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` (names or ``expression AS name``) and compute the named aggregates."""
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.groupBy(*map(expr, keys)).agg(*agg_exprs)


def max_row_per_key(
    rows: DataFrame, keys: Iterable[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation runs before the shuffle, so heavily duplicated keys do not cause skew.
    """
    keys = list(keys)
    value_columns = [column for column in rows.columns if column not in keys]
    max_df = aggregate_by(
        rows, keys, winner=f"max_by({struct_of(value_columns)}, {struct_of(order_by)})"
    )
    return max_df.selectExpr(*keys, "winner.*")


def replicate_rows(rows: DataFrame, count_column: str, chunk: int = 256) -> DataFrame:
    """Repeat each row ``count_column`` times. Copies are generated in chunks to spread large counts across tasks."""
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence(0L, {count_column} - 1, {chunk}L)) AS given"
    ).hint("rebalance")
    replicated_df = chunks_df.selectExpr(
        "*", f"explode(sequence(1L, least({count_column} - given, {chunk}L))) AS copy"
    )
    return replicated_df.drop(count_column, "given", "copy")


def partitioned_writer(
    rows: DataFrame, *columns: str, writers: int = 8
) -> DataFrameWriter:
    """Return a writer that produces a few well-sized files per partition, even with skewed data.

    Each output partition is salted across up to ``writers`` tasks. Adaptive query execution then
    coalesces small shuffle partitions and splits large ones.
    """
    salted_df = derive(rows, writer=f"spark_partition_id() % {writers}")
    return (
        salted_df.hint("rebalance", *columns, "writer")
        .drop("writer")
        .write.partitionBy(*columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
