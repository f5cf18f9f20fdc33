"""Tests for table storage: read consistency before, during and after a write."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from crosstick.files import Files
from crosstick.frames import derive
from crosstick.session import configured, stage
from crosstick.sinks import table as tables
from crosstick.sinks.batch_files import MicroBatchFileSink
from crosstick.sinks.keyed import KeyedTable, TimePartitionedTable
from crosstick.sinks.table import VersionedTable, everything, partition_value_in
from tests.builders import make_df
from tests.comparing import assert_rows_equal

SCHEMA = "name string, amount bigint, day string"


@pytest.fixture
def table(spark, output) -> VersionedTable:
    seeded_table = VersionedTable(spark, output, SCHEMA, ["day"])
    seeded_table.replace(
        make_df(spark, SCHEMA, [("a", 1, "mon"), ("b", 2, "tue"), ("c", 3, "wed")]),
        everything,
    )
    return seeded_table


def test_replace_overwrites_or_drops_only_selected_partitions(spark, table):
    snapshot_df = table.read()

    table.replace(
        make_df(spark, SCHEMA, [("d", 4, "mon")]),
        partition_value_in("day", {"mon", "tue"}),
    )

    assert_rows_equal(table.read(), [("c", 3, "wed"), ("d", 4, "mon")])
    assert snapshot_df.count() == 3
    assert sorted(Path(folder).name for folder in table.leftovers()) == [
        "day=mon",
        "day=tue",
    ]


def test_failed_write_preserves_previous_version(spark, table):
    with pytest.raises(PySparkException):
        table.replace(
            derive(
                table.read(),
                amount="if(name = 'b', raise_error('made-up failure'), 0L)",
            ),
            everything,
        )
    with pytest.raises(ValueError, match="outside"):
        table.replace(table.read(), partition_value_in("day", {"mon"}))

    assert_rows_equal(
        VersionedTable(spark, table.path, SCHEMA, ["day"]).read().select("amount"),
        [(1,), (2,), (3,)],
    )


def test_concurrent_writes_reject_second_commit(spark, table):
    concurrent_writer = VersionedTable(spark, table.path, SCHEMA, ["day"])

    def select_with_concurrent_commit(partition) -> bool:
        if not concurrent_writer.progress:
            concurrent_writer.replace(
                make_df(spark, SCHEMA, [("rival", 0, "mon")]), everything, "done"
            )
        return True

    with pytest.raises(FileExistsError):
        table.replace(table.read(), select_with_concurrent_commit)

    assert_rows_equal(table.read(), [("rival", 0, "mon")])


def test_writer_cleans_up_only_its_own_old_versions(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    first_writer_dirs = set(Path(table.path).glob("write=*"))
    second_writer = VersionedTable(spark, table.path, SCHEMA, ["day"])

    for amount in range(4):
        second_writer.replace(
            make_df(spark, SCHEMA, [("a", amount, "mon")]), everything
        )

    remaining_dirs = set(Path(table.path).glob("write=*"))
    assert first_writer_dirs < remaining_dirs and len(remaining_dirs) == 3
    assert_rows_equal(table.read(), [("a", 3, "mon")])


def test_expose_syncs_current_partitions_to_catalog(spark, table):
    table.expose("default", "amounts")
    table.replace(
        make_df(spark, SCHEMA, [("d", 4, "mon")]),
        partition_value_in("day", {"mon", "tue"}),
    )
    assert spark.table("amounts").count() == 3

    table.expose("default", "amounts")

    assert_rows_equal(spark.table("amounts"), table.read())


def test_upsert_rewrites_only_affected_partitions(spark, output):
    keyed_table = KeyedTable(spark, output, SCHEMA, ["name"], part="day")
    keyed_table.put(
        make_df(
            spark,
            SCHEMA,
            [("a", 1, "mon"), ("b", 2, "mon"), ("c", 3, "tue"), ("d", 4, "wed")],
        )
    )
    unaffected_files = keyed_table.read({"wed"}).inputFiles()

    keyed_table.put(
        make_df(spark, SCHEMA, [("a", 5, "mon"), ("c", 0, "tue"), ("e", 6, "thu")]),
        delete_when="amount = 0",
    )

    assert_rows_equal(
        keyed_table.read().select("name", "amount"),
        [("a", 5), ("b", 2), ("d", 4), ("e", 6)],
    )
    assert keyed_table.read({"wed"}).inputFiles() == unaffected_files


def test_upsert_write_amplification_stays_bounded_as_table_grows(spark, output):
    def make_table(step_ms: int) -> TimePartitionedTable:
        return TimePartitionedTable(
            spark, output, "ms bigint, batch int", ["ms"], "ms", step_ms, open_ms=10
        )

    table, written_row_counts = make_table(10), []
    for batch in range(10):
        files_before = set(table.read().inputFiles())
        table.put(
            make_df(
                spark,
                "ms bigint, batch int",
                [(ms, batch) for ms in range(7 * batch - 3, 7 * batch + 7)],
            )
        )
        written_row_counts.append(
            spark.read.parquet(*set(table.read().inputFiles()) - files_before).count()
        )
    # Old rows can still be updated, even with a different partition interval.
    make_table(3).put(
        make_df(spark, "ms bigint, batch int", [(-99, 99), (9, 99), (10, 99), (69, 99)])
    )

    assert max(written_row_counts) <= 27
    expected = {ms: min((ms + 3) // 7, 9) for ms in range(-3, 70)} | dict.fromkeys(
        [-99, 9, 10, 69], 99
    )
    assert_rows_equal(table.read(), expected.items())


def test_retry_completes_partial_batch_without_duplicates(spark, tmp_path):
    batch_df = make_df(spark, "line string, day string", [("a", "mon"), ("b", "tue")])

    def publish(fail_at: str) -> None:
        def get_target_path(name: str) -> str:
            if name.startswith(fail_at):
                raise OSError("made-up failure")
            return f"{tmp_path}/out/{name}"

        writer = batch_df.write.format("text").partitionBy("day")
        MicroBatchFileSink(
            spark, f"{tmp_path}/staging", "day=*/part-*", get_target_path
        ).publish("first", writer)

    with pytest.raises(OSError):
        publish(fail_at="day=tue")
    publish(fail_at="never")
    publish(fail_at="never")

    assert_rows_equal(spark.read.text(f"{tmp_path}/out"), batch_df)


def test_discard_rejects_unowned_paths(spark, tmp_path):
    with pytest.raises(PermissionError):
        Files(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_stage_writes_to_checkpoint_dir(spark):
    [path] = stage(spark.range(0, 3, 1, 1), "numbers").inputFiles()

    assert f"{spark.conf.get('spark.checkpoint.dir')}/crosstick-numbers-" in path


def test_session_options_are_restored(spark):
    with configured(
        spark, {"spark.sql.shuffle.partitions": "77", "crosstick.made.up": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"

    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"
    assert spark.conf.get("crosstick.made.up", None) is None
