"""Tests for the key-value stores: merging writes, reading them back and publishing to an external store."""

import sys
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from crosstick.jobs.cell_store import CellStore
from crosstick.operators import serving
from crosstick.plans.daily import publish_to_keyed_server
from crosstick.plans.serving import serve_confirmed_trades, serve_latest_signals
from crosstick.sinks import keyed_server
from crosstick.sinks.put_log import PutLog
from tests.builders import make_capture_table, make_df, put
from tests.comparing import assert_rows_equal
from tests.recording import RecordingStore


def make_puts_df(spark, *puts: dict):
    return spark.createDataFrame(make_capture_table("store_puts", puts))


def test_put_batches_are_idempotent_and_order_independent(spark, output):
    earlier_df = make_puts_df(
        spark,
        put(9, "K|1", [("a", "old"), ("b", "kept")], 1),
        put(8, "", [("a", "lost")]),
    )
    later_df = make_puts_df(
        spark,
        put(1, "K|1", [("a", "first"), ("a", "last"), ("b", None)], 2),
        put(2, "K|1", [None], 3),
    )
    store = CellStore(spark, output)

    for batch_id, puts_df in ((2, later_df), (1, earlier_df), (1, earlier_df)):
        store.apply(puts_df, batch_id)

    assert_rows_equal(
        store.cells.read().select("cell", "val"), [("a", "last"), ("b", "kept")]
    )
    assert_rows_equal(
        store.rejects.read().select("put_id", "reason"),
        [(8, "no_key"), (2, "no_cells")],
    )


def test_scans_order_lexicographically_by_key_or_by_time(spark):
    keys = ("A|10", "A|9", "B|1")
    puts = [
        put(0, key, [("other", "")], store=store)
        for key in keys
        for store in ("bbo_signals", "trade_confirmed")
    ]
    writes_df = serving.puts_to_cell_writes(make_puts_df(spark, *puts))

    placeholders = ("N/A", "Unknown", "--", "0.0")
    assert_rows_equal(
        serving.latest_signals(writes_df, 1),
        [("A|9", "A", 1, *placeholders), ("B|1", "B", 1, *placeholders)],
    )
    assert_rows_equal(
        serving.latest_signals(writes_df, 1, per_symbol=False).select("rowkey"),
        [("B|1",)],
    )
    assert_rows_equal(
        serving.latest_signals(writes_df, 1, by_time=True, per_symbol=False).select(
            "rowkey"
        ),
        [("A|10",)],
    )
    assert_rows_equal(
        serving.confirmed_trades(writes_df, 1).select("rowkey", "symbol"),
        [("A|10", None), ("B|1", None)],
    )


@pytest.mark.parametrize("read", [serve_latest_signals, serve_confirmed_trades])
def test_missing_store_returns_no_rows(spark, tmp_path, read):
    assert read(spark, str(tmp_path)).collect() == []


def test_publish_batches_rows_skips_invalid_rows_and_survives_task_failure(
    spark, tmp_path
):
    valid_rows = [(f"É|{i}", {"info:sym": "É", "no:value": None}) for i in range(1_200)]
    invalid_rows = [
        (None, {"a": "1"}),
        ("", {"a": "1"}),
        ("K|1", {}),
        ("K|2", None),
        ("K|3", {"a": None}),
    ]
    keyed_df = make_df(
        spark, "rowkey string, cells map<string, string>", valid_rows + invalid_rows
    ).coalesce(1)
    store = RecordingStore(tmp_path / "store", fail_once=True)

    summary = keyed_server.publish(keyed_df, "results", store.connect)

    assert tuple(summary) == ("results", 1_200, 5, 1_200, 2_400, False)
    assert [len(puts) for _, puts in store.batches()] == [500, 500, 500, 200]
    assert store.contents() == {
        ("results", key): {"info:sym": "É"} for key, _ in valid_rows
    }


def test_put_log_keeps_latest_cell_values_and_dry_run_is_flagged(spark, output):
    def make_keyed_df(**cells_by_key):
        return make_df(
            spark, "rowkey string, cells map<string, string>", cells_by_key.items()
        )

    log = PutLog(spark, output)

    keyed_server.publish(
        make_keyed_df(K={"a": "1", "b": "1"}, L={"a": "1"}, M={"a": "1"}),
        "results",
        log.connect,
    )
    assert (
        keyed_server.delete_keys(make_keyed_df(L={}, M={}), "results", log.connect) == 2
    )
    keyed_server.publish(
        make_keyed_df(K={"a": "2"}, L={"b": "2"}), "results", log.connect
    )

    assert dict(log.contents(spark, "results").collect()) == {
        "K": {"a": "2", "b": "1"},
        "L": {"b": "2"},
    }
    assert keyed_server.publish(
        make_keyed_df(K={"a": "1"}), "results", keyed_server.DryRunClient
    ).dry_run


def test_hbase_client_sends_one_batch_per_call(monkeypatch):
    connection = MagicMock()
    monkeypatch.setitem(
        sys.modules,
        "happybase",
        SimpleNamespace(Connection=lambda host, port: connection),
    )

    client = keyed_server.HBaseClient(
        "made-up-host", tables={"results": "test_results"}
    )
    client.send("results", [(b"key", {b"a:b": b"1"})])

    connection.table.assert_called_once_with("test_results")
    batch = connection.table.return_value.batch.return_value
    batch.put.assert_called_once_with(b"key", {b"a:b": b"1"})
    batch.send.assert_called_once_with()
    client.delete("results", [b"key"])
    batch.delete.assert_called_once_with(b"key")
