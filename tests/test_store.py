"""Tests for store commits, upserts and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from snapledger import session
from snapledger.plans.export import JDBC_URL_CONFIG_KEY, get_configured_database
from snapledger.sources.store import ConcurrentWriteError, Store
from snapledger.sources.upserts import KeyedTable
from tests.support.tables import assert_same_rows, make_df


def test_commit_is_atomic(spark, tmp_path):
    root = tmp_path / "a folder with spaces"
    with pytest.raises(ZeroDivisionError), Store(spark, root).change() as txn:
        txn.append("a", spark.range(5))
        raise ZeroDivisionError
    with Store(spark, root).change() as txn:
        txn.append("a", spark.range(2))
        assert txn.read("a").count() == 2
        assert not Store(spark, root).has("a")
        txn.append("b", spark.range(3))
    assert [Store(spark, root).read(table).count() for table in "ab"] == [2, 3]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.change() as txn:
        txn.append("a", spark.range(2))
    snapshot_df = store.read("a")
    with store.change() as txn:
        txn.replace("a", spark.range(7, 8))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(store.read("a"), [(7,)])


def test_concurrent_write_rejects_second_commit(spark, tmp_path):
    with pytest.raises(ConcurrentWriteError), Store(
        spark, tmp_path
    ).change() as slow_txn:
        slow_txn.marks["writer"] = "slow"
        with Store(spark, tmp_path).change() as fast_txn:
            fast_txn.marks["writer"] = "fast"
    assert Store(spark, tmp_path).marks == {"writer": "fast"}


def test_store_opens_latest_version_and_skips_noop_commits(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in [1, 2, 3, 3, 4, 5, 6, 7, 8, 9]:
        with store.change() as txn:
            txn.marks["number"] = version
        assert Store(spark, tmp_path).version == version


def test_upsert_updates_and_deletes_rows_and_compacts_parts(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = KeyedTable("t", "key string, value int", ["key"])
    expected = {}
    for batch in [
        {"a": 1, "b": 2, "c": 3},
        {"a": None},
        {"b": 4, "d": 5},
        {"c": None},
        {"a": 6},
    ]:
        with store.change() as txn:
            table.create(txn)
            table.upsert(
                txn,
                make_df(spark, "key string, value int", batch.items()),
                delete_where="value IS NULL",
            )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_same_rows(table.read(store), expected.items())
    assert len(store.parts("t")) < 5


def test_small_parts_are_compacted_at_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("snapledger.sources.store.MAX_SMALL_PARTS", 3)
    with Store(spark, tmp_path).change() as txn:
        for row_id, expected_part_count in enumerate([1, 2, 1]):
            txn.append("a", spark.range(row_id, row_id + 1))
            txn.fold_small_parts("a", last="max(id)")
            assert len(txn.parts("a")) == expected_part_count
        assert txn.parts("a")[0].measures == {"last": 2}
        assert_same_rows(txn.read("a"), [(0,), (1,), (2,)])


@pytest.mark.parametrize(
    "length, broadcast",
    [(10, True), (session.BROADCAST_THRESHOLD_BYTES // 1000, False)],
)
def test_lookup_broadcast_depends_on_uncompressed_size(
    spark, capsys, length, broadcast
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = session.materialize_lookup(
        isolated_spark.range(1000).selectExpr("id", f"repeat('x', {length}) AS text")
    )
    isolated_spark.range(5).join(lookup_df, "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = session.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_spark = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(cluster_spark, "table")
    with pytest.raises(RuntimeError, match=JDBC_URL_CONFIG_KEY):
        get_configured_database(cluster_spark)
