"""Tests for ledger loads, repairs, rollbacks and exports."""

import dataclasses
import datetime as dt
import re
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from snapledger.operators.snapshots import Calendar
from snapledger.plans.daily_load import load_latest_snapshot, load_once
from snapledger.plans.export import export_latest_snapshot
from snapledger.plans.history_restore import (
    BROKEN_RUNS,
    RESTORED_HISTORY,
    restore_history,
    uncovered_loads,
)
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, QUARANTINE, Ledger
from snapledger.plans.maintenance import (
    compact_history,
    repair_first_seen,
    restore_load,
    roll_back_day,
)
from snapledger.plans.ordered_loads import summarize_loads, load_orders
from snapledger.plans.recovery_drill import LoadStopped, FaultInjectingLedger
from snapledger.plans.serial_recovery import recover_serials
from snapledger.plans.validity import stored_periods, update_periods
from snapledger.register import LEGACY, RECORD_COLUMNS, SOURCE_COLUMNS, STANDARD
from snapledger.session import materialize
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    make_df,
    make_raw_row,
    read_table_rows,
)


def make_snapshot(spark, day, *owners):
    rows = [
        make_raw_row(dt.date(2024, 1, day), registration="F-1", owner_lessor=owner)
        for owner in owners
    ]
    return make_df(spark, "registry_raw", rows)


def load(ledger, day, *owners):
    return load_latest_snapshot(
        ledger,
        make_snapshot(ledger.spark, day, *owners),
        day,
        dt.datetime(2024, 1, day),
    )


def read_owners_by_day(ledger, table):
    return ledger.read(table).selectExpr("owner_lessor", "day(timestamp)")


def read_stored_records(data_dir):
    return {
        tuple(row[name] for name in RECORD_COLUMNS)
        for row in read_table_rows(data_dir, "stored_first_seen")
    }


def assert_added(rows, data_dir, **expected):
    assert {row["timestamp"] for row in rows} == {dt.datetime(2025, 1, 2, 0, 5)}
    for target, records in expected.items():
        added = [row for row in rows if row["target"] == target]
        assert_same_rows(
            [[row[name] for name in RECORD_COLUMNS] for row in added], records
        )
        assert len({row["id"] for row in added}) == len(added)
        assert min(row["id"] for row in added) > max(
            row["id"] for row in read_table_rows(data_dir, f"stored_{target}")
        )


@pytest.mark.query("daily_register_load")
def test_daily_load(result, data_dir):
    accepted = [
        tuple(row.values()) for row in run_sql_definition("jdbc_append", data_dir)
    ]
    new_records = set(accepted) - read_stored_records(data_dir)
    assert_added(result, data_dir, history=accepted, first_seen=new_records)


@pytest.mark.query("stamp_load_time")
def test_dry_run_accepts_same_rows_as_daily_load(result, data_dir):
    accepted = [
        (*row.values(), dt.datetime(2025, 1, 2, 0, 5), None)
        for row in run_sql_definition("jdbc_append", data_dir)
    ]
    assert_same_rows([row for row in result if row["reason"] is None], accepted)
    assert len(result) == len(run_sql_definition("latest_snapshot", data_dir))


@pytest.mark.query("daily_register_load_legacy")
def test_daily_load_with_legacy_profile(result, data_dir):
    raw_rows = read_table_rows(data_dir, "registry_raw")
    latest_partition = max((row["month"], row["day"]) for row in raw_rows)
    accepted = []
    for row in (
        row for row in raw_rows if (row["month"], row["day"]) == latest_partition
    ):
        int_match = re.fullmatch(r"\s*[+-]?\d+\s*", row["numero_serie"] or "", re.ASCII)
        row["numero_serie"] = (
            str(int(int_match[0]))
            if int_match and -(2**31) <= int(int_match[0]) < 2**31
            else None
        )
        if all(len((row[name] or "").rstrip(" ")) <= 255 for name in SOURCE_COLUMNS):
            accepted.append(
                tuple(row[name] and row[name][:255] for name in SOURCE_COLUMNS)
            )
    new_records = [record for record in accepted if None in record]
    new_records += {
        record for record in accepted if None not in record
    } - read_stored_records(data_dir)
    assert_added(result, data_dir, history=accepted, first_seen=new_records)


def test_reappearing_record_keeps_first_seen_timestamp_and_duplicate_load_id_is_skipped(
    spark, tmp_path
):
    ledger = Ledger(spark, tmp_path)
    assert (
        load(ledger, 1, "A", "A")
        and load(ledger, 2, "B", "x" * 256)
        and load(ledger, 3, "A")
    )
    assert load(Ledger(spark, tmp_path), 2, "C") is None

    ledger.refresh()
    assert_same_rows(read_owners_by_day(ledger, FIRST_SEEN), [("A", 1), ("B", 2)])
    assert_same_rows(read_owners_by_day(ledger, QUARANTINE), [("x" * 256, 2)])
    history = sorted(
        (row["id"], row["load_id"], row["owner_lessor"])
        for row in collect_dicts(ledger.read(HISTORY))
    )
    assert [row[1:] for row in history] == [(1, "A"), (1, "A"), (2, "B"), (3, "A")]
    assert len({row[0] for row in history}) == 4


def test_load_without_snapshot_can_be_retried(spark, tmp_path):
    ledger = Ledger(spark, tmp_path)
    assert load(ledger, 1).history.rows == 0
    assert load(ledger, 1, "A").history.rows == 1


def test_uncommitted_history_from_interrupted_load_is_not_visible(spark, tmp_path):
    Ledger(spark, tmp_path).set_up()
    with pytest.raises(LoadStopped):
        load(FaultInjectingLedger(spark, tmp_path), 1, "A")
    assert list((tmp_path / HISTORY).rglob("*.parquet"))
    assert Ledger(spark, tmp_path).read(HISTORY).isEmpty()


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 300, 1, 3).selectExpr(
        *(f"string(id % 100) AS {name}" for name in RECORD_COLUMNS)
    )
    ledger = Ledger(spark, tmp_path)
    load_result = load_once(
        ledger, df.mapInArrow(fail_first_attempt, df.schema), 1, dt.datetime(2024, 1, 1)
    )
    assert (load_result.history.rows, load_result.first_seen.rows) == (300, 100)
    assert_same_rows(
        ledger.read(HISTORY).selectExpr("count(*)", "count(DISTINCT id)"), [(300, 300)]
    )


def test_strict_load_fails_on_value_exceeding_max_length(spark, tmp_path):
    with pytest.raises(
        SparkRuntimeException, match="longer than 255 characters: owner_lessor"
    ):
        load(
            Ledger(spark, tmp_path, dataclasses.replace(STANDARD, overlong="fail")),
            1,
            "A",
            "x" * 256,
        )
    assert not Ledger(spark, tmp_path).has(HISTORY)


def test_incremental_load_requests_match_single_batch(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "registry_raw")
    requests_df = read_table(spark, awkward_dir, "load_requests")
    ledger = Ledger(spark, tmp_path)
    load_orders(
        ledger, raw_df, requests_df.filter("load_ts < TIMESTAMP_NTZ '2024-04-01'")
    )
    load_orders(ledger, raw_df, requests_df)
    version = ledger.version
    load_orders(ledger, raw_df, requests_df)
    assert ledger.version == version
    assert_same_rows(
        summarize_loads(ledger), run_sql_definition("load_batch", awkward_dir)
    )


def test_repair_removes_duplicates_from_legacy_loads(spark, tmp_path):
    ledger = Ledger(spark, tmp_path, LEGACY)
    load(ledger, 1, "A", "A")
    load(ledger, 2, "A", "B")
    assert_same_rows(
        repair_first_seen(ledger).select("owner_lessor", "removed_rows"),
        [("A", 2), ("B", 0)],
    )
    assert_same_rows(
        repair_first_seen(ledger).select("owner_lessor", "removed_rows"),
        [("A", 0), ("B", 0)],
    )
    assert_same_rows(read_owners_by_day(ledger, FIRST_SEEN), [("A", 1), ("B", 2)])


def test_rollback_rewrites_only_target_day_and_is_idempotent(spark, tmp_path):
    ledger = Ledger(spark, tmp_path)
    first_load = load(ledger, 1, "A")
    _ = load(ledger, 2, "A", "B", "bad")
    third_load = load(ledger, 3, "B")
    for _ in range(2):
        roll_back_day(ledger, dt.date(2024, 1, 2))
        assert ledger.parts(HISTORY) == [first_load.history, third_load.history]
        assert_same_rows(read_owners_by_day(ledger, FIRST_SEEN), [("A", 1), ("B", 3)])


def test_rollback_removes_target_day_after_part_compaction(
    spark, tmp_path, monkeypatch
):
    ledger = Ledger(spark, tmp_path)
    load(ledger, 1, "bad", "A")
    load(ledger, 2, "A")
    with monkeypatch.context() as patch:
        patch.setattr("snapledger.sources.store.MAX_SMALL_PARTS", 2)
        ledger.set_up()
    assert len(ledger.parts(HISTORY)) == 1
    roll_back_day(ledger, dt.date(2024, 1, 1))
    for table in (HISTORY, FIRST_SEEN):
        assert_same_rows(read_owners_by_day(ledger, table), [("A", 2)])


def test_every_load_can_be_restored_from_compacted_history(spark, awkward_dir):
    history_df = read_table(spark, awkward_dir, "stored_history")
    compacted_df = materialize(compact_history(history_df))
    counts_by_load = defaultdict(Counter)
    for row in read_table_rows(awkward_dir, "stored_history"):
        counts_by_load[row["timestamp"]][
            tuple(row[name] for name in RECORD_COLUMNS)
        ] += 1
    for load_ts, record_counts in counts_by_load.items():
        assert_same_rows(
            restore_load(compacted_df, load_ts),
            [(*record, count) for record, count in record_counts.items()],
        )


def test_periods_are_merged_incrementally_and_rebuilt_for_late_snapshot(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    owners_by_day = {1: ["A", None], 2: ["B", None], 4: ["A"], 3: ["A", None]}

    def update_and_read_periods(raw_df, *snapshot_days):
        update_periods(
            store,
            raw_df,
            Calendar(tuple(dt.date(2024, 1, day) for day in snapshot_days)),
        )
        return stored_periods(store).selectExpr(
            "owner_lessor", "day(valid_from)", "day(valid_to)", "period_no"
        )

    update_and_read_periods(make_snapshot(spark, 1, *owners_by_day[1]), 1)
    update_and_read_periods(make_snapshot(spark, 2, *owners_by_day[2]), 1, 2)
    assert_same_rows(
        update_and_read_periods(make_snapshot(spark, 4, *owners_by_day[4]), 1, 2, 4),
        [("A", 1, 2, 1), ("B", 2, 4, 1), ("A", 4, None, 2), (None, 1, 4, 1)],
    )
    all_rows = [
        row
        for day, owners in owners_by_day.items()
        for row in collect_dicts(make_snapshot(spark, day, *owners))
    ]
    assert_same_rows(
        update_and_read_periods(make_df(spark, "registry_raw", all_rows), 1, 2, 3, 4),
        [("A", 1, 2, 1), ("B", 2, 3, 1), ("A", 3, None, 2), (None, 1, 4, 1)],
    )


def test_incremental_and_repeated_restores_match_single_restore(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, tmp_path)
    runs_df = read_table(spark, awkward_dir, "archived_runs")
    loads_df = read_table(spark, awkward_dir, "archived_loads")
    for batch_df in (loads_df.filter("load_id % 2 = 0"), loads_df, loads_df):
        restore_history(store, runs_df, batch_df)
    assert store.version == 2
    assert_same_rows(
        store.read(RESTORED_HISTORY), run_sql_definition("history_restore", awkward_dir)
    )
    assert_same_rows(uncovered_loads(store).select("load_id"), [(9,)])
    invalid_runs_df = runs_df.filter(
        "NOT coalesce(first_ts <= last_ts AND copies > 0, false)"
    )
    assert_same_rows(store.read(BROKEN_RUNS).drop("reason"), invalid_runs_df)


def test_serial_recovery_updates_both_tables_atomically_and_is_idempotent(
    spark, tmp_path
):
    serials = [
        ("F-1", "0042"),
        ("F-2", "A-12"),
        ("F-3", "7"),
        ("F-4", "01"),
        ("F-4", "001"),
        (None, "09"),
    ]
    rows = [
        make_raw_row(
            dt.date(2024, 1, 1), registration=registration, serial_number=serial
        )
        for registration, serial in serials
    ]
    ledger = Ledger(spark, tmp_path, LEGACY)
    raw_df = make_df(spark, "registry_raw", rows)
    load_latest_snapshot(ledger, raw_df, 1, dt.datetime(2024, 1, 2))
    for version in (2, 3):
        recover_serials(ledger, raw_df)
        assert ledger.version == version
        for table in (HISTORY, FIRST_SEEN):
            expected = [*serials[:3], ("F-4", "1"), ("F-4", "1"), (None, "9")]
            assert_same_rows(
                ledger.read(table)
                .filter("load_id = 1")
                .select("registration", "serial_number"),
                expected,
            )
