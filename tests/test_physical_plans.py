"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from snapledger.operators.first_seen import insert_if_absent
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.ids import with_deterministic_ids
from snapledger.operators.mapping import apply_mapping
from snapledger.operators.snapshots import with_snapshot_date, latest_snapshot
from snapledger.plans.crawl import read_latest_headers
from snapledger.plans.daily_load import load_latest_snapshot, load_once
from snapledger.plans.landing import scan_landed_files
from snapledger.plans.ledger import FIRST_SEEN, Ledger
from snapledger.plans.ordered_loads import load_orders
from snapledger.register import RECORD_COLUMNS, SOURCE_COLUMNS, STORED_NAMES
from snapledger.reports.changes import encumbrance_periods, snapshot_diff
from snapledger.reports.estimates import find_frequent_parties
from snapledger.sources.csv_bodies import read_rows
from snapledger.sources.csv_folders import land_snapshots, scan_snapshots
from snapledger.sources.store import Transaction
from snapledger.sources.tables import read_table
from snapledger.streaming.job_monitor import failure_alerts
from snapledger.views import select_records
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins and AQE disabled, to plan as if all tables were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(large, monkeypatch, plan):
    """Capture the plan of every store write in the test. Background queries use other sessions and are excluded."""
    plans, original_write = [], Transaction._write

    def explain_and_write(transaction, table, rows, *args, **kwargs):
        if rows.sparkSession is large:
            plans.append(plan(rows))
        return original_write(transaction, table, rows, *args, **kwargs)

    monkeypatch.setattr(Transaction, "_write", explain_and_write)
    return plans


def test_loads_aggregate_without_sorting(large, awkward_dir, tmp_path, written_plans):
    ledger = Ledger(large, tmp_path)
    raw_df = read_table(large, awkward_dir, "registry_raw")
    load_latest_snapshot(ledger, raw_df, 1, dt.datetime(2025, 1, 1))
    load_orders(ledger, raw_df, read_table(large, awkward_dir, "load_requests"))
    assert "HashAggregate" in "".join(written_plans) and "SortAggregate" not in "".join(
        written_plans
    )


def test_daily_load_prefilters_first_seen_with_broadcast_semi_join(
    large, tmp_path, written_plans
):
    ledger = Ledger(large, tmp_path)
    for day, first_registration in enumerate([0, 1000, 990], 1):
        snapshot_df = large.range(
            first_registration, first_registration + 1000 + 20 * day
        ).selectExpr("string(id) AS immatriculation")
        load_once(
            ledger,
            apply_mapping(snapshot_df, STORED_NAMES),
            day,
            dt.datetime(2025, 1, day),
        )
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n((?!.*Exchange).*\n)*.*FileScan.*first_seen",
        written_plans[-2],
    )
    assert_same_rows(
        ledger.read(FIRST_SEEN).groupBy("load_id").count(),
        [(1, 1020), (2, 1020), (3, 10)],
    )


def test_landing_scan_reads_file_bodies_once_without_shuffling_them(
    large, awkward_dir, tmp_path, written_plans, plan
):
    scanned_df = scan_landed_files(
        Ledger(large, tmp_path), read_table(large, awkward_dir, "landed_files")
    )
    (write_plan,) = written_plans
    assert (
        write_plan.count("body:binary") == 1
        and "hashpartitioning" not in write_plan
        and "body" not in plan(scanned_df)
    )


def test_sketches_are_merged_in_two_stages_without_single_partition_shuffle(
    large, awkward_dir, plan
):
    physical_plan = plan(
        find_frequent_parties(read_table(large, awkward_dir, "registry_raw"))
    )
    shuffles = re.findall(r"Exchange (\w+)\W*([a-z]*)", physical_plan)
    assert shuffles == [("hashpartitioning", "role"), ("hashpartitioning", "merger")]


def test_latest_snapshot_uses_partition_pruning(large, awkward_dir, tmp_path, plan):
    land_snapshots(
        with_snapshot_date(read_table(large, awkward_dir, "registry_raw")).filter(
            "month = 'Sep'"
        ),
        str(tmp_path),
    )
    latest_df = latest_snapshot(scan_snapshots(large, str(tmp_path), SOURCE_COLUMNS))
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2024[^\]]*= Sep[^\]]*= 30", plan(latest_df)
    )


def test_merging_into_first_seen_shuffles_each_side_once(large, awkward_dir, plan):
    stored_df, batch_df = (
        read_table(large, awkward_dir, name)
        for name in ("stored_first_seen", "stored_history")
    )
    assert (
        plan(
            insert_if_absent(stored_df, batch_df, RECORD_COLUMNS, ["timestamp"])
        ).count("Exchange")
        == 2
    )


def test_id_assignment_scans_and_shuffles_full_rows_once(spark, awkward_dir, plan):
    result_df = with_deterministic_ids(
        select_records(read_table(spark, awkward_dir, "registry_raw")),
        "snapshot_date",
        RECORD_COLUMNS,
        0,
    )
    result_df.collect()
    executed_plan = plan(result_df).partition("== Initial Plan ==")[0]
    assert executed_plan.count("Exchange hashpartitioning(_bucket") == 1
    assert not re.search(r"Exchange hashpartitioning\(.*registration", executed_plan)
    assert len(re.findall("FileScan.*constructeur", executed_plan)) == 1


def test_id_assignment_distributes_duplicate_rows_across_partitions(large):
    skewed_df = large.range(400_000).selectExpr(
        "DATE '2024-01-01' AS day", "if(id < 1000, string(id), NULL) AS v"
    )
    result_df = with_deterministic_ids(skewed_df, "day", ["v"], 0)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 120_000
    )


def test_change_feed_uses_one_shuffle_and_no_sort(large, awkward_dir, plan):
    physical_plan = plan(snapshot_diff(read_table(large, awkward_dir, "registry_raw")))
    assert physical_plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in physical_plan


def test_zero_delta_events_are_filtered_before_shuffle(large, awkward_dir, plan):
    physical_plan = plan(
        encumbrance_periods(read_table(large, awkward_dir, "registry_raw"))
    )
    assert re.search(
        r"Exchange hashpartitioning\(registration.*\n.*Filter .*NOT \(delta#\w+ = 0\)",
        physical_plan,
    )
    assert re.search(r"Filter .*getbit.* < \d+\)", physical_plan)


def test_csv_bodies_are_parsed_once_in_jvm_without_shuffle(large, awkward_dir, plan):
    physical_plan = plan(
        read_rows(read_table(large, awkward_dir, "landed_files"), SOURCE_COLUMNS)
    )
    assert not re.search("Exchange|Python|Arrow|Filter .*regexp", physical_plan)


def test_superseded_versions_are_filtered_before_shuffle(large, awkward_dir, plan):
    physical_plan = plan(
        read_latest_headers(read_table(large, awkward_dir, "landed_files"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", physical_plan)


def test_json_payload_is_parsed_once(large, awkward_dir, plan):
    assert (
        plan(failure_alerts(read_table(large, awkward_dir, "job_events"))).count(
            "from_json"
        )
        == 1
    )


def test_group_aggregates_distribute_skewed_key_across_partitions(large):
    skewed_df = large.range(40_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    result_df = with_group_aggregates(
        skewed_df, ["key"], ["id"], expr("count(*) AS members")
    )
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 8_000
    )
