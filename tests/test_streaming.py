"""Tests for streaming queries with out-of-order input, a restart after each batch and one replayed batch."""

import datetime as dt
import json
import random

import pyarrow.parquet as pq
import pytest

from snapledger.functions.folders import DATE_PARTITION_COLUMNS
from snapledger.plans.crawl import crawl, file_presence
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, Ledger
from snapledger.plans.recovery_drill import FaultInjectingLedger
from snapledger.register import RECORD_COLUMNS
from snapledger.reports.stored import with_history_row_count
from snapledger.sources.tables import read_table, stream_table
from snapledger.streaming import (
    download_monitor,
    ingest,
    job_monitor,
    landing_watch,
    register_state,
)
from tests.support import by_hand
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    append_table_file,
    make_df,
    make_raw_row,
    read_table_rows,
)

NUM_BATCHES = 3


@pytest.fixture
def streamed(spark, awkward_dir, tmp_path):
    def run_stream(start_query, *tables):
        shuffled_rows = {name: read_table_rows(awkward_dir, name) for name in tables}
        for rows in shuffled_rows.values():
            random.Random(len(rows[0])).shuffle(rows)

        def process_available_input():
            streams = (stream_table(spark, tmp_path / "input", name) for name in tables)
            start_query(Ledger(spark, tmp_path / "store"), *streams).awaitTermination()

        for batch_index in range(NUM_BATCHES):
            for name, rows in shuffled_rows.items():
                append_table_file(
                    tmp_path / "input", name, rows[batch_index::NUM_BATCHES]
                )
            process_available_input()
        # Delete the last batch's checkpoint commit to simulate a crash right after the write and force a replay.
        for commit_file in (tmp_path / "store" / "_streams").glob(
            f"*/commits/*{NUM_BATCHES - 1}*"
        ):
            commit_file.unlink()
        process_available_input()
        return Ledger(spark, tmp_path / "store")

    return run_stream


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql_definition(name, awkward_dir)


def test_ingest(streamed, expected):
    ledger = streamed(ingest.start_ingest, "registry_raw")
    history_counts_df = with_history_row_count(
        ledger.read(FIRST_SEEN), ledger.read(HISTORY)
    )
    assert_same_rows(
        history_counts_df.select(*RECORD_COLUMNS, "history_rows"),
        expected("stream_ingest"),
    )
    for table in (HISTORY, FIRST_SEEN):
        assert ledger.read(table).groupBy("id").count().filter("count > 1").isEmpty()


def test_arrival_load(spark, awkward_dir, streamed):
    def start_query(ledger, events_df):
        return ingest.start_arrival_load(
            ledger, events_df, lambda: read_table(spark, awkward_dir, "landed_files")
        )

    assert_same_rows(
        ingest.summarize_loaded_files(streamed(start_query, "arrival_events")),
        by_hand.iter_file_audits(awkward_dir),
    )


def test_early_event_is_loaded_once_inventory_row_arrives(spark, awkward_dir, tmp_path):
    inventory_df = read_table(spark, awkward_dir, "landed_files")
    ledger = Ledger(spark, tmp_path)
    for snapshot_df in (inventory_df.limit(0), inventory_df, inventory_df):
        events_df = stream_table(spark, awkward_dir, "arrival_events")
        ingest.start_arrival_load(
            ledger, events_df, lambda snapshot_df=snapshot_df: snapshot_df
        ).awaitTermination()
    assert_same_rows(
        ingest.summarize_loaded_files(ledger), by_hand.iter_file_audits(awkward_dir)
    )


def test_deletion_log(spark, awkward_dir, streamed, expected):
    store = streamed(landing_watch.start_deletion_log, "arrival_events")
    crawl(store, read_table(spark, awkward_dir, "landed_files"))
    assert_same_rows(file_presence(store), expected("catalog_deletion_log"))
    assert len({row["status"] for row in expected("catalog_deletion_log")}) == 4


def test_register_streams_read_date_partitions_incrementally(
    spark, awkward_dir, expected, tmp_path
):
    # Partition directory names can't contain an empty value.
    raw_rows = read_table_rows(awkward_dir, "registry_raw")
    rows = [
        row | {name: row[name] or "none" for name in DATE_PARTITION_COLUMNS}
        for row in raw_rows
    ]
    ledger = Ledger(spark, tmp_path / "store")
    first_seen_df = read_table(spark, awkward_dir, "stored_first_seen")
    for batch in (
        [row for row in rows if row["day"] < "15"],
        [row for row in rows if row["day"] >= "15"],
    ):
        pq.write_to_dataset(
            make_arrow_table("registry_raw", batch),
            tmp_path / "registry_raw.parquet",
            list(DATE_PARTITION_COLUMNS),
        )
        raw_df = stream_table(spark, tmp_path, "registry_raw")
        ingest.start_ingest(ledger, raw_df).awaitTermination()
        register_state.start_current_register(ledger, raw_df).awaitTermination()
        register_state.start_claim_alerts(
            ledger, raw_df, first_seen_df
        ).awaitTermination()
    history_counts_df = with_history_row_count(
        ledger.read(FIRST_SEEN), ledger.read(HISTORY)
    )
    assert_same_rows(
        history_counts_df.select(*RECORD_COLUMNS, "history_rows"),
        expected("stream_ingest"),
    )
    assert_same_rows(
        register_state.current_register(ledger), expected("stream_current_register")
    )
    assert_same_rows(
        ledger.read(register_state.CLAIM_ALERTS), expected("stream_seizure_alerts")
    )


def test_current_register(streamed, expected):
    store = streamed(register_state.start_current_register, "registry_raw")
    assert_same_rows(
        register_state.current_register(store), expected("stream_current_register")
    )


def test_claim_alerts(spark, awkward_dir, streamed, expected):
    first_seen_df = read_table(spark, awkward_dir, "stored_first_seen")
    store = streamed(
        lambda store, raw_df: register_state.start_claim_alerts(
            store, raw_df, first_seen_df
        ),
        "registry_raw",
    )
    assert_same_rows(
        store.read(register_state.CLAIM_ALERTS), expected("stream_seizure_alerts")
    )


def test_failure_alerts(streamed, expected):
    store = streamed(job_monitor.start_failure_alerts, "job_events")
    assert_same_rows(job_monitor.stored_alerts(store), expected("failure_alerts"))


def test_job_runs(streamed, expected):
    store = streamed(job_monitor.start_job_runs, "job_events")
    assert_same_rows(job_monitor.JOB_RUNS.read(store), expected("stream_job_runs"))


def test_crawl_watch(streamed, expected):
    store = streamed(job_monitor.start_crawl_watch, "job_events")
    assert_same_rows(
        job_monitor.OPEN_CRAWLS.read(store), expected("stream_crawls_without_load")
    )


def test_error_alarm(streamed, expected):
    store = streamed(download_monitor.start_error_alarm, "run_metrics")
    assert_same_rows(download_monitor.ERROR_ALARMS.read(store), expected("error_alarm"))


def test_error_alarm_counts_arbitrarily_late_rows(spark, tmp_path):
    store = Ledger(spark, tmp_path / "store")
    noon = dt.datetime(2024, 1, 1, 12)
    for _ in range(2):
        append_table_file(
            tmp_path,
            "run_metrics",
            [(noon, 1, "fetch", 1.0), (noon.replace(year=2030), 1, "fetch", 1.0)],
        )
        download_monitor.start_error_alarm(
            store, stream_table(spark, tmp_path, "run_metrics")
        ).awaitTermination()
    alarms_df = download_monitor.ERROR_ALARMS.read(store)
    assert_same_rows(
        alarms_df.selectExpr("year(window_start)", "error_sum"), [(2024, 2), (2030, 2)]
    )


def test_fetch_alarm(awkward_dir, streamed):
    store = streamed(
        download_monitor.start_fetch_alarm, "listing_pages", "file_responses"
    )
    assert_same_rows(
        download_monitor.FETCH_ALARMS.read(store), by_hand.fetch_alarms(awkward_dir)
    )


def test_crawl_matches_job_start_within_three_minutes_inclusive(spark):
    # Synthetic events: one account per combination of crawl time and job start delay.
    def make_event(account, offset_seconds, detail_type, state):
        event_time = (
            f"{dt.datetime(2024, 1, 1) + dt.timedelta(seconds=offset_seconds):%FT%T}Z"
        )
        fields = {
            "source": "aws.glue",
            "detail-type": detail_type,
            "account": account,
            "region": "r",
            "time": event_time,
        }
        return (
            0,
            dt.datetime(2024, 1, 1),
            json.dumps(fields | {"detail": {"state": state}}),
        )

    cases = {
        f"{offset}+{delay}": (offset, delay)
        for offset in (0, 1, 179)
        for delay in (-1, 0, 1, 180, 181, 360)
    }
    events = [
        make_event(name, offset, "Glue Crawler State Change", "Succeeded")
        for name, (offset, _) in cases.items()
    ]
    events += [
        make_event(name, offset + delay, "Glue Job Run Status", "RUNNING")
        for name, (offset, delay) in cases.items()
    ]
    assert_same_rows(
        job_monitor.match_crawls_to_loads(make_df(spark, "job_events", events)).select(
            "account", "started"
        ),
        [(name, 0 <= delay <= 180) for name, (_, delay) in cases.items()],
    )


def test_ingest_replays_batch_after_failure_between_writes(spark, tmp_path):
    append_table_file(
        tmp_path,
        "registry_raw",
        [make_raw_row(dt.date(2024, 1, 1), registration="F-1")] * 2,
    )
    raw_df = stream_table(spark, tmp_path, "registry_raw")
    with pytest.raises(Exception, match="LoadStopped"):
        ingest.start_ingest(
            FaultInjectingLedger(spark, tmp_path / "store"), raw_df
        ).awaitTermination()
    ledger = Ledger(spark, tmp_path / "store")
    ingest.start_ingest(ledger, raw_df).awaitTermination()
    assert (ledger.read(HISTORY).count(), ledger.read(FIRST_SEEN).count()) == (2, 1)
