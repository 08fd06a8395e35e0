"""End-to-end CLI tests, from landing a table to querying the ledger."""

import datetime as dt

import pytest

from snapledger.cli import build_parser
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, Ledger
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    make_raw_row,
    write_tables,
)


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)

    return run_command


def test_land_load_rollback_and_query(spark, run, tmp_path):
    rows = [
        make_raw_row(dt.date(2023, 9, 30), serial_number="0042"),
        make_raw_row(dt.date(2024, 10, 1), serial_number="007"),
    ]
    write_tables(tmp_path, registry_raw=rows)
    landing_dir = tmp_path / "landing"
    store_dir = tmp_path / "store"
    load_args = [
        "load",
        "--source",
        landing_dir,
        "--format",
        "csv",
        "--store",
        store_dir,
    ]

    run("land", "--source", tmp_path / "registry_raw.parquet", "--landing", landing_dir)
    run(*load_args, "--load-id", 1, "--load-time", "2024-10-01T01:05+02:00")
    run(*load_args, "--load-id", 2, "--load-time", "2024-10-02", "--profile", "legacy")
    run(
        "sql",
        "SELECT timestamp, serial_number FROM register_history",
        "--store",
        store_dir,
        "--output",
        tmp_path / "out",
    )
    run("rollback", "--store", store_dir, "--day", "2024-10-02")

    expected = [
        (dt.datetime(2024, 9, 30, 23, 5), "007"),
        (dt.datetime(2024, 10, 2), "42"),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)
    for table in (HISTORY, FIRST_SEEN):
        assert_same_rows(
            Ledger(spark, store_dir).read(table).select("timestamp", "serial_number"),
            expected[:1],
        )


def test_stream_and_named_query(spark, run, awkward_dir, tmp_path):
    run("stream", "error-alarm", "--data", awkward_dir, "--store", tmp_path / "store")
    run(
        "table",
        "error_alarms",
        "--store",
        tmp_path / "store",
        "--output",
        tmp_path / "error_alarm",
    )
    run(
        "query",
        "partition_list",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "partition_list",
    )
    for query_name in ("error_alarm", "partition_list"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / query_name)),
            run_sql_definition(query_name, awkward_dir),
        )
