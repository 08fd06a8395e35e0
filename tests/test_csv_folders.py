"""Tests for landing snapshots as partitioned CSV and reading them back."""

import datetime as dt
import itertools

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import udf

from snapledger.operators.snapshots import latest_snapshot
from snapledger.plans import landing
from snapledger.sources.csv_folders import land_snapshots, scan_snapshots
from snapledger.sources.tables import read_table
from tests.support.tables import assert_same_rows, make_df, make_raw_row, write_tables

SCHEMA = "a string, b string, snapshot_date date"
FIRST = dt.date(2024, 9, 1)
SECOND = dt.date(2024, 9, 2)


def read_snapshots(spark, root, **options):
    return scan_snapshots(spark, root, ["a", "b"], **options).select("a", "b", "day")


def test_special_characters_round_trip(spark, tmp_path):
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product('x ,"\\\r\n\t#\0', repeat=length)
    ]
    land_snapshots(
        make_df(
            spark, SCHEMA, [(value, value, FIRST) for value in [*values, "", None]]
        ),
        tmp_path,
    )
    assert_same_rows(
        read_snapshots(spark, tmp_path),
        [(value, value, "01") for value in [*values, None, None]],
    )


def test_landing_overwrites_only_target_partitions_and_only_on_success(spark, tmp_path):
    land_snapshots(
        make_df(spark, SCHEMA, [("old", "1", FIRST), ("old", "2", SECOND)]), tmp_path
    )
    replacement_df = make_df(spark, SCHEMA, [("new", "2", SECOND)])
    land_snapshots(replacement_df, tmp_path)
    with pytest.raises(SparkRuntimeException):
        land_snapshots(
            replacement_df.filter("assert_true(a = 'old') IS NULL"),
            tmp_path,
            days=[FIRST],
        )
    assert_same_rows(
        read_snapshots(spark, tmp_path), [("old", "1", "01"), ("new", "2", "02")]
    )

    land_snapshots(replacement_df.limit(0), tmp_path, days=[SECOND])
    assert_same_rows(read_snapshots(spark, tmp_path), [("old", "1", "01")])


def test_landing_returns_written_partitions(spark, tmp_path):
    df = make_df(
        spark, SCHEMA, [(None, None, FIRST), ("x", "", SECOND), ("x", "", SECOND)]
    )
    assert_same_rows(
        land_snapshots(df, tmp_path), [("2024", "Sep", "01"), ("2024", "Sep", "02")]
    )
    assert_same_rows(land_snapshots(df.limit(0), tmp_path, days=[SECOND]), [])


def test_register_is_scanned_once_per_landing(spark, tmp_path, monkeypatch):
    rows = [make_raw_row(day, registration="F-A") for day in (FIRST, SECOND)]
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count_rows(session, *args):
        # Background queries call the same function from their own sessions, so count only this session's reads.
        return read_table(session, *args).filter(
            count_row_udf() if session is spark else "true"
        )

    monkeypatch.setattr(landing, "read_table", read_and_count_rows)
    assert landing.snapshot_land_query(
        spark, write_tables(tmp_path, registry_raw=rows)
    ).count() == len(rows)
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize("marks", [[], ["F-A", "F-A"]])
def test_drops_rows_without_registration_only_from_latest_valid_partition(
    spark, tmp_path, marks
):
    rows = [
        make_raw_row(SECOND, registration=registration)
        for registration in (None, "", "F-A")
    ]
    rows += [
        make_raw_row(dt.date(2024, 10, 1), registration=registration)
        for registration in (None, "", *marks)
    ]
    rows += [
        make_raw_row(FIRST, registration="F-B") | {"month": "Nov", "day": day}
        for day in ("31", "1", None)
    ]
    landed_df = landing.snapshot_land_query(
        spark, write_tables(tmp_path, registry_raw=rows)
    )
    expected = [
        (None, "Sep"),
        (None, "Sep"),
        ("F-A", "Sep"),
        *((registration, "Oct") for registration in marks),
    ]
    assert_same_rows(landed_df.select("immatriculation", "month"), expected)


def test_reads_external_partitions_with_custom_delimiter_and_encoding(spark, tmp_path):
    partition_dir = tmp_path / "year=2024" / "month=Sep" / "day=09"
    partition_dir.mkdir(parents=True)
    (partition_dir / "dump.csv").write_bytes('A;B\n"é;è";x\n'.encode("latin-1"))
    assert_same_rows(
        read_snapshots(spark, tmp_path, sep=";", encoding="ISO-8859-1"),
        [("é;è", "x", "09")],
    )


def write_csv_partition(root, partition_path, text):
    (root / partition_path).mkdir(parents=True)
    (root / partition_path / "dump.csv").write_text(text)


def test_external_partitions_remain_readable_until_overwritten(spark, tmp_path):
    for day in ("01", "02", "09"):
        write_csv_partition(
            tmp_path, f"year=2024/month=Sep/day={day}", "a,b\nthere,1\n"
        )
    land_snapshots(
        make_df(spark, SCHEMA, [("landed", "2", SECOND)]), tmp_path, days=[FIRST]
    )
    write_csv_partition(tmp_path, "year=2024/month=Sep/day=10", "a,b\nlater,3\n")
    assert_same_rows(
        read_snapshots(spark, tmp_path),
        [("landed", "2", "02"), ("there", "1", "09"), ("later", "3", "10")],
    )


def test_finds_latest_non_empty_partition_without_scanning_older_partitions(
    spark, tmp_path
):
    # These synthetic files are deliberately malformed, so reading either one raises an error.
    for partition_path in ("year=2024/month=Aug/day=31", "year=2025/month=Feb/day=30"):
        write_csv_partition(tmp_path, partition_path, "wrong,header,here\n1\n")
    write_csv_partition(tmp_path, "year=2023/month=Sep/day=30", "a,b\nby text,1\n")
    write_csv_partition(tmp_path, "year=2024/month=Oct/day=01", "a,b\nby date,2\n")
    write_csv_partition(tmp_path, "year=2024/month=Oct/day=02", "a,b\n")
    snapshots_df = scan_snapshots(spark, tmp_path, ["a", "b"])
    for order in ("date", "text"):
        assert_same_rows(
            latest_snapshot(snapshots_df, order).select("a"), [(f"by {order}",)]
        )
