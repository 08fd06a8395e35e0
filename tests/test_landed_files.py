"""Test cataloging, scanning and loading of landed CSV files against row-by-row reference implementations."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from snapledger.plans.crawl import CATALOG, DRIFT_LOG, crawl
from snapledger.plans.file_load import load_latest_files
from snapledger.plans.landing import MALFORMED_ROWS, scan_landed_files
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, QUARANTINE, Ledger
from snapledger.register import SOURCE_COLUMNS
from snapledger.sources.store import Store
from tests.support import by_hand
from tests.support.awkward import make_dated_key
from tests.support.by_hand import CsvFile
from tests.support.tables import assert_same_rows, make_df, read_table_rows

BASE_TIMESTAMP = dt.datetime(2024, 9, 9, 12)


def parse_latest_files(data_dir):
    return [
        (key, row, CsvFile.parse(row["body"]))
        for key, row in by_hand.get_latest_csv_versions(data_dir).items()
    ]


@pytest.mark.query("catalog_crawl")
def test_catalog(result, data_dir):
    expected = [
        (key, row["version_id"], *by_hand.parse_partition_values(key))
        + (file.encoding, file.delimiter, file.header, len(file.rows))
        for key, row, file in parse_latest_files(data_dir)
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("landing_folder_ingest")
def test_landing_folder_ingest(result, data_dir):
    versions_by_key = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "landed_files"),
        key=lambda row: (row["landed_at"], row["version_id"]),
    ):
        if by_hand.parse_dated_key(row["object_key"]):
            versions_by_key[row["object_key"]].append(row)
    first_batch = [
        rows[0]
        for rows in versions_by_key.values()
        if rows[0]["landed_at"] < dt.datetime(2024, 10, 1)
    ]
    expected, seen = [], set()
    for batch_number, batch in enumerate(
        [
            first_batch,
            [
                rows[-1]
                for rows in versions_by_key.values()
                if rows[-1] not in first_batch
            ],
        ],
        1,
    ):
        seen_before_batch = set(seen)
        for row in batch:
            file = CsvFile.parse(row["body"])
            accepted = file.accepted()
            counts = (
                len(accepted),
                len(file.rows) - len(accepted),
                len(set(accepted) - seen_before_batch),
            )
            expected.append(
                (
                    batch_number,
                    row["object_key"],
                    len(row["body"]),
                    file.header,
                    *counts,
                )
            )
            seen.update(accepted)
    assert_same_rows(result, expected)


@pytest.mark.query("schema_discover")
def test_schema_discover(result, data_dir):
    occurrences_by_column = defaultdict(list)
    for _, row, file in parse_latest_files(data_dir):
        for column in set(file.header):
            occurrences_by_column[column].append(
                (file.header.index(column) + 1, row["landed_at"])
            )
    expected = []
    for column, occurrences in occurrences_by_column.items():
        positions, timestamps = zip(*occurrences)
        expected.append(
            (
                column,
                len(occurrences),
                min(positions),
                max(positions),
                min(timestamps),
                max(timestamps),
                column in SOURCE_COLUMNS,
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.query("schema_drift")
def test_schema_drift(result, data_dir):
    expected = [
        (key, column, "added" if column in file.header else "missing")
        for key, _, file in parse_latest_files(data_dir)
        for column in set(file.header) ^ set(SOURCE_COLUMNS)
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("snapshot_scan")
def test_snapshot_scan(result, data_dir):
    expected = [
        (key, *record, *by_hand.parse_partition_values(key))
        for key, _, file in parse_latest_files(data_dir)
        for record in file.well_formed()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("csv_register_load")
def test_csv_register_load(result, data_dir):
    dated_files = {
        by_hand.parse_dated_key(key): file
        for key, _, file in parse_latest_files(data_dir)
        if by_hand.parse_dated_key(key)
    }
    latest_date_by_stem = dict(sorted(dated_files))
    expected = [
        (stem, date, *record)
        for stem, date in latest_date_by_stem.items()
        for record in dated_files[stem, date].accepted()
    ]
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.query("arrival_triggered_load")
def test_arrival_triggered_load(result, data_dir):
    assert_same_rows(result, by_hand.iter_file_audits(data_dir))


@pytest.mark.query("file_rejections")
def test_file_rejections(result, data_dir):
    expected, actual = Counter(), Counter()
    for row in read_table_rows(data_dir, "landed_files"):
        if parsed_key := by_hand.parse_dated_key(row["object_key"]):
            file = CsvFile.parse(row["body"])
            expected[parsed_key[0], "malformed"] += len(file.rows) - len(
                file.well_formed()
            )
            expected[parsed_key[0], "longer than 255 characters"] += len(
                file.well_formed()
            ) - len(file.accepted())
    for row in result:
        actual[row["stem"], row["reason"].partition(":")[0]] += row["rejected_rows"]
    assert actual and actual == expected


def test_incremental_crawl_processes_only_new_and_updated_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    header = ",".join(SOURCE_COLUMNS).encode()
    first_batch = [
        ("v2", "a.csv", BASE_TIMESTAMP, header),
        ("v3", "b.csv", BASE_TIMESTAMP, header),
    ]
    second_batch = [
        ("v1", "a.csv", BASE_TIMESTAMP, b"superseded"),
        ("v4", "b.csv", BASE_TIMESTAMP, header + b",extra"),
    ]

    assert crawl(store, make_df(spark, "landed_files", first_batch)) == 2
    assert crawl(store, make_df(spark, "landed_files", first_batch + second_batch)) == 1
    assert crawl(store, make_df(spark, "landed_files", first_batch + second_batch)) == 0

    assert_same_rows(
        CATALOG.read(store).select("object_key", "version_id"),
        [("a.csv", "v2"), ("b.csv", "v4")],
    )
    assert_same_rows(store.read(DRIFT_LOG), [("b.csv", "v4", "extra", "added")])
    assert store.marks["registered_columns"] == list(SOURCE_COLUMNS)


def test_scan_quarantines_malformed_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    versions = [
        ("v1", "a.csv", BASE_TIMESTAMP, b"modele;x\nTB9;1\nTB10\n"),
        ("v2", "b.csv", BASE_TIMESTAMP, b""),
    ]
    files_df = make_df(spark, "landed_files", versions)
    assert_same_rows(scan_landed_files(store, files_df).select("modele"), [("TB9",)])
    assert_same_rows(
        store.read(MALFORMED_ROWS),
        [("a.csv", "v1", "malformed: 1 fields, not 2", "TB10")],
    )


def test_loads_latest_file_per_stem_exactly_once(spark, tmp_path):
    def write_landing_file(stem, day, body):
        file_path = tmp_path / "landing" / make_dated_key(stem, dt.date(2024, 9, day))
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(body)

    write_landing_file("A", 8, b"immatriculation\nold\n")
    write_landing_file("A", 9, b"immatriculation\nF-1\nF-1\n" + b"x" * 256)
    write_landing_file("B", 8, b"immatriculation\nsuperseded by an empty file\n")
    write_landing_file("B", 9, b"")
    ledger = Ledger(spark, tmp_path / "store")
    assert load_latest_files(ledger, tmp_path / "landing", BASE_TIMESTAMP)
    assert load_latest_files(ledger, tmp_path / "landing", BASE_TIMESTAMP) is None
    write_landing_file("B", 10, b"immatriculation\nF-1\nF-2\n")
    assert load_latest_files(ledger, tmp_path / "landing", BASE_TIMESTAMP)

    assert_same_rows(
        ledger.read(HISTORY).select("registration"), [("F-1",)] * 3 + [("F-2",)]
    )
    assert_same_rows(
        ledger.read(FIRST_SEEN).select("registration"), [("F-1",), ("F-2",)]
    )
    assert_same_rows(
        ledger.read(QUARANTINE).select("object_key", "reason"),
        [
            (
                make_dated_key("A", dt.date(2024, 9, 9)),
                "longer than 255 characters: registration",
            )
        ],
    )
