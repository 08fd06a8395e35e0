"""Conversion of snapshots between tables and landed CSV files."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.columns import string_schema
from snapledger.functions.folders import (
    DATE_PARTITION_COLUMNS,
    extract_partition_values,
)
from snapledger.operators.snapshots import Calendar, with_snapshot_date, filter_by_dates
from snapledger.register import SOURCE_COLUMNS
from snapledger.session import new_scratch_path
from snapledger.sources.csv_bodies import read_rows
from snapledger.sources.csv_folders import land_snapshots, scan_snapshots
from snapledger.sources.inventory import (
    VERSION_KEY,
    filter_csv_versions,
    drop_superseded_versions,
)
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table

SCANNED_ROWS = "scanned_rows"
MALFORMED_ROWS = "malformed_rows"


def scan_landed_files(store: Store, versions: DataFrame) -> DataFrame:
    """Parse the latest version of each CSV file into one stored table (object_key, register columns, year, month, day).

    Rows that don't match their header go to a separate table with their source file and rejection reason. Both tables
    are written in a single pass over the file contents.
    """
    files = drop_superseded_versions(filter_csv_versions(versions)).withColumns(
        extract_partition_values("object_key")
    )
    parsed = read_rows(files, SOURCE_COLUMNS)
    columns_by_table = {
        SCANNED_ROWS: ["object_key", *SOURCE_COLUMNS, *DATE_PARTITION_COLUMNS],
        MALFORMED_ROWS: [*VERSION_KEY, "reason", "line"],
    }
    with store.change() as change:
        for table, columns in columns_by_table.items():
            change.create(table, string_schema(columns))
            change.clear(table)
        target_sql = (
            f"if(reason IS NULL, '{SCANNED_ROWS}', '{MALFORMED_ROWS}') AS target"
        )
        change.append_split(list(columns_by_table), parsed.selectExpr("*", target_sql))
    return store.read(SCANNED_ROWS)


def snapshot_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed rows of all landed files."""
    store = Store(spark, new_scratch_path(spark, "scan"))
    return scan_landed_files(store, read_table(spark, data_dir, "landed_files"))


def snapshot_land_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots as CSV, overwrite the latest without rows lacking `immatriculation`, and read them back."""
    raw = read_table(spark, data_dir, "registry_raw")
    root = new_scratch_path(spark, "landing")
    partitions = land_snapshots(with_snapshot_date(raw), root)
    latest = Calendar.of(partitions).dates[-1:]
    land_snapshots(
        with_snapshot_date(filter_by_dates(raw, latest)).filter(
            "immatriculation != ''"
        ),
        root,
        latest,
    )
    return scan_snapshots(spark, root, SOURCE_COLUMNS)
