"""Landing bucket health reports: missing, stale or invalid files, and unmatched arrival events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.functions.times import seconds_between
from snapledger.operators.mapping import apply_mapping
from snapledger.register import SOURCE_COLUMNS, STANDARD, STORED_NAMES
from snapledger.sources.csv_bodies import read_rows
from snapledger.sources.events import parse_object_arrivals
from snapledger.sources.inventory import (
    VERSION_KEY,
    filter_dated_versions,
    get_latest_versions,
)
from snapledger.sources.tables import read_table
from snapledger.views import validate_rows

# A register has at most one object key per calendar day.
_REGISTER_DATE_WINDOW = "OVER (PARTITION BY stem ORDER BY snapshot_date)"


def find_missing_snapshots(versions: DataFrame) -> DataFrame:
    """Find each register's date ranges with no file, between its first file and the latest file of any register."""
    snapshot_dates = (
        filter_dated_versions(versions).select("stem", "snapshot_date").distinct()
    )
    return (
        snapshot_dates.withColumn(
            "last_expected", snapshot_dates.selectExpr("max(snapshot_date)").scalar()
        )
        .selectExpr("*", f"lead(snapshot_date) {_REGISTER_DATE_WINDOW} AS next_date")
        .selectExpr(
            "stem",
            "snapshot_date + 1 AS gap_start",
            "coalesce(next_date - 1, last_expected) AS gap_end",
            "datediff(gap_end, snapshot_date) AS missing_days",
            "next_date IS NULL AS ongoing",
        )
        .filter("missing_days > 0")
    )


def find_stale_files(versions: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive byte-identical files per register.

    File contents are hashed with SHA-256 first to avoid shuffling them.
    """
    digests = filter_dated_versions(versions).selectExpr(
        "* EXCEPT (body)",
        "sha2(body, 256) AS digest",
        "bigint(octet_length(body)) AS size_bytes",
    )
    return (
        get_latest_versions(digests)
        .selectExpr(
            "*",
            f"digest IS DISTINCT FROM lag(digest) {_REGISTER_DATE_WINDOW} AS is_new",
        )
        .selectExpr("*", f"count_if(is_new) {_REGISTER_DATE_WINDOW} AS run")
        .groupBy("stem", "run")
        .agg(
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
            expr("count(*) AS files"),
            expr("max(size_bytes) AS size_bytes"),
        )
        .filter("files > 1")
        .drop("run")
    )


def file_rejections(versions: DataFrame) -> DataFrame:
    """Count the rows that loads would reject across all file versions, by register and reason."""
    passthrough_columns = ["stem", "snapshot_date", "version_id", "reason"]
    rows = apply_mapping(
        read_rows(filter_dated_versions(versions), SOURCE_COLUMNS),
        STORED_NAMES,
        keep=passthrough_columns,
    )
    return (
        validate_rows(rows, STANDARD)
        .withColumn("reason", with_pushdown_barrier(col("reason")))
        .filter("reason IS NOT NULL")
        .groupBy("stem", "reason")
        .agg(
            expr("count(*) AS rejected_rows"),
            expr("count(DISTINCT version_id) AS files"),
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
        )
    )


def arrival_reconciliation(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """Full outer join file versions with arrival events, reporting status, delivery count and first-delivery delay."""
    arrival_stats = (
        parse_object_arrivals(deliveries)
        .groupBy(*VERSION_KEY)
        .agg(expr("count(*) AS events"), expr("min(received_at) AS first_received_at"))
    )
    status_expr = "CASE WHEN events IS NULL THEN 'unannounced' WHEN landed_at IS NULL THEN 'unknown_file' ELSE 'matched' END"
    return versions.join(arrival_stats, VERSION_KEY, "full").select(
        *VERSION_KEY,
        expr(f"{status_expr} AS status"),
        expr("coalesce(events, 0) AS deliveries"),
        "first_received_at",
        seconds_between("landed_at", "first_received_at").alias("delay_seconds"),
    )


def missing_snapshots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges for which a register has no landed file."""
    return find_missing_snapshots(read_table(spark, data_dir, "landed_files"))


def stale_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a register's file contents did not change."""
    return find_stale_files(read_table(spark, data_dir, "landed_files"))


def file_rejections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected row counts by register and reason."""
    return file_rejections(read_table(spark, data_dir, "landed_files"))


def arrival_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored file versions with their arrival events."""
    deliveries = read_table(spark, data_dir, "arrival_events")
    versions = read_table(spark, data_dir, "landed_files")
    return arrival_reconciliation(deliveries, versions)
