"""Reports on the landing table's partitions, latest snapshot and records."""

import datetime
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, expr, lit

from snapledger.functions.folders import DATE_PARTITION_COLUMNS
from snapledger.operators.first_seen import first_seen
from snapledger.operators.ids import with_deterministic_ids
from snapledger.operators.mapping import apply_mapping
from snapledger.operators.snapshots import (
    with_snapshot_date,
    count_rows_per_partition,
    find_latest_partition,
    latest_snapshot,
    filter_by_dates,
    count_rows_per_snapshot,
)
from snapledger.register import RECORD_COLUMNS, STORED_NAMES
from snapledger.sources.tables import read_table
from snapledger.views import select_records

# As-of dates for `register_as_of_query`, each evaluated at the start of the day.
REPORTING_DAYS = tuple(
    map(
        datetime.date.fromisoformat,
        ["2023-09-01", "2024-01-01", "2024-05-01", "2024-09-30", "2025-01-01"],
    )
)


def partition_list(raw_df: DataFrame) -> DataFrame:
    """List each partition with its date and row count, flagging the latest by date and by lexicographic order."""
    partitions_df = count_rows_per_partition(raw_df)
    latest = partitions_df.selectExpr(
        "struct(max(snapshot_date) AS date, max(struct(month, day)) AS text)"
    ).scalar()
    return partitions_df.withColumn("latest", latest).selectExpr(
        *DATE_PARTITION_COLUMNS,
        "snapshot_date",
        "row_count",
        "coalesce(snapshot_date = latest.date, false) AS latest_by_date",
        "struct(month, day) = latest.text AS latest_by_text",
    )


def load_coverage(raw_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Report the load count, first-load delay and first issue found for each existing or requested partition."""
    load_stats_df = requests_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        expr("count(DISTINCT load_id) AS loads"), expr("min(load_ts) AS first_load_ts")
    )
    status_sql = """
        CASE WHEN row_count = 0 THEN 'no_folder'
             WHEN loads = 0 THEN 'never_loaded'
             WHEN loads > 1 THEN 'reloaded'
             WHEN days_late > 0 THEN 'late'
             ELSE 'ok' END AS status"""
    return (
        count_rows_per_partition(raw_df)
        .join(load_stats_df, list(DATE_PARTITION_COLUMNS), "full")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (snapshot_date)",
            "datediff(date(first_load_ts), snapshot_date) AS days_late",
            status_sql,
        )
    )


def register_as_of(
    raw_df: DataFrame, requests_df: DataFrame, as_of_dates: Sequence[datetime.date]
) -> DataFrame:
    """Return the distinct records of the latest snapshot loaded by the start of each date (`as_of`)."""
    as_of_snapshots = (
        with_snapshot_date(requests_df)
        .groupBy("snapshot_date")
        .agg(expr("min(load_ts) AS known_from"))
        .join(count_rows_per_snapshot(raw_df), "snapshot_date", "left_semi")
        .withColumn(
            "as_of",
            explode(lit([day.isoformat() for day in as_of_dates]).cast("array<date>")),
        )
        .filter("known_from <= CAST(as_of AS TIMESTAMP_NTZ)")
        .groupBy("as_of")
        .agg(expr("max(snapshot_date) AS snapshot_date"))
        # One row per as-of date. Collecting the dates to the driver enables partition pruning.
        .toArrow()
    )
    records_df = select_records(
        filter_by_dates(raw_df, as_of_snapshots["snapshot_date"].to_pylist())
    ).distinct()
    report_df = records_df.join(
        broadcast(raw_df.sparkSession.createDataFrame(as_of_snapshots)), "snapshot_date"
    )
    return report_df.selectExpr("as_of", "* EXCEPT (as_of)")


def latest_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest snapshot with the stored column names."""
    return select_records(latest_snapshot(read_table(spark, data_dir, "registry_raw")))


def partition_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing table's partitions and flag the latest ones."""
    return partition_list(read_table(spark, data_dir, "registry_raw"))


def load_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag partitions that were never loaded, loaded late or reloaded, and load requests for missing partitions."""
    return load_coverage(
        read_table(spark, data_dir, "registry_raw"),
        read_table(spark, data_dir, "load_requests"),
    )


def latest_partition_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition a load would select under each `folder_order`. The year is null for 'text' order."""
    raw_df = read_table(spark, data_dir, "registry_raw")
    latest_partitions = [
        {"folder_order": order} | partition
        for order in ("date", "text")
        if (partition := find_latest_partition(raw_df, order))
    ]
    schema = pa.schema(
        dict.fromkeys(["folder_order", *DATE_PARTITION_COLUMNS], pa.string())
    )
    return spark.createDataFrame(pa.Table.from_pylist(latest_partitions, schema))


def apply_mapping_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with the stored column names and the serial number cast to an integer."""
    return apply_mapping(
        read_table(spark, data_dir, "registry_raw"),
        STORED_NAMES,
        {"serial_number": "int"},
    )


def first_seen_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record with the date of the first snapshot that contains it."""
    records_df = select_records(read_table(spark, data_dir, "registry_raw"))
    return first_seen(records_df, RECORD_COLUMNS, ["snapshot_date"]).withColumnRenamed(
        "snapshot_date", "first_date"
    )


def assign_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an id to every row in snapshot order, starting after the highest id in the stored history."""
    last_id = (
        read_table(spark, data_dir, "stored_history")
        .selectExpr("greatest(max(id), 0L)")
        .first()[0]
    )
    return with_deterministic_ids(
        select_records(read_table(spark, data_dir, "registry_raw")),
        "snapshot_date",
        RECORD_COLUMNS,
        last_id,
    )


def register_as_of_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time view of the register for each reporting day."""
    raw_df = read_table(spark, data_dir, "registry_raw")
    requests_df = read_table(spark, data_dir, "load_requests")
    return register_as_of(raw_df, requests_df, REPORTING_DAYS)
