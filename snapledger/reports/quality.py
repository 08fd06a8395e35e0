"""Data quality checks on the raw snapshots, and reports on data lost under the legacy load rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat_ws, expr

from snapledger.functions.columns import sql_column_list
from snapledger.functions.folders import DATE_PARTITION_COLUMNS
from snapledger.functions.text import coerce_serial_to_int, plain_form
from snapledger.operators.first_seen import first_seen
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.mapping import find_overlong_values
from snapledger.operators.snapshots import (
    with_snapshot_date,
    count_rows_per_partition,
    count_rows_per_snapshot,
)
from snapledger.register import (
    AIRFRAME_COLUMNS,
    MAX_LENGTH,
    RECORD_COLUMNS,
    SOURCE_COLUMNS,
)
from snapledger.session import materialize
from snapledger.sources.tables import read_table
from snapledger.views import select_aircraft_entries, select_records


def check_value_lengths(raw_df: DataFrame) -> DataFrame:
    """Find values that exceed their column's length, and whether a load would truncate them or reject the row.

    Depending on the load's `Profile.overlong`, a rejected row is either quarantined or fails the load.
    """
    with_registration_df = raw_df.selectExpr("*", "immatriculation AS registration")
    return find_overlong_values(
        with_registration_df,
        SOURCE_COLUMNS,
        MAX_LENGTH,
        keep=[*DATE_PARTITION_COLUMNS, "registration"],
    )


def serial_conversions(raw_df: DataFrame) -> DataFrame:
    """Report the integer conversion of each distinct serial number and how many raw values map to the same result."""
    serials_df = (
        raw_df.filter("numero_serie IS NOT NULL")
        .groupBy("numero_serie")
        .agg(expr("count(*) AS row_count"))
        .withColumn("serial_number", coerce_serial_to_int("numero_serie"))
    )
    # Partition unconvertible serials by their raw value to avoid skew: a null key would send them all to one task.
    spelling_count_sql = (
        "count(*) OVER (PARTITION BY coalesce(serial_number, numero_serie))"
    )
    return serials_df.selectExpr(
        "numero_serie",
        "serial_number",
        "CASE WHEN serial_number IS NULL THEN 'lost' WHEN serial_number = numero_serie THEN 'kept' ELSE 'changed' END"
        " AS effect",
        "row_count",
        f"if(serial_number IS NULL, NULL, {spelling_count_sql}) AS spellings",
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute row, null, empty-string and exact distinct counts and the maximum length per snapshot and column."""
    return (
        with_snapshot_date(raw_df)
        .unpivot("snapshot_date", list(SOURCE_COLUMNS), "column_name", "value")
        .groupBy("snapshot_date", "column_name", "value")
        .agg(expr("count(*) AS copies"))
        .groupBy("snapshot_date", "column_name")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
            expr("sum(if(value = '', copies, 0)) AS empty_count"),
            expr("count(value) AS distinct_count"),
            expr("max(char_length(value)) AS max_length"),
        )
    )


def check_snapshot_volume(
    raw_df: DataFrame,
    lookback: int = 5,
    min_ratio: float = 0.8,
    max_ratio: float = 1.25,
) -> DataFrame:
    """Label each snapshot 'short', 'large' or 'ok' against the median row count of the prior `lookback` snapshots."""
    lookback_window = (
        f"ORDER BY snapshot_date ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    )
    return (
        count_rows_per_snapshot(raw_df)
        .selectExpr(
            "*", f"percentile(row_count, 0.5) OVER ({lookback_window}) AS baseline"
        )
        .selectExpr("*", "row_count / baseline AS ratio")
        .selectExpr(
            "*",
            f"CASE WHEN ratio < {min_ratio}D THEN 'short' WHEN ratio > {max_ratio}D THEN 'large' ELSE 'ok' END AS verdict",
        )
    )


def find_registration_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find registrations assigned to multiple airframes in the same snapshot, with airframe and owner counts."""
    return (
        select_aircraft_entries(raw_df)
        .groupBy("snapshot_date", "registration")
        .agg(
            expr(
                f"count(DISTINCT struct({sql_column_list(AIRFRAME_COLUMNS)})) AS airframes"
            ),
            expr("count(DISTINCT owner_lessor) AS owners"),
        )
        .filter("airframes > 1")
    )


def find_cosmetic_duplicates(raw_df: DataFrame) -> DataFrame:
    """Find records that differ from another only in case, spacing, accents, punctuation or null versus empty string."""
    distinct_df = first_seen(
        select_records(raw_df), RECORD_COLUMNS, ["snapshot_date"]
    ).withColumnRenamed("snapshot_date", "first_date")
    keyed_df = materialize(
        distinct_df.withColumn(
            "plain", concat_ws("|", *map(plain_form, RECORD_COLUMNS))
        )
    )
    aggregates = expr("min(first_date) AS group_first_date"), expr(
        "count(*) AS variants"
    )
    return (
        with_group_aggregates(keyed_df, ["plain"], RECORD_COLUMNS, *aggregates)
        .filter("variants > 1")
        .drop("plain")
    )


def legacy_losses(raw_df: DataFrame) -> DataFrame:
    """Report, per snapshot, the partitions lexicographic ordering would load and how many of its records they miss.

    The selection only advances to a greater (month, day), which splits the calendar into periods with one selected key
    each. Within a period, a record counts as missed until it first appears in a selected snapshot.
    """
    period_window = "OVER (PARTITION BY pick ORDER BY snapshot_date)"
    partitions_df = (
        count_rows_per_partition(raw_df)
        .filter("snapshot_date IS NOT NULL")
        .selectExpr(
            "*",
            "concat(month, day) AS own",
            "max(concat(month, day)) OVER (ORDER BY snapshot_date) AS pick",
        )
    )
    missed_counts_df = (
        select_records(raw_df)
        # Safe to broadcast: `partitions_df` has one row per calendar day.
        .join(broadcast(partitions_df), "snapshot_date")
        .groupBy(*RECORD_COLUMNS, "pick")
        .agg(
            expr("min(snapshot_date) FILTER (WHERE own = pick) AS loaded_from"),
            expr("collect_set(snapshot_date) AS dates"),
        )
        .selectExpr("loaded_from", "explode(dates) AS snapshot_date")
        .groupBy("snapshot_date")
        .agg(
            expr(
                "count_if(loaded_from IS NULL OR snapshot_date < loaded_from) AS missed_records"
            )
        )
    )
    return partitions_df.selectExpr(
        "snapshot_date",
        "left(pick, 3) AS picked_month",
        "right(pick, 2) AS picked_day",
        f"count_if(own = pick) {period_window} AS picked_snapshots",
        f"sum(if(own = pick, row_count, 0)) {period_window} AS picked_rows",
    ).join(missed_counts_df, "snapshot_date")


def length_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are too long for the stored columns."""
    return check_value_lengths(read_table(spark, data_dir, "registry_raw"))


def normalize_serial_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which serial numbers the legacy integer conversion preserves, changes or sets to null."""
    return serial_conversions(read_table(spark, data_dir, "registry_raw"))


def column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in every snapshot."""
    return profile_columns(read_table(spark, data_dir, "registry_raw"))


def snapshot_volume_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot's row count against the preceding snapshots."""
    return check_snapshot_volume(read_table(spark, data_dir, "registry_raw"))


def registration_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations assigned to multiple airframes at the same time."""
    return find_registration_conflicts(read_table(spark, data_dir, "registry_raw"))


def cosmetic_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that count as new only because of formatting differences."""
    return find_cosmetic_duplicates(read_table(spark, data_dir, "registry_raw"))


def legacy_loss_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that lexicographic partition ordering would have missed each day."""
    return legacy_losses(read_table(spark, data_dir, "registry_raw"))
