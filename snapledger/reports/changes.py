"""Changes to records, aircraft, fields, owners and encumbrances between consecutive snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.operators.changes import (
    change_events,
    members_at_changes,
    net_events,
    align_to_entity_timeline,
    events_to_intervals,
    with_running_total,
)
from snapledger.operators.snapshots import Calendar
from snapledger.register import RECORD_COLUMNS, STORED_NAMES
from snapledger.session import materialize
from snapledger.sources.tables import read_table
from snapledger.views import (
    select_aircraft_entries,
    select_records,
    with_normalized_name,
)

# Maps each encumbrance type to its party name column.
ENCUMBRANCES = {
    "lease": "beneficiary",
    "mortgage": "creditor",
    "seizure": "seizing_entity",
}


def snapshot_diff(raw: DataFrame) -> DataFrame:
    """Return a change feed of the records 'added' or 'removed' in each snapshot relative to the previous one."""
    calendar = Calendar.of(raw)
    return (
        change_events(select_records(raw), calendar, RECORD_COLUMNS)
        .filter(f"position < {len(calendar)}")
        .withColumn("snapshot_date", calendar.date_at("position"))
        .selectExpr(
            "snapshot_date",
            *RECORD_COLUMNS,
            "if(delta > 0, 'added', 'removed') AS change",
        )
    )


def snapshot_churn(raw: DataFrame) -> DataFrame:
    """Count the aircraft that entered, returned, departed, changed or were unchanged in each snapshot."""
    calendar = Calendar.of(raw)
    events = change_events(
        select_records(raw).filter("registration != ''"), calendar, RECORD_COLUMNS
    )
    churn_counts = (
        with_running_total(net_events(events, ["registration"]), ["registration"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY registration ORDER BY position) = 1 AS is_first",
        )
        .groupBy("position")
        .agg(
            expr("count_if(is_first) AS entered"),
            expr("count_if(level = delta AND NOT is_first) AS returned"),
            expr("count_if(level = 0) AS departed"),
            expr("count_if(level > 0 AND level > delta) AS changed"),
        )
    )
    fleet_size_expr = "sum(entered + returned - departed) OVER (ORDER BY snapshot_date)"
    return (
        calendar.positions(raw.sparkSession)
        .join(churn_counts, "position", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (position)",
            f"{fleet_size_expr} - entered - returned - changed AS unchanged",
        )
    )


def field_changes(raw: DataFrame) -> DataFrame:
    """Return the old and new value sets of each field that changed between an aircraft's consecutive snapshots."""
    calendar = Calendar.of(raw)
    field_columns = {
        source: stored
        for source, stored in STORED_NAMES.items()
        if stored != "registration"
    }
    value_periods = materialize(
        _value_periods(raw, calendar, field_columns, varying_only=True)
    )
    return (
        members_at_changes(value_periods, calendar, ["registration", "field"], "value")
        .groupBy("registration", "field", "previous", "position")
        .agg(
            expr(
                "sort_array(collect_list(value) FILTER (WHERE was_held)) AS old_values"
            ),
            expr(
                "sort_array(collect_list(value) FILTER (WHERE is_held)) AS new_values"
            ),
        )
        .withColumns(
            {
                "snapshot_date": calendar.date_at("position"),
                "previous_date": calendar.date_at("previous"),
            }
        )
        .withColumnRenamed("field", "column_name")
        .select(
            "registration",
            "snapshot_date",
            "column_name",
            "previous_date",
            "old_values",
            "new_values",
        )
    )


def encumbrance_periods(raw: DataFrame) -> DataFrame:
    """Return the first and last snapshot dates of each lease, mortgage and seizure.

    `ended_on` is the date of the next snapshot that lists the aircraft without the encumbrance.
    """
    calendar = Calendar.of(raw)
    boundary_columns = {
        "start_date": "first_held",
        "last_date": "last_held",
        "ended_on": "after",
    }
    return (
        _value_periods(raw, calendar, ENCUMBRANCES)
        .withColumns(
            {
                name: calendar.date_at(position)
                for name, position in boundary_columns.items()
            }
        )
        .selectExpr(
            "registration",
            "field AS kind",
            "value AS party",
            *boundary_columns,
            "datediff(last_date, start_date) AS days",
        )
    )


def ownership_transfers(raw: DataFrame) -> DataFrame:
    """Find owner changes by normalized name, flagging aircraft mortgaged or seized in their previous snapshot."""
    calendar = Calendar.of(raw)
    entries = select_aircraft_entries(raw)
    raw_name_events = change_events(
        entries.filter("owner_lessor IS NOT NULL"),
        calendar,
        ["registration", "owner_lessor"],
    )
    events = align_to_entity_timeline(
        with_normalized_name(raw_name_events, "owner_lessor", "owner"), "registration"
    )
    ownership_periods = materialize(
        events_to_intervals(
            net_events(events, ["registration", "owner"]), ["registration", "owner"]
        )
    )
    transfers = (
        members_at_changes(ownership_periods, calendar, ["registration"], "owner")
        .groupBy("registration", "previous", "position")
        .agg(
            expr(
                "sort_array(collect_list(owner) FILTER (WHERE NOT is_held)) AS sellers"
            ),
            expr(
                "sort_array(collect_list(owner) FILTER (WHERE NOT was_held)) AS buyers"
            ),
            expr("NOT bool_or(was_held AND is_held) AS complete"),
        )
        .withColumns(
            {
                "snapshot_date": calendar.date_at("position"),
                "previous_date": calendar.date_at("previous"),
            }
        )
    )
    encumbrance_flags = (
        entries.filter("creditor IS NOT NULL OR seizing_entity IS NOT NULL")
        .groupBy("registration", expr("snapshot_date AS previous_date"))
        .agg(
            expr("count(creditor) > 0 AS mortgaged"),
            expr("count(seizing_entity) > 0 AS seized"),
        )
    )
    return transfers.join(
        encumbrance_flags, ["registration", "previous_date"], "left"
    ).selectExpr(
        "registration",
        "snapshot_date",
        "previous_date",
        "sellers",
        "buyers",
        "complete",
        "mortgaged IS TRUE AS was_mortgaged",
        "seized IS TRUE AS was_seized",
    )


def _value_periods(
    raw: DataFrame,
    calendar: Calendar,
    field_columns: dict[str, str],
    varying_only: bool = False,
) -> DataFrame:
    """Build validity periods per registration, `field` and non-missing `value`, over snapshots listing the aircraft.

    `varying_only` excludes fields that are constant across all of an aircraft's rows.
    """
    varying_key = "registration" if varying_only else None
    events = change_events(
        select_aircraft_entries(raw),
        calendar,
        ["registration", *field_columns.values()],
        varying_key,
    )
    stack_args = ", ".join(
        f"'{field}', {column}" for field, column in field_columns.items()
    )
    # Periods still open in the last snapshot all end there, so fill in their ends later to avoid shuffling them.
    value_events = (
        align_to_entity_timeline(
            events.filter(f"position < {len(calendar)}"), "registration"
        )
        .selectExpr("*", f"stack({len(field_columns)}, {stack_args}) AS (field, value)")
        .filter("value IS NOT NULL")
    )
    keys = ["registration", "field", "value"]
    net_changes = net_events(value_events, keys).filter("delta != 0")
    return events_to_intervals(net_changes, keys).fillna(
        {"last_held": len(calendar) - 1, "after": len(calendar)}
    )


def snapshot_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added and removed in each snapshot."""
    return snapshot_diff(read_table(spark, data_dir, "registry_raw"))


def snapshot_churn_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft churn counts per snapshot."""
    return snapshot_churn(read_table(spark, data_dir, "registry_raw"))


def field_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's field-level change log, with dates and old and new values."""
    return field_changes(read_table(spark, data_dir, "registry_raw"))


def encumbrance_spells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each lease, mortgage and seizure."""
    return encumbrance_periods(read_table(spark, data_dir, "registry_raw"))


def ownership_transfers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ownership transfers, ignoring spelling variants that normalize to the same owner name."""
    return ownership_transfers(read_table(spark, data_dir, "registry_raw"))
