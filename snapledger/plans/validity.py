"""Record validity periods, which capture removals and reappearances that the first-seen table does not.

Each record's latest period is stored in one table, and its earlier periods in a separate append-only table.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.functions.columns import string_schema
from snapledger.operators.changes import change_events, events_to_intervals
from snapledger.operators.snapshots import Calendar, filter_by_dates
from snapledger.register import RECORD_COLUMNS
from snapledger.session import new_scratch_path
from snapledger.sources.store import Transaction, Store
from snapledger.sources.tables import read_table
from snapledger.views import select_records

_LATEST = "latest_periods"
_EARLIER = "earlier_periods"
_SCHEMA = (
    f"{string_schema(RECORD_COLUMNS)}, valid_from date, valid_to date, period_no int"
)


def build_validity_periods(raw: DataFrame, calendar: Calendar) -> DataFrame:
    """Return valid_from, valid_to and period_no for each record and run of consecutive snapshots containing it.

    valid_to is the date of the first snapshot without the record, or null if the period reaches the latest snapshot.
    """
    return events_to_intervals(
        change_events(select_records(raw), calendar, RECORD_COLUMNS), RECORD_COLUMNS
    ).select(
        *RECORD_COLUMNS,
        calendar.date_at("first_held").alias("valid_from"),
        calendar.date_at("after").alias("valid_to"),
        expr("spell_no AS period_no"),
    )


def update_periods(store: Store, raw: DataFrame, calendar: Calendar) -> None:
    """Update the stored periods to cover the calendar's snapshots.

    A single new snapshot at the end of the calendar is merged incrementally, without reading earlier snapshots. Any
    other change, such as a late-arriving snapshot, triggers a full rebuild in one pass.
    """
    dates = [date.isoformat() for date in calendar.dates]
    with store.change() as txn:
        merged_dates = txn.marks.get("period_dates")
        if merged_dates == dates:
            return
        for table in (_LATEST, _EARLIER):
            txn.create(table, _SCHEMA)
        if merged_dates and merged_dates == dates[:-1]:
            periods = _merge_snapshot(
                txn.read(_LATEST),
                select_records(filter_by_dates(raw, calendar.dates[-1:])),
                calendar.dates[-1],
            )
        else:
            periods = _rebuild_periods(raw, calendar)
            txn.clear(_EARLIER)
        txn.clear(_LATEST)
        txn.append_split([_LATEST, _EARLIER], periods)
        txn.marks["period_dates"] = dates


def stored_periods(store: Store | Transaction) -> DataFrame:
    """Read all periods from the store."""
    return store.read(_EARLIER).union(store.read(_LATEST))


def _rebuild_periods(raw: DataFrame, calendar: Calendar) -> DataFrame:
    is_latest = (
        f"period_no = max(period_no) OVER (PARTITION BY {', '.join(RECORD_COLUMNS)})"
    )
    return build_validity_periods(raw, calendar).selectExpr(
        "*", f"if({is_latest}, '{_LATEST}', '{_EARLIER}') AS target"
    )


def _merge_snapshot(
    latest_periods: DataFrame, snapshot: DataFrame, snapshot_date: datetime.date
) -> DataFrame:
    """Close open periods for records missing from the snapshot, and open periods for new or reappearing records."""
    date_literal = f"DATE '{snapshot_date}'"
    return (
        latest_periods.unionByName(snapshot, allowMissingColumns=True)
        .groupBy(*RECORD_COLUMNS)
        .agg(
            *(
                expr(f"max({column}) AS {column}")
                for column in ("valid_from", "valid_to", "period_no", "snapshot_date")
            )
        )
        .selectExpr(
            "*",
            "snapshot_date IS NOT NULL AND (period_no IS NULL OR valid_to IS NOT NULL) AS opens",
        )
        .selectExpr(
            *RECORD_COLUMNS,
            f"""stack(2,
                valid_from, if(snapshot_date IS NULL, coalesce(valid_to, {date_literal}), valid_to), period_no,
                    if(opens, '{_EARLIER}', '{_LATEST}'),
                if(opens, {date_literal}, NULL), NULL, coalesce(period_no, 0) + 1, '{_LATEST}'
            ) AS (valid_from, valid_to, period_no, target)""",
        )
        .filter("valid_from IS NOT NULL")
    )


def record_validity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build periods from all snapshots except the latest, merge in the latest, and return the stored periods."""
    raw = read_table(spark, data_dir, "registry_raw")
    store = Store(spark, new_scratch_path(spark, "periods"))
    calendar = Calendar.of(raw)
    update_periods(store, raw, Calendar(calendar.dates[:-1]))
    update_periods(store, raw, calendar)
    return stored_periods(store)
