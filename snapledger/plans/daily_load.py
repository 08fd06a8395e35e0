"""Daily load of the latest snapshot into the ledger."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.functions.times import timestamp_literal
from snapledger.operators.mapping import apply_mapping, stamp_load_time
from snapledger.operators.snapshots import latest_snapshot
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, LOADS, Ledger, Load
from snapledger.register import LEGACY, RECORD_COLUMNS, STANDARD, STORED_NAMES, Profile
from snapledger.session import new_scratch_path
from snapledger.sources.tables import read_table, table_path
from snapledger.views import validate_rows

# The named queries use a fixed load timestamp so that their results are reproducible.
QUERY_LOAD_TIME = datetime.datetime(2025, 1, 2, 0, 5)


def load_latest_snapshot(
    ledger: Ledger, raw: DataFrame, load_id: int, load_ts: datetime.datetime
) -> Load | None:
    """Load the latest snapshot by the ledger profile's partition order, unless `load_id` is already loaded."""
    snapshot = latest_snapshot(raw, ledger.profile.folder_order)
    return load_once(ledger, apply_mapping(snapshot, STORED_NAMES), load_id, load_ts)


def load_once(
    ledger: Ledger, df: DataFrame, load_id: int, load_ts: datetime.datetime
) -> Load | None:
    """Idempotently load `df`, which must have the stored columns. Return None if `load_id` is already loaded.

    An empty load doesn't record its id, so it can be retried once the data has arrived.
    """
    load_id_col = expr(f"{load_id:d}L AS load_id")
    with ledger.change() as change:
        if (
            change.parts(LOADS)
            and not change.read(LOADS).filter(f"load_id = {load_id:d}").isEmpty()
        ):
            return None
        load = ledger.load(change, stamp_load_time(df, load_ts), load_id)
        if load.history.rows or load.quarantine.rows:
            single_row = ledger.spark.range(0, 1, numPartitions=1)
            change.append(
                LOADS,
                single_row.select(
                    load_id_col, timestamp_literal(load_ts).alias("load_ts")
                ),
            )
        return load


def stamp_load_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily load: return the latest snapshot's rows with the load timestamp and any rejection reason."""
    mapped = apply_mapping(
        latest_snapshot(read_table(spark, data_dir, "registry_raw")), STORED_NAMES
    )
    return validate_rows(stamp_load_time(mapped, QUERY_LOAD_TIME), STANDARD)


def daily_register_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the daily load appends to history and first-seen."""
    return _rows_added_by_daily_load(spark, data_dir, STANDARD)


def daily_register_load_legacy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the daily load appends to history and first-seen under the legacy profile."""
    return _rows_added_by_daily_load(spark, data_dir, LEGACY)


def _rows_added_by_daily_load(
    spark: SparkSession, data_dir: str, profile: Profile
) -> DataFrame:
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"), profile)
    ledger.attach(
        history=table_path(data_dir, "stored_history"),
        first_seen=table_path(data_dir, "stored_first_seen"),
    )
    load = load_latest_snapshot(
        ledger, read_table(spark, data_dir, "registry_raw"), 1, QUERY_LOAD_TIME
    )
    history = ledger.read(HISTORY, [load.history])
    first_seen = ledger.read(FIRST_SEEN, [load.first_seen])
    columns = ["id", "timestamp", *RECORD_COLUMNS]
    return history.selectExpr("'history' AS target", *columns).union(
        first_seen.selectExpr("'first_seen'", *columns)
    )
