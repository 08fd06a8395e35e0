"""Reconstruction of the full rows of selected loads from a compacted history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from snapledger.functions.columns import string_schema
from snapledger.functions.times import time_bucket_index
from snapledger.operators.sequences import with_running_total
from snapledger.register import RECORD_COLUMNS
from snapledger.session import materialize, materialize_lookup, new_scratch_path
from snapledger.sources.store import Store
from snapledger.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

RESTORED_HISTORY = "restored_history"
RESTORED_LOADS = "restored_loads"
BROKEN_RUNS = "broken_runs"

_REJECTION_REASON_SQL = """
    CASE WHEN first_ts IS NULL OR last_ts IS NULL THEN 'a bound is missing'
         WHEN first_ts > last_ts THEN 'the bounds are reversed'
         WHEN copies IS NULL OR copies < 1 THEN 'copies is not a positive number' END"""

_COPIES_PER_CHUNK = 10_000


def restore_history(store: Store, runs: DataFrame, loads: DataFrame) -> None:
    """Restore the rows of `loads` (load_id, load_ts) from a compacted history's `runs`, skipping any already restored.

    Invalid runs produce no rows and are quarantined with a rejection reason. Use `uncovered_loads` to list the loads
    for which no rows were restored.
    """
    validated = runs.selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason")
    with store.change() as change:
        change.create(
            RESTORED_HISTORY,
            f"load_id bigint, timestamp timestamp_ntz, {string_schema(RECORD_COLUMNS)}",
        )
        change.create(
            RESTORED_LOADS, f"{SCHEMAS['archived_loads']}, restored_rows bigint"
        )
        requested = loads.select("load_id", "load_ts").distinct()
        pending = materialize(
            requested.join(change.read(RESTORED_LOADS), "load_id", "left_anti")
        )
        if change.has(BROKEN_RUNS) and pending.isEmpty():
            return
        rejected = change.replace(BROKEN_RUNS, validated.filter("reason IS NOT NULL"))
        restored = change.append(
            RESTORED_HISTORY, expand_runs(validated.filter("reason IS NULL"), pending)
        )
        counts = (
            change.read(RESTORED_HISTORY, [restored])
            .groupBy("load_id")
            .agg(expr("count(*) AS restored_rows"))
        )
        load_stats = pending.join(counts, "load_id", "left").fillna(
            {"restored_rows": 0}
        )
        empty_count = change.append(
            RESTORED_LOADS, load_stats, empty="count_if(restored_rows = 0)"
        ).measures["empty"]
    if rejected.rows or empty_count:
        log.warning(
            "%d runs are broken, and no run covers %d of the loads",
            rejected.rows,
            empty_count,
        )


def uncovered_loads(store: Store) -> DataFrame:
    """Return the load_id and load_ts of each requested load that no run covers."""
    return store.read(RESTORED_LOADS).filter("restored_rows = 0").drop("restored_rows")


def expand_runs(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Explode each run into `copies` rows for each of the distinct `loads` from its first_ts to its last_ts, inclusive.

    Loads are numbered chronologically and each run's bounds are mapped to those numbers. This allows an equi-join on
    the load number, whereas a range join would compare every run with every load.
    """
    # On equal timestamps, start bounds sort before loads and end bounds sort after them.
    bounds = runs.selectExpr(
        "stack(2, first_ts, 0, last_ts, 2) AS (load_ts, kind)"
    ).distinct()
    events = materialize(
        loads.withColumn("kind", lit(1)).unionByName(bounds, allowMissingColumns=True)
    )
    order_by = ["load_ts", "kind", "load_id"]
    hour_bucket = time_bucket_index("load_ts", 3600)
    numbered = materialize_lookup(
        with_running_total(
            events, "loads_so_far", "int(kind = 1)", order_by, hour_bucket
        )
    )
    start_bounds = numbered.filter("kind = 0").selectExpr(
        "load_ts AS first_ts", "loads_so_far + 1 AS first_number"
    )
    end_bounds = numbered.filter("kind = 2").selectExpr(
        "load_ts AS last_ts", "loads_so_far AS last_number"
    )
    load_lookup = numbered.filter("kind = 1").selectExpr(
        "loads_so_far AS number", "load_id", "load_ts AS timestamp"
    )
    return (
        runs.join(start_bounds, "first_ts")
        .join(end_bounds, "last_ts")
        .filter("first_number <= last_number")
        .selectExpr(
            *RECORD_COLUMNS,
            "copies",
            "explode(sequence(first_number, last_number)) AS number",
        )
        .join(load_lookup, "number")
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_CHUNK}L)) AS skipped"
        )
        .selectExpr(
            "*",
            f"explode(sequence(1L, least(copies - skipped, {_COPIES_PER_CHUNK}L))) AS copy",
        )
        .select("load_id", "timestamp", *RECORD_COLUMNS)
    )


def history_restore_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all archived loads into an empty store and return the restored rows."""
    store = Store(spark, new_scratch_path(spark, "restore"))
    restore_history(
        store,
        read_table(spark, data_dir, "archived_runs"),
        read_table(spark, data_dir, "archived_loads"),
    )
    return store.read(RESTORED_HISTORY)
