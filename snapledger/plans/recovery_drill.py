"""Recovery drill that interrupts a load to verify that a ledger on cluster storage recovers from a partial write."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.snapshots import Calendar, filter_by_dates
from snapledger.plans.daily_load import QUERY_LOAD_TIME, load_once
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, Ledger
from snapledger.session import new_scratch_path
from snapledger.sources.store import Transaction, Part
from snapledger.sources.tables import read_table
from snapledger.views import select_records


class LoadStopped(Exception):
    """Raised to simulate a crash during a load."""


class FaultInjectingLedger(Ledger):
    """A ledger whose loads fail after the history write and before the first-seen write."""

    def append_first_seen(
        self,
        txn: Transaction,
        df: DataFrame,
        row_count: int,
        load_id: int | None = None,
    ) -> Part:
        raise LoadStopped


def run_recovery_drill(raw: DataFrame, root: str) -> DataFrame:
    """Run the drill and return the row counts visible to a reader after each stage.

    Every step reopens the ledger, as a new process would. The stages are:

    loaded: all snapshots except the latest are loaded.
    stopped: the load of the latest snapshot fails between its two writes.
    restarted: the failed load is retried and completes.
    replayed: both loads are resubmitted.
    """
    spark = raw.sparkSession
    dates = Calendar.of(raw).dates
    initial_batch, latest_batch = (
        select_records(filter_by_dates(raw, batch_dates)).drop("snapshot_date")
        for batch_dates in (dates[:-1], dates[-1:])
    )

    load_once(Ledger(spark, root), initial_batch, 1, QUERY_LOAD_TIME)
    loaded_counts = _count_visible_rows(Ledger(spark, root), "loaded")

    with suppress(LoadStopped):
        load_once(FaultInjectingLedger(spark, root), latest_batch, 2, QUERY_LOAD_TIME)
    stopped_counts = _count_visible_rows(Ledger(spark, root), "stopped")

    load_once(Ledger(spark, root), latest_batch, 2, QUERY_LOAD_TIME)
    restarted_counts = _count_visible_rows(Ledger(spark, root), "restarted")

    load_once(Ledger(spark, root), initial_batch, 1, QUERY_LOAD_TIME)
    load_once(Ledger(spark, root), latest_batch, 2, QUERY_LOAD_TIME)
    return (
        loaded_counts.union(stopped_counts)
        .union(restarted_counts)
        .union(_count_visible_rows(Ledger(spark, root), "replayed"))
    )


def _count_visible_rows(ledger: Ledger, stage: str) -> DataFrame:
    rows = (
        ledger.read(HISTORY)
        .selectExpr("true AS in_history")
        .union(ledger.read(FIRST_SEEN).selectExpr("false"))
    )
    return rows.selectExpr(
        f"'{stage}' AS stage",
        "count_if(in_history) AS history_rows",
        "count_if(NOT in_history) AS first_seen_rows",
    )


def load_restart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill on an empty ledger."""
    return run_recovery_drill(
        read_table(spark, data_dir, "registry_raw"), new_scratch_path(spark, "ledger")
    )
