"""Streaming ingestion into the ledger.

Deduplication covers the full history, so seen records are tracked in the first-seen table, not expiring stream state.
"""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from snapledger.functions.columns import string_schema
from snapledger.operators.mapping import apply_mapping, stamp_load_time
from snapledger.plans.file_load import load_new_versions
from snapledger.plans.ledger import (
    FIRST_SEEN,
    HISTORY,
    LOADED_FILES,
    QUARANTINE,
    Ledger,
)
from snapledger.register import LANDING_BUCKET, RECORD_COLUMNS, STORED_NAMES
from snapledger.reports.stored import with_history_row_count
from snapledger.session import materialize, new_scratch_path
from snapledger.sources.events import parse_object_arrivals
from snapledger.sources.inventory import VERSION_KEY, filter_csv_versions, with_bodies
from snapledger.sources.store import Transaction
from snapledger.sources.tables import read_table, stream_table
from snapledger.streaming.sink import start_store_sink

PENDING_FILES = "awaited_files"


def start_ingest(
    ledger: Ledger, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of raw register rows, using each micro-batch's processing time as the load timestamp."""

    def load_batch(txn: Transaction, batch: DataFrame) -> None:
        ledger.load(txn, stamp_load_time(batch, datetime.datetime.now(datetime.UTC)))

    ledger.set_up()
    return start_store_sink(
        apply_mapping(raw, STORED_NAMES), ledger, "ingest", load_batch, every
    )


def start_arrival_load(
    ledger: Ledger,
    deliveries: DataFrame,
    read_inventory: Callable[[], DataFrame],
    bucket: str = LANDING_BUCKET,
    every: str | None = None,
) -> StreamingQuery:
    """Load each CSV version once it has both an arrival event and an inventory row.

    The inventory is reread for every batch. Events that arrive before their inventory row are stored in a pending table
    and retried in each batch and on startup.
    """

    def load_batch(txn: Transaction, batch: DataFrame) -> None:
        inventory = read_inventory()
        pending_keys = materialize(batch.union(txn.read(PENDING_FILES)).distinct())
        matched_versions = inventory.drop("body").join(
            pending_keys, VERSION_KEY, "left_semi"
        )
        timestamped_versions = stamp_load_time(
            matched_versions, datetime.datetime.now(datetime.UTC)
        )
        load_new_versions(
            ledger, txn, timestamped_versions, partial(with_bodies, versions=inventory)
        )
        txn.replace(
            PENDING_FILES,
            pending_keys.join(txn.read(LOADED_FILES), VERSION_KEY, "left_anti"),
        )

    with ledger.change() as txn:
        txn.create(PENDING_FILES, string_schema(VERSION_KEY))
        if txn.parts(PENDING_FILES):
            load_batch(txn, txn.read(PENDING_FILES).limit(0))
    arrival_keys = filter_csv_versions(
        parse_object_arrivals(deliveries, bucket)
    ).select(*VERSION_KEY)
    return start_store_sink(arrival_keys, ledger, "arrival_load", load_batch, every)


def summarize_loaded_files(ledger: Ledger) -> DataFrame:
    """Count the history rows and rejected rows for each loaded file version."""
    loaded_files, accepted, rejected = (
        ledger.read(table).selectExpr(*VERSION_KEY, f"'{table}' AS kind")
        for table in (LOADED_FILES, HISTORY, QUARANTINE)
    )
    return (
        loaded_files.union(accepted)
        .union(rejected)
        .filter("version_id IS NOT NULL")
        .groupBy("version_id", "object_key")
        .agg(
            expr(f"count_if(kind = '{HISTORY}') AS history_rows"),
            expr(f"count_if(kind = '{QUARANTINE}') AS rejected_rows"),
        )
    )


def stream_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table into an empty ledger and return each first-seen record with its history row count."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    start_ingest(
        ledger, stream_table(spark, data_dir, "registry_raw")
    ).awaitTermination()
    return with_history_row_count(
        ledger.read(FIRST_SEEN), ledger.read(HISTORY)
    ).selectExpr(*RECORD_COLUMNS, "history_rows")


def arrival_triggered_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrival events into an empty ledger and summarize each file loaded as a result."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    deliveries = stream_table(spark, data_dir, "arrival_events")
    start_arrival_load(
        ledger, deliveries, lambda: read_table(spark, data_dir, "landed_files")
    ).awaitTermination()
    return summarize_loaded_files(ledger)
