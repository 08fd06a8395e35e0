"""Landing zone monitoring: ingest files from the landing folder and log the bucket's deletion events."""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from snapledger.operators.joins import RECORD_KEY, with_record_key
from snapledger.operators.mapping import stamp_load_time
from snapledger.plans.crawl import (
    CRAWLED_VERSIONS,
    crawl,
    crawl_folder,
    create_catalog,
    file_presence,
    log_deletions,
)
from snapledger.plans.file_load import load_new_versions
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, LOADED_FILES, Ledger
from snapledger.register import KEY_PREFIX, LANDING_BUCKET, RECORD_COLUMNS
from snapledger.session import materialize, materialize_counted, new_scratch_path
from snapledger.sources.events import parse_object_deletions
from snapledger.sources.inventory import VERSION_KEY, filter_dated_versions, with_bodies
from snapledger.sources.objects import get_objects, put_objects
from snapledger.sources.store import Transaction, Store
from snapledger.sources.tables import read_table, stream_table
from snapledger.streaming.ingest import summarize_loaded_files
from snapledger.streaming.sink import start_store_sink

# `landing_folder_ingest_query` replays a bucket's history into a folder and restarts the stream at this timestamp.
QUERY_RESTART = datetime.datetime(2024, 10, 1)


def start_folder_ingest(
    ledger: Ledger,
    landing_dir: str,
    prefix: str = KEY_PREFIX,
    every: str | None = None,
    clock: Callable[[], datetime.datetime] = partial(
        datetime.datetime.now, datetime.UTC
    ),
) -> StreamingQuery:
    """Catalog and load each new or replaced CSV file in the date partitions of `landing_dir` exactly once.

    Spark's file source skips empty files and never rereads a path, so the stream only acts as a trigger and each batch
    crawls the folder. The crawl and load commit atomically, so no file is loaded unless its crawl succeeded. Rows from
    replaced or deleted files remain in the ledger.
    """

    def crawl_and_load(txn: Transaction, _: DataFrame) -> None:
        now = clock()
        current_versions = stamp_load_time(
            crawl_folder(txn, landing_dir, now, prefix), now
        )
        load_new_versions(
            ledger, txn, current_versions, partial(get_objects, root=landing_dir)
        )

    ticks = (
        ledger.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_store_sink(ticks, ledger, "folder_ingest", crawl_and_load, every)


def start_deletion_log(
    store: Store,
    deliveries: DataFrame,
    bucket: str = LANDING_BUCKET,
    every: str | None = None,
) -> StreamingQuery:
    """Log each of the bucket's deletion events exactly once, even with duplicate or late deliveries."""
    with store.change() as txn:
        create_catalog(txn)
    return start_store_sink(
        parse_object_deletions(deliveries, bucket),
        store,
        "deletion_log",
        log_deletions,
        every,
    )


def summarize_ingested_files(ledger: Ledger) -> DataFrame:
    """Return the load `timestamp`, size, header and row counts of each cataloged and loaded version.

    `new_records` counts the version's distinct records that were not seen in any earlier batch.
    """
    occurrences = (
        with_record_key(ledger.read(HISTORY), RECORD_COLUMNS)
        .select(*RECORD_KEY, "timestamp", *VERSION_KEY)
        .distinct()
    )
    first_seen = with_record_key(ledger.read(FIRST_SEEN), RECORD_COLUMNS)
    new_counts = (
        occurrences.join(first_seen, [*RECORD_KEY, "timestamp"], "left_semi")
        .groupBy(*VERSION_KEY)
        .count()
    )
    return (
        ledger.read(CRAWLED_VERSIONS)
        .select(*VERSION_KEY, "size_bytes", "header")
        .join(ledger.read(LOADED_FILES).select(*VERSION_KEY, "timestamp"), VERSION_KEY)
        .join(summarize_loaded_files(ledger), VERSION_KEY)
        .join(new_counts, VERSION_KEY, "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS new_records")
    )


def landing_folder_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bucket into a landing folder in two rounds and summarize each file the stream loads.

    Round 1 copies each key's first version if it predates the restart. Round 2 copies any latest versions not yet copied.
    """
    versions = read_table(spark, data_dir, "landed_files")
    ledger_dir = new_scratch_path(spark, "ledger")
    landing_dir = new_scratch_path(spark, "landing")
    version = struct("landed_at", "version_id")
    version_bounds = F.min(version).alias("first"), F.max(version).alias("last")
    bounds_by_key = materialize(
        filter_dated_versions(versions.drop("body"))
        .groupBy("object_key")
        .agg(*version_bounds)
    )
    is_before_restart = f"first.landed_at < TIMESTAMP_NTZ '{QUERY_RESTART}'"

    def copy_and_ingest(
        bound: str, condition: str, load_time: datetime.datetime
    ) -> None:
        selected, row_count = materialize_counted(
            bounds_by_key.filter(condition).select("object_key", f"{bound}.*")
        )
        put_objects(with_bodies(selected, row_count, versions), landing_dir).count()
        start_folder_ingest(
            Ledger(spark, ledger_dir), landing_dir, clock=lambda: load_time
        ).awaitTermination()

    copy_and_ingest("first", is_before_restart, QUERY_RESTART)
    copy_and_ingest(
        "last",
        f"NOT ({is_before_restart} AND first = last)",
        QUERY_RESTART + datetime.timedelta(days=1),
    )
    round_expr = f"if(timestamp = TIMESTAMP_NTZ '{QUERY_RESTART}', 1, 2) AS round_no"
    return summarize_ingested_files(Ledger(spark, ledger_dir)).selectExpr(
        round_expr, "* EXCEPT (version_id, timestamp)"
    )


def catalog_deletion_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the bucket, stream its deletion events into the log and report whether each key still exists."""
    store = Store(spark, new_scratch_path(spark, "catalog"))
    crawl(store, read_table(spark, data_dir, "landed_files"))
    start_deletion_log(
        store, stream_table(spark, data_dir, "arrival_events")
    ).awaitTermination()
    return file_presence(store)
