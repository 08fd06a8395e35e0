"""Event-based monitoring of crawls and load jobs.

Events can arrive days late and must still be counted, so the aggregations have no watermark. Their state is one small
row per job run, or per deployment and active three-minute time bucket.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit
from pyspark.sql.streaming import StreamingQuery

from snapledger.functions.times import time_bucket_index, seconds_between
from snapledger.session import new_scratch_path
from snapledger.sources.events import (
    CRAWLER_STATE_CHANGE,
    JOB_RUN_STATUS,
    JOB_STATE_CHANGE,
    job_events,
)
from snapledger.sources.store import Transaction, Store
from snapledger.sources.tables import stream_table
from snapledger.sources.upserts import KeyedTable
from snapledger.streaming.sink import build_checkpointed_writer, start_store_sink

# Alert message sent to operators when a job fails.
ALERT_TEMPLATE = (
    "WARNING: Glue job {job_name} has failed in account {account} in region {region}. "
    "The job with ID {job_run_id} for {job_name} in Glue catalog {catalog_id} has failed with status {state}. "
    "Reason: {error_message}. Please investigate further."
)
FAILURE_ALERTS = "failure_alerts"
_ALERT_SCHEMA = "delivery_id bigint, job_name string, job_run_id string, message string"

# A successful crawl should start a load within this time.
LOAD_START_TIMEOUT_SECONDS = 180

JOB_RUNS = KeyedTable(
    "job_runs",
    "job_run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, final_state string, run_seconds bigint, "
    "unalerted boolean",
    ["job_run_id"],
)
OPEN_CRAWLS = KeyedTable(
    "crawls_without_load",
    "account string, region string, crawled_at timestamp_ntz",
    ["account", "region", "crawled_at"],
)


def failure_alerts(deliveries: DataFrame) -> DataFrame:
    """Build one alert per delivered job failure event, for batch or streaming input. Null values are left blank."""
    tokens = re.split(r"\{(\w+)\}", ALERT_TEMPLATE)
    message = concat_ws(
        "",
        *(
            col(token) if index % 2 else lit(token)
            for index, token in enumerate(tokens)
        ),
    )
    failures = job_events(deliveries).filter(
        f"event_type = '{JOB_STATE_CHANGE}' AND state = 'FAILED'"
    )
    return failures.select(
        "delivery_id", "job_name", "job_run_id", message.alias("message")
    )


def start_failure_alerts(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append alerts to a Parquet table in the store's folder. Spark's file sink guarantees exactly-once writes."""
    writer = build_checkpointed_writer(
        failure_alerts(deliveries), store, FAILURE_ALERTS, every
    )
    return writer.start(f"{store.root}/{FAILURE_ALERTS}", format="parquet")


def stored_alerts(store: Store) -> DataFrame:
    """Read the failure alerts written so far."""
    return store.spark.read.schema(_ALERT_SCHEMA).parquet(
        f"{store.root}/{FAILURE_ALERTS}"
    )


def job_runs(deliveries: DataFrame) -> DataFrame:
    """Return each run's start time, end time and final state.

    `unalerted` flags runs that timed out, were stopped or have no final state, as these send no failure alert.
    """
    return (
        job_events(deliveries)
        .filter(f"event_type IN ('{JOB_RUN_STATUS}', '{JOB_STATE_CHANGE}')")
        .filter("job_run_id IS NOT NULL AND event_time IS NOT NULL")
        .withColumn("age", -time_bucket_index("event_time", 1))
        .groupBy("job_run_id")
        .agg(
            expr("min(if(state = 'RUNNING', event_time, NULL)) AS started_at"),
            expr("""min(if(state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED'),
                             struct(age, state, event_time), NULL)) AS ending"""),
        )
        .selectExpr(
            "job_run_id",
            "started_at",
            "ending.event_time AS ended_at",
            "ending.state AS final_state",
        )
        .withColumn("run_seconds", seconds_between("started_at", "ended_at"))
        .selectExpr(
            "*",
            "final_state IS NULL OR final_state IN ('TIMEOUT', 'STOPPED') AS unalerted",
        )
    )


def start_job_runs(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each run as its events arrive."""
    with store.change() as txn:
        JOB_RUNS.create(txn)
    return start_store_sink(
        job_runs(deliveries), store, "job_runs", JOB_RUNS.upsert, every
    )


def match_crawls_to_loads(deliveries: DataFrame) -> DataFrame:
    """Return each successful crawl (account, region, crawled_at) and whether a load `started` within the timeout.

    Events are grouped into time buckets as long as the timeout. A crawl matches if and only if the last load start in
    its bucket or the first in the next follows it within the timeout, so a bounded-size aggregation can replace a
    stream-stream join.
    """
    is_crawl = f"event_type = '{CRAWLER_STATE_CHANGE}' AND state = 'Succeeded'"
    is_start = f"event_type = '{JOB_RUN_STATUS}' AND state = 'RUNNING'"
    within_timeout = f"last_start >= crawled_at OR next_start <= crawled_at + INTERVAL '{LOAD_START_TIMEOUT_SECONDS}' SECOND"
    return (
        job_events(deliveries)
        .filter(
            f"account IS NOT NULL AND region IS NOT NULL AND event_time IS NOT NULL AND ({is_crawl} OR {is_start})"
        )
        .withColumns(
            {
                "own_slot": time_bucket_index("event_time", LOAD_START_TIMEOUT_SECONDS),
                "is_start": expr(is_start),
            }
        )
        .selectExpr(
            "*", "explode(sequence(own_slot - int(is_start), own_slot)) AS slot"
        )
        .groupBy("account", "region", "slot")
        .agg(
            expr("collect_set(if(is_start, NULL, event_time)) AS crawls"),
            expr(
                "max(if(is_start AND slot = own_slot, event_time, NULL)) AS last_start"
            ),
            expr("min(if(slot < own_slot, event_time, NULL)) AS next_start"),
        )
        .selectExpr("*", "explode(crawls) AS crawled_at")
        .selectExpr(
            "account",
            "region",
            "crawled_at",
            f"coalesce({within_timeout}, false) AS started",
        )
    )


def start_crawl_watch(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of crawls with no matching load. A late-arriving start event removes the crawl it matches."""

    def upsert_batch(txn: Transaction, crawls: DataFrame) -> None:
        OPEN_CRAWLS.upsert(txn, crawls, delete_where="started")

    with store.change() as txn:
        OPEN_CRAWLS.create(txn)
    return start_store_sink(
        match_crawls_to_loads(deliveries), store, "crawl_watch", upsert_batch, every
    )


def failure_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the job events and return the resulting failure alerts."""
    store = Store(spark, new_scratch_path(spark, "alerts"))
    start_failure_alerts(
        store, stream_table(spark, data_dir, "job_events")
    ).awaitTermination()
    return stored_alerts(store)


def stream_job_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the job events and return the job runs table."""
    store = Store(spark, new_scratch_path(spark, "runs"))
    start_job_runs(
        store, stream_table(spark, data_dir, "job_events")
    ).awaitTermination()
    return JOB_RUNS.read(store)


def stream_crawls_without_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the job events and return the crawls that still have no matching load."""
    store = Store(spark, new_scratch_path(spark, "crawls"))
    start_crawl_watch(
        store, stream_table(spark, data_dir, "job_events")
    ).awaitTermination()
    return OPEN_CRAWLS.read(store)
