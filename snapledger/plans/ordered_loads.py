"""Batch processing of any number of load requests in a single pass."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, expr

from snapledger.functions.folders import DATE_PARTITION_COLUMNS
from snapledger.functions.times import time_bucket_index
from snapledger.operators.mapping import apply_mapping
from snapledger.operators.sequences import with_running_total
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, LOADS, QUARANTINE, Ledger, Load
from snapledger.register import RECORD_COLUMNS, STORED_NAMES
from snapledger.session import materialize, new_scratch_path
from snapledger.sources.store import Transaction
from snapledger.sources.tables import read_table, table_path

# Up to this many requests are broadcast, and their partition values are applied as filters for partition pruning.
_SMALL_REQUEST_THRESHOLD = 10_000


def load_orders(ledger: Ledger, raw: DataFrame, requests: DataFrame) -> Load:
    """Load the partition of each request with a new load id, as if processed sequentially by load time and id."""
    with ledger.change() as change:
        return ledger.load(change, _consume_new_requests(change, raw, requests))


def append_requests_to_history(
    ledger: Ledger, raw: DataFrame, requests: DataFrame
) -> None:
    """Like `load_orders`, but for a history-only ledger: first-seen is not updated."""
    with ledger.change() as change:
        ledger.append_history(change, _consume_new_requests(change, raw, requests))


def summarize_loads(ledger: Ledger) -> DataFrame:
    """Return the number of rows each load added to each table, with a running total of new records."""
    count_columns = {
        HISTORY: "history_rows",
        QUARANTINE: "rejected_rows",
        FIRST_SEEN: "new_records",
    }
    tagged_dfs = [
        ledger.read(table).selectExpr("load_id", "NULL", f"'{table}'")
        for table in count_columns
    ]
    load_stats = materialize(
        reduce(
            DataFrame.union,
            tagged_dfs,
            ledger.read(LOADS).selectExpr("load_id", "load_ts", "'order' AS kind"),
        )
        .groupBy("load_id")
        .agg(
            expr("max(load_ts) AS load_ts"),
            *(
                expr(f"count_if(kind = '{table}') AS {name}")
                for table, name in count_columns.items()
            ),
        )
        .filter("load_ts IS NOT NULL")
    )
    order_by = ["load_ts", "load_id"]
    hour_bucket = time_bucket_index("load_ts", 3600)
    return with_running_total(
        load_stats, "first_seen_total", "new_records", order_by, hour_bucket
    )


def _consume_new_requests(
    change: Transaction, raw: DataFrame, requests: DataFrame
) -> DataFrame:
    """Record new requests in the loads table and return the rows of the requested partitions."""
    part = change.append(
        LOADS, requests.distinct().join(change.read(LOADS), "load_id", "left_anti")
    )
    pending = change.read(LOADS, [part]).withColumnRenamed("load_ts", "timestamp")
    if part.rows <= _SMALL_REQUEST_THRESHOLD:
        for name, values in zip(
            DATE_PARTITION_COLUMNS,
            pending.agg(*map(collect_set, DATE_PARTITION_COLUMNS)).first(),
        ):
            raw = raw.filter(col(name).isin(values))
        pending = broadcast(pending)
    return apply_mapping(
        raw.join(pending, list(DATE_PARTITION_COLUMNS)),
        STORED_NAMES,
        keep=["load_id", "timestamp"],
    )


def load_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all requests into an empty ledger and return a summary of each load."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    load_orders(
        ledger,
        read_table(spark, data_dir, "registry_raw"),
        read_table(spark, data_dir, "load_requests"),
    )
    return summarize_loads(ledger)


def history_append_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all requested loads to the stored history and return the full table."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.attach(history=table_path(data_dir, "stored_history"))
    raw = read_table(spark, data_dir, "registry_raw")
    requests = read_table(spark, data_dir, "load_requests")
    append_requests_to_history(ledger, raw, requests)
    return ledger.read(HISTORY).selectExpr("load_id", "timestamp", *RECORD_COLUMNS)
