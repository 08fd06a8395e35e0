"""Alarms for the download functions, covering both reported errors and silent failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from snapledger.functions.times import (
    time_bucket_index,
    time_bucket_start,
    ntz_to_timestamp,
    timestamp_to_ntz,
)
from snapledger.plans.acquisition import (
    NO_LINK,
    REQUEST_FAILED,
    RESPONSE_TIMEOUT_SECONDS,
    select_file_responses,
    parse_page_visits,
    with_outcomes,
)
from snapledger.session import materialize_lookup, new_scratch_path
from snapledger.sources.store import Transaction, Store
from snapledger.sources.tables import stream_table
from snapledger.sources.upserts import KeyedTable
from snapledger.streaming.sink import start_store_sink

ERROR_ALARMS = KeyedTable(
    "error_alarms",
    "function_name string, window_start timestamp_ntz, window_end timestamp_ntz, error_sum bigint",
    ["function_name", "window_start"],
)
FETCH_ALARMS = KeyedTable(
    "fetch_alarms",
    "window_start timestamp_ntz, pages bigint, page_failed bigint, no_link bigint, file_failed bigint",
    ["window_start"],
)

_VISITS, _ANSWERS = "visits", "answers"
# A request can affect visits from `first_minute` through its own `minute`.
_REQUEST = (
    "csv_url string, fetched_at timestamp_ntz, first_minute bigint, minute bigint"
)


def sum_errors_per_window(metrics: DataFrame, period: str = "1 minute") -> DataFrame:
    """Sum errors per function and tumbling window, for batch or streaming input. Error-free calls add no state.

    There is no watermark, so late rows are always counted.
    """
    errors = metrics.filter("errors != 0").withColumn("ts", ntz_to_timestamp("ts"))
    window_bounds = (
        timestamp_to_ntz(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return (
        errors.groupBy("function_name", window("ts", period))
        .agg(expr("sum(errors) AS error_sum"))
        .select("function_name", *window_bounds, "error_sum")
    )


def start_error_alarm(
    store: Store,
    metrics: DataFrame,
    period: str = "1 minute",
    threshold: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the windows in which a function's `error_sum` reaches `threshold`."""

    def upsert_batch(change: Transaction, error_sums: DataFrame) -> None:
        ERROR_ALARMS.upsert(change, error_sums, delete_where=f"error_sum < {threshold}")

    with store.change() as change:
        ERROR_ALARMS.create(change)
    return start_store_sink(
        sum_errors_per_window(metrics, period),
        store,
        "error_alarm",
        upsert_batch,
        every,
    )


def start_fetch_alarm(
    store: Store, pages: DataFrame, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of the one-minute windows in which a page visit failed to download a file.

    A visit and its response can arrive in either order and arbitrarily late, which a stream-stream outer join doesn't
    support. Both are stored in tables instead, without HTML or bodies, and each batch recomputes only affected windows.
    """
    lookback_start = f"fetched_at - INTERVAL '{RESPONSE_TIMEOUT_SECONDS}' SECOND * int(target = '{_ANSWERS}')"
    requests = (
        parse_page_visits(pages)
        .withColumn("target", lit(_VISITS))
        .unionByName(
            select_file_responses(responses).withColumn("target", lit(_ANSWERS)),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "first_minute": time_bucket_index(lookback_start, 60),
                "minute": time_bucket_index("fetched_at", 60),
            }
        )
    )
    with store.change() as change:
        change.create(_VISITS, f"{_REQUEST}, page_failed boolean")
        change.create(_ANSWERS, f"{_REQUEST}, response_id bigint, file_status int")
        FETCH_ALARMS.create(change)
    return start_store_sink(requests, store, "fetch_alarm", _update_fetch_alarms, every)


def _update_fetch_alarms(change: Transaction, batch: DataFrame) -> None:
    tables = [_VISITS, _ANSWERS]
    has_prior_visits = bool(change.parts(_VISITS))
    for table in tables:
        change.fold_small_parts(table)
    new_parts = change.append_split(
        tables, batch, earliest="min(first_minute)", latest="max(minute)"
    )
    if not any(part.rows for part in new_parts):
        return
    # Parquet statistics let this filter skip nearly all data from earlier batches.
    time_range_filter = "minute >= {earliest} AND first_minute <= {latest}".format(
        **new_parts[0].measures
    )
    visits, responses = (
        change.read(table).filter(time_range_filter) for table in tables
    )
    if has_prior_visits:
        visit_minutes, response_minutes = (
            change.read(table, [part]).selectExpr(
                "explode(sequence(first_minute, minute)) AS minute"
            )
            for table, part in zip(tables, new_parts)
        )
        visits = visits.join(
            materialize_lookup(visit_minutes.union(response_minutes).distinct()),
            "minute",
            "left_semi",
        )
    outcome_counts = (
        with_outcomes(visits, responses)
        .groupBy(time_bucket_start("minute", 60).alias("window_start"))
        .agg(
            expr("count(*) AS pages"),
            expr("count_if(page_failed) AS page_failed"),
            expr(f"count_if(status_code = {NO_LINK}) AS no_link"),
            expr(
                f"count_if(status_code = {REQUEST_FAILED} AND NOT page_failed) AS file_failed"
            ),
        )
    )
    FETCH_ALARMS.upsert(
        change, outcome_counts, delete_where="page_failed + no_link + file_failed = 0"
    )


def error_alarm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run metrics and return each function's one-minute windows that triggered an alarm."""
    store = Store(spark, new_scratch_path(spark, "alarms"))
    start_error_alarm(
        store, stream_table(spark, data_dir, "run_metrics")
    ).awaitTermination()
    return ERROR_ALARMS.read(store)


def stream_fetch_alarm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the page visits and file responses and return the one-minute windows with failed downloads."""
    store = Store(spark, new_scratch_path(spark, "alarms"))
    pages = stream_table(spark, data_dir, "listing_pages")
    responses = stream_table(spark, data_dir, "file_responses")
    start_fetch_alarm(store, pages, responses).awaitTermination()
    return FETCH_ALARMS.read(store)
