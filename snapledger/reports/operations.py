"""Operational health reports for the download functions and load jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.functions.times import (
    time_bucket_index,
    time_bucket_start,
    seconds_between,
)
from snapledger.operators.sequences import find_consecutive_runs, with_running_total
from snapledger.session import materialize
from snapledger.sources.events import JOB_STATE_CHANGE, job_events
from snapledger.sources.tables import read_table

# Timeout for a download function call.
DURATION_LIMIT_MS = 120_000


def alarm_episodes(metrics: DataFrame, threshold: int = 1) -> DataFrame:
    """Find each function's runs of consecutive minutes with at least `threshold` errors per minute."""
    alarm_minutes = (
        metrics.filter("errors != 0")
        .groupBy("function_name", time_bucket_index("ts", 60).alias("minute"))
        .agg(expr("sum(errors) AS errors"))
        .filter(f"errors >= {threshold}")
    )
    return find_consecutive_runs(
        alarm_minutes, ["function_name"], "minute", "errors"
    ).select(
        "function_name",
        time_bucket_start("first_position", 60).alias("raised_at"),
        time_bucket_start("last_position + 1", 60).alias("cleared_at"),
        expr("last_position - first_position + 1 AS minutes"),
        expr("total AS error_sum"),
    )


def job_outages(deliveries: DataFrame) -> DataFrame:
    """Return each job's outages (consecutive failures), numbered in order, with their recovery times."""
    job_keys = ["account", "region", "job_name"]
    order_columns = ["event_time", "job_run_id", "state"]
    terminal_events = materialize(
        job_events(deliveries)
        .filter(
            f"event_type = '{JOB_STATE_CHANGE}' AND state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT')"
        )
        .filter(
            " AND ".join(f"{column} IS NOT NULL" for column in job_keys + order_columns)
        )
        .select(*job_keys, *order_columns)
        .distinct()
        .selectExpr("*", "state = 'SUCCEEDED' AS succeeded")
    )
    # Group by the count of prior successes, which is the same for an outage's failures and the success that ends it.
    outages = materialize(
        with_running_total(
            terminal_events,
            "successes",
            "int(succeeded)",
            order_columns,
            time_bucket_index("event_time", 60),
            job_keys,
        )
        .groupBy(*job_keys, expr("successes - int(succeeded) AS earlier_successes"))
        .agg(
            expr("min(event_time) AS started_at"),
            expr("count_if(NOT succeeded) AS failures"),
            expr("max(event_time) FILTER (WHERE succeeded) AS recovered_at"),
        )
        .filter("failures > 0")
    )
    return (
        with_running_total(
            outages,
            "outage_no",
            "1",
            ["earlier_successes"],
            time_bucket_index("started_at", 60),
            job_keys,
        )
        .selectExpr(
            *job_keys,
            "int(outage_no) AS outage_no",
            "started_at",
            "failures",
            "recovered_at",
        )
        .withColumn("outage_seconds", seconds_between("started_at", "recovered_at"))
    )


def failure_reasons(deliveries: DataFrame) -> DataFrame:
    """Group failed runs by the first line of their error message, with numbers masked."""
    return (
        job_events(deliveries)
        .filter(f"event_type = '{JOB_STATE_CHANGE}' AND state = 'FAILED'")
        .groupBy(
            expr(
                r"regexp_replace(split_part(coalesce(error_message, ''), '\n', 1), '[0-9]+', '#') AS reason"
            )
        )
        .agg(
            expr("count(DISTINCT job_run_id) AS runs"),
            expr("count(DISTINCT account) AS accounts"),
            expr("min(received_at) AS first_received_at"),
            expr("max(received_at) AS last_received_at"),
        )
    )


def duration_quantiles(metrics: DataFrame) -> DataFrame:
    """Return daily call counts, timeout counts and approximate duration percentiles (within 0.1% rank error)."""
    return (
        metrics.filter("duration_ms IS NOT NULL AND NOT isnan(duration_ms)")
        .groupBy(expr("date(ts) AS run_date"))
        .agg(
            expr("count(*) AS calls"),
            expr(f"count_if(duration_ms >= {DURATION_LIMIT_MS}) AS at_limit"),
            expr(
                "approx_percentile(duration_ms, array(0.5, 0.95, 0.99), 1000) AS marks"
            ),
        )
        .selectExpr(
            "* EXCEPT (marks)", "marks[0] AS p50", "marks[1] AS p95", "marks[2] AS p99"
        )
    )


def alarm_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which each function's error alarm was raised and cleared."""
    return alarm_episodes(read_table(spark, data_dir, "run_metrics"))


def job_outages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load job's outages and recovery times."""
    return job_outages(read_table(spark, data_dir, "job_events"))


def failure_reasons_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job failures by reason."""
    return failure_reasons(read_table(spark, data_dir, "job_events"))


def approx_duration_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily download duration percentiles and timeout counts."""
    return duration_quantiles(read_table(spark, data_dir, "run_metrics"))
