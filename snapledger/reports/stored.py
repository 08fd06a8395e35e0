"""Audits of the history and first-seen tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.functions.columns import sql_column_list
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.joins import RECORD_KEY, with_record_key
from snapledger.register import RECORD_COLUMNS
from snapledger.session import materialize
from snapledger.sources.tables import read_table


def with_history_row_count(
    first_seen_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Add a `history_rows` column with the number of history rows matching each first-seen record."""
    counts_df = with_record_key(history_df, RECORD_COLUMNS).groupBy(*RECORD_KEY).count()
    return (
        with_record_key(first_seen_df, RECORD_COLUMNS)
        .join(counts_df, RECORD_KEY, "left")
        .selectExpr(
            f"* EXCEPT ({sql_column_list(RECORD_KEY)}, count)",
            "_record.*",
            "coalesce(count, 0) AS history_rows",
        )
    )


def audit_store(history_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Reconcile the two tables and return each inconsistent record with the first `issue` found."""
    history_records_df = history_df.selectExpr(
        *RECORD_COLUMNS, "timestamp AS history_ts"
    )
    first_seen_records_df = first_seen_df.selectExpr(
        *RECORD_COLUMNS, "timestamp AS first_seen_ts"
    )
    metrics = {
        "history_rows": "count(history_ts)",
        "first_seen_rows": "count(first_seen_ts)",
        "history_ts": "min(history_ts)",
        "first_seen_ts": "min(first_seen_ts)",
    }
    issue_sql = """
        CASE WHEN first_seen_rows = 0 THEN 'missing'
             WHEN history_rows = 0 THEN 'orphan'
             WHEN history_ts != first_seen_ts THEN 'wrong_time'
             WHEN first_seen_rows > 1 THEN 'repeated' END AS issue"""
    return (
        history_records_df.unionByName(first_seen_records_df, allowMissingColumns=True)
        .groupBy(*RECORD_COLUMNS)
        .agg(*(expr(f"{metric} AS {name}") for name, metric in metrics.items()))
        .selectExpr(*RECORD_COLUMNS, issue_sql, *metrics)
        .filter("issue IS NOT NULL")
    )


def find_repeated_loads(history_df: DataFrame) -> DataFrame:
    """Report the size, new record count and earliest identical prior load for each load (rows sharing a timestamp).

    Records are identified by their SHA-256 hash. Loads are compared by an order-independent digest: four 60-bit chunks
    of the record hash, each summed exactly over the load's rows.
    """
    record_hash = expr(
        f"unhex(sha2(to_json(array({sql_column_list(RECORD_COLUMNS)})), 256)) AS sha"
    )
    hash_counts_df = materialize(
        history_df.groupBy("timestamp", record_hash).agg(expr("count(*) AS copies"))
    )
    chunk_sums = (
        f"sum(copies * CAST(conv(substr(hex(sha), {start}, 15), 16, 10) AS DECIMAL(19)))"
        for start in (1, 16, 31, 46)
    )
    load_stats_df = hash_counts_df.groupBy("timestamp").agg(
        expr("sum(copies) AS row_count"),
        expr("count(*) AS distinct_records"),
        expr(f"concat_ws(' ', {', '.join(chunk_sums)}) AS digest"),
    )
    new_record_counts_df = (
        hash_counts_df.groupBy("sha")
        .agg(expr("min(timestamp) AS timestamp"))
        .groupBy("timestamp")
        .agg(expr("count(*) AS new_records"))
    )
    loads_df = materialize(
        load_stats_df.join(new_record_counts_df, "timestamp", "left").fillna(0)
    )
    return with_group_aggregates(
        loads_df, ["digest"], ["timestamp"], expr("min(timestamp) AS original")
    ).selectExpr(
        "timestamp",
        "row_count",
        "distinct_records",
        "new_records",
        "nullif(original, timestamp) AS same_as",
    )


def store_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the stored first-seen and history tables."""
    return audit_store(
        read_table(spark, data_dir, "stored_history"),
        read_table(spark, data_dir, "stored_first_seen"),
    )


def repeated_loads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loads in the stored history and flag those that duplicate an earlier load."""
    return find_repeated_loads(read_table(spark, data_dir, "stored_history"))
