"""Ledger maintenance: deduplicating first-seen, rolling back a day's loads and compacting the history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from snapledger.functions.times import time_bucket_index, timestamp_literal
from snapledger.operators.joins import prefilter_by_keys
from snapledger.operators.sequences import find_consecutive_runs, with_running_total
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, PART_METRICS, Ledger
from snapledger.register import RECORD_COLUMNS
from snapledger.session import materialize_lookup, new_scratch_path
from snapledger.sources.store import Transaction, Part
from snapledger.sources.tables import STORED_SCHEMA, table_path

REPAIR_LOG = "repair_log"
COMPACTED_HISTORY = "compacted_history"

# The day that the named query rolls back.
QUERY_ROLLBACK_DAY = datetime.date(2023, 9, 28)


def repair_first_seen(ledger: Ledger) -> DataFrame:
    """Deduplicate first-seen, keeping each record's earliest row, and return those rows with a `removed_rows` count.

    Duplicates arise under the legacy profile, where a record containing a null never matches an existing one.
    """
    with ledger.change() as change:
        deduplicated = (
            change.read(FIRST_SEEN)
            .groupBy(*RECORD_COLUMNS)
            .agg(
                expr("min(struct(timestamp, id, load_id)) AS kept"),
                expr("count(*) - 1 AS removed_rows"),
            )
            .selectExpr("kept.*", "* EXCEPT (kept)")
        )
        repaired_part = change.replace(FIRST_SEEN, deduplicated, **PART_METRICS)
        change.create(REPAIR_LOG, f"{STORED_SCHEMA}, removed_rows bigint")
        change.link(REPAIR_LOG, repaired_part)
    return ledger.read(REPAIR_LOG, [repaired_part])


def roll_back_day(ledger: Ledger, day: datetime.date) -> Part:
    """Delete the rows loaded on `day` from history and first-seen. Only the parts that span that day are rewritten.

    A record whose first-seen rows are all deleted but that remains in history is reinserted with its lowest id and
    earliest remaining load timestamp; the returned first-seen part contains these rows. Rolled-back load ids and file
    versions stay marked as loaded, so that a rerun doesn't reload the bad rows.
    """
    day_filter = f"timestamp >= TIMESTAMP_NTZ '{day}' AND timestamp < TIMESTAMP_NTZ '{day}' + INTERVAL 1 DAY"
    with ledger.change() as change:
        deleted = change.read(FIRST_SEEN).filter(day_filter)
        for table in (HISTORY, FIRST_SEEN):
            parts = [part for part in change.parts(table) if _part_spans_day(part, day)]
            change.replace(
                table,
                change.read(table, parts).filter(f"NOT ({day_filter})"),
                parts,
                **PART_METRICS,
            )
        return change.append(
            FIRST_SEEN, _rebuild_first_seen_rows(change, deleted), **PART_METRICS
        )


def compact_history(history: DataFrame) -> DataFrame:
    """Run-length encode history into one row per record and run of consecutive loads with the same number of copies.

    Rows that share a timestamp form one load. Returns the record columns, first_ts, last_ts, loads and copies, from
    which each load's rows can be restored.
    """
    hour_bucket = time_bucket_index("timestamp", 3600)
    load_times = history.select("timestamp").distinct()
    loads = materialize_lookup(
        with_running_total(load_times, "load_no", "1", ["timestamp"], hour_bucket)
    )
    counts = (
        history.groupBy("timestamp", *RECORD_COLUMNS)
        .agg(expr("count(*) AS copies"))
        .join(loads, "timestamp")
    )
    return (
        find_consecutive_runs(counts, [*RECORD_COLUMNS, "copies"], "load_no")
        .join(loads.toDF("first_ts", "first_position"), "first_position")
        .join(loads.toDF("last_ts", "last_position"), "last_position")
        .selectExpr(*RECORD_COLUMNS, "first_ts", "last_ts", "total AS loads", "copies")
    )


def restore_load(compacted: DataFrame, load_ts: datetime.datetime) -> DataFrame:
    """Return the records of the load at `load_ts`, each with its `copies` count, from the compacted history."""
    covers_load = timestamp_literal(load_ts).between(col("first_ts"), col("last_ts"))
    return compacted.filter(covers_load).select(*RECORD_COLUMNS, "copies")


def write_compacted_history(ledger: Ledger) -> None:
    """Compact the ledger's history and write the result to a separate table."""
    with ledger.change() as change:
        change.replace(COMPACTED_HISTORY, compact_history(change.read(HISTORY)))


def _part_spans_day(part: Part, day: datetime.date) -> bool:
    return part.measures["first_day"] <= day.isoformat() <= part.measures["last_day"]


def _rebuild_first_seen_rows(change: Transaction, deleted: DataFrame) -> DataFrame:
    """Rebuild first-seen rows for the `deleted` records that are still in history but no longer in first-seen."""
    deleted_count = deleted.count()
    occurrences = deleted.selectExpr("*", "'withdrawn' AS found_in")
    for table in (HISTORY, FIRST_SEEN):
        candidates = prefilter_by_keys(
            change.read(table), deleted, RECORD_COLUMNS, deleted_count
        )
        occurrences = occurrences.union(
            candidates.selectExpr(*deleted.columns, f"'{table}'")
        )
    return (
        occurrences.groupBy(*RECORD_COLUMNS)
        .agg(
            expr("min(id) FILTER (WHERE found_in = 'withdrawn') AS id"),
            expr(
                f"min(struct(timestamp, load_id)) FILTER (WHERE found_in = '{HISTORY}') AS earliest"
            ),
            expr(f"bool_or(found_in = '{FIRST_SEEN}') AS still_listed"),
        )
        .filter("id IS NOT NULL AND earliest IS NOT NULL AND NOT still_listed")
        .selectExpr("earliest.*", "* EXCEPT (earliest, still_listed)")
    )


def first_seen_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored first-seen table and return it with the number of duplicates removed per record."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.attach(first_seen=table_path(data_dir, "stored_first_seen"))
    return repair_first_seen(ledger)


def load_rollback_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one day's load and return the first-seen table, flagging the rows whose timestamp changed."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.attach(
        history=table_path(data_dir, "stored_history"),
        first_seen=table_path(data_dir, "stored_first_seen"),
    )
    rebuilt_part = roll_back_day(ledger, QUERY_ROLLBACK_DAY)
    other_parts = [part for part in ledger.parts(FIRST_SEEN) if part != rebuilt_part]
    return (
        ledger.read(FIRST_SEEN, other_parts)
        .withColumn("restamped", lit(False))
        .union(
            ledger.read(FIRST_SEEN, [rebuilt_part]).withColumn("restamped", lit(True))
        )
        .drop("load_id")
    )


def history_compaction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored history, write the result and read it back."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.attach(history=table_path(data_dir, "stored_history"))
    write_compacted_history(ledger)
    return ledger.read(COMPACTED_HISTORY)
