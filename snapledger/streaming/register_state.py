"""Streaming tables maintained from register snapshots, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from snapledger.functions.columns import string_schema
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.joins import prefilter_by_keys
from snapledger.operators.mapping import apply_mapping
from snapledger.register import RECORD_COLUMNS, STORED_NAMES
from snapledger.session import materialize, materialize_counted, new_scratch_path
from snapledger.sources.store import Transaction, Store
from snapledger.sources.tables import read_table, stream_table
from snapledger.sources.upserts import MergedTable
from snapledger.streaming.sink import start_store_sink
from snapledger.views import select_records

CLAIM_ALERTS = "claim_alerts"
_KNOWN_CLAIMS = "known_claims"
_CLAIM_KEY = ["registration", "kind", "party"]


def _last_seen_per_record(df: DataFrame) -> DataFrame:
    return df.groupBy(*RECORD_COLUMNS).agg(expr("max(last_date) AS last_date"))


def _latest_per_aircraft(records_df: DataFrame) -> DataFrame:
    with_max_date_df = with_group_aggregates(
        records_df, ["registration"], RECORD_COLUMNS, expr("max(last_date) AS newest")
    )
    return with_max_date_df.filter("last_date = newest").drop("newest")


_CURRENT_REGISTER = MergedTable(
    "current_register", lambda df: _latest_per_aircraft(df).distinct()
)


def start_current_register(
    store: Store, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts records into the current register, keyed by registration.

    Newer rows replace older ones, distinct rows with the same date are all kept, and late older rows are ignored.
    """

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        last_seen_df = materialize(_last_seen_per_record(batch_df))
        _CURRENT_REGISTER.upsert(
            txn, _latest_per_aircraft(last_seen_df.filter("registration != ''"))
        )
        # Rows without a registration are dropped, but still count toward the latest snapshot date.
        dates = [
            last_seen_df.selectExpr("string(max(last_date))").first()[0],
            txn.marks.get("latest_snapshot"),
        ]
        txn.marks["latest_snapshot"] = max(filter(None, dates), default=None)

    with store.change() as txn:
        txn.create(
            _CURRENT_REGISTER.name, f"{string_schema(RECORD_COLUMNS)}, last_date date"
        )
    stream_df = select_records(raw).withColumnRenamed("snapshot_date", "last_date")
    return start_store_sink(
        stream_df, store, _CURRENT_REGISTER.name, upsert_batch, every
    )


def current_register(store: Store) -> DataFrame:
    """Return each aircraft's latest records, flagged `active` if `last_date` is the latest snapshot date."""
    latest_snapshot = lit(store.marks.get("latest_snapshot")).cast("date")
    return _CURRENT_REGISTER.read(store).withColumn(
        "active", col("last_date") == latest_snapshot
    )


def extract_claims(df: DataFrame) -> DataFrame:
    """Unpivot seizures and mortgages into (registration, kind, party) rows. Expects the stored column names."""
    stack_expr = (
        "stack(2, 'seizure', seizing_entity, 'mortgage', creditor) AS (kind, party)"
    )
    return (
        df.filter("registration != ''")
        .selectExpr("registration", stack_expr)
        .filter("party != ''")
    )


def start_claim_alerts(
    store: Store, raw: DataFrame, known_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends an alert for each claim not already in `known_df` or the alerts table.

    Known claims are extracted once at startup to avoid scanning `known_df` in every micro-batch.
    """

    def append_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        txn.fold_small_parts(CLAIM_ALERTS)
        claims_df, count = materialize_counted(batch_df.distinct())
        existing_df = prefilter_by_keys(
            txn.read(_KNOWN_CLAIMS).union(txn.read(CLAIM_ALERTS)),
            claims_df,
            _CLAIM_KEY,
            count,
        )
        txn.append(CLAIM_ALERTS, claims_df.join(existing_df, _CLAIM_KEY, "left_anti"))

    with store.change() as txn:
        txn.create(CLAIM_ALERTS, string_schema(_CLAIM_KEY))
        txn.replace(_KNOWN_CLAIMS, extract_claims(known_df).distinct())
    return start_store_sink(
        extract_claims(apply_mapping(raw, STORED_NAMES)),
        store,
        CLAIM_ALERTS,
        append_alerts,
        every,
    )


def stream_current_register_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table to completion and return each aircraft's latest records."""
    store = Store(spark, new_scratch_path(spark, "current"))
    start_current_register(
        store, stream_table(spark, data_dir, "registry_raw")
    ).awaitTermination()
    return current_register(store)


def stream_seizure_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seizures and mortgages in the raw table that are missing from the stored first-seen table."""
    store = Store(spark, new_scratch_path(spark, "alerts"))
    known_df = read_table(spark, data_dir, "stored_first_seen")
    start_claim_alerts(
        store, stream_table(spark, data_dir, "registry_raw"), known_df
    ).awaitTermination()
    return store.read(CLAIM_ALERTS)
