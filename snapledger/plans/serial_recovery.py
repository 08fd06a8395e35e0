"""Recover serial numbers that were altered or lost by loads under the legacy profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from snapledger.functions.columns import record_struct
from snapledger.functions.text import coerce_serial_to_int
from snapledger.operators.mapping import apply_mapping
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, PART_METRICS, Ledger
from snapledger.register import AIRFRAME_COLUMNS, STORED_NAMES
from snapledger.session import materialize_lookup, new_scratch_path
from snapledger.sources.tables import STORED_SCHEMA, read_table, table_path

# Audit log of every row a recovery wrote to either table, with its previous serial number and the outcome.
RECOVERY_LOG = "serial_recovery_log"

_IDENTITY_COLUMNS = ["registration", *AIRFRAME_COLUMNS]


def recover_serials(ledger: Ledger, raw: DataFrame) -> DataFrame:
    """Restore each stored row's serial number from the raw dumps when there is exactly one candidate.

    Raw and stored rows are joined on registration, manufacturer, model and integer-coerced serial. Both tables are
    rewritten in one commit, preserving every row, id and timestamp. Returns their rows with `target` (the table name),
    `old_serial` and an `outcome` of 'recovered', 'confirmed', 'ambiguous' or 'no_source'.
    """
    serial_lookup = materialize_lookup(_serials_by_identity(raw))
    with ledger.change() as txn:
        txn.create(
            RECOVERY_LOG,
            f"target string, {STORED_SCHEMA}, old_serial string, outcome string",
        )
        parts = []
        for table in (HISTORY, FIRST_SEEN):
            recovered_rows = (
                txn.read(table)
                .withColumn("identity", record_struct(_IDENTITY_COLUMNS))
                .withColumnRenamed("serial_number", "old_serial")
                .join(serial_lookup, "identity", "left")
                .selectExpr(
                    "* EXCEPT (identity, candidates, candidate)",
                    f"'{table}' AS target",
                    "if(candidates = 1, candidate, old_serial) AS serial_number",
                    """CASE WHEN candidates IS NULL THEN 'no_source' WHEN candidates > 1 THEN 'ambiguous'
                            WHEN candidate <=> old_serial THEN 'confirmed' ELSE 'recovered' END AS outcome""",
                )
            )
            parts.append(txn.replace(table, recovered_rows, **PART_METRICS))
            txn.link(RECOVERY_LOG, parts[-1])
    return ledger.read(RECOVERY_LOG, parts)


def _serials_by_identity(raw: DataFrame) -> DataFrame:
    """Return the distinct count (including null) and minimum of the original serials for each stored `identity`."""
    return (
        apply_mapping(raw, STORED_NAMES)
        .filter("registration != ''")
        .select(*_IDENTITY_COLUMNS)
        .distinct()
        .withColumns(
            {
                "original": col("serial_number"),
                "serial_number": coerce_serial_to_int("serial_number"),
            }
        )
        .groupBy(record_struct(_IDENTITY_COLUMNS).alias("identity"))
        .agg(expr("count(*) AS candidates"), expr("min(original) AS candidate"))
    )


def serial_recovery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both stored tables after serial recovery, with each row's outcome."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.attach(
        history=table_path(data_dir, "stored_history"),
        first_seen=table_path(data_dir, "stored_first_seen"),
    )
    return recover_serials(ledger, read_table(spark, data_dir, "registry_raw"))
