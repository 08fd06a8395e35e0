"""Export of the latest snapshot to a relational database over JDBC."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.columns import string_schema
from snapledger.operators.mapping import apply_mapping
from snapledger.operators.snapshots import latest_snapshot
from snapledger.register import RECORD_COLUMNS, STANDARD, STORED_NAMES, Profile
from snapledger.session import is_local_mode, new_scratch_path
from snapledger.sources.jdbc import Database, append_rows, read_text_table
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table
from snapledger.views import validate_rows

log = logging.getLogger(__name__)

EXPORTED, REJECTED = "exported", "export_rejects"
JDBC_URL_CONFIG_KEY = "spark.snapledger.jdbc.url"


def export_latest_snapshot(
    store: Store,
    raw: DataFrame,
    database: Database,
    table: str,
    load_id: int,
    profile: Profile = STANDARD,
) -> tuple[int, int]:
    """Append the latest snapshot's valid rows to `table` and return the appended and rejected row counts.

    The store keeps the exported rows, and the rejected rows with their reason. The database and the store each commit
    `load_id` with their rows, so a run interrupted between the two commits can be completed by rerunning it.
    """
    mapped = apply_mapping(latest_snapshot(raw, profile.folder_order), STORED_NAMES)
    validated = validate_rows(mapped, profile)
    with store.change() as change:
        exported_load_ids = change.marks.setdefault(f"exported:{table}", [])
        if load_id in exported_load_ids:
            return 0, 0
        exported_load_ids.append(load_id)
        change.create(EXPORTED, string_schema(RECORD_COLUMNS))
        change.create(REJECTED, string_schema([*RECORD_COLUMNS, "reason"]))
        routed = validated.selectExpr(
            "*", f"if(reason IS NULL, '{EXPORTED}', '{REJECTED}') AS target"
        )
        accepted, rejected = change.append_split([EXPORTED, REJECTED], routed)
        append_rows(
            change.read(EXPORTED, [accepted]), accepted.rows, database, table, load_id
        )
    if rejected.rows:
        log.warning(
            "%d rows don't fit %s and were set aside in %s/%s",
            rejected.rows,
            table,
            store.root,
            rejected.path,
        )
    return accepted.rows, rejected.rows


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database specified in the session config.

    In local mode, defaults to Spark's embedded in-memory Derby, which is only visible within its own process.
    """
    url = spark.conf.get(JDBC_URL_CONFIG_KEY, None)
    if url:
        return Database(url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
        )
    return Database("jdbc:derby:memory:snapledger;create=true")


def jdbc_append_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest snapshot to a new table in the configured database and read it back."""
    database = get_configured_database(spark)
    table = f"register_{uuid.uuid4().hex[:12]}"
    store = Store(spark, new_scratch_path(spark, "export"))
    export_latest_snapshot(
        store, read_table(spark, data_dir, "registry_raw"), database, table, load_id=1
    )
    return read_text_table(spark, database, table)
