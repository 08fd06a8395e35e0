"""Ingestion of CSV files of any dialect into the ledger, loading each file version exactly once."""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.folders import extract_stem_and_date
from snapledger.operators.mapping import apply_mapping, stamp_load_time
from snapledger.plans.acquisition import DOWNLOADS, acquire
from snapledger.plans.daily_load import QUERY_LOAD_TIME
from snapledger.plans.ledger import FIRST_SEEN, HISTORY, LOADED_FILES, Ledger, Load
from snapledger.register import KEY_PREFIX, RECORD_COLUMNS, SOURCE_COLUMNS, STORED_NAMES
from snapledger.reports.stored import with_history_row_count
from snapledger.session import materialize_counted, new_scratch_path
from snapledger.sources.csv_bodies import read_rows
from snapledger.sources.inventory import (
    VERSION_KEY,
    get_latest_per_register,
    with_bodies,
)
from snapledger.sources.objects import get_objects, list_objects, put_objects
from snapledger.sources.store import Transaction
from snapledger.sources.tables import read_table

# Takes a DataFrame of file versions and its row count, and adds a `body` column with the file contents.
FetchBodies = Callable[[DataFrame, int], DataFrame]


def load_new_versions(
    ledger: Ledger, change: Transaction, versions: DataFrame, fetch: FetchBodies
) -> Load | None:
    """Load the distinct file `versions` (object_key, version_id, landed_at, timestamp), skipping any already loaded."""
    part = change.append(
        LOADED_FILES, versions.join(change.read(LOADED_FILES), VERSION_KEY, "left_anti")
    )
    if not part.rows:
        return None
    files = fetch(change.read(LOADED_FILES, [part]), part.rows)
    parsed = read_rows(files, SOURCE_COLUMNS, ledger.profile.empty_fields)
    return ledger.load(
        change,
        apply_mapping(
            parsed, STORED_NAMES, keep=[*VERSION_KEY, "timestamp", "reason", "line"]
        ),
    )


def load_latest_files(
    ledger: Ledger,
    landing_dir: str,
    load_ts: datetime.datetime,
    prefix: str = KEY_PREFIX,
) -> Load | None:
    """Load the latest-dated file of each register in a landing directory. Only those files are opened."""
    latest = stamp_load_time(
        get_latest_per_register(
            list_objects(ledger.spark, landing_dir, prefix), prefix
        ),
        load_ts,
    )
    with ledger.change() as change:
        return load_new_versions(
            ledger, change, latest, partial(get_objects, root=landing_dir)
        )


def download_and_load(
    ledger: Ledger,
    pages: DataFrame,
    responses: DataFrame,
    landing_dir: str,
    prefix: str = KEY_PREFIX,
) -> Load | None:
    """Land the downloads, then load each landed file with its page's fetch time as the load timestamp.

    Landing and loading commit separately, so a rerun after an interruption resumes the unfinished step.
    """
    acquire(ledger, pages, responses, landing_dir, prefix)
    landed = DOWNLOADS.read(ledger).selectExpr(
        "object_key",
        "'response-' || response_id AS version_id",
        "fetched_at AS landed_at",
        "fetched_at AS timestamp",
    )
    with ledger.change() as change:
        return load_new_versions(
            ledger, change, landed, partial(get_objects, root=landing_dir)
        )


def mirror_latest_files(
    versions: DataFrame, landing_dir: str, prefix: str = KEY_PREFIX
) -> int:
    """Copy each register's latest file from a bucket inventory to a landing directory and return the file count."""
    latest, file_count = materialize_counted(
        get_latest_per_register(versions, prefix).select(*VERSION_KEY, "landed_at")
    )
    return put_objects(with_bodies(latest, file_count, versions), landing_dir).count()


def csv_register_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each register's latest landed file into an empty ledger and return the history."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    landing_dir = new_scratch_path(spark, "landing")
    mirror_latest_files(read_table(spark, data_dir, "landed_files"), landing_dir)
    load_latest_files(ledger, landing_dir, QUERY_LOAD_TIME)
    history = ledger.read(HISTORY).withColumns(
        extract_stem_and_date(KEY_PREFIX, "object_key")
    )
    return history.selectExpr("stem", "snapshot_date", *RECORD_COLUMNS)


def page_to_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an empty ledger and return each record's first-seen date and history row count."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    pages = read_table(spark, data_dir, "listing_pages")
    responses = read_table(spark, data_dir, "file_responses")
    download_and_load(ledger, pages, responses, new_scratch_path(spark, "landing"))
    with_counts = with_history_row_count(ledger.read(FIRST_SEEN), ledger.read(HISTORY))
    return with_counts.selectExpr(
        *RECORD_COLUMNS, "date(timestamp) AS first_date", "history_rows"
    )
