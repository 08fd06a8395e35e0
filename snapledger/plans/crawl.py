"""Crawler that maintains the catalog of landed files, detects schema drift in their headers and logs deletions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from snapledger.functions.folders import extract_partition_values
from snapledger.functions.times import timestamp_literal
from snapledger.operators.groups import max_row_per_group
from snapledger.register import KEY_PREFIX, SOURCE_COLUMNS
from snapledger.session import materialize, materialize_counted, new_scratch_path
from snapledger.sources.csv_bodies import describe_files
from snapledger.sources.inventory import (
    VERSION_KEY,
    filter_csv_versions,
    get_latest_versions,
    with_bodies,
)
from snapledger.sources.objects import get_objects, list_objects
from snapledger.sources.store import Transaction, Store
from snapledger.sources.tables import read_table
from snapledger.sources.upserts import KeyedTable

_CATALOG_SCHEMA = (
    "object_key string, version_id string, landed_at timestamp_ntz, year string, month string, day string, "
    "encoding string, delimiter string, header array<string>, data_rows bigint, size_bytes bigint"
)
CATALOG = KeyedTable("catalog", _CATALOG_SCHEMA, ["object_key"])

# Full history of catalog entries, including superseded versions.
CRAWLED_VERSIONS = "crawled_versions"
DRIFT_LOG = "drift_log"
DELETION_LOG = "deletion_log"


def crawl(store: Store, versions: DataFrame) -> int:
    """Catalog the new or updated CSV files in a bucket inventory and return their count."""
    with store.change() as change:
        create_catalog(change)
        listed = filter_csv_versions(versions).selectExpr(
            *VERSION_KEY, "landed_at", "false AS known"
        )
        cataloged = CATALOG.read(change).selectExpr(
            *VERSION_KEY, "landed_at", "true AS known"
        )
        latest = max_row_per_group(
            listed.union(cataloged),
            ["object_key"],
            ["landed_at", "version_id", "known"],
        )
        pending, pending_count = materialize_counted(
            latest.filter("NOT known").drop("known")
        )
        _catalog_files(change, with_bodies(pending, pending_count, versions))
        return pending_count


def crawl_folder(
    change: Transaction,
    landing_dir: str,
    now: datetime.datetime,
    prefix: str = KEY_PREFIX,
) -> DataFrame:
    """Catalog the new or updated CSV files in a landing directory without opening unchanged files.

    A cataloged file that no longer exists keeps its entry and is logged once as deleted at `now`. Returns the
    object_key, version_id and landed_at of all CSV files currently in the directory.
    """
    create_catalog(change)
    listed = materialize(
        filter_csv_versions(list_objects(change.spark, landing_dir, prefix))
    )
    cataloged = (
        CATALOG.read(change)
        .filter(col("object_key").startswith(f"{prefix}/"))
        .select(*VERSION_KEY)
    )
    pending, pending_count = materialize_counted(
        listed.join(cataloged, VERSION_KEY, "left_anti")
    )
    if change.parts(CATALOG.name):
        deleted = cataloged.join(listed, "object_key", "left_anti").join(
            change.read(DELETION_LOG), VERSION_KEY, "left_anti"
        )
        change.append(
            DELETION_LOG, deleted.withColumn("deleted_at", timestamp_literal(now))
        )
    if pending_count:
        _catalog_files(change, get_objects(pending, pending_count, landing_dir))
    return listed


def create_catalog(change: Transaction) -> None:
    """Create the catalog and its log tables if they don't exist, and compact the logs' small parts."""
    CATALOG.create(change)
    change.create(CRAWLED_VERSIONS, _CATALOG_SCHEMA)
    change.create(
        DELETION_LOG, "object_key string, deleted_at timestamp_ntz, version_id string"
    )
    for table in (CRAWLED_VERSIONS, DELETION_LOG):
        change.fold_small_parts(table)


def log_deletions(change: Transaction, deletions: DataFrame) -> None:
    """Append the deletions (object_key, deleted_at) that aren't logged yet. Catalog entries are not modified."""
    create_catalog(change)
    change.append(
        DELETION_LOG,
        deletions.distinct().join(
            change.read(DELETION_LOG), deletions.columns, "left_anti"
        ),
    )


def file_presence(store: Store) -> DataFrame:
    """Return the version, deletion count, last deletion time and status of each cataloged or deleted object key."""
    aggregations = expr("count(*) AS times"), expr("max(deleted_at) AS deleted_at")
    deletion_stats = store.read(DELETION_LOG).groupBy("object_key").agg(*aggregations)
    return (
        CATALOG.read(store)
        .join(deletion_stats, "object_key", "full")
        .selectExpr(
            *VERSION_KEY,
            "coalesce(times, 0) AS deletions",
            "deleted_at",
            """CASE WHEN version_id IS NULL THEN 'uncataloged' WHEN deleted_at IS NULL THEN 'present'
                    WHEN landed_at > deleted_at THEN 'relanded' ELSE 'gone' END AS status""",
        )
    )


def _catalog_files(change: Transaction, files: DataFrame) -> None:
    with_size = files.selectExpr("*", "bigint(octet_length(body)) AS size_bytes")
    part = change.append(
        CRAWLED_VERSIONS,
        describe_files(with_size).withColumns(extract_partition_values("object_key")),
    )
    log_drift(change, CATALOG.upsert(change, change.read(CRAWLED_VERSIONS, [part])))


def log_drift(change: Transaction, headers: DataFrame) -> None:
    """Log schema drift against the store's registered columns, which are set on first use and never evolve."""
    registered_columns = change.marks.setdefault(
        "registered_columns", list(SOURCE_COLUMNS)
    )
    change.append(DRIFT_LOG, schema_drift(headers, registered_columns))


def read_latest_headers(versions: DataFrame) -> DataFrame:
    """Return the `header` of each CSV file's latest version. Only first lines are parsed; no body is shuffled."""
    return get_latest_versions(
        describe_files(filter_csv_versions(versions)).select(
            *VERSION_KEY, "landed_at", "header"
        )
    )


def schema_drift(headers: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Compare headers with the expected columns and return one row per file and added or missing `column_name`."""
    diff_sql = "map('added', array_except(header, expected), 'missing', array_except(expected, header))"
    return (
        headers.withColumn("expected", lit(list(expected_columns)))
        .selectExpr(*VERSION_KEY, f"explode({diff_sql}) AS (change, names)")
        .selectExpr(*VERSION_KEY, "explode(names) AS column_name", "change")
    )


def discover_schema(headers: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Return each header column's file count, position range, landing time range and whether it is expected."""
    return (
        headers.selectExpr(
            "object_key", "landed_at", "posexplode(header) AS (place, column_name)"
        )
        .groupBy("object_key", "landed_at", "column_name")
        .agg(expr("min(place) + 1 AS position"))
        .groupBy("column_name")
        .agg(
            expr("count(*) AS files"),
            expr("min(position) AS min_position"),
            expr("max(position) AS max_position"),
            expr("min(landed_at) AS first_landed_at"),
            expr("max(landed_at) AS last_landed_at"),
        )
        .withColumn("expected", col("column_name").isin(*expected_columns))
    )


def catalog_crawl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the files that landed before the last day, crawl the rest incrementally, and return the catalog."""
    versions = read_table(spark, data_dir, "landed_files")
    store = Store(spark, new_scratch_path(spark, "catalog"))
    last_day = versions.selectExpr("date(max(landed_at))").scalar()
    crawl(store, versions.filter(expr("date(landed_at)") < last_day))
    crawl(store, versions)
    return CATALOG.read(store).drop("landed_at", "size_bytes")


def schema_discover_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every column found in the headers of the landed files."""
    return discover_schema(
        read_latest_headers(read_table(spark, data_dir, "landed_files")), SOURCE_COLUMNS
    )


def schema_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schema drift log for all landed files and read it back."""
    store = Store(spark, new_scratch_path(spark, "catalog"))
    with store.change() as change:
        log_drift(
            change, read_latest_headers(read_table(spark, data_dir, "landed_files"))
        )
    return store.read(DRIFT_LOG).drop("version_id")
