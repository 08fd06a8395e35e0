"""Bucket inventory queries. Each row is an object version: version_id, object_key, landed_at and optionally body."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.functions.folders import extract_stem_and_date, object_key
from snapledger.operators.groups import max_row_per_group
from snapledger.operators.joins import prefilter_by_keys
from snapledger.register import KEY_PREFIX
from snapledger.session import materialize_lookup

VERSION_KEY = ["object_key", "version_id"]


def filter_csv_versions(versions: DataFrame) -> DataFrame:
    """Return the versions whose object key ends in '.csv'."""
    return versions.filter("endswith(object_key, '.csv')")


def filter_dated_versions(versions: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Return the versions with a valid date-partitioned key, adding the key's `stem` and `snapshot_date`."""
    stem, snapshot_date = extract_stem_and_date(prefix, "object_key").values()
    parsed = versions.withColumns(
        {"stem": stem, "snapshot_date": with_pushdown_barrier(snapshot_date)}
    )
    is_canonical_key = object_key(prefix, "stem", "snapshot_date") == col("object_key")
    return parsed.filter("snapshot_date IS NOT NULL").filter(is_canonical_key)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key. This shuffles all columns, so reduce or drop `body` first."""
    return max_row_per_group(versions, ["object_key"], ["landed_at", "version_id"])


def drop_superseded_versions(versions: DataFrame) -> DataFrame:
    """Like `get_latest_versions`, but avoids shuffling `body` by dropping the few superseded versions at scan time."""
    metadata = versions.select(*VERSION_KEY, "landed_at")
    superseded = metadata.join(
        get_latest_versions(metadata), VERSION_KEY, "left_anti"
    ).select(*VERSION_KEY)
    return versions.join(materialize_lookup(superseded), VERSION_KEY, "left_anti")


def get_latest_per_register(versions: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Return the latest version of each register's most recent snapshot, without `body`."""
    dated_versions = filter_dated_versions(versions.drop("body"), prefix)
    return max_row_per_group(
        dated_versions, ["stem"], ["snapshot_date", "landed_at", "version_id"]
    )


def with_bodies(wanted: DataFrame, wanted_rows: int, versions: DataFrame) -> DataFrame:
    """Join each version's `body` onto `wanted`, which must include object_key, version_id and landed_at.

    The scan skips inventory data older than the earliest requested version. If few versions are requested, the other
    bodies are also filtered out before the shuffle.
    """
    recent = versions.filter(
        col("landed_at") >= wanted.selectExpr("min(landed_at)").scalar()
    )
    return prefilter_by_keys(
        recent.select(*VERSION_KEY, "body"), wanted, VERSION_KEY, wanted_rows
    ).join(wanted, VERSION_KEY)
