"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(dt: datetime.datetime) -> Column:
    """Convert `dt` to a TIMESTAMP_NTZ literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(datetime.UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def ntz_to_timestamp(ntz_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to TIMESTAMP, the type that watermarks require."""
    return expr(f"timestamp_seconds(CAST({ntz_col} - {_EPOCH} AS DECIMAL(18, 6)))")


def timestamp_to_ntz(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP to TIMESTAMP_NTZ in UTC. This is the inverse of `ntz_to_timestamp`."""
    return expr(f"{_EPOCH} + unix_micros({timestamp_col}) * INTERVAL '0.000001' SECOND")


def epoch_micros(ntz_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return unix_micros(ntz_to_timestamp(ntz_col))


def time_bucket_index(ntz_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return expr(f"CAST({ntz_col} - {_ORIGIN} AS BIGINT) div {bucket_seconds}")


def time_bucket_start(bucket_index: str, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return expr(f"{_ORIGIN} + ({bucket_index}) * INTERVAL '{bucket_seconds}' SECOND")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return `end_col` minus `start_col`, rounded down to whole seconds."""
    return expr(
        f"CAST(floor(CAST({end_col} - {start_col} AS DECIMAL(18, 6))) AS BIGINT)"
    )
