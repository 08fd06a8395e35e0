"""Schemas and readers for the input tables. Each is stored as a Parquet file or folder named after the table."""

import re

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.columns import string_schema
from snapledger.functions.folders import DATE_PARTITION_COLUMNS
from snapledger.register import RECORD_COLUMNS, SOURCE_COLUMNS
from snapledger.sources.folder import Folder

STORED_SCHEMA = f"id bigint, timestamp timestamp_ntz, {string_schema(RECORD_COLUMNS)}"
_DELIVERY_SCHEMA = "delivery_id bigint, received_at timestamp_ntz, payload string"

SCHEMAS = {
    "registry_raw": string_schema(SOURCE_COLUMNS + DATE_PARTITION_COLUMNS),
    "load_requests": f"load_id bigint, load_ts timestamp_ntz, {string_schema(DATE_PARTITION_COLUMNS)}",
    "stored_history": STORED_SCHEMA,
    "stored_first_seen": STORED_SCHEMA,
    "listing_pages": (
        "page_id bigint, url string, html string, http_status int, base_url string, stem string, "
        "fetched_at timestamp_ntz"
    ),
    "file_responses": "response_id bigint, url string, http_status int, body binary, fetched_at timestamp_ntz",
    "landed_files": "version_id string, object_key string, landed_at timestamp_ntz, body binary",
    "arrival_events": _DELIVERY_SCHEMA,
    "job_events": _DELIVERY_SCHEMA,
    "run_metrics": "ts timestamp_ntz, errors bigint, function_name string, duration_ms double",
    "party_pairs": (
        "pair_id bigint, name_a string, address_a string, name_b string, address_b string, same_party int, "
        "reviewed_at timestamp_ntz"
    ),
    "archived_loads": "load_id bigint, load_ts timestamp_ntz",
    "archived_runs": (
        f"run_id bigint, {string_schema(RECORD_COLUMNS)}, first_ts timestamp_ntz, last_ts timestamp_ntz, loads bigint, "
        "copies bigint"
    ),
}

# Streams process a backlog in micro-batches of this size, which limits reprocessing after a failure.
BATCH_BYTES = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream, including any partition columns."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    is_file = Folder(spark, data_dir).is_file(f"{name}.parquet")
    path = table_path(escaped_dir, f"{{{name}}}" if is_file else name)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
