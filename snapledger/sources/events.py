"""Parse delivered cloud events for S3 objects, Glue crawlers and Glue job runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, lit

from snapledger.functions.columns import with_pushdown_barrier, string_schema
from snapledger.register import LANDING_BUCKET

# `source` and `detail-type` values as emitted by the event bus.
STORAGE_SOURCE = "aws.s3"
OBJECT_CREATED = "Object Created"
OBJECT_DELETED = "Object Deleted"
JOB_SOURCE = "aws.glue"
CRAWLER_STATE_CHANGE = "Glue Crawler State Change"
JOB_RUN_STATUS = "Glue Job Run Status"
JOB_STATE_CHANGE = "Glue Job State Change"

_ARRIVAL_DETAIL_SCHEMA = (
    "bucket struct<name string>, object struct<key string, `version-id` string>"
)
_JOB_DETAIL_SCHEMA = "jobName string, jobRunId string, glueCatalogId string, state string, errorMessage string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EVENT_TIME_SQL = r"""
    CASE WHEN `time` RLIKE r'^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z'
    THEN try_cast(left(`time`, 19) AS TIMESTAMP_NTZ) END"""


def parse_object_arrivals(
    deliveries_df: DataFrame, bucket: str = LANDING_BUCKET
) -> DataFrame:
    """Return `received_at`, `object_key` and `version_id` for each delivered object-created event in `bucket`."""
    return (
        _parse_object_events(deliveries_df, OBJECT_CREATED, bucket)
        .selectExpr(
            "received_at",
            "detail.object.key AS object_key",
            "detail.object.`version-id` AS version_id",
        )
        .filter("object_key IS NOT NULL AND version_id IS NOT NULL")
    )


def parse_object_deletions(
    deliveries_df: DataFrame, bucket: str = LANDING_BUCKET
) -> DataFrame:
    """Return `object_key` and `deleted_at` for each delivered object-deleted event in `bucket` that has both."""
    deletions_df = _parse_object_events(deliveries_df, OBJECT_DELETED, bucket)
    return deletions_df.selectExpr(
        "detail.object.key AS object_key", f"{_EVENT_TIME_SQL} AS deleted_at"
    ).dropna()


def job_events(deliveries_df: DataFrame) -> DataFrame:
    """Parse each delivered crawler or job event. `event_time` is null unless formatted like 2024-12-10T00:01:02Z."""
    return _parse_events(deliveries_df, JOB_SOURCE, _JOB_DETAIL_SCHEMA).selectExpr(
        "delivery_id",
        "received_at",
        "`detail-type` AS event_type",
        "account",
        "region",
        f"{_EVENT_TIME_SQL} AS event_time",
        "detail.jobName AS job_name",
        "detail.jobRunId AS job_run_id",
        "detail.glueCatalogId AS catalog_id",
        "detail.state AS state",
        "detail.errorMessage AS error_message",
    )


def _parse_object_events(
    deliveries_df: DataFrame, event_type: str, bucket: str
) -> DataFrame:
    events_df = _parse_events(deliveries_df, STORAGE_SOURCE, _ARRIVAL_DETAIL_SCHEMA)
    return events_df.filter(f"`detail-type` = '{event_type}'").filter(
        col("detail.bucket.name") == bucket
    )


def _parse_events(
    deliveries_df: DataFrame, source: str, detail_schema: str
) -> DataFrame:
    """Keep deliveries whose payload is a valid JSON object from `source` and expand its fields into columns."""
    event_schema = f"{string_schema(['source', 'detail-type', 'account', 'region', 'time'])}, detail struct<{detail_schema}>"
    # from_json ignores anything after the first value, so append a sentinel to detect trailing content.
    wrapped_payload = concat(lit("["), "payload", lit(', {"source": "end"}]'))
    parsed = with_pushdown_barrier(
        from_json(
            wrapped_payload, f"array<struct<{event_schema}>>", _STRICT_JSON_OPTIONS
        )
    )
    return (
        deliveries_df.select("delivery_id", "received_at", parsed.alias("parsed"))
        .filter(f"parsed.source = array('{source}', 'end')")
        .selectExpr("delivery_id", "received_at", "inline(slice(parsed, 1, 1))")
    )
