"""Daily download job: match page visits to file responses and write the files under dated object keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, when

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.functions.folders import object_key
from snapledger.functions.links import absolute_url, first_link
from snapledger.operators.groups import max_row_per_group
from snapledger.operators.joins import forward_asof_join, prefilter_by_keys
from snapledger.register import KEY_PREFIX
from snapledger.session import materialize, materialize_counted, new_scratch_path
from snapledger.sources.objects import get_objects, is_valid_object_key, put_objects
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table
from snapledger.sources.upserts import KeyedTable

# Downloads time out after this long, so a later response can't belong to the visit.
RESPONSE_TIMEOUT_SECONDS = 120

# Visit status codes. An HTTP 404 for the file counts as a failed request, not a missing link.
LANDED, NO_LINK, REQUEST_FAILED = 200, 404, 500

NO_LINK_MESSAGE = "CSV file link not found on the webpage."

OUTCOMES = KeyedTable(
    "outcomes",
    "page_id bigint, stem string, fetched_at timestamp_ntz, page_failed boolean, csv_url string, response_id bigint, "
    "status_code int, stage string, url string, http_status int, cause string, message string",
    ["page_id"],
)
DOWNLOADS = KeyedTable(
    "downloads",
    "object_key string, page_id bigint, response_id bigint, fetched_at timestamp_ntz",
    ["object_key"],
)


def _request_failed_sql(status_col: str) -> str:
    return f"({status_col} IS NULL OR {status_col} BETWEEN 400 AND 599)"


def parse_page_visits(pages: DataFrame) -> DataFrame:
    """Return page_id, stem, fetched_at, page_url, page_status, page_failed and csv_url (null if no usable link)."""
    return (
        pages.withColumnsRenamed({"url": "page_url", "http_status": "page_status"})
        .withColumn("page_failed", expr(_request_failed_sql("page_status")))
        .withColumn("html", expr("if(page_failed, NULL, html)"))
        .withColumn("href", with_pushdown_barrier(first_link("html")))
        .withColumn("csv_url", absolute_url("href", "base_url"))
        .select(
            "page_id",
            "stem",
            "fetched_at",
            "page_url",
            "page_status",
            "page_failed",
            "csv_url",
        )
    )


def select_file_responses(responses: DataFrame) -> DataFrame:
    """Select the columns needed to match responses to visits: csv_url, fetched_at, response_id and file_status."""
    return responses.selectExpr(
        "url AS csv_url", "fetched_at", "response_id", "http_status AS file_status"
    )


def with_outcomes(visits: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each visit's response_id, file_status and status_code. `visits` is read twice."""
    matched = forward_asof_join(
        visits,
        responses,
        ["csv_url"],
        "fetched_at",
        RESPONSE_TIMEOUT_SECONDS,
        ["response_id", "file_status"],
    )
    return matched.selectExpr(
        *visits.columns,
        "following.response_id AS response_id",
        "following.file_status AS file_status",
        f"""CASE WHEN csv_url IS NULL AND NOT page_failed THEN {NO_LINK}
                 WHEN NOT {_request_failed_sql("following.file_status")} THEN {LANDED}
                 ELSE {REQUEST_FAILED} END AS status_code""",
    )


def build_fetch_outcomes(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the outcome of each page visit without shuffling page HTML or response bodies.

    Failures include the `stage` ('page', 'link' or 'file'), that request's `url` and `http_status`, a `cause` and a
    `message`.
    """
    return (
        with_outcomes(
            materialize(parse_page_visits(pages)), select_file_responses(responses)
        )
        .selectExpr(
            "*",
            f"""CASE WHEN page_failed THEN 'page' WHEN status_code = {NO_LINK} THEN 'link'
                     WHEN status_code = {REQUEST_FAILED} THEN 'file' END AS stage""",
            "CASE WHEN stage = 'file' THEN csv_url WHEN stage IS NOT NULL THEN page_url END AS url",
            "CASE WHEN stage = 'file' THEN file_status WHEN stage IS NOT NULL THEN page_status END AS http_status",
        )
        .selectExpr(
            "* EXCEPT (page_url, page_status, file_status)",
            """CASE WHEN stage IS NULL THEN NULL WHEN stage = 'link' THEN 'no_link'
                    WHEN http_status IS NULL THEN 'no_answer' WHEN http_status < 500 THEN 'client_error'
                    ELSE 'server_error' END AS cause""",
            f"""if(stage = 'link', '{NO_LINK_MESSAGE}',
                   'Request failed: ' || coalesce('HTTP ' || http_status, 'no answer') || ' from ' || url
                   ) AS message""",
        )
    )


def acquire(
    store: Store,
    pages: DataFrame,
    responses: DataFrame,
    landing_path: str,
    prefix: str = KEY_PREFIX,
) -> int:
    """Upsert each visit's outcome and write the latest successful download per register and day to `landing_path`.

    Returns the number of files written, skipping those already landed. A download with an invalid object key is marked
    as failed at the 'store' stage without affecting the others; errors from the storage itself are raised.
    """
    key = object_key(prefix, "stem", "snapshot_date")
    with store.change() as txn:
        OUTCOMES.create(txn)
        DOWNLOADS.create(txn)
        OUTCOMES.upsert(
            txn, _mark_invalid_keys_failed(build_fetch_outcomes(pages, responses), key)
        )
        downloads = (
            OUTCOMES.read(txn)
            .filter(f"status_code = {LANDED}")
            .selectExpr("*", "date(fetched_at) AS snapshot_date")
            .select(key.alias("object_key"), "page_id", "response_id", "fetched_at")
        )
        latest = max_row_per_group(downloads, ["object_key"], ["fetched_at", "page_id"])
        pending, pending_count = materialize_counted(
            latest.join(DOWNLOADS.read(txn), latest.columns, "left_anti")
        )
        if pending_count:
            bodies = prefilter_by_keys(
                responses.select("response_id", "body"),
                pending,
                ["response_id"],
                pending_count,
            )
            DOWNLOADS.upsert(
                txn, put_objects(bodies.join(pending, "response_id"), landing_path)
            )
        return pending_count


def download_failures(store: Store) -> DataFrame:
    """Return page_id, stage, url, http_status, status_code, cause and message for each failed visit."""
    failed = OUTCOMES.read(store).filter(f"status_code != {LANDED}")
    return failed.select(
        "page_id", "stage", "url", "http_status", "status_code", "cause", "message"
    )


def _mark_invalid_keys_failed(outcomes: DataFrame, key: Column) -> DataFrame:
    failure_values = {
        "status_code": lit(REQUEST_FAILED),
        "stage": lit("store"),
        "url": col("csv_url"),
        "cause": lit("bad_key"),
        "message": concat(lit("No file can be stored under the key "), key),
    }
    return (
        outcomes.selectExpr("*", "date(fetched_at) AS snapshot_date")
        .withColumn(
            "refused",
            with_pushdown_barrier(
                (col("status_code") == LANDED) & ~is_valid_object_key(key)
            ),
        )
        .withColumns(
            {
                name: when(col("refused"), value).otherwise(col(name))
                for name, value in failure_values.items()
            }
        )
        .select(*outcomes.columns)
    )


def fetch_outcome_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page visit fetched its file, found no link or ended in a failed request."""
    pages = read_table(spark, data_dir, "listing_pages")
    responses = read_table(spark, data_dir, "file_responses")
    return build_fetch_outcomes(pages, responses).select(
        "page_id", "csv_url", "response_id", "status_code"
    )


def download_failure_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job and return the stored outcome of each visit that failed to fetch a file."""
    store = Store(spark, new_scratch_path(spark, "downloads"))
    pages = read_table(spark, data_dir, "listing_pages")
    responses = read_table(spark, data_dir, "file_responses")
    acquire(store, pages, responses, new_scratch_path(spark, "landing"))
    return download_failures(store).filter("stage != 'store'")


def daily_acquisition_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write downloads to an empty landing directory, then read each file back and return its size and checksum."""
    store = Store(spark, new_scratch_path(spark, "downloads"))
    landing_path = new_scratch_path(spark, "landing")
    pages = read_table(spark, data_dir, "listing_pages")
    responses = read_table(spark, data_dir, "file_responses")
    file_count = acquire(store, pages, responses, landing_path)
    return get_objects(
        DOWNLOADS.read(store).select("object_key", "page_id"), file_count, landing_path
    ).selectExpr(
        "object_key",
        "page_id",
        "bigint(octet_length(body)) AS size_bytes",
        "sha2(body, 256) AS sha256",
    )
