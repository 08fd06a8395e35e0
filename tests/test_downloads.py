"""Test link extraction, download outcomes and file landing against row-by-row reference implementations."""

import datetime as dt
import hashlib
from collections import defaultdict
from functools import reduce
from urllib.parse import urljoin

import pytest
from pyspark.sql import DataFrame

from snapledger.plans.acquisition import OUTCOMES, acquire, download_failures
from snapledger.plans.crawl import file_presence
from snapledger.plans.file_load import download_and_load
from snapledger.plans.ledger import HISTORY, QUARANTINE, Ledger
from snapledger.plans.recovery_drill import LoadStopped, FaultInjectingLedger
from snapledger.sources.store import Store
from snapledger.streaming.landing_watch import start_folder_ingest
from tests.support import by_hand
from tests.support.tables import assert_same_rows, make_df, read_table_rows

BASE_TIMESTAMP = dt.datetime(2024, 9, 9, 12)
PARTITION_PATH = "year=2024/month=Sep/day=09"


def make_download(spark, page_id, body, stem="A"):
    """Build DataFrames for a synthetic page fetch and its file response, `page_id` hours after BASE_TIMESTAMP."""
    fetched_at = BASE_TIMESTAMP + dt.timedelta(hours=page_id)
    base_url = "https://register.example/"
    return (
        make_df(
            spark,
            "listing_pages",
            [(page_id, base_url, '<a href="a.csv">', 200, base_url, stem, fetched_at)],
        ),
        make_df(
            spark,
            "file_responses",
            [(page_id, f"{base_url}a.csv", 200, body, fetched_at)],
        ),
    )


@pytest.mark.query("first_link")
def test_first_link(result, data_dir):
    expected = [
        (page["page_id"], by_hand.first_link(page["html"]))
        for page in read_table_rows(data_dir, "listing_pages")
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("resolve_links")
def test_resolve_links(result, data_dir):
    expected = [
        (page["page_id"], position, href, urljoin(page["base_url"], href))
        for page in read_table_rows(data_dir, "listing_pages")
        for position, href in enumerate(by_hand.extract_hrefs(page["html"]), 1)
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("fetch_outcome")
def test_fetch_outcome(result, data_dir):
    expected = [
        (
            page["page_id"],
            page["csv_url"],
            page["response"] and page["response"]["response_id"],
            page["status_code"],
        )
        for page in by_hand.outcomes(data_dir)
    ]
    assert {status for *_, status in expected} == {200, 404, 500}
    assert_same_rows(result, expected)


@pytest.mark.query("download_failure_log")
def test_download_failure_log(result, data_dir):
    expected = []
    for page in by_hand.outcomes(data_dir):
        if page["status_code"] == 404:
            message = "CSV file link not found on the webpage."
            expected.append(
                (
                    page["page_id"],
                    "link",
                    page["url"],
                    page["http_status"],
                    404,
                    "no_link",
                    message,
                )
            )
        elif page["status_code"] == 500:
            stage, response = (
                ("file", page["response"]) if page["csv_url"] else ("page", page)
            )
            url = page["csv_url"] or page["url"]
            status = response and response["http_status"]
            cause = (
                "no_answer"
                if status is None
                else "client_error" if status < 500 else "server_error"
            )
            message = f"Request failed: {f'HTTP {status}' if status else 'no answer'} from {url}"
            expected.append((page["page_id"], stage, url, status, 500, cause, message))
    assert_same_rows(result, expected)


@pytest.mark.query("stream_fetch_alarm")
def test_fetch_alarm(result, data_dir):
    assert_same_rows(result, by_hand.fetch_alarms(data_dir))


@pytest.mark.query("daily_acquisition")
def test_daily_acquisition(result, data_dir):
    expected = []
    for key, page in by_hand.get_landed_downloads(data_dir).items():
        body = page["response"]["body"] or b""
        expected.append(
            (key, page["page_id"], len(body), hashlib.sha256(body).hexdigest())
        )
    assert_same_rows(result, expected)


@pytest.mark.query("page_to_ledger")
def test_page_to_ledger(result, data_dir):
    dates_by_record = defaultdict(list)
    for page in by_hand.get_landed_downloads(data_dir).values():
        for record in by_hand.CsvFile.parse(page["response"]["body"]).accepted():
            dates_by_record[record].append(page["fetched_at"].date())
    expected = [
        (*record, min(dates), len(dates)) for record, dates in dates_by_record.items()
    ]
    assert_same_rows(result, expected)


def test_only_newer_download_overwrites_daily_file(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    landing_dir = tmp_path / "landing"
    file_path = landing_dir / "raw" / PARTITION_PATH / "A_2024-09-09.csv"

    assert acquire(store, *make_download(spark, 1, b"first"), landing_dir, "raw") == 1
    assert (
        acquire(store, *make_download(spark, 2, b"\x00\xffsecond"), landing_dir, "raw")
        == 1
    )
    assert (
        acquire(store, *make_download(spark, 2, b"\x00\xffsecond"), landing_dir, "raw")
        == 0
    )
    assert acquire(store, *make_download(spark, 0, b"late"), landing_dir, "raw") == 0

    assert list(file_path.parent.iterdir()) == [file_path]
    assert file_path.read_bytes() == b"\x00\xffsecond"
    assert_same_rows(
        OUTCOMES.read(store).select("page_id", "status_code"),
        [(0, 200), (1, 200), (2, 200)],
    )


def test_prevents_path_traversal_via_file_stem(spark, tmp_path):
    landing_dir = tmp_path / "outer" / "landing"
    acquire(
        Store(spark, tmp_path / "store"),
        *make_download(spark, 1, b"x", stem="../../../../../escaped"),
        landing_dir,
    )
    (file_path,) = (tmp_path / "outer").rglob("*.csv")
    assert file_path.resolve().is_relative_to(landing_dir / "registry" / PARTITION_PATH)


def test_invalid_object_key_fails_only_affected_page(spark, tmp_path):
    stems = ["A", "é" * 150, "nul\0", "A_2024-09-09.csv/B"]
    downloads = [
        make_download(spark, page_id, b"x", stem) for page_id, stem in enumerate(stems)
    ]
    store = Store(spark, tmp_path / "store")
    input_dfs = (reduce(DataFrame.union, dfs) for dfs in zip(*downloads))
    assert acquire(store, *input_dfs, tmp_path / "landing") == 1
    failures_df = download_failures(store).select(
        "page_id", "stage", "status_code", "cause"
    )
    assert_same_rows(
        failures_df, [(page_id, "store", 500, "bad_key") for page_id in (1, 2, 3)]
    )


def test_streaming_ingest_tracks_landing_directory_changes(spark, tmp_path):
    ledger = Ledger(spark, tmp_path / "store")
    landing_dir = tmp_path / "landing"

    def run_ingest(target_ledger=ledger):
        start_folder_ingest(target_ledger, landing_dir).awaitTermination()

    acquire(ledger, *make_download(spark, 1, b"modele\nTB9\n"), landing_dir)
    acquire(ledger, *make_download(spark, 2, b"", stem="B"), landing_dir)
    with pytest.raises(Exception, match="LoadStopped"):
        run_ingest(FaultInjectingLedger(spark, tmp_path / "store"))
    run_ingest()
    acquire(ledger, *make_download(spark, 3, b"modele\nTB9\n"), landing_dir)
    (landing_dir / "registry" / PARTITION_PATH / "B_2024-09-09.csv").unlink()
    run_ingest()
    run_ingest()

    assert_same_rows(ledger.read(HISTORY).select("type_aircraft"), [("TB9",), ("TB9",)])
    presence_df = file_presence(ledger).selectExpr(
        "right(object_key, 16)", "deletions", "status"
    )
    assert_same_rows(
        presence_df,
        [("A_2024-09-09.csv", 0, "present"), ("B_2024-09-09.csv", 1, "gone")],
    )


def test_pipeline_resumes_after_failure_and_loads_each_file_once(spark, tmp_path):
    download = make_download(spark, 1, b"immatriculation,modele\nF-1,TB9\nF-2\n")
    with pytest.raises(LoadStopped):
        download_and_load(
            FaultInjectingLedger(spark, tmp_path / "store"),
            *download,
            tmp_path / "landing",
        )

    ledger = Ledger(spark, tmp_path / "store")
    assert download_and_load(ledger, *download, tmp_path / "landing")
    assert download_and_load(ledger, *download, tmp_path / "landing") is None

    assert_same_rows(
        ledger.read(HISTORY).select("registration", "type_aircraft"), [("F-1", "TB9")]
    )
    assert_same_rows(
        ledger.read(QUARANTINE).select("object_key", "reason", "line"),
        [
            (
                f"registry/{PARTITION_PATH}/A_2024-09-09.csv",
                "malformed: 1 fields, not 2",
                "F-2",
            )
        ],
    )
