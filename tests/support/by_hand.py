"""Row-by-row reference implementations, using standard library parsers, for jobs that can't be expressed in SQL."""

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin

from snapledger.register import SOURCE_COLUMNS
from tests.support.awkward import make_dated_key
from tests.support.tables import run_sql_definition, read_table_rows


def extract_hrefs(html):
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a" and dict(attributes).get("href"):
                hrefs.append(dict(attributes)["href"])

    AnchorParser().feed(html or "")
    return hrefs


def first_link(html):
    return next((href for href in extract_hrefs(html) if ".csv" in href), None)


def failed(request):
    return request["http_status"] is None or 400 <= request["http_status"] <= 599


def outcomes(data_dir):
    """Yield each listing page with its csv_url, response and status_code."""
    responses = sorted(
        read_table_rows(data_dir, "file_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    for page in read_table_rows(data_dir, "listing_pages"):
        link = None if failed(page) else first_link(page["html"])
        url = link and urljoin(page["base_url"], link)
        start, end = page["fetched_at"], page["fetched_at"] + dt.timedelta(minutes=2)
        response = next(
            (
                row
                for row in responses
                if row["url"] == url and start <= row["fetched_at"] <= end
            ),
            None,
        )
        if not failed(page) and not link:
            status = 404
        else:
            status = 200 if response and not failed(response) else 500
        yield page | {"csv_url": url, "response": response, "status_code": status}


def fetch_alarms(data_dir):
    counts_by_minute = defaultdict(Counter)
    for page in outcomes(data_dir):
        status = "page_failed" if failed(page) else page["status_code"]
        counts_by_minute[page["fetched_at"].replace(second=0, microsecond=0)][
            status
        ] += 1
    return [
        (minute, counts.total(), counts["page_failed"], counts[404], counts[500])
        for minute, counts in counts_by_minute.items()
        if counts[200] < counts.total()
    ]


def get_landed_downloads(data_dir):
    """Return the latest page with a successful download for each object key."""
    pages = sorted(
        outcomes(data_dir), key=lambda page: (page["fetched_at"], page["page_id"])
    )
    return {
        make_dated_key(page["stem"], page["fetched_at"].date()): page
        for page in pages
        if page["status_code"] == 200
    }


@dataclass
class CsvFile:
    encoding: str
    delimiter: str
    header: list[str]
    rows: list[list[str]]

    @classmethod
    def parse(cls, body):
        try:
            encoding, text = "UTF-8", (body or b"").decode("utf-8-sig")
        except UnicodeDecodeError:
            encoding, text = "ISO-8859-1", body.decode("latin-1")

        def parse_rows(delimiter):
            return [
                row
                for row in csv.reader(
                    io.StringIO(text, newline=""), delimiter=delimiter
                )
                if row
            ] or [[]]

        delimiter = ";" if ";" in "".join(parse_rows(",")[0]) else ","
        header, *rows = parse_rows(delimiter)
        return cls(
            encoding, delimiter, [name.strip(" ").lower() for name in header], rows
        )

    def well_formed(self):
        return [
            tuple(
                row[self.header.index(name)] or None if name in self.header else None
                for name in SOURCE_COLUMNS
            )
            for row in self.rows
            if len(row) == len(self.header)
        ]

    def accepted(self):
        valid_rows = (
            row
            for row in self.well_formed()
            if all(len((value or "").rstrip(" ")) <= 255 for value in row)
        )
        return [tuple(value and value[:255] for value in row) for row in valid_rows]


def iter_file_audits(data_dir):
    reconciled = run_sql_definition("arrival_reconciliation", data_dir)
    matched_versions = {
        row["version_id"] for row in reconciled if row["status"] == "matched"
    }
    for row in read_table_rows(data_dir, "landed_files"):
        if row["version_id"] in matched_versions and row["object_key"].endswith(".csv"):
            file = CsvFile.parse(row["body"])
            yield row["version_id"], row["object_key"], len(file.accepted()), len(
                file.rows
            ) - len(file.accepted())


def get_latest_csv_versions(data_dir):
    versions = sorted(
        read_table_rows(data_dir, "landed_files"),
        key=lambda row: (row["landed_at"], row["version_id"]),
    )
    return {
        row["object_key"]: row for row in versions if row["object_key"].endswith(".csv")
    }


def parse_partition_values(key):
    segments = key.split("/")[:-1]
    return tuple(
        next(
            (
                segment.removeprefix(prefix)
                for segment in segments
                if segment.startswith(prefix)
            ),
            None,
        )
        for prefix in ("year=", "month=", "day=")
    )


def parse_dated_key(key):
    """Return (stem, date) for a valid dated object key, or None otherwise."""
    match = re.search(r"/([^/]+)_(\d{4}-\d\d-\d\d)\.csv$", key)
    try:
        parts = match and (match[1], dt.date.fromisoformat(match[2]))
    except ValueError:
        return None
    return parts if parts and make_dated_key(*parts) == key else None
