"""Generators for small input tables with many ties, nulls, duplicates, boundary values and malformed records.

All names, addresses, pages and payloads here, including the corrupted ones, are synthetic test data.
"""

import csv
import datetime as dt
import io
import json
import random

from snapledger.functions.folders import folder_of
from snapledger.register import RECORD_COLUMNS, SOURCE_COLUMNS, STORED_NAMES

# U+FF21 sorts before U+1D400 by code point, but after it by UTF-16 code unit.
NAMES = [
    *[
        "Dupont Éloi",
        "DUPONT  Éloi ",
        "Eloi-Dupont",
        "Dupont Elois",
        "Dupond Elois",
        "Dupont Eloi Eloi",
    ],
    *[
        "Aéro Bail SA",
        "AERO BAIL S.A.",
        "Aero Bail SAS",
        "Ａ air",
        "\U0001d400 air",
        "aaa",
        "aaaa",
        "ab",
        "b",
    ],
    *["Straße", "&", " ", "", None, "NULL", "a|b", "o'hara \\"],
    *[
        f"Club {word}"
        for word in ["nord", "ouest", "volant", "des cimes", "du lac", "1914"]
    ],
]
ADDRESSES = [
    *[
        None,
        "",
        "1 rue Haute, 75001 Ville",
        'Lieu-dit "Bas"; BP 12345\n69002 Bourg',
        "123456 Loin",
        "\t 04100\r\nx\r",
    ],
    *[
        "x" * 255,
        "x" * 255 + "   ",
        "\U0001f6e9" * 255,
        "é" * 254 + "  ",
        "#1 \\",
        '"',
        "٧٥٠٠١",
    ],
]
OVERLENGTH_VALUES = ["x" * 256, "x" * 255 + "\t", " " * 255 + "x"]
SERIALS = [
    *[
        "1",
        "01",
        "+1",
        " 1\t",
        "-0",
        "2",
        "3",
        "SANS",
        "",
        None,
        "12.5",
        "1e3",
        "2147483647",
        "2147483648",
    ],
    *["-2147483648", "٤٢", "7\n", "0" * 30 + "5"],
]
VALUES = {
    "registration": [None, "", "F-A", "F-A ", "f-a", *(f"F-{i}" for i in range(24))],
    "manufacturer": ["Robin Aéro", "Robin Aéro", "ROBIN AERO", "Socata", "", None],
    "type_aircraft": ["DR 400", "DR 400", "dr-400/180", "TB9", "?", "", None],
    "serial_number": SERIALS,
    "home_airfield": ["Nord", "Sud", "Est", "nord", "", None],
    "owner_lessor": NAMES,
    "owner_address": ADDRESSES * 2 + OVERLENGTH_VALUES,
    "beneficiary": NAMES + [None] * 8,
    "beneficiary_address": [None, "", "2 quai Bas"] * 5 + OVERLENGTH_VALUES[:1],
    "creditor": [None, "", "Banque A", "banque a", "Aéro Bail SA"],
    "creditor_address": [None, "", "3 place Ronde"],
    "seizing_entity": [None, "", "", "", "Trésor"],
    "seizing_entity_address": ["", "", None],
}
EDGE_CASE_PARTITIONS = [
    *[
        ("2024", "Feb", "30"),
        ("2024", "09", "9"),
        ("2024", "SEP", "09"),
        ("2026", "Jan", "1"),
        ("26", "Jan", "01"),
    ],
    *[
        ("2026 ", "Jan", "01"),
        ("2026", "Jan", "01\n"),
        ("0000", "Jan", "01"),
        ("", "", ""),
        ("x", "Sep", "30"),
    ],
]
LINKS = [
    '<a href="a.csv">',
    "<A class=x HREF='../b/./a.csv?x=1&amp;y=2'>",
    "<a href=//other.example/a&#46;csv >",
    '<a href="help.html" href="a.csv"/>',
    '<a\ntitle="1 > 0" href = "/../../a.csv.zip#top">',
    '<a href="https://mirror.example/a.csv">',
]
DECOY_LINKS = [
    '<!-- <a href="old.csv"> -->',
    "<script>x = '<a href=\"script.csv\">'</script>",
    '<STYLE media=x>/* <a href="style.csv"> */</style>',
    '<area href="area.csv"><abbr href="abbr.csv"><base href="https://base.example/">',
    '<a data-href="data.csv">text.csv</a><a href><a href="">',
    '<a href="lost.csv" href="help.html"><a href="A.CSV">',
    "<img alt='<a href=\"alt.csv\">'> 1 < 2",
    '<a href="?page=2"><a href="#top"><a href="mailto:a@b.example"><a href=".."><a href="x/.">',
]
INVALID_PAYLOADS = [
    "",
    "ping",
    "null",
    "[]",
    "{}",
    '{"source": "aws.glue", "detail": ',
    '{"source": "aws.s3", "detail": "text"}',
]

# 02:00 to 03:00 on this date doesn't exist in the test session's time zone (DST gap).
BASE_TIMESTAMP = dt.datetime(2024, 3, 10, 1, 55)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    raw_rows = _generate_registry(rng)
    pages, responses = _generate_downloads(rng)
    files = _generate_landed_files(rng)
    return {
        "registry_raw": raw_rows,
        "load_requests": _generate_load_requests(rng, raw_rows),
        **_generate_stored_tables(rng, raw_rows),
        "listing_pages": pages,
        "file_responses": responses,
        "landed_files": files,
        "arrival_events": _generate_arrival_events(rng, files)
        + _generate_deletion_events(random.Random(seed), files),
        "job_events": _generate_job_events(rng),
        "run_metrics": _generate_run_metrics(rng),
        "party_pairs": _generate_party_pairs(rng),
        **_generate_archive(rng),
    }


def make_dated_key(stem, date):
    return (
        "registry/year={year}/month={month}/day={day}/".format(**folder_of(date))
        + f"{stem}_{date}.csv"
    )


def _record(rng):
    return {name: rng.choice(VALUES[name]) for name in RECORD_COLUMNS}


def _generate_registry(rng):
    """Generate more than 63 snapshots so that a record's presence bitmap spans multiple machine words."""
    dates = {
        dt.date(2023, 8, 1) + dt.timedelta(days) for days in rng.sample(range(520), 68)
    }
    partitions = [
        tuple(folder_of(date).values())
        for date in sorted(dates | {dt.date(2023, 9, 30), dt.date(2024, 9, 30)})
    ]
    records = [_record(rng) for _ in range(30)] + [dict.fromkeys(RECORD_COLUMNS)]
    for i, record in enumerate(records[:12]):
        record.update(
            manufacturer="Socata", type_aircraft="TB9", serial_number=str(i % 9)
        )
    rows = []
    for year, month, day in partitions + EDGE_CASE_PARTITIONS:
        for name in [*rng.choices(RECORD_COLUMNS, k=8), "owner_lessor"]:
            rng.choice(records[:-1])[name] = rng.choice(VALUES[name])
        snapshot = rng.sample(records, rng.choice([3, 24, 29, 31, 31, 31]))
        near_duplicate = rng.choice(snapshot) | {"owner_lessor": rng.choice(NAMES)}
        for record in [*snapshot, *rng.choices(snapshot, k=2), near_duplicate]:
            values = {source: record[stored] for source, stored in STORED_NAMES.items()}
            rows.append(values | {"year": year, "month": month, "day": day})
    rng.shuffle(rows)
    return rows


def _generate_load_requests(rng, raw_rows):
    partitions = sorted({(row["year"], row["month"], row["day"]) for row in raw_rows})
    times = [
        dt.datetime(2023, 12, 1),
        dt.datetime(2024, 5, 1),
        dt.datetime(2024, 5, 1, 0, 0, 0, 1),
        BASE_TIMESTAMP,
    ]
    requested_partitions = [
        *rng.choices(partitions, k=25),
        EDGE_CASE_PARTITIONS[0],
        ("2031", "Jan", "01"),
    ]
    requests = [
        (50 - 3 * i, rng.choice(times), *partition)
        for i, partition in enumerate(requested_partitions)
    ]
    return requests + requests[:4]


def _generate_stored_tables(rng, raw_rows):
    records = [
        tuple(row[name] for name in SOURCE_COLUMNS) for row in rng.sample(raw_rows, 24)
    ] + [(None,) * len(RECORD_COLUMNS)]
    day = dt.datetime(2023, 9, 28)
    times = [day + dt.timedelta(hours=hours) for hours in (-48, -1, 0, 9, 24, 30, 31)]
    times.append(day + dt.timedelta(days=1, microseconds=-1))
    loads = [rng.choices(records[2:], k=20) for _ in range(4)]
    loads += [loads[0][::-1], loads[0], loads[0][1:], loads[1] + loads[1][:1] * 2]
    history = [(time, *record) for time, load in zip(times, loads) for record in load]
    first_seen = [
        (rng.choice(times[:4]), *record) for record in rng.choices(records, k=36)
    ]
    return {
        "stored_history": [(7 * i - 20, *row) for i, row in enumerate(history)],
        "stored_first_seen": [(900 - i, *row) for i, row in enumerate(first_seen)],
    }


def _generate_csv_body(rng):
    if rng.random() < 0.15:
        return rng.choice(
            [
                b"",
                b"\r\n\n",
                b"\xef\xbb\xbf",
                b"<html>a;b</html>",
                b"immatriculation\n",
                b'""\n \n""\n',
            ]
        )
    header = rng.sample(SOURCE_COLUMNS, rng.choice([1, 12, 13, 13]))
    header += rng.choice([[], ["ÉTAT"], ["modele", ""], ["a\nb"]])
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, delimiter=rng.choice(",;"), lineterminator=line_end, quoting=quoting
    )
    buffer.write(rng.choice(["", line_end]))
    writer.writerow([rng.choice([name, f" {name.upper()} "]) for name in header])
    for _ in range(rng.randrange(6)):
        record = _record(random.Random(rng.randrange(12)))
        fields = [record.get(STORED_NAMES.get(name), "extra") for name in header]
        writer.writerow(
            rng.choice(
                [fields] * 6 + [fields[1:], fields * 2]
                if len(header) > 1
                else [["F-1"]]
            )
        )
        buffer.write(rng.choice(["", "", line_end]))
    body = (
        buffer.getvalue()
        if rng.random() < 0.8
        else buffer.getvalue().removesuffix(line_end)
    )
    return body.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")


def _generate_downloads(rng):
    base_url = "https://register.example/list/"
    urls = [
        f"{base_url}a.csv",
        "https://register.example/b/a.csv?x=1&y=2",
        "https://other.example/a.csv",
    ]
    urls += ["https://register.example/a.csv.zip#top", "https://mirror.example/a.csv"]
    statuses = [200] * 8 + [304, 399, 400, 404, 599, 600, None]
    delays = [-1e-6, 0, 0, 0.25, 1, 60, 120, 120.000001]
    pages, responses = [], []
    for page_id in range(120):
        fetched_at = BASE_TIMESTAMP + dt.timedelta(
            days=rng.randrange(9),
            seconds=rng.choice([0, 0.5, 59.999999, 200, 290, 2000]),
        )
        markup = rng.sample(DECOY_LINKS, 3) + rng.sample(
            LINKS, rng.choice([0, 1, 1, 2])
        )
        rng.shuffle(markup)
        html = None if rng.random() < 0.05 else "<p>".join(markup)
        stem = rng.choice(["A", "A", "a", "_B c%20:é[*]", "x/../y", ""])
        pages.append(
            (
                page_id,
                f"{base_url}page.html",
                html,
                rng.choice(statuses),
                base_url,
                stem,
                fetched_at,
            )
        )
        body = None if rng.random() < 0.1 else _generate_csv_body(rng)
        responded_at = fetched_at + dt.timedelta(seconds=rng.choice(delays))
        responses.append(
            (500 - page_id, rng.choice(urls), rng.choice(statuses), body, responded_at)
        )
    return pages, responses


def _generate_landed_files(rng):
    dates = [dt.date(2024, 2, 25) + dt.timedelta(days) for days in range(9)]
    keys = [
        make_dated_key(stem, date)
        for stem in ["A", "a", "_B c%", "C_1"]
        for date in dates
    ]
    keys = rng.sample(keys, 26) + [
        make_dated_key("A", dt.date(2024, 3, 9)) + ".tmp",
        make_dated_key("", dt.date(2024, 3, 9)),
        make_dated_key("x/y", dt.date(2024, 3, 9)),
        "registry/year=2024/month=Feb/day=30/A_2024-02-30.csv",
        "registry/year=2024/month=Mar/day=08/A_2024-03-09.csv",
        "registry/year=2024/month=03/day=09/A_2024-03-09.csv",
        "leap_year=1/year=/year=2/day=1.csv",
        "A.csv",
        "A.CSV",
    ]
    stale_body = _generate_csv_body(random.Random(3))
    return [
        (
            f"v{rng.randrange(100)}-{i}",
            key,
            BASE_TIMESTAMP + dt.timedelta(days=rng.randrange(3)),
            body,
        )
        for i, key in enumerate(keys + rng.choices(keys, k=25))
        for body in [
            rng.choice(
                [
                    stale_body,
                    stale_body,
                    b"",
                    _generate_csv_body(rng),
                    _generate_csv_body(rng),
                    _generate_csv_body(rng),
                ]
            )
        ]
    ]


def _generate_deliveries(rng, events):
    payloads = list(INVALID_PAYLOADS)
    for event in events + rng.choices(events, k=len(events) // 5):
        sampled_fields = {
            name: value for name, value in event.items() if rng.random() > 0.02
        }
        text = json.dumps(sampled_fields, indent=rng.choice([None, 1]))
        corrupted = [
            text[:-1],
            f"{text} x",
            f"[{text}]",
            text.replace('"', "'"),
            text * 2,
        ]
        payloads.append(rng.choice([text] * 25 + corrupted))
    rng.shuffle(payloads)
    return [
        (i, BASE_TIMESTAMP + dt.timedelta(seconds=rng.uniform(-9, 9e4)), text)
        for i, text in enumerate(payloads)
    ]


def _generate_arrival_events(rng, files):
    object_versions = [(version, key) for version, key, *_ in rng.sample(files, 50)]
    object_versions += [
        ("unknown", files[0][1]),
        (files[0][0], "other.csv"),
        (None, files[0][1]),
    ]
    events = [
        {
            "source": rng.choice(["aws.s3"] * 15 + ["aws.S3"]),
            "detail-type": rng.choice(["Object Created"] * 15 + ["Object Deleted"]),
            "detail": {
                "bucket": {"name": rng.choice(["register-landing"] * 15 + ["other"])},
                "object": {"key": key, "version-id": version},
            },
        }
        for version, key in object_versions
    ]
    return _generate_deliveries(rng, events)


def _generate_deletion_events(rng, files):
    times = [
        f"{BASE_TIMESTAMP + dt.timedelta(days=days):%FT%T}Z" for days in (-1, 0, 1, 2)
    ] + ["2024-12-10 00:01:02", None]
    events = [
        {
            "source": "aws.s3",
            "detail-type": "Object Deleted",
            "time": rng.choice(times),
            "detail": {
                "bucket": {"name": rng.choice(["register-landing"] * 9 + ["other"])},
                "object": {"key": key},
            },
        }
        for key in rng.choices(
            [key for _, key, *_ in files[::2]] + ["never.csv", None] * 3, k=50
        )
    ]
    return [
        (1000 + delivery_id, *delivery)
        for delivery_id, *delivery in _generate_deliveries(rng, events)
    ]


def _generate_job_events(rng):
    event_states = [
        ("Glue Crawler State Change", state)
        for state in ["Succeeded", "Succeeded", "Failed"]
    ]
    event_states += [("Glue Job Run Status", "RUNNING")]
    event_states += [
        ("Glue Job State Change", state)
        for state in ["SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED", "failed"]
    ]
    events = []
    for _ in range(500):
        detail_type, state = rng.choice(event_states)
        time = BASE_TIMESTAMP + dt.timedelta(
            seconds=90 * rng.randrange(12) + rng.randrange(2)
        )
        detail = {
            "jobName": rng.choice(["load"] * 8 + ["{job} %s", None]),
            "jobRunId": rng.choice([f"run{rng.randrange(70)}"] * 15 + [None]),
            "glueCatalogId": rng.choice(["1", None]),
            "state": state,
            "errorMessage": rng.choice(
                [
                    None,
                    "",
                    "\nlate",
                    'Row 12 of 3.5 "é"\r\n at 7',
                    'Row 9 of 44.1 "é"\r',
                    "٣",
                ]
            ),
        }
        events.append(
            {
                "source": "aws.glue",
                "detail-type": detail_type,
                "account": rng.choice("112"),
                "region": rng.choice(["north", "south"]),
                "time": rng.choice(
                    [f"{time.isoformat()}Z"] * 25
                    + [str(time), "2024-02-30T00:00:00Z", None]
                ),
                "detail": detail,
            }
        )
    return _generate_deliveries(rng, events)


def _generate_run_metrics(rng):
    rows = [
        (
            BASE_TIMESTAMP
            + dt.timedelta(
                rng.randrange(2),
                minutes=rng.randrange(70),
                microseconds=rng.choice([0, -1, 5e6]),
            ),
            rng.choice([0, 1, 1, 3, -1, None]),
            rng.choice(["fetch", "fetch", "Fetch", ""]),
            rng.choice([rng.uniform(0, 130_000)] * 6 + [120_000.0, float("nan"), None]),
        )
        for _ in range(600)
    ]
    return rows + rows[:20]


def _generate_party_pairs(rng):
    names = [name for name in NAMES if name is not None]
    times = [None, dt.datetime(2024, 9, 30, 23, 59, 59), dt.datetime(2024, 10, 1)]
    pairs = []
    for pair_id in range(80):
        name_a = rng.choice(names)
        name_b = rng.choice(names)
        is_match = pair_id % 2
        label = rng.choice([is_match] * 6 + [2, None])
        name_b = name_a.upper() if is_match else name_b
        pairs.append(
            (
                pair_id,
                name_a,
                rng.choice(ADDRESSES),
                name_b,
                rng.choice(ADDRESSES),
                label,
                rng.choice(times),
            )
        )
    return pairs


def _generate_archive(rng):
    times = [BASE_TIMESTAMP + dt.timedelta(minutes=20 * step) for step in range(12)]
    loads = [(i, rng.choice(times[2:-1])) for i in range(9)] + [
        (9, BASE_TIMESTAMP - dt.timedelta(days=1))
    ]
    records = [tuple(_record(rng).values()) for _ in range(12)] + [
        (None,) * len(RECORD_COLUMNS)
    ]
    runs = [
        (
            i,
            *rng.choice(records),
            *rng.choices([*times, None], k=2),
            1,
            rng.choice([1, 1, 1, 2, 3, 0, -1, None]),
        )
        for i in range(70)
    ]
    return {"archived_loads": loads + loads[:3], "archived_runs": runs}
