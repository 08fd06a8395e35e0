"""Tests for the change log, field validity intervals and pruning of constant values."""

import datetime as dt
import random

from snapledger.operators.groups import keep_varying_values
from snapledger.reports.changes import (
    encumbrance_periods,
    field_changes,
    field_changes_query,
)
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    make_raw_row,
    write_tables,
)

# More snapshots than fit in a single word of the presence bitmap.
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(offset) for offset in range(70)]


def test_keeps_only_values_that_vary_within_group(spark):
    groups = {
        "single": [("x", "y")],
        "copies": [("x", None), ("x", None)],
        "differs": [("x", "y"), ("x", "z")],
        "null and empty": [(None, None), ("", None)],
    }
    rows = [
        (key, *values, position)
        for key, group in groups.items()
        for position, values in enumerate(group)
    ]
    assert_same_rows(
        keep_varying_values(
            make_df(spark, "key string, a string, b string, place int", rows),
            ["key"],
            ["a", "b"],
        ),
        [
            ("differs", None, "y", 0),
            ("differs", None, "z", 1),
            ("null and empty", None, None, 0),
            ("null and empty", "", None, 1),
        ],
    )


def test_skips_intervals_for_constant_fields(spark):
    rows = [
        make_raw_row(day, registration="F-STILL", manufacturer="M", owner_lessor="A")
        for day in DAYS[:2]
    ]
    rows += [
        make_raw_row(day, registration="F-SOLD", manufacturer="M", owner_lessor=owner)
        for day, owner in zip(DAYS, "AB")
    ]
    changes_df = field_changes(make_df(spark, "registry_raw", rows))
    assert_same_rows(
        changes_df, [("F-SOLD", DAYS[1], "proprietaire", DAYS[0], ["A"], ["B"])]
    )
    intervals_df = spark.read.parquet(*changes_df.inputFiles())
    assert_same_rows(
        intervals_df.select("registration", "value"), [("F-SOLD", "A"), ("F-SOLD", "B")]
    )


def test_open_interval_extends_to_aircraft_last_seen_date(spark):
    rows = [
        make_raw_row(day, registration="F-STAYS", creditor="C") for day in DAYS[:4]
    ] * 2
    rows += [
        make_raw_row(day, registration="F-LEAVES", creditor="C") for day in DAYS[:2]
    ]
    rows += [
        make_raw_row(day, registration="F-RETURNS", creditor="C")
        for day in (DAYS[0], DAYS[3])
    ]
    rows += [
        make_raw_row(DAYS[0], registration="F-FREED", creditor="C"),
        make_raw_row(DAYS[3], registration="F-FREED"),
    ]
    rows += [
        make_raw_row(DAYS[3], registration=registration, creditor="C")
        for registration in ("F-NEW", "", None)
    ]
    assert_same_rows(
        encumbrance_periods(make_df(spark, "registry_raw", rows)).drop("kind", "party"),
        [
            ("F-STAYS", DAYS[0], DAYS[3], None, 3),
            ("F-LEAVES", DAYS[0], DAYS[1], None, 1),
            ("F-RETURNS", DAYS[0], DAYS[3], None, 3),
            ("F-FREED", DAYS[0], DAYS[0], DAYS[3], 0),
            ("F-NEW", DAYS[3], DAYS[3], None, 0),
        ],
    )


def test_change_log_handles_gaps_missing_values_and_duplicates(spark, tmp_path):
    rng, rows = random.Random(6), []
    for registration in [None, "", *(f"F-{i}" for i in range(60))]:
        fields = ("manufacturer", "owner_lessor", "creditor")
        value_pools = {
            field: rng.sample([None, "", "a", "b"], rng.choice([1, 1, 2, 4]))
            for field in fields
        }
        for day in rng.sample(DAYS, rng.choice([1, 2, 30, 70])):
            for _ in range(rng.randint(1, 2)):
                values = {
                    field: rng.choice(pool) for field, pool in value_pools.items()
                }
                rows += [
                    make_raw_row(day, registration=registration, **values)
                ] * rng.randint(1, 2)
    data_dir = write_tables(tmp_path, registry_raw=rows)
    expected = run_sql_definition("field_changes", data_dir)
    assert expected
    assert_same_rows(field_changes_query(spark, data_dir), expected)
