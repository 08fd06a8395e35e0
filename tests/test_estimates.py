"""Test sketch-based estimates against exact results."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest

from snapledger.register import PARTY_ROLES, SOURCE_COLUMNS, STORED_NAMES
from snapledger.reports import estimates
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table
from snapledger.views import select_records
from tests.support.tables import collect_dicts, read_table_rows


def group_records_by_date(spark, data_dir):
    records_by_date = defaultdict(list)
    for date, *record in (
        row.values()
        for row in collect_dicts(
            select_records(read_table(spark, data_dir, "registry_raw"))
        )
    ):
        records_by_date[date].append(tuple(record))
    return dict(sorted(records_by_date.items()))


def make_numbered_snapshot(spark, day, id_range, num_partitions):
    """Build a snapshot of sequential IDs, for testing cardinalities far above sketch capacity."""
    column_exprs = (f"string(id) AS {name}" for name in SOURCE_COLUMNS)
    return spark.range(*id_range, 1, num_partitions).selectExpr(
        *column_exprs, "'2024' AS year", "'Jan' AS month", f"'0{day}' AS day"
    )


@pytest.mark.query("approx_record_growth")
def test_record_growth(spark, result, data_dir):
    estimates_by_date = {row["snapshot_date"]: row for row in result}
    seen = set()
    for date, rows in group_records_by_date(spark, data_dir).items():
        seen.update(rows)
        row = estimates_by_date.pop(date)
        assert row["row_count"] == len(rows)
        assert row["distinct_records"] == pytest.approx(len(set(rows)), rel=0.05, abs=3)
        assert row["cumulative_records"] == pytest.approx(len(seen), rel=0.05, abs=3)
    assert not estimates_by_date


def test_record_growth_updates_incrementally(spark, tmp_path):
    store = Store(spark, tmp_path)
    estimates.summarize_snapshots(
        store, make_numbered_snapshot(spark, 1, (0, 60_000), 2)
    )
    estimates.summarize_snapshots(
        store, make_numbered_snapshot(spark, 2, (40_000, 100_000), 3)
    )
    cumulative_counts = [
        row["cumulative_records"]
        for row in collect_dicts(
            estimates.estimate_record_growth(store).orderBy("snapshot_date")
        )
    ]
    assert cumulative_counts == pytest.approx([60_000, 100_000], rel=0.05)


@pytest.mark.query("approx_snapshot_overlap")
def test_snapshot_overlap(spark, result, data_dir):
    record_sets = {
        date: set(rows) for date, rows in group_records_by_date(spark, data_dir).items()
    }
    expected = {
        (a, b): len(record_sets[a] & record_sets[b])
        / len(record_sets[a] | record_sets[b])
        for a, b in itertools.combinations(record_sets, 2)
    }
    actual = result
    assert {
        (row["date_a"], row["date_b"]): row["similarity"] for row in actual
    } == pytest.approx(expected, abs=0.05)


def test_large_identical_snapshots_fully_overlap_regardless_of_partitioning(spark):
    raw_df = (
        make_numbered_snapshot(spark, 1, (0, 60_000), 1)
        .union(make_numbered_snapshot(spark, 2, (0, 60_000), 7))
        .union(make_numbered_snapshot(spark, 3, (20_000, 80_000), 2))
    )
    overlaps = collect_dicts(estimates.estimate_snapshot_overlap(raw_df))
    actual = {
        (row["date_a"].day, row["date_b"].day): row["similarity"] for row in overlaps
    }
    assert actual == {
        (1, 2): 1.0,
        (1, 3): pytest.approx(0.5, abs=0.05),
        (2, 3): pytest.approx(0.5, abs=0.05),
    }


@pytest.mark.query("approx_frequent_parties")
def test_frequent_parties(result, data_dir):
    actual = result
    rows = [
        {STORED_NAMES[name]: row[name] for name in SOURCE_COLUMNS}
        for row in read_table_rows(data_dir, "registry_raw")
    ]
    for role, (column, _) in PARTY_ROLES.items():
        counts = Counter(row[column] for row in rows if row[column])
        estimates_by_party = {
            row["party"]: row for row in actual if row["role"] == role
        }
        assert {
            party for party, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(estimates_by_party)
        for party, row in estimates_by_party.items():
            assert row["role_rows"] == counts.total()
            assert (
                counts[party]
                >= 0.005 * counts.total()
                >= abs(row["estimated_rows"] - counts[party])
            )


def test_finds_frequent_party_in_high_cardinality_data(spark):
    owner_expr = "CASE WHEN modele % 100 = 0 THEN 'frequent' WHEN modele % 250 = 1 THEN 'rare' ELSE modele END"
    raw_df = make_numbered_snapshot(spark, 1, (0, 200_000), 8).selectExpr(
        "* EXCEPT (proprietaire)", f"{owner_expr} AS proprietaire"
    )
    (actual,) = collect_dicts(estimates.find_frequent_parties(raw_df))
    assert (actual["party"], actual["estimated_rows"]) == (
        "frequent",
        pytest.approx(2000, abs=1000),
    )


@pytest.mark.query("approx_duration_quantiles")
def test_duration_quantiles(result, data_dir):
    durations_by_date: dict[dt.date, list[float]] = defaultdict(list)
    for row in read_table_rows(data_dir, "run_metrics"):
        if row["duration_ms"] is not None and not math.isnan(row["duration_ms"]):
            durations_by_date[row["ts"].date()].append(row["duration_ms"])
    for row in result:
        durations = sorted(durations_by_date.pop(row["run_date"]))
        assert (row["calls"], row["at_limit"]) == (
            len(durations),
            sum(value >= 120_000 for value in durations),
        )
        for column, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            ranks = (
                rank for rank, value in enumerate(durations, 1) if value == row[column]
            )
            assert min(
                abs(rank - quantile * len(durations)) for rank in ranks
            ) <= 1 + 0.01 * len(durations)
    assert not durations_by_date
