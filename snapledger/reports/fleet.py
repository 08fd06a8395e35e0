"""Fleet reports on aircraft types, home airfields and registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from snapledger.functions.columns import sql_column_list
from snapledger.operators.graphs import with_components
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.presence import (
    count_distinct_per_snapshot,
    build_presence_bitmaps,
)
from snapledger.operators.snapshots import Calendar, latest_snapshot
from snapledger.register import AIRFRAME_COLUMNS
from snapledger.session import materialize
from snapledger.sources.tables import read_table
from snapledger.views import select_aircraft_entries


def fleet_rollup(raw: DataFrame) -> DataFrame:
    """Count distinct aircraft and owners per snapshot at the model, manufacturer and fleet levels."""
    calendar = Calendar.of(raw)
    group_keys = ["level", "manufacturer", "type_aircraft"]
    rollup_expr = "stack(3, 'model', manufacturer, type_aircraft, 'manufacturer', manufacturer, NULL, 'total', NULL, NULL)"
    bitmaps = build_presence_bitmaps(
        select_aircraft_entries(raw),
        calendar,
        ["registration", "owner_lessor", "manufacturer", "type_aircraft"],
    ).selectExpr(
        "* EXCEPT (manufacturer, type_aircraft)",
        f"{rollup_expr} AS ({sql_column_list(group_keys)})",
    )
    count_columns = {"aircraft": "registration", "owners": "owner_lessor"}
    counts = materialize(
        count_distinct_per_snapshot(bitmaps, calendar, group_keys, **count_columns)
    )
    # Small enough to broadcast: one row per snapshot date.
    totals = counts.filter("level = 'total'").selectExpr(
        "snapshot_date", "aircraft AS fleet"
    )
    return counts.join(broadcast(totals), "snapshot_date").selectExpr(
        "* EXCEPT (fleet)", "aircraft / fleet AS share"
    )


def airfield_top_types(raw: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most common aircraft types at each airfield in the latest snapshot."""
    group_keys = ["home_airfield", "manufacturer", "type_aircraft"]
    entries = select_aircraft_entries(latest_snapshot(raw)).dropna(subset=group_keys)
    totals = entries.groupBy("home_airfield").agg(
        expr("count(DISTINCT registration) AS airfield_aircraft")
    )
    rank_window = (
        "PARTITION BY home_airfield ORDER BY aircraft DESC, manufacturer, type_aircraft"
    )
    return (
        entries.groupBy(*group_keys)
        .agg(expr("count(DISTINCT registration) AS aircraft"))
        .selectExpr(f"row_number() OVER ({rank_window}) AS place", "*")
        .filter(f"place <= {top_n}")
        .join(totals, "home_airfield")
    )


def airfield_moves(raw: DataFrame) -> DataFrame:
    """Count home airfield changes per route, skipping snapshots where an aircraft has no airfield or several."""
    route_window = "PARTITION BY least(from_airfield, to_airfield), greatest(from_airfield, to_airfield)"
    return (
        select_aircraft_entries(raw)
        .filter("home_airfield IS NOT NULL")
        .groupBy("registration", "snapshot_date")
        .agg(
            expr("min(home_airfield) AS to_airfield"),
            expr("max(home_airfield) AS other_airfield"),
        )
        .filter("to_airfield = other_airfield")
        .selectExpr(
            "*",
            "lag(to_airfield) OVER (PARTITION BY registration ORDER BY snapshot_date) AS from_airfield",
        )
        .filter("from_airfield != to_airfield")
        .groupBy("from_airfield", "to_airfield")
        .agg(
            expr("count(*) AS moves"),
            expr("count(DISTINCT registration) AS aircraft"),
            expr("max(snapshot_date) AS last_date"),
        )
        .selectExpr(
            "* EXCEPT (last_date)",
            f"2 * moves - sum(moves) OVER ({route_window}) AS net_moves",
            "last_date",
        )
    )


def find_reregistered_airframes(raw: DataFrame) -> DataFrame:
    """Find consecutive registrations of an airframe where the old one ended before the new one began.

    Such registrations have different start dates, so the old one sorts last among those sharing its start date and the
    new one sorts first on the next start date. Windowing over dates instead of registrations avoids the data skew
    caused by placeholder serials with very many registrations.
    """
    ownership_ranges = materialize(
        select_aircraft_entries(raw)
        .dropna(subset=list(AIRFRAME_COLUMNS))
        .groupBy(*AIRFRAME_COLUMNS, "registration", "owner_lessor")
        .agg(
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
        )
    )
    reregistrations = materialize(
        ownership_ranges.groupBy(*AIRFRAME_COLUMNS, "registration")
        .agg(expr("min(first_date) AS first_date"), expr("max(last_date) AS last_date"))
        .groupBy(*AIRFRAME_COLUMNS, "first_date")
        .agg(
            expr("min(registration) AS first_mark"),
            expr("max(struct(registration, last_date)) AS last_mark"),
        )
        .selectExpr(
            "*",
            f"lag(last_mark) OVER (PARTITION BY {sql_column_list(AIRFRAME_COLUMNS)} ORDER BY first_date) AS old",
        )
        .filter("old.last_date < first_date")
        .selectExpr(
            *AIRFRAME_COLUMNS,
            "old.registration AS old_registration",
            "first_mark AS new_registration",
            "old.last_date AS old_last_date",
            "first_date AS new_first_date",
        )
    )
    old_join_keys = [*AIRFRAME_COLUMNS, "old_registration", "old_last_date"]
    new_join_keys = [*AIRFRAME_COLUMNS, "new_registration", "new_first_date"]
    last_owners = ownership_ranges.withColumnsRenamed(
        {"registration": "old_registration", "last_date": "old_last_date"}
    )
    first_owners = ownership_ranges.withColumnsRenamed(
        {"registration": "new_registration", "first_date": "new_first_date"}
    )
    same_owner_matches = (
        reregistrations.join(last_owners, old_join_keys)
        .join(first_owners, [*new_join_keys, "owner_lessor"], "left_semi")
        .selectExpr(*old_join_keys, "true AS same_owner")
        .distinct()
    )
    return reregistrations.join(same_owner_matches, old_join_keys, "left").selectExpr(
        *reregistrations.columns, "same_owner IS TRUE AS same_owner"
    )


def airframe_lineage(raw: DataFrame) -> DataFrame:
    """Assign each registration a lineage: its connected component of registrations linked by shared airframes.

    An airframe with multiple registrations in one snapshot is assumed to have a placeholder serial and adds no edges.
    """
    bitmaps = materialize(
        build_presence_bitmaps(
            select_aircraft_entries(raw),
            Calendar.of(raw),
            ["registration", *AIRFRAME_COLUMNS],
        )
    )
    has_overlap = expr("sum(bit_count(held)) > bit_count(bit_or(held)) AS overlap")
    edges = (
        with_group_aggregates(
            bitmaps.dropna(), [*AIRFRAME_COLUMNS, "word"], ["registration"], has_overlap
        )
        .groupBy(*AIRFRAME_COLUMNS)
        # Only non-overlapping registrations are collected, so the set size is bounded by the number of snapshots.
        .agg(
            expr("collect_set(if(overlap, NULL, registration)) AS marks"),
            expr("bool_or(overlap) AS filler"),
        )
        .filter("NOT filler")
        .selectExpr("array_min(marks) AS source", "explode(marks) AS target")
    )
    lineages = with_components(
        bitmaps.select("registration").distinct(), "registration", edges
    )
    return lineages.selectExpr(
        "registration", "component AS lineage", "component_rows AS marks"
    )


def fleet_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet counts over time by manufacturer and model, with subtotals and shares."""
    return fleet_rollup(read_table(spark, data_dir, "registry_raw"))


def airfield_top_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common aircraft types at each airfield in the latest snapshot."""
    return airfield_top_types(read_table(spark, data_dir, "registry_raw"))


def airfield_moves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft moves between airfields, with the net flow on each route."""
    return airfield_moves(read_table(spark, data_dir, "registry_raw"))


def reregistered_airframes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return re-registered airframes and whether each kept at least one owner."""
    return find_reregistered_airframes(read_table(spark, data_dir, "registry_raw"))


def airframe_lineage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations grouped into lineages by shared airframes."""
    return airframe_lineage(read_table(spark, data_dir, "registry_raw"))
