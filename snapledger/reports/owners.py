"""Reports on aircraft ownership and financing, owner location and ownership duration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, coalesce, expr, lit, product, substring

from snapledger.functions.text import postcode
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.presence import (
    count_distinct_per_snapshot,
    build_presence_bitmaps,
)
from snapledger.operators.snapshots import (
    Calendar,
    latest_snapshot,
    count_rows_per_snapshot,
)
from snapledger.session import materialize
from snapledger.sources.tables import read_table
from snapledger.views import select_aircraft_entries


def owner_fleets(raw_df: DataFrame) -> DataFrame:
    """Rank owners in the latest snapshot by fleet size, counting co-owned, leased, mortgaged and seized aircraft."""
    encumbrance_columns = {
        "leased": "beneficiary",
        "mortgaged": "creditor",
        "seized": "seizing_entity",
    }
    holdings_df = (
        select_aircraft_entries(latest_snapshot(raw_df))
        .filter("owner_lessor IS NOT NULL")
        .groupBy("registration", expr("owner_lessor AS owner"))
        .agg(
            *(
                expr(f"count({column}) > 0 AS {name}")
                for name, column in encumbrance_columns.items()
            )
        )
    )
    fleets_df = materialize(
        with_group_aggregates(
            holdings_df, ["registration"], ["owner"], expr("count(*) > 1 AS co_owned")
        )
        .groupBy("owner")
        .agg(
            expr("count(*) AS aircraft"),
            *(
                expr(f"count_if({name}) AS {name}")
                for name in ["co_owned", *encumbrance_columns]
            ),
        )
    )
    # Rank fleet sizes, not owners, to keep the window small: n holdings give fewer than sqrt(2n) distinct sizes.
    ranks_df = (
        fleets_df.groupBy("aircraft")
        .agg(expr("count(*) AS owners"))
        .selectExpr(
            "aircraft",
            "1 + sum(owners) OVER (ORDER BY aircraft DESC) - owners AS fleet_rank",
        )
    )
    return fleets_df.join(broadcast(ranks_df), "aircraft").select(
        *fleets_df.columns, "fleet_rank"
    )


def creditor_exposure(raw_df: DataFrame) -> DataFrame:
    """Return aircraft, seized aircraft and debtor counts and the top debtor's share per snapshot and creditor."""
    group_keys = ["snapshot_date", "creditor"]
    encumbered_df = materialize(
        select_aircraft_entries(raw_df)
        .filter("creditor IS NOT NULL OR seizing_entity IS NOT NULL")
        .groupBy(*group_keys, "registration", "owner_lessor")
        .agg(expr("count(seizing_entity) > 0 AS seizure_here"))
    )
    under_seizure = expr("bool_or(seizure_here) AS under_seizure")
    collateral_df = (
        with_group_aggregates(
            encumbered_df,
            ["snapshot_date", "registration"],
            ["creditor", "owner_lessor"],
            under_seizure,
        )
        .filter("creditor IS NOT NULL")
        .select(*group_keys, "registration", "under_seizure")
        .distinct()
        .groupBy(*group_keys)
        .agg(expr("count(*) AS aircraft"), expr("count_if(under_seizure) AS seized"))
    )
    debtors_df = (
        encumbered_df.filter("creditor IS NOT NULL AND owner_lessor IS NOT NULL")
        .groupBy(*group_keys, "owner_lessor")
        .agg(expr("count(*) AS financed"))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS debtors"),
            expr("min(struct(-financed AS rank, owner_lessor, financed)) AS top"),
        )
    )
    return collateral_df.join(debtors_df, group_keys, "left").selectExpr(
        *collateral_df.columns,
        "coalesce(debtors, 0) AS debtors",
        "top.owner_lessor AS top_debtor",
        "top.financed / aircraft AS top_share",
    )


def owners_by_department(raw_df: DataFrame) -> DataFrame:
    """Count distinct owners and aircraft per snapshot and postal department of the owner's address."""
    calendar = Calendar.of(raw_df)
    owned_df = select_aircraft_entries(raw_df).filter("owner_lessor IS NOT NULL")
    presence_df = build_presence_bitmaps(
        owned_df, calendar, ["registration", "owner_lessor", "owner_address"]
    ).withColumn(
        "department",
        coalesce(substring(postcode("owner_address"), 1, 2), lit("unknown")),
    )
    return count_distinct_per_snapshot(
        presence_df,
        calendar,
        ["department"],
        owners="owner_lessor",
        aircraft="registration",
    )


def ownership_survival(raw_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for aircraft ownership duration.

    A holding starts at its first snapshot and ends at the snapshot after its last. Holdings in the latest snapshot are
    right-censored and count as at risk for their observed duration.
    """
    # Both `next_snapshot_df` and `durations_df` have at most one row per calendar day.
    next_snapshot_df = count_rows_per_snapshot(raw_df).selectExpr(
        "snapshot_date AS last_date",
        "lead(snapshot_date) OVER (ORDER BY snapshot_date) AS end_date",
    )
    durations_df = (
        select_aircraft_entries(raw_df)
        .filter("owner_lessor IS NOT NULL")
        .groupBy("registration", "owner_lessor")
        .agg(
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
        )
        .join(broadcast(next_snapshot_df), "last_date")
        .groupBy(expr("datediff(coalesce(end_date, last_date), first_date) AS days"))
        .agg(expr("count(*) AS holdings"), expr("count(end_date) AS ended"))
    )
    return (
        durations_df.selectExpr(
            "days", "sum(holdings) OVER (ORDER BY days DESC) AS at_risk", "ended"
        )
        .filter("ended > 0")
        .withColumn(
            "survival",
            product(expr("1 - ended / at_risk")).over(Window.orderBy("days")),
        )
    )


def owner_fleets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current owners by fleet size."""
    return owner_fleets(read_table(spark, data_dir, "registry_raw"))


def creditor_exposure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mortgage creditor's exposure over time."""
    return creditor_exposure(read_table(spark, data_dir, "registry_raw"))


def owners_by_department_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count owners and aircraft by postal department over time."""
    return owners_by_department(read_table(spark, data_dir, "registry_raw"))


def ownership_survival_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of holdings that last longer than each duration."""
    return ownership_survival(read_table(spark, data_dir, "registry_raw"))
