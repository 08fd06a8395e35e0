"""Predict aircraft ownership changes from the register's history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, date_diff, expr, lit, ln

from snapledger.models.logistic import fit_logistic, publish_scores
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.snapshots import Calendar, filter_by_dates
from snapledger.session import materialize, new_scratch_path
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table
from snapledger.views import select_aircraft_entries

SALE_SCORES = "sale_scores"
FEATURES = (
    "leased",
    "mortgaged",
    "seized",
    "co_owned",
    "newly_owned",
    "fleet_size",
    "log_days",
)

# The named query predicts from the data available as of this date.
QUERY_BASE_DAY = datetime.date(2024, 6, 30)


def score_owner_changes(
    store: Store, raw: DataFrame, as_of_date: datetime.date, horizon_days: int = 28
) -> DataFrame:
    """Score each aircraft's probability of an ownership change within `horizon_days`.

    Scores the latest snapshot on or before `as_of_date`, after training on every pair of consecutive snapshots up to
    that one. The gap between snapshots is a feature, so daily and monthly snapshots can be mixed. `changed` is true if
    none of an aircraft's owners remains in the latest snapshot of `raw`, and null if it has no owners there. It is
    used only for evaluation.
    """
    dates = Calendar.of(raw).dates
    training_dates = [date for date in dates if date <= as_of_date]
    as_of_position = len(training_dates) - 1
    examples = materialize(
        _build_examples(raw, Calendar((*training_dates, *dates[-1:])))
    )
    model = fit_logistic(
        examples.filter(f"position < {as_of_position} AND changed IS NOT NULL"),
        FEATURES,
        "changed",
    )
    current = examples.filter(f"position = {as_of_position}").withColumn(
        "log_days", ln(lit(horizon_days))
    )
    scores = current.select(
        "registration", model.probability().alias("score"), "changed"
    )
    return publish_scores(store, SALE_SCORES, scores, "changed", model)


def _build_examples(raw: DataFrame, calendar: Calendar) -> DataFrame:
    """Build point-in-time FEATURES per aircraft and snapshot, labelled by whether ownership `changed` in the next."""
    encumbrances = {
        "leased": "beneficiary",
        "mortgaged": "creditor",
        "seized": "seizing_entity",
    }
    holding_window = "OVER (PARTITION BY registration, owner_lessor ORDER BY position)"
    aircraft_window = "OVER (PARTITION BY registration ORDER BY position)"
    days_to_next = date_diff(
        calendar.date_at("position + 1"), calendar.date_at("position")
    )
    holdings = materialize(
        select_aircraft_entries(filter_by_dates(raw, calendar.dates))
        .filter("owner_lessor IS NOT NULL")
        .join(broadcast(calendar.positions(raw.sparkSession)), "snapshot_date")
        .groupBy("position", "registration", "owner_lessor")
        .agg(
            *(
                expr(f"int(count({column}) > 0) AS {name}")
                for name, column in encumbrances.items()
            )
        )
    )
    return (
        with_group_aggregates(
            holdings,
            ["position", "owner_lessor"],
            ["registration"],
            expr("count(*) AS fleet"),
        )
        .selectExpr(
            "*",
            f"lag(position) {holding_window} <=> position - 1 AS held_before",
            f"lead(position) {holding_window} <=> position + 1 AS held_after",
        )
        .groupBy("position", "registration")
        .agg(
            *(expr(f"max({name}) AS {name}") for name in encumbrances),
            expr("int(count(*) > 1) AS co_owned"),
            expr("int(position > 0 AND NOT bool_or(held_before)) AS newly_owned"),
            expr("int(log2(max(fleet))) AS fleet_size"),
            expr("bool_or(held_after) AS kept"),
        )
        .selectExpr(
            "*",
            f"if(lead(position) {aircraft_window} = position + 1, NOT kept, NULL) AS changed",
        )
        .withColumn("log_days", F.round(ln(days_to_next), 1))
    )


def owner_change_risk_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's probability of an ownership change after QUERY_BASE_DAY, and the actual outcome."""
    store = Store(spark, new_scratch_path(spark, "model"))
    return score_owner_changes(
        store, read_table(spark, data_dir, "registry_raw"), QUERY_BASE_DAY
    )
