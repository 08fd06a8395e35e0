"""Predict manufacturers from model names to impute missing values and flag suspect register entries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from snapledger.functions.text import plain_form
from snapledger.models.aircraft_types import with_family
from snapledger.operators.snapshots import Calendar, latest_snapshot, filter_by_dates
from snapledger.session import materialize, materialize_lookup, new_scratch_path
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table
from snapledger.views import select_aircraft_entries, select_entries

log = logging.getLogger(__name__)

PREDICTIONS = "predicted_manufacturers"

# Minimum confidence in a conflicting prediction before the recorded manufacturer is flagged.
MISMATCH_CONFIDENCE_THRESHOLD = 0.8


def learn_rules(examples: DataFrame) -> DataFrame:
    """Return the most frequent manufacturer and its smoothed share for each rule key derived from the model names."""
    counts = (
        examples.dropna(subset=["manufacturer", "type_aircraft"])
        .groupBy("manufacturer", "type_aircraft")
        .count()
    )
    return materialize_lookup(
        _with_rule_keys(counts)
        .groupBy("vagueness", "clue", "manufacturer")
        .agg(expr("sum(count) AS votes"))
        .groupBy("vagueness", "clue")
        .agg(
            expr(
                "min(struct(-votes AS rank, manufacturer)).manufacturer AS predicted_manufacturer"
            ),
            expr("max(votes) / (sum(votes) + 1) AS confidence"),
        )
    )


def with_predictions(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted_manufacturer` and `confidence` from the most specific rule matching each row's `type_aircraft`."""
    best_rules = (
        _with_rule_keys(df.select("type_aircraft").distinct())
        .join(rules, ["vagueness", "clue"])
        .groupBy("type_aircraft")
        .agg(expr("min(struct(vagueness, predicted_manufacturer, confidence)) AS rule"))
        .selectExpr("type_aircraft", "rule.predicted_manufacturer", "rule.confidence")
    )
    return df.join(materialize_lookup(best_rules), "type_aircraft", "left")


def impute_manufacturers(store: Store, raw: DataFrame) -> DataFrame:
    """Train on the earliest snapshot and predict the manufacturer of every aircraft and model in the latest.

    The metadata key 'quality:predicted_manufacturers' stores accuracy on aircraft added since the earliest snapshot.
    """
    dates = Calendar.of(raw).dates
    earliest = select_entries(filter_by_dates(raw, dates[:1]))
    latest = select_aircraft_entries(filter_by_dates(raw, dates[-1:])).filter(
        "type_aircraft IS NOT NULL"
    )
    training_aircraft = materialize_lookup(
        earliest.selectExpr("registration", "false AS is_new").distinct()
    )
    predictions = (
        with_predictions(latest, learn_rules(earliest))
        .groupBy(
            "registration", "type_aircraft", "predicted_manufacturer", "confidence"
        )
        .agg(expr("bool_or(manufacturer = predicted_manufacturer) AS correct"))
        .join(training_aircraft, "registration", "left")
        .fillna({"is_new": True})
        .select(
            "registration",
            "type_aircraft",
            "is_new",
            "predicted_manufacturer",
            "confidence",
            "correct",
        )
    )
    with store.change() as txn:
        test_result = "if(is_new, int(correct), NULL)"
        written = txn.replace(
            PREDICTIONS,
            predictions,
            new_aircraft=f"count({test_result})",
            accuracy=f"avg({test_result})",
        )
        txn.marks[f"quality:{PREDICTIONS}"] = written.measures
    log.info("Held-out quality of %s: %s", PREDICTIONS, written.measures)
    return store.read(PREDICTIONS).drop("correct")


def find_suspect_manufacturers(raw: DataFrame) -> DataFrame:
    """Flag aircraft in the latest snapshot whose manufacturer is 'missing' or 'doubtful'.

    A manufacturer is 'doubtful' if it conflicts with a confident prediction learned from the same snapshot. If it
    differs only in case, accents or punctuation, it is flagged as 'respelled' instead.
    """
    latest = select_aircraft_entries(latest_snapshot(raw)).filter(
        "type_aircraft IS NOT NULL"
    )
    aircraft = materialize(
        latest.select("registration", "type_aircraft", "manufacturer").distinct()
    )
    mismatches = with_predictions(aircraft, learn_rules(aircraft)).filter(
        f"manufacturer IS NULL OR (manufacturer != predicted_manufacturer AND confidence >= {MISMATCH_CONFIDENCE_THRESHOLD}D)"
    )
    is_respelled = plain_form("manufacturer") == plain_form("predicted_manufacturer")
    finding = (
        when(isnull("manufacturer"), "missing")
        .when(is_respelled, "respelled")
        .otherwise("doubtful")
    )
    return mismatches.select(
        *aircraft.columns,
        finding.alias("finding"),
        "predicted_manufacturer",
        "confidence",
    )


def _with_rule_keys(models: DataFrame) -> DataFrame:
    """Explode each model into rule keys, most specific first: exact name, family, first word and a catch-all."""
    rule_keys = "array(type_aircraft, family, substring_index(family, ' ', 1), '')"
    return with_family(models).selectExpr(
        "*", f"posexplode({rule_keys}) AS (vagueness, clue)"
    )


def manufacturer_imputation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the manufacturer of each current aircraft using rules learned from the earliest snapshot."""
    store = Store(spark, new_scratch_path(spark, "model"))
    return impute_manufacturers(store, read_table(spark, data_dir, "registry_raw"))


def doubtful_manufacturers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current entries with a missing or suspect manufacturer, along with the predicted value."""
    return find_suspect_manufacturers(read_table(spark, data_dir, "registry_raw"))
