"""Standardize free-text manufacturers and models into a catalog of aircraft families and variants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, split, upper

from snapledger.functions.folders import partition_values_to_date
from snapledger.functions.text import plain_form
from snapledger.operators.groups import max_row_per_group, with_group_aggregates
from snapledger.operators.mapping import apply_mapping
from snapledger.operators.similarity import build_spelling_blocks
from snapledger.register import STORED_NAMES
from snapledger.session import materialize, materialize_lookup
from snapledger.sources.tables import read_table

# A name one edit away from another is treated as a typo only if the other is at least this many times as frequent.
# Otherwise the two names stay distinct.
TYPO_RATIO = 3

# Shorter tokens in a model name are codes in which every letter matters, so they are not typo-corrected.
MIN_TYPO_WORD_LENGTH = 4

# A missing manufacturer is imputed from the family if one manufacturer has at least this share of its aircraft.
DOMINANT_SHARE = 0.8

_TYPE_COLUMNS = ["make", "family", "variant"]


def with_family(df: DataFrame) -> DataFrame:
    """Split `type_aircraft` after its first number: 'dr-400/180 R' gives the `family` 'DR 400' and `variant` '180 R'.

    The variant is empty if nothing follows the number. Both columns are empty if the model is missing.
    """
    return _split_designation(
        df.withColumn("designation", _normalize_designation("type_aircraft"))
    )


def harmonize_aircraft_types(raw: DataFrame) -> DataFrame:
    """Return each registration's type spellings with their date range and catalog `make`, `family` and `variant`.

    Rows without a registration or a valid date are included. Unresolved catalog values are empty strings.
    """
    spelling_cols = ["registration", "manufacturer", "type_aircraft"]
    spellings = (
        apply_mapping(
            raw.withColumn("snapshot_date", partition_values_to_date()),
            STORED_NAMES,
            keep=["snapshot_date"],
        )
        .replace("", None, spelling_cols)
        .groupBy(*spelling_cols)
        .agg(
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
        )
    )
    normalized = spellings.withColumns(
        {
            "form": plain_form("manufacturer"),
            "written": _normalize_designation("type_aircraft"),
        }
    )
    aircraft = materialize(
        _split_designation(normalized.withColumn("designation", col("written")))
    )
    with_make = aircraft.join(
        materialize_lookup(_canonicalize_makes(aircraft)), "form", "left"
    )
    dominant_makes = materialize_lookup(
        with_make.filter("make IS NOT NULL AND family != ''")
        .groupBy("family", "make")
        .count()
        .groupBy("family")
        .agg(
            expr(
                f"if(max(count) >= {DOMINANT_SHARE} * sum(count), max_by(make, count), NULL) AS usual_make"
            )
        )
    )
    imputed = with_make.join(dominant_makes, "family", "left").selectExpr(
        *spellings.columns, "coalesce(make, usual_make, '') AS make", "written"
    )
    corrected = imputed.join(
        materialize_lookup(_correct_designations(imputed)), ["make", "written"]
    )
    return _split_designation(corrected).select(*spellings.columns, *_TYPE_COLUMNS)


def build_type_catalog(raw: DataFrame) -> DataFrame:
    """Return one row per manufacturer, family and variant, with null for unknown or missing values.

    `spellings` counts the type's distinct spellings in the register, `aircraft` counts the aircraft that ever had the
    type, and `current_aircraft` counts those in the latest snapshot.
    """
    aircraft = materialize(harmonize_aircraft_types(raw))
    return (
        aircraft.withColumn("newest", aircraft.selectExpr("max(last_date)").scalar())
        .groupBy(*_TYPE_COLUMNS)
        .agg(
            expr("count(DISTINCT struct(manufacturer, type_aircraft)) AS spellings"),
            expr("count(DISTINCT registration) AS aircraft"),
            expr(
                "count(DISTINCT if(last_date = newest, registration, NULL)) AS current_aircraft"
            ),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
        )
        .replace("", None, _TYPE_COLUMNS)
        .withColumnRenamed("make", "manufacturer")
    )


def build_type_aliases(raw: DataFrame) -> DataFrame:
    """Map each manufacturer and model spelling to its catalog entry, for joining the catalog to register rows."""
    return (
        harmonize_aircraft_types(raw)
        .groupBy("manufacturer", "type_aircraft", *_TYPE_COLUMNS)
        .agg(expr("count(registration) AS aircraft"))
        .replace("", None, _TYPE_COLUMNS)
        .withColumnRenamed("make", "catalog_manufacturer")
    )


def _normalize_designation(col_name: str) -> Column:
    """Normalize and uppercase a column, inserting a space at each boundary between letters and digits."""
    return regexp_replace(
        upper(plain_form(col_name)), r"(?<=\p{L})(?=\d)|(?<=\d)(?=\p{L})", " "
    )


def _split_designation(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (designation)",
        r"regexp_extract(designation, r'^\D*\d*', 0) AS family",
        r"regexp_replace(designation, r'^\D*\d* ?', '') AS variant",
    )


def _correct_designations(aircraft: DataFrame) -> DataFrame:
    """Map each make and `written` model to a `designation` with typos corrected and any make prefix removed.

    A token is replaced by a much more frequent token of the same make that is one edit away. Numbers are never changed.
    """
    tokens = materialize(
        aircraft.groupBy("make", "written")
        .count()
        .selectExpr("*", "posexplode(split(written, ' ')) AS (place, form)")
    )
    token_counts = materialize(
        tokens.filter(col("form").rlike(rf"^\p{{L}}{{{MIN_TYPO_WORD_LENGTH},}}$"))
        .groupBy("make", "form")
        .agg(expr("sum(count) AS uses"))
    )
    block_members = materialize(
        build_spelling_blocks(token_counts.select("form").distinct()).join(
            token_counts, "form"
        )
    )
    corrections = (
        with_group_aggregates(
            block_members,
            ["make", "block"],
            ["form"],
            expr("max(struct(uses, form)) AS lead"),
        )
        .filter(f"lead.uses >= {TYPO_RATIO} * uses")
        .groupBy("make", "form")
        .agg(expr("max(lead).form AS correction"))
    )
    model_start = "greatest(1, int(array_position(transform(words, word -> array_contains(make_words, word)), false)))"
    return (
        tokens.join(corrections, ["make", "form"], "left")
        .groupBy("make", "written")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, coalesce(correction, form) AS word))).word AS words"
            )
        )
        .withColumn("make_words", split(_normalize_designation("make"), " "))
        .selectExpr(
            "make",
            "written",
            f"array_join(slice(words, {model_start}, size(words)), ' ') AS designation",
        )
    )


def _canonicalize_makes(aircraft: DataFrame) -> DataFrame:
    """Map each normalized manufacturer (`form`) to a `make`, the most frequent spelling of its canonical form."""
    form_counts = materialize(
        aircraft.filter("form != ''")
        .groupBy("form", "manufacturer")
        .count()
        .groupBy("form")
        .agg(
            expr("sum(count) AS uses"),
            expr("trim(min(struct(-count, manufacturer)).manufacturer) AS spelling"),
        )
    )
    block_members = materialize(
        build_spelling_blocks(form_counts.select("form")).join(form_counts, "form")
    )
    candidates = with_group_aggregates(
        block_members,
        ["block"],
        ["form"],
        expr("max(struct(uses, form, spelling)) AS lead"),
    )
    accepted = candidates.filter(
        f"NOT contains(block, '*') OR lead.uses >= {TYPO_RATIO} * uses"
    )
    return max_row_per_group(accepted, ["form"], ["lead"]).selectExpr(
        "form", "lead.spelling AS make"
    )


def aircraft_type_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog of aircraft families and variants."""
    return build_type_catalog(read_table(spark, data_dir, "registry_raw"))


def aircraft_type_aliases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every aircraft type spelling with its catalog entry."""
    return build_type_aliases(read_table(spark, data_dir, "registry_raw"))
