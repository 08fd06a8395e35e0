"""Base views over the raw register table, shared by jobs and reports."""

from pyspark.sql import DataFrame

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.functions.text import plain_form
from snapledger.operators.mapping import (
    apply_mapping,
    enforce_max_length,
    normalize_serial,
)
from snapledger.operators.snapshots import with_snapshot_date
from snapledger.register import (
    MAX_LENGTH,
    PARTY_ROLES,
    RECORD_COLUMNS,
    STORED_NAMES,
    Profile,
)


def select_records(raw: DataFrame) -> DataFrame:
    """Select snapshot_date and the unmodified register values under their stored names, skipping undated folders."""
    return apply_mapping(with_snapshot_date(raw), STORED_NAMES, keep=["snapshot_date"])


def select_entries(raw: DataFrame) -> DataFrame:
    """Like `select_records`, but convert empty strings to null."""
    value_exprs = (
        f"nullif({source}, '') AS {stored}" for source, stored in STORED_NAMES.items()
    )
    return with_snapshot_date(raw).selectExpr("snapshot_date", *value_exprs)


def select_aircraft_entries(raw: DataFrame) -> DataFrame:
    """Return the rows of `select_entries` with a non-null registration."""
    return select_entries(raw).filter("registration IS NOT NULL")


def extract_party_mentions(raw: DataFrame) -> DataFrame:
    """Unpivot each entry into one row per named party: snapshot_date, registration, role, name and address."""
    stack_args = ", ".join(
        f"'{role}', {name}, {address}" for role, (name, address) in PARTY_ROLES.items()
    )
    stack_expr = f"stack({len(PARTY_ROLES)}, {stack_args}) AS (role, name, address)"
    return (
        select_entries(raw)
        .selectExpr("snapshot_date", "registration", stack_expr)
        .filter("name IS NOT NULL")
    )


def validate_rows(df: DataFrame, profile: Profile) -> DataFrame:
    """Apply the profile's load rules to the stored columns, setting `reason` on rows a load would reject."""
    normalized_df = normalize_serial(df, "serial_number", profile.serials)
    return enforce_max_length(
        normalized_df, RECORD_COLUMNS, MAX_LENGTH, profile.overlong
    )


def with_normalized_name(df: DataFrame, name_col: str, output_col: str) -> DataFrame:
    """Add the normalized form of `name_col` as `output_col`, dropping rows where it is null or empty."""
    return df.withColumn(
        output_col, with_pushdown_barrier(plain_form(name_col))
    ).filter(f"{output_col} != ''")
