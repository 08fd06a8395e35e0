"""Column mapping, type casting, validation and timestamping for loaded rows."""

import datetime
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from snapledger.functions.columns import quoted
from snapledger.functions.text import coerce_serial_to_int
from snapledger.functions.times import timestamp_literal


def apply_mapping(
    df: DataFrame,
    column_mapping: Mapping[str, str],
    types: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select only the `keep` columns, followed by each source column in `column_mapping` under its target name.

    Source names are case-insensitive, and missing columns are filled with nulls. `types` casts columns by target name;
    values that fail the cast become null.
    """
    source_columns = {name.lower(): quoted(name) for name in df.columns}
    select_exprs = []
    for source, target in column_mapping.items():
        value_sql = source_columns.get(source.lower(), "CAST(NULL AS STRING)")
        if types and target in types:
            value_sql = f"try_cast({value_sql} AS {types[target]})"
        select_exprs.append(f"{value_sql} AS {quoted(target)}")
    return df.selectExpr(*map(quoted, keep), *select_exprs)


def normalize_serial(
    df: DataFrame, column: str, mode: Literal["text", "integer"]
) -> DataFrame:
    """Keep serial numbers as text, or coerce them through a 32-bit integer, losing values that don't convert."""
    return (
        df
        if mode == "text"
        else df.withColumn(column, coerce_serial_to_int(quoted(column)))
    )


def stamp_load_time(df: DataFrame, load_ts: datetime.datetime) -> DataFrame:
    """Add the load time as `timestamp`. It is passed in rather than read from the clock so reruns are deterministic."""
    return df.withColumn("timestamp", timestamp_literal(load_ts))


def enforce_max_length(
    df: DataFrame,
    columns: Sequence[str],
    max_length: int,
    on_overflow: Literal["quarantine", "fail"] = "quarantine",
) -> DataFrame:
    """Enforce VARCHAR(`max_length`) semantics: truncate excess trailing spaces and reject any other overflow.

    With 'quarantine', an invalid row keeps its values and gets a `reason` unless it already has one; valid rows get no
    new `reason`. With 'fail', an invalid row raises an error when the DataFrame is evaluated.
    """
    violations_sql = ", ".join(
        f"if({_exceeds_length_sql(name, max_length, 'rtrim')}, '{name}', NULL)"
        for name in columns
    )
    error_sql = f"'longer than {max_length} characters: ' || _offenders"
    if on_overflow == "fail":
        error_sql = f"CAST(raise_error({error_sql}) AS STRING)"
    reason_sql = f"if(_offenders = '', NULL, {error_sql})"
    if "reason" in df.columns:
        reason_sql = f"coalesce(reason, {reason_sql})"

    def truncate_sql(name: str) -> str:
        value = quoted(name)
        if name not in columns:
            return value
        return f"if(octet_length({value}) > {max_length} AND _offenders = '', left({value}, {max_length}), {value}) AS {value}"

    return df.selectExpr(
        "*", f"concat_ws(', ', {violations_sql}) AS _offenders"
    ).selectExpr(
        *(truncate_sql(name) for name in df.columns if name != "reason"),
        f"{reason_sql} AS reason",
    )


def find_overlong_values(
    df: DataFrame, columns: Sequence[str], max_length: int, keep: Sequence[str]
) -> DataFrame:
    """Return `keep`, column_name, value_length and action ('cut' or 'reject') for each value over `max_length`."""
    overlong_rows = df.filter(
        " OR ".join(_exceeds_length_sql(name, max_length) for name in columns)
    )
    return (
        overlong_rows.unpivot(list(keep), list(columns), "column_name", "value")
        .filter(_exceeds_length_sql("value", max_length))
        .selectExpr(
            "* EXCEPT (value)",
            "char_length(value) AS value_length",
            f"if({_exceeds_length_sql('value', max_length, 'rtrim')}, 'reject', 'cut') AS action",
        )
    )


def _exceeds_length_sql(
    column: str, max_length: int, trim: Literal["", "rtrim"] = ""
) -> str:
    """Build a SQL predicate for overlong values. Checks bytes first, since counting characters scans the string."""
    return f"(octet_length({quoted(column)}) > {max_length} AND char_length({trim}({quoted(column)})) > {max_length})"
