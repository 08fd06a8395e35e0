"""Deduplicate records by key: the set-based equivalent of INSERT ... ON CONFLICT DO NOTHING."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, min_by

from snapledger.functions.columns import sql_column_list, quoted
from snapledger.functions.times import epoch_micros
from snapledger.operators.joins import RECORD_KEY, with_record_key

NullRule = Literal["equal", "distinct"]


def first_seen(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    nulls: NullRule = "equal",
) -> DataFrame:
    """Deduplicate on `keys`, keeping the `order_by` values that sort first.

    With `nulls='distinct'`, a row with a null key matches no other, as in a SQL unique constraint, and is always kept.
    """
    return insert_if_absent(None, df, keys, order_by, nulls)


def insert_if_absent(
    existing: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    nulls: NullRule = "equal",
) -> DataFrame:
    """Return the rows to insert: `batch` deduplicated as in `first_seen`, excluding records already in `existing`.

    Both sides are partially aggregated before the shuffle, so heavily duplicated records don't cause skew.
    """
    if nulls == "distinct":
        keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
        existing_non_null = None if existing is None else existing.filter(keys_not_null)
        null_key_rows = batch.filter(f"NOT ({keys_not_null})").selectExpr(
            *map(quoted, [*keys, *order_by])
        )
        return insert_if_absent(
            existing_non_null, batch.filter(keys_not_null), keys, order_by
        ).unionByName(null_key_rows)

    records = _earliest_per_key(with_record_key(batch, keys), order_by)
    if existing is not None:
        records = records.join(
            _earliest_per_key(with_record_key(existing, keys), ()),
            RECORD_KEY,
            "left_anti",
        )
    return records.select("_record.*", *order_by)


def _earliest_per_key(keyed: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the earliest `order_by` values for each record key.

    min(struct(...)) forces a sort-based aggregation, so it is used only when no numeric sort key is available.
    """
    if not order_by:
        return keyed.select(*RECORD_KEY).distinct()
    grouped = keyed.groupBy(*RECORD_KEY)
    if len(order_by) == 1:
        return grouped.agg(F.min(order_by[0]).alias(order_by[0]))
    if [dict(keyed.dtypes)[name] for name in order_by] == ["timestamp_ntz", "bigint"]:
        timestamp_col, tie_breaker = map(quoted, order_by)
        sort_key = epoch_micros(timestamp_col) * expr(f"{2**64}BD") + coalesce(
            tie_breaker, lit(-(2**63))
        )
        return grouped.agg(
            F.min(timestamp_col).alias(order_by[0]),
            min_by(tie_breaker, sort_key).alias(order_by[1]),
        )
    return grouped.agg(
        expr(f"min(struct({sql_column_list(order_by)})) AS _first")
    ).select(*RECORD_KEY, "_first.*")
