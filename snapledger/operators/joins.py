"""Joins that Spark doesn't plan well by itself."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from snapledger.functions.columns import (
    with_pushdown_barrier,
    sql_column_list,
    record_hash,
    record_struct,
)
from snapledger.functions.times import time_bucket_index

# At eight bytes per hash, this limits the broadcast to tens of megabytes.
MAX_BROADCAST_HASHES = 2_000_000

RECORD_KEY = ["_hash", "_record"]


def with_record_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack `columns` into RECORD_KEY, a null-safe join key. Select `_record.*` to unpack them.

    Unlike a null-safe comparison of each column, this lets an aggregation and a join share one shuffle. The hash only
    speeds up sorting; equality is still determined by the values.
    """
    return df.withColumns(
        {"_hash": record_hash(columns), "_record": record_struct(columns)}
    ).drop(*columns)


def prefilter_by_keys(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], max_small_rows: int
) -> DataFrame:
    """Prefilter `large_df` before an exact join with `small_df`, which has at most `max_small_rows` rows.

    Within the broadcast limit, a semi join on key hashes drops unmatched rows during the scan, which avoids shuffling
    all of `large_df` for a small batch. Otherwise `large_df` is returned unchanged.
    """
    if max_small_rows > MAX_BROADCAST_HASHES:
        return large_df
    key_hashes = small_df.select(record_hash(keys).alias("_wanted"))
    return large_df.join(
        broadcast(key_hashes), record_hash(keys) == col("_wanted"), "left_semi"
    )


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_seconds: int,
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each left row to the earliest right row with the same keys and a timestamp between its own and
    `tolerance_seconds` later, inclusive.

    Adds `following`, a struct of `time_col` and `value_cols`, or null if unmatched. Ties go to the smallest values.

    Avoids a range join: each row looks for a match within its own second, then falls back to the first match in a later
    second. No task sorts more than one second of a key's distinct timestamps, or one hour of its distinct seconds.
    """
    keys_sql = sql_column_list(keys)
    candidates = right.selectExpr(
        *keys, time_col, f"struct({sql_column_list([time_col, *value_cols])}) AS _match"
    )
    timestamps = (
        candidates.unionByName(left.select(*keys, time_col), allowMissingColumns=True)
        .dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(expr("min(_match) AS _match"))
        .withColumn("_second", with_pushdown_barrier(time_bucket_index(time_col, 1)))
    )
    same_second_matches = timestamps.selectExpr(
        *keys,
        time_col,
        "_second",
        f"min(_match) OVER (PARTITION BY {keys_sql}, _second ORDER BY {time_col} DESC) AS _near",
    )
    # Seconds near the start of a block can also match rows in the previous block, so replicate them there.
    block_seconds = max(3600, tolerance_seconds)
    later_second_matches = (
        timestamps.groupBy(*keys, "_second")
        .agg(expr("min(_match) AS _match"))
        .selectExpr(
            "*",
            f"explode(sequence((_second - {tolerance_seconds}) div {block_seconds}, _second div {block_seconds})) AS _block",
        )
        .selectExpr(
            "* EXCEPT (_match)",
            f"""min(_match) OVER (PARTITION BY {keys_sql}, _block ORDER BY _second DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _far""",
        )
        .filter(f"_block = _second div {block_seconds}")
    )
    matches = (
        same_second_matches.join(later_second_matches, [*keys, "_second"])
        .selectExpr(*keys, time_col, "coalesce(_near, _far) AS following")
        .filter(
            f"following.{time_col} <= {time_col} + INTERVAL '{tolerance_seconds}' SECOND"
        )
    )
    return left.join(matches, [*keys, time_col], "left")
