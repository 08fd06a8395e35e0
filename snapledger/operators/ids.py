"""Unique, increasing row ids without a global sort. Like a database sequence, they may have gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snapledger.functions.columns import sql_column_list, quoted

# Changing these values changes the deterministic ids.
_NUM_BUCKETS = 65_536
_COPIES_PER_CHUNK = 10_000

_SLOTS = 1 << 16


def with_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Add an `id` above `last_id` without a shuffle. Ids depend on partitioning, so call this right before a write."""
    return df.selectExpr(f"{last_id + 1}L + monotonically_increasing_id() AS id", "*")


def with_deterministic_ids(
    df: DataFrame, date_col: str, columns: Sequence[str], last_id: int
) -> DataFrame:
    """Return id, `date_col` and `columns`. Ids exceed `last_id`, increase with the date and depend only on the values.

    Each date has a fixed number of hash buckets, and each bucket reserves an id range large enough for all of that
    date's rows, so buckets are numbered independently and each row is shuffled once. Only rows with a skewed value in
    the first of `columns` are pre-aggregated, so that their duplicates can be spread across buckets in chunks.
    """
    slotted = df.select(date_col, *columns).selectExpr(
        "*", f"xxhash64({quoted(columns[0])}) & {_SLOTS - 1} AS _slot"
    )
    slot_sizes = slotted.groupBy(date_col, "_slot").agg(expr("count(*) AS _rows"))
    id_ranges = (
        slot_sizes.groupBy(date_col)
        .agg(expr("sum(_rows) AS _room"))
        .selectExpr(
            "*",
            f"{last_id}L + {_NUM_BUCKETS} * (sum(_room) OVER (ORDER BY {date_col}) - _room) AS _before",
        )
    )
    # Broadcasts at most `_SLOTS` values. In other slots duplicates fit in one chunk, so aggregating would change no id.
    skewed_slots = broadcast(
        slot_sizes.filter(f"_rows > {_COPIES_PER_CHUNK}").select("_slot").distinct()
    )
    skewed_counts = (
        slotted.join(skewed_slots, "_slot", "left_semi")
        .groupBy(date_col, *columns)
        .agg(expr("count(*) AS _copies"))
    )
    unskewed_rows = slotted.join(skewed_slots, "_slot", "left_anti").selectExpr(
        "* EXCEPT (_slot)", "1L AS _copies"
    )
    chunks = (
        unskewed_rows.unionByName(skewed_counts)
        .selectExpr(
            "*", f"explode(sequence(0L, _copies - 1, {_COPIES_PER_CHUNK}L)) AS _skipped"
        )
        .selectExpr(
            "*",
            f"least(_copies - _skipped, {_COPIES_PER_CHUNK}) AS _size",
            f"pmod(xxhash64({sql_column_list(columns)}, _skipped), {_NUM_BUCKETS}) AS _bucket",
        )
    )
    bucket_window = f"PARTITION BY _bucket, {date_col} ORDER BY {sql_column_list(columns)} ROWS UNBOUNDED PRECEDING"
    return (
        chunks.selectExpr("*", f"sum(_size) OVER ({bucket_window}) AS _used")
        # Safe to broadcast: `id_ranges` has one row per calendar day.
        .join(broadcast(id_ranges), date_col)
        .selectExpr("*", "_before + _bucket * _room + _used AS _last")
        .selectExpr(
            "explode(sequence(_last - _size + 1, _last)) AS id", date_col, *columns
        )
    )
