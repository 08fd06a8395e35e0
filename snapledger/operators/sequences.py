"""Running totals and consecutive runs, computed in blocks so that no task sorts all rows for a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snapledger.functions.columns import sql_column_list

POSITIONS_PER_BLOCK = 4096


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_sql: str,
    order_by: Sequence[str],
    block: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the cumulative sum of the expression `value_sql` per key, including the current row.

    `block` must be non-decreasing in `order_by`, e.g. a timestamp truncated to the minute. Rows are sorted only within
    their block, then offset by the subtotals of preceding blocks. `df` is read twice, and its keys must not be null.
    """
    blocks = df.withColumns({"_block": block, "_value": expr(value_sql)})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(expr("sum(_value) AS _subtotal"))
        .select(
            *keys, "_block", F.sum("_subtotal").over(preceding_window).alias("_carried")
        )
    )
    block_window = f"PARTITION BY {sql_column_list([*keys, '_block'])} ORDER BY {sql_column_list(order_by)} ROWS UNBOUNDED PRECEDING"
    return blocks.join(block_offsets, [*keys, "_block"]).selectExpr(
        "* EXCEPT (_block, _value, _carried)",
        f"coalesce(_carried, 0) + sum(_value) OVER ({block_window}) AS {output_col}",
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position_col: str, value_sql: str = "1L"
) -> DataFrame:
    """Return `keys`, first_position, last_position and total for each maximal run of consecutive positions per key.

    Positions must be non-negative and unique per key. `total` sums the expression `value_sql` over the run.
    """
    unit_runs = df.selectExpr(
        *keys,
        f"{position_col} AS first_position",
        f"{position_col} AS last_position",
        f"{value_sql} AS total",
    )
    block_sql = f"first_position div {POSITIONS_PER_BLOCK}"
    at_boundary = f"first_position % {POSITIONS_PER_BLOCK} = 0 OR (last_position + 1) % {POSITIONS_PER_BLOCK} = 0"
    # Only runs that touch a block boundary can continue into another block, and each block has at most two of them.
    return _merge_adjacent_runs(
        _merge_adjacent_runs(unit_runs, keys, block_sql),
        keys,
        f"if({at_boundary}, -1, {block_sql})",
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], group_sql: str
) -> DataFrame:
    """Merge adjacent runs in each group (gaps and islands): they have the same cumulative gap before them."""
    group_window = f"PARTITION BY {sql_column_list(keys)}, _group ORDER BY first_position ROWS UNBOUNDED PRECEDING"
    return (
        runs.selectExpr("*", f"{group_sql} AS _group")
        .selectExpr(
            "*",
            f"last_position - sum(last_position - first_position + 1) OVER ({group_window}) AS _uncovered",
        )
        .groupBy(*keys, "_group", "_uncovered")
        .agg(
            expr("min(first_position) AS first_position"),
            expr("max(last_position) AS last_position"),
            expr("sum(total) AS total"),
        )
        .drop("_group", "_uncovered")
    )
