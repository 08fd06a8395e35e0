"""Per-group operations that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.columns import sql_column_list, quoted

NUM_SALTS = 1024


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's maximum row by `order_by`. Spark applies the limit both before and after the shuffle."""
    order_sql = ", ".join(f"{name} DESC" for name in order_by)
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {sql_column_list(keys)} ORDER BY {order_sql}) AS _place",
    )
    return ranked.filter("_place = 1").drop("_place")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but without sending a whole group to one task.

    Rows are salted by `salt_cols`, which should vary within a group. Aggregates are replicated only to the salts their
    group uses, so large groups are spread across many tasks and small groups add no overhead. `df` is read twice, and
    its keys must not be null.
    """
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({sql_column_list(salt_cols)}), {NUM_SALTS}) AS _salt"
    )
    aggregated = salted.groupBy(*keys).agg(
        expr("collect_set(_salt) AS _salts"), *aggregates
    )
    replicated = aggregated.selectExpr("* EXCEPT (_salts)", "explode(_salts) AS _salt")
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def keep_varying_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Set each of `columns` to null in groups where it is constant, and drop groups where all of them are constant.

    Null counts as a distinct value. As in `with_group_aggregates`, `df` is read twice and its keys must not be null.
    """
    flags = {name: f"_varies_{index}" for index, name in enumerate(columns)}
    varies_template = "min({0}) != max({0}) OR count({0}) NOT IN (0, count(*))"
    aggregates = (
        expr(varies_template.format(quoted(name))).alias(flag)
        for name, flag in flags.items()
    )
    return (
        with_group_aggregates(df, keys, columns, *aggregates)
        .filter(" OR ".join(flags.values()))
        .withColumns(
            {
                name: expr(f"if({flag}, {quoted(name)}, NULL)")
                for name, flag in flags.items()
            }
        )
        .drop(*flags.values())
    )
