"""Presence bitmaps that record which snapshots contain each key.

Most rows repeat between snapshots. A single hash aggregate reduces them to one row per key per 63 snapshots, so
downstream steps process far less data. In addition to its keys, each row has:

    word   the index of the group of 63 snapshots
    held   the bitmap: bits 1 to 63 mark these snapshots; bit 0 repeats the last snapshot of the previous word
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snapledger.operators.snapshots import Calendar

_BITS_PER_WORD = 63


def build_presence_bitmaps(
    df: DataFrame, calendar: Calendar, keys: Sequence[str]
) -> DataFrame:
    """Aggregate rows with a `snapshot_date` into `keys`, word and held. Dates not in the calendar are dropped."""
    bitmasks = (
        calendar.positions(df.sparkSession)
        .selectExpr(
            "*",
            f"explode(sequence(position div {_BITS_PER_WORD}, (position + 1) div {_BITS_PER_WORD})) AS word",
        )
        .selectExpr(
            "snapshot_date",
            "word",
            f"shiftleft(1L, int(position - word * {_BITS_PER_WORD} + 1)) AS held",
        )
    )
    # Safe to broadcast: `bitmasks` has at most two rows per calendar day.
    return merge_bitmaps(df.join(broadcast(bitmasks), "snapshot_date"), keys)


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll presence bitmaps up to `keys` with a bitwise OR."""
    return bitmaps.groupBy(*keys, "word").agg(expr("bit_or(held) AS held"))


def explode_bitmap(bitmaps: DataFrame, bitmap_sql: str = "held") -> DataFrame:
    """Emit one row per snapshot bit set in the expression `bitmap_sql`, adding its `bit` and `position`."""
    return (
        bitmaps.selectExpr("*", f"explode(sequence(1, {_BITS_PER_WORD})) AS bit")
        .filter(f"getbit({bitmap_sql}, bit) = 1")
        .selectExpr("*", f"int(word * {_BITS_PER_WORD} + bit - 1) AS position")
    )


def count_distinct_per_snapshot(
    bitmaps: DataFrame, calendar: Calendar, keys: Sequence[str], **count_cols: str
) -> DataFrame:
    """Return exact counts of distinct non-null values per snapshot_date and `keys`.

    `count_cols` maps each output name to the string column to count. Values with identical bitmaps are counted together
    before the bitmaps are exploded.
    """
    stack_args = ", ".join(
        f"{index}, {column}" for index, column in enumerate(count_cols.values())
    )
    unpivoted = bitmaps.selectExpr(
        *keys,
        "word",
        "held",
        f"stack({len(count_cols)}, {stack_args}) AS (_of, _value)",
    )
    counts_per_bitmap = (
        merge_bitmaps(unpivoted.filter("_value IS NOT NULL"), [*keys, "_of", "_value"])
        .groupBy(*keys, "word", "held")
        .agg(
            *(
                expr(f"count_if(_of = {index}) AS {name}")
                for index, name in enumerate(count_cols)
            )
        )
    )
    return (
        explode_bitmap(counts_per_bitmap)
        .groupBy(calendar.date_at("position").alias("snapshot_date"), *keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in count_cols))
    )
