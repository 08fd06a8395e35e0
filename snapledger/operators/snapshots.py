"""Snapshot discovery and filtering for tables with year, month and day partition columns."""

import datetime
import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, expr

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.functions.folders import (
    DATE_PARTITION_COLUMNS,
    parse_partition_date,
    partition_values_to_date,
    folder_of,
)

FolderOrder = Literal["date", "text"]

_PARTITION_PATH_PATTERN = re.compile(
    "".join(f"/{name}=([A-Za-z0-9]+)" for name in DATE_PARTITION_COLUMNS) + "/[^/]+$"
)


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Add `snapshot_date` from the partition values, dropping rows where they are not a valid date."""
    return df.withColumn("snapshot_date", partition_values_to_date()).filter(
        "snapshot_date IS NOT NULL"
    )


def filter_by_dates(df: DataFrame, dates: Iterable[datetime.date]) -> DataFrame:
    """Filter to the given snapshot dates, using the partition columns to enable partition pruning."""
    partitions = [folder_of(date) for date in dates]
    for name in DATE_PARTITION_COLUMNS:
        df = df.filter(
            col(name).isin(sorted({partition[name] for partition in partitions}))
        )
    if len(partitions) == 1:
        return df
    return df.filter(
        concat_ws("/", *DATE_PARTITION_COLUMNS).isin(
            ["/".join(partition.values()) for partition in partitions]
        )
    )


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Return year, month, day, row_count and snapshot_date (null if the date is invalid) for each partition."""
    counts = df.groupBy(*DATE_PARTITION_COLUMNS).agg(expr("count(*) AS row_count"))
    return counts.withColumn(
        "snapshot_date", with_pushdown_barrier(partition_values_to_date())
    )


def count_rows_per_snapshot(df: DataFrame) -> DataFrame:
    """Return snapshot_date and row_count. With at most one row per day, it is safe to broadcast or sort in one task."""
    return (
        count_rows_per_partition(df)
        .filter("snapshot_date IS NOT NULL")
        .select("snapshot_date", "row_count")
    )


def find_latest_partition(
    df: DataFrame, order: FolderOrder = "date"
) -> dict[str, str] | None:
    """Return the year, month and day of the latest non-empty partition, or None.

    The 'text' order sorts (month, day) lexicographically, so Sep sorts after Oct, and omits the year, matching any
    year. If the table is partitioned by these columns, values come from the file listing and no older partition is read.
    """
    partitions = _list_partitions(df)
    if partitions is None:
        partition_counts = count_rows_per_partition(df)
        if order == "date":
            ranked = (
                partition_counts.filter("snapshot_date IS NOT NULL")
                .orderBy(desc("snapshot_date"))
                .select(*DATE_PARTITION_COLUMNS)
            )
        else:
            ranked = partition_counts.orderBy(desc("month"), desc("day")).select(
                "month", "day"
            )
        return next((row.asDict() for row in ranked.take(1)), None)

    if order == "date":
        newest_first = map(
            folder_of,
            sorted(
                filter(
                    None, (parse_partition_date(*partition) for partition in partitions)
                ),
                reverse=True,
            ),
        )
    else:
        month_days = sorted(
            {(month, day) for _, month, day in partitions}, reverse=True
        )
        newest_first = ({"month": month, "day": day} for month, day in month_days)
    return next(
        (
            partition
            for partition in newest_first
            if not _filter_by_partition(df, partition).isEmpty()
        ),
        None,
    )


def latest_snapshot(df: DataFrame, order: FolderOrder = "date") -> DataFrame:
    """Return the rows of the latest partition. Its values are resolved first so the scan can prune on literals."""
    partition = find_latest_partition(df, order)
    return df.limit(0) if partition is None else _filter_by_partition(df, partition)


def _filter_by_partition(df: DataFrame, partition: dict[str, str]) -> DataFrame:
    for name, value in partition.items():
        df = df.filter(col(name) == value)
    return df


def _list_partitions(df: DataFrame) -> set[tuple[str, ...]] | None:
    """Return the input files' (year, month, day) values, or None unless all rows come from date-partitioned files."""
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    if any(
        plan_leaves.apply(index).nodeName() != "LogicalRelation"
        for index in range(plan_leaves.size())
    ):
        return None
    matches = [_PARTITION_PATH_PATTERN.search(path) for path in df.inputFiles()]
    return {match.groups() for match in matches} if matches and all(matches) else None


@dataclass(frozen=True)
class Calendar:
    """Snapshot dates in ascending order. A snapshot's position is its index in `dates`."""

    dates: tuple[datetime.date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a calendar from `df`, collecting at most one value per day to the driver regardless of row count."""
        dates = (
            count_rows_per_partition(df)
            .agg(expr("sort_array(collect_list(snapshot_date))"))
            .first()[0]
        )
        return cls(tuple(dates))

    def __len__(self) -> int:
        return len(self.dates)

    def positions(self, spark: SparkSession) -> DataFrame:
        """Return one row per snapshot with its position and snapshot_date."""
        return spark.sql(
            f"SELECT posexplode({self._array()}) AS (position, snapshot_date)"
        )

    def date_at(self, position: str) -> Column:
        """Return the snapshot date at `position`, or null if it is out of range."""
        return expr(f"get({self._array()}, {position})")

    def _array(self) -> str:
        return "CAST(array({}) AS ARRAY<DATE>)".format(
            ", ".join(f"DATE '{date}'" for date in self.dates)
        )
