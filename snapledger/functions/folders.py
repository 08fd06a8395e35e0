"""Dated folders and storage keys, such as registry/year=2024/month=Sep/day=09/STEM_2024-09-09.csv."""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, format_string, lit, regexp_extract

DATE_PARTITION_COLUMNS = ("year", "month", "day")

# Month names used in partition paths, independent of locale.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def partition_values_to_date(
    year_col: str = "year", month_col: str = "month", day_col: str = "day"
) -> Column:
    """Parse partition values like 2024, Sep, 09 into a date. Return null for other formats and invalid dates."""
    month_cases = " ".join(
        f"WHEN '{name}' THEN '-{number:02}-'" for number, name in enumerate(MONTHS, 1)
    )
    valid_days = ", ".join(f"'{number:02}'" for number in range(1, 32))
    # Avoid a regex because this runs for every row. The cast already requires four digits for the year.
    return expr(
        f"""
        CASE WHEN {day_col} IN ({valid_days}) AND octet_length({year_col}) = 4 AND {year_col} != '0000'
        THEN try_cast(concat({year_col}, CASE {month_col} {month_cases} END, {day_col}) AS DATE) END"""
    )


def date_to_partition_values(date: str) -> dict[str, Column]:
    """Return the year, month and day partition values for a date column."""
    return {
        "year": expr(f"format_string('%04d', year({date}))"),
        "month": expr(f"monthname({date})"),
        "day": expr(f"format_string('%02d', day({date}))"),
    }


def folder_of(date: datetime.date) -> dict[str, str]:
    """Return the year, month and day partition values for a Python date."""
    return {
        "year": f"{date.year:04}",
        "month": MONTHS[date.month - 1],
        "day": f"{date.day:02}",
    }


def parse_partition_date(year: str, month: str, day: str) -> datetime.date | None:
    """Parse partition values into a date. Return None if they are invalid or not in the canonical format."""
    try:
        date = datetime.date(int(year), MONTHS.index(month) + 1, int(day))
    except (ValueError, OverflowError):
        return None
    return date if tuple(folder_of(date).values()) == (year, month, day) else None


def object_key(prefix: str, stem_col: str, date: str) -> Column:
    """Build the object key for a register's file from its stem and date columns."""
    template = "%s/year=%s/month=%s/day=%s/%s_%s.csv"
    return format_string(
        template,
        lit(prefix),
        *date_to_partition_values(date).values(),
        stem_col,
        col(date).cast("string"),
    )


def extract_partition_values(key_col: str) -> dict[str, Column]:
    """Extract the values of the first 'year=', 'month=' and 'day=' directories in a key. Missing ones are null."""
    return {
        name: expr(
            f"get(regexp_extract_all({key_col}, '(?:^|/){name}=([^/]*)/', 1), 0)"
        )
        for name in DATE_PARTITION_COLUMNS
    }


def extract_stem_and_date(prefix: str, key_col: str) -> dict[str, Column]:
    """Extract `stem` and `snapshot_date` from a key's file name. A valid key round-trips through `object_key`."""
    pattern = rf"^{re.escape(prefix)}/(?:[^/]+/){{3}}([^/]+)_((?!0000)\d{{4}}-\d\d-\d\d)\.csv\z"
    return {
        "stem": regexp_extract(key_col, pattern, 1),
        "snapshot_date": regexp_extract(key_col, pattern, 2).try_cast("date"),
    }
