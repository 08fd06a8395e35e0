"""Reports on the links and storage keys of visits to the registers' download pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, posexplode

from snapledger.functions.folders import (
    DATE_PARTITION_COLUMNS,
    date_to_partition_values,
    object_key,
)
from snapledger.functions.links import absolute_url, extract_anchor_hrefs, first_link
from snapledger.operators.groups import with_group_aggregates
from snapledger.register import KEY_PREFIX
from snapledger.sources.tables import read_table


def resolve_links(pages_df: DataFrame) -> DataFrame:
    """Extract each link with its position on the page, its href and its absolute URL resolved against `base_url`."""
    links_df = pages_df.select(
        "page_id",
        "base_url",
        posexplode(extract_anchor_hrefs("html")).alias("place", "href"),
    )
    return links_df.select(
        "page_id",
        expr("place + 1 AS link_no"),
        "href",
        absolute_url("href", "base_url").alias("absolute_url"),
    )


def snapshot_keys(pages_df: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Build each visit's dated object key and count the `visits` that share it and would overwrite one another."""
    visits_df = pages_df.selectExpr(
        "page_id", "stem", "date(fetched_at) AS snapshot_date"
    )
    return (
        with_group_aggregates(
            visits_df,
            ["stem", "snapshot_date"],
            ["page_id"],
            expr("count(*) AS visits"),
        )
        .withColumns(
            {
                **date_to_partition_values("snapshot_date"),
                "object_key": object_key(prefix, "stem", "snapshot_date"),
            }
        )
        .select(
            "page_id", "snapshot_date", *DATE_PARTITION_COLUMNS, "object_key", "visits"
        )
    )


def first_link_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's first link to a CSV file."""
    return read_table(spark, data_dir, "listing_pages").select(
        "page_id", first_link("html").alias("href")
    )


def resolve_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every link on the listing pages to an absolute URL."""
    return resolve_links(read_table(spark, data_dir, "listing_pages"))


def snapshot_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage key of each page visit."""
    return snapshot_keys(read_table(spark, data_dir, "listing_pages"))
