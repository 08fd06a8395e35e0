"""Reports on the parties in the register: name variants and relationships."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.operators.graphs import (
    find_nearest_origins,
    star_edges,
    with_components,
)
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.presence import explode_bitmap, build_presence_bitmaps
from snapledger.operators.similarity import find_similar_pairs, build_spelling_blocks
from snapledger.operators.snapshots import Calendar, latest_snapshot
from snapledger.session import materialize
from snapledger.sources.tables import read_table
from snapledger.views import (
    select_aircraft_entries,
    select_entries,
    extract_party_mentions,
    with_normalized_name,
)

NAME_SIMILARITY_THRESHOLD = Fraction(7, 10)


def party_directory(raw_df: DataFrame) -> DataFrame:
    """Return one row per normalized name with its roles, spelling and aircraft counts, dates and latest address."""
    mentions_df = (
        extract_party_mentions(raw_df)
        .groupBy("name", "role", "address", "registration")
        .agg(
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
        )
    )
    normalized_df = materialize(with_normalized_name(mentions_df, "name", "party"))
    counts_df = normalized_df.groupBy("party").agg(
        expr("count(DISTINCT name) AS spellings"),
        expr("count(DISTINCT registration) AS aircraft"),
    )
    latest_address_sql = "min(if(address IS NULL, NULL, struct(-unix_date(last_date) AS age, address))).address"
    return (
        normalized_df.groupBy("party")
        .agg(
            expr("sort_array(collect_set(role)) AS roles"),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
            expr(f"{latest_address_sql} AS address"),
        )
        .join(counts_df, "party")
        .select(
            "party",
            "roles",
            "spellings",
            "aircraft",
            "first_date",
            "last_date",
            "address",
        )
    )


def party_networks(raw_df: DataFrame) -> DataFrame:
    """Group owners and lessees into connected components, linking parties that share an aircraft in a snapshot."""
    parties_df = (
        select_aircraft_entries(raw_df)
        .selectExpr(
            "registration",
            "snapshot_date",
            "explode(array(owner_lessor, beneficiary)) AS party",
        )
        .filter("party IS NOT NULL")
    )
    presence_df = materialize(
        build_presence_bitmaps(
            parties_df, Calendar.of(raw_df), ["registration", "party"]
        )
    )
    # If two parties' intervals overlap, they overlap at the later start, so only start snapshots need checking.
    aggregates = expr("bit_or(held & ~shiftleft(held, 1)) AS arrivals"), expr(
        "count(*) AS parties"
    )
    shared_df = with_group_aggregates(
        presence_df, ["registration", "word"], ["party"], *aggregates
    ).filter("parties > 1")
    edges_df = star_edges(
        explode_bitmap(shared_df, "held & arrivals"),
        ["registration", "position"],
        "party",
    )
    networks_df = with_components(
        presence_df.select("party").distinct(), "party", edges_df
    )
    return networks_df.selectExpr(
        "party", "component AS network", "component_rows AS network_size"
    )


def lease_chain_exposure(raw_df: DataFrame) -> DataFrame:
    """Find direct and indirect lessees of owners with an aircraft under seizure in the latest snapshot."""
    owned_df = select_entries(latest_snapshot(raw_df)).filter(
        "owner_lessor IS NOT NULL"
    )
    origins_df = owned_df.filter("seizing_entity IS NOT NULL").selectExpr(
        "owner_lessor AS node"
    )
    lease_edges_df = owned_df.selectExpr(
        "owner_lessor AS source", "beneficiary AS target"
    )
    return find_nearest_origins(origins_df, lease_edges_df).withColumnRenamed(
        "node", "party"
    )


def cluster_owner_names(raw_df: DataFrame) -> DataFrame:
    """Cluster owner names that differ in case, accents or word order, or are transitively linked by single typos."""
    names_df = materialize(
        with_normalized_name(
            raw_df.selectExpr("proprietaire AS owner").distinct(), "owner", "form"
        )
    )
    edges_df = star_edges(
        build_spelling_blocks(names_df.select("form").distinct()), ["block"], "form"
    )
    clusters_df = with_components(names_df, "form", edges_df)
    return clusters_df.selectExpr(
        "owner", "component AS cluster", "component_rows AS spellings"
    )


def find_similar_party_names(
    raw_df: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs of normalized owner and lessee names with a trigram similarity of at least `threshold`."""
    names_df = raw_df.selectExpr(
        "explode(array(proprietaire, locataire)) AS name"
    ).distinct()
    normalized_df = (
        with_normalized_name(names_df, "name", "text").select("text").distinct()
    )
    return find_similar_pairs(normalized_df, threshold).toDF(
        "name_a", "name_b", "similarity"
    )


def party_directory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every party that has appeared in the register."""
    return party_directory(read_table(spark, data_dir, "registry_raw"))


def party_networks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners and lessees into networks."""
    return party_networks(read_table(spark, data_dir, "registry_raw"))


def lease_chain_exposure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parties exposed through leases to an owner with an aircraft under seizure."""
    return lease_chain_exposure(read_table(spark, data_dir, "registry_raw"))


def owner_name_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owner names by spelling."""
    return cluster_owner_names(read_table(spark, data_dir, "registry_raw"))


def similar_party_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy matches among owner and lessee names."""
    return find_similar_party_names(read_table(spark, data_dir, "registry_raw"))
