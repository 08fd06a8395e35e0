"""Cluster near duplicates without materializing their pairwise links as rows.

Exact duplicates are first collapsed into one node. For each node, the task that finds links emits only the number of
linked rows and one node from its component. A group of n near duplicates therefore produces O(n) rows, not O(n^2).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from snapledger.llm.texts import temp_column_name, with_struct_fields
from snapledger.operators.graphs import connected_components
from snapledger.session import materialize, materialize_lookup

LINK_STATS_SCHEMA = "node bigint, links bigint, root bigint"

_CELLS_PER_BATCH = 1 << 20


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left[i]` with `right[i]` and return the new `roots`, the minimum of each element's component."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def compute_link_stats(
    nodes: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the LINK_STATS_SCHEMA columns for nodes with at least one link.

    Rows of the boolean `adjacency` matrix correspond to a prefix of `nodes` and columns to a suffix; the two may
    overlap. An entry is counted only if its row node precedes its column node.
    """
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    batch_size = max(1, _CELLS_PER_BATCH // max(1, adjacency.shape[1]))
    for start in range(0, len(adjacency), batch_size):
        rows, columns = np.nonzero(adjacency[start : start + batch_size])
        left = rows + start
        right = columns + len(nodes) - adjacency.shape[1]
        left, right = left[left < right], right[left < right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_components(roots, left, right)
    return {
        "node": nodes[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "root": nodes[roots[link_counts > 0]],
    }


def concat_link_stats(link_stats: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    """Concatenate `compute_link_stats` results into one record batch."""
    return pa.record_batch(
        {
            name: np.concatenate([stats[name] for stats in link_stats])
            for name in link_stats[0]
        }
    )


def collapse_exact_duplicates(df: DataFrame) -> DataFrame:
    """Materialize one row per distinct content, with `node`, the minimum `id` as `first_id`, and a `copies` count.

    `df` must have an `id` and a content `digest`. Any other columns must depend only on the content.
    """
    content_cols = [name for name in df.columns if name != "id"]
    deduplicated = df.groupBy(*content_cols).agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    # The generated ids depend on partitioning, so they must be materialized before use.
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))


def build_clusters(nodes: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Return `n_links`, `class_id` (the cluster's minimum id) and `leads` for each `digest` with duplicates or links.

    `leads` marks one representative digest per cluster: the one whose id is `class_id`, with ties broken by the lowest
    digest. `link_stats` is read twice.
    """
    labels = connected_components(
        link_stats.selectExpr("root AS source", "node AS target")
    )
    members = materialize(
        nodes.join(
            link_stats.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .filter("links > 0 OR copies > 1")
        .join(labels, "node", "left")
        .withColumns(
            {
                "n_links": expr("coalesce(links, 0) + copies - 1"),
                "label": coalesce("label", "node"),
            }
        )
        .select("digest", "first_id", "n_links", "label")
    )
    representative = expr(
        "min(struct(isnull(first_id) AS no_id, first_id, digest)) AS leader"
    )
    return members.join(
        materialize_lookup(members.groupBy("label").agg(representative)), "label"
    ).selectExpr(
        "digest",
        "n_links",
        "leader.first_id AS class_id",
        "digest = leader.digest AS leads",
    )


def with_clusters(
    df: DataFrame, id_col: str, digest: Column, clusters: DataFrame, cluster_col: str
) -> DataFrame:
    """Add `n_links` and the cluster id from `build_clusters`. Unmatched rows become singleton clusters."""
    match_col = temp_column_name(df)
    lookup = materialize_lookup(clusters.select(struct("*").alias(match_col)))
    fields = struct(
        coalesce(col(match_col)["n_links"], lit(0)).alias("n_links"),
        coalesce(col(match_col)["class_id"], col(id_col)).alias(cluster_col),
    )
    return with_struct_fields(
        df.join(lookup, digest == col(match_col)["digest"], "left"), fields
    ).drop(match_col)
