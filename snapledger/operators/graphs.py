"""Connected components and shortest paths on an edge list with `source` and `target` columns."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from snapledger.operators.groups import with_group_aggregates
from snapledger.session import materialize, materialize_counted, materialize_lookup

EDGES_PER_CHUNK = 1_000_000
_PLAIN_PASSES = 8
_MAX_DOUBLINGS = 28


def star_edges(df: DataFrame, group_keys: Sequence[str], node: str) -> DataFrame:
    """Build edges from each group's minimum node to its other nodes, avoiding an edge for every pair."""
    star_df = with_group_aggregates(df, group_keys, [node], F.min(node).alias("source"))
    return star_df.selectExpr("source", f"{node} AS target").filter("source != target")


def with_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add `component` (the component's minimum node) and `component_rows` (its row count in `nodes`) to each row.

    Node ids are strings or integers. An isolated node forms its own component.
    """
    labels = connected_components(edges).withColumnRenamed("node", node)
    labelled = nodes.join(labels, node, "left").withColumn(
        "label", coalesce("label", node)
    )
    aggregates = F.min(node).alias("component"), expr("count(*) AS component_rows")
    return with_group_aggregates(labelled, ["label"], nodes.columns, *aggregates).drop(
        "label"
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return `node` and `label` for every non-isolated node. Nodes share a label if and only if they are connected.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into its neighbour
    with the smallest hash and relabels the edges. The node count shrinks by a constant factor per iteration regardless
    of graph diameter, and the edge count never grows. Once the edges fit in one chunk, a final pass labels them.
    """
    edges, edge_count = materialize_counted(_to_undirected_edges(edges))
    label_maps = []
    while edge_count > edges_per_chunk:
        candidates = _label_components_per_chunk(
            edges.hint("rebalance", "source"), len(label_maps), edges_per_chunk
        )
        label_map = materialize_lookup(
            candidates.groupBy("node").agg(
                expr("min(struct(label_hash, label)).label AS label")
            )
        )
        label_maps.append(label_map)
        for endpoint in ("source", "target"):
            edges = (
                edges.join(label_map.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges, edge_count = materialize_counted(_to_undirected_edges(edges))

    labels = materialize_lookup(
        _label_components_per_chunk(
            edges.coalesce(1), len(label_maps), edges_per_chunk
        ).drop("label_hash")
    )
    for label_map in reversed(label_maps):
        joined = label_map.join(labels.toDF("label", "later_label"), "label", "left")
        labels = materialize_lookup(
            joined.selectExpr("node", "coalesce(later_label, label) AS label")
        )
    return labels


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins` over directed edges, with its minimum `hops` and nearest `origin`.

    Ties go to the smallest origin. Runs a breadth-first search that materializes only newly visited nodes in each
    iteration. Nodes still unvisited after a few iterations lie on long chains, which are traversed by pointer jumping.
    """
    edges = materialize(
        edges.filter("source != target").distinct().withColumn("length", lit(1))
    )
    visited = frontier = materialize(
        origins.selectExpr("node", "0 AS hops", "node AS origin").distinct()
    )
    for _ in range(_PLAIN_PASSES):
        candidates = _shortest_path_per_node(_candidate_paths(frontier, edges)).drop(
            "improved"
        )
        frontier, frontier_size = materialize_counted(
            candidates.join(visited, "node", "left_anti")
        )
        if not frontier_size:
            return visited
        visited = visited.union(frontier)

    # Keep only edges whose target is unvisited and whose source is in the frontier or still has an incoming edge.
    edges = edges.join(visited.selectExpr("node AS target"), "target", "left_anti")
    candidate_sources = edges.selectExpr("target AS source").union(
        frontier.select("node")
    )
    remaining_paths = _relax_with_pointer_jumping(
        frontier, materialize(edges.join(candidate_sources, "source", "left_semi"))
    )
    return visited.union(remaining_paths.filter(f"hops > {_PLAIN_PASSES}"))


def _relax_with_pointer_jumping(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of improved nodes, plus one shortcut into each node, until no path improves.

    Shortcuts double in length each iteration. They go through the predecessor with the lowest out-degree, so they
    follow chains rather than hubs.
    """
    edges_with_degree = with_group_aggregates(
        edges, ["source"], ["target"], expr("count(*) AS fan")
    )
    predecessor = expr("min_by(source, struct(fan, xxhash64(source))) AS source")
    shortcuts = edges_with_degree.groupBy("target", "length").agg(predecessor)
    paths = frontier.withColumn("improved", lit(True))
    for iteration in itertools.count(1):
        new_paths = _candidate_paths(paths.filter("improved"), edges)
        if iteration <= _MAX_DOUBLINGS:
            shortcuts = materialize(_double_shortcuts(shortcuts))
            new_paths = new_paths.union(_candidate_paths(paths, shortcuts))
        candidates = paths.withColumn("improved", lit(False)).union(new_paths)
        paths, improved_count = materialize_counted(
            _shortest_path_per_node(candidates), "count_if(improved)"
        )
        if not improved_count:
            return paths.drop("improved")


def _candidate_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    joined = edges.join(paths.withColumnRenamed("node", "source"), "source")
    return joined.selectExpr(
        "target AS node", "hops + length AS hops", "origin", "true AS improved"
    )


def _shortest_path_per_node(candidates: DataFrame) -> DataFrame:
    """Keep the shortest path per node. A candidate equal to the current path does not count as an improvement."""
    shortest = expr("min(struct(hops, origin, improved)) AS best")
    return candidates.groupBy("node").agg(shortest).select("node", "best.*")


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    first_halves = shortcuts.selectExpr("source", "target AS middle")
    second_halves = shortcuts.selectExpr(
        "source AS middle", "target", "2 * length AS length"
    )
    return second_halves.join(first_halves, "middle").drop("middle")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("source != target")
    return non_loop_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _label_components_per_chunk(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Return, per chunk, each `node` with its `label` (the connected node with the smallest hash) and `label_hash`.

    Each task computes connected components within a bounded chunk, which often merges far more than direct neighbours.
    Any partitioning of the edges is correct, so Spark can split a high-degree node's edges across many tasks.
    """

    def label_chunk(chunk: pa.Table) -> pa.Table:
        endpoints = (
            pa.chunked_array(chunk["source"].chunks + chunk["target"].chunks)
            .dictionary_encode()
            .combine_chunks()
        )
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [chunk["source_hash"].to_numpy(), chunk["target_hash"].to_numpy()]
        )
        # Union-find on nodes numbered by hash: link each root to its smallest adjacent root, then compress paths.
        hash_order = np.argsort(hashes)
        sources, targets = np.split(np.argsort(hash_order)[codes], 2)
        roots = np.arange(len(hash_order))
        while (roots[sources] != roots[targets]).any():
            root_pairs = np.sort([roots[sources], roots[targets]], axis=0)
            np.minimum.at(roots, root_pairs[1], root_pairs[0])
            while (roots[roots] != roots).any():
                roots = roots[roots]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.table(
            {
                "node": nodes,
                "label": nodes.take(roots),
                "label_hash": hashes[hash_order][roots],
            }
        )

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield from label_chunk(pa.Table.from_batches(chunk)).to_batches()
                chunk = []
        if chunk:
            yield from label_chunk(pa.Table.from_batches(chunk)).to_batches()

    node_type = edges.schema["source"].dataType.simpleString()
    hash_exprs = (
        f"xxhash64({seed}, {endpoint}) AS {endpoint}_hash"
        for endpoint in ("source", "target")
    )
    return edges.selectExpr("*", *hash_exprs).mapInArrow(
        label_chunks, f"node {node_type}, label {node_type}, label_hash bigint"
    )
