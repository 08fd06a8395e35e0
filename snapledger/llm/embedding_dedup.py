"""Detect near-duplicate embeddings with a sharded HNSW index.

The distinct vectors of each label are hash-partitioned into shards of bounded size, each with its own graph. Every
vector queries every shard of its label: each task searches a pair of shards in both directions, so a link is found if
either endpoint retrieves it. To choose a beam width, a task audits the recall of sampled queries against brute force,
and doubles the width until the audit passes. Links are verified in float64 and merged into connected components.
"""

import itertools
import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from snapledger.llm import hnsw
from snapledger.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from snapledger.llm.links import (
    LINK_STATS_SCHEMA,
    collapse_exact_duplicates,
    build_clusters,
    compute_link_stats,
    with_clusters,
)
from snapledger.session import materialize, materialize_lookup

log = logging.getLogger(__name__)

_QUERY_BATCH_SIZE = 512

# Also expand nodes within this margin below the threshold, as they may lead to more matches.
_MARGIN = 0.05


@dataclass(frozen=True)
class SearchSettings:
    """Similarity threshold and approximate nearest neighbour search parameters.

    A search starts with a beam width of `first_beam`. The recall audit uses `audit_queries` real queries and the same
    number of synthetic queries, each just above the threshold for a vector in the shard. It passes if the mean
    per-query recall of each set is at least `recall`.
    """

    threshold: float = 0.93
    recall: float = 0.99
    shard_vectors: int = 8192
    first_beam: int = 16
    audit_queries: int = 256


def cluster_embeddings(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Add `n_links`, `component_id` (the component's minimum vec_id) and `kept` (whether that is the row's vec_id).

    Two rows are linked if they share a non-null `label` and an `embedding` dimension, and their cosine similarity meets
    the threshold. Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Duplicate
    rows are linked to each other. Rows with a null vec_id are clustered, but never supply a component ID. Other columns
    are preserved unless their names collide with the output columns.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = (
        col("label").isNotNull()
        & forall(
            vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
        )
        & exists(vector, lambda value: value != 0)
    )
    group_key = concat_ws(" ", F.size(vector), col("label").cast("string"))
    digest = when(
        is_valid, unhex(sha2(concat(group_key, col("embedding").cast("string")), 256))
    )
    columns = (
        col("vec_id").alias("id"),
        digest.alias("digest"),
        group_key.alias("group"),
        "embedding",
    )
    nodes = collapse_exact_duplicates(embeddings.filter(is_valid).select(*columns))

    def match_shard_pair(shard_pair: pa.Table) -> pa.Table:
        return _match_shards(shard_pair, settings)

    match_results = materialize(
        _build_index(nodes, settings.shard_vectors)
        .withColumn("partner", explode(sequence(lit(0), col("shards") - 1)))
        .groupBy("group", least("shard", "partner"), greatest("shard", "partner"))
        .applyInArrow(
            match_shard_pair, f"{LINK_STATS_SCHEMA}, beam bigint, recall double"
        )
    )
    audit_summary = match_results.selectExpr(
        "count(beam) AS searches",
        "max(beam) AS widest_beam",
        "min(recall) AS lowest_recall",
    )
    log.info("Recall audits: %s", audit_summary.first().asDict())
    link_stats = match_results.filter("node IS NOT NULL")
    clustered = with_clusters(
        embeddings, "vec_id", digest, build_clusters(nodes, link_stats), "component_id"
    )
    return clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


class Shard:
    """Double-precision unit vectors and their HNSW graph."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self._layers = vectors, layers
        self._rough = vectors.astype(np.float32)
        self._neighbours, self._offsets = hnsw.undirected_adjacency(layers[0])

    def audit(self, queries: np.ndarray, settings: SearchSettings) -> tuple[int, float]:
        """Return the first beam width that meets the recall target, and its measured recall.

        Real matches can be too rare to estimate recall, so synthetic queries at the threshold are evaluated as well.
        The lower of the two recalls is used, so that neither set masks the other's false negatives. Self-matches are
        excluded if `queries` is `self.vectors`.
        """
        sample = queries[-settings.audit_queries :]
        audit_queries = np.vstack(
            [
                sample,
                _sample_perturbed_vectors(
                    self.vectors, settings.audit_queries, settings.threshold
                ),
            ]
        )
        expected = audit_queries @ self.vectors.T >= settings.threshold
        if queries is self.vectors:
            np.fill_diagonal(expected[: len(sample), -len(sample) :], False)
        matched_rows = np.flatnonzero(expected.any(axis=1))
        audit_queries = audit_queries[matched_rows]
        expected = expected[matched_rows]
        is_real = matched_rows < len(sample)
        for doublings in itertools.count():
            beam_width = settings.first_beam << doublings
            query_recalls = (
                self.search(audit_queries, beam_width, settings.threshold) & expected
            ).sum(axis=1) / expected.sum(axis=1)
            recall = min(
                (
                    float(query_recalls[mask].mean())
                    for mask in (is_real, ~is_real)
                    if mask.any()
                ),
                default=1.0,
            )
            if recall >= settings.recall or beam_width >= len(self.vectors):
                return beam_width, recall

    def search(
        self, queries: np.ndarray, beam_width: int, threshold: float
    ) -> np.ndarray:
        """Return a query-by-vector match mask. Every hit is expanded, so `beam_width` doesn't cap the match count."""
        matches = np.zeros((len(queries), len(self.vectors)), bool)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            batch_matches = matches[start : start + _QUERY_BATCH_SIZE]
            if beam_width >= len(self.vectors):
                batch_matches[:] = batch @ self.vectors.T >= threshold
                continue
            nodes, similarities = hnsw.search(
                self._rough, self._layers, batch.astype(np.float32), beam_width
            )
            is_near = similarities >= threshold - _MARGIN
            for row in np.flatnonzero(is_near.any(axis=1)):
                batch_matches[
                    row, self._spread(batch[row], nodes[row, is_near[row]], threshold)
                ] = True
        return matches

    def _spread(
        self, query: np.ndarray, frontier: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return verified matches for `query` by breadth-first search through matching and near-threshold nodes."""
        visited = np.zeros(len(self.vectors), bool)
        matches = []
        while len(frontier):
            visited[frontier] = True
            similarities = self.vectors[frontier] @ query
            matches.append(frontier[similarities >= threshold])
            near_nodes = frontier[similarities >= threshold - _MARGIN]
            reached = np.zeros_like(visited)
            reached[
                self._neighbours[
                    concat_ranges(
                        self._offsets[near_nodes],
                        self._offsets[near_nodes + 1] - self._offsets[near_nodes],
                    )
                ]
            ] = True
            frontier = np.flatnonzero(reached & ~visited)
        return np.concatenate(matches)


def _sample_perturbed_vectors(
    vectors: np.ndarray, num_samples: int, threshold: float
) -> np.ndarray:
    """Sample unit `vectors` and randomly rotate each so that its similarity to the original just meets `threshold`."""
    rng = np.random.default_rng(0)
    samples = vectors[np.resize(rng.permutation(len(vectors)), num_samples)]
    if vectors.shape[1] == 1:
        return samples
    orthogonal = rng.normal(size=samples.shape)
    orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
    # Stay just above the threshold, so that rounding error can't drop the match.
    cosine = np.clip(threshold + 1e-9, -1, 1)
    return cosine * samples + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def _build_index(nodes: DataFrame, vectors_per_shard: int) -> DataFrame:
    """Materialize the index: each node with its `shard`, its group's `shards` count and its per-layer `neighbours`."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("digest")
        layers = hnsw.build_layers(_unit_vectors(shard).astype(np.float32))
        offsets, layer_rows = _unpack_layers(len(shard))
        adjacency = np.zeros((offsets[-1], hnsw.DEGREE), np.int32)
        adjacency[np.concatenate(layer_rows)] = np.concatenate(layers)
        return shard.append_column(
            "neighbours", list_array(adjacency.ravel(), offsets * hnsw.DEGREE)
        )

    shard_counts = materialize_lookup(
        nodes.groupBy("group").agg(
            ceil(F.count("*") / vectors_per_shard).alias("shards")
        )
    )
    sharded_nodes = nodes.join(shard_counts, "group").withColumn(
        "shard", pmod(xxhash64("digest"), "shards")
    )
    schema = sharded_nodes.withColumn("neighbours", lit(None).cast("array<int>")).schema
    return materialize(
        sharded_nodes.groupBy("group", "shard").applyInArrow(build_shard_index, schema)
    )


def _unpack_layers(num_nodes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the per-node offsets and per-layer row indices for adjacency lists stored contiguously by node."""
    sizes = hnsw.layer_sizes(num_nodes)
    offsets = lengths_to_offsets((np.arange(num_nodes)[:, None] < sizes).sum(axis=1))
    return offsets, [offsets[:size] + level for level, size in enumerate(sizes)]


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _match_shards(shard_pair: pa.Table, settings: SearchSettings) -> pa.Table:
    """Return statistics for the links within one shard or between two, plus one recall audit row per search."""
    shard_pair = shard_pair.sort_by([("shard", "ascending"), ("digest", "ascending")])
    shards = []
    for _, start, count in zip(
        *np.unique(
            shard_pair["shard"].to_numpy(), return_index=True, return_counts=True
        )
    ):
        shard_rows = shard_pair.slice(start, count)
        adjacency = (
            shard_rows["neighbours"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, hnsw.DEGREE)
        )
        shards.append(
            Shard(
                _unit_vectors(shard_rows),
                [adjacency[indices] for indices in _unpack_layers(count)[1]],
            )
        )

    left, right, audits = shards[0], shards[-1], []

    def find_matches(query_shard: Shard, index_shard: Shard) -> np.ndarray:
        beam_width, recall = index_shard.audit(query_shard.vectors, settings)
        audits.append({"beam": beam_width, "recall": recall})
        return index_shard.search(query_shard.vectors, beam_width, settings.threshold)

    if len(shards) == 2:
        matches = find_matches(left, right)
        matches |= find_matches(right, left).T
    elif shard_pair["shard"][0] == shard_pair["partner"][0]:
        matches = find_matches(left, left)
        matches |= matches.T
    else:
        # The partner shard is empty because no vector hashed to it.
        matches = np.zeros((0, 0), bool)
    link_stats = pa.table(
        compute_link_stats(
            shard_pair["node"].to_numpy(), shard_pair["copies"].to_numpy(), matches
        )
    )
    audit_rows = pa.Table.from_pylist(
        audits, pa.schema({"beam": pa.int64(), "recall": pa.float64()})
    )
    return pa.concat_tables([link_stats, audit_rows], promote_options="default")
