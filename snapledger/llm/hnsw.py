"""Hierarchical navigable small-world (HNSW) graphs (Malkov and Yashunin, 2018) over the unit vectors of one shard.

The vectors arrive in random order, so each layer holds a prefix of them, and node 0 is the entry point. A layer is a
matrix with one row of neighbours per node, padded with -1. Queries and insertions are both batched, so that each step
takes only a few vectorized operations.
"""

import numpy as np

from snapledger.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Neighbours selected per new node (HNSW's M); its degree can grow to twice this. Also the size ratio between layers.
NEW_LINKS = 16
DEGREE = 2 * NEW_LINKS

_BUILD_BEAM = 32
_BATCH = 256
_EXPANSION_BATCH_SIZE = 4
_VALUES_IN_CACHE = 1 << 17


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, bottom layer first."""
    sizes = [num_nodes]
    while sizes[-1] > NEW_LINKS:
        sizes.append(-(-sizes[-1] // NEW_LINKS))
    return sizes


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """Build the HNSW graph and return its layers, bottom layer first."""
    layers = [
        np.full((size, DEGREE), -1, np.int32) for size in layer_sizes(len(vectors))
    ]
    num_inserted = 1
    while num_inserted < len(vectors):
        batch = np.arange(
            num_inserted,
            min(len(vectors), num_inserted + min(4 * num_inserted, _BATCH)),
        )
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            new_nodes = batch[batch < len(layer)]
            nearest, _ = beam_search(
                vectors,
                layer,
                vectors[batch],
                nearest,
                _BUILD_BEAM if len(new_nodes) else 1,
            )
            if len(new_nodes):
                _insert_nodes(vectors, layer, new_nodes, nearest[: len(new_nodes)])
        num_inserted += len(batch)
    return layers


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Descend greedily to the bottom layer and return each query's top `beam_width` nodes and cosine similarities."""
    nearest = np.zeros((len(queries), 1), np.int32)
    for layer in reversed(layers[1:]):
        nearest, _ = beam_search(vectors, layer, queries, nearest, 1)
    return beam_search(vectors, layers[0], queries, nearest, beam_width)


def beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search one layer best-first, keeping each query's top `beam_width` nodes, until all have been expanded."""
    nodes = np.full((len(queries), beam_width), -1, np.int32)
    similarities = np.full((len(queries), beam_width), -np.inf, np.float32)
    is_unexpanded = np.zeros((len(queries), beam_width), bool)
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        candidates = np.sort(candidates, axis=1)
        rows = np.arange(len(active))[:, None]
        is_new = ~visited[active[:, None], candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        query_ids = np.repeat(active, is_new.sum(axis=1))
        node_ids = candidates[is_new]
        visited[query_ids, node_ids] = True
        candidate_similarities = np.full(candidates.shape, -np.inf, np.float32)
        candidate_similarities[is_new] = paired_dots(
            queries, query_ids, vectors, node_ids
        )

        merged_similarities = np.hstack([similarities[active], candidate_similarities])
        top_indices = np.argsort(-merged_similarities, axis=1)[:, :beam_width]
        similarities[active] = merged_similarities[rows, top_indices]
        nodes[active] = np.hstack([nodes[active], np.where(is_new, candidates, -1)])[
            rows, top_indices
        ]
        is_unexpanded[active] = np.hstack([is_unexpanded[active], is_new])[
            rows, top_indices
        ]

        active = active[is_unexpanded[active].any(axis=1)]
        to_expand = (
            active[:, None],
            np.argsort(~is_unexpanded[active], axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ],
        )
        candidates = np.where(
            is_unexpanded[to_expand][..., None], layer[nodes[to_expand]], -1
        ).reshape(-1, to_expand[1].shape[1] * DEGREE)
        is_unexpanded[to_expand] = False
    return nodes, similarities


def paired_dots(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of `left[left_rows[i]]` and `right[right_rows[i]]` for each i."""
    dots = np.empty(len(left_rows), left.dtype)
    chunk_size = max(1, _VALUES_IN_CACHE // left.shape[1])
    for start in range(0, len(dots), chunk_size):
        chunk = slice(start, start + chunk_size)
        dots[chunk] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[chunk], axis=0),
            right.take(right_rows[chunk], axis=0),
        )
    return dots


def undirected_adjacency(layer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the layer's undirected adjacency lists in CSR form: flattened neighbours and per-node offsets."""
    sources, slots = np.nonzero(layer >= 0)
    targets = layer[sources, slots].astype(np.int64)
    sources, targets = np.divmod(
        np.unique([sources << 32 | targets, targets << 32 | sources]), 1 << 32
    )
    return targets, lengths_to_offsets(np.bincount(sources, minlength=len(layer)))


def _insert_nodes(
    vectors: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    search_results: np.ndarray,
) -> None:
    """Link new nodes to their `search_results` and to each other, then add reverse links and prune to `DEGREE`."""
    batch_neighbours = new_nodes[
        np.argsort(-vectors[new_nodes] @ vectors[new_nodes].T, axis=1)[
            :, : NEW_LINKS + 1
        ]
    ]
    selected = _select_diverse_neighbours(
        vectors, new_nodes, np.hstack([search_results, batch_neighbours]), NEW_LINKS
    )
    layer[new_nodes, :NEW_LINKS] = selected

    sources = np.repeat(new_nodes, NEW_LINKS)[selected.ravel() >= 0]
    targets = selected[selected >= 0]
    order = np.lexsort([-paired_dots(vectors, sources, vectors, targets), targets])
    target_offsets = run_offsets(targets[order])
    unique_targets = targets[order[target_offsets[:-1]]]
    counts = np.diff(target_offsets)
    incoming = np.full((len(unique_targets), counts.max(initial=0)), -1, np.int32)
    incoming[
        np.repeat(np.arange(len(unique_targets)), counts), concat_ranges(0, counts)
    ] = sources[order]
    candidates = _deduplicate_candidates(
        np.hstack([layer[unique_targets], incoming[:, :NEW_LINKS]])
    )
    layer[unique_targets] = candidates[:, :DEGREE]
    overflow_rows = np.flatnonzero((candidates[:, DEGREE:] >= 0).any(axis=1))
    for batch in np.split(overflow_rows, range(_BATCH, len(overflow_rows), _BATCH)):
        layer[unique_targets[batch]] = _select_diverse_neighbours(
            vectors, unique_targets[batch], candidates[batch], DEGREE
        )


def _deduplicate_candidates(candidates: np.ndarray) -> np.ndarray:
    """Return each row's distinct nodes, right-padded with -1."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    return np.sort(candidates, axis=1)[:, ::-1]


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select neighbours nearest first, preferring candidates closer to the node than to any already selected.

    This preserves links that lead out of tight clusters. The nearest pruned candidates fill any remaining slots.
    """
    candidates = _deduplicate_candidates(
        np.where(candidates == nodes[:, None], -1, candidates)
    )
    rows = np.arange(len(nodes))[:, None]
    similarities = np.where(
        candidates >= 0,
        (vectors[candidates] @ vectors[nodes, :, None])[..., 0],
        -np.inf,
    )
    order = np.argsort(-similarities, axis=1)
    candidates = candidates[rows, order]
    similarities = similarities[rows, order]
    candidate_vectors = vectors[candidates]
    dominates = np.triu(
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > similarities[:, None, :],
        1,
    )
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1]):
        is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
    return candidates[
        rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :max_neighbours]
    ]
