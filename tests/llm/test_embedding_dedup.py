import math

import numpy as np
import pytest

from snapledger.llm import hnsw
from snapledger.llm.embedding_dedup import SearchSettings, Shard, cluster_embeddings
from snapledger.llm.tables import SCHEMAS
from tests.llm.corpus import reference_components, collect_sorted, with_clashing_columns


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors(num_base_vectors, dimensions=32):
    """Generate isolated vectors, pairs on both sides of the threshold, a dense cluster and a chain with distant ends."""
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(num_base_vectors, dimensions)))
    near_duplicates = (
        base[:80]
        + l2_normalize(rng.normal(size=(80, dimensions)))
        * np.linspace(0.25, 0.5, 80)[:, None]
    )
    dense_cluster = base[100] + 0.1 * l2_normalize(rng.normal(size=(150, dimensions)))
    angles = np.arange(1, 9)[:, None] * 0.3
    chain = np.cos(angles) * base[101] + np.sin(angles) * base[102]
    return rng.permutation(
        np.vstack([base, near_duplicates, dense_cluster, chain])
    ).astype(np.float32)


def edge_case_vectors():
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    return [
        *(
            (5000 + 2 * i + copy, vector, 1)
            for i, vector in enumerate(vectors)
            for copy in range(2)
        ),
        *[(5100, [1.0, 2.0], None), (5101, [1.0, 2.0], None)],
        *[(5102, [1.0, 2.0], 1)] * 2,
        *[
            (None, [2.0, 4.0], 1),
            (5103, [2.0**120, 2.0**121], 1),
            (5104, [1.0, 2.0], 2),
            (5102, [-1.0, 2.0], 1),
        ],
        *[(5105, [1.0, 2.0, 0.0], 1), (None, [3.0], 1)],
    ]


def reference_clusters(rows):
    def to_unit_vector(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / np.linalg.norm(vector) if is_valid else np.zeros(0)

    unit_vectors = [to_unit_vector(vector) for _, vector, _ in rows]

    def is_linked(i, j):
        comparable = rows[i][2] is not None and rows[i][2] == rows[j][2]
        left, right = unit_vectors[i], unit_vectors[j]
        return comparable and len(left) == len(right) and left @ right >= 0.93

    return reference_components([row[0] for row in rows], is_linked)


@pytest.mark.parametrize("shard_vectors", [8192, 200])
def test_links_and_components_match_brute_force(spark, shard_vectors):
    rows = [
        (vec_id, vector, int(vec_id % 10 > 0))
        for vec_id, vector in enumerate(make_test_vectors(400).tolist())
    ]
    rows += [(1000 + copy, rows[7][1], 1) for copy in range(100)] + edge_case_vectors()
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMAS["embeddings"])
    )
    clustered_df = cluster_embeddings(
        embeddings_df, SearchSettings(shard_vectors=shard_vectors)
    )
    assert collect_sorted(
        clustered_df, "vec_id", "n_links", "component_id"
    ) == reference_clusters(rows)
    assert clustered_df.filter(
        "kept != (vec_id <=> component_id) OR digest != 'extra'"
    ).isEmpty()


def test_empty_shards_do_not_double_count_links(spark):
    rows = [(vec_id, [1.0, vec_id / 100], 0) for vec_id in range(8)]
    clustered_df = cluster_embeddings(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]),
        SearchSettings(shard_vectors=1),
    )
    assert collect_sorted(clustered_df, "n_links", "component_id") == [(7, 0)] * 8


def test_empty_input(spark):
    assert cluster_embeddings(
        spark.createDataFrame([], SCHEMAS["embeddings"])
    ).isEmpty()


def test_audit_increases_beam_width_when_recall_is_low():
    vectors = l2_normalize(make_test_vectors(2500, dimensions=64).astype(float))
    shard = Shard(vectors, hnsw.build_layers(vectors.astype(np.float32)))
    queries = l2_normalize(
        vectors[:600]
        + 0.3 * l2_normalize(np.random.default_rng(4).normal(size=(600, 64)))
    )
    expected = queries @ vectors.T >= 0.93

    def compute_recall(matches):
        assert not (matches & ~expected).any()
        return (matches.sum(axis=1) / expected.sum(axis=1)).mean()

    settings = SearchSettings(first_beam=1)
    assert compute_recall(shard.search(queries, settings.first_beam, 0.93)) < 0.95
    beam_width, audited_recall = shard.audit(queries, settings)
    assert 1 < beam_width <= 128 and audited_recall >= settings.recall
    assert compute_recall(shard.search(queries, beam_width, 0.93)) >= 0.98


@pytest.mark.parametrize("within_shard", [False, True])
def test_self_matches_do_not_mask_missed_links(within_shard):
    vectors = l2_normalize(np.random.default_rng(5).normal(size=(600, 32)))
    near_duplicates = l2_normalize(vectors[100:102] + 0.3 * vectors[200:202])
    if within_shard:
        vectors = np.vstack([vectors, near_duplicates])
    layers = hnsw.build_layers(vectors.astype(np.float32))
    # Deliberately corrupt the graph so the two vectors that the near-duplicates match are unreachable.
    layers[0][100:102] = layers[0][np.isin(layers[0], [100, 101])] = -1
    shard = Shard(vectors, layers)
    beam_width, _ = shard.audit(
        shard.vectors if within_shard else near_duplicates, SearchSettings()
    )
    assert shard.search(near_duplicates, beam_width, 0.93)[[0, 1], [100, 101]].all()


def test_hnsw_neighbours_are_unique_and_within_layer():
    layers = hnsw.build_layers(l2_normalize(make_test_vectors(400)))
    assert [len(layer) for layer in layers] == [638, 40, 3]
    for layer in layers:
        for node, neighbours in enumerate(layer):
            linked = neighbours[neighbours >= 0].tolist()
            assert (
                linked
                and len(set(linked)) == len(linked)
                and node not in linked
                and max(linked) < len(layer)
            )
