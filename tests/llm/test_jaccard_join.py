import random
import re

import numpy as np
import pytest

from snapledger.llm.arrays import lengths_to_offsets
from snapledger.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
    intersection_counts,
)
from tests.llm.corpus import (
    reference_components,
    documents,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
    words,
)

# Limits low enough to force bucket splits and multi-tile groups on the test corpus.
SMALL_JOIN_SETTINGS = JoinSettings(bucket_limit=4, tile_texts=16)


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return tokens


def corpus():
    """Generate near and exact duplicates, a chain of edits, pairs around the threshold and texts sharing a passage."""
    rng = random.Random(1)
    cluster_base = words(rng, 200)
    passage = words(rng, 80)
    chain = [words(rng, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    originals = [words(rng, 120) for _ in range(25)]
    texts = [
        *(apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(70)),
        *[originals[0]] * 40,
        *chain,
        *originals,
        *(apply_random_edits(rng, text, rng.randint(2, 4)) for text in originals),
        *(passage + words(rng, rng.randrange(5, 90)) for _ in range(60)),
        # Pairs with Jaccard similarity of exactly 0.8 and just below it.
        *([f"w{i}" for i in range(length)] for length in (54, 44, 35)),
        ["too", "short"],
        ["too\n", "short"],
        ["too", "short", "too"],
    ]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(text)) for doc_id, text in enumerate(texts)
    ] + edge_case_rows()


def reference_clusters(rows):
    def extract_shingles(text):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = [extract_shingles(row[1]) for row in rows]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    return reference_components([row[0] for row in rows], is_linked)


@pytest.mark.parametrize(
    "settings", [JoinSettings(), SMALL_JOIN_SETTINGS], ids=["default", "cramped"]
)
def test_links_and_clusters_match_brute_force(spark, settings):
    joined_df = jaccard_join(
        with_clashing_columns(documents(spark, corpus())), settings
    )
    assert collect_sorted(
        joined_df.filter("digest = 'extra'"), "doc_id", "n_links", "class_id"
    ) == reference_clusters(corpus())


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(2)
    text = random_text(rng, 200)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " else"),
        (4, text),
        (None, text),
        (6, None),
        *edge_case_rows(),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (3, 6, *range(9001, 9009), 9100, 9100, 9101)
    ]


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_run_count_increases_with_recall_and_depth():
    assert (
        JoinSettings(recall=0.9).runs
        < JoinSettings().runs
        < JoinSettings(max_depth=8).runs
    )
    assert JoinSettings(threshold=1).runs == 1


def test_intersection_counts_with_frequent_and_rare_values():
    rng = random.Random(3)
    value_lists = [
        [int(rng.paretovariate(0.4)) % 500 for _ in range(rng.randrange(60))]
        for _ in range(50)
    ]
    actual = intersection_counts(
        np.array(sum(value_lists, []), np.uint64),
        lengths_to_offsets(np.array([len(values) for values in value_lists])),
    )
    assert (
        np.triu(actual)
        == np.triu(
            [
                [len(set(left) & set(right)) for right in value_lists]
                for left in value_lists
            ]
        )
    ).all()
