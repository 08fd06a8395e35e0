import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.llm.substring_dedup import remove_repeated_substrings
from snapledger.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


def reference_substring_dedup(rows, length):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_doc.update(
            (text[start : start + length], doc_id)
            for start in range(len(text) - length + 1)
        )
    result = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if doc_id is not None and first_doc[text[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, removal_mask) if not removed),
            )
        )
    return sort_rows(result)


def run_substring_dedup(docs, **options):
    return collect_sorted(
        remove_repeated_substrings(docs, **options),
        "doc_id",
        "n_bytes",
        "removed",
        "kept",
    )


def generate_overlapping_texts(count):
    """Generate texts that mix random words with substrings of shared passages, many close to 50 bytes long."""
    rng = random.Random(1)
    passages = [random_text(rng, 60), random_text(rng, 40, "ru"), "ab" * 100, "a" * 200]

    def sample_substring():
        start = rng.randrange(60)
        return rng.choice(passages)[
            start : start + rng.choice([24, 25, 26, 48, 49, 50, 51, 52, 75, 140])
        ]

    texts = [
        "".join(
            sample_substring() + random_text(rng, rng.randrange(4)) for _ in range(4)
        )
        for _ in range(count)
    ]
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 20_000, "hot_anchor": 15}],
    ids=["one shard", "hot anchors"],
)
def test_removal_matches_brute_force(spark, options):
    long_text = edge_case_rows()[8][1]
    rows = [
        *generate_overlapping_texts(200),
        *edge_case_rows(),
        (9500, "y" + long_text[1000:150_000] + "x" * 60),
    ]
    assert run_substring_dedup(
        with_clashing_columns(documents(spark, rows)), **options
    ) == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize("length", [7, 100])
def test_custom_min_length_with_duplicate_rows_exceeding_shard_size(spark, length):
    rows = generate_overlapping_texts(60) + generate_overlapping_texts(30)[-1:] * 40
    assert run_substring_dedup(
        documents(spark, rows), min_length=length, shard_bytes=5000
    ) == reference_substring_dedup(rows, length)


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(random.Random(2), 40)[:80]
    rows = [(1, text[:40]), (2, text[40:]), (3, text), (4, text[:49]), (5, text[:50])]
    assert [len(kept) for *_, kept in run_substring_dedup(documents(spark, rows))] == [
        40,
        40,
        80,
        49,
        0,
    ]


def test_handles_empty_input_and_no_candidate_windows(spark):
    assert run_substring_dedup(documents(spark, [])) == []
    rows = [(None, "x" * 80), (1, "short"), (2, None)]
    assert run_substring_dedup(
        documents(spark, rows), shard_bytes=50
    ) == reference_substring_dedup(rows, 50)


def reference_suffix_sort(suffixes, groups):
    order = sorted(range(len(groups)), key=lambda row: (groups[row], suffixes[row]))
    lcp_lengths = [
        (
            len(os.path.commonprefix([suffixes[prev_row], suffixes[row]]))
            if rank and groups[prev_row] == groups[row]
            else -1
        )
        for rank, (prev_row, row) in enumerate(zip([0, *order], order))
    ]
    return [order, lcp_lengths]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=6),
        ),
        max_size=70,
    )
)
def test_suffix_sort_matches_builtin_sort(rows):
    groups = [group for group, _ in rows]
    suffixes = [bytes(suffix) for _, suffix in rows]
    actual = sort_suffixes(
        np.frombuffer(b"".join(suffixes), np.uint8).reshape(-1, 6),
        np.array(groups, int),
    )
    assert [array.tolist() for array in actual] == reference_suffix_sort(
        suffixes, groups
    )


def test_suffix_sort_detects_hash_collision_and_retries_with_next_base():
    # With base 1, all permutations of the same bytes have the same hash.
    suffixes = [b"baaa", b"abab"]
    matrix = np.frombuffer(b"".join(suffixes), np.uint8).reshape(2, 4)
    groups = np.zeros(2, int)
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(matrix, groups, bases=[1])
    assert [
        array.tolist() for array in sort_suffixes(matrix, groups, bases=[1, 257])
    ] == reference_suffix_sort(suffixes, [0, 0])
