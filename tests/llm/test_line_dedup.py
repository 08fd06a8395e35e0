import random

import pytest
import xxhash
from pyspark.sql.functions import col

from snapledger.llm.line_dedup import split_line_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_chunks(text, radius=1):
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
    hashes = [
        xxhash.xxh64_intdigest(lines[i].encode(), seed=42) for i in nonblank_indices
    ]
    rolling_hashes = [
        None,
        *(
            to_signed_int64((prev << 1 | prev >> 63) ^ curr)
            for prev, curr in zip(hashes, hashes[1:])
        ),
    ]
    boundaries, last_min_index, ties = [], 0, 0
    for i in range(radius + 1, len(hashes) - radius):
        if rolling_hashes[i] == min(rolling_hashes[i - radius : i + radius + 1]):
            ties = ties + 1 if i - last_min_index <= radius else 0
            last_min_index = i
            if ties % (radius + 1) == 0:
                boundaries.append(nonblank_indices[i])
    return [
        lines[start:stop]
        for start, stop in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def reference_line_dedup(rows):
    seen, results = set(), {}
    distinct_docs = {row[:2] for row in rows if row[1] is not None}
    for doc_id, text in sorted(distinct_docs, key=lambda row: (row[0] is None, row[0])):
        retained_lines = []
        for chunk in reference_chunks(text):
            nonblank_lines = tuple(line for line in chunk if line.encode().strip())
            if nonblank_lines not in seen or len(nonblank_lines) < 2:
                retained_lines += chunk
            seen.add(nonblank_lines)
        results[doc_id, text] = "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )
    return sort_rows((row[0], *results.get(row[:2], (None, 0))) for row in rows)


def lines(rng, count):
    return [random_text(rng, 6) for _ in range(count)]


@pytest.mark.parametrize("radius", [1, 3])
def test_chunk_boundaries_are_local_minima_of_rolling_hash(spark, radius):
    texts = ["\n".join(lines(random.Random(count), count)) for count in range(30)]
    chunked_df = documents(spark, enumerate(texts)).withColumn(
        "chunks", split_line_chunks(col("text"), radius)
    )
    assert dict(collect_sorted(chunked_df, "text", "chunks")) == {
        text: reference_chunks(text, radius) for text in texts
    }


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    blocks = [
        lines(rng, 9),
        lines(rng, 4),
        lines(rng, 1),
        ["", " ", "", "\r"],
        ["same"] * 5,
    ]
    segments = [lines(rng, rng.randrange(3)) + rng.choice(blocks) for _ in range(450)]
    texts = [sum(segments[start::150], []) for start in range(150)]
    rows = [
        (doc_id, "\n".join(text)) for doc_id, text in enumerate(texts + texts[:1] * 80)
    ] + edge_case_rows()
    deduped_df = remove_repeated_chunks(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted(
        deduped_df.filter("hash = 'extra'"), "doc_id", "text", "n_removed_lines"
    ) == reference_line_dedup(rows)


def test_removes_interior_of_shifted_block_and_keeps_unique_lines(spark):
    rng = random.Random(2)
    block = lines(rng, 40)
    unique_lines = [(lines(rng, shift), lines(rng, 3)) for shift in range(12)]
    docs_df = documents(
        spark,
        enumerate(
            "\n".join(prefix + block + suffix) for prefix, suffix in unique_lines
        ),
    )
    first, *rest = remove_repeated_chunks(docs_df).orderBy("doc_id").collect()
    assert first.n_removed_lines == 0
    for row, (prefix, suffix) in zip(rest, unique_lines[1:]):
        assert row.n_removed_lines >= 30
        assert [
            line for line in row.text.split("\n") if line not in block
        ] == prefix + suffix


@pytest.mark.parametrize("count", [100, 101, 150_000])
def test_deduplicates_runs_of_identical_lines_within_and_across_documents(spark, count):
    rng = random.Random(3)
    unique_lines = [(lines(rng, 3), lines(rng, 3)), (lines(rng, 4), lines(rng, 2))]
    docs_df = documents(
        spark,
        enumerate(
            "\n".join(prefix + ["same"] * count + suffix)
            for prefix, suffix in unique_lines
        ),
    )
    deduped_rows = remove_repeated_chunks(docs_df).orderBy("doc_id").collect()
    # Up to five repeated lines share a chunk with adjacent unique lines; the first document also keeps the first pair.
    for row, (prefix, suffix), max_retained in zip(
        deduped_rows, unique_lines, [7, 5], strict=True
    ):
        assert row.n_removed_lines >= count - max_retained
        assert [
            line for line in row.text.split("\n") if line != "same"
        ] == prefix + suffix


@pytest.mark.parametrize(
    "radius, pattern", [(1, ["same"]), (3, ["same"]), (3, ["tick", "tock"])]
)
def test_deduplicates_periodic_text_and_empties_its_duplicate(spark, radius, pattern):
    text = "\n".join(pattern * 100)
    first, duplicate = (
        remove_repeated_chunks(documents(spark, [(1, text), (2, text)]), radius)
        .orderBy("doc_id")
        .collect()
    )
    assert set(first.text.split("\n")) == set(
        pattern
    ) and first.n_removed_lines >= 85 * len(pattern)
    assert duplicate.text == ""


def test_empties_duplicates_regardless_of_blank_lines(spark):
    paragraphs = lines(random.Random(4), 20)
    original = "\n\n".join(paragraphs)
    duplicates = [
        original,
        f"\n\n{original}\n",
        "\n".join(paragraphs),
        "\n \n\t\n".join(paragraphs),
    ]
    deduped_df = remove_repeated_chunks(
        documents(spark, enumerate([original, *duplicates]))
    )
    emptied_rows = [
        (doc_id, "", text.count("\n") + 1) for doc_id, text in enumerate(duplicates, 1)
    ]
    assert collect_sorted(deduped_df, "doc_id", "text", "n_removed_lines") == [
        (0, original, 0),
        *emptied_rows,
    ]


def test_scales_linearly_with_line_count(spark):
    text = "\n".join(map(str, range(150_000)))
    deduped_df = remove_repeated_chunks(documents(spark, [(1, text), (2, text)]))
    assert collect_sorted(deduped_df, "doc_id", "text", "n_removed_lines") == [
        (1, text, 0),
        (2, "", 150_000),
    ]


def test_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
