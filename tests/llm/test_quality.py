import random
import re
from collections import Counter

import numpy as np

from snapledger.llm.isolation_forest import IsolationForest
from snapledger.llm.quality import score_quality, with_rule_statistics
from snapledger.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "é\n", "é\r\n", "\n", "#", "<|> ", "\t", " ", "\x1c"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(400)
    ] + edge_case_rows()
    stats = with_rule_statistics(with_clashing_columns(documents(spark, rows)))
    actual = collect_sorted(
        stats,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sort_rows(
        (row[0], *reference_counts(row[1] or "")) for row in rows
    )


def test_rejects_held_out_low_quality_documents_that_pass_hard_rules(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion = Counter(
        collect_sorted(scored.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion[1, False] <= 0.03 * confusion[1, True]
        and confusion[0, False] >= 2 * confusion[0, True]
    )
    assert confusion[0, False] > 0


def test_only_hard_rules_reject_without_negative_examples(spark):
    rng = random.Random(2)
    half_repeated = [f"w{i}" for i in range(15)] * 2 + [f"v{i}" for i in range(30)]
    boundary_rows = [
        *enumerate(
            [
                random_text(rng, 49),
                random_text(rng, 50),
                *map(" ".join, [half_repeated, half_repeated[:-1]]),
            ],
            1,
        )
    ]
    labels = spark.createDataFrame(
        [(2, 0, 0), (2, 1, 0), (3, None, 0), (None, 0, 0), (9100, 1, 0)],
        SCHEMAS["labels"],
    )
    scored = score_quality(
        with_clashing_columns(documents(spark, boundary_rows + edge_case_rows())),
        labels,
    )
    assert (
        scored.count() == len(boundary_rows + edge_case_rows())
        and scored.filter("kept = base_failed").isEmpty()
    )
    assert collect_sorted(scored.filter("kept"), "doc_id") == [
        (2,),
        (3,),
        (9008,),
        (9100,),
        (9100,),
        (9100,),
        (9101,),
        (None,),
    ]


def test_handles_empty_input_and_short_texts(spark):
    empty_labels = spark.createDataFrame([], SCHEMAS["labels"])
    assert score_quality(documents(spark, []), empty_labels).isEmpty()
    assert (
        collect_sorted(
            score_quality(documents(spark, [(1, "short"), (2, None)]), empty_labels),
            "kept",
        )
        == [(False,)] * 2
    )


def test_isolation_forest_detects_outliers_and_scores_identical_rows_as_neutral():
    inliers = np.random.default_rng(3).normal(size=(2000, 3))
    outliers = np.array([[7.0, 0, 0], [0, -7, 0], [5, 5, 5]])
    forest = IsolationForest.fit(
        np.vstack([inliers, outliers]), trees=100, tree_rows=256
    )
    assert forest.scores(outliers).min() > np.quantile(forest.scores(inliers), 0.9)
    assert np.allclose(
        IsolationForest.fit(np.ones((50, 3)), trees=5, tree_rows=256).scores(
            np.ones((2, 3))
        ),
        0.5,
    )
