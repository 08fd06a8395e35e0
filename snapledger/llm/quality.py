"""Filter documents by quality using two hard rules, then an isolation forest over text statistics.

The forest scores anomalies without supervision. Labels are used only to calibrate the rejection threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, ceil, col, expr, lit

from snapledger.llm.arrays import (
    binary_array,
    factorize,
    owners,
    run_sums,
    get_string_buffers,
)
from snapledger.llm.isolation_forest import IsolationForest
from snapledger.llm.tables import get_consistent_labels, bounded_sample
from snapledger.llm.texts import (
    WORD_PATTERN,
    Words,
    split_words,
    apply_text_udf,
    with_struct_fields,
)
from snapledger.session import materialize, materialize_counted

SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = b".,;:!?"

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_sentence_marks",
    "n_letter_words",
    "n_short_words",
]

# All features are ratios, so length alone doesn't make a document anomalous. Repeated words also cover repeated lines.
_FEATURES = [
    "word_chars / (n_letter_words + 1)",
    "n_symbols / word_chars",
    "n_capitals / word_chars",
    "n_sentence_marks / n_words",
    "n_repeat_words / n_words",
    "n_letter_words / n_words",
    "n_short_words / n_words",
]

_SHORT_WORD = 3
_WINDOW_WORDS = 3
_SCORE_STEPS = 1000


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the COUNTS columns, computed over the full `text`, overwriting existing ones. Null texts get all zeros.

    In order, they count words; code points in words; SYMBOLS; lines that contain a word and duplicate an earlier line;
    words in a trigram repeated within the text; ASCII uppercase letters; SENTENCE_MARKS; words containing a letter; and
    short words containing a letter, a language-independent proxy for stop words.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            ", ".join(f"{name} bigint" for name in COUNTS), lambda: _compute_text_counts
        ),
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, n_trees: int = 200, rows_per_tree: int = 256
) -> DataFrame:
    """Return each row's doc_id, the COUNTS, `base_failed`, the `anomaly` score, its `threshold`, and `kept`.

    The forest is fitted on a hash-based sample of at most `n_trees` x `rows_per_tree` rows and scores all rows. The
    threshold minimises misclassifications among rows that pass the hard rules and have `quality` 0 or 1 in `labels`.
    Null labels and ids with conflicting labels are excluded. Without low-quality examples, the forest rejects nothing.

    Null and empty texts fail the hard rules. Identical texts get identical results regardless of doc_id. Other columns
    are ignored.
    """
    stats = with_rule_statistics(docs.select("doc_id", "text")).withColumn(
        "base_failed", expr(BASE_FAILED)
    )
    stats, n_docs_with_words = materialize_counted(
        stats.drop("text"), "count_if(n_words > 0)"
    )
    features = array(*(expr(f"if(n_words > 0, {ratio}, 0)") for ratio in _FEATURES))
    sample = bounded_sample(
        stats.filter("n_words > 0"), n_docs_with_words, n_trees * rows_per_tree
    )
    forest = IsolationForest.fit(
        _feature_matrix(sample.select(features).toArrow()[0].combine_chunks()),
        n_trees,
        rows_per_tree,
    )

    @arrow_udf("double")
    def score_anomalies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(forest.scores(_feature_matrix(batch)))

    scored = materialize(stats.withColumn("anomaly", score_anomalies(features)))
    threshold = _calibrate_threshold(
        scored.filter("NOT base_failed").join(
            get_consistent_labels(labels, "quality"), "doc_id"
        )
    )
    return scored.withColumn("threshold", lit(threshold)).withColumn(
        "kept", expr("NOT base_failed AND anomaly <= threshold")
    )


def _calibrate_threshold(labelled_scores: DataFrame) -> float:
    """Return the median minimum-error threshold from per-label score histograms, or 1.0 if accepting all is optimal."""
    counts = np.zeros((2, _SCORE_STEPS + 1))
    for label, score_bin, count in (
        labelled_scores.groupBy("label", ceil(col("anomaly") * _SCORE_STEPS))
        .count()
        .collect()
    ):
        counts[label, score_bin] = count
    bad_accepted, good_accepted = counts.cumsum(axis=1)
    errors = bad_accepted + good_accepted[-1] - good_accepted
    best_bins = np.flatnonzero(errors == errors.min())
    return (
        1.0
        if errors[-1] == errors.min()
        else int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
    )


def _feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_FEATURES))


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    data, offsets = get_string_buffers(words.vocabulary)

    def count_matching_bytes(values: bytes | range) -> np.ndarray:
        return run_sums(np.isin(np.arange(256), list(values))[data], offsets)

    word_lengths = np.diff(offsets) - count_matching_bytes(range(0x80, 0xC0))
    has_letter = pc.match_substring_regex(
        words.vocabulary.cast(pa.string()), r"\pL"
    ).to_numpy(zero_copy_only=False)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.totals(word_lengths),
        "n_symbols": words.totals(count_matching_bytes(SYMBOLS)),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": words.totals(count_matching_bytes(range(ord("A"), ord("Z") + 1))),
        "n_sentence_marks": words.totals(count_matching_bytes(SENTENCE_MARKS)),
        "n_letter_words": words.totals(has_letter),
        "n_short_words": words.totals(has_letter & (word_lengths <= _SHORT_WORD)),
    }


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(binary_array(*get_string_buffers(texts)), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    keys = np.sort(
        text_indices << 32
        | lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count words in repeated n-grams. Builds exact n-gram ids word by word, pruning prefixes unique within a text."""
    text_indices = owners(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + _WINDOW_WORDS <= words.offsets[1:][text_indices]
    )
    ngram_ids = text_indices[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_ids = factorize(ngram_ids << 32 | words.codes[starts + offset])
        is_repeated_prefix = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated_prefix]
        ngram_ids = ngram_ids[is_repeated_prefix]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return run_sums(is_repeated, words.offsets)
