"""Language identification with unigram models that marginalize over all segmentations.

Each language has its own distribution over the pieces of a fixed byte-level vocabulary. The probability of a word is
the product of its piece probabilities, summed over all segmentations with the forward algorithm. Training uses
expectation-maximization (EM) on word counts from the full labelled corpus.
"""

import base64
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8

from snapledger.llm.arrays import (
    binary_array,
    split_runs,
    lengths_to_offsets,
    owners,
    run_sums,
    get_string_buffers,
)
from snapledger.llm.memory import releases_memory
from snapledger.llm.texts import (
    LATTICE_BYTES,
    TextFunction,
    Words,
    normalize_ascii,
    split_words,
    split_batches_by_bytes,
    slice_texts_by_bytes,
    apply_text_udf,
    with_struct_fields,
)
from snapledger.session import materialize

UNDETERMINED = "und"

# Longer words are scored in consecutive chunks of this many bytes to prevent probability underflow.
MAX_CHUNK_LENGTH = 32

# Limits model size: it stores one probability per language and piece, and is copied to every task.
MAX_LANGUAGES = 1000

# Smoothing weights for interpolating each language with the mean of all languages and the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001

_LANGUAGE_BATCH_SIZE = 8


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored as a trie. Node 0 is the root, and each node's children have consecutive IDs."""

    pieces: Sequence[bytes]
    parents: np.ndarray
    last_bytes: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Vocabulary":
        """Build a vocabulary from the pieces made of spaces, a-z and non-ASCII bytes, plus each such single byte."""
        allowed = {*b" ", *string.ascii_lowercase.encode(), *range(128, 256)}
        valid_pieces = sorted(
            {piece for piece in pieces if piece and set(piece) <= allowed}
            | {bytes([b]) for b in allowed}
        )
        prefixes = {
            piece[:length] for piece in valid_pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        piece_at = np.full(len(nodes), -1, np.int32)
        piece_at[[nodes[piece] for piece in valid_pieces]] = np.arange(
            len(valid_pieces)
        )
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int32)
        return cls(
            valid_pieces,
            parents,
            np.array([prefix[-1] for prefix in nodes if prefix], np.uint8),
            piece_at,
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a tiktoken rank file, which has one base64-encoded piece and its rank per line."""
        return cls.of(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )


class Segmenter:
    """Vectorized matcher that finds all vocabulary pieces at every position in a batch of words."""

    def __init__(self, vocabulary: Vocabulary):
        self._piece_at = vocabulary.piece_at
        self._children_after = np.searchsorted(
            vocabulary.parents, np.arange(len(vocabulary.piece_at))
        )
        ranks = (
            np.arange(1, len(vocabulary.parents) + 1)
            - self._children_after[vocabulary.parents]
        )
        self._child_rank = np.zeros(len(vocabulary.piece_at) * 256, np.uint8)
        self._child_rank[
            vocabulary.parents.astype(np.int64) * 256 + vocabulary.last_bytes
        ] = ranks

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (words, languages), given probabilities of shape (pieces, languages)."""
        result = np.zeros((len(words), probabilities.shape[1]))
        for span in slice_texts_by_bytes(words, LATTICE_BYTES):
            result[span] = self._lattice(words[span]).log_likelihoods(probabilities)
        return result

    def expected_counts(
        self, words: pa.Array, word_counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute one language's expected piece counts for `words` using the forward-backward algorithm."""
        spans = slice_texts_by_bytes(words, LATTICE_BYTES)
        return sum(
            self._lattice(words[span]).expected_counts(probabilities, word_counts[span])
            for span in spans
        )

    def _lattice(self, words: pa.Array) -> "_Lattice":
        data, offsets = get_string_buffers(words)
        chunk_offsets, chunk_counts = split_runs(offsets, MAX_CHUNK_LENGTH)
        # Pad each chunk with a leading space and a trailing NUL sentinel, which no piece contains.
        lengths = np.diff(chunk_offsets) + 1
        padded_offsets = lengths_to_offsets(lengths + 1)
        padded = pc.binary_join_element_wise(
            b" ", binary_array(data, chunk_offsets).cast(pa.binary()), b"\0", b""
        )
        text = get_string_buffers(padded)[0]

        arcs = []
        for position in range(lengths.max(initial=0)):
            starts = padded_offsets[:-1][lengths > position] + position
            nodes, length = np.zeros(len(starts), np.int64), 0
            while len(starts):
                ranks = self._child_rank[nodes * 256 + text[starts + length]]
                active = np.flatnonzero(ranks)
                starts = starts[active]
                nodes = self._children_after[nodes[active]] + ranks[active]
                length = length + 1
                pieces = self._piece_at[nodes]
                arcs.append((starts[pieces >= 0], length, pieces[pieces >= 0]))
        return _Lattice(arcs, padded_offsets, lengths_to_offsets(chunk_counts))


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice for a batch of words. Arcs are (start offsets, length, pieces), in start position order."""

    arcs: list[tuple[np.ndarray, int, np.ndarray]]
    slots: np.ndarray
    word_parts: np.ndarray

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        return run_sums(
            np.log(self._forward(probabilities)[self.slots[1:] - 1]), self.word_parts
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        forward = self._forward(probabilities)
        backward = np.zeros_like(forward)
        ends = self.slots[1:] - 1
        backward[ends] = word_counts[owners(self.word_parts)] / forward[ends]
        counts = np.zeros(len(probabilities))
        for starts, length, pieces in reversed(self.arcs):
            arc_backward = probabilities[pieces] * backward[starts + length]
            backward[starts] += arc_backward
            np.add.at(counts, pieces, forward[starts] * arc_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self.slots[-1], *probabilities.shape[1:]))
        forward[self.slots[:-1]] = 1
        for starts, length, pieces in self.arcs:
            arc_forward = forward.take(starts, axis=0) * probabilities.take(
                pieces, axis=0
            )
            forward[starts + length] = (
                forward.take(starts + length, axis=0) + arc_forward
            )
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Trained model. `probabilities` has shape (pieces, languages); `priors` are document fractions per language."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Train a model on all rows with non-null `text` and `lang`. Rows are not deduplicated."""
    labelled = docs.select("lang", make_valid_utf8("text").alias("text")).dropna()
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = list(doc_counts)
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    probabilities = np.full(
        (len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces)
    )
    if languages:
        word_counts = materialize(_word_counts(labelled, languages))
        for _ in range(iterations):
            probabilities = _smooth_counts(
                _expected_counts(word_counts, vocabulary, probabilities)
            )
    return LanguageModel(vocabulary, languages, priors, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, its posterior probability.

    Predicts `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties are broken
    by language sort order. Each row is scored on its text alone; existing columns with the output names are replaced.
    """

    def make_predictor() -> TextFunction:
        segmenter = Segmenter(model.vocabulary)
        labels = pa.array([*model.languages, UNDETERMINED])

        def predict(texts: pa.Array) -> dict:
            words, has_letter = _normalize_words(texts)
            log_joint = np.tile(np.log(model.priors), (len(texts), 1))
            for start in range(0, len(model.languages), _LANGUAGE_BATCH_SIZE):
                lang_slice = slice(start, start + _LANGUAGE_BATCH_SIZE)
                word_log_probs = segmenter.log_likelihoods(
                    words.vocabulary, model.probabilities[:, lang_slice].copy()
                )
                log_joint[:, lang_slice] += words.totals(
                    word_log_probs * has_letter[:, None]
                )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            is_identifiable = words.totals(has_letter) > 0
            label_ids = np.where(
                is_identifiable, log_joint.argmax(axis=1), len(model.languages)
            )
            return {
                "lang_pred": labels.take(label_ids),
                "score": posterior * is_identifiable,
            }

        return predict

    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    return with_struct_fields(
        docs, apply_text_udf("lang_pred string, score double", make_predictor)
    )


def _normalize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercase words without ASCII digits or punctuation, and a mask of vocabulary entries with a letter."""
    words = split_words(normalize_ascii(texts, string.ascii_lowercase))
    vocab_strings = words.vocabulary.cast(pa.string())
    has_letter = pc.match_substring_regex(vocab_strings, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return (
        Words(pc.utf8_lower(vocab_strings), words.codes, words.offsets, words.starts),
        has_letter,
    )


def _word_counts(labelled: DataFrame, languages: list[str]) -> DataFrame:
    @releases_memory
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words, has_letter = _normalize_words(batch["text"])
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
                owners(words.offsets)
            ]
            keys = words.codes.astype(np.int64) * len(languages) + lang_ids
            keys, counts = np.unique(keys[has_letter[words.codes]], return_counts=True)
            codes, lang_ids = np.divmod(keys, len(languages))
            yield pa.record_batch(
                {
                    "language": lang_ids,
                    "word": words.vocabulary.take(codes),
                    "count": counts,
                }
            )

    partial_counts = labelled.mapInArrow(
        count_words, "language bigint, word string, count bigint"
    )
    counts = partial_counts.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    return counts.sortWithinPartitions("language")


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    @releases_memory
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        counts = np.zeros(probabilities.shape)
        for batch in batches:
            for lang_id in batch["language"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["language"], lang_id))
                lang_probs = probabilities[:, lang_id].copy()
                counts[:, lang_id] += segmenter.expected_counts(
                    rows["word"], rows["count"].to_numpy(), lang_probs
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.flat[flat_indices]}
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "cell bigint, count double")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    lang_probs = counts / np.maximum(counts.sum(axis=0), 1)
    pooled = lang_probs.mean(axis=1, keepdims=True)
    return (
        (1 - _POOLED_SHARE - _UNIFORM_SHARE) * lang_probs
        + _POOLED_SHARE * pooled
        + _UNIFORM_SHARE / len(counts)
    )
