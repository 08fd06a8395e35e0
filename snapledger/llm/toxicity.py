"""Toxicity scoring on deobfuscated text.

There is no built-in word list. The model learns cues (words or word prefixes) from labelled documents by greedy forward
selection, adding each cue to explain toxic documents that the previous cues do not. A logistic regression then combines
the strength and number of cues in the deobfuscated text with its length, since weak cues appear in long texts by
chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snapledger.llm.arrays import list_array, lengths_to_offsets, owners, run_offsets
from snapledger.llm.deobfuscation import (
    CharacterModel,
    deobfuscate,
    restore_texts,
    train_character_model,
)
from snapledger.llm.tables import get_consistent_labels, bounded_sample
from snapledger.llm.texts import (
    Words,
    split_words,
    split_batches_by_bytes,
    apply_text_udf,
    with_struct_fields,
)
from snapledger.session import materialize, materialize_counted, materialize_lookup

# Cue prefix lengths in characters, counting the word's trailing space. None means the whole word.
_CUE_LENGTHS = (4, 5, 6, 7, 8, None)

_SELECTION_ROUNDS = 8

# Candidate probabilities that a cue makes a text toxic. The last one marks a high-confidence cue.
_STRENGTHS = np.array([0.3, 0.6, 0.85, 0.99])

# Minimum log-likelihood gain required to select a cue. Spurious correlations rarely reach it.
_MIN_GAIN = 6.0

_NUM_FEATURES = 5
_RIDGE = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Toxicity cues and their weights, defined as -log(1 - strength)."""

    cues: list[str]
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return features and matched cues per deobfuscated text. Each word takes the weight of its strongest cue."""
        words = split_words(texts)
        cue_lookup = _lookup_cue_ids(words, self.cues)
        text_ids, cue_ids = _distinct_text_cue_pairs(words, cue_lookup)
        max_weight = np.zeros(len(texts))
        np.maximum.at(max_weight, text_ids, self.weights[cue_ids])
        total = words.totals(np.append(self.weights, 0)[cue_lookup].max(axis=0))
        # Length only serves to discount cues, so it is zeroed for texts without any.
        length = np.diff(words.offsets) * (total > 0)
        features = np.column_stack(
            [np.ones(len(total)), total > 0, *np.log1p([max_weight, total, length])]
        )
        cue_names = pa.array(
            [cue.strip() if cue.endswith(" ") else f"{cue}*" for cue in self.cues],
            pa.string(),
        )
        return features, list_array(
            cue_names.take(cue_ids),
            np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The character model used for deobfuscation, the cue lexicon and the logistic regression coefficients."""

    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 25_000, max_cues: int = 4000
) -> ToxicityModel:
    """Train the character model on all `docs`, and the classifier on those with a `toxic` label of 0 or 1.

    Uses at most `max_examples` labelled documents, sampled by id hash, and selects cues from the `max_cues` candidates
    most associated with the toxic class. Null labels and ids with conflicting labels are excluded. Identical texts are
    deduplicated, and an id with multiple texts contributes only the lexicographically smallest. With no training
    examples, every text gets the same low score.
    """
    char_model = train_character_model(docs)
    valid_labels = get_consistent_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(*materialize_counted(valid_labels), max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        materialize_lookup(sampled_labels), "doc_id"
    )
    texts = (
        labelled_docs.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )
    examples = materialize(deobfuscate(texts, char_model))
    lexicon = _learn_lexicon(examples, _select_candidate_cues(examples, max_cues))

    def featurize(texts: pa.Array) -> dict:
        return {
            "values": list_array(
                lexicon.evidence(texts)[0].ravel(),
                _NUM_FEATURES * np.arange(len(texts) + 1),
            )
        }

    table = examples.select(
        "label", apply_text_udf("values array<double>", lambda: featurize)["values"]
    ).toArrow()
    features = table[1].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    return ToxicityModel(
        char_model,
        lexicon,
        _fit_logistic_regression(features, table["label"].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and the `cues` matched after deobfuscation.

    Text without cues, including null or empty text, gets a low score. The score depends only on the text, so duplicate
    rows score the same. Existing `score` and `cues` columns are replaced; all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> dict:
        features, cues = model.lexicon.evidence(restore_texts(texts, model.characters))
        return {
            "score": _predict_probabilities(features, model.coefficients),
            "cues": cues,
        }

    return with_struct_fields(
        docs, apply_text_udf("score double, cues array<string>", lambda: score_batch)
    )


def _predict_probabilities(
    features: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return (1 + np.tanh(features @ coefficients / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit using Newton's method with a small L2 penalty. An empty text is added as a negative example."""
    features = np.vstack([features, np.eye(1, _NUM_FEATURES)])
    labels = np.append(labels, 0)
    coefficients = np.zeros(_NUM_FEATURES)
    ridge = _RIDGE * np.eye(_NUM_FEATURES)
    for _ in range(30):
        predictions = _predict_probabilities(features, coefficients)
        hessian = features.T * (predictions * (1 - predictions)) @ features + ridge
        coefficients -= np.linalg.solve(
            hessian, features.T @ (predictions - labels) + ridge @ coefficients
        )
    return coefficients


def _learn_lexicon(examples: DataFrame, candidates: list[str]) -> Lexicon:
    """Learn the cue lexicon over multiple rounds of forward selection.

    Toxic terms tend to co-occur, so a few can explain all training examples while unseen text may contain only others.
    Later rounds therefore exclude the cues already selected and accept only high-confidence ones. Accepting all
    high-confidence cues at once would also pick up every rare word of a toxic text that has many near-duplicates.
    """

    def match_cues(texts: pa.Array) -> dict:
        words = split_words(texts)
        text_ids, cue_ids = _distinct_text_cue_pairs(
            words, _lookup_cue_ids(words, candidates)
        )
        return {
            "cues": list_array(
                cue_ids, np.searchsorted(text_ids, np.arange(len(texts) + 1))
            )
        }

    table = examples.select(
        "label", apply_text_udf("cues array<int>", lambda: match_cues)["cues"]
    ).toArrow()
    cue_lists = table[1].combine_chunks()
    is_toxic = table["label"].to_numpy() == 1
    cues = cue_lists.flatten().to_numpy()
    example_ids = owners(lengths_to_offsets(cue_lists.value_lengths().to_numpy()))
    strengths = {}
    for round_index in range(_SELECTION_ROUNDS):
        # Exclude prefixes and extensions of high-confidence cues, which would only match the same words again.
        confident = tuple(
            cue for cue, strength in strengths.items() if strength == _STRENGTHS[-1]
        )
        excluded = {
            *strengths,
            *(cue[:length] for cue in confident for length in _CUE_LENGTHS),
        }
        is_eligible = np.array(
            [
                cue not in excluded and not cue.startswith(confident)
                for cue in candidates
            ],
            bool,
        )[cues]
        criteria = (
            (_STRENGTHS[-1:], 2 * _MIN_GAIN) if round_index else (_STRENGTHS, _MIN_GAIN)
        )
        selected = _forward_selection(
            cues[is_eligible], example_ids[is_eligible], is_toxic, *criteria
        )
        strengths |= {candidates[cue]: strength for cue, strength in selected.items()}
    return Lexicon(list(strengths), -np.log1p(-np.array(list(strengths.values()))))


def _forward_selection(
    cues: np.ndarray,
    example_ids: np.ndarray,
    is_toxic: np.ndarray,
    strengths: np.ndarray,
    min_gain: float,
) -> dict[int, float]:
    """Greedily add the (cue, strength) pair with the highest noisy-OR likelihood gain. Ties go to the lower index."""
    num_cues = cues.max(initial=0) + 1
    neg_counts = np.bincount(cues[~is_toxic[example_ids]], minlength=num_cues)
    toxic_cues = cues[is_toxic[example_ids]]
    toxic_examples = example_ids[is_toxic[example_ids]]
    unexplained, selected = np.ones(len(is_toxic)), {}
    while True:
        unmatched_labels = is_toxic[unexplained == 1]
        p_nontoxic = (
            1 - (unmatched_labels.sum() + 0.5) / (len(unmatched_labels) + 1)
        ) * unexplained
        gains = np.zeros((len(strengths), num_cues))
        for level, strength in enumerate(strengths):
            log_ratio = np.log1p(p_nontoxic * strength / (1 - p_nontoxic))
            gains[level] = np.bincount(
                toxic_cues, log_ratio[toxic_examples], num_cues
            ) + neg_counts * np.log1p(-strength)
        gains[:, list(selected)] = 0
        level, cue = np.unravel_index(gains.round(6).argmax(), gains.shape)
        if gains[level, cue] < min_gain:
            return selected
        selected[int(cue)] = strengths[level]
        unexplained[example_ids[cues == cue]] *= 1 - strengths[level]


def _select_candidate_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Return the cues most associated with toxic examples by likelihood ratio, preferring longer cues on ties."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            forms = _cue_forms(words).dictionary_encode()
            text_ids, cue_ids = _distinct_text_cue_pairs(
                words, forms.indices.to_numpy().reshape(len(_CUE_LENGTHS), -1)
            )
            toxic_counts = np.bincount(
                cue_ids[batch["label"].to_numpy()[text_ids] == 1],
                minlength=len(forms.dictionary),
            )
            yield pa.record_batch(
                {
                    "cue": forms.dictionary,
                    "toxic": toxic_counts,
                    "total": np.bincount(cue_ids),
                }
            )

    prior = examples.selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)").first()[0]
    log_ratio = f"toxic * ln(rate / {prior}D) + (total - toxic) * ln(greatest(1 - rate, 1e-9) / {1 - prior}D)"
    top_cues = (
        examples.mapInArrow(count_cues, "cue string, toxic bigint, total bigint")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .withColumn("rate", expr("toxic / total"))
        .filter(f"toxic >= 2 AND rate > {prior}D")
        .orderBy(expr(log_ratio).desc(), F.length("cue").desc(), "cue")
        .limit(max_cues)
    )
    return [row.cue for row in top_cues.collect()]


def _cue_forms(words: Words) -> pa.Array:
    """Return the prefixes of every vocabulary entry, concatenated in `_CUE_LENGTHS` order."""
    padded = pc.binary_join_element_wise(words.vocabulary.cast(pa.string()), "", " ")
    return pa.concat_arrays(
        [
            pc.utf8_slice_codeunits(padded, 0, length) if length else padded
            for length in _CUE_LENGTHS
        ]
    )


def _lookup_cue_ids(words: Words, cues: list[str]) -> np.ndarray:
    """Return a matrix of cue ids by prefix length and vocabulary entry, with -1 where no cue matches."""
    cue_ids = pc.index_in(_cue_forms(words), pa.array(cues, pa.string()))
    return cue_ids.fill_null(-1).to_numpy().reshape(len(_CUE_LENGTHS), -1)


def _distinct_text_cue_pairs(
    words: Words, cue_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, cue id) pairs of all cue matches."""
    positions = np.flatnonzero((cue_lookup >= 0).any(axis=0)[words.codes])
    cue_ids = cue_lookup[:, words.codes[positions]]
    keys = np.sort(
        ((np.searchsorted(words.offsets, positions, "right") - 1) << 32 | cue_ids)[
            cue_ids >= 0
        ]
    )
    keys = keys[run_offsets(keys)[:-1]]
    return keys >> 32, keys.astype(np.int32)
