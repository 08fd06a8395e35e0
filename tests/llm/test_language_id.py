import math
import random

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm.language_id import (
    Segmenter,
    Vocabulary,
    identify_languages,
    train_language_model,
)
from snapledger.llm.queries import language_id_query
from snapledger.llm.recipe import load_language_vocabulary
from snapledger.llm.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    ]
    return train_language_model(
        documents(spark, rows + edge_case_rows()), load_language_vocabulary()
    )


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = Vocabulary.of(
        [b" a", b"ab", b"aba", b"babab", b" ab", "é".encode(), b"a\xc3", b"AB"]
    )
    words = ["a", "ababab", "baé", "zz"]
    counts = np.array([1, 2, 3, 4])
    probabilities = (
        np.random.default_rng(2).dirichlet(np.ones(len(vocabulary.pieces)), 2).T
    )
    segmenter = Segmenter(vocabulary)

    expected_counts = np.zeros(len(vocabulary.pieces))
    for word, count, actual in zip(
        words, counts, segmenter.log_likelihoods(pa.array(words), probabilities)
    ):
        paths = enumerate_segmentations(f" {word}".encode(), vocabulary.pieces)
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        assert np.allclose(actual, np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(expected_counts, path, count * posterior)
    assert np.allclose(
        segmenter.expected_counts(pa.array(words), counts, probabilities[:, 0]),
        expected_counts,
    )


def test_classifies_unseen_texts_using_all_words(spark, model):
    rng = random.Random(3)
    cases = [
        (random_text(rng, 6, lang).title() + " 42!", lang)
        for lang in list(SYLLABLES) * 20
    ]
    cases.append((f"{random_text(rng, 3000)} {random_text(rng, 9000, 'de')}", "de"))
    cases.append((random_text(rng, 5000, "ru").replace(" ", ""), "ru"))
    predictions_df = identify_languages(
        documents(spark, [(None, text, "en") for text, _ in cases]), model
    )
    assert dict(collect_sorted(predictions_df, "text", "lang_pred")) == dict(cases)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "« — € ½ »")]
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, rows, partitions=8)), model
    )
    actual = collect_sorted(predictions_df, "text", "lang_pred", "score")
    assert len(actual) == len(rows)
    for text, lang, score in actual:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_ties_resolve_to_first_language(spark):
    same_text_df = documents(
        spark, [(1, "same words", "b"), (2, "same words", "a")], partitions=1
    )
    model = train_language_model(same_text_df, Vocabulary.of([]), iterations=1)
    for lang, score in collect_sorted(
        identify_languages(same_text_df, model), "lang_pred", "score"
    ):
        assert lang == "a" and math.isclose(score, 0.5)


def test_predicts_undetermined_without_labelled_rows(spark, model):
    untrained_model = train_language_model(documents(spark, []), Vocabulary.of([]))
    predictions_df = identify_languages(
        documents(spark, [(1, "words")]), untrained_model
    )
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    held_out_df = language_id_query(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
