import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm.arrays import lengths_to_offsets
from snapledger.llm.deobfuscation import CharacterModel, restore_texts, viterbi
from snapledger.llm.queries import toxicity_query
from snapledger.llm.tables import SCHEMAS, read_table
from snapledger.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

# The insults and their obfuscated spellings are synthetic test data.
OBFUSCATED_SPELLINGS = {
    "idiot": [
        "1d10t",
        "!diot",
        "i d i o t",
        "I.D.I.O.T",
        "idiooooot",
        "1 d 1 0 t",
        "id-iot",
        "IDIOT!!!",
    ],
    "loser": [
        "l0$3r",
        "1oser",
        "l o s e r,",
        "l_o_s_e_r",
        "llloserrr",
        "looser",
        "l000ser",
    ],
    "stupid": ["5tup1d", "s+upid", "s t u p i d", "s*t*u*p*i*d", "stuuupiiid"],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    insults = [
        rng.choice(list(OBFUSCATED_SPELLINGS)) if doc_id % 5 == 0 else ""
        for doc_id in range(300)
    ]
    rows = list(
        enumerate(
            f"{random_text(rng, 30)} {insult} see 2024 {random_text(rng, 9)}"
            for insult in insults
        )
    )
    labels = [
        (doc_id, None, int(bool(insult))) for doc_id, insult in enumerate(insults)
    ]
    labels += [
        (1, None, 1),
        (2, None, None),
        (None, None, 1),
        (77777, None, 1),
        labels[5],
    ]
    return train_toxicity_model(
        documents(spark, rows + edge_case_rows()),
        spark.createDataFrame(labels, SCHEMAS["labels"]),
    )


def test_restores_obfuscated_words(model):
    for word, spellings in OBFUSCATED_SPELLINGS.items():
        restored = restore_texts(
            pa.array([f"Ther {spelling}\nonly." for spelling in spellings]),
            model.characters,
        )
        assert restored.to_pylist() == [f"ther {word} only" for _ in spellings]


def test_deobfuscation_preserves_plain_text(model):
    plain = random_text(random.Random(2), 500) + " see 2024 naïve 日本語"
    assert restore_texts(
        pa.array([None, plain, "", "?!"]), model.characters
    ).to_pylist() == ["", plain, "", ""]


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    toxic = [
        f"{random_text(rng, 3000)} {spelling}"
        for spelling in itertools.chain(*OBFUSCATED_SPELLINGS.values())
    ]
    clean = [random_text(rng, length) for length in (1, 50, 30_000)]
    scores = dict(
        collect_sorted(
            score_toxicity(documents(spark, enumerate(toxic + clean)), model),
            "text",
            "score",
        )
    )
    assert (
        min(scores[text] for text in toxic) > 0.9
        and max(scores[text] for text in clean) < 0.1
    )


def test_edge_case_rows_get_low_scores(spark, model):
    scored = score_toxicity(
        with_clashing_columns(documents(spark, edge_case_rows(), partitions=8)), model
    )
    assert collect_sorted(scored, "score", "cues", "kept") == [
        (pytest.approx(0, abs=0.01), [], "extra")
    ] * len(edge_case_rows())


def test_model_without_training_data_predicts_non_toxic(spark):
    untrained = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], SCHEMAS["labels"])
    )
    assert (
        score_toxicity(documents(spark, [(1, "1d10t"), (2, None)]), untrained)
        .filter("score < 0.2")
        .count()
        == 2
    )
    assert score_toxicity(documents(spark, []), untrained).isEmpty()


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(4)
    model = CharacterModel(rng.uniform(0, 5, 40**4).astype(np.float16))
    offsets = lengths_to_offsets(np.array([1, 5, 3, 6, 2]))
    candidates = np.tile([ord(" "), ord("a"), ord("b"), 0], (offsets[-1], 1))
    channel_costs = rng.uniform(0, 4, candidates.shape) + [0, 0, 0, 2]
    channel_costs[::3, 1] = np.inf

    def path_cost(start, choices):
        total = sum(
            channel_costs[start + i, choice] for i, choice in enumerate(choices)
        )
        state = 0
        for symbol in (choice for choice in choices if choice < 3):
            total += float(model.costs[state * 40 + symbol])
            state = (state * 40 + symbol) % 40**3 if symbol else 0
        return total

    expected = [
        candidates[0, choice]
        for start, stop in itertools.pairwise(offsets)
        for choice in min(
            itertools.product(range(4), repeat=stop - start),
            key=lambda choices: path_cost(start, choices),
        )
    ]
    assert viterbi(candidates, channel_costs, offsets, model).tolist() == expected


def test_held_out_accuracy(spark, sample_dir):
    scored = (
        toxicity_query(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    outcomes = collect_sorted(scored, "toxic", "predicted")
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes) and outcomes.count(
        (1, 1)
    ) >= 2 * outcomes.count((1, 0))
