import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapledger.llm.cutting_stock import (
    solve_knapsacks,
    solve_cutting_stock,
    solve_relaxation,
)
from snapledger.llm.packing import assemble_sequences, pack_documents, pack_pieces
from snapledger.llm.tables import tokenizer_file
from snapledger.llm.tokens import TOKEN_DTYPE, tokenize_into_pieces
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1],
            TOKEN_DTYPE,
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return sort_rows(pieces)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        " ",
        "'s",
        "'",
        "the",
        "é",
        "語",
        "7",
        ".",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(3000)
    ] + edge_case_rows()
    pieces = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows)), tokenizer_file(name), 1, 2048
    )
    assert collect_sorted(pieces, *pieces.columns) == reference_pieces(
        rows, tokenizer_file(name), 2048
    )


def test_batched_tokenization_of_many_distinct_words_preserves_token_ids(spark):
    rng = random.Random(3)
    path = tokenizer_file("byte_bpe_50k.json")
    rows = [
        (doc_id, "".join(rng.choices("abcdefghé語7'. \n", k=4000)))
        for doc_id in range(200)
    ]
    pieces = tokenize_into_pieces(documents(spark, rows).coalesce(1), path, 1, 2048)
    assert collect_sorted(pieces, *pieces.columns) == reference_pieces(rows, path, 2048)


def test_packed_documents_round_trip_with_minimal_padding(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, random_text(rng, int(rng.expovariate(1 / 60))))
        for doc_id in range(500)
    ] + edge_case_rows()[9:] * 20
    path = tokenizer_file("byte_bpe_50k.json")
    packed = pack_documents(documents(spark, rows), path, 1, 128)
    sequences = {
        row[0]: row[1:]
        for row in collect_sorted(assemble_sequences(packed, 128, 50256), "*")
    }

    placements = collect_sorted(
        packed, "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"
    )
    restored = [
        (*piece, sequences[seq_id][0][4 * offset : 4 * (offset + piece[2])])
        for *piece, seq_id, offset in placements
    ]
    assert sort_rows(restored) == reference_pieces(rows, path, 128)
    assert sorted(sequences) == list(range(len(sequences)))
    for ids, lengths in sequences.values():
        assert np.frombuffer(ids, TOKEN_DTYPE)[sum(lengths) :].tolist() == [50256] * (
            128 - sum(lengths)
        )
    assert sum(placement[2] for placement in placements) > 0.99 * 128 * len(sequences)


def test_splits_tail_pieces_that_pack_inefficiently(spark):
    # Each document is one full sequence and a tail of just over a third of another.
    rows = [(doc_id, " the of" * 85) for doc_id in range(200)]
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = pack_documents(documents(spark, rows), path, 1, 128)
    packed = sorted(collect_sorted(pieces, "doc_id", "start", "ids", "sequence_id"))
    ids_by_doc = defaultdict(bytes)
    for doc_id, start, piece, _ in packed:
        assert 4 * start == len(ids_by_doc[doc_id])
        ids_by_doc[doc_id] += piece
    assert ids_by_doc == {
        doc_id: token_ids
        for doc_id, *_, token_ids in reference_pieces(rows, path, 1000)
    }
    assert len(packed) == 3 * 200 and 200 * 171 > 0.98 * 128 * len(
        {piece[-1] for piece in packed}
    )


def test_skewed_lengths_pack_contiguously_regardless_of_partitioning(spark):
    lengths = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 37, pmod(xxhash64(id), 100) + 1) AS length"
    )
    baseline, repartitioned = (
        collect_sorted(
            pack_pieces(with_clashing_columns(df), 100, 30),
            "sequence_id",
            "offset",
            "length",
            "doc_id",
            "size",
        )
        for df in (lengths, lengths.repartition(5))
    )
    used_tokens = defaultdict(int)
    for seq_id, offset, length, _, extra in sorted(baseline):
        assert (offset, extra) == (used_tokens[seq_id], "extra")
        used_tokens[seq_id] += length
    assert (
        baseline == repartitioned
        and len(baseline) == 6000
        and max(used_tokens.values()) <= 100
    )


def test_pack_pieces_starts_no_python_workers(spark, capsys):
    pack_pieces(spark.range(1, 60).selectExpr("id AS length"), 64).explain()
    assert "ExistingRDD" not in capsys.readouterr().out


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_file("byte_bpe_50k.json"), 1, 64
    ).isEmpty()


@pytest.mark.parametrize("length", ["0", "65", "bigint(null)"])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 64)


def test_column_generation_beats_first_fit_on_its_known_worst_case():
    # First fit decreasing needs 11 bins for every 9 of the optimum here.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    assert solve_relaxation(sizes, demand, 100, gap=0).uses.sum() == pytest.approx(
        9 * 10**9
    )
    assert solve_cutting_stock(sizes, demand, 100).uses.sum() <= 9 * 10**9 + 1


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 5000), min_size=1))
def test_rounded_patterns_respect_capacity_and_meet_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = solve_cutting_stock(sizes, demand, 24)
    assert (plan.counts @ plan.uses == demand).all() and (
        sizes @ plan.counts <= 24
    ).all()
    assert plan.uses.sum() <= solve_relaxation(sizes, demand, 24).uses.sum() + len(
        sizes
    )


@settings(deadline=None)
@given(st.lists(st.integers(-3, 20), min_size=4, max_size=4))
def test_knapsacks_match_brute_force(prices):
    sizes = np.array([3, 4, 7, 15])
    patterns = np.array(
        [
            counts
            for counts in itertools.product(range(6), repeat=4)
            if sizes @ counts <= 15
        ]
    )
    solutions = solve_knapsacks(sizes, np.array(prices, float), 15)
    assert (solutions @ sizes <= 15).all()
    assert (solutions @ prices).tolist() == [
        (patterns[patterns[:, item] > 0] @ prices).max() for item in range(4)
    ]
