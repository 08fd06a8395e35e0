"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each input character has several candidates: itself, a letter that it resembles, a word break, or a deletion. These
candidates form a lattice. The Viterbi algorithm finds the minimum-cost path, where the cost is the sum of the channel
cost of each edit and the cost of the restored text under a character language model trained on the corpus.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from snapledger.llm.arrays import (
    binary_array,
    batch_slices_by_weight,
    split_runs,
    list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    get_string_buffers,
)
from snapledger.llm.texts import (
    LATTICE_BYTES,
    split_words,
    split_batches_by_bytes,
    slice_texts_by_bytes,
    apply_text_udf,
    with_struct_fields,
)

# Common leetspeak characters, mapped to the letters that they replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel costs, in nats. Among letters, a lookalike is more often a substitution than a literal character, and only a
# minority of the gaps between spaced-out letters are word breaks.
_LOOKALIKE_COST = 1.5
_LOOKALIKE_AS_WRITTEN_COST = 2.5
_INSERTED_MARK_COST = 3.0
_SPACING_COST = 0.2
_SPACED_BREAK_COST = 2.5
_DOUBLED_COST = 9.0
_STRETCHED_COST = 0.2

# Model alphabet: the word break, a to z, one symbol for digits, and shared buckets for all other letters (by modulo).
_BREAK = 0
_DIGIT = 27
_FIRST_SHARED = 28
_SYMBOLS = 40
_NGRAM_ORDER = 4
_NUM_STATES = _SYMBOLS ** (_NGRAM_ORDER - 1)
_DISCOUNT = 0.9

# Probability floor that caps a symbol's cost, so out-of-vocabulary words aren't always rewritten as known words.
_MIN_PROBABILITY = 1e-6

_SPACE, _NOTHING = 0x20, 0
_MIN_SPACED_LETTERS = 3
_MAX_CHUNK_LENGTH = 256
_CHARS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class CharacterModel:
    """`costs[state * symbols + symbol]` is the negative log probability of a symbol given the previous three."""

    costs: np.ndarray


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model on the words of all texts, smoothed with absolute discounting."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_STATES * _SYMBOLS, np.int64)
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            code_points, offsets = _code_points(
                pc.utf8_lower(words.vocabulary.cast(pa.string()))
            )
            symbols = _map_code_points(code_points, _char_to_symbol, np.int32)
            ngrams = symbols.copy()
            in_word = np.ones(len(symbols), bool)
            for lag in range(1, _NGRAM_ORDER):
                prev_symbols = np.roll(symbols, lag)
                in_word &= prev_symbols != _BREAK
                ngrams += prev_symbols * in_word * _SYMBOLS**lag
            np.add.at(
                counts, ngrams, np.repeat(np.bincount(words.codes), np.diff(offsets))
            )
        observed_ngrams = np.flatnonzero(counts)
        yield pa.record_batch(
            {"gram": observed_ngrams, "count": counts[observed_ngrams]}
        )

    partial_counts = docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        count_ngrams, "gram bigint, count bigint"
    )
    # Exclude n-gram 0: a word break after another word break doesn't count as an observation.
    totals = (
        partial_counts.filter("gram > 0")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_NUM_STATES * _SYMBOLS, np.float32)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS, np.float32)
    for order in range(1, _NGRAM_ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        discounted = np.maximum(ngram_counts - _DISCOUNT, 0) / np.maximum(
            ngram_counts.sum(axis=-1, keepdims=True), 1
        )
        probabilities = (
            discounted
            + np.maximum(1 - discounted.sum(axis=-1, keepdims=True), 0) * probabilities
        )
    costs = -np.log(probabilities.ravel() + _MIN_PROBABILITY)
    costs[0] = 0
    return CharacterModel(costs.astype(np.float16))


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Replace the `text` column with the output of `restore_texts`. Other columns are preserved."""
    return with_struct_fields(
        docs,
        apply_text_udf(
            "text string", lambda: lambda texts: {"text": restore_texts(texts, model)}
        ),
    )


def restore_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely plain form of each text: lowercase, single-spaced, no punctuation. Nulls become ''.

    Each distinct word is decoded once. Runs of three or more single-character tokens are decoded together, as they may
    spell words. Words longer than 256 characters are decoded in chunks of that length.
    """
    words = split_words(texts)
    vocabulary = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    is_single_char = pc.match_substring_regex(vocabulary, r"^\pP?.\pP*$").to_numpy(
        zero_copy_only=False
    )[words.codes]
    boundaries = np.union1d(run_offsets(is_single_char), words.offsets)
    is_spaced = is_single_char[boundaries[:-1]] & (
        np.diff(boundaries) >= _MIN_SPACED_LETTERS
    )
    starts = boundaries[:-1][is_spaced]
    lengths = np.diff(boundaries)[is_spaced]
    spaced_runs = pc.binary_join(
        list_array(
            vocabulary.take(words.codes[concat_ranges(starts, lengths)]),
            lengths_to_offsets(lengths),
        ),
        " ",
    )

    # Map the first token of each spaced run to the whole run, and the remaining tokens to the trailing empty entry.
    codes = words.codes.copy()
    codes[concat_ranges(starts, lengths)] = len(vocabulary) + len(spaced_runs)
    codes[starts] = len(vocabulary) + np.arange(len(spaced_runs))
    entries = pa.concat_arrays([vocabulary, spaced_runs, pa.array([""])])
    restored = pa.concat_arrays(
        [
            _decode(entries[batch_slice], model)
            for batch_slice in slice_texts_by_bytes(entries, LATTICE_BYTES)
        ]
    )
    data, byte_offsets = get_string_buffers(restored.take(codes))
    return pc.ascii_rtrim(
        binary_array(data, byte_offsets[words.offsets]).cast(pa.string()), " "
    )


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    category = unicodedata.category(character)[0]
    if category in "LM":
        return _FIRST_SHARED + ord(character) % (_SYMBOLS - _FIRST_SHARED)
    return _DIGIT if category == "N" else _BREAK


def _candidate_symbols(character: str) -> list[int]:
    """Return the code points of a character's literal form and of up to two letters that it resembles."""
    literal = " " if _char_to_symbol(character) == _BREAK else character
    return [
        ord(candidate)
        for candidate in literal + LOOKALIKES.get(character, "").ljust(2, chr(_NOTHING))
    ]


def _map_code_points(code_points: np.ndarray, func, dtype: type) -> np.ndarray:
    """Apply `func` to the character at each code point, evaluating it once per distinct value."""
    distinct_points = np.append(np.flatnonzero(np.bincount(code_points)), _SPACE)
    index_by_point = np.zeros(distinct_points.max() + 1, np.int32)
    index_by_point[distinct_points] = np.arange(len(distinct_points))
    return np.array([func(chr(point)) for point in distinct_points], dtype).take(
        index_by_point[code_points], axis=0
    )


def _code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each string and return the flattened code points and per-string offsets."""
    terminated = pc.binary_join_element_wise(strings, "", " ")
    code_points = np.frombuffer(
        get_string_buffers(terminated)[0].tobytes().decode().encode("utf-32-le"),
        np.int32,
    )
    return code_points, lengths_to_offsets(pc.utf8_length(terminated).to_numpy())


def _decode(strings: pa.Array, model: CharacterModel) -> pa.Array:
    """Decode each string into its restored words, each followed by a space."""
    code_points, offsets = _code_points(strings)
    candidates, channel_costs = _lattice(code_points, offsets)
    restored = candidates[:, 0].copy()
    chunk_offsets, _ = split_runs(offsets, _MAX_CHUNK_LENGTH)
    has_alternatives = np.isfinite(channel_costs[:, 1]) | np.isfinite(
        channel_costs[:, -1]
    )
    is_ambiguous = np.logical_or.reduceat(has_alternatives, chunk_offsets[:-1])
    starts = chunk_offsets[:-1][is_ambiguous]
    lengths = np.diff(chunk_offsets)[is_ambiguous]
    for batch_slice in batch_slices_by_weight(lengths, _CHARS_PER_BATCH):
        positions = concat_ranges(starts[batch_slice], lengths[batch_slice])
        restored[positions] = viterbi(
            candidates[positions],
            channel_costs[positions],
            lengths_to_offsets(lengths[batch_slice]),
            model,
        )

    emitted_positions = np.flatnonzero(restored != _NOTHING)
    is_break = restored[emitted_positions] == _SPACE
    emitted_positions = emitted_positions[~(is_break & np.roll(is_break, 1))]
    data = np.frombuffer(
        restored[emitted_positions].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    character_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return binary_array(
        data, character_starts[np.searchsorted(emitted_positions, offsets)]
    )


def _lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (literal, two letters, deletion) and their costs, infinite if invalid."""
    candidates = _map_code_points(
        code_points,
        lambda character: [*_candidate_symbols(character), _NOTHING],
        np.int32,
    )
    costs = np.where(
        candidates != _NOTHING, np.float32(_LOOKALIKE_COST), np.float32(np.inf)
    )
    is_lookalike = candidates[:, 1] != _NOTHING
    has_letter = np.logical_or.reduceat(
        _map_code_points(code_points, str.isalpha, bool), offsets[:-1]
    )
    costs[:, 0] = _LOOKALIKE_AS_WRITTEN_COST * (
        is_lookalike & np.repeat(has_letter, np.diff(offsets))
    )

    is_end = np.zeros(len(code_points), bool)
    is_end[offsets[1:] - 1] = True
    is_separator = candidates[:, 0] == _SPACE
    may_be_letter = ~is_separator | is_lookalike
    is_inserted = (
        is_separator & ~is_end & np.roll(may_be_letter, 1) & np.roll(may_be_letter, -1)
    )
    is_alternating = np.roll(is_inserted, 2) | np.roll(is_inserted, -2)
    is_repeat = may_be_letter & (code_points == np.roll(code_points, 1))
    has_adjacent_repeat = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
    costs[is_inserted, -1] = np.where(
        is_alternating[is_inserted], _SPACING_COST, _INSERTED_MARK_COST
    )
    costs[is_inserted & is_alternating, 0] = _SPACED_BREAK_COST
    costs[is_repeat, -1] = np.where(
        has_adjacent_repeat[is_repeat], _STRETCHED_COST, _DOUBLED_COST
    )
    return candidates, costs


def viterbi(
    candidates: np.ndarray,
    channel_costs: np.ndarray,
    offsets: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the candidate chosen for each character on the minimum-cost path through its lattice.

    All lattices are decoded in lockstep. Each step keeps only the lowest-cost path per lattice and model state.
    """
    symbols = _map_code_points(candidates.ravel(), _char_to_symbol, np.int64)
    ends, lattice_ids = offsets[1:], owners(offsets)
    positions = offsets[:-1]
    states = np.zeros(len(ends), np.int64)
    costs = np.zeros(len(ends), np.float32)
    active, backpointers = np.arange(len(ends)), []
    while len(active):
        parents, choices = np.nonzero(np.isfinite(channel_costs[positions[active]]))
        parents = active[parents]
        positions, arcs = (
            positions[parents] + 1,
            positions[parents] * candidates.shape[1] + choices,
        )
        ngrams = states[parents] * _SYMBOLS + symbols[arcs]
        is_deletion = candidates.ravel()[arcs] == _NOTHING
        costs = (
            costs[parents]
            + channel_costs.ravel()[arcs]
            + np.where(is_deletion, 0, model.costs[ngrams])
        )
        states = np.where(
            is_deletion,
            states[parents],
            ngrams % _NUM_STATES * (symbols[arcs] != _BREAK),
        )
        is_done = positions == ends[lattice_ids[positions - 1]]

        keys = positions * _NUM_STATES + states * ~is_done
        order = np.argsort(keys, kind="stable")
        group_offsets = run_offsets(keys[order])
        min_cost_paths = order[
            costs[order]
            == np.repeat(
                np.minimum.reduceat(costs[order], group_offsets[:-1]),
                np.diff(group_offsets),
            )
        ]
        best = min_cost_paths[run_offsets(keys[min_cost_paths])[:-1]]
        positions = positions[best]
        states = states[best]
        costs = costs[best]
        active = np.flatnonzero(~is_done[best])
        backpointers.append((parents[best], arcs[best], np.flatnonzero(is_done[best])))

    restored = np.zeros(len(candidates), candidates.dtype)
    paths = np.zeros(0, np.int64)
    for parents, arcs, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        restored[arcs[paths] // candidates.shape[1]] = candidates.ravel()[arcs[paths]]
        paths = parents[paths]
    return restored
