"""Detect license notices: retrieve candidate templates with MinHash LSH, then verify by exact shingle containment.

A notice is a small fraction of a text, so matching uses sliding windows. Every window of a template is indexed, at a
width based on the template's length, and texts are scanned at those widths with 50% overlap. Any verbatim notice thus
contains a text window identical to an indexed one, which guarantees a band collision. For modified notices, the number
of bands is chosen so that a similar window still collides with a configured probability.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapledger.llm.arrays import (
    binary_array,
    owners,
    concat_ranges,
    splitmix64,
    get_string_buffers,
)
from snapledger.llm.license_templates import TEMPLATES
from snapledger.llm.texts import (
    Words,
    normalize_ascii,
    split_words,
    apply_text_udf,
    with_struct_fields,
)

SHINGLE_WORDS = 2
BAND_ROWS = 2

_WINDOW_WIDTHS = (1, 2, 4, 8, 16)
_WINDOW_BATCH_SIZE = 4096
_PREFILTER_BITS = 22

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)
_RESULT_SCHEMA = "licenses array<string>, matches array<struct<license string, start bigint, end bigint, containment double>>"


def min_lsh_bands(similarity: float, probability: float) -> int:
    """Return the minimum number of bands for windows with Jaccard `similarity` to collide with `probability`."""
    return math.ceil(math.log1p(-probability) / math.log1p(-(similarity**BAND_ROWS)))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = 0.8,
    window_similarity: float = 0.5,
    collision_probability: float = 0.9999,
) -> DataFrame:
    """Add `licenses`, the sorted license names found anywhere in `text`, and `matches`, with their UTF-8 byte ranges.

    A template matches a passage of up to 1.5 times its length that contains at least `min_containment` of its word
    bigrams, ignoring case and punctuation. Overlapping matches are resolved by highest containment, then longest
    template, then shortest passage, then earliest position. A text window with `window_similarity` to a template
    window retrieves that template with a probability of at least `collision_probability`.

    Null or empty texts have no matches. Each row is scanned on its text alone, with no shuffle. Input columns are
    preserved unless they share a name with an output column.
    """
    index = TemplateIndex(
        templates, min_lsh_bands(window_similarity, collision_probability)
    )

    def scan(texts: pa.Array) -> dict:
        matches = index.matches(texts, min_containment)
        names = [
            sorted({match["license"] for match in text_matches})
            for text_matches in matches
        ]
        return {
            "licenses": pa.array(names, pa.list_(pa.string())),
            "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
        }

    return with_struct_fields(docs, apply_text_udf(_RESULT_SCHEMA, lambda: scan))


@dataclass(frozen=True)
class _Passage:
    """A verified match spanning shingle positions `first` to `last`, inclusive."""

    template: int
    first: int
    last: int
    containment: float


class TemplateIndex:
    """MinHash LSH index that stores each template's shingles and the band keys of all its windows."""

    def __init__(self, templates: Mapping[str, Sequence[str]], num_bands: int):
        self._names = [name for name, notices in templates.items() for _ in notices]
        words = _normalize_words(
            pa.array([notice for notices in templates.values() for notice in notices])
        )
        if not self._names or np.diff(words.offsets).min() < SHINGLE_WORDS:
            raise ValueError(
                f"There must be templates, each of at least {SHINGLE_WORDS} words"
            )
        hashes, offsets = words.shingles(SHINGLE_WORDS)
        self._lengths = np.diff(offsets)
        self._shingles = [
            np.unique(shingles) for shingles in np.split(hashes, offsets[1:-1])
        ]
        self._multipliers = (
            splitmix64(np.arange(num_bands * BAND_ROWS)) | np.uint64(1)
        ).reshape(num_bands, BAND_ROWS)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> np.uint64(64 - _PREFILTER_BITS)] = True

        widths = np.array(
            [
                max(w for w in _WINDOW_WIDTHS if w + _stride(w) - 1 <= length)
                for length in self._lengths
            ]
        )
        self._bands_by_width = {}
        for width in np.unique(widths):
            starts = concat_ranges(
                offsets[:-1][widths == width],
                self._lengths[widths == width] - width + 1,
            )
            keys = self._band_keys(hashes, starts, width).ravel()
            order = np.argsort(keys)
            self._bands_by_width[int(width)] = (
                keys[order],
                np.repeat(owners(offsets)[starts], num_bands)[order],
            )

    def matches(self, texts: pa.Array, min_containment: float) -> list[list[dict]]:
        """Return the matches in each text, ordered by position."""
        words = _normalize_words(texts)
        hashes, offsets = words.shingles(SHINGLE_WORDS)
        passages = {}
        for text_id, template_id, start, stop in self._retrieve(hashes, offsets):
            passages.setdefault(text_id, []).extend(
                self._verify(template_id, hashes, start, stop, min_containment)
            )

        text_starts = get_string_buffers(texts)[1]
        word_bytes = np.diff(get_string_buffers(words.vocabulary)[1])
        matches = [[] for _ in range(len(texts))]
        for text_id, text_passages in passages.items():
            for passage in self._without_overlaps(text_passages):
                shift = words.offsets[text_id] - offsets[text_id]
                first_word = passage.first + shift
                last_word = passage.last + shift + SHINGLE_WORDS - 1
                matches[text_id].append(
                    {
                        "license": self._names[passage.template],
                        "start": words.starts[first_word] - text_starts[text_id],
                        "end": words.starts[last_word]
                        + word_bytes[words.codes[last_word]]
                        - text_starts[text_id],
                        "containment": passage.containment,
                    }
                )
        return matches

    def _band_keys(
        self, hashes: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        minhashes = hashes[starts, None, None] * self._multipliers
        for offset in range(1, width):
            np.minimum(
                minhashes,
                hashes[starts + offset, None, None] * self._multipliers,
                out=minhashes,
            )
        return splitmix64(minhashes).sum(axis=2)

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text ID, template ID, start, stop) for the shingle ranges around windows with a band collision."""
        # A window that contains no template shingle can't collide, so skip computing its MinHash signature.
        hits = np.flatnonzero(
            self._sieve[(hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)]
        )
        text_starts = offsets[np.searchsorted(offsets, hits, "right") - 1]
        collisions = [np.zeros(0, np.int64)]
        for width, (index_keys, index_templates) in self._bands_by_width.items():
            aligned_starts = hits - (hits - text_starts) % _stride(width)
            starts = np.unique(
                [
                    aligned_starts,
                    np.maximum(aligned_starts - width + _stride(width), text_starts),
                ]
            )
            starts = starts[
                starts + width <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            for batch_starts in np.split(
                starts, range(_WINDOW_BATCH_SIZE, len(starts), _WINDOW_BATCH_SIZE)
            ):
                keys = self._band_keys(hashes, batch_starts, width)
                lower_bounds = np.searchsorted(index_keys, keys)
                counts = np.searchsorted(index_keys, keys, "right") - lower_bounds
                matched_templates = index_templates[
                    concat_ranges(lower_bounds.ravel(), counts.ravel())
                ]
                collisions.append(
                    np.unique(
                        matched_templates << 32
                        | np.repeat(batch_starts, counts.sum(axis=1))
                    )
                )

        template_ids, windows = np.divmod(np.sort(np.concatenate(collisions)), 1 << 32)
        text_ids = np.searchsorted(offsets, windows, "right") - 1
        margin = _max_passage_length(self._lengths[template_ids])
        start = np.maximum(windows - margin, offsets[text_ids])
        stop = np.minimum(windows + 2 * margin, offsets[text_ids + 1])
        is_boundary = np.ones(len(windows) + 1, bool)
        is_boundary[1:-1] = (template_ids[1:] != template_ids[:-1]) | (
            start[1:] >= stop[:-1]
        )
        return zip(
            text_ids[is_boundary[:-1]],
            template_ids[is_boundary[:-1]],
            start[is_boundary[:-1]],
            stop[is_boundary[1:]],
        )

    def _verify(
        self,
        template_id: int,
        hashes: np.ndarray,
        start: int,
        stop: int,
        min_containment: float,
    ) -> Iterator[_Passage]:
        """Yield the shortest passage of maximal containment from each matching shingle, if it meets the threshold."""
        template_shingles = self._shingles[template_id]
        positions = start + np.flatnonzero(
            np.isin(hashes[start:stop], template_shingles)
        )
        ends = np.searchsorted(
            positions, positions + _max_passage_length(self._lengths[template_id])
        )
        for i in np.flatnonzero(
            (ends - np.arange(len(positions))) / len(template_shingles)
            >= min_containment
        ):
            _, first_occurrences = np.unique(
                hashes[positions[i : ends[i]]], return_index=True
            )
            if (
                containment := len(first_occurrences) / len(template_shingles)
            ) >= min_containment:
                yield _Passage(
                    template_id,
                    positions[i],
                    positions[i + first_occurrences.max()],
                    containment,
                )

    def _without_overlaps(self, passages: list[_Passage]) -> list[_Passage]:
        def sort_key(passage: _Passage) -> tuple:
            return (
                -passage.containment,
                -self._lengths[passage.template],
                passage.last - passage.first,
                passage.first,
            )

        covered_words, selected = set(), []
        for passage in sorted(passages, key=sort_key):
            if covered_words.isdisjoint(
                word_range := range(passage.first, passage.last + SHINGLE_WORDS)
            ):
                covered_words.update(word_range)
                selected.append(passage)
        return sorted(selected, key=lambda passage: passage.first)


def _stride(width: int) -> int:
    return max(1, width // 2)


def _max_passage_length(template_lengths: np.ndarray) -> np.ndarray:
    return template_lengths * 3 // 2


def _normalize_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and tokenize on punctuation and whitespace."""
    data, offsets = get_string_buffers(
        normalize_ascii(texts, string.ascii_lowercase + string.digits)
    )
    data = data.copy()
    # In UTF-8, Latin-1 symbols start with C2, and typographic quotes, dashes and spaces start with E2 80.
    c2_pos = np.flatnonzero(data == 0xC2)
    e2_pos = np.flatnonzero(data == 0xE2)
    data[e2_pos[data[e2_pos + 1] == 0x80, None] + np.arange(3)] = data[
        c2_pos[:, None] + np.arange(2)
    ] = 0x20
    return split_words(binary_array(data, offsets))
