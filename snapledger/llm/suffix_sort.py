"""Suffix sorting using merge sort with hash-based comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search over their polynomial prefix hashes, and the
next byte determines their order, so each comparison takes logarithmic time. Because hashes can collide, the result is
verified by comparing adjacent suffixes byte by byte, and the sort is retried with another base if the check fails.
"""

import itertools
from collections.abc import Callable, Iterable

import numpy as np

from snapledger.llm.arrays import owners, run_offsets, splitmix64

_HASH_BASES = splitmix64(np.arange(16)) | np.uint64(1)


def sort_suffixes(
    suffixes: np.ndarray, groups: np.ndarray, bases: Iterable[int] = _HASH_BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the rows of a byte matrix, stably sorted by group and then by content.

    The LCP array holds each suffix's common prefix length with its predecessor, or -1 at the start of a group.
    """
    group_order = np.argsort(groups, kind="stable")
    offsets = run_offsets(groups[group_order])
    # Append a zero sentinel, excluded from the LCP, so that every comparison ends on a valid byte.
    padded = np.pad(suffixes[group_order], ((0, 0), (0, 1)))
    for base in bases:
        order = _merge_sort(offsets, _make_hash_comparator(padded, np.uint64(base)))
        previous = padded[np.roll(order, 1)]
        current = padded[order]
        is_mismatch = previous != current
        is_mismatch[:, -1] = True
        lcp = is_mismatch.argmax(axis=1)
        lcp[offsets[:-1]] = -1
        rows = np.arange(len(order))
        if (previous[rows, lcp] <= current[rows, lcp]).all():
            return group_order[order], lcp
    raise RuntimeError("The prefix hashes collided under every base")


def _make_hash_comparator(
    padded: np.ndarray, base: np.uint64
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a vectorized less-than comparator for pairs of rows, given by index."""
    width = padded.shape[1]
    hashes = np.zeros(padded.shape, np.uint64)
    np.multiply(padded[:, :-1], np.cumprod(np.full(width - 1, base)), out=hashes[:, 1:])
    hashes, text = np.cumsum(hashes, axis=1, out=hashes).ravel(), padded.ravel()

    def is_less(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = left * width, right * width
        remaining = width
        while remaining > 1:
            half = remaining // 2
            step = half * (hashes[left + half] == hashes[right + half])
            left = left + step
            right = right + step
            remaining = remaining - half
        return text[left] < text[right]

    return is_less


def _merge_sort(
    offsets: np.ndarray, is_less: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sort each run with a bottom-up merge sort, vectorized across all merges of the same width.

    Each element of a left half is shifted by the number of smaller elements in the right half, found by binary search.
    The elements of the right half then fill the remaining positions in order.
    """
    order = np.arange(offsets[-1])
    positions, run_ids = order.copy(), owners(offsets)
    starts = offsets[run_ids]
    ends = offsets[run_ids + 1]
    for level in itertools.count():
        width = 1 << level
        is_unsorted = ends - starts > width
        positions = positions[is_unsorted]
        starts = starts[is_unsorted]
        ends = ends[is_unsorted]
        if not len(positions):
            return order
        in_left = (positions - starts) & width == 0
        left = positions[in_left]
        middle = np.minimum(
            left - (left - starts[in_left]) % width + width, ends[in_left]
        )
        low = middle.copy()
        high = np.minimum(middle + width, ends[in_left])
        active = np.flatnonzero(low < high)
        while len(active):
            probe = (low[active] + high[active]) // 2
            is_smaller = is_less(order[probe], order[left[active]])
            low[active[is_smaller]], high[active[~is_smaller]] = (
                probe[is_smaller] + 1,
                probe[~is_smaller],
            )
            active = active[low[active] < high[active]]
        merged = np.full(len(positions), -1)
        merged[np.flatnonzero(in_left) + low - middle] = order[left]
        merged[merged < 0] = order[positions[~in_left]]
        order[positions] = merged
