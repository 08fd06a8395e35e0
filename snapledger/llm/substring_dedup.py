"""Exact substring deduplication across documents using a sparse suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the k-gram of about half that length
with the smallest hash, so identical windows have the same anchor at the same offset, and adjacent windows usually share
one. Only suffixes that start at an anchor are sorted (about 1 in 14), and each anchor can be sorted independently.

1. Hash-partition the documents into shards. Aggregate the anchor hashes of all shards to find the anchors that occur
   in more than one document. Text without a repeated anchor is excluded from matching.
2. Shuffle each repeated anchor to a bucket as a *fragment* containing its surrounding windows. Each bucket sorts the
   suffixes starting at its anchors and the reversed prefixes preceding them. Two windows are identical if they share an
   LCP (longest common prefix) interval in both orderings.
3. Send the windows that also occur in an earlier document back to their shard, which removes them.

Fragments are deduplicated within each shard before the shuffle. A hot anchor with many distinct contexts would still
skew its bucket, so its windows are sent individually and partitioned by their own hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from snapledger.llm.arrays import (
    binary_array,
    factorize,
    list_array,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    get_string_buffers,
)
from snapledger.llm.suffix_sort import sort_suffixes

_CHUNK_BITS = 17
_GRAM_BASE = 0x9E3779B97F4A7C15
_ROW_BYTES = 64

# An anchor key packs the bucket into the high 32 bits and a tag into the low 32 bits. Collisions only add candidates.
_TAG_DTYPE = np.dtype("<u4")
_REPEAT_DTYPE = np.dtype([("key", "<u8"), ("is_hot", "?")])

# `windows` is a bitmask: bit i is the window at offset i of the context around the anchor at `position` in the shard.
_REMOVAL_DTYPE = np.dtype([("position", "<u4"), ("windows", "<u4")])

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary, copies bigint"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 8 << 20,
    hot_anchor: int = 50_000,
) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes that also occurs in a document with a smaller doc_id.

    Returns one row per input row: doc_id, `n_bytes`, `removed` (maximal spans, as start and end byte offsets) and
    `kept` (the remaining bytes). `kept` is binary because a span may end inside a multi-byte character. Matches are
    computed on the original input and never cross document boundaries. Null text is treated as empty. Rows that share a
    doc_id are not deduplicated against each other, and rows with a null doc_id are excluded from matching. Other
    columns are ignored.

    Each task processes about `shard_bytes` of text, or a single larger document. An anchor is treated as a hot key if
    it occurs more than `hot_anchor` times. Neither setting affects the result.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    total_bytes, max_duplicate_id_bytes = (
        texts.groupBy("doc_id")
        .agg(
            count("*").alias("rows"),
            expr(f"sum(coalesce(length(text), 0) + {_ROW_BYTES}L) AS bytes"),
        )
        .selectExpr(
            "coalesce(sum(bytes), 0)", "coalesce(max(bytes) FILTER (WHERE rows > 1), 0)"
        )
        .first()
    )
    if max_duplicate_id_bytes > shard_bytes:
        texts = texts.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    else:
        texts = texts.withColumn("copies", lit(1).cast("bigint"))

    stages = _DedupStages(min_length, total_bytes // shard_bytes + 1, hot_anchor)
    # All three passes reuse this shuffle. They exchange blocks, each holding all records for one shard/bucket pair.
    shard_id = pmod(xxhash64("doc_id", "text"), lit(stages.parts))
    shards = (
        texts.withColumn("shard", shard_id)
        .repartition(stages.parts, "shard")
        .groupBy("shard")
    )
    anchors = shards.applyInArrow(
        lambda rows: stages.report_anchors(rows),
        "bucket bigint, shard bigint, tags binary, counts binary",
    )
    repeats = anchors.groupBy("bucket").applyInArrow(
        lambda blocks: stages.find_repeats(blocks), "shard bigint, repeats binary"
    )
    fragments = shards.cogroup(repeats.groupBy("shard")).applyInArrow(
        lambda rows, blocks: stages.send_fragments(rows, blocks),
        "bucket bigint, shard bigint, fragments binary, verdicts binary",
    )
    removals = fragments.groupBy("bucket").applyInArrow(
        lambda blocks: stages.judge_windows(blocks), "shard bigint, verdicts binary"
    )
    deduplicated = shards.cogroup(removals.groupBy("shard")).applyInArrow(
        lambda rows, blocks: stages.cut_windows(rows, blocks), _RESULT_SCHEMA
    )
    return deduplicated.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


class _Shard:
    """The concatenated texts of a shard, sorted so that byte positions are stable across passes and task retries."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["shard"][0].as_py()
        self.data, self.bounds = get_string_buffers(self.docs["text"].combine_chunks())
        self.doc_ids = self.docs["doc_id"].drop_null().to_numpy()

    def doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids[np.searchsorted(self.bounds, positions, "right") - 1]


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side deduplication stages, in execution order. `parts` is the number of both shards and buckets."""

    length: int
    parts: int
    hot_anchor: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return min(self.length // 2, 31)

    @property
    def fragment_type(self) -> np.dtype:
        return np.dtype(
            [
                *_REMOVAL_DTYPE.descr,
                ("doc_id", "<i8"),
                ("context", "u1", self.length + self.reach),
            ]
        )

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        """Count each distinct anchor, encoded as 2 * occurrences, plus 1 if it occurs in multiple documents."""
        shard = _Shard(docs)
        chunks = [
            (keys, shard.doc_ids_at(positions))
            for keys, positions, _ in self._anchors(shard)
        ]
        keys, doc_ids = (np.concatenate(column) for column in zip(*chunks))
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        doc_ids = doc_ids[order]
        is_multi_doc = np.minimum.reduceat(doc_ids, runs[:-1]) != np.maximum.reduceat(
            doc_ids, runs[:-1]
        )
        keys, counts = keys[order[runs[:-1]]], 2 * np.diff(runs) + is_multi_doc
        buckets, (tags, counts) = _serialize_blocks(
            keys >> np.uint64(32), keys.astype(_TAG_DTYPE), counts.astype(_TAG_DTYPE)
        )
        source_shards = np.full(len(buckets), shard.number)
        return pa.table(
            {"bucket": buckets, "shard": source_shards, "tags": tags, "counts": counts}
        )

    def find_repeats(self, blocks: pa.Table) -> pa.Table:
        (tags, sizes), (counts, _) = _deserialize_blocks(
            blocks["tags"], _TAG_DTYPE
        ), _deserialize_blocks(blocks["counts"], _TAG_DTYPE)
        anchor_ids = factorize(tags)
        is_repeated = (np.bincount(anchor_ids, 1 + counts % 2) > 1)[anchor_ids]
        repeats = np.zeros(is_repeated.sum(), _REPEAT_DTYPE)
        repeats["key"] = (
            np.uint64(blocks["bucket"][0].as_py() << 32) | tags[is_repeated]
        )
        repeats["is_hot"] = (
            np.bincount(anchor_ids, counts // 2)[anchor_ids[is_repeated]]
            > self.hot_anchor
        )
        shards, (repeats,) = _serialize_blocks(
            np.repeat(blocks["shard"].to_numpy(), sizes)[is_repeated], repeats
        )
        return pa.table({"shard": shards, "repeats": repeats})

    def send_fragments(self, docs: pa.Table, blocks: pa.Table) -> pa.Table:
        """Emit the shard's distinct fragments by bucket, plus removals for local duplicates, which need no sorting."""
        shard, (repeats, _) = _Shard(docs), _deserialize_blocks(
            blocks["repeats"], _REPEAT_DTYPE
        )
        buckets, fragments, removals = zip(
            *(
                _deduplicate_fragments(*chunk)
                for chunk in self._fragments(shard, repeats)
            )
        )
        buckets, fragments, shard_removals = _deduplicate_fragments(
            np.concatenate(buckets), np.concatenate(fragments)
        )
        buckets, (fragments,) = _serialize_blocks(buckets, fragments)
        compressor = zstandard.ZstdCompressor(level=1)
        compressed = [compressor.compress(block.as_buffer()) for block in fragments]
        return pa.table(
            {
                "bucket": np.append(buckets, shard.number),
                "shard": np.full(len(buckets) + 1, shard.number),
                "fragments": pa.array(
                    [*compressed, compressor.compress(b"")], pa.binary()
                ),
                "verdicts": [b""] * len(compressed)
                + [np.concatenate([*removals, shard_removals]).tobytes()],
            }
        )

    def judge_windows(self, blocks: pa.Table) -> pa.Table:
        decompressor = zstandard.ZstdDecompressor()
        decompressed = pa.chunked_array(
            [
                [
                    decompressor.decompress(block.as_buffer())
                    for block in blocks["fragments"]
                ]
            ]
        )
        fragments, sizes = _deserialize_blocks(decompressed, self.fragment_type)
        removals = np.zeros(len(fragments), _REMOVAL_DTYPE)
        removals["position"], removals["windows"] = fragments[
            "position"
        ], self._windows_seen_before(fragments)
        has_match = removals["windows"] > 0
        shards, (removals,) = _serialize_blocks(
            np.repeat(blocks["shard"].to_numpy(), sizes)[has_match], removals[has_match]
        )
        forwarded = blocks.select(["shard", "verdicts"]).filter(
            _deserialize_blocks(blocks["verdicts"], _REMOVAL_DTYPE)[1] > 0
        )
        return pa.concat_tables(
            [pa.table([shards, removals], schema=forwarded.schema), forwarded]
        )

    def cut_windows(self, docs: pa.Table, blocks: pa.Table) -> pa.Table:
        shard, (removals, _) = _Shard(docs), _deserialize_blocks(
            blocks["verdicts"], _REMOVAL_DTYPE
        )
        is_removed = np.zeros(len(shard.data), bool)
        for offset in range(self.reach + 1):
            is_removed[
                removals["position"][_has_bit(removals["windows"], offset)]
                + offset
                - self.reach
            ] = True
        covered = 1
        while covered < self.length:
            shift = min(covered, self.length - covered)
            is_removed[shift:] |= is_removed[:-shift]
            covered += shift

        edges = np.union1d(run_offsets(is_removed), shard.bounds)
        is_span = is_removed[edges[:-1]]
        starts = edges[:-1][is_span]
        ends = edges[1:][is_span]
        span_offsets = np.searchsorted(starts, shard.bounds)
        doc_starts = np.repeat(shard.bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        output_offsets = shard.bounds - lengths_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": shard.docs["doc_id"],
                "n_bytes": np.diff(shard.bounds),
                "removed": list_array(spans, span_offsets),
                "kept": binary_array(shard.data[~is_removed], output_offsets).cast(
                    pa.binary()
                ),
                "copies": shard.docs["copies"],
            }
        )

    def _anchors(
        self, shard: _Shard
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the anchor keys, positions and window bitmasks for each chunk of the shard."""
        gram_size = self.length - self.reach
        chunk_size = 1 << _CHUNK_BITS
        powers = np.cumprod(np.full(chunk_size + self.length, _GRAM_BASE, np.uint64))
        inverses = (
            np.cumprod(np.full(len(powers), pow(_GRAM_BASE, -1, 1 << 64), np.uint64))
            * powers[0]
        )
        indices = np.arange(len(powers), dtype=np.uint64)
        index_mask = np.uint64(2 * chunk_size - 1)
        bounds = shard.bounds[: len(shard.doc_ids) + 1]
        window_ends = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        breaks = np.union1d(bounds, window_ends)

        yield np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, bounds[-1] - self.length + 1, chunk_size):
            data = shard.data[
                start : min(start + chunk_size + self.length - 1, bounds[-1])
            ]
            prefix_hashes = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(data * powers[: len(data)], out=prefix_hashes[1:])
            hashes = (
                prefix_hashes[gram_size:] - prefix_hashes[:-gram_size]
            ) * inverses[: len(data) - gram_size + 1]
            # Pack the index into the low bits so that each window's minimum identifies its leftmost smallest hash.
            minima = hashes & ~index_mask | indices[: len(hashes)]
            covered = 1
            while covered <= self.reach:
                shift = min(covered, self.reach + 1 - covered)
                minima = np.minimum(minima[:-shift], minima[shift:])
                covered = covered + shift

            is_edge = np.ones(len(minima) + 1, bool)
            is_edge[1:-1] = minima[1:] != minima[:-1]
            is_edge[
                breaks[slice(*np.searchsorted(breaks, [start, start + len(minima)]))]
                - start
            ] = True
            edges = np.flatnonzero(is_edge)
            in_bounds = (
                edges[:-1] + start
                < window_ends[np.searchsorted(bounds, edges[:-1] + start, "right") - 1]
            )
            run_starts = edges[:-1][in_bounds]
            counts = np.diff(edges)[in_bounds]
            anchors = (minima[run_starts] & index_mask).astype(np.int64)
            yield self._keys(hashes[anchors]), anchors + start, (
                1 << counts
            ) - 1 << run_starts - anchors + self.reach

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        hashes = splitmix64(hashes)
        tag_bits = np.uint64(32)
        return (hashes >> tag_bits) % np.uint64(self.parts) << tag_bits | hashes.astype(
            _TAG_DTYPE
        )

    def _fragments(
        self, shard: _Shard, repeats: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket ids and fragments of the repeated anchors for each chunk of the shard."""
        repeats = repeats[np.argsort(repeats["key"])]
        repeat_keys = np.append(repeats["key"], ~np.uint64(0))
        hot_flags = np.append(repeats["is_hot"], False)
        width = self.length + self.reach
        contexts = sliding_window_view(
            np.pad(shard.data, (self.reach, self.length)), width
        )
        columns = np.arange(width, dtype=np.int16)
        for keys, positions, windows in self._anchors(shard):
            key_indices = np.searchsorted(repeat_keys, keys)
            is_repeated = repeat_keys[key_indices] == keys
            is_regular = is_repeated & ~hot_flags[key_indices]
            is_hot = is_repeated & hot_flags[key_indices]
            hot_indices, window_offsets = np.nonzero(
                _has_bit(windows[is_hot, None], np.arange(self.reach + 1))
            )
            positions = np.concatenate(
                [positions[is_regular], positions[is_hot][hot_indices]]
            )
            windows = np.concatenate([windows[is_regular], 1 << window_offsets])

            # Zero the bytes outside a fragment's windows so that otherwise identical fragments compare equal.
            first, last = (
                np.log2(bits).astype(np.int16)[:, None]
                for bits in (windows & -windows, windows)
            )
            fragments = np.zeros(len(positions), self.fragment_type)
            fragments["position"], fragments["windows"] = positions, windows
            fragments["doc_id"] = shard.doc_ids_at(positions)
            fragments["context"] = contexts[positions] * (
                (columns >= first) & (columns < last + self.length)
            )
            window_keys = self._keys(
                fragments["context"][is_regular.sum() :] @ splitmix64(columns)
            )
            yield np.concatenate([keys[is_regular], window_keys]) >> np.uint64(
                32
            ), fragments

    def _windows_seen_before(self, fragments: np.ndarray) -> np.ndarray:
        """Return a bitmask per fragment of the windows that also occur in a fragment with a smaller doc_id."""
        context_ids = factorize(fragments["context"])
        contexts = np.zeros(
            (context_ids.max(initial=-1) + 1, self.length + self.reach), np.uint8
        )
        contexts[context_ids] = fragments["context"]
        anchor_ids = factorize(contexts[:, self.reach : self.length])
        forward = sort_suffixes(contexts[:, self.reach :], anchor_ids)
        backward = sort_suffixes(contexts[:, : self.reach][:, ::-1], anchor_ids)

        def label_intervals(
            order: np.ndarray, lcp: np.ndarray, min_lcp: int
        ) -> np.ndarray:
            interval_ids = np.empty(len(order), np.int64)
            interval_ids[order] = np.cumsum(lcp < min_lcp) - 1
            return interval_ids

        windows = fragments["windows"].copy()
        doc_ids = fragments["doc_id"].copy()
        duplicate_masks = np.zeros_like(windows)
        for offset in range(self.reach + 1):
            prefix_len = self.reach - offset
            keys = label_intervals(*forward, self.length - prefix_len) * len(
                contexts
            ) + label_intervals(*backward, prefix_len)
            fragment_indices = np.flatnonzero(_has_bit(windows, offset))
            substring_ids = factorize(keys)[context_ids[fragment_indices]]
            min_doc_ids = np.full(len(contexts), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, substring_ids, doc_ids[fragment_indices])
            duplicate_masks[
                fragment_indices[doc_ids[fragment_indices] > min_doc_ids[substring_ids]]
            ] |= (1 << offset)
        return duplicate_masks


def _has_bit(values: np.ndarray, bit: int | np.ndarray) -> np.ndarray:
    return (values >> bit) & 1 == 1


def _deduplicate_fragments(
    buckets: np.ndarray, fragments: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop fragments that duplicate one with a smaller doc_id, and also return removal records for those dropped."""
    content_ids = factorize(
        factorize(fragments["context"]) << 32 | fragments["windows"]
    )
    min_doc_ids = np.full(len(fragments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, fragments["doc_id"].copy())
    is_first = fragments["doc_id"] == min_doc_ids[content_ids]
    return (
        buckets[is_first],
        fragments[is_first],
        fragments[list(_REMOVAL_DTYPE.names)].astype(_REMOVAL_DTYPE)[~is_first],
    )


def _serialize_blocks(
    destinations: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return the distinct destinations and, for each column, one binary block of records per destination."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(destinations[order])
    blocks = [
        binary_array(column.take(order), offsets).cast(pa.binary())
        for column in columns
    ]
    return destinations[order[offsets[:-1]]].astype(np.int64), blocks


def _deserialize_blocks(
    blocks: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all blocks and the record count of each block."""
    data, offsets = get_string_buffers(blocks.combine_chunks())
    return data.view(dtype), np.diff(offsets) // dtype.itemsize
