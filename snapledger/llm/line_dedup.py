"""Deduplicate repeated blocks of lines across the corpus using content-defined chunking.

Each boundary between two lines gets a rolling hash of the adjacent lines, and the text is split at local minima of that
hash. A split point depends only on nearby lines, so a block is chunked the same way wherever it appears, and inserting
a line affects only the adjacent chunks. When minima tie, as in a run of identical lines, split points are evenly spaced
from the first one, so the run produces identical chunks.

Blank lines are not hashed, counted or compared. Each is attached to the preceding line (leading blank lines to the
first non-blank line), so paragraph spacing doesn't affect which paragraphs are removed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from snapledger.llm.texts import temp_column_name, with_struct_fields
from snapledger.operators.groups import with_group_aggregates
from snapledger.session import materialize, materialize_lookup


def split_line_chunks(text: Column, radius: int = 1) -> Column:
    """Split `text` into consecutive chunks of lines, as an array of arrays. Null input returns null.

    A boundary is a split candidate if none of the `radius` boundaries on either side has a lower hash. In a run of tied
    candidates, one in every `radius` + 1 is used. Chunks average 2 * radius + 1 non-blank lines and always have more
    than `radius`, unless the text is too short.
    """

    def hash_boundaries(line_hashes: Column) -> Column:
        def rolling_hash(line_hash: Column, idx: Column) -> Column:
            prev_hash = get(line_hashes, idx - 1)
            return (
                shiftleft(prev_hash, 1)
                .bitwiseOR(shiftrightunsigned(prev_hash, 63))
                .bitwiseXOR(line_hash)
            )

        return transform(line_hashes, rolling_hash)

    def find_candidate_starts(hashes: Column) -> Column:
        def is_start(idx: Column) -> Column:
            neighbors = (
                hashes[idx + step] for step in range(-radius, radius + 1) if step
            )
            has_full_window = (idx > radius) & (idx < size(hashes) - radius)
            return when(has_full_window, hashes[idx] <= least(*neighbors)).otherwise(
                idx == 0
            )

        return F.filter(_array_indices(hashes), is_start)

    def select_starts(candidates: Column) -> Column:
        def is_run_start(idx: Column) -> Column:
            return (idx == 0) | (candidates[idx] - get(candidates, idx - 1) > radius)

        return flatten(
            _split_at(
                candidates,
                F.filter(_array_indices(candidates), is_run_start),
                step=radius + 1,
            )
        )

    def build_chunks(lines: Column) -> Column:
        def find_start_lines(non_blank_indices: Column) -> Column:
            line_hashes = transform(
                non_blank_indices, lambda line: xxhash64(lines[line])
            )
            starts = _evaluate_once(
                _evaluate_once(
                    _evaluate_once(line_hashes, hash_boundaries), find_candidate_starts
                ),
                select_starts,
            )
            split_points = F.filter(starts, lambda start: start > 0)
            return concat(
                array(lit(0)),
                transform(split_points, lambda idx: non_blank_indices[idx]),
            )

        return _split_at(
            lines,
            _evaluate_once(
                F.filter(
                    _array_indices(lines), lambda line: _is_non_blank(lines[line])
                ),
                find_start_lines,
            ),
        )

    return when(text.isNotNull(), _evaluate_once(split(text, "\n"), build_chunks))


def remove_repeated_chunks(docs: DataFrame, radius: int = 1) -> DataFrame:
    """Remove duplicate chunks from `text`, comparing non-blank lines byte for byte, and add `n_removed_lines`.

    The first occurrence is kept, ordered by doc_id (nulls last) and then by position. A chunk has at least two
    non-blank lines, so a single common line is not a duplicate; shorter texts and null texts are unchanged. Blank lines
    are removed with their chunk and included in the count. If every line is removed, the text becomes empty. Rows with
    the same doc_id and text are treated as one document and get the same result; different texts sharing a doc_id are
    ordered by hash. Other columns are preserved, but an existing `n_removed_lines` is overwritten.
    """
    chunks = split_line_chunks(col("text"), radius)
    doc_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )
    occurrences = (
        docs.select(doc_key.alias("document"), "text")
        .select("document", posexplode(chunks).alias("place", "lines"))
        .withColumn("lines", F.filter("lines", _is_non_blank))
        .filter(size("lines") >= 2)
        .select(
            "document",
            "place",
            xxhash64("lines").alias("hash"),
            array_join("lines", "\n").alias("chunk"),
        )
    )
    # Prefilter by hash so the text of unique chunks is never materialized or compared.
    duplicate_hashes = materialize_lookup(
        occurrences.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialize(occurrences.join(duplicate_hashes, "hash", "left_semi"))
    first_occurrence = F.min(struct("document", "place")).alias("first")
    removal_col = temp_column_name(docs)
    removals = materialize_lookup(
        with_group_aggregates(
            candidates, ["hash", "chunk"], ["document", "place"], first_occurrence
        )
        .filter(struct("document", "place") != col("first"))
        .groupBy("document")
        .agg(collect_set("place").alias("places"))
        .select(struct("*").alias(removal_col))
    )

    duplicate_indices = col(removal_col)["places"]

    def drop_duplicate_chunks(all_chunks: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_chunks) - 1), duplicate_indices
        )
        return _evaluate_once(
            flatten(transform(retained_indices, lambda idx: all_chunks[idx])),
            lambda lines: _result_struct(
                array_join(lines, "\n"), size(flatten(all_chunks)) - size(lines)
            ),
        )

    result = when(
        duplicate_indices.isNull(), _result_struct(col("text"), lit(0))
    ).otherwise(_evaluate_once(chunks, drop_duplicate_chunks))
    return with_struct_fields(
        docs.join(removals, doc_key == col(removal_col)["document"], "left"), result
    ).drop(removal_col)


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _array_indices(items: Column) -> Column:
    return transform(items, lambda _, idx: idx)


def _split_at(items: Column, starts: Column, step: int = 1) -> Column:
    """Split `items` into slices beginning at the indices in `starts`, each with stride `step`."""

    def build_slices(starts: Column) -> Column:
        def build_slice(start: Column, slice_idx: Column) -> Column:
            # Avoid `slice`: inside a lambda, it would copy the whole array for every slice.
            stop = coalesce(get(starts, slice_idx + 1), size(items))
            return transform(
                sequence(start, stop - 1, lit(step)), lambda idx: items[idx]
            )

        return transform(starts, build_slice)

    return _evaluate_once(starts, build_slices)


def _result_struct(text: Column, n_removed_lines: Column) -> Column:
    return struct(
        text.alias("text"), n_removed_lines.cast("bigint").alias("n_removed_lines")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than once per array element that `func` iterates over."""
    return transform(array(value), lambda x: func(x))[0]
