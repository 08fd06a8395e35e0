"""Batch text processing on executors: word splitting, shingling and Arrow UDF helpers."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from snapledger.llm.arrays import (
    binary_array,
    batch_slices_by_weight,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    splitmix64,
    get_string_buffers,
)
from snapledger.llm.memory import releases_memory

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum bytes of text a task processes at a time. A larger document is processed on its own.
SLICE_BYTES = 2 << 20

# A lattice uses about 60 times the memory of its input words, so lattices are built in smaller batches.
LATTICE_BYTES = 256 << 10

_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

TextFunction = Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Values are computed per `vocabulary` entry and gathered by `codes`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per vocabulary entry, over the words of each text."""
        return run_sums(values.take(self.codes, axis=0), self.offsets)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all `length`-word shingles and per-text offsets. A shorter text is one shingle."""
        data, bounds = get_string_buffers(self.vocabulary)
        word_hashes = run_sums(
            splitmix64(concat_ranges(0, np.diff(bounds)) << 8 | data), bounds
        )
        # Zero-pad each text so that shingles never cross text boundaries.
        word_counts = np.diff(self.offsets)
        padded_offsets = lengths_to_offsets(word_counts + length - 1)
        padded = np.zeros(padded_offsets[-1] + length, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes[
            self.codes
        ]
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for offset in range(length):
            hashes = hashes * _SHINGLE_BASE + padded[offset : offset + len(hashes)]
        shingle_counts = np.maximum(
            word_counts - length + 1, np.minimum(word_counts, 1)
        )
        return splitmix64(
            hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array) -> Words:
    """Split `texts` into binary words; nulls yield none. `starts` holds byte offsets into the concatenated texts."""
    data, bounds = get_string_buffers(texts)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = binary_array(
        data[in_word], lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, bounds),
        starts,
    )


def normalize_ascii(texts: pa.Array, allowed_chars: str) -> pa.Array:
    """Lowercase ASCII characters and replace those not in `allowed_chars` with spaces, preserving byte offsets."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:128] = [
        ord(char if char in allowed_chars else " ")
        for char in bytes(range(128)).decode().lower()
    ]
    data, bounds = get_string_buffers(texts)
    return binary_array(byte_map[data], bounds)


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` of at most `max_bytes` bytes. A larger text gets its own slice."""
    return batch_slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into smaller batches based on the byte size of their `text` column."""
    for batch in batches:
        for span in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[span]


def apply_text_udf(
    schema: str, make_transform: Callable[[], TextFunction], text: Column | str = "text"
) -> Column:
    """Compute a struct column from text. Each task calls `make_transform` once and applies the result to every slice.

    Only the text column is sent to the Python worker. Invalid UTF-8 bytes are converted to replacement characters.
    """

    @releases_memory
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for span in slice_texts_by_bytes(texts):
                yield pa.record_batch(transform(texts[span])).to_struct_array()

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when its result is filtered on.
    return arrow_udf(compute, schema).asNondeterministic()(make_valid_utf8(text))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return "_" * max(map(len, df.columns)) + "work"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten `struct` into top-level columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
