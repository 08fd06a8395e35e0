"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from snapledger.llm.arrays import (
    binary_array,
    split_runs,
    lengths_to_offsets,
    get_string_buffers,
)
from snapledger.llm.memory import release_memory, releases_memory
from snapledger.llm.texts import is_space, split_batches_by_bytes, slice_texts_by_bytes

# Token ids are stored as binary values, four bytes each.
TOKEN_DTYPE = np.dtype("<u4")

# Words are deduplicated across this many bytes of text before tokenizing. Larger values trade memory for speed.
_SHARED_VOCABULARY_BYTES = 20 << 20
_WORDS_PER_STRING = 256
_BYTES_PER_CALL = 256 << 10


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_len: int,
    max_tail_len: int | None = None,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split every `max_len` tokens, then the remainder every `max_tail_len`.

    Returns doc_id, `start` (the piece's token offset in the document), `length`, `doc_tokens` and `ids`. Null or empty
    text yields one piece containing only `eos_id`. Every row is tokenized, even if its doc_id is null or duplicated;
    other columns are ignored. `tokenizer_path` is a Hugging Face `tokenizers` file and is only needed on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = _respects_word_boundaries(json.loads(tokenizer_json))

    @releases_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        for batch in split_batches_by_bytes(batches, _SHARED_VOCABULARY_BYTES):
            parts = list(split_batches_by_bytes([batch]))
            texts = [part["text"] for part in parts]
            for part, (ids, offsets) in zip(
                parts, encoder.by_word(texts) if by_word else map(encoder.whole, texts)
            ):
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                bounds, _ = split_runs(offsets, max_len)
                bounds, _ = split_runs(
                    bounds,
                    np.where(
                        np.diff(bounds) < max_len, max_tail_len or max_len, max_len
                    ),
                )
                doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"].take(doc_indices),
                        "start": bounds[:-1] - offsets[doc_indices],
                        "length": np.diff(bounds),
                        "doc_tokens": np.diff(offsets)[doc_indices],
                        "ids": binary_array(ids, bounds).cast(pa.binary()),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _respects_word_boundaries(config: dict) -> bool:
    """Check whether this is a plain byte-level tokenizer whose tokens never extend from a word into whitespace."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not all("!" <= char <= "~" for char in token["content"])
            for token in config["added_tokens"]
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the offsets in [0, len(data)] where ASCII whitespace follows visible ASCII or a two-byte letter."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:] = (data > 0x20) & (data < 0x7F)
    is_word_end[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_end[:-1] &= is_space(data)
    return is_word_end


class _Encoder:
    """Encodes texts as a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer_json: str):
        # Default to a single thread, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, TOKEN_DTYPE)], []
        for span in slice_texts_by_bytes(texts, _BYTES_PER_CALL):
            batch = texts[span].fill_null("").to_pylist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(
                np.fromiter(itertools.chain.from_iterable(id_lists), TOKEN_DTYPE)
            )
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def by_word(
        self, slices: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the same result as `whole` for each slice, tokenizing each distinct word only once across slices."""
        encoded, word_offsets = self._distinct_words(slices)
        release_memory()
        vocabulary = encoded.dictionary
        id_chunks = [
            self._of_words(vocabulary[span])
            for span in slice_texts_by_bytes(vocabulary, _BYTES_PER_CALL)
        ]
        ids_by_word = pa.chunked_array(id_chunks, pa.large_binary()).combine_chunks()
        codes = encoded.indices
        del encoded, vocabulary, id_chunks
        release_memory()

        for offsets in word_offsets:
            id_bytes, id_bounds = get_string_buffers(
                ids_by_word.take(codes[: offsets[-1]])
            )
            codes = codes[offsets[-1] :]
            yield id_bytes.view(TOKEN_DTYPE), id_bounds[offsets] // TOKEN_DTYPE.itemsize

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Tokenize `words` and return each word's token ids as one binary value."""
        data, bounds = get_string_buffers(words)
        # Adjacent words that meet at a word boundary can be tokenized as a single string, which is much faster.
        is_split = ~_word_ends(data)[bounds]
        is_split[::_WORDS_PER_STRING] = is_split[-1] = True
        ids, _ = self.whole(
            binary_array(data, bounds[is_split]).cast(pa.large_string())
        )
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )

    @staticmethod
    def _distinct_words(
        slices: list[pa.Array],
    ) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
        words, word_offsets = [], []
        for texts in slices:
            data, bounds = get_string_buffers(texts)
            is_split = _word_ends(data)
            is_split[bounds] = True
            split_offsets = np.flatnonzero(is_split)
            words.append(binary_array(data, split_offsets).cast(pa.binary()))
            word_offsets.append(np.searchsorted(split_offsets, bounds))
        return (
            pa.chunked_array(words).dictionary_encode().combine_chunks(),
            word_offsets,
        )
