"""Normalization and feature extraction for free text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    expr,
    greatest,
    lit,
    size,
)
from pyspark.sql.types import StringType


@arrow_udf(StringType())
def plain_form(texts: pa.Array) -> pa.Array:
    """Normalize text to lowercase, single-spaced words without accents or punctuation. Null becomes an empty string.

    Spark has no Unicode normalization, so this uses vectorized Arrow kernels. Apply it to distinct values.
    """
    decomposed = pc.utf8_normalize(pc.fill_null(texts, ""), "NFD")
    lowercased = pc.utf8_lower(pc.replace_substring_regex(decomposed, r"\p{M}+", ""))
    return pc.utf8_trim(
        pc.replace_substring_regex(lowercased, r"[^\p{L}\p{N}]+", " "), " "
    )


def sorted_words(text_col: str) -> Column:
    """Sort the words of normalized text in code point order."""
    return expr(f"array_join(sort_array(split({text_col}, ' ')), ' ')")


def trigrams(text_col: str) -> Column:
    """Return the distinct character trigrams of a string."""
    return expr(f"array_distinct(regexp_extract_all({text_col}, '(?s)(?=(...)).', 1))")


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two arrays, or 0 if both are empty."""
    return size(array_intersect(left, right)) / greatest(
        size(array_union(left, right)), lit(1)
    )


def postcode(address_col: str) -> Column:
    """Extract the last sequence of exactly five ASCII digits from an address, or null if there is none."""
    return expr(
        rf"try_element_at(regexp_extract_all({address_col}, r'(?<!\d)\d{{5}}(?!\d)', 0), -1)"
    )


def coerce_serial_to_int(serial_col: str) -> Column:
    """Cast a serial number to a 32-bit integer and back: '0042' becomes '42', while 'A-12' and '12.5' become null."""
    digits = rf"regexp_substr({serial_col}, r'^\s*[+-]?\d+\s*\z')"
    return expr(f"CAST(try_cast({digits} AS INT) AS STRING)")
