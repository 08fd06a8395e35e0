"""Exact string similarity matching without an all-pairs comparison."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.functions.text import sorted_words, trigrams
from snapledger.operators.groups import with_group_aggregates
from snapledger.session import materialize

BUCKET_SIZE = 256
_MAX_DEPTH = 3


def build_spelling_blocks(forms: DataFrame, segment_length: int = 256) -> DataFrame:
    """Assign blocking keys (`block`) that group spelling variants of distinct normalized strings (`form`).

    Two forms share a block if and only if they have the same words in any order, or are at edit distance one. In the
    latter case they match the same pattern with one '*' wildcard. Few patterns are shared, so they are compared by hash
    first and only shared patterns are built as strings. `forms` is read three times.
    """
    hashed_forms = forms.selectExpr("form", "xxhash64(form) AS form_hash")
    # A pattern matches at most one form per letter of the alphabet, so these window partitions are small.
    pattern_counts = _pattern_hashes(hashed_forms, segment_length).selectExpr(
        "form_hash",
        "at",
        "replaced",
        "count(*) OVER (PARTITION BY pattern_hash) AS forms",
    )
    pattern_blocks = hashed_forms.join(
        pattern_counts.filter("forms > 1"), "form_hash"
    ).selectExpr("form", _wildcard_pattern_sql("form", "at"))
    return pattern_blocks.union(forms.select("form", sorted_words("form"))).toDF(
        "form", "block"
    )


def find_similar_pairs(
    texts: DataFrame, threshold: Fraction, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Find all pairs of distinct strings (`text`) whose trigram Jaccard similarity is at least `threshold`.

    Returns text_a, text_b and similarity, with text_a sorting first. Uses prefix filtering (Chaudhuri, Ganti and
    Kaushik, 2006): with trigrams in ascending frequency order, a similar pair's first shared trigram is near the start
    of both lists, so strings are bucketed only by their rarest trigrams. Buckets larger than `bucket_size` are split
    the same way on the next shared trigram, and any that remain oversized are tiled. There are no false negatives.
    """
    indexed_texts = materialize(
        texts.selectExpr("monotonically_increasing_id() AS id", "text")
    )
    trigram_sets = materialize(_trigram_sets(indexed_texts))
    members = trigram_sets.selectExpr("*", "0L AS bucket", "-1 AS place")
    candidates = []
    for depth in range(1, _MAX_DEPTH + 1):
        buckets = materialize(_split_buckets(members, depth, threshold))
        needs_split = expr(f"bucket_texts > {bucket_size} AND {depth} < {_MAX_DEPTH}")
        candidates.append(
            _candidate_pairs(buckets.filter(~needs_split), threshold, bucket_size)
        )
        if buckets.filter(needs_split).isEmpty():
            break
        members = (
            buckets.filter(needs_split)
            .select("id", "bucket", "place")
            .join(trigram_sets, "id")
        )

    pairs = reduce(DataFrame.union, candidates).distinct()
    for side in "ab":
        side_df = indexed_texts.select("*", trigrams("text")).toDF(
            f"id_{side}", f"text_{side}", f"grams_{side}"
        )
        pairs = pairs.join(side_df, f"id_{side}")
    return (
        pairs.withColumn(
            "in_both",
            with_pushdown_barrier(expr("size(array_intersect(grams_a, grams_b))")),
        )
        .selectExpr("*", "size(grams_a) + size(grams_b) - in_both AS in_either")
        .filter(
            f"in_both * {threshold.denominator}L >= in_either * {threshold.numerator}L"
        )
        .selectExpr(
            "least(text_a, text_b) AS text_a",
            "greatest(text_a, text_b) AS text_b",
            "in_both / in_either AS similarity",
        )
    )


def _wildcard_pattern_sql(text_col: str, offset_col: str) -> str:
    """Build SQL that puts a wildcard after `offset_col` characters, replacing `replaced` (0 or 1) characters."""
    return f"concat(left({text_col}, {offset_col}), '*', substring({text_col}, {offset_col} + replaced + 1))"


def _pattern_hashes(forms: DataFrame, segment_length: int) -> DataFrame:
    """Compute a `pattern_hash` for each combination of form, `at` and `replaced`.

    The text outside the wildcard's segment is hashed once per segment, which keeps very long forms cheap.
    """
    segment_sql = f"substring(form, start + 1, {segment_length - 1} + replaced)"
    context_hash_sql = f"xxhash64(left(form, start), substring(form, start + {segment_length} + replaced))"
    return (
        forms.selectExpr(
            "*", f"explode(sequence(0, length(form), {segment_length})) AS start"
        )
        .selectExpr(
            "*", "explode(if(start < length(form), array(0, 1), array(0))) AS replaced"
        )
        .selectExpr(
            "*", f"stack(1, {segment_sql}, {context_hash_sql}) AS (piece, surroundings)"
        )
        .selectExpr("*", "explode(sequence(0, length(piece) - replaced)) AS step")
        .selectExpr(
            "*",
            "start + step AS at",
            f"xxhash64(surroundings, {_wildcard_pattern_sql('piece', 'step')}) AS pattern_hash",
        )
    )


def _trigram_sets(texts: DataFrame) -> DataFrame:
    """Return each `id` with its `grams` in ascending frequency order and a `signature` with a bit set per trigram."""
    grams = texts.select("id", explode(trigrams("text")).alias("gram"))
    return (
        with_group_aggregates(grams, ["gram"], ["id"], expr("count(*) AS uses"))
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(uses, gram))).gram AS grams"),
            expr("bit_or(shiftleft(1L, pmod(hash(gram), 64))) AS signature"),
        )
    )


def _split_buckets(members: DataFrame, depth: int, threshold: Fraction) -> DataFrame:
    """Assign each member to a sub-bucket for every trigram that could be the next one shared with a similar string.

    Positions past the end of a short trigram list act as padding shared by all strings.
    """
    max_unshared_sql = f"size(grams) * {threshold.denominator - threshold.numerator}L div {threshold.denominator}"
    positions_sql = f"sequence(place + 1, int({max_unshared_sql}) + {depth - 1})"
    rebucketed = members.selectExpr(
        "*", f"explode({positions_sql}) AS next"
    ).selectExpr(
        "id",
        "signature",
        "size(grams) AS gram_count",
        f"size(grams) - (next - {depth - 1}) AS most_shared",
        "next AS place",
        "xxhash64(bucket, get(grams, next)) AS bucket",
    )
    return with_group_aggregates(
        rebucketed, ["bucket"], ["id"], expr("count(*) AS bucket_texts")
    )


def _candidate_pairs(
    members: DataFrame, threshold: Fraction, bucket_size: int
) -> DataFrame:
    """Return the id pairs within each bucket that pass the positional and signature filters for `threshold`."""
    num_tiles_sql = f"(bucket_texts + {bucket_size - 1}) div {bucket_size}"
    salted = members.selectExpr(
        "*", f"pmod(xxhash64(id), {num_tiles_sql}) AS tile"
    ).alias("a")
    replicated = members.selectExpr(
        "*", f"explode(sequence(0L, {num_tiles_sql} - 1)) AS tile"
    ).alias("b")
    num = threshold.numerator
    denom = threshold.denominator
    # Each differing signature bit implies a trigram that occurs in only one of the two strings.
    join_condition = expr(
        f"""
        a.bucket = b.bucket AND a.tile = b.tile AND a.id < b.id
        AND bit_count(a.signature ^ b.signature) * {denom + num}L <= (a.gram_count + b.gram_count) * {denom - num}L
        AND least(a.most_shared, b.most_shared) * {denom + num}L >= (a.gram_count + b.gram_count) * {num}L"""
    )
    return salted.join(replicated, join_condition).selectExpr(
        "a.id AS id_a", "b.id AS id_b"
    )
