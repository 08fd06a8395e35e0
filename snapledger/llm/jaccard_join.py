"""Jaccard similarity self-join of documents over word shingles, using the Chosen Path algorithm (CPSJoin).

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018):

1. Compute a MinHash signature of `NUM_TOKENS` tokens for each distinct text, one shingle per hash function. Two texts
   match on each token with probability equal to their similarity.
2. In each run, bucket all texts by two sampled tokens. Recursively split oversized buckets on each of 1 / threshold
   additional tokens (on average), unless their members are too similar for a split to separate them. The target recall
   determines the number of runs.
3. Compare all pairs of signatures within each small bucket to produce candidate clusters.
4. Verify candidates with exact similarity over all shingles. Candidates are partitioned into tiles so that each pair is
   compared in only one task, however many runs found it, and large groups of near-duplicates are spread across tasks.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    min_by,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from snapledger.functions.columns import quoted
from snapledger.llm.arrays import (
    binary_array,
    batch_slices_by_weight,
    factorize,
    list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    run_sums,
    splitmix64,
    get_string_buffers,
)
from snapledger.llm.links import (
    LINK_STATS_SCHEMA,
    collapse_exact_duplicates,
    concat_link_stats,
    build_clusters,
    compute_link_stats,
    union_components,
    with_clusters,
)
from snapledger.llm.memory import releases_memory
from snapledger.llm.texts import (
    SLICE_BYTES,
    split_words,
    apply_text_udf,
    temp_column_name,
    with_struct_fields,
)
from snapledger.operators.graphs import connected_components
from snapledger.operators.joins import prefilter_by_keys
from snapledger.session import (
    materialize,
    materialize_counted,
    materialize_lookup_with_count,
    materialize_lookup,
)

NUM_TOKENS = 128

# The first split of a run uses full token hashes. Later splits only separate a bucket's members, so short tags suffice.
_FIRST_TOKENS = 2
_TAG_DTYPE = np.dtype("<u2")

_SHINGLES_IN_CACHE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join.

    `recall` is the minimum probability of finding a pair whose similarity equals `threshold` and whose buckets are
    split `max_depth` times; all other pairs are more likely to be found. Buckets of up to `bucket_limit` texts are not
    split. A tile holds about `tile_texts` texts or `tile_shingles` shingles, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_limit: int = 128
    max_depth: int = 4
    tile_texts: int = 1024
    tile_shingles: int = 500_000

    @property
    def least_shared_tokens(self) -> int:
        """Minimum number of matching tokens for a candidate pair. Uses 10% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_odds()), (1 - self.recall) / 10
            )
        )

    @property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        pmf = self._shared_token_odds() * (
            np.arange(NUM_TOKENS + 1) >= self.least_shared_tokens
        )
        for num_runs in range(1, NUM_TOKENS // _FIRST_TOKENS + 1):
            if pmf @ (1 - (1 - self._survival()) ** num_runs) >= self.recall:
                return num_runs
        raise ValueError(
            "The tokens don't suffice for this recall; lower it or max_depth, or raise the threshold"
        )

    @property
    def inseparable_likeness(self) -> float:
        """Similarity at which a pair is expected to stay in one bucket in some run, so splitting saves no work."""
        return int(np.searchsorted(self.runs * self._survival(), 1)) / NUM_TOKENS

    def _survival(self) -> np.ndarray:
        """Return, per matching token count, the probability that shared paths (a branching process) survive a run."""
        survival = match_rates = np.arange(NUM_TOKENS + 1) / NUM_TOKENS
        frac_part, int_part = math.modf(1 / self.threshold)
        for _ in range(self.max_depth - 1):
            survival = match_rates * (
                1 - (1 - survival) ** int_part * (1 - frac_part * survival)
            )
        return survival * match_rates ** (_FIRST_TOKENS - 1)

    def _shared_token_odds(self) -> np.ndarray:
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_TOKENS, k) * p**k * q ** (NUM_TOKENS - k)
                for k in range(NUM_TOKENS + 1)
            ]
        )


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Add `n_links` (count of other rows meeting the threshold) and `class_id` (min doc_id in the connected component).

    Words are not normalized. A text shorter than one shingle counts as a single shingle; a null text or one with no
    words has no links. Duplicate rows link to each other. Rows with a null doc_id are matched but never supply the
    `class_id`. Input columns are preserved unless they share a name with an output column.
    """
    return with_clusters(
        docs, "doc_id", _text_digest(), _cluster_texts(docs, settings), "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each `jaccard_join` class, preserving all columns.

    Duplicate rows are also deduplicated, as are identical texts that are null or contain no words.
    """
    digest_col = temp_column_name(docs)
    duplicates = (
        _cluster_texts(docs, settings)
        .filter("NOT leads")
        .select(col("digest").alias(digest_col))
    )
    # Spark also applies the window group limit before the shuffle, so heavily duplicated texts don't cause skew.
    tiebreakers = [
        col(quoted(name)).cast("string")
        for name in docs.columns
        if name not in ("doc_id", "text")
    ]
    rank = row_number().over(
        Window.partitionBy(digest_col).orderBy(asc_nulls_last("doc_id"), *tiebreakers)
    )
    deduped = (
        docs.withColumn(digest_col, _text_digest())
        .withColumn(f"{digest_col}_place", rank)
        .filter(f"{digest_col}_place = 1")
    )
    return deduped.join(duplicates, digest_col, "left_anti").drop(
        digest_col, f"{digest_col}_place"
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _cluster_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = docs.select(
        col("doc_id").alias("id"), _text_digest().alias("digest"), "text"
    )
    nodes = collapse_exact_duplicates(
        with_struct_fields(texts, _sampled_tokens(settings))
        .filter("shingles > 0")
        .drop("text")
    )
    small_buckets, unsplit_buckets = _chosen_path_buckets(nodes, settings)
    clusters = materialize(
        _brute_force_clusters(small_buckets, nodes, settings)
        .unionByName(unsplit_buckets)
        .distinct()
    )
    link_stats = _verify_candidates(
        _assign_tiles(clusters, nodes, settings), texts, settings
    )
    return build_clusters(nodes, materialize(link_stats))


def _sampled_tokens(settings: JoinSettings) -> Column:
    """Compute the `shingles` count, all token `tags`, a 1-bit sketch of 64 tokens (`bits`) and each run's bucket."""
    multipliers = splitmix64(np.arange(NUM_TOKENS)) | np.uint64(1)
    num_runs = settings.runs

    def compute_signatures(texts: pa.Array) -> dict:
        hashes, offsets = split_words(texts).shingles(settings.shingle_words)
        counts = np.diff(offsets)
        nonempty_rows = np.flatnonzero(counts)
        minhashes = np.zeros((len(texts), NUM_TOKENS), np.uint64)
        for span in batch_slices_by_weight(counts[nonempty_rows], _SHINGLES_IN_CACHE):
            rows = nonempty_rows[span]
            block, starts = (
                hashes[offsets[rows[0]] : offsets[rows[-1] + 1]],
                offsets[rows] - offsets[rows[0]],
            )
            minhashes[rows] = np.transpose(
                [
                    np.minimum.reduceat(block * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
        tokens = splitmix64(minhashes)
        rows = np.arange(len(texts) + 1)
        first_buckets = (
            tokens[:, : num_runs * _FIRST_TOKENS].reshape(-1, _FIRST_TOKENS).sum(axis=1)
        )
        return {
            "shingles": counts,
            "tags": binary_array(
                tokens.astype(_TAG_DTYPE).ravel(), NUM_TOKENS * rows
            ).cast(pa.binary()),
            "bits": np.packbits(tokens[:, -64:] & np.uint64(1)).view(np.int64),
            "first_buckets": list_array(first_buckets.view(np.int64), num_runs * rows),
        }

    return apply_text_udf(
        "shingles bigint, tags binary, bits bigint, first_buckets array<bigint>",
        lambda: compute_signatures,
    )


def _chosen_path_buckets(
    nodes: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Split the buckets of all runs level by level. A bucket's ID is the hash of its path.

    Returns (`bucket`, `node`) rows for small buckets, and cluster rows for large buckets that are not split further.
    The latter contain mostly near-duplicates, so comparing their signatures would not prune any candidates.
    """
    members = nodes.select("node", "bits", explode("first_buckets").alias("bucket"))
    tags = None
    is_large = col("size") > settings.bucket_limit
    # Estimate similarity from Hamming distance: only half of the mismatched tokens differ in their sketch bit.
    similarity = expr("1 - avg(bit_count(bits ^ root_bits)) / 32 AS likeness")
    small_dfs, unsplit_dfs = [], []
    for depth in range(1, settings.max_depth + 1):
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"),
            F.min("node").alias("root"),
            min_by("bits", "node").alias("root_bits"),
        )
        collisions = materialize(
            members.join(materialize_lookup(bucket_stats.filter("size > 1")), "bucket")
        )
        small_dfs.append(collisions.filter(~is_large))
        large_buckets = collisions.filter(is_large)
        num_splittable = 0
        if depth < settings.max_depth:
            splittable = (
                large_buckets.groupBy("bucket")
                .agg(similarity)
                .filter(col("likeness") < settings.inseparable_likeness)
            )
            splittable, num_splittable = materialize_lookup_with_count(
                splittable.select("bucket")
            )
        if not num_splittable:
            unsplit_dfs.append(large_buckets)
            break
        unsplit_dfs.append(large_buckets.join(splittable, "bucket", "left_anti"))
        members_to_split = large_buckets.join(splittable, "bucket")
        tags = tags or materialize_lookup(
            nodes.select("node", "tags").join(members_to_split, "node", "left_semi")
        )
        children = explode(_child_buckets(settings)).alias("bucket")
        members = members_to_split.join(tags, "node").select("node", "bits", children)
    return (
        functools.reduce(DataFrame.unionByName, small_dfs).select("bucket", "node"),
        functools.reduce(DataFrame.unionByName, unsplit_dfs).selectExpr(
            "bucket AS cluster", "node", "root"
        ),
    )


def _child_buckets(settings: JoinSettings) -> Column:
    """Compute child bucket IDs. The parent ID determines the split tokens, so members need no coordination."""
    branches = f"int({1 / settings.threshold}D + pmod(xxhash64(bucket), 1024) / 1024)"
    tag = f"substring(tags, {_TAG_DTYPE.itemsize} * int(pmod(xxhash64(bucket, branch), {NUM_TOKENS})) + 1, {_TAG_DTYPE.itemsize})"
    return expr(
        f"transform(sequence(1, {branches}), branch -> xxhash64(bucket, branch, {tag}))"
    )


def _brute_force_clusters(
    buckets: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Link bucket members with enough matching tokens and return the components as (`cluster`, `node`, `root`) rows."""
    min_shared_tokens = settings.least_shared_tokens

    @releases_memory
    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for span in batch_slices_by_weight(
                sizes * (sizes - 1) // 2, _PAIR_BATCH_SIZE
            ):
                members = batch["members"][span].flatten()
                offsets = lengths_to_offsets(sizes[span])
                node = members.field("node").to_numpy()
                tags = (
                    get_string_buffers(members.field("tags"))[0]
                    .view(_TAG_DTYPE)
                    .reshape(-1, NUM_TOKENS)
                )
                indices = np.arange(len(node))
                pair_counts = offsets[1:][owners(offsets)] - indices - 1
                left = np.repeat(indices, pair_counts)
                right = concat_ranges(indices + 1, pair_counts)
                is_candidate = (tags[left] == tags[right]).sum(
                    axis=1
                ) >= min_shared_tokens
                roots = union_components(
                    indices, left[is_candidate], right[is_candidate]
                )
                # Derive the cluster ID from its members so it is identical in every run that finds the cluster.
                cluster_ids = np.zeros(len(node), np.uint64)
                np.add.at(cluster_ids, roots, splitmix64(node))
                result = pa.record_batch(
                    {
                        "cluster": cluster_ids[roots].view(np.int64),
                        "node": node,
                        "root": node[roots],
                    }
                )
                yield result.filter(np.bincount(roots)[roots] > 1)

    bucket_members = (
        buckets.groupBy("bucket")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .drop("bucket")
    )
    return (
        bucket_members.distinct()
        .select(xxhash64("nodes").alias("bucket"), "nodes")
        .select("bucket", explode("nodes").alias("node"))
        .join(nodes.select("node", "tags"), "node")
        .groupBy("bucket")
        .agg(sort_array(collect_list(struct("node", "tags"))).alias("members"))
        .mapInArrow(cluster_partition, "cluster bigint, node bigint, root bigint")
    )


def _assign_tiles(
    clusters: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each candidate a `tile` and the `partner_tiles` it must be compared against.

    Overlapping clusters form a connected component, identified by `label`, which is hash-partitioned into tiles. A text
    is replicated only to pairs of its own tile and a tile containing a member of one of its clusters.
    """
    labels = connected_components(
        clusters.selectExpr("root AS source", "node AS target")
    )
    labelled = nodes.select("node", "digest", "copies", "shingles").join(labels, "node")
    num_tiles = ceil(
        greatest(
            count("*") / settings.tile_texts, F.sum("shingles") / settings.tile_shingles
        )
    )
    tiled = materialize_lookup(
        labelled.join(
            materialize_lookup(labelled.groupBy("label").agg(num_tiles.alias("tiles"))),
            "label",
        ).selectExpr(
            "node", "digest", "copies", "label", "pmod(xxhash64(digest), tiles) AS tile"
        )
    )
    members = clusters.join(tiled, "node")
    cluster_tiles = materialize_lookup(
        members.groupBy("cluster").agg(sort_array(collect_set("tile")).alias("tiles"))
    )
    partner_tiles = array_distinct(flatten(collect_set("tiles"))).alias("partner_tiles")
    return (
        members.join(cluster_tiles, "cluster")
        .groupBy(*tiled.columns)
        .agg(partner_tiles)
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compute link statistics from exact similarities within each tile and between each pair of tiles."""

    @releases_memory
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            sizes = members.value_lengths().to_numpy()
            text_bytes = (
                pc.binary_length(members.flatten().field("text"))
                .to_numpy()
                .astype(np.int64)
            )
            for span in batch_slices_by_weight(
                run_sums(text_bytes, lengths_to_offsets(sizes)), SLICE_BYTES
            ):
                yield concat_link_stats(list(_cell_link_stats(batch[span], settings)))

    candidates, num_candidates = materialize_counted(candidates)
    candidate_texts = prefilter_by_keys(
        texts.select("digest", "text"), candidates, ["digest"], num_candidates
    )
    return (
        candidate_texts.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .withColumn("partner", explode("partner_tiles"))
        .groupBy(
            "label",
            least("tile", "partner").alias("low"),
            greatest("tile", "partner").alias("high"),
        )
        .agg(
            sort_array(collect_list(struct("tile", "node", "copies", "text"))).alias(
                "members"
            )
        )
        .mapInArrow(verify_partition, LINK_STATS_SCHEMA)
    )


def _cell_link_stats(
    tile_pairs: pa.RecordBatch, settings: JoinSettings
) -> Iterator[dict[str, np.ndarray]]:
    members = tile_pairs["members"].flatten()
    tile, node, copies = (
        members.field(name).to_numpy() for name in ("tile", "node", "copies")
    )
    hashes, offsets = split_words(members.field("text")).shingles(
        settings.shingle_words
    )
    bounds = itertools.pairwise(
        lengths_to_offsets(tile_pairs["members"].value_lengths().to_numpy())
    )
    for (start, stop), low, high in zip(
        bounds, tile_pairs["low"].to_numpy(), tile_pairs["high"].to_numpy()
    ):
        overlap = intersection_counts(
            hashes[offsets[start] : offsets[stop]], offsets[start : stop + 1]
        )
        rows = np.flatnonzero(tile[start:stop] == low)
        columns = np.flatnonzero(tile[start:stop] == high)
        sizes = overlap.diagonal()
        overlap = overlap[np.ix_(rows, columns)]
        is_linked = (
            overlap / (sizes[rows, None] + sizes[columns] - overlap)
            >= settings.threshold
        )
        yield compute_link_stats(node[start:stop], copies[start:stop], is_linked)


def intersection_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix of set intersection sizes between segments of `hashes`, valid on and above the diagonal.

    Values that occur in many segments are counted by matrix multiplication; the rest are counted pairwise.
    """
    num_sets = len(offsets) - 1
    keys = np.sort(factorize(hashes) * num_sets + owners(offsets))
    values, set_ids = np.divmod(keys[run_offsets(keys)[:-1]], num_sets)
    is_frequent = np.bincount(values)[values] > max(8, num_sets // 64)
    counts = np.zeros((num_sets, num_sets), np.int32)

    column = owners(run_offsets(values[is_frequent]))
    row = set_ids[is_frequent]
    block_width = max(1, _MATRIX_CELLS // num_sets)
    for start, stop in itertools.pairwise(run_offsets(column // block_width)):
        incidence = np.zeros((num_sets, column[stop - 1] % block_width + 1), np.float32)
        incidence[row[start:stop], column[start:stop] % block_width] = 1
        counts += (incidence @ incidence.T).astype(np.int32)

    values = np.append(values[~is_frequent], -1)
    set_ids = set_ids[~is_frequent]
    indices, distance = np.arange(len(set_ids)), 0
    while len(indices):
        np.add.at(
            counts.reshape(-1),
            set_ids[indices] * num_sets + set_ids[indices + distance],
            np.int32(1),
        )
        distance += 1
        indices = indices[values[indices] == values[indices + distance]]
    return counts
