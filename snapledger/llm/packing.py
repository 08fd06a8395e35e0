"""Pack document pieces into fixed-length training sequences by solving a cutting-stock problem.

Spark builds a histogram of piece lengths. A linear program over that histogram determines how many sequences use each
pattern of lengths. Spark then ranks the pieces of each length and maps each rank to a sequence. Only the histogram and
the plan are exchanged between Spark and the solver, and neither grows with the corpus.
"""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from snapledger.llm.arrays import lengths_to_offsets
from snapledger.llm.cutting_stock import solve_cutting_stock, solve_relaxation
from snapledger.llm.texts import temp_column_name, with_struct_fields
from snapledger.llm.tokens import TOKEN_DTYPE, tokenize_into_pieces
from snapledger.session import materialize, materialize_lookup

LENGTH_CLASSES = 256

# Pieces of each length are ranked in this many salted partitions, so a very common length doesn't cause skew.
_NUM_SALTS = 1024

_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["size", "first_rank", "end_rank", "first_sequence", "per_sequence"], pa.int64()
    )
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    max_padding: float = 0.02,
    carry: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
) -> DataFrame:
    """Split documents with `tokenize_into_pieces` and pack as in `pack_pieces`. `carry` can drop or hash columns first.

    Documents are split only at multiples of `capacity`, unless the padding fraction would exceed `max_padding`. In that
    case they are tokenized again, with their tails split just enough to meet the limit.
    """

    def tokenize_and_count(max_tail_length: int) -> _CountedPieces:
        pieces = carry(
            tokenize_into_pieces(
                docs, tokenizer_path, eos_id, capacity, max_tail_length
            )
        )
        return _CountedPieces(pieces, capacity, LENGTH_CLASSES)

    first_pass = tokenize_and_count(capacity)
    max_tail_length = (
        _choose_max_tail_length(first_pass.histogram, first_pass.units, max_padding)
        * capacity
        // first_pass.units
    )
    return (
        first_pass
        if max_tail_length == capacity
        else tokenize_and_count(max_tail_length)
    ).placed()


def pack_pieces(
    pieces: DataFrame, capacity: int, n_length_buckets: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, laying out each sequence contiguously from 0.

    Raises ValueError unless every `length` is between 1 and `capacity`. For planning, lengths are rounded up into
    `n_length_buckets` buckets, which adds half a bucket of padding per piece on average. All columns are passed through,
    so drop unneeded ones first; existing output columns are overwritten. Duplicate rows are packed separately, and the
    result is independent of row order and partitioning. Empty input produces no sequences.
    """
    return _CountedPieces(pieces, capacity, n_length_buckets).placed()


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per packed sequence with sequence_id, `ids` padded to `capacity`, and the piece `lengths`."""
    padding = np.array(pad_id, TOKEN_DTYPE).tobytes()
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * TOKEN_DTYPE.itemsize, lit(padding)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


class _CountedPieces:
    """Materialized pieces and a `histogram` of their bucketed sizes. `units` is the sequence capacity on that scale."""

    def __init__(self, pieces: DataFrame, capacity: int, n_length_buckets: int):
        self.units = min(capacity, n_length_buckets)
        self._place = temp_column_name(pieces)
        self._pieces = materialize(
            pieces.select(
                struct("*").alias("piece"),
                expr(f"(length * {self.units} + {capacity - 1}) div {capacity}").alias(
                    "size"
                ),
                xxhash64("*").alias("draw"),
            ).withColumn("salt", pmod("draw", lit(_NUM_SALTS)))
        )
        rank_offset = F.sum("count").over(
            Window.partitionBy("size").orderBy("salt")
        ) - col("count")
        self._parts = materialize_lookup(
            self._pieces.groupBy("size", "salt")
            .count()
            .withColumn("before", rank_offset)
        )
        self.histogram = dict(self._parts.groupBy("size").sum("count").collect())
        if not self.histogram.keys() <= set(range(1, self.units + 1)):
            raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    def placed(self) -> DataFrame:
        salted_window = Window.partitionBy("size", "salt").orderBy("draw", "piece")
        ranked = (
            self._pieces.withColumn("place", row_number().over(salted_window))
            .join(self._parts, ["size", "salt"])
            .withColumn("rank", expr("before + place - 1"))
        )
        # Use an Arrow table: a list of rows would start a second pool of Python workers on every executor.
        slots = ranked.sparkSession.createDataFrame(
            _allocate_slots(self.histogram, self.units)
        )
        assigned = (
            # Small enough to broadcast: there are at most two patterns per length bucket.
            ranked.join(broadcast(slots), "size")
            .filter("rank >= first_rank AND rank < end_rank")
            .withColumn(
                "sequence_id",
                expr("first_sequence + (rank - first_rank) div per_sequence"),
            )
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            desc("size"), "rank"
        )
        offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
        packed = assigned.select(
            "piece.*", struct("sequence_id", offset.alias("offset")).alias(self._place)
        )
        return with_struct_fields(packed, col(self._place)).drop(self._place)


def _choose_max_tail_length(
    histogram: dict[int, int], capacity: int, max_padding: float
) -> int:
    """Halve the maximum tail length until the LP relaxation meets `max_padding`, allowing one sequence of slack."""
    max_tail_length = capacity
    while histogram and max_tail_length > 1:
        split_histogram = Counter()
        for size, count in histogram.items():
            n_full, remainder = (
                divmod(size, max_tail_length) if size < capacity else (0, size)
            )
            split_histogram[max_tail_length] += n_full * count
            split_histogram[remainder] += count * (remainder > 0)
        sizes, demand = np.array(sorted((+split_histogram).items())).T
        n_sequences = solve_relaxation(
            sizes, demand, capacity, gap=max_padding / 4
        ).uses.sum()
        if sizes @ demand >= (1 - max_padding) * capacity * (n_sequences - 1):
            break
        max_tail_length //= 2
    return max_tail_length


def _allocate_slots(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Return the rank range, first sequence id and pieces per sequence for each (size, pattern) pair."""
    if not histogram:
        return _SLOT_SCHEMA.empty_table()
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = solve_cutting_stock(sizes, demand, capacity)
    slot_counts = plan.counts * plan.uses
    end_ranks = slot_counts.cumsum(axis=1)
    nonzero = size_idx, pattern_idx = np.nonzero(plan.counts)
    columns = (
        sizes[size_idx],
        (end_ranks - slot_counts)[nonzero],
        end_ranks[nonzero],
        lengths_to_offsets(plan.uses)[pattern_idx],
        plan.counts[nonzero],
    )
    return pa.table(list(columns), schema=_SLOT_SCHEMA)
