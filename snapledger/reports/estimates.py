"""Sketch-based estimates over the full history, using one scan, fixed memory and no shuffle of input rows."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, theta_sketch_agg

from snapledger.functions.columns import record_hash
from snapledger.operators.mapping import apply_mapping
from snapledger.register import PARTY_ROLES, RECORD_COLUMNS, STORED_NAMES
from snapledger.session import materialize_counted, new_scratch_path
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table
from snapledger.sources.upserts import KeyedTable
from snapledger.views import select_records

# Both sketch sizes give a relative standard error of about 0.8%: 16 kB for HLL (counts), 32 kB for theta (similarity).
_HLL_LOG_SIZE = 14
_THETA_LOG_SIZE = 12

_DAYS_PER_TILE = 16

SUMMARIES = KeyedTable(
    "snapshot_summaries",
    "snapshot_date date, row_count bigint, sketch binary",
    ["snapshot_date"],
)


def summarize_snapshots(store: Store, raw: DataFrame) -> None:
    """Upsert a row count and HyperLogLog record sketch per snapshot. `raw` only needs to contain the new snapshots."""
    sketch = hll_sketch_agg("record", _HLL_LOG_SIZE).alias("sketch")
    with store.change() as txn:
        SUMMARIES.create(txn)
        SUMMARIES.upsert(
            txn, _hashes_by_snapshot(raw).agg(expr("count(*) AS row_count"), sketch)
        )


def estimate_record_growth(store: Store) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct record counts using only the stored daily sketches."""
    return SUMMARIES.read(store).selectExpr(
        "snapshot_date",
        "row_count",
        "hll_sketch_estimate(sketch) AS distinct_records",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY snapshot_date)) AS cumulative_records",
    )


def estimate_snapshot_overlap(raw: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the records in every pair of snapshots.

    The union of two theta sketches is a uniform sample of the records in either snapshot, and the similarity is the
    fraction of that sample present in both. Identical snapshots therefore score exactly 1.
    """
    sketches, snapshot_count = materialize_counted(
        _hashes_by_snapshot(raw)
        .agg(theta_sketch_agg("record", _THETA_LOG_SIZE).alias("sketch"))
        .selectExpr(
            "*",
            f"row_number() OVER (ORDER BY snapshot_date) div {_DAYS_PER_TILE} AS tile",
        )
    )
    # The result has one row per date pair. Each sketch is shuffled once per tile of later dates, not once per pair.
    earlier_sketches = sketches.selectExpr(
        "snapshot_date AS date_a",
        "sketch AS a",
        f"explode(sequence(tile, {snapshot_count // _DAYS_PER_TILE})) AS tile",
    )
    later_sketches = sketches.toDF("date_b", "b", "tile").hint("merge")
    return (
        earlier_sketches.join(later_sketches, "tile")
        .filter("date_a < date_b")
        .selectExpr("*", f"theta_union(a, b, {_THETA_LOG_SIZE}) AS either")
        .selectExpr(
            "date_a",
            "date_b",
            "theta_sketch_estimate(theta_intersection(either, theta_intersection(a, b)))"
            " / theta_sketch_estimate(either) AS similarity",
        )
    )


def find_frequent_parties(
    raw: DataFrame, min_support: float = 0.01, num_buckets: int = 512
) -> DataFrame:
    """Find every party in at least a `min_support` fraction of a role's rows, and none below half that fraction.

    A frequent-items sketch with 40 / `min_support` counters has an error below `min_support` / 10, so a threshold of
    0.75 * `min_support` separates the two groups. Per-task sketches are merged in two stages, so the final task for a
    role receives at most `num_buckets` sketches regardless of table size.
    """
    threshold = 0.75 * min_support
    num_counters = int(40 / min_support)
    name_exprs = (
        f"nullif({name_column}, '') AS {role}"
        for role, (name_column, _) in PARTY_ROLES.items()
    )
    stack_args = ", ".join(
        f"'{role}', count({role}), approx_top_k_accumulate({role}, {num_counters}) FILTER (WHERE {role} IS NOT NULL)"
        for role in PARTY_ROLES
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {int(2 / threshold)}) AS parties"
    return (
        apply_mapping(raw, STORED_NAMES)
        .selectExpr(*name_exprs, f"spark_partition_id() % {num_buckets} AS merger")
        .groupBy("merger")
        .agg(
            expr(
                f"stack({len(PARTY_ROLES)}, {stack_args}) AS (role, role_rows, sketch)"
            )
        )
        .groupBy("role")
        .agg(expr("sum(role_rows) AS role_rows"), expr(top_k_expr))
        .selectExpr("role", "inline(parties) AS (party, estimated_rows)", "role_rows")
        .filter(f"estimated_rows >= {threshold}D * role_rows")
    )


def _hashes_by_snapshot(raw: DataFrame) -> GroupedData:
    return (
        select_records(raw)
        .select("snapshot_date", record_hash(RECORD_COLUMNS).alias("record"))
        .groupBy("snapshot_date")
    )


def approx_record_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth of the first-seen table with each snapshot."""
    store = Store(spark, new_scratch_path(spark, "summaries"))
    summarize_snapshots(store, read_table(spark, data_dir, "registry_raw"))
    return estimate_record_growth(store)


def approx_snapshot_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise snapshot similarity."""
    return estimate_snapshot_overlap(read_table(spark, data_dir, "registry_raw"))


def approx_frequent_parties_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent parties in each role across the full history."""
    return find_frequent_parties(read_table(spark, data_dir, "registry_raw"))
