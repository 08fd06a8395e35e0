"""Spark session setup and helpers for materializing intermediate tables in a shared scratch directory."""

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from snapledger.functions.columns import quoted

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams and iterative jobs rerun the same plans; the default codegen cache is too small to hold them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_THRESHOLD_BYTES = 32 << 20


def build_session(
    app_name: str = "snapledger", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results don't depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below `spark.checkpoint.dir`, which all executors share and which outlives each of them."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/snapledger-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    return materialize_counted(rows)[0]


def materialize_counted(
    rows: DataFrame, count: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the value of the SQL aggregate `count`, computed during the write."""
    materialized_df, (count_value,) = _materialize_with_metrics(rows, count)
    return materialized_df, count_value


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table, adding a broadcast hint if its measured size is within the threshold.

    Larger tables use a shuffle join. Because the result is a plain scan, Spark can still split skewed partitions.
    """
    return materialize_lookup_with_count(rows)[0]


def materialize_lookup_with_count(
    rows: DataFrame, count: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Like `materialize_lookup`, but also return the value of the SQL aggregate `count`."""
    row_size_sql = " + ".join(
        _estimated_size_sql(quoted(field.name), field.dataType) for field in rows.schema
    )
    materialized_df, (size_bytes, count_value) = _materialize_with_metrics(
        rows, f"coalesce(sum({row_size_sql}), 0)", count
    )
    return (
        broadcast(materialized_df)
        if size_bytes <= BROADCAST_THRESHOLD_BYTES
        else materialized_df
    ), count_value


def _materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list[int]]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    observation = Observation()
    metrics = {
        f"measure_{index}": expr(aggregate)
        for index, aggregate in enumerate(aggregates)
    }
    rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    ).write.parquet(path)
    metric_values = observation.get
    return spark.read.schema(rows.schema).parquet(path), [
        metric_values[name] for name in metrics
    ]


def _estimated_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the in-row size of `value_sql` in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({value_sql}), 0) + 8L"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_sql(
                        f"{value_sql}.{quoted(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_sql}, 24L, (room, item) -> room + {_estimated_size_sql('item', data_type.elementType)}), 8L)"
    return "8L"
