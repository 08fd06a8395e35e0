"""Streaming sink that writes micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapledger.sources.store import Transaction, Store


def build_checkpointed_writer(
    stream_df: DataFrame, store: Store, name: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer with trigger interval `every` (e.g. '1 minute'), or an available-now trigger if unset.

    The checkpoint is kept in the store under `name`, and a restarted query resumes from it.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_store_sink(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode stream that calls `process_batch` on each micro-batch in a single transaction.

    For aggregations, a batch contains only the updated groups. Spark replays interrupted batches. The batch ID is
    committed atomically with the writes, so a replay is either applied in full or skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch:{name}:{query_id}"
        with store.change() as txn:
            if batch_id > txn.marks.get(last_batch_key, -1):
                process_batch(txn, batch_df)
                txn.marks[last_batch_key] = batch_id
            else:
                # Force evaluation: stateful operators save their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    return (
        build_checkpointed_writer(stream_df, store, name, every)
        .outputMode("update")
        .foreachBatch(commit_batch)
        .start()
    )
