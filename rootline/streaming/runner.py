"""Commit each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rootline.plans.checkpoints import temporary_tables
from rootline.sinks.store import Changes, Store


def commit_batches(
    stream: DataFrame,
    store: Store,
    batch_fn: Callable[[DataFrame], Changes],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies ``batch_fn`` to each micro-batch and commits the resulting changes.

    Spark replays the last batch if the query stopped before recording its completion. The store detects
    replays by query ID and batch ID. The query runs in update mode, so aggregations emit only updated rows.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_token = f"{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        if store.is_replay(commit_token):
            # Upstream stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_tables(store.spark):
                store.commit(store.next_batch_id(), batch_fn(batch_df), commit_token)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(commit_batch).start()
