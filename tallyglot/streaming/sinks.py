"""Merge a stream into a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyglot.runtime.session import session_settings
from tallyglot.sources.store import Store, Update

# Deduplication and aggregation state outgrows the executor heap, so keep it on disk in RocksDB.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def merge_into_store(
    stream: DataFrame,
    path: str,
    merge_batch: Callable[[Update, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``merge_batch`` to the store at ``path`` for each micro-batch.

    The store commits the batch ID atomically with the batch's changes, so a batch that Spark
    retries after a failure is merged only if the first attempt did not commit. With an
    ``interval`` such as ``"1 minute"`` the query keeps running. Without one it processes the
    available data and terminates, and the next run resumes from the checkpoint.
    """
    spark = stream.sparkSession
    store = Store(spark, path)

    def merge_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id < store.batch_id:
            raise RuntimeError(
                f"the checkpoint in {path} is older than the tables beside it"
            )
        if batch_id == store.batch_id:
            # Already committed, but streaming state advances only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with store.update(batch_id) as update:
            merge_batch(update, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(merge_idempotently)
    )
    with session_settings(spark, _ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{path}/_checkpoint").start()
