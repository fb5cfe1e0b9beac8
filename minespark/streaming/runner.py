"""Apply each micro-batch of a stream to a ``TableStore`` exactly once.

Every streaming job comes in two forms. ``maintain_*`` takes any streaming DataFrame and returns the running
query. ``stream_*`` streams a table's files into it, waits until all available files are processed and returns
the result. Rerunning with the same ``output`` processes only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from minespark.sources.scratch import new_scratch_path, scratch_scope
from minespark.sources.store import TableStore

STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_to_store(
    stream_df: DataFrame,
    store: TableStore,
    build_updates: Callable[[DataFrame], dict],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch, passing ``build_updates(batch_df)`` as keyword arguments to ``TableStore.commit``.

    The batch ID is written in the same commit and the checkpoint is kept in the store's directory, so a batch
    that Spark replays after a restart is detected and not applied twice. Streaming state is kept on disk in
    RocksDB unless the session configures another state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.properties.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.path} is ahead of its stream, whose progress has been lost or replaced"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be executed so that Spark rebuilds its streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            store.commit(**build_updates(batch_df), batch_id=batch_id)

    if store.spark.conf.get(STATE_STORE_PROVIDER_SETTING, None) is None:
        store.spark.conf.set(STATE_STORE_PROVIDER_SETTING, ROCKSDB_PROVIDER)
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return with_trigger(writer, every).start(
        checkpointLocation=f"{store.path}/_progress"
    )


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger if ``every`` is given (e.g. '1 minute'), otherwise an available-now trigger."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def materialize_batch(batch_df: DataFrame, store: TableStore) -> DataFrame:
    """Stage a micro-batch as Parquet for cheap rereads and adaptive query execution, which streams do not get."""
    staging_path = new_scratch_path(store.spark, "batch")
    batch_df.write.parquet(staging_path)
    return store.spark.read.schema(batch_df.schema).parquet(staging_path)
