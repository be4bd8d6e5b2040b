"""Write a stream's micro-batches to a `BatchStore` with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wharfline.session import SHUFFLE_PARTITIONS_SETTING, settings
from wharfline.sinks.batch_store import BatchStore
from wharfline.storage import list_names

# Approximate input size of one micro-batch, in bytes.
BATCH_BYTES = 256 << 30


def write_stream_to_store(
    stream_df: DataFrame,
    store: BatchStore,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all available input, calling `write_batch` for each micro-batch, and then stop.

    The checkpoint is saved in the store's directory, so the next run processes only new files.
    After a failure, Spark replays the last micro-batch with the same batch ID; if the store has
    already committed that ID, the write is skipped.

    Args:
        state_partitions: Number of state store partitions. Defaults to the session's shuffle
            partition count. Every partition is checkpointed in every micro-batch, even if empty.
    """
    checkpoint_dir = f"{store.folder}/_progress"
    if store.batches and not list_names(store.spark, checkpoint_dir):
        # Batch IDs would restart at 0, so new batches would be skipped as already committed.
        raise RuntimeError(
            f"{store.folder} has tables but no saved progress; use a new folder"
        )

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in store.batches:
            # A replayed batch must still be evaluated, or the streaming state would not advance.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_batch(batch_df, batch_id)
            store.commit(batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(write_batch_idempotently)
    )
    # A query copies the session config at startup, so the override only needs to cover start().
    conf_overrides = (
        {SHUFFLE_PARTITIONS_SETTING: state_partitions} if state_partitions else {}
    )
    with settings(store.spark, conf_overrides):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
