"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of a stream. It must be idempotent for a given batch ID.

    ``every`` is the trigger interval, such as ``"10 seconds"``. If unset, the query processes the available data
    and stops.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
