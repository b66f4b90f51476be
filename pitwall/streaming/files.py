"""Convert exported files as they arrive."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.jobs.convert import LOGS, RESULTS
from pitwall.jobs.race_store import RaceStore
from pitwall.session import new_scratch_path
from pitwall.sources.deliveries import stream_deliveries
from pitwall.sources.folders import list_files
from pitwall.sources.tables import stream_table
from pitwall.streaming.runner import for_each_batch

SWEEP_INTERVAL_SECONDS = 300


def start_conversion(
    deliveries: DataFrame, store: RaceStore, every: str | None = None
) -> StreamingQuery:
    """Start a stateless query that merges each micro-batch of deliveries into ``store``."""
    return for_each_batch(
        deliveries,
        lambda batch_df, batch: store.apply(batch_df, f"stream-{batch}"),
        store.root,
        "conversion",
        every,
    )


def watch_folder(
    input_dir: str,
    store: RaceStore,
    every: str | None = None,
    sweep_seconds: int = SWEEP_INTERVAL_SECONDS,
) -> None:
    """Merge all files in ``input_dir`` into ``store``, running indefinitely if the trigger interval ``every`` is set.

    Files skipped by Spark's file source are ingested every ``sweep_seconds`` and once more when the query ends.
    """
    query = start_conversion(
        stream_deliveries(store.spark, input_dir, store.kind.pattern), store, every
    )
    try:
        while not query.awaitTermination(sweep_seconds):
            ingest_skipped_files(input_dir, store)
    finally:
        query.stop()
    ingest_skipped_files(input_dir, store)


def ingest_skipped_files(input_dir: str, store: RaceStore) -> None:
    """Merge the empty and hidden files that are not yet in the store's inventory."""
    skipped_files = (
        file
        for file in list_files(store.spark, input_dir, store.kind.pattern)
        if file.is_overlooked
    )
    store.take_in(skipped_files, f"sweep-{uuid.uuid4().hex}")


def stream_convert_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the six result tables and return the stored laps, each with its source file."""
    store = RaceStore(
        spark, RESULTS, output_dir or new_scratch_path(spark, "result-store")
    )
    start_conversion(
        stream_table(spark, data_dir, "result_files"), store
    ).awaitTermination()
    return store.read("lap_results").drop("batch")


def stream_convert_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the three log tables and return the stored lap details, each with its source file."""
    store = RaceStore(spark, LOGS, output_dir or new_scratch_path(spark, "log-store"))
    start_conversion(
        stream_table(spark, data_dir, "log_files"), store
    ).awaitTermination()
    return store.read("lap_details").drop("batch")
