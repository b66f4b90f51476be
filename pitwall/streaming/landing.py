"""Ingest the checkpoint feed so that every pass is stored exactly once.

Duplicates can arrive arbitrarily late, so keeping keys in streaming state would amount to a second copy of the
largest table. However, a duplicate has the same ``sent_at`` as its original, so each micro-batch is deduplicated
against the stored table instead. That table is partitioned by send date, and a batch reads only the partitions for
its own rows. Files are sorted by race and driver, which limits the scan to the Parquet pages around the batch's drives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.clock import utc_date
from pitwall.session import (
    SMALL_TASK_DEFAULTS,
    new_scratch_path,
    limit_task_size,
    temporary_defaults,
)
from pitwall.sources.buckets import read_partitions
from pitwall.sources.folders import existing
from pitwall.sources.lookups import prune_lookup_by_drives
from pitwall.sources.pages import paginate
from pitwall.sources.tables import DRIVE_KEY, SCHEMAS, stream_table
from pitwall.streaming.runner import for_each_batch

PASS_KEY = [*DRIVE_KEY, "lap", "cp"]
PASSES_TABLE = "passes"
QUARANTINE_TABLE = "untimed_passes"

# A single process commits and lists every partition directory, so each day is split only into very wide race ID ranges.
LANDING_RACE_BITS = 20

LANDED_SCHEMA = (
    f"{SCHEMAS['checkpoint_times']}, sent_day DATE, bucket STRING, batch BIGINT"
)


def start_landing(
    checkpoints: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write timed passes to ``passes`` and quarantine those with a null time in ``untimed_passes``."""

    def land_batch(batch_df: DataFrame, batch: int) -> None:
        has_time = F.col("cp_ticks").isNotNull()
        for table, incoming_df in {
            PASSES_TABLE: batch_df.filter(has_time),
            QUARANTINE_TABLE: batch_df.filter(~has_time),
        }.items():
            _append_new_rows(incoming_df, batch, f"{output_dir}/{table}")

    bucket = F.shiftright("race_id", LANDING_RACE_BITS).cast("string")
    bucketed_df = checkpoints.withColumns(
        {"sent_day": utc_date("sent_at"), "bucket": bucket}
    )
    # Set these before starting: a stream keeps its initial config and splits files into tasks before foreachBatch runs.
    with temporary_defaults(checkpoints.sparkSession, SMALL_TASK_DEFAULTS):
        return for_each_batch(bucketed_df, land_batch, output_dir, "landing", every)


def _append_new_rows(incoming_df: DataFrame, batch: int, path: str) -> None:
    spark = incoming_df.sparkSession
    partition_cols = ["sent_day", "bucket"]
    for page_df, days in paginate(incoming_df, ["sent_day"]):
        with limit_task_size(page_df):
            new_df = page_df.distinct()
            if existing_partitions := existing(
                spark, path, [f"sent_day={day}" for (day,) in days]
            ):
                stored_df = read_partitions(
                    spark, path, existing_partitions, LANDED_SCHEMA
                ).filter(F.col("batch") < batch)
                new_df = new_df.join(
                    prune_lookup_by_drives(stored_df, page_df), PASS_KEY, "left_anti"
                )
            sorted_df = new_df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *PASS_KEY
            )
            writer = sorted_df.withColumn("batch", F.lit(batch)).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(path, "overwrite", [*partition_cols, "batch"])


def read_landing_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return stored and quarantined row counts and the latest checkpoint time per race and UTC send date."""

    def read_landed_table(table: str) -> DataFrame:
        return (
            spark.read.schema(LANDED_SCHEMA)
            .parquet(f"{output_dir}/{table}")
            .withColumn("table", F.lit(table))
        )

    return (
        read_landed_table(PASSES_TABLE)
        .unionByName(read_landed_table(QUARANTINE_TABLE))
        .groupBy("race_id", "sent_day")
        .agg(
            F.count_if(F.col("table") == PASSES_TABLE).alias("stored_rows"),
            F.count_if(F.col("table") == QUARANTINE_TABLE).alias("quarantined_rows"),
            F.max("cp_ticks").alias("latest_ticks"),
        )
    )


def stream_store_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the checkpoint feed in ``data_dir`` and return the landing report."""
    output_dir = output_dir or new_scratch_path(spark, "landing")
    start_landing(
        stream_table(spark, data_dir, "checkpoint_times"), output_dir
    ).awaitTermination()
    return read_landing_report(spark, output_dir)
