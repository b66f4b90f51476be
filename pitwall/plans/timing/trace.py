"""Race trace: position, time gaps and car state at every checkpoint."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.lap_assembly import READING_COLUMNS
from pitwall.operators.ordered import with_balanced_ranks
from pitwall.operators.spans import deduplicate_passes, filter_timed_passes
from pitwall.sources.tables import DRIVE_KEY, read_table, read_tables

TIMING_POINT_KEY = ["race_id", "lap", "cp"]


def compute_gaps(checkpoints: DataFrame) -> DataFrame:
    """Compute the position (dense rank), gap to the leader and interval to the car ahead for every timed pass."""
    position = F.col("dense_rank").cast("int")
    previous_position = F.lag(position).over(
        Window.partitionBy(*DRIVE_KEY).orderBy("lap", "cp")
    )
    passes = filter_timed_passes(checkpoints).select(
        *TIMING_POINT_KEY, "driver_index", "cp_ticks"
    )
    return with_balanced_ranks(passes, TIMING_POINT_KEY, "cp_ticks").select(
        *DRIVE_KEY,
        "lap",
        "cp",
        position.alias("position"),
        ticks_to_seconds(F.col("cp_ticks") - F.col("lowest")).alias("gap_to_leader"),
        ticks_to_seconds(F.col("cp_ticks") - F.col("next_lower")).alias("gap_ahead"),
        (previous_position - position).alias("places_gained"),
    )


def attach_car_state(checkpoints: DataFrame, car_events: DataFrame) -> DataFrame:
    """Enrich each timed pass with the car's latest snapshot as of that time, and the snapshot's age in seconds.

    This as-of join unions both tables into one timeline per drive and forward-fills each snapshot as a struct,
    so a null reading stays null instead of being filled from an older snapshot.
    """
    passes = deduplicate_passes(checkpoints).withColumnRenamed("cp_ticks", "ticks")
    snapshots = car_events.select(
        *DRIVE_KEY, F.col("event_ticks").alias("ticks"), "line_no", *READING_COLUMNS
    )
    timeline = passes.unionByName(snapshots.distinct(), allowMissingColumns=True)

    snapshots_first_window = Window.partitionBy(*DRIVE_KEY).orderBy(
        "ticks", F.asc_nulls_last("line_no")
    )
    snapshot = F.when(
        F.col("line_no").isNotNull(), F.struct("ticks", "line_no", *READING_COLUMNS)
    )
    latest_snapshot = F.last(snapshot, ignorenulls=True).over(
        snapshots_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.select(
            *DRIVE_KEY, "lap", "cp", "ticks", latest_snapshot.alias("state")
        )
        .filter(F.col("cp").isNotNull())
        .select(
            *DRIVE_KEY,
            "lap",
            "cp",
            *(f"state.{name}" for name in ["line_no", *READING_COLUMNS]),
            ticks_to_seconds(F.col("ticks") - F.col("state.ticks")).alias("state_age"),
        )
    )


def checkpoint_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions and gaps at every checkpoint in the feed."""
    return compute_gaps(read_table(spark, data_dir, "checkpoint_times"))


def car_state_at_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known fuel, tire and damage readings at every checkpoint in the feed."""
    return attach_car_state(
        *read_tables(spark, data_dir, "checkpoint_times", "car_events")
    )
