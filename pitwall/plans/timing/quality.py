"""Data quality checks for the checkpoint feed: suspected shortcuts and missing, late or duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.clock import (
    ticks_to_timestamp,
    exceeds_time_gap,
    ticks_to_seconds,
)
from pitwall.operators.ordered import exact_median
from pitwall.operators.races import with_track_id
from pitwall.operators.spans import compute_leg_times
from pitwall.session import materialize, limit_task_size
from pitwall.sources.tables import DRIVE_KEY, read_tables

MIN_LEGS_FOR_BASELINE = 20
LATE_AFTER_SECONDS = 600


def find_shortcuts(
    checkpoints: DataFrame, races: DataFrame, min_legs: int = MIN_LEGS_FOR_BASELINE
) -> DataFrame:
    """Return legs driven in less than half the median time for their track segment.

    Segments with fewer than ``min_legs`` legs have no reliable baseline and are skipped.
    """
    segment_key = ["track_id", "cp"]
    with limit_task_size(checkpoints):
        legs = materialize(
            with_track_id(compute_leg_times(checkpoints), races).select(
                *DRIVE_KEY, "lap", *segment_key, "ticks"
            ),
            "legs",
        )
        # Materialize the baselines so Spark knows their size and, if small, can broadcast them instead of shuffling the legs.
        baselines = exact_median(legs, segment_key, "ticks").filter(
            F.col("size") >= min_legs
        )
        baselines = materialize(baselines, "leg-norms")
    outliers = legs.join(baselines, segment_key).filter(
        F.col("ticks") * 2 < F.col("median")
    )
    return outliers.select(
        *DRIVE_KEY,
        "lap",
        "cp",
        "track_id",
        ticks_to_seconds("ticks").alias("leg_time"),
        ticks_to_seconds("median").alias("median_time"),
    )


def audit_feed(
    checkpoints: DataFrame, races: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Count received passes, duplicates, null times, late passes, missing laps and unknown drivers per race.

    The counts are rolled up from passes to laps, drives and races, with a map-side combine at each level.
    """
    passes = checkpoints.groupBy(*DRIVE_KEY, "lap", "cp", "cp_ticks", "sent_at").agg(
        (F.count("*") - 1).alias("repeats")
    )
    is_late = exceeds_time_gap(
        "sent_at", ticks_to_timestamp("utc_start_time", "cp_ticks"), LATE_AFTER_SECONDS
    )
    lap_stats = (
        passes.join(races.select("race_id", "utc_start_time"), "race_id", "left")
        .groupBy(
            *DRIVE_KEY, "lap", F.col("utc_start_time").isNotNull().alias("has_header")
        )
        .agg(
            F.count("*").alias("passes"),
            F.sum("repeats").alias("repeats"),
            F.count_if(F.col("cp_ticks").isNull()).alias("null_times"),
            F.count_if(is_late).alias("late_passes"),
        )
    )
    *count_aggs, late_passes = (
        F.sum(name).alias(name)
        for name in ["passes", "repeats", "null_times", "late_passes"]
    )
    missing_laps = F.greatest(F.max("lap"), F.lit(0)) - F.count_if(F.col("lap") > 0)
    drive_stats = lap_stats.groupBy(*DRIVE_KEY, "has_header").agg(
        *count_aggs, late_passes, missing_laps.alias("missing_laps")
    )
    race_stats = (
        drive_stats.join(
            entrants.select(*DRIVE_KEY, F.lit(True).alias("entered")), DRIVE_KEY, "left"
        )
        .groupBy("race_id")
        .agg(
            *count_aggs,
            F.count("*").alias("drivers"),
            F.count_if(F.col("entered").isNull()).alias("unknown_drivers"),
            F.sum("missing_laps").alias("missing_laps"),
            F.bool_or("has_header").alias("has_header"),
            late_passes,
        )
    )
    return race_stats.withColumn(
        "late_passes", F.when(F.col("has_header"), F.col("late_passes"))
    )


def suspected_shortcuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implausibly fast legs for stewards to review."""
    return find_shortcuts(*read_tables(spark, data_dir, "checkpoint_times", "races"))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-race data quality metrics for the checkpoint feed."""
    return audit_feed(
        *read_tables(spark, data_dir, "checkpoint_times", "races", "race_entrants")
    )
