"""Lap times, positions, sector times and consistency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.joins import join_summary
from pitwall.operators.ordered import with_dense_rank
from pitwall.operators.spans import compute_sector_times, get_timed_laps
from pitwall.session import materialize
from pitwall.sources.tables import DRIVE_KEY, read_table, read_tables


def build_laps_with_positions(checkpoints: DataFrame, entrants: DataFrame) -> DataFrame:
    """Return lap times and dense-ranked positions, with times measured from each driver's first timed checkpoint.

    If a finish line crossing is missing, the next row covers both laps, so lap times still sum to the elapsed time.
    """
    is_finish_line = F.col("cp") == 0
    lap_starts = checkpoints.groupBy(*DRIVE_KEY, "lap").agg(
        F.min_by("cp_ticks", F.when(F.col("cp_ticks").isNotNull(), F.col("cp"))).alias(
            "first_ticks"
        ),
        F.max(F.when(is_finish_line, F.col("cp_ticks"))).alias("line_ticks"),
        F.max(F.when(is_finish_line, F.col("lap_c_flag"))).alias("flags"),
    )
    lap_window = Window.partitionBy(*DRIVE_KEY).orderBy("lap")
    completed_lap = F.col("lap") - 1
    lap_ends = lap_starts.withColumns(
        {
            "lap": completed_lap,
            "end": F.col("line_ticks")
            - F.first("first_ticks", ignorenulls=True).over(lap_window),
            "c_flag": F.when(
                F.lag("lap").over(lap_window) == completed_lap,
                F.lag("flags").over(lap_window),
            ),
        }
    ).select(*DRIVE_KEY, "lap", "end", "c_flag")
    laps = materialize(lap_ends.filter(F.col("end") != 0), "lap-ends")

    start_ticks = F.lag("end", default=0).over(lap_window)
    return (
        with_dense_rank(laps, ["race_id", "lap"], "end")
        .join(entrants.select(*DRIVE_KEY, "start_position"), DRIVE_KEY, "left")
        .select(
            *DRIVE_KEY,
            "lap",
            ticks_to_seconds(F.col("end") - start_ticks).alias("lap_time"),
            "c_flag",
            ticks_to_seconds(start_ticks).alias("time_start"),
            ticks_to_seconds("end").alias("time_end"),
            F.coalesce(F.lag("dense_rank").over(lap_window), "start_position")
            .cast("int")
            .alias("position_start"),
            F.col("dense_rank").cast("int").alias("position_end"),
        )
    )


def mark_best_sectors(
    checkpoints: DataFrame, races: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return sector times with flags for the driver's best and the overall best in each race."""
    sectors = materialize(
        compute_sector_times(checkpoints, races, tracks).drop("track_id"), "sectors"
    )
    race_bests = sectors.groupBy("race_id", "sector").agg(
        F.min("ticks").alias("race_best")
    )
    return join_summary(sectors, race_bests, ["race_id", "sector"]).select(
        *DRIVE_KEY,
        "lap",
        "sector",
        ticks_to_seconds("ticks").alias("sector_time"),
        (
            F.col("ticks")
            == F.min("ticks").over(Window.partitionBy(*DRIVE_KEY, "sector"))
        ).alias("is_driver_best"),
        (F.col("ticks") == F.col("race_best")).alias("is_race_best"),
    )


def measure_consistency(checkpoints: DataFrame) -> DataFrame:
    """Compute each drive's best and median lap time, standard deviation and best three-lap rolling average."""
    three_lap_window = Window.partitionBy(*DRIVE_KEY).orderBy("lap").rangeBetween(-2, 0)
    three_lap_sum = F.when(
        F.count("*").over(three_lap_window) == 3, F.sum("ticks").over(three_lap_window)
    )
    return (
        get_timed_laps(checkpoints)
        .withColumn("three_in_a_row", three_lap_sum)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("*").alias("lap_count"),
            F.count_if(F.col("c_flag") == 0).alias("clean_laps"),
            ticks_to_seconds(F.min("ticks")).alias("best_lap"),
            ticks_to_seconds(F.median("ticks")).alias("median_lap"),
            ticks_to_seconds(F.stddev_samp("ticks")).alias("lap_stddev"),
            ticks_to_seconds(F.min("three_in_a_row") / 3).alias("best_three"),
        )
    )


def feed_lap_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lap times and positions for every race and session in the feed."""
    return build_laps_with_positions(
        *read_tables(spark, data_dir, "checkpoint_times", "race_entrants")
    )


def sector_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sector time in the feed, with personal and overall bests flagged."""
    return mark_best_sectors(
        *read_tables(spark, data_dir, "checkpoint_times", "races", "tracks")
    )


def lap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pace and consistency metrics per race and driver."""
    return measure_consistency(read_table(spark, data_dir, "checkpoint_times"))
