"""Lap time distributions per track, and the effect of vehicles, collisions and drafting on pace."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import had_collision, had_draft
from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.ordered import exact_median
from pitwall.operators.races import filter_competitive_races, with_track_id
from pitwall.operators.spans import flying_laps, get_timed_laps
from pitwall.sources.tables import DRIVE_KEY, read_tables

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_RANK_ERROR = 0.001


def compare_vehicles(
    checkpoints: DataFrame, races: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Compute the ratio of each vehicle's median clean lap to the field's, averaged per track over mixed-vehicle races.

    Comparing within a race controls for race settings. A ratio below 1 indicates a faster vehicle.
    """
    clean_laps = flying_laps(checkpoints).filter(F.col("c_flag") == 0)
    laps = with_track_id(
        clean_laps.join(entrants.filter(F.col("vehicle_guid").isNotNull()), DRIVE_KEY),
        filter_competitive_races(races),
    )

    # Emit each lap twice, for its vehicle and for the whole field, so one pass computes both medians.
    is_whole_field = F.col("whole_field")
    exploded_laps = laps.withColumn(
        "whole_field", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumn(
        "vehicle_guid", F.when(is_whole_field, "").otherwise(F.col("vehicle_guid"))
    )
    race_window = Window.partitionBy("race_id")
    return (
        exact_median(
            exploded_laps,
            ["race_id", "track_id", "whole_field", "vehicle_guid"],
            "ticks",
        )
        .withColumns(
            {
                "ratio": F.col("median")
                / F.max(F.when(is_whole_field, F.col("median"))).over(race_window),
                "vehicles": F.count_if(~is_whole_field).over(race_window),
            }
        )
        .filter(~is_whole_field & (F.col("vehicles") > 1))
        .groupBy("track_id", "vehicle_guid")
        .agg(
            F.count("*").alias("race_count"),
            F.sum("size").alias("lap_count"),
            F.avg("ratio").alias("pace_ratio"),
        )
    )


def measure_flag_effect(checkpoints: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the share of laps and the lap time relative to the driver's clean laps, per track and flag combination."""
    clean_pace = F.avg(F.when(F.col("c_flag") == 0, F.col("ticks"))).over(
        Window.partitionBy(*DRIVE_KEY)
    )
    flag_stats = (
        with_track_id(
            flying_laps(checkpoints).withColumn("clean_pace", clean_pace), races
        )
        .groupBy(
            "track_id",
            had_collision("c_flag").alias("collision"),
            had_draft("c_flag").alias("draft"),
        )
        .agg(
            F.count("*").alias("lap_count"),
            F.avg(F.col("ticks") / F.col("clean_pace")).alias("relative_time"),
        )
    )
    share = F.col("lap_count") / F.sum("lap_count").over(Window.partitionBy("track_id"))
    return flag_stats.select(
        "track_id",
        "collision",
        "draft",
        "lap_count",
        share.alias("lap_share"),
        "relative_time",
    )


def estimate_lap_percentiles(
    checkpoints: DataFrame, races: DataFrame, rank_error: float = QUANTILE_RANK_ERROR
) -> DataFrame:
    """Estimate per-track lap time percentiles from mergeable sketches, with a relative rank error of at most ``rank_error``."""
    percentiles = F.percentile_approx(
        "ticks", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        with_track_id(get_timed_laps(checkpoints), races)
        .groupBy("track_id")
        .agg(
            F.count("*").alias("lap_count"),
            *(
                ticks_to_seconds(percentiles[i]).alias(name)
                for i, name in enumerate(QUANTILES)
            )
        )
    )


def vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's pace relative to the field on each track."""
    return compare_vehicles(
        *read_tables(spark, data_dir, "checkpoint_times", "races", "race_entrants")
    )


def collision_draft_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and lap time impact of collisions and drafting on each track."""
    return measure_flag_effect(
        *read_tables(spark, data_dir, "checkpoint_times", "races")
    )


def approx_lap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate 5th, 50th and 95th percentile lap times for each track."""
    return estimate_lap_percentiles(
        *read_tables(spark, data_dir, "checkpoint_times", "races")
    )
