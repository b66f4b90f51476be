"""Race outcomes by track: grid position advantage, overtaking zones and retirement locations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.races import (
    PODIUM_PLACES,
    filter_competitive_races,
    get_finish_statuses,
    filter_finished_races,
    with_track_id,
)
from pitwall.plans.timing.passing import find_overtakes, collect_passes_by_drive
from pitwall.sources.tables import DRIVE_KEY, read_tables


def measure_grid_advantage(
    races: DataFrame, entrants: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Aggregate finishing results by track and starting grid position."""
    finish_position = F.col("entry_index") + 1
    starters = entrants.filter(F.col("start_position").isNotNull()).join(
        ranking, DRIVE_KEY
    )
    return (
        with_track_id(starters, filter_finished_races(races))
        .groupBy("track_id", "start_position")
        .agg(
            F.count("*").alias("starts"),
            F.count_if(finish_position == 1).alias("wins"),
            F.count_if(finish_position <= PODIUM_PLACES).alias("podiums"),
            (F.count_if(finish_position == 1) / F.count("*")).alias("win_rate"),
            F.avg(finish_position).alias("mean_place"),
            F.count_if(finish_position <= F.col("start_position")).alias(
                "held_or_gained"
            ),
        )
    )


def locate_overtakes(
    checkpoints: DataFrame, races: DataFrame, car_events: DataFrame
) -> DataFrame:
    """Count overtakes on the segment leading to each track checkpoint, in total and per 100 cars that drove it.

    Overtakes of a car that is stopped in its pit box are excluded because they say nothing about the track.
    """
    drives = collect_passes_by_drive(checkpoints, races)
    on_track_overtakes = find_overtakes(drives, car_events).filter(
        ~F.col("during_stop")
    )
    passes = drives.select("race_id", F.explode("passes.cp").alias("cp"))
    car_counts = passes.groupBy("race_id", "cp").agg(F.count("*").alias("cars"))
    overtake_counts = on_track_overtakes.groupBy("race_id", "cp").agg(
        F.count("*").alias("overtakes")
    )
    zones = (
        with_track_id(
            car_counts.join(overtake_counts, ["race_id", "cp"], "left"),
            filter_competitive_races(races),
        )
        .groupBy("track_id", "cp")
        .agg(
            F.sum("cars").alias("cars"),
            F.coalesce(F.sum("overtakes"), F.lit(0)).alias("overtakes"),
        )
    )
    track_total = F.sum("overtakes").over(Window.partitionBy("track_id"))
    return zones.withColumns(
        {
            "per_100_cars": 100 * F.col("overtakes") / F.col("cars"),
            "overtake_share": F.try_divide("overtakes", track_total),
        }
    )


def locate_retirements(
    races: DataFrame, ranking: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Count retirements by track and last checkpoint reached, and add the sector containing that checkpoint."""
    retirement_counts = (
        get_finish_statuses(races, ranking)
        .filter(F.col("retired") & F.col("last_checkpoint").isNotNull())
        .groupBy("track_id", "last_checkpoint")
        .agg(
            F.count("*").alias("retirements"),
            F.count_if(F.col("laps_completed") == 0).alias("first_lap_retirements"),
        )
    )
    sectors_reached = F.filter(
        "checkpoint_to_sector",
        lambda sector, cp: (sector >= 0) & (cp <= F.col("last_checkpoint")),
    )
    share = F.col("retirements") / F.sum("retirements").over(
        Window.partitionBy("track_id")
    )
    return retirement_counts.join(tracks, "track_id", "left").select(
        "track_id",
        "last_checkpoint",
        F.array_max(sectors_reached).alias("sector"),
        "retirements",
        "first_lap_retirements",
        share.alias("retirement_share"),
    )


def grid_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finishing statistics for each starting position on each track."""
    return measure_grid_advantage(
        *read_tables(spark, data_dir, "races", "race_entrants", "ranking_entries")
    )


def overtaking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overtake rates by track segment, for track designers and commentators."""
    return locate_overtakes(
        *read_tables(spark, data_dir, "checkpoint_times", "races", "car_events")
    )


def retirement_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retirement counts by location on each track."""
    return locate_retirements(
        *read_tables(spark, data_dir, "races", "ranking_entries", "tracks")
    )
