"""Effects of tire wear, fuel consumption and damage on pace and range."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import FULL_HIT_POINTS, fuel_percentage, health_percentage
from pitwall.plans.strategy.laps import (
    build_feed_laps,
    is_regular_lap,
    with_car_condition,
    with_compound,
)
from pitwall.sources.tables import DRIVE_KEY, read_table, read_tables

MIN_LAPS_FOR_FIT = 5
MIN_WEAR_SPAN = 1.0
HEALTH_BAND_WIDTH = 10


def fit_degradation(
    car_events: DataFrame, compounds: DataFrame, races: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of relative lap time on tire wear percentage, per track and compound.

    Lap times are normalized by the driver's mean in that race to control for driver and car.
    """
    drive_window = Window.partitionBy(*DRIVE_KEY)
    laps = (
        build_feed_laps(car_events)
        .filter(is_regular_lap())
        .withColumn(
            "relative_time", F.col("lap_ticks") / F.avg("lap_ticks").over(drive_window)
        )
        .withColumn("own_laps", F.count("*").over(drive_window))
        .filter(F.col("own_laps") > 1)
    )
    observations = (
        with_compound(
            with_car_condition(laps, compounds, races), compounds, "tire_compound_start"
        )
        .select(
            "track_id",
            F.lower("compound_name").alias("compound"),
            (100 - F.col("tire_perc_avg")).alias("wear"),
            "relative_time",
        )
        .dropna()
    )
    return (
        observations.groupBy("track_id", "compound")
        .agg(
            F.count("*").alias("lap_count"),
            F.avg("wear").alias("mean_wear"),
            F.regr_slope("relative_time", "wear").alias("slope"),
            F.regr_intercept("relative_time", "wear").alias("intercept"),
            (F.max("wear") - F.min("wear")).alias("span"),
        )
        .filter(
            (F.col("lap_count") >= MIN_LAPS_FOR_FIT) & (F.col("span") > MIN_WEAR_SPAN)
        )
        .drop("span")
    )


def measure_fuel_range(
    car_events: DataFrame, races: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Compute the percentage of a tank used per lap and the laps per tank, by track and vehicle."""
    fuel_by_drive = (
        build_feed_laps(car_events)
        .filter(F.col("fuel_used") > 0)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("*").alias("laps"),
            F.sum("fuel_used").alias("total"),
            F.max("fuel_used").alias("most"),
        )
    )
    return (
        fuel_by_drive.join(
            entrants.filter(F.col("vehicle_guid").isNotNull()), DRIVE_KEY
        )
        .join(races.filter(F.col("max_fuel") > 0), "race_id")
        .groupBy("track_id", "vehicle_guid")
        .agg(
            F.sum("laps").alias("lap_count"),
            F.count_distinct("race_id").alias("race_count"),
            (F.sum(fuel_percentage("total", "max_fuel")) / F.sum("laps")).alias(
                "mean_burn"
            ),
            F.max(fuel_percentage("most", "max_fuel")).alias("max_burn"),
        )
        .withColumn("laps_per_tank", F.try_divide(F.lit(100), "mean_burn"))
    )


def measure_damage_cost(car_events: DataFrame) -> DataFrame:
    """Compute mean lap time by health band at lap start, relative to the driver's undamaged laps in the same race."""
    undamaged_lap_ticks = F.when(
        F.col("hit_points_start") >= FULL_HIT_POINTS, F.col("lap_ticks")
    )
    health_band = (
        F.floor(health_percentage("hit_points_start") / HEALTH_BAND_WIDTH)
        * HEALTH_BAND_WIDTH
    )
    return (
        build_feed_laps(car_events)
        .filter(is_regular_lap() & F.col("hit_points_start").isNotNull())
        .withColumn(
            "baseline", F.avg(undamaged_lap_ticks).over(Window.partitionBy(*DRIVE_KEY))
        )
        .filter(F.col("baseline").isNotNull())
        .groupBy(health_band.cast("int").alias("health_band"))
        .agg(
            F.count("*").alias("lap_count"),
            F.avg(F.col("lap_ticks") / F.col("baseline")).alias("relative_time"),
            F.count_if(F.col("hit_points_end") < F.col("hit_points_start")).alias(
                "hit_again"
            ),
        )
    )


def tire_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pace lost to tire wear, per track and compound."""
    return fit_degradation(
        *read_tables(spark, data_dir, "car_events", "race_compounds", "races")
    )


def fuel_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel consumption and laps per tank, by track and vehicle."""
    return measure_fuel_range(
        *read_tables(spark, data_dir, "car_events", "races", "race_entrants")
    )


def damage_pace_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pace lost to damage, grouped into 10% health bands."""
    return measure_damage_cost(read_table(spark, data_dir, "car_events"))
