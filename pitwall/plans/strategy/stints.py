"""Stints between pit stops, and race results by tire strategy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.races import filter_competitive_races
from pitwall.plans.strategy.laps import build_feed_laps, with_compound
from pitwall.sources.tables import DRIVE_KEY, read_tables


def build_stints(car_events: DataFrame, compounds: DataFrame) -> DataFrame:
    """Split each drive into stints at its out-laps, and aggregate pace and consumption per stint."""
    lap_window = Window.partitionBy(*DRIVE_KEY).orderBy("lap")
    # The first lap starts stint 1 whether or not it is an out-lap.
    stint_no = F.count_if("is_outlap").over(lap_window) + (
        ~F.first("is_outlap").over(lap_window)
    ).cast("int")
    stints = (
        build_feed_laps(car_events)
        .withColumn("stint_no", stint_no.cast("int"))
        .groupBy(*DRIVE_KEY, "stint_no")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count("*").alias("lap_count"),
            F.min_by("tire_compound_start", "lap").alias("tire_compound"),
            ticks_to_seconds(F.avg("lap_ticks")).alias("mean_lap_time"),
            ticks_to_seconds(F.min("lap_ticks")).alias("best_lap_time"),
            F.sum("tire_used").alias("tire_used"),
            F.sum("fuel_used").alias("fuel_used"),
        )
    )
    stint_columns = ["stint_no", "first_lap", "last_lap", "lap_count"]
    metric_columns = ["mean_lap_time", "best_lap_time", "tire_used", "fuel_used"]
    enriched_stints = with_compound(stints, compounds, "tire_compound")
    return enriched_stints.select(
        *DRIVE_KEY, *stint_columns, "tire_compound", "compound_name", *metric_columns
    )


def compare_strategies(
    car_events: DataFrame, compounds: DataFrame, races: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Aggregate results by track, distance and compound sequence (e.g. ``soft>hard``) for cars that completed all laps."""
    stint_struct = F.struct(
        "stint_no",
        F.coalesce(F.lower("compound_name"), F.lit("unknown")).alias("compound"),
    )
    strategies = (
        build_stints(car_events, compounds)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(stint_struct))["compound"], ">"
            ).alias("strategy")
        )
    )
    finishers = ranking.join(filter_competitive_races(races), "race_id").filter(
        F.col("laps_completed") == F.col("max_laps")
    )
    return (
        strategies.join(finishers, DRIVE_KEY)
        .groupBy("track_id", "max_laps", "strategy")
        .agg(
            F.count("*").alias("drives"),
            F.count_if(F.col("entry_index") == 0).alias("wins"),
            F.avg(F.col("entry_index") + 1).alias("mean_place"),
            ticks_to_seconds(F.min("finish_ticks")).alias("best_finish_time"),
        )
    )


def tire_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stint in the feed with its compound, pace, tire wear and fuel use."""
    return build_stints(*read_tables(spark, data_dir, "car_events", "race_compounds"))


def strategy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finishing results for each tire strategy, by track and race distance."""
    return compare_strategies(
        *read_tables(
            spark, data_dir, "car_events", "race_compounds", "races", "ranking_entries"
        )
    )
