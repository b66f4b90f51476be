"""Build pit-aware laps from the feed in composable steps, so each query computes only the metrics it needs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.car import START
from pitwall.operators.bitmaps import compute_last_ordinals
from pitwall.operators.joins import join_summary
from pitwall.operators.lap_assembly import (
    EVENT_COLUMNS,
    LAP_DETAIL_COLUMNS,
    assemble_laps,
    starting_position,
    with_percentages,
)
from pitwall.operators.ordered import with_balanced_ranks
from pitwall.operators.races import filter_to_competitive_races
from pitwall.sources.tables import DRIVE_KEY, read_tables


def to_lap_events(car_events: DataFrame) -> DataFrame:
    """Rename and select feed columns to match the lap assembly input schema."""
    return car_events.withColumnsRenamed(
        {"event_ticks": "time", "event_type": "type"}
    ).select(*DRIVE_KEY, *EVENT_COLUMNS)


def _collect_events_by_drive(car_events: DataFrame) -> DataFrame:
    """Collect distinct ``events`` per drive, deduplicating map-side in the shuffle that lap assembly already needs."""
    return (
        to_lap_events(car_events)
        .groupBy(*DRIVE_KEY)
        .agg(F.collect_set(F.struct(*EVENT_COLUMNS)).alias("events"))
    )


def _assemble_drive_laps(events_by_drive: DataFrame) -> DataFrame:
    return assemble_laps(
        events_by_drive.select(*DRIVE_KEY, F.inline("events")),
        DRIVE_KEY,
        compound_from_pit_out=True,
    )


def build_feed_laps(car_events: DataFrame) -> DataFrame:
    """Return completed laps with times and raw readings, partitioned by drive. Out-laps use the newly fitted compound."""
    return _assemble_drive_laps(_collect_events_by_drive(car_events))


def build_competitive_laps(car_events: DataFrame, races: DataFrame) -> DataFrame:
    """Build laps as in :func:`build_feed_laps`, for competitive races only."""
    return _assemble_drive_laps(
        filter_to_competitive_races(_collect_events_by_drive(car_events), races)
    )


def is_regular_lap() -> Column:
    """Return true for laps with a positive duration, excluding the standing-start lap, in-laps and out-laps."""
    return (
        (F.col("lap") > 1)
        & (F.col("lap_ticks") > 0)
        & ~F.col("is_inlap")
        & ~F.col("is_outlap")
    )


def _get_race_settings(compounds: DataFrame, races: DataFrame) -> DataFrame:
    wear_limits = compounds.select(
        "race_id", F.struct("tire_compound", "max_wear").alias("limit")
    )
    race_aggs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in races.drop("race_id").columns
    ]
    grouped_by_race = races.unionByName(wear_limits, allowMissingColumns=True).groupBy(
        "race_id"
    )
    return grouped_by_race.agg(
        *race_aggs, F.map_from_entries(F.collect_set("limit")).alias("wear_limits")
    )


def with_car_condition(
    laps: DataFrame, compounds: DataFrame, races: DataFrame
) -> DataFrame:
    """Add tire and fuel percentages and the race columns. Race columns are null for unmatched races."""
    return with_percentages(
        join_summary(laps, _get_race_settings(compounds, races), ["race_id"], "left")
    )


def with_compound(
    df: DataFrame, compounds: DataFrame, compound_column: str
) -> DataFrame:
    """Left join the compound's name and attributes on race and ``compound_column``; null if unmatched."""
    return df.join(
        compounds.withColumnRenamed("tire_compound", compound_column),
        ["race_id", compound_column],
        "left",
    )


def with_end_position(laps: DataFrame, car_events: DataFrame) -> DataFrame:
    """Add ``position_end``, the rank by lap end time (ties rank 1, 1, 3), to laps built from ``car_events``."""
    # Each lap ends with an event carrying its lap number, so slice boundaries can be computed without assembling laps.
    event_times = car_events.select(
        *DRIVE_KEY, F.col("laps").alias("lap"), F.col("event_ticks").alias("time_end")
    )
    ranked_laps = with_balanced_ranks(
        laps, ["race_id", "lap"], "time_end", spread_like=event_times
    )
    return ranked_laps.select(
        *laps.columns, F.col("rank").cast("int").alias("position_end")
    )


def compute_grid_positions(
    car_events: DataFrame, race_settings: DataFrame | None = None
) -> DataFrame:
    """Compute each drive's ``grid_position``: the ordinal of its last ``Start``, if any, in the race's event log.

    If given, ``race_settings`` is attached without an additional shuffle.
    """
    starts = compute_last_ordinals(
        car_events,
        ["race_id"],
        "line_no",
        "driver_index",
        F.col("event_type") == START,
        race_settings,
    )
    return starts.withColumnRenamed("ordinal", "grid_position")


def build_feed_lap_details(
    car_events: DataFrame, compounds: DataFrame, races: DataFrame
) -> DataFrame:
    """Build the full lap detail table: times, readings, percentages and positions."""
    grid_positions = compute_grid_positions(
        car_events, _get_race_settings(compounds, races)
    )
    return (
        with_percentages(
            with_end_position(build_feed_laps(car_events), car_events).join(
                grid_positions, DRIVE_KEY, "left"
            )
        )
        .withColumn("position_start", starting_position(DRIVE_KEY))
        .select(*DRIVE_KEY, *LAP_DETAIL_COLUMNS)
    )


def feed_lap_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pit-aware metrics for every lap in the feed."""
    return build_feed_lap_details(
        *read_tables(spark, data_dir, "car_events", "race_compounds", "races")
    )
