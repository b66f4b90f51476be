"""Assemble laps from car snapshots, assigning pit stops to the correct side of the finish line.

These operators are shared by the logs, the typed feed and the live stream. They take events with the columns
``line_no, time, type, laps, fuel, tire_wear, tire_compound, hit_points``, where ``laps`` counts the laps
already completed, and ``drive_key``, the columns that identify one car's events.

Every non-pit event is a lap boundary. If several boundaries share a lap counter, the latest is used.
A lap is complete if its end boundary comes after its start boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.car import (
    PIT_IN,
    PIT_OUT,
    fuel_percentage,
    is_pit_event,
    tire_percentage,
)
from pitwall.functions.clock import ticks_to_seconds

READING_COLUMNS = ["fuel", "tire_wear", "tire_compound", "hit_points"]
EVENT_COLUMNS = ["line_no", "time", "type", "laps", *READING_COLUMNS]

# Columns of the lap detail export. Despite their names, fuel_used_start and fuel_used_end hold the remaining fuel.
LAP_DETAIL_COLUMNS = [
    "time_start",
    "time_end",
    "lap",
    "tire_compound_start",
    "tire_wear_start",
    "tire_wear_end",
    "tire_perc_start",
    "tire_perc_end",
    "fuel_used_start",
    "fuel_used_end",
    "fuel_perc_start",
    "fuel_perc_end",
    "hit_points_start",
    "hit_points_end",
    "is_inlap",
    "is_outlap",
    "tire_perc_avg",
    "fuel_perc_avg",
    "hit_points_avg",
    "fuel_used",
    "tire_used",
    "lap_time",
    "position_start",
    "position_end",
]


def event_order() -> Column:
    """Return a sort key that orders events by time, breaking ties by log order."""
    return F.struct("time", "line_no")


def assign_pit_events_to_laps(events: DataFrame, drive_key: Sequence[str]) -> DataFrame:
    """Assign each pit event to a lap.

    The pit box is shortly before or after the finish line, so an event in the second half of a lap is flagged
    ``before_line``. ``target_lap`` is the lap ending at that crossing for a pit entry, and the lap starting
    there for a pit exit. Both columns are null for boundaries and for events in an incomplete lap.
    ``target_complete`` indicates whether the target lap was completed.
    """
    lap_counter = F.col("laps").cast("bigint")
    lap_window = Window.partitionBy(*drive_key).orderBy(lap_counter)
    latest_boundary = F.max(F.when(~is_pit_event("type"), event_order()))
    with_boundaries = events.withColumns(
        {
            name: latest_boundary.over(lap_window.rangeBetween(offset, offset))
            for name, offset in {
                "earlier": -1,
                "opened": 0,
                "closed": 1,
                "later": 2,
            }.items()
        }
    )
    prev_lap_start, lap_start, lap_end, next_lap_end = map(
        F.col, ["earlier", "opened", "closed", "later"]
    )
    in_complete_lap = is_pit_event("type") & (lap_counter >= 0) & (lap_end > lap_start)
    in_second_half = F.try_subtract(lap_end["time"], "time") < F.try_subtract(
        "time", lap_start["time"]
    )
    before_line = F.when(in_complete_lap, in_second_half)
    lap_offset = before_line.cast("int") + (F.col("type") == PIT_OUT).cast("int")
    is_complete = F.get(
        F.array(
            (lap_counter > 0) & (lap_start > prev_lap_start),
            F.lit(True),
            next_lap_end > lap_end,
        ),
        lap_offset,
    )
    return with_boundaries.select(
        *events.columns,
        before_line.alias("before_line"),
        (lap_counter + lap_offset).alias("target_lap"),
        F.coalesce(is_complete, F.lit(False)).alias("target_complete"),
    )


def assemble_laps(
    events: DataFrame, drive_key: Sequence[str], *, compound_from_pit_out: bool
) -> DataFrame:
    """Return one row per completed lap, with its times and the car's start and end readings.

    An in-lap ends with the pit entry readings and an out-lap starts with the pit exit readings, so that
    pit service does not count as consumption. If ``compound_from_pit_out`` is set, an out-lap reports the
    compound fitted during the stop instead of the one recorded at the finish line.
    """

    def latest_reading(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct("time", "line_no", *READING_COLUMNS)))

    # Map each event to a finish line crossing, numbered by the lap that the crossing ends.
    crossing_lap = F.when(
        is_pit_event("type"), F.col("laps") + F.col("before_line").cast("int")
    ).otherwise(F.col("laps"))
    crossings = (
        assign_pit_events_to_laps(events, drive_key)
        .withColumn("lap", crossing_lap)
        .filter(F.col("lap") >= 0)
        .groupBy(*drive_key, "lap")
        .agg(
            latest_reading(~is_pit_event("type")).alias("boundary"),
            latest_reading(F.col("type") == PIT_IN).alias("pit_in"),
            latest_reading(F.col("type") == PIT_OUT).alias("pit_out"),
        )
    )
    prev_crossing = F.lag(F.struct("lap", "boundary", "pit_out")).over(
        Window.partitionBy(*drive_key).orderBy("lap")
    )
    lap_start, pit_out, pit_in, lap_end = map(
        F.col, ["previous.boundary", "previous.pit_out", "pit_in", "boundary"]
    )
    is_complete = (F.col("previous.lap") == F.col("lap") - 1) & (lap_end > lap_start)
    laps = crossings.withColumn("previous", prev_crossing).filter(is_complete)

    start_reading = F.coalesce(pit_out, lap_start)
    end_reading = F.coalesce(pit_in, lap_end)
    lap_ticks = F.try_subtract(lap_end["time"], lap_start["time"])
    return laps.select(
        *drive_key,
        "lap",
        lap_start["time"].alias("time_start"),
        lap_end["time"].alias("time_end"),
        lap_ticks.alias("lap_ticks"),
        ticks_to_seconds(lap_ticks).alias("lap_time"),
        pit_in.isNotNull().alias("is_inlap"),
        pit_out.isNotNull().alias("is_outlap"),
        (start_reading if compound_from_pit_out else lap_start)["tire_compound"].alias(
            "tire_compound_start"
        ),
        start_reading["tire_compound"].alias("fitted_at_start"),
        end_reading["tire_compound"].alias("fitted_at_end"),
        start_reading["tire_wear"].alias("tire_wear_start"),
        end_reading["tire_wear"].alias("tire_wear_end"),
        (end_reading["tire_wear"] - start_reading["tire_wear"]).alias("tire_used"),
        start_reading["fuel"].alias("fuel_used_start"),
        end_reading["fuel"].alias("fuel_used_end"),
        (start_reading["fuel"] - end_reading["fuel"]).alias("fuel_used"),
        start_reading["hit_points"].alias("hit_points_start"),
        end_reading["hit_points"].alias("hit_points_end"),
        (
            (start_reading["hit_points"].cast("double") + end_reading["hit_points"]) / 2
        ).alias("hit_points_avg"),
    )


def with_percentages(laps: DataFrame) -> DataFrame:
    """Add tire and fuel percentages. ``laps`` must include the race's ``max_fuel`` and ``wear_limits``.

    ``wear_limits`` maps the compound numbers used in events to each compound's maximum wear.
    """
    suffixes = ["start", "end"]
    tire_percs = [
        tire_percentage(
            f"tire_wear_{s}", F.try_element_at("wear_limits", f"fitted_at_{s}")
        )
        for s in suffixes
    ]
    fuel_percs = [fuel_percentage(f"fuel_used_{s}", "max_fuel") for s in suffixes]
    columns = {}
    for name, (start, end) in {
        "tire_perc": tire_percs,
        "fuel_perc": fuel_percs,
    }.items():
        columns |= {
            f"{name}_start": start,
            f"{name}_end": end,
            f"{name}_avg": (start + end) / 2,
        }
    return laps.withColumns(columns)


def starting_position(drive_key: Sequence[str]) -> Column:
    """Return ``grid_position`` on lap 1, otherwise the ``position_end`` of the car's previous completed lap."""
    prev_position = F.lag("position_end").over(
        Window.partitionBy(*drive_key).orderBy("lap")
    )
    return (
        F.when(F.col("lap") == 1, F.col("grid_position"))
        .otherwise(prev_position)
        .cast("int")
    )
