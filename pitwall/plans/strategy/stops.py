"""Pit stop analysis: service details, time loss, pit box locations and undercuts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import PIT_IN, PIT_OUT, is_pit_event
from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.lap_assembly import READING_COLUMNS, assign_pit_events_to_laps
from pitwall.operators.ordered import exact_median
from pitwall.operators.races import with_track_id
from pitwall.plans.strategy.laps import (
    to_lap_events,
    build_competitive_laps,
    build_feed_laps,
    is_regular_lap,
    with_end_position,
)
from pitwall.session import materialize
from pitwall.sources.tables import DRIVE_KEY, read_table, read_tables

# A rival who pits more than this many laps later is on a different strategy, not responding to an undercut.
UNDERCUT_WINDOW_LAPS = 3


def pair_pit_events(car_events: DataFrame) -> DataFrame:
    """Return one row per pit entry. Service metrics are null unless the car's next pit event is an exit."""
    event_window = Window.partitionBy(*DRIVE_KEY).orderBy("time", "line_no")
    is_entry = F.col("type") == PIT_IN
    pit_events = to_lap_events(car_events).filter(is_pit_event("type")).distinct()
    pit_entries = pit_events.withColumns(
        {
            "stop_no": F.count_if(is_entry).over(event_window).cast("int"),
            "out": F.lead(
                F.when(F.col("type") == PIT_OUT, F.struct("time", *READING_COLUMNS))
            ).over(event_window),
        }
    ).filter(is_entry)

    pit_exit = F.col("out")
    has_new_tires = (pit_exit["tire_wear"] < F.col("tire_wear")) | (
        pit_exit["tire_compound"] != F.col("tire_compound")
    )
    return pit_entries.select(
        *DRIVE_KEY,
        "stop_no",
        "laps",
        F.col("time").alias("in_ticks"),
        F.col("tire_compound").alias("compound_in"),
        ticks_to_seconds(pit_exit["time"] - F.col("time")).alias("duration"),
        (pit_exit["fuel"] - F.col("fuel")).alias("fuel_added"),
        (pit_exit["hit_points"] - F.col("hit_points")).alias("hit_points_repaired"),
        pit_exit["tire_compound"].alias("compound_out"),
        F.when(pit_exit.isNotNull(), F.coalesce(has_new_tires, F.lit(False))).alias(
            "tires_changed"
        ),
    )


def median_regular_lap_ticks() -> Column:
    """Return a window expression for the median duration of each drive's regular laps, in ticks."""
    return F.median(F.when(is_regular_lap(), F.col("lap_ticks"))).over(
        Window.partitionBy(*DRIVE_KEY)
    )


def pit_loss_ticks() -> Column:
    """Return the pit stop loss in ticks on each in-lap: in-lap plus out-lap, minus twice the median regular lap.

    The result is null for stops on lap 1 or on consecutive laps, because those laps include other delays.
    """
    is_inlap_only = F.col("is_inlap") & ~F.col("is_outlap")
    is_outlap_only = F.col("is_outlap") & ~F.col("is_inlap")
    outlap = F.lead(F.when(is_outlap_only, F.struct("lap", "lap_ticks"))).over(
        Window.partitionBy(*DRIVE_KEY).orderBy("lap")
    )
    is_isolated_stop = (
        is_inlap_only & (F.col("lap") > 1) & (outlap["lap"] == F.col("lap") + 1)
    )
    return F.when(
        is_isolated_stop,
        F.col("lap_ticks")
        + outlap["lap_ticks"]
        - (2 * median_regular_lap_ticks()).cast("bigint"),
    )


def measure_pit_loss(car_events: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the mean and exact median pit stop loss per track, in seconds."""
    stops = (
        build_feed_laps(car_events)
        .withColumn("loss", pit_loss_ticks())
        .filter(F.col("loss").isNotNull())
    )
    return exact_median(with_track_id(stops, races), ["track_id"], "loss").select(
        "track_id",
        F.col("size").alias("stop_count"),
        ticks_to_seconds("mean").alias("mean_loss"),
        ticks_to_seconds("median").alias("median_loss"),
    )


def locate_pit_boxes(car_events: DataFrame, races: DataFrame) -> DataFrame:
    """Return, per track, the ``side`` of the finish line where most stops occur and the share of stops on that side.

    The side determines whether the time loss falls on the in-lap or the out-lap. Low ``agreement`` means that
    the boxes straddle the line, or that faulty lap counters are assigning stops to the wrong lap.
    """
    assigned_events = assign_pit_events_to_laps(
        to_lap_events(car_events).distinct(), DRIVE_KEY
    )
    pit_entries = assigned_events.filter(
        (F.col("type") == PIT_IN) & F.col("before_line").isNotNull()
    )
    counts_by_race = pit_entries.groupBy("race_id").agg(
        F.count_if("before_line").alias("before"),
        F.count_if(~F.col("before_line")).alias("after"),
    )
    stops_before = F.sum("before")
    stops_after = F.sum("after")
    return (
        with_track_id(counts_by_race, races)
        .groupBy("track_id")
        .agg(
            stops_before.alias("stops_before"),
            stops_after.alias("stops_after"),
            F.when(stops_before > stops_after, "before")
            .when(stops_before < stops_after, "after")
            .otherwise("unclear")
            .alias("side"),
            (
                F.greatest(stops_before, stops_after) / (stops_before + stops_after)
            ).alias("agreement"),
        )
    )


def find_undercuts(
    car_events: DataFrame, races: DataFrame, window_laps: int = UNDERCUT_WINDOW_LAPS
) -> DataFrame:
    """Find stops made shortly before the car directly ahead pitted, with the gap before and after both stops.

    Each row collects the end times of the next few laps, so a single self-join on adjacent positions is enough.
    """
    lookahead_window = (
        Window.partitionBy(*DRIVE_KEY).orderBy("lap").rangeBetween(1, window_laps + 2)
    )
    laps = build_competitive_laps(car_events, races).select(
        *DRIVE_KEY,
        "lap",
        "time_end",
        F.min(F.when(F.col("is_inlap"), F.col("lap")))
        .over(lookahead_window)
        .alias("next_stop"),
        F.collect_list(F.struct("lap", "time_end"))
        .over(lookahead_window)
        .alias("coming_ends"),
    )
    pits_within_window = F.col("next_stop") <= F.col("lap") + 1 + window_laps
    candidate_laps = materialize(
        with_end_position(laps, car_events).filter(pits_within_window),
        "laps-before-stops",
    )

    car_struct = F.struct("driver_index", "time_end", "next_stop", "coming_ends")
    pits_next_lap = F.col("next_stop") == F.col("lap") + 1
    attackers = candidate_laps.filter(pits_next_lap).select(
        "race_id", "lap", "position_end", car_struct.alias("behind")
    )
    rivals = candidate_laps.filter(~pits_next_lap).select(
        "race_id",
        "lap",
        (F.col("position_end") + 1).alias("position_end"),
        car_struct.alias("ahead"),
    )
    behind, ahead = F.col("behind"), F.col("ahead")

    def get_time_after_stops(car: Column) -> Column:
        return F.try_element_at(
            F.map_from_entries(car["coming_ends"]), ahead["next_stop"] + 1
        )

    gap_after = get_time_after_stops(behind) - get_time_after_stops(ahead)
    return (
        attackers.join(rivals, ["race_id", "lap", "position_end"])
        .filter(gap_after.isNotNull())
        .select(
            "race_id",
            behind["driver_index"].alias("attacker"),
            ahead["driver_index"].alias("rival"),
            behind["next_stop"].alias("pit_lap"),
            ahead["next_stop"].alias("rival_pit_lap"),
            ticks_to_seconds(behind["time_end"] - ahead["time_end"]).alias(
                "gap_before"
            ),
            ticks_to_seconds(gap_after).alias("gap_after"),
            (gap_after < 0).alias("succeeded"),
        )
    )


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pit stop in the feed with its duration, fuel added, repairs and tire changes."""
    return pair_pit_events(read_table(spark, data_dir, "car_events"))


def pit_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time lost per pit stop on each track."""
    return measure_pit_loss(*read_tables(spark, data_dir, "car_events", "races"))


def pit_box_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each track's pit boxes are before or after the finish line."""
    return locate_pit_boxes(*read_tables(spark, data_dir, "car_events", "races"))


def undercut_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attempt to gain a position by pitting before the car ahead."""
    return find_undercuts(*read_tables(spark, data_dir, "car_events", "races"))
