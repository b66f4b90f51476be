"""Detect streaks of consecutive laps: spells in the lead and close battles between two cars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import TICKS_PER_SECOND, ticks_to_seconds
from pitwall.operators.ordered import max_before, value_slice, with_running_aggregates
from pitwall.operators.races import filter_to_competitive_races
from pitwall.operators.spans import build_lap_spans
from pitwall.sources.tables import DRIVE_KEY, read_tables

BATTLE_GAP_TICKS = TICKS_PER_SECOND
BATTLE_LAPS = 3


def _get_lap_end_times(checkpoints: DataFrame, races: DataFrame) -> DataFrame:
    """Return the end time of each lap and of the following lap, per driver, for competitive races."""
    started_laps = build_lap_spans(checkpoints).filter(
        (F.col("lap") > 1) & F.col("open_ticks").isNotNull()
    )
    return filter_to_competitive_races(started_laps, races).select(
        *DRIVE_KEY,
        (F.col("lap") - 1).alias("lap"),
        F.col("open_ticks").alias("ticks"),
        F.col("close_ticks").alias("next_ticks"),
    )


def _consecutive_laps_group_id(keys: Sequence[str]) -> Column:
    """Return a gaps-and-islands group ID that is constant across consecutive laps with the same ``keys``."""
    return F.col("lap") - F.row_number().over(Window.partitionBy(*keys).orderBy("lap"))


def find_lead_spells(checkpoints: DataFrame, races: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive laps led by the same car, with its largest lead."""
    position = F.row_number().over(
        Window.partitionBy("race_id", "lap").orderBy("ticks", "driver_index")
    )
    # Spark applies the top-2 filter before the shuffle as well.
    top_two = (
        _get_lap_end_times(checkpoints, races)
        .withColumn("place", position)
        .filter(F.col("place") <= 2)
    )
    leaders = top_two.groupBy("race_id", "lap").agg(
        F.min_by("driver_index", "place").alias("driver_index"),
        F.when(F.count("*") == 2, F.max("ticks") - F.min("ticks")).alias("lead"),
    )
    spells = (
        leaders.repartition("race_id")
        .withColumn("run", _consecutive_laps_group_id(DRIVE_KEY))
        .groupBy(*DRIVE_KEY, "run")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            ticks_to_seconds(F.max("lead")).alias("largest_lead"),
        )
    )
    spell_no = F.row_number().over(Window.partitionBy("race_id").orderBy("first_lap"))
    return spells.select(
        "race_id",
        spell_no.alias("spell_no"),
        "driver_index",
        "first_lap",
        "last_lap",
        "largest_lead",
    )


def find_close_battles(
    checkpoints: DataFrame,
    races: DataFrame,
    max_gap_ticks: int = BATTLE_GAP_TICKS,
    min_laps: int = BATTLE_LAPS,
) -> DataFrame:
    """Find streaks of at least ``min_laps`` laps that a car ended within ``max_gap_ticks`` of the same car ahead.

    ``got_past`` indicates whether the chaser was ahead at the end of the following lap.
    """
    order_columns = ["ticks", "driver_index"]
    laps_with_car_ahead = with_running_aggregates(
        _get_lap_end_times(checkpoints, races),
        ["race_id", "lap"],
        order_columns,
        value_slice("ticks"),
        ahead=max_before(F.struct(*order_columns, "next_ticks")),
    )
    battle_key = ["race_id", "chaser", "defender"]
    close_laps = laps_with_car_ahead.select(
        "race_id",
        F.col("driver_index").alias("chaser"),
        F.col("ahead.driver_index").alias("defender"),
        "lap",
        (F.col("ticks") - F.col("ahead.ticks")).alias("gap"),
        (F.col("next_ticks") < F.col("ahead.next_ticks")).alias("ahead_next_lap"),
    ).filter(F.col("gap") <= max_gap_ticks)
    return (
        close_laps.withColumn("run", _consecutive_laps_group_id(battle_key))
        .groupBy(*battle_key, "run")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            ticks_to_seconds(F.avg("gap")).alias("mean_gap"),
            F.max_by("ahead_next_lap", "lap").alias("got_past"),
        )
        .filter(F.col("last_lap") - F.col("first_lap") + 1 >= min_laps)
        .drop("run")
    )


def lead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaders of each race and the lap ranges they led."""
    return find_lead_spells(*read_tables(spark, data_dir, "checkpoint_times", "races"))


def close_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return battles in which two cars stayed within one second for at least three consecutive laps."""
    return find_close_battles(
        *read_tables(spark, data_dir, "checkpoint_times", "races")
    )
