"""Break down each driver's time loss to the race winner by cause."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.car import had_collision
from pitwall.functions.clock import ticks_to_seconds
from pitwall.plans.strategy.laps import build_competitive_laps
from pitwall.session import materialize
from pitwall.sources.tables import DRIVE_KEY, read_tables

LOSS_CAUSES = ["start", "pit", "collision", "pace"]


def attribute_time_losses(
    car_events: DataFrame, checkpoints: DataFrame, races: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Sum the seconds lost to the winner by cause, per race and driver, over the laps that both completed.

    Each lap is attributed entirely to the first cause that applies to either car: pit stop, start, collision, pace.
    """
    collisions = (
        checkpoints.filter(had_collision("lap_c_flag"))
        .groupBy(*DRIVE_KEY)
        .agg(F.collect_set("lap").alias("hit_laps"))
    )
    lap_struct = F.struct(
        "driver_index",
        "lap_ticks",
        (F.col("is_inlap") | F.col("is_outlap")).alias("pitted"),
        F.coalesce(F.array_contains("hit_laps", F.col("lap")), F.lit(False)).alias(
            "hit"
        ),
    )
    laps = (
        build_competitive_laps(car_events, races)
        .join(collisions, DRIVE_KEY, "left")
        .select(*DRIVE_KEY, "lap", lap_struct.alias("own"))
    )
    laps = materialize(laps, "described-laps")
    winners = ranking.groupBy("race_id").agg(
        F.min(F.struct("entry_index", "driver_index")).alias("entry")
    )
    winner_laps = laps.join(winners.select("race_id", "entry.driver_index"), DRIVE_KEY)

    def either_has_flag(flag: str) -> Column:
        return F.col("own")[flag] | F.col("best")[flag]

    cause = (
        F.when(either_has_flag("pitted"), "pit")
        .when(F.col("lap") == 1, "start")
        .when(either_has_flag("hit"), "collision")
    )
    loss_ticks = F.col("own.lap_ticks") - F.col("best.lap_ticks")
    losses = {
        name: F.when(cause.otherwise("pace") == name, loss_ticks).otherwise(0)
        for name in LOSS_CAUSES
    } | {"total": loss_ticks}
    loss_aggs = [
        ticks_to_seconds(F.sum(ticks)).alias(f"{name}_loss")
        for name, ticks in losses.items()
    ]
    return (
        laps.join(
            winner_laps.select("race_id", "lap", F.col("own").alias("best")),
            ["race_id", "lap"],
        )
        .filter(F.col("driver_index") != F.col("best.driver_index"))
        .groupBy(*DRIVE_KEY, F.col("best.driver_index").alias("winner"))
        .agg(F.count("*").alias("shared_laps"), *loss_aggs)
    )


def explain_race_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's gap to the winner, split into start, pit, collision and pace losses."""
    return attribute_time_losses(
        *read_tables(
            spark,
            data_dir,
            "car_events",
            "checkpoint_times",
            "races",
            "ranking_entries",
        )
    )
