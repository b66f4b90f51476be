"""Infer the location and other car of each collision. The game only provides a flag per car and lap.

The location is the segment between two checkpoints on which the car lost the most time. Every nearby car that
also had a collision in its current lap, regardless of lap number, is scored as a candidate. Cars are joined on
short time buckets, so only those that were close together are paired.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import had_collision, is_pit_event
from pitwall.functions.clock import TICKS_PER_SECOND, ticks_to_seconds
from pitwall.operators.joins import join_summary
from pitwall.operators.ordered import exact_median
from pitwall.operators.races import filter_to_competitive_races
from pitwall.operators.spans import deduplicate_passes
from pitwall.plans.strategy.laps import build_feed_laps
from pitwall.session import (
    materialize,
    materialize_bucketed,
    get_shuffle_partitions,
    limit_task_size,
    temporary_defaults,
)
from pitwall.sources.tables import DRIVE_KEY, read_tables

LAP_KEY = [*DRIVE_KEY, "lap"]

# Cars further apart than this at both ends of a segment are assumed not to have made contact on it.
CONTACT_WINDOW_TICKS = 3 * TICKS_PER_SECOND // 2

# Smaller time losses are noise, in which case an untimed segment is the more likely impact location.
TIMING_NOISE_TICKS = TICKS_PER_SECOND // 10

# Candidate score weights, which sum to 1. Scores are only used for ranking and are not probabilities.
CLOSENESS_WEIGHT = 0.4
SAME_LOCATION_WEIGHT = 0.45
BOTH_DAMAGED_WEIGHT = 0.15

# Lets joins on race_id plus other keys reuse a partitioning on race_id alone.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def compute_segment_times(passes: DataFrame, car_events: DataFrame) -> DataFrame:
    """Return one row per pass, with the ``ticks`` to the car's next timed pass at ``exit_cp`` and the lap's ``damage``.

    ``ticks`` is null if the next pass is missing or not in the expected lap, or if the car made a pit stop in between.
    """
    # A gain in hit points means the car was repaired in a pit stop whose events are missing, so its damage is unknown.
    hit_points_lost = (F.col("hit_points_start") - F.col("hit_points_end")).alias(
        "damage"
    )
    lap_damage = (
        build_feed_laps(car_events)
        .select(*LAP_KEY, hit_points_lost)
        .filter(F.col("damage") >= 0)
    )
    damage_maps = lap_damage.groupBy(*DRIVE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("lap", "damage"))).alias("damage")
    )
    pit_times = (
        car_events.filter(is_pit_event("event_type"))
        .groupBy(*DRIVE_KEY)
        .agg(F.collect_set("event_ticks").alias("pits"))
    )

    drive_window = Window.partitionBy(*DRIVE_KEY).orderBy("lap", "cp")
    next_pass = F.col("to")
    has_pit_stop = F.coalesce(
        F.exists("pits", lambda t: t.between(F.col("cp_ticks"), next_pass["cp_ticks"])),
        F.lit(False),
    )
    is_within_lap = next_pass["lap"] == F.col("lap") + (next_pass["cp"] == 0).cast(
        "int"
    )
    return (
        passes.withColumn(
            "to", F.lead(F.struct("lap", "cp", "cp_ticks")).over(drive_window)
        )
        .join(damage_maps, DRIVE_KEY, "left")
        .join(pit_times, DRIVE_KEY, "left")
        .select(
            *passes.columns,
            next_pass["cp"].alias("exit_cp"),
            next_pass["cp_ticks"].alias("exit_ticks"),
            F.when(
                is_within_lap & ~has_pit_stop, next_pass["cp_ticks"] - F.col("cp_ticks")
            ).alias("ticks"),
            F.try_element_at("damage", "lap").alias("damage"),
        )
    )


def locate_impacts(segments: DataFrame) -> DataFrame:
    """Return the segments of laps with a collision flag or damage, marking each lap's worst as ``is_impact``.

    Segments are ranked by time ``lost`` against the field's median for the segment, scaled to the car's pace that lap.
    """
    segment_key = ["race_id", "cp", "exit_cp"]
    medians = exact_median(
        segments.filter(F.col("ticks").isNotNull()), segment_key, "ticks"
    )
    baselines = medians.select(*segment_key, F.col("median").alias("norm"))
    collision_lap_segments = segments.filter(
        had_collision("lap_c_flag") | (F.col("damage") > 0)
    )
    pace_ratio = F.median(F.try_divide("ticks", "norm")).over(
        Window.partitionBy(*LAP_KEY)
    )
    time_lost_window = Window.partitionBy(*LAP_KEY).orderBy(
        F.coalesce("lost", F.lit(TIMING_NOISE_TICKS)).desc(), "cp"
    )
    return (
        join_summary(collision_lap_segments, baselines, segment_key, "left")
        .withColumn("lost", F.col("ticks") - pace_ratio * F.col("norm"))
        .withColumn("is_impact", F.row_number().over(time_lost_window) == 1)
    )


def find_contact_candidates(segments: DataFrame) -> DataFrame:
    """For each impact, return the highest-scoring car within the contact window at the segment's entry or exit."""
    endpoint_ticks = F.array_compact(F.array("cp_ticks", "exit_ticks"))
    endpoints = segments.select("*", F.posexplode(endpoint_ticks).alias("gate", "at"))
    endpoints = endpoints.withColumn(
        "slot", F.floor(F.col("at") / CONTACT_WINDOW_TICKS)
    )
    join_keys = ["race_id", "cp", "gate", "slot"]
    cars = endpoints.select(
        *join_keys,
        F.struct("driver_index", "lap", "at", "is_impact", "lost", "damage").alias(
            "car"
        ),
    )
    adjacent_buckets = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    candidate_pairs = (
        endpoints.filter("is_impact")
        .withColumn("slot", adjacent_buckets)
        .join(cars, join_keys, "left")
    )

    car = F.col("car")
    gap = F.abs(car["at"] - F.col("at"))
    both_damaged = F.coalesce((F.col("damage") > 0) & (car["damage"] > 0), F.lit(False))
    score = (
        CLOSENESS_WEIGHT * (1 - gap / CONTACT_WINDOW_TICKS)
        + SAME_LOCATION_WEIGHT * car["is_impact"].cast("int")
        + BOTH_DAMAGED_WEIGHT * both_damaged.cast("int")
    )
    is_candidate = (gap <= CONTACT_WINDOW_TICKS) & (
        car["driver_index"] != F.col("driver_index")
    )
    best_candidate = F.max(
        F.when(is_candidate, F.struct(score.alias("score"), gap.alias("gap"), car))
    ).alias("suspect")
    matches = materialize(
        candidate_pairs.groupBy(*LAP_KEY, "cp", "cp_ticks", "lost", "damage").agg(
            best_candidate
        ),
        "accusations",
    )

    other_car = F.col("suspect.car")
    own_lap = F.struct("driver_index", "lap")
    other_lap = other_car.dropFields("at", "is_impact", "lost", "damage")
    reverse_matches = matches.select(
        "race_id", "cp", own_lap.alias("accused"), other_lap.alias("accuses")
    )
    impacts = matches.withColumn("accused", other_lap).join(
        reverse_matches, ["race_id", "cp", "accused"], "left"
    )
    verdict = (
        F.when(other_car.isNull(), "solo")
        .when(F.col("accuses") == own_lap, "mutual")
        .otherwise("possible")
    )
    return impacts.select(
        *LAP_KEY,
        "cp",
        ticks_to_seconds("cp_ticks").alias("cp_time"),
        ticks_to_seconds("lost").alias("time_lost"),
        F.col("damage").alias("hit_points_lost"),
        verdict.alias("verdict"),
        other_car["driver_index"].alias("other_driver_index"),
        other_car["lap"].alias("other_lap"),
        ticks_to_seconds("suspect.gap").alias("gap"),
        ticks_to_seconds(other_car["lost"]).alias("other_time_lost"),
        other_car["damage"].alias("other_hit_points_lost"),
        "suspect.score",
    )


def infer_contacts(
    checkpoints: DataFrame, car_events: DataFrame, races: DataFrame
) -> DataFrame:
    """Return one row per collision lap in a competitive race, with the checkpoint before the impact and the other car.

    The ``verdict`` is ``mutual`` if two cars are each other's best match on the same segment, ``possible`` if the
    other car was only nearby, and ``solo`` if there was no candidate, which suggests contact with a barrier.

    Every step operates within a single race, so the passes are partitioned by race once to avoid further shuffles.
    """
    spark = checkpoints.sparkSession
    passes = filter_to_competitive_races(
        deduplicate_passes(checkpoints, "lap_c_flag"), races
    )
    with limit_task_size(checkpoints), temporary_defaults(
        spark, COPARTITIONED_JOIN_CONF
    ):
        passes_by_race = passes.repartition(
            num_buckets := get_shuffle_partitions(spark), "race_id"
        )
        segments = materialize_bucketed(
            compute_segment_times(passes_by_race, car_events),
            "stretches",
            "race_id",
            num_buckets,
        )
        return find_contact_candidates(
            materialize_bucketed(
                locate_impacts(segments), "collision-laps", "race_id", num_buckets
            )
        )


def attribute_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely location and other car of every collision, for stewards to review."""
    return infer_contacts(
        *read_tables(spark, data_dir, "checkpoint_times", "car_events", "races")
    )
