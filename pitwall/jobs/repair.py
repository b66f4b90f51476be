"""Fill gaps in the checkpoint table and label every time with its source.

The points of a drive are numbered as steps from the start. A missing line crossing is backfilled from the car's
events. Any other gap between two known times is interpolated, weighted by the mean duration of its legs on that track.
Only the gaps and their adjacent passes are shuffled and sorted for the interpolation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import FINISHED, LAP
from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.joins import join_summary
from pitwall.operators.races import get_track_layouts
from pitwall.session import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    limit_task_size,
    estimate_task_count,
)
from pitwall.sources.tables import DRIVE_KEY, read_tables

REPAIRED_CHECKPOINTS_TABLE = "repaired_checkpoints"


def _collect_drive_passes(
    checkpoints: DataFrame, races: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return one row per drive on a known layout, with a sorted ``passes`` array of ``step`` and ``feed`` ticks."""

    def to_step_struct(cp_pass: Column) -> Column:
        step = (cp_pass["lap"].cast("long") - 1) * F.col("cps_per_lap") + cp_pass["cp"]
        is_valid_cp = cp_pass["cp"] < F.col("cps_per_lap")
        return F.when(
            is_valid_cp, F.struct(step.alias("step"), cp_pass["cp_ticks"].alias("feed"))
        )

    drives = checkpoints.filter("lap >= 1 AND cp >= 0").groupBy(*DRIVE_KEY)
    drives = drives.agg(
        F.collect_set(F.struct("lap", "cp", "cp_ticks")).alias("passes")
    )
    passes = F.sort_array(F.array_compact(F.transform("passes", to_step_struct)))
    return drives.join(get_track_layouts(races, tracks), "race_id").withColumn(
        "passes", passes
    )


def _explode_passes(drives: DataFrame) -> DataFrame:
    """Return one row per pass, with the ``previous`` and ``next`` pass of its drive."""
    passes = drives.select("*", F.posexplode("passes").alias("at", "own"))
    previous_pass, next_pass = (
        F.get("passes", F.col("at") + offset) for offset in [-1, 1]
    )
    return passes.select(
        *DRIVE_KEY,
        "track_id",
        "cps_per_lap",
        "own.*",
        previous_pass.alias("previous"),
        next_pass.alias("next"),
    )


def _has_no_adjacent_gaps() -> Column:
    """Check that a pass has a time, and that the points immediately before and after it, if any, do too."""

    def is_timed(neighbour: str, offset: int) -> Column:
        return F.isnotnull(f"{neighbour}.feed") & (
            F.col(f"{neighbour}.step") == F.col("step") + offset
        )

    no_gap_before = (F.col("step") == 0) | is_timed("previous", -1)
    no_gap_after = F.isnull("next") | is_timed("next", 1)
    return F.isnotnull("feed") & no_gap_before & no_gap_after


def _compute_leg_weights(passes: DataFrame) -> DataFrame:
    """Compute the mean measured duration per track and ``leg``. A leg is identified by its starting checkpoint."""
    leg = F.col("step") % F.col("cps_per_lap")
    leg_ticks = F.col("next.feed") - F.col("feed")
    measured_legs = passes.filter(
        (F.col("next.step") == F.col("step") + 1) & (leg_ticks > 0)
    )
    return measured_legs.groupBy("track_id", leg.alias("leg")).agg(
        F.avg(leg_ticks).alias("weight")
    )


def _step_to_lap_and_cp(step: Column) -> list[Column]:
    completed_laps = F.call_function("div", step, F.col("cps_per_lap"))
    cp = step % F.col("cps_per_lap")
    return [(completed_laps + 1).cast("int").alias("lap"), cp.cast("int").alias("cp")]


def _fill_missing_steps(
    passes: DataFrame, weights: DataFrame, car_events: DataFrame
) -> DataFrame:
    """Add the missing steps before each pass, with ``feed`` and ``event`` ticks and the preceding leg's ``weight``."""
    crossings = (
        car_events.filter(F.col("event_type").isin(LAP, FINISHED))
        .groupBy(*DRIVE_KEY, (F.col("laps").cast("long") + 1).alias("lap"))
        .agg(F.max("event_ticks").alias("logged"))
    )
    point = F.col("point")
    first_step = F.coalesce(F.col("previous.step") + 1, F.lit(0))
    points = passes.withColumn(
        "point", F.explode(F.sequence(first_step, "step"))
    ).select(
        *DRIVE_KEY,
        *_step_to_lap_and_cp(point),
        "track_id",
        F.pmod(point - 1, "cps_per_lap").alias("leg"),
        F.when(point == F.col("step"), F.col("feed")).alias("feed"),
    )
    return (
        join_summary(points, weights, ["track_id", "leg"], "left")
        .join(crossings, [*DRIVE_KEY, "lap"], "left")
        .select(
            *DRIVE_KEY,
            "lap",
            "cp",
            "feed",
            F.when(F.col("cp") == 0, F.col("logged")).alias("event"),
            "weight",
        )
    )


def repair_times(
    checkpoints: DataFrame, car_events: DataFrame, races: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return every point of each drive up to its furthest row. ``source`` is feed, event, estimated or unknown.

    If a gap contains a leg with no measured duration, all of its legs are weighted equally.
    """
    spark = checkpoints.sparkSession
    is_gap_free = _has_no_adjacent_gaps()
    with limit_task_size(checkpoints):
        passes = _explode_passes(
            materialize(
                _collect_drive_passes(checkpoints, races, tracks), "numbered-drives"
            )
        )
        gap_points = _fill_missing_steps(
            passes.filter(~is_gap_free), _compute_leg_weights(passes), car_events
        )
        points, metrics = materialize_with_metrics(
            gap_points, "gap-points", size=F.count("*")
        )
    num_partitions = max(
        estimate_task_count(spark, metrics["size"]),
        spark.sparkContext.defaultParallelism,
    )
    gap_free_df = passes.filter(is_gap_free).select(
        *DRIVE_KEY,
        *_step_to_lap_and_cp(F.col("step")),
        ticks_to_seconds("feed"),
        F.lit("feed"),
    )
    return _filled(points.repartition(num_partitions, *DRIVE_KEY)).union(gap_free_df)


def _filled(points: DataFrame) -> DataFrame:
    """Return each point's time and source, interpolating only between the nearest known points around each gap."""
    forward_window = (
        Window.partitionBy(*DRIVE_KEY)
        .orderBy("lap", "cp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    backward_window = forward_window.orderBy(F.desc("lap"), F.desc("cp"))
    known_ticks = F.coalesce("feed", "event")
    progress = F.struct(
        known_ticks.alias("ticks"),
        F.count("*").over(forward_window).alias("legs"),
        F.count_if(F.isnull("weight")).over(forward_window).alias("unweighted"),
        F.coalesce(F.sum("weight").over(forward_window), F.lit(0.0)).alias("weight"),
    )
    current, before, after = map(F.col, ["here", "before", "after"])
    nearest_known = F.last(F.when(known_ticks.isNotNull(), current), ignorenulls=True)

    def get_gap_fraction(measure: str) -> Column:
        return F.try_divide(
            current[measure] - before[measure], after[measure] - before[measure]
        )

    fraction = F.when(
        before["unweighted"] == after["unweighted"], get_gap_fraction("weight")
    ).otherwise(get_gap_fraction("legs"))
    estimated_ticks = before["ticks"] + (after["ticks"] - before["ticks"]) * fraction
    ticks_by_source = {
        "feed": F.col("feed"),
        "event": F.col("event"),
        "estimated": estimated_ticks,
    }
    source = F.coalesce(
        *(F.when(ticks.isNotNull(), name) for name, ticks in ticks_by_source.items()),
        F.lit("unknown"),
    )
    return (
        points.withColumn("here", progress)
        .withColumns(
            {
                "before": nearest_known.over(forward_window),
                "after": nearest_known.over(backward_window),
            }
        )
        .select(
            *DRIVE_KEY,
            "lap",
            "cp",
            ticks_to_seconds(F.coalesce(known_ticks, estimated_ticks)).alias("cp_time"),
            source.alias("source"),
        )
    )


def repair_checkpoint_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gap-filled checkpoint table to ``repaired_checkpoints`` and return it."""
    path = f"{output_dir or new_scratch_path(spark, 'repair')}/{REPAIRED_CHECKPOINTS_TABLE}"
    repaired_df = repair_times(
        *read_tables(
            spark, data_dir, "checkpoint_times", "car_events", "races", "tracks"
        )
    )
    repaired_df.write.parquet(path, mode="overwrite")
    return spark.read.schema(repaired_df.schema).parquet(path)
