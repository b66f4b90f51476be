"""Detect overtakes without comparing every pair of cars.

Each (lap, checkpoint) pair in a race is assigned a sequential step number. An overtake is an inversion in
the order of two cars between consecutive steps. Missing times are interpolated and a new tie counts as a
position swap, so gaps and ties cannot cause an overtake to be missed. A swap that depends on an interpolated
time or a tie is only a candidate, and is verified against the two cars' measured times.

Each drive is packed into a single row, whose size scales with race length rather than the number of cars.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.car import PIT_IN
from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.pairs import find_inversions
from pitwall.operators.races import filter_to_competitive_races
from pitwall.operators.spans import filter_timed_passes
from pitwall.session import materialize, limit_task_size
from pitwall.sources.tables import DRIVE_KEY, read_tables

PAIR_KEY = ["race_id", "passer", "passed"]
OVERTAKE_COLUMNS = [*PAIR_KEY, "step", "passer_ticks", "passed_ticks", "passed_before"]

# Rough estimate used to size tasks without an extra scan of the checkpoint passes.
PASSES_PER_RACE = 1000


def collect_passes_by_drive(checkpoints: DataFrame, races: DataFrame) -> DataFrame:
    """Materialize each competitive drive's distinct timed ``passes`` as one row. This is the only scan of ``checkpoints``."""
    drives = (
        filter_timed_passes(checkpoints)
        .groupBy(*DRIVE_KEY)
        .agg(F.collect_set(F.struct("lap", "cp", "cp_ticks")).alias("passes"))
    )
    with limit_task_size(races, PASSES_PER_RACE):
        return materialize(filter_to_competitive_races(drives, races), "racing-drives")


def find_overtakes(drives: DataFrame, car_events: DataFrame) -> DataFrame:
    """Return one row each time a car is ahead of another that led it at their last measured, untied checkpoint.

    ``drives`` is the output of :func:`collect_passes_by_drive`. Cars are compared on the same lap, so lapping does
    not count as an overtake. ``during_stop`` is true if the passed car entered its pit box between the two checkpoints.
    """
    step_grids = materialize(_build_step_grids(drives), "courses")
    traces = materialize(_build_drive_traces(drives, step_grids), "traces")
    swaps = materialize(_find_position_swaps(traces), "changes-of-place")
    candidate_pairs = swaps.filter(~F.col("certain")).select(*PAIR_KEY).distinct()
    confirmed_overtakes = (
        swaps.filter("certain")
        .select(*OVERTAKE_COLUMNS)
        .union(_resolve_multi_step_overtakes(candidate_pairs, traces))
    )

    pit_stops = (
        car_events.filter(F.col("event_type") == PIT_IN)
        .groupBy("race_id", F.col("driver_index").alias("passed"))
        .agg(F.collect_set("event_ticks").alias("stops"))
    )
    is_during_stop = F.exists(
        "stops",
        lambda ticks: (ticks > F.col("passed_before"))
        & (ticks <= F.col("passed_ticks")),
    )
    step = F.col("step")
    steps_per_lap = F.array_size("cps")
    return (
        confirmed_overtakes.join(pit_stops, ["race_id", "passed"], "left")
        .join(step_grids, "race_id")
        .select(
            *PAIR_KEY,
            F.get("laps", F.floor(step / steps_per_lap).cast("int")).alias("lap"),
            F.get("cps", step % steps_per_lap).alias("cp"),
            ticks_to_seconds(F.col("passed_ticks") - F.col("passer_ticks")).alias(
                "margin"
            ),
            F.coalesce(is_during_stop, F.lit(False)).alias("during_stop"),
        )
    )


def _build_step_grids(drives: DataFrame) -> DataFrame:
    """Return each race's sorted distinct ``laps`` and ``cps``. Steps are zero-based indexes into their cross product."""

    def collect_sorted_distinct(field: str) -> Column:
        per_drive = F.sort_array(F.array_distinct(F.col("passes")[field]))
        return F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(per_drive)))
        ).alias(f"{field}s")

    return drives.groupBy("race_id").agg(
        collect_sorted_distinct("lap"), collect_sorted_distinct("cp")
    )


def _build_drive_traces(drives: DataFrame, step_grids: DataFrame) -> DataFrame:
    """Return each drive's ``passes`` as a sorted array of (``step``, ``ticks``) structs."""

    def to_step_struct(cp_pass: Column) -> Column:
        lap_offset = F.array_position("laps", cp_pass["lap"]) - 1
        cp_offset = F.array_position("cps", cp_pass["cp"]) - 1
        step = lap_offset * F.array_size("cps") + cp_offset
        return F.struct(
            step.cast("int").alias("step"), cp_pass["cp_ticks"].alias("ticks")
        )

    return drives.join(step_grids, "race_id").select(
        *DRIVE_KEY, F.sort_array(F.transform("passes", to_step_struct)).alias("passes")
    )


def _compute_step_times(traces: DataFrame) -> DataFrame:
    """Return each car's time ``before`` and ``after`` every step in its trace. ``measured`` is false if either is interpolated."""
    start, end = F.col("start"), F.col("end")
    step_count = end["step"] - start["step"]

    def interpolate_ticks(step: Column) -> Column:
        scaled_elapsed = (end["ticks"] - start["ticks"]) * (step - start["step"])
        return start["ticks"] + F.call_function("div", scaled_elapsed, step_count)

    segments = F.transform(
        "passes",
        lambda cp_pass, i: F.struct(
            F.get("passes", i - 1).alias("start"), cp_pass.alias("end")
        ),
    )
    return (
        traces.select(*DRIVE_KEY, F.inline(segments))
        .withColumn("step", F.explode(F.sequence(start["step"] + 1, end["step"])))
        .select(
            *DRIVE_KEY,
            "step",
            interpolate_ticks(F.col("step") - 1).alias("before"),
            interpolate_ticks(F.col("step")).alias("after"),
            (step_count == 1).alias("measured"),
        )
    )


def _find_position_swaps(traces: DataFrame) -> DataFrame:
    # Tie-breaking: cars tied before the step keep their order, and cars that become tied count as a swap.
    swaps = find_inversions(
        _compute_step_times(traces),
        ["race_id", "step"],
        before=[F.asc("before"), F.asc("after"), F.asc("driver_index")],
        after=[F.asc("after"), F.desc("before"), F.asc("driver_index")],
    )
    passer, passed = F.col("riser"), F.col("faller")
    return swaps.select(
        "race_id",
        passer["driver_index"].alias("passer"),
        passed["driver_index"].alias("passed"),
        "step",
        passer["after"].alias("passer_ticks"),
        passed["after"].alias("passed_ticks"),
        passed["before"].alias("passed_before"),
        (
            passer["measured"]
            & passed["measured"]
            & (passer["after"] < passed["after"])
        ).alias("certain"),
    )


def _resolve_multi_step_overtakes(
    candidate_pairs: DataFrame, traces: DataFrame
) -> DataFrame:
    """Return the candidate pairs' overtakes that span multiple steps. Single-step overtakes are already confirmed."""

    def pad_missing_steps(cp_pass: Column, index: Column) -> Column:
        missing_steps = cp_pass["step"] - F.coalesce(
            F.get("passes", index - 1)["step"] + 1, F.lit(0)
        )
        return F.array_append(
            F.array_repeat(F.lit(None).cast("bigint"), missing_steps), cp_pass["ticks"]
        )

    def zip_pair_times(ticks: Column, step: Column) -> Column:
        return F.struct(
            step.alias("step"),
            ticks.alias("passer"),
            F.get("passed_times", step).alias("passed"),
        )

    def detect_overtake(current: Column, index: Column) -> Column:
        previous = F.get("told_apart", index - 1)
        is_swap = (previous["passer"] > previous["passed"]) & (
            current["passer"] < current["passed"]
        )
        return F.when(
            is_swap & (previous["step"] < current["step"] - 1),
            current.withField("passed_before", previous["passed"]),
        )

    times_by_step = traces.select(
        *DRIVE_KEY, F.flatten(F.transform("passes", pad_missing_steps))
    )
    for role in ["passer", "passed"]:
        candidate_pairs = candidate_pairs.join(
            times_by_step.toDF("race_id", role, f"{role}_times"), ["race_id", role]
        )
    untied_steps = F.filter(
        F.transform("passer_times", zip_pair_times),
        lambda times: times["passer"] != times["passed"],
    )
    comparisons = candidate_pairs.select(*PAIR_KEY, untied_steps.alias("told_apart"))
    return comparisons.select(
        *PAIR_KEY, F.inline(F.array_compact(F.transform("told_apart", detect_overtake)))
    ).toDF(*OVERTAKE_COLUMNS)


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all overtakes in competitive races."""
    checkpoints, races, car_events = read_tables(
        spark, data_dir, "checkpoint_times", "races", "car_events"
    )
    return find_overtakes(collect_passes_by_drive(checkpoints, races), car_events)
