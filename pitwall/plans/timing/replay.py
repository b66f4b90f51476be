"""Resample all cars in a race onto a common one-second timeline for replays and charts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import TICKS_PER_SECOND, ticks_to_seconds
from pitwall.operators.joins import join_summary
from pitwall.operators.races import get_track_layouts
from pitwall.plans.timing.passing import collect_passes_by_drive
from pitwall.session import materialize_with_metrics, estimate_task_count
from pitwall.sources.tables import DRIVE_KEY, read_tables

# Long races are split into 4,096-second periods that can be processed in parallel.
PERIOD_BITS = 12


def _ceil_seconds(ticks: Column) -> Column:
    return F.ceil(ticks_to_seconds(ticks))


def _split_into_periods(drives: DataFrame) -> DataFrame:
    """Return one row per drive and period (seconds ``opens`` to ``closes``), with the passes in or adjacent to the period."""

    def is_needed_for_period(_: Column, index: Column) -> Column:
        prev_second, next_second = (
            _ceil_seconds(F.get("passes", index + offset)["cp_ticks"])
            for offset in [-1, 1]
        )
        return F.coalesce(
            (prev_second <= F.col("closes")) & (next_second > F.col("opens")),
            F.lit(True),
        )

    first_period, last_period = (
        F.shiftright(bound, PERIOD_BITS)
        for bound in [_ceil_seconds(F.col("passes")[0]["cp_ticks"]), "last_second"]
    )
    period_start = F.shiftleft("period", PERIOD_BITS)
    return (
        drives.withColumn("period", F.explode(F.sequence(first_period, last_period)))
        .withColumns(
            {
                "opens": period_start,
                "closes": F.least(period_start + (1 << PERIOD_BITS) - 1, "last_second"),
            }
        )
        .withColumn(
            "passes",
            F.when(first_period == last_period, F.col("passes")).otherwise(
                F.filter("passes", is_needed_for_period)
            ),
        )
        .select(*DRIVE_KEY, "cps_per_lap", "opens", "closes", "passes")
    )


def replay_races(
    checkpoints: DataFrame, races: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return each car's ``distance`` in laps and its position at every whole second of a competitive race.

    Distance is linearly interpolated between passes. After a car's last pass, ``running`` is false and its distance
    is forward-filled until the race ends. Cars are ranked by the last checkpoint passed, then by who passed it first.

    Each pass explodes into many per-second rows, so drives are repartitioned before the explode. The partition count
    is based on the expected output size, and each task ranks its own partition in memory.
    """
    spark = checkpoints.sparkSession
    drives = collect_passes_by_drive(checkpoints, races)
    ticks = F.col("passes.cp_ticks")
    last_second = _ceil_seconds(F.max(F.array_max(ticks)))
    first_seconds_sum = F.sum(_ceil_seconds(F.array_min(ticks)))
    output_row_count = (last_second + 1) * F.count("*") - first_seconds_sum
    race_stats = drives.groupBy("race_id").agg(
        last_second.alias("last_second"), output_row_count.alias("size")
    )
    race_stats, metrics = materialize_with_metrics(
        race_stats.join(get_track_layouts(races, tracks), "race_id"),
        "ends",
        size=F.sum("size"),
    )
    num_partitions = max(
        estimate_task_count(spark, metrics["size"] or 0),
        spark.sparkContext.defaultParallelism,
    )

    sorted_passes = F.sort_array(
        F.arrays_zip("passes.cp_ticks", "passes.lap", "passes.cp")
    )
    from_pass, to_pass = F.col("at"), F.col("to")
    start_second = F.greatest(_ceil_seconds(from_pass["cp_ticks"]), "opens")
    end_second = F.least(_ceil_seconds(to_pass["cp_ticks"]) - 1, "closes")

    def distance_at(cp_pass: Column) -> Column:
        return cp_pass["lap"] - 1 + cp_pass["cp"] / F.col("cps_per_lap")

    elapsed_fraction = (
        F.col("race_second") * TICKS_PER_SECOND - from_pass["cp_ticks"]
    ) / (to_pass["cp_ticks"] - from_pass["cp_ticks"])
    position_window = Window.partitionBy("race_id", "opens", "race_second").orderBy(
        F.desc("lap"), F.desc("cp"), "cp_ticks"
    )
    return (
        _split_into_periods(
            join_summary(
                drives.withColumn("passes", sorted_passes), race_stats, ["race_id"]
            )
        )
        .repartition(num_partitions, "race_id", "opens")
        .select("*", F.posexplode("passes").alias("number", "at"))
        .withColumn("to", F.get("passes", F.col("number") + 1))
        .withColumn(
            "race_second",
            F.explode(
                F.when(start_second <= end_second, F.sequence(start_second, end_second))
            ),
        )
        .select(
            *DRIVE_KEY,
            "opens",
            "race_second",
            "at.*",
            (
                distance_at(from_pass)
                + F.coalesce(
                    (distance_at(to_pass) - distance_at(from_pass)) * elapsed_fraction,
                    F.lit(0.0),
                )
            ).alias("distance"),
            to_pass.isNotNull().alias("running"),
        )
        .withColumn("position", F.dense_rank().over(position_window))
        .drop("opens", "cp_ticks")
    )


def race_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second distance and position for every car in every competitive race."""
    return replay_races(
        *read_tables(spark, data_dir, "checkpoint_times", "races", "tracks")
    )
