"""Lap, leg and sector spans, each measured between two checkpoint passes.

Each pass is exploded into a row for the span it starts and a row for the span it ends, and one aggregation
pairs the two endpoints. This takes a single shuffle with map-side partial aggregation. The aggregation also
deduplicates rows, and no task has to collect a whole race or driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.sources.tables import DRIVE_KEY


def filter_timed_passes(checkpoints: DataFrame) -> DataFrame:
    """Return the checkpoint passes that have a recorded time."""
    return checkpoints.filter(F.col("cp_ticks").isNotNull())


def deduplicate_passes(checkpoints: DataFrame, *other_columns: str) -> DataFrame:
    """Return distinct timed passes. Call before any join, so duplicates are dropped map-side and not shuffled."""
    return (
        filter_timed_passes(checkpoints)
        .select(*DRIVE_KEY, "lap", "cp", "cp_ticks", *other_columns)
        .distinct()
    )


def filter_line_crossings(checkpoints: DataFrame) -> DataFrame:
    """Return timed passes of the start/finish line. Each crossing starts one lap and ends the previous one."""
    return filter_timed_passes(checkpoints).filter(F.col("cp") == 0)


def _build_spans_to_next(
    passes: DataFrame, group_keys: Sequence[str], index_col: str
) -> DataFrame:
    """Build a span from each pass to the one with the next ``index_col`` value. A missing endpoint yields nulls."""
    is_start = F.col("opens")
    endpoints = passes.withColumn("opens", F.explode(F.lit([True, False])))
    spans = endpoints.groupBy(
        *group_keys, (F.col(index_col) - (~is_start).cast("int")).alias(index_col)
    ).agg(
        F.max(F.when(is_start, F.col("cp_ticks"))).alias("open_ticks"),
        F.max(F.when(~is_start, F.col("cp_ticks"))).alias("close_ticks"),
        F.max(F.when(is_start, F.col("lap_c_flag"))).alias("c_flag"),
        F.max("sent_at").alias("known_at"),
    )
    return spans.withColumn("ticks", F.col("close_ticks") - F.col("open_ticks"))


def build_lap_spans(checkpoints: DataFrame) -> DataFrame:
    """Return ``open_ticks``, ``close_ticks`` and the duration in ``ticks`` for each lap with at least one crossing.

    ``c_flag`` holds the lap's own flags, and ``known_at`` is the latest ``sent_at`` of its crossings.
    """
    return _build_spans_to_next(filter_line_crossings(checkpoints), DRIVE_KEY, "lap")


def get_timed_laps(checkpoints: DataFrame) -> DataFrame:
    """Return laps with both crossings and a positive duration. A missing crossing drops only its two adjacent laps."""
    return build_lap_spans(checkpoints).filter(F.col("ticks") > 0)


def flying_laps(checkpoints: DataFrame) -> DataFrame:
    """Return timed laps suitable for pace comparison, excluding standing starts and laps with unknown flags."""
    return get_timed_laps(checkpoints).filter(
        (F.col("lap") > 1) & F.col("c_flag").isNotNull()
    )


def compute_leg_times(checkpoints: DataFrame) -> DataFrame:
    """Compute the ``ticks`` from checkpoint ``cp`` to the next one in the same lap, without filtering on duration.

    Passes are aggregated into one row per lap, so each is shuffled once and no task holds per-leg state.
    """
    laps = filter_timed_passes(checkpoints).groupBy(*DRIVE_KEY, "lap")
    laps = laps.agg(
        F.sort_array(F.collect_set(F.struct("cp", "cp_ticks")), asc=False).alias(
            "passes"
        )
    )

    def is_latest(cp_pass: Column, index: Column) -> Column:
        return ~F.get("passes", index - 1)["cp"].eqNullSafe(cp_pass["cp"])

    has_unique_cps = F.size(F.array_distinct("passes.cp")) == F.size("passes")
    laps = laps.withColumn(
        "passes",
        F.when(has_unique_cps, F.col("passes")).otherwise(
            F.filter("passes", is_latest)
        ),
    )
    passes = laps.select("*", F.posexplode_outer("passes").alias("at", "start"))
    start = F.col("start")
    end = F.get("passes", F.col("at") - 1)
    ticks = (end["cp_ticks"] - start["cp_ticks"]).alias("ticks")
    return passes.filter(end["cp"] - 1 == start["cp"]).select(
        *DRIVE_KEY, "lap", "start.cp", ticks
    )


def compute_sector_times(
    checkpoints: DataFrame, races: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Compute the ``ticks`` of each sector driven, with ``track_id``. The last sector ends at the next line crossing.

    Passes are first aggregated into one array per lap, bounded by the track's checkpoint count, so the
    track layout is joined once per lap.
    """

    def get_ticks_at(cp: Column) -> Column:
        return F.array_max(
            F.filter("passes", lambda cp_pass: cp_pass["cp"] == cp)["cp_ticks"]
        )

    is_lap_end = F.col("closes")
    lap_end_flags = F.when(F.col("cp") == 0, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    laps = (
        filter_timed_passes(checkpoints)
        .withColumn("closes", F.explode(lap_end_flags))
        .groupBy(*DRIVE_KEY, (F.col("lap") - is_lap_end.cast("int")).alias("lap"))
        .agg(
            F.collect_set(F.when(~is_lap_end, F.struct("cp", "cp_ticks"))).alias(
                "passes"
            ),
            F.max(F.when(is_lap_end, F.col("cp_ticks"))).alias("close_ticks"),
        )
    )
    starts = F.col("sector_to_checkpoint")
    layouts = races.join(tracks, "track_id").select("race_id", "track_id", starts)
    next_sector = F.col("sector") + 1
    end = F.when(
        next_sector < F.array_size(starts), get_ticks_at(starts[next_sector])
    ).otherwise(F.col("close_ticks"))
    ticks = end - get_ticks_at(F.col("first_cp"))
    return (
        laps.join(layouts, "race_id")
        .select("*", F.posexplode(starts).alias("sector", "first_cp"))
        .select(*DRIVE_KEY, "lap", "sector", "track_id", ticks.alias("ticks"))
        .filter(F.col("ticks") > 0)
    )
