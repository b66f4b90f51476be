"""Leaderboards, lap record history and theoretical best laps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import epoch_hour, ticks_to_timestamp, ticks_to_seconds
from pitwall.operators.joins import join_summary
from pitwall.operators.ordered import (
    min_before,
    with_dense_rank,
    with_running_aggregates,
)
from pitwall.operators.races import with_steam_id
from pitwall.operators.spans import compute_sector_times, get_timed_laps
from pitwall.session import materialize
from pitwall.sources.tables import DRIVE_KEY, read_tables


def _with_track_and_timestamp(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Add ``track_id`` and ``set_at``, the timestamp at which the lap ended."""
    enriched_laps = laps.join(
        races.select("race_id", "track_id", "utc_start_time"), "race_id"
    )
    return enriched_laps.withColumn(
        "set_at", ticks_to_timestamp("utc_start_time", "close_ticks")
    )


def rank_best_laps(
    checkpoints: DataFrame, races: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Dense-rank each player's fastest lap per track. If a player has tied laps, the earliest is kept."""
    drive_bests = (
        get_timed_laps(checkpoints)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.min(F.struct("ticks", "close_ticks", "lap", "c_flag")).alias("best"),
            F.count("*").alias("laps"),
        )
        .select(*DRIVE_KEY, "best.*", "laps")
    )
    player_bests = (
        _with_track_and_timestamp(with_steam_id(drive_bests, entrants), races)
        .groupBy("track_id", "steam_id")
        .agg(
            F.min(F.struct("ticks", "set_at", *DRIVE_KEY, "lap", "c_flag")).alias(
                "best"
            ),
            F.sum("laps").alias("lap_count"),
        )
        .select("track_id", "steam_id", "best.*", "lap_count")
    )
    return with_dense_rank(
        materialize(player_bests, "best-laps"), ["track_id"], "ticks"
    ).select(
        "track_id",
        "steam_id",
        F.col("dense_rank").cast("int").alias("position"),
        ticks_to_seconds("ticks").alias("best_lap"),
        ticks_to_seconds(F.col("ticks") - F.col("lowest")).alias("gap"),
        "c_flag",
        "race_id",
        "set_at",
        "lap_count",
    )


def build_record_history(
    checkpoints: DataFrame, races: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Return every lap that was faster than all earlier laps on its track, and when that record was broken."""
    order_cols = ["set_at", "ticks", *DRIVE_KEY, "lap"]
    laps = _with_track_and_timestamp(get_timed_laps(checkpoints), races).select(
        "track_id", *order_cols
    )
    laps_with_prior_best = with_running_aggregates(
        laps,
        ["track_id"],
        order_cols,
        epoch_hour("set_at"),
        standing=min_before("ticks"),
    )
    records = laps_with_prior_best.filter(
        F.col("standing").isNull() | (F.col("ticks") < F.col("standing"))
    )

    # Each record is at least one tick faster than the previous one, which keeps the per-track window partitions small.
    record_window = Window.partitionBy("track_id").orderBy(F.desc("ticks"))
    return records.join(
        entrants.select(*DRIVE_KEY, "steam_id"), DRIVE_KEY, "left"
    ).select(
        "track_id",
        F.row_number().over(record_window).alias("record_no"),
        *DRIVE_KEY,
        "lap",
        "steam_id",
        ticks_to_seconds("ticks").alias("lap_time"),
        ticks_to_seconds(F.col("standing") - F.col("ticks")).alias("improvement"),
        "set_at",
        F.lead("set_at").over(record_window).alias("broken_at"),
    )


def build_ideal_laps(
    checkpoints: DataFrame, races: DataFrame, tracks: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Sum each player's best sector times per track, and find the sector with the largest gap to the track best."""
    sector_times = compute_sector_times(checkpoints, races, tracks)
    min_ticks = F.min("ticks").alias("ticks")
    drive_bests = sector_times.groupBy(*DRIVE_KEY, "track_id", "sector").agg(min_ticks)
    player_bests = (
        with_steam_id(drive_bests, entrants)
        .groupBy("track_id", "steam_id", "sector")
        .agg(min_ticks)
    )
    track_bests = player_bests.groupBy("track_id", "sector").agg(
        F.min("ticks").alias("overall")
    )
    time_loss = F.col("ticks") - F.col("overall")
    laps = (
        join_summary(player_bests, track_bests, ["track_id", "sector"])
        .groupBy("track_id", "steam_id")
        .agg(
            F.count("*").cast("int").alias("sectors"),
            ticks_to_seconds(F.sum("ticks")).alias("ideal_lap"),
            ticks_to_seconds(F.sum("overall")).alias("track_ideal_lap"),
            F.min_by("sector", F.struct(-time_loss, "sector")).alias("weakest_sector"),
            ticks_to_seconds(F.max(time_loss)).alias("weakest_loss"),
        )
    )
    sector_counts = tracks.select(
        "track_id", F.array_size("sector_to_checkpoint").alias("sectors")
    )
    return laps.join(sector_counts, ["track_id", "sectors"], "left_semi").drop(
        "sectors"
    )


def track_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time leaderboard for each track."""
    return rank_best_laps(
        *read_tables(spark, data_dir, "checkpoint_times", "races", "race_entrants")
    )


def track_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap record history for each track."""
    return build_record_history(
        *read_tables(spark, data_dir, "checkpoint_times", "races", "race_entrants")
    )


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's theoretical best lap and weakest sector on each track."""
    return build_ideal_laps(
        *read_tables(
            spark, data_dir, "checkpoint_times", "races", "tracks", "race_entrants"
        )
    )
