"""Shared race filters, lookups and finishing results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_summary
from pitwall.operators.pairs import generate_pairs
from pitwall.sources.tables import DRIVE_KEY

PODIUM_PLACES = 3


def filter_competitive_races(races: DataFrame) -> DataFrame:
    """Return competitive races, which excludes hotlapping (time trial) sessions."""
    return races.filter(~F.col("hotlapping"))


def filter_finished_races(races: DataFrame) -> DataFrame:
    """Return competitive races that finished, excluding aborted races and those with an unknown state."""
    return filter_competitive_races(races).filter(F.col("finished_state") == "Finished")


def filter_to_competitive_races(df: DataFrame, races: DataFrame) -> DataFrame:
    """Keep only the rows that belong to a competitive race."""
    return df.join(filter_competitive_races(races), "race_id", "left_semi")


def with_track_id(df: DataFrame, races: DataFrame) -> DataFrame:
    """Add ``track_id``, dropping rows whose race is not in ``races``."""
    return df.join(races.select("race_id", "track_id"), "race_id")


def get_track_layouts(races: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return ``race_id, track_id, cps_per_lap`` for races whose track is known to have checkpoints."""
    checkpoint_counts = tracks.select(
        "track_id", F.array_size("checkpoint_to_sector").alias("cps_per_lap")
    )
    return races.select("race_id", "track_id").join(
        checkpoint_counts.filter("cps_per_lap > 0"), "track_id"
    )


def with_steam_id(df: DataFrame, entrants: DataFrame) -> DataFrame:
    """Add ``steam_id``, dropping rows for AI drivers and unknown drivers."""
    return df.join(
        entrants.filter(F.col("steam_id").isNotNull()).select(*DRIVE_KEY, "steam_id"),
        DRIVE_KEY,
    )


def player_results(
    races: DataFrame, entrants: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return one row per account and competitive race, with its ``place`` and the race columns.

    Two people can share an account in one race, in which case the better result is kept.
    """
    player_entries = ranking.join(
        entrants.filter(F.col("steam_id").isNotNull()), DRIVE_KEY
    )
    best_entries = player_entries.groupBy("race_id", "steam_id").agg(
        F.min(F.struct("entry_index", "driver_index", "start_position")).alias("best")
    )
    results = best_entries.select("race_id", "steam_id", "best.*").withColumn(
        "place", F.col("entry_index") + 1
    )
    return results.join(filter_competitive_races(races), "race_id")


def build_head_to_head_results(results: DataFrame) -> DataFrame:
    """Return one row per player pair in a race. ``outcome`` is 1 if ``player_a`` finished ahead, -1 if behind, else 0."""
    pairs = generate_pairs(
        results.select("race_id", "steam_id", "place", "utc_start_time"),
        "race_id",
        "steam_id",
    )
    return pairs.select(
        F.col("a.steam_id").alias("player_a"),
        F.col("b.steam_id").alias("player_b"),
        "a.utc_start_time",
        F.signum(F.col("b.place") - F.col("a.place")).cast("int").alias("outcome"),
    )


def get_finish_statuses(races: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the ranking entries of finished races, with the race columns and a ``retired`` flag.

    A car is ``retired`` if it passed its last checkpoint before the winner finished. The flag is null if
    either time is unknown.
    """
    winner_times = ranking.groupBy("race_id").agg(
        F.min_by("finish_ticks", F.struct("entry_index", "driver_index")).alias(
            "winner_ticks"
        )
    )
    return (
        join_summary(ranking, winner_times, ["race_id"])
        .withColumn("retired", F.col("finish_ticks") < F.col("winner_ticks"))
        .join(filter_finished_races(races), "race_id")
    )
