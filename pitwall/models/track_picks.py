"""Recommend tracks that a player has not raced yet.

Players tend to return to the same hosts, and hosts favour certain tracks. A track's host-based score is the
probability of reaching it by sampling one of the player's entries, then one of the entries at that host. This is
blended with the track's overall popularity, which is also the fallback for players whose hosts are unknown. The track
list is fixed and short, so a player's scores fit in one row and no player-to-player join is needed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.models.learning import TEST_SPLIT_START, is_test
from pitwall.operators.joins import join_summary
from pitwall.operators.races import filter_competitive_races
from pitwall.session import materialize
from pitwall.sources.tables import read_tables

NUM_RECOMMENDATIONS = 5
HOST_WEIGHT = 0.5
MAX_TRACKS = 10_000


def _compute_track_shares(entry_counts: DataFrame) -> DataFrame:
    """Return the expected (``hosted``, from each host's track mix) and actual (``own``) entries per player and track."""
    host_track_counts = entry_counts.groupBy("host", "track_id").agg(
        F.sum("count").alias("on_track")
    )
    host_track_shares = host_track_counts.withColumn(
        "share", F.col("on_track") / F.sum("on_track").over(Window.partitionBy("host"))
    )
    host_visits = entry_counts.groupBy("steam_id", "host").agg(
        F.sum("count").alias("visits")
    )
    expected_counts = join_summary(host_visits, host_track_shares, ["host"]).withColumn(
        "hosted", F.col("visits") * F.col("share")
    )
    grouped = expected_counts.unionByName(
        entry_counts, allowMissingColumns=True
    ).groupBy("steam_id", "track_id")
    return grouped.agg(F.sum("hosted").alias("hosted"), F.sum("count").alias("own"))


def pick_tracks(
    races: DataFrame,
    entrants: DataFrame,
    test_start: datetime = TEST_SPLIT_START,
    top_k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the ``top_k`` unraced tracks for each player with a competitive race before ``test_start``."""
    history = entrants.filter(F.isnotnull("steam_id")).join(
        filter_competitive_races(races).filter(~is_test(test_start)), "race_id"
    )
    entry_counts = materialize(
        history.groupBy("steam_id", "host", "track_id").count(), "entries"
    )
    player_counts = dict(
        entry_counts.groupBy("track_id")
        .agg(F.count_distinct("steam_id"))
        .take(MAX_TRACKS + 1)
    )
    if len(player_counts) > MAX_TRACKS:
        raise ValueError(
            f"Scoring every track for every player suits up to {MAX_TRACKS} tracks."
        )
    track_ids = F.lit(list(player_counts)).cast("array<bigint>")
    popularity = F.lit(list(player_counts.values())).cast("array<bigint>")

    def score_candidate(track_id: Column, player_count: Column) -> Column:
        track_stats = F.try_element_at("known", track_id)
        host_score = F.coalesce(track_stats["hosted"], F.lit(0.0)) / F.col("entries")
        # Round so that floating-point summation order cannot affect tie-breaking.
        score = F.round(
            HOST_WEIGHT * host_score
            + (1 - HOST_WEIGHT) * player_count / sum(player_counts.values()),
            12,
        )
        return F.when(
            track_stats["own"].isNull(),
            F.struct((-score).alias("regret"), track_id.alias("track_id")),
        )

    stats_by_track = F.map_from_entries(
        F.collect_list(F.struct("track_id", F.struct("hosted", "own")))
    )
    profiles = (
        _compute_track_shares(entry_counts)
        .groupBy("steam_id")
        .agg(stats_by_track.alias("known"), F.sum("own").alias("entries"))
    )
    ranked = F.sort_array(
        F.array_compact(F.zip_with(track_ids, popularity, score_candidate))
    )
    top_tracks = profiles.select(
        "steam_id", F.posexplode(F.slice(ranked, 1, top_k)).alias("before", "pick")
    )
    pick_no = (F.col("before") + 1).alias("pick_no")
    return top_tracks.select(
        "steam_id", pick_no, "pick.track_id", (-F.col("pick.regret")).alias("score")
    )


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five tracks to each player that they have not raced yet."""
    return pick_tracks(*read_tables(spark, data_dir, "races", "race_entrants"))
