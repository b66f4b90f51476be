"""Head-to-head records and communities of players who regularly race together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.components import connected_components
from pitwall.operators.joins import join_summary
from pitwall.operators.pairs import generate_pairs
from pitwall.operators.races import (
    build_head_to_head_results,
    filter_to_competitive_races,
    player_results,
)
from pitwall.session import materialize
from pitwall.sources.tables import read_tables

MIN_SHARED_RACES = 3


def summarize_rivalries(
    races: DataFrame, entrants: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return each player pair's meeting count, how often each finished ahead, and first and last meeting times."""
    return (
        build_head_to_head_results(player_results(races, entrants, ranking))
        .groupBy("player_a", "player_b")
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(F.col("outcome") > 0).alias("a_ahead"),
            F.count_if(F.col("outcome") < 0).alias("b_ahead"),
            F.min("utc_start_time").alias("first_met_at"),
            F.max("utc_start_time").alias("last_met_at"),
        )
    )


def build_shared_race_edges(entries: DataFrame, min_shared_races: int) -> DataFrame:
    """Return player pairs ``a``, ``b`` with at least ``min_shared_races`` in common. ``entries`` must be distinct.

    A qualifying pair still shares a race after each player's ``min_shared_races - 1`` largest races are excluded
    (prefix filtering; Chaudhuri et al., 2006). Candidate pairs come only from the remaining races, so a huge race or
    an infrequent player produces no pairs. The excluded races are then checked for the candidate pairs only.
    """
    entry_key = ["race_id", "steam_id"]
    pair_key = ["a", "b"]
    with_sizes = join_summary(entries, entries.groupBy("race_id").count(), ["race_id"])
    size_rank = F.row_number().over(
        Window.partitionBy("steam_id").orderBy(F.desc("count"), "race_id")
    )
    excluded = materialize(
        with_sizes.withColumn("n", size_rank).filter(F.col("n") < min_shared_races),
        "largest-races",
    )
    candidates = materialize(
        generate_pairs(entries.join(excluded, entry_key, "left_anti"), *entry_key)
        .groupBy(*(F.col(f"{side}.steam_id").alias(side) for side in pair_key))
        .agg(F.count("*").alias("shared")),
        "candidate-links",
    )

    def find_shared_excluded(side: str, other_side: str) -> DataFrame:
        below_threshold = candidates.filter(F.col("shared") < min_shared_races)
        races = below_threshold.join(
            excluded.select(*entry_key).toDF("race_id", side), side
        )
        return races.join(
            entries.select(*entry_key).toDF("race_id", other_side),
            ["race_id", other_side],
        ).select(*pair_key, "race_id")

    shared_excluded = (
        find_shared_excluded("a", "b")
        .union(find_shared_excluded("b", "a"))
        .distinct()
        .select(*pair_key, F.lit(1))
    )
    totals = (
        candidates.union(shared_excluded)
        .groupBy(*pair_key)
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.filter(F.col("shared") >= min_shared_races).select(*pair_key)


def find_communities(
    races: DataFrame, entrants: DataFrame, min_shared_races: int = MIN_SHARED_RACES
) -> DataFrame:
    """Find connected components in the graph of players linked by at least ``min_shared_races`` common races.

    Each community is identified by its smallest account id.
    """
    accounts = entrants.filter(F.col("steam_id").isNotNull()).select(
        "race_id", "steam_id"
    )
    entries = materialize(
        filter_to_competitive_races(accounts, races).distinct(), "entries"
    )
    players = entries.select("steam_id").distinct()
    edges = materialize(build_shared_race_edges(entries, min_shared_races), "links")
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("steam_id"))
        .groupBy("steam_id")
        .count()
    )
    members = (
        players.join(
            connected_components(edges, "a", "b").withColumnRenamed("node", "steam_id"),
            "steam_id",
            "left",
        )
        .join(degrees, "steam_id", "left")
        .select(
            "steam_id",
            F.coalesce("component", "steam_id").alias("community_id"),
            F.coalesce("count", F.lit(0)).alias("links"),
        )
    )
    sizes = members.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return join_summary(members, sizes, ["community_id"]).select(
        "steam_id", "community_id", "community_size", "links"
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every pair of players who have raced each other."""
    return summarize_rivalries(
        *read_tables(spark, data_dir, "races", "race_entrants", "ranking_entries")
    )


def racing_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's community. Ratings are comparable within a community."""
    return find_communities(*read_tables(spark, data_dir, "races", "race_entrants"))
