"""Career records and monthly championships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.clock import epoch_hour, utc_month
from pitwall.operators.ordered import (
    min_before,
    sum_after,
    sum_before,
    value_slice,
    with_ranks,
    with_running_aggregates,
)
from pitwall.operators.races import PODIUM_PLACES, player_results, filter_finished_races
from pitwall.session import materialize
from pitwall.sources.tables import DRIVE_KEY, read_tables

RECENT_RACES = 5


def summarize_careers(
    races: DataFrame, entrants: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return one row per player with career totals, longest win streak and mean place over the last five races."""
    order_by = ["utc_start_time", "race_id"]
    results = materialize(
        player_results(races, entrants, ranking).select(
            "steam_id", *order_by, "track_id", "place", "start_position"
        ),
        "results",
    )
    is_win = F.col("place") == 1
    totals = results.groupBy("steam_id").agg(
        F.count("*").alias("starts"),
        F.count_if(is_win).alias("wins"),
        F.count_if(F.col("place") <= PODIUM_PLACES).alias("podiums"),
        F.count_if(F.col("start_position") == 1).alias("poles"),
        F.avg("place").alias("mean_place"),
        F.count_distinct("track_id").alias("track_count"),
        F.min("utc_start_time").alias("first_race_at"),
        F.max("utc_start_time").alias("last_race_at"),
    )

    # Gaps and islands: all wins in a streak have the same count of preceding defeats.
    running_counts = with_running_aggregates(
        results,
        ["steam_id"],
        order_by,
        epoch_hour("utc_start_time"),
        defeats=sum_before((~is_win).cast("int")),
        races_since=sum_after(F.lit(1)),
    )
    recent_place = F.when(F.col("races_since") < RECENT_RACES, F.col("place"))
    form_stats = (
        running_counts.groupBy("steam_id", "defeats")
        .agg(
            F.count_if(is_win).alias("streak"),
            F.sum(recent_place).alias("places"),
            F.count(recent_place).alias("races"),
        )
        .groupBy("steam_id")
        .agg(
            F.max("streak").alias("longest_win_streak"),
            (F.sum("places") / F.sum("races")).alias("recent_form"),
        )
    )
    return totals.join(form_stats, "steam_id")


def rank_championships(
    races: DataFrame, entrants: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Rank players per host and UTC month, at one point per car beaten. Wins break ties; full ties rank 1, 1, 3."""
    reverse_ranks = with_ranks(
        ranking.select(*DRIVE_KEY, (-F.col("entry_index")).alias("behind")),
        ["race_id"],
        "behind",
    )
    hosted_races = filter_finished_races(races).filter(F.col("host").isNotNull())
    championship_key = ["host", "month"]
    totals = materialize(
        player_results(hosted_races, entrants, ranking)
        .join(reverse_ranks, DRIVE_KEY)
        .groupBy("host", utc_month("utc_start_time").alias("month"), "steam_id")
        .agg(
            F.count("*").alias("starts"),
            F.count_if(F.col("place") == 1).alias("wins"),
            F.sum(F.col("rank") - 1).alias("points"),
        ),
        "championship-totals",
    )

    # Many players share a score, so rank the distinct scores, best first, and join the ranks back.
    score_columns = ["minus_points", "minus_wins"]
    player_scores = totals.withColumns(
        {"minus_points": -F.col("points"), "minus_wins": -F.col("wins")}
    )
    standings = with_running_aggregates(
        player_scores.groupBy(*championship_key, *score_columns).agg(
            F.count("*").alias("players")
        ),
        championship_key,
        score_columns,
        value_slice("minus_points"),
        ahead=sum_before("players"),
        top=min_before("minus_points"),
    )
    return player_scores.join(standings, [*championship_key, *score_columns]).select(
        *totals.columns,
        (F.col("ahead") + 1).cast("int").alias("standing"),
        F.coalesce(F.col("minus_points") - F.col("top"), F.lit(0)).alias(
            "points_behind"
        ),
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the career record of every player."""
    return summarize_careers(
        *read_tables(spark, data_dir, "races", "race_entrants", "ranking_entries")
    )


def championship_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly championship standings for every host."""
    return rank_championships(
        *read_tables(spark, data_dir, "races", "race_entrants", "ranking_entries")
    )
