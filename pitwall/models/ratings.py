"""Player ratings from head-to-head results: Elo for recent form and Bradley-Terry for all-time strength."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.clock import utc_week
from pitwall.operators.races import build_head_to_head_results, player_results
from pitwall.session import IterationState, materialize, new_scratch_path
from pitwall.sources.buckets import read_partitions
from pitwall.sources.tables import read_tables

INITIAL_RATING = 1500.0
ELO_SCALE = 400
ELO_K_FACTOR = 64
SNAPSHOT_WEEKS = 13
RATING_SCHEMA = "steam_id BIGINT, duels BIGINT, rating DOUBLE, week_start DATE"

CONVERGENCE_TOLERANCE = 0.009
MAX_ITERATIONS = 1000


def compute_weekly_elo_ratings(results: DataFrame) -> DataFrame:
    """Compute each player's Elo rating after every week with a head-to-head result. A tie counts as half a win.

    All matchups in a week use the ratings from before that week, so each week is one distributed step regardless
    of race count. Each weekly partition holds only that week's players; a full snapshot is written once a quarter.
    """
    score_a = (F.col("outcome") + 1) / 2
    matchups = materialize(
        build_head_to_head_results(results)
        .groupBy(utc_week("utc_start_time").alias("week_start"), "player_a", "player_b")
        .agg(F.sum(score_a).alias("wins_a"), F.sum(1 - score_a).alias("wins_b"))
        .hint("rebalance", "week_start"),
        "weekly-duels",
        partition_by="week_start",
    )
    weeks = sorted(
        week for (week,) in matchups.select("week_start").distinct().collect()
    )

    spark = results.sparkSession
    history_path = new_scratch_path(spark, "elo-history")
    snapshot_store = IterationState(spark, "elo-snapshot")
    partition_paths = [f"{history_path}/week_start={week}" for week in weeks]
    snapshot = read_partitions(spark, history_path, [], RATING_SCHEMA)
    snapshot_index = 0
    for week_index, week in enumerate(weeks):
        ratings = _get_latest_ratings(
            snapshot.unionByName(
                read_partitions(
                    spark,
                    history_path,
                    partition_paths[snapshot_index:week_index],
                    RATING_SCHEMA,
                )
            )
        )
        if week_index - snapshot_index == SNAPSHOT_WEEKS:
            ratings = snapshot = snapshot_store.store(ratings)
            snapshot_index = week_index
        _update_elo_ratings(
            matchups.filter(F.col("week_start") == week), ratings
        ).write.parquet(partition_paths[week_index])
    return read_partitions(spark, history_path, partition_paths, RATING_SCHEMA).select(
        "steam_id", "week_start", "duels", "rating"
    )


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    latest_aggs = (
        F.max_by(name, "week_start").alias(name)
        for name in ["duels", "rating", "week_start"]
    )
    return ratings.groupBy("steam_id").agg(*latest_aggs)


def _update_elo_ratings(matchups: DataFrame, ratings: DataFrame) -> DataFrame:
    """Update ratings by the mean of actual minus expected score; a sum would inflate ratings of frequent racers."""
    player_rating, opponent_rating = (
        F.coalesce(name, F.lit(INITIAL_RATING)) for name in ["own", "rival"]
    )
    match_count = F.col("won") + F.col("lost")
    wins_above_expected = F.col("won") - match_count / (
        1 + F.pow(10.0, (opponent_rating - player_rating) / ELO_SCALE)
    )
    rating_delta = ELO_K_FACTOR * F.sum(wins_above_expected) / F.sum(match_count)
    return (
        _to_player_perspective(matchups, ratings, "rating")
        .groupBy("steam_id")
        .agg(
            F.sum(match_count).cast("bigint").alias("duels"),
            (F.max(player_rating) + rating_delta).alias("rating"),
        )
    )


def fit_bradley_terry(
    results: DataFrame,
    tolerance: float = CONVERGENCE_TOLERANCE,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit Bradley-Terry strengths, where strength s beats strength t with probability s / (s + t).

    As a prior, each player gets one win and one loss against a strength of 1, which keeps undefeated players'
    strengths finite and fixes the scale. The fit converges when the relative error between every player's
    expected and actual wins is within ``tolerance``.
    """
    matchups = materialize(
        build_head_to_head_results(results)
        .filter(F.col("outcome") != 0)
        .groupBy("player_a", "player_b")
        .agg(
            F.count_if(F.col("outcome") > 0).alias("wins_a"),
            F.count_if(F.col("outcome") < 0).alias("wins_b"),
        ),
        "duel-records",
    )
    players = matchups.select(
        F.explode(F.array("player_a", "player_b")).alias("steam_id")
    ).distinct()
    state_store = IterationState(results.sparkSession, "strengths")
    state = state_store.store(
        players.withColumns({"strength": F.lit(1.0), "proposal": F.lit(1.0)})
    )
    for step in range(max_steps):
        next_state = _update_strengths(matchups, state, _get_momentum(step))
        state, metrics = state_store.store_with_totals(
            next_state, worst=F.max("imbalance")
        )
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.select("steam_id", "duels", "duels_won", "strength")
    raise RuntimeError(f"The strengths did not balance within {max_steps} steps.")


def _get_momentum(step: int) -> float:
    """Return the momentum for ``step``. Some prevents oscillation between opponents; more helps one-sided records converge.

    The first update jumps to each player's raw win odds, so momentum must not carry it forward.
    """
    return 0.0 if step < 2 else min(max(step / (step + 15), 0.4), 0.95)


def _update_strengths(
    matchups: DataFrame, state: DataFrame, momentum: float
) -> DataFrame:
    """Run one iteration: set ``strength`` to ``proposal``, then compute its ``imbalance`` and the next proposal.

    Uses the update from Newman, "Efficient Computation of Rankings from Pairwise Comparisons" (2023):
    unexpected wins increase a strength and unexpected losses decrease it.
    """
    player_strength = F.col("own")
    opponent_strength = F.col("rival")
    weighted_wins = F.sum(
        F.col("won") * opponent_strength / (player_strength + opponent_strength)
    )
    weighted_losses = F.sum(
        F.col("lost") * player_strength / (player_strength + opponent_strength)
    )
    strength = F.max(player_strength)
    pseudo_matchups = state.selectExpr(
        "steam_id",
        "1 AS won",
        "1 AS lost",
        "proposal AS own",
        "1D AS rival",
        "strength",
    )
    return (
        _to_player_perspective(matchups, state, "proposal")
        .unionByName(pseudo_matchups, allowMissingColumns=True)
        .groupBy("steam_id")
        .agg(
            (F.sum("won") + F.sum("lost") - 2).alias("duels"),
            (F.sum("won") - 1).alias("duels_won"),
            strength.alias("strength"),
            (
                strength
                * weighted_wins
                / weighted_losses
                * F.pow(strength / F.max("strength"), momentum)
            ).alias("proposal"),
            (F.abs(weighted_wins - weighted_losses) / F.sum("won")).alias("imbalance"),
        )
    )


def _to_player_perspective(
    matchups: DataFrame, players: DataFrame, value_col: str
) -> DataFrame:
    """Unpivot each matchup into one row per player, with both players' ``value_col`` as ``own`` and ``rival``."""
    for side in "ab":
        player_values = players.select(
            F.col("steam_id").alias(f"player_{side}"), F.col(value_col).alias(side)
        )
        matchups = matchups.join(player_values, f"player_{side}", "left")
    return matchups.selectExpr(
        """stack(2, player_a, wins_a, wins_b, a, b,
                    player_b, wins_b, wins_a, b, a) AS (steam_id, won, lost, own, rival)"""
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly Elo rating history of every player."""
    return compute_weekly_elo_ratings(
        player_results(
            *read_tables(spark, data_dir, "races", "race_entrants", "ranking_entries")
        )
    )


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's all-time Bradley-Terry strength, which accounts for opponent strength."""
    return fit_bradley_terry(
        player_results(
            *read_tables(spark, data_dir, "races", "race_entrants", "ranking_entries")
        )
    )
