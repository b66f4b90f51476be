"""Test the iterative models against brute-force results or the equations their solutions must satisfy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitwall.models.ratings import fit_bradley_terry
from pitwall.models.styles import cluster_styles
from tests.support import NOON, run_reference_sql, values

DATASETS = ["small", "messy"]


def load_duels(data_dir):
    results = run_reference_sql(data_dir, "player_results").select(
        ["race_id", "utc_start_time", "steam_id", "place"]
    )
    results = results.to_pandas()
    duels = results.merge(
        results, on=["race_id", "utc_start_time"], suffixes=("", "_rival")
    )
    return duels[duels.steam_id != duels.steam_id_rival]


def flying_laps(data_dir):
    return run_reference_sql(data_dir, "flying_laps").to_pandas()


def build_ladder_duels(spark, num_players, races_per_pair):
    """Build results in which each player races only adjacent players and beats the next one 90% of the time."""
    races_df = spark.range((num_players - 1) * races_per_pair).withColumn(
        "side", F.explode(F.lit([0, 1]))
    )
    return races_df.select(
        F.col("id").alias("race_id"),
        (F.floor(F.col("id") / races_per_pair) + F.col("side")).alias("steam_id"),
        F.when(F.col("id") % 10 == 0, 2 - F.col("side"))
        .otherwise(1 + F.col("side"))
        .alias("place"),
        F.lit(NOON).alias("utc_start_time"),
    )


def test_bradley_terry_ranks_equal_records_by_opponent_strength(spark):
    strengths = [
        s
        for _, s in values(
            fit_bradley_terry(build_ladder_duels(spark, 5, 200)), "steam_id", "strength"
        )
    ]
    assert np.divide(strengths[:-1], strengths[1:]) == pytest.approx(9, rel=0.15)


def test_bradley_terry_raises_on_non_convergence(spark):
    with pytest.raises(RuntimeError, match="did not balance"):
        fit_bradley_terry(build_ladder_duels(spark, 5, 200), max_steps=1)


@pytest.mark.parametrize(
    ("paces", "styles"), [([1.0], [0]), ([1.0, 1.0], [0, 0]), ([1.1, 0.9], [1, 0])]
)
def test_clustering_with_fewer_players_than_styles(spark, paces, styles):
    profiles_df = spark.createDataFrame(
        [(n, 0.0, pace) for n, pace in enumerate(paces)],
        "steam_id INT, collision_rate DOUBLE, relative_pace DOUBLE",
    )
    assert values(cluster_styles(profiles_df), "steam_id", "style") == list(
        enumerate(styles)
    )
