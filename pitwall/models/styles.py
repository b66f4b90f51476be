"""Cluster players into driving styles by relative pace and collision rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.car import had_collision
from pitwall.operators.joins import join_summary
from pitwall.operators.races import filter_to_competitive_races, with_steam_id
from pitwall.operators.spans import flying_laps
from pitwall.session import materialize_with_metrics, run_concurrently
from pitwall.sources.tables import DRIVE_KEY, read_tables

STYLE_FEATURES = ["collision_rate", "relative_pace"]
NUM_STYLES = 4
MIN_LAPS = 10

# K-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 5


def build_player_profiles(
    checkpoints: DataFrame, races: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Compute collision rate and pace relative to the race mean for players with at least ``MIN_LAPS`` racing laps."""
    drives = (
        flying_laps(checkpoints)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("*").alias("laps"),
            F.sum("ticks").alias("ticks"),
            F.count_if(had_collision("c_flag")).alias("hits"),
        )
    )
    race_paces = drives.groupBy("race_id").agg(
        (F.sum("ticks") / F.sum("laps")).alias("field_pace")
    )
    return (
        join_summary(
            with_steam_id(drives, entrants),
            filter_to_competitive_races(race_paces, races),
            ["race_id"],
        )
        .groupBy("steam_id")
        .agg(
            F.sum("laps").alias("lap_count"),
            (F.sum("hits") / F.sum("laps")).alias("collision_rate"),
            (F.sum(F.col("ticks") / F.col("field_pace")) / F.sum("laps")).alias(
                "relative_pace"
            ),
        )
        .filter(F.col("lap_count") >= MIN_LAPS)
    )


def cluster_styles(profiles: DataFrame, num_styles: int = NUM_STYLES) -> DataFrame:
    """Add a ``style`` column with the k-means cluster of the standardized features, numbered fastest to slowest."""
    profiles, stddevs = materialize_with_metrics(
        profiles, "profiles", **{name: F.stddev_pop(name) for name in STYLE_FEATURES}
    )
    if not any(stddevs.values()):
        return profiles.withColumn("style", F.lit(0))

    scaled_features = F.array(
        *(F.col(name) / (stddevs[name] or 1.0) for name in STYLE_FEATURES)
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    fit_tasks = [
        partial(KMeans(k=num_styles, seed=seed, maxIter=100, tol=1e-3).fit, features_df)
        for seed in range(NUM_RESTARTS)
    ]
    model = min(
        run_concurrently(profiles.sparkSession, fit_tasks),
        key=lambda fit: fit.summary.trainingCost,
    )

    centroid_paces = [
        center[STYLE_FEATURES.index("relative_pace")]
        for center in model.clusterCenters()
    ]
    clusters_by_pace = sorted(
        range(len(centroid_paces)), key=centroid_paces.__getitem__
    )
    style = F.array_position(F.lit(clusters_by_pace), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, style.cast("int").alias("style")
    )


def driving_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driving style of every player with enough laps, for balancing grids and league splits."""
    return cluster_styles(
        build_player_profiles(
            *read_tables(spark, data_dir, "checkpoint_times", "races", "race_entrants")
        )
    )
