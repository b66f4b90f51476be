"""Race classifications and an audit of the game's rankings against its own checkpoint times.

Both combine several arrays from the same document, so they use array lookups within the row instead of joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.clock import ticks_to_seconds
from pitwall.plans.results.tables import extract_completed_laps, read_documents


def classify(documents: DataFrame) -> DataFrame:
    """Return one row per ranked driver with places gained, gap to the winner and best lap.

    The time gap is only meaningful for cars that stopped at the winner's lap and checkpoint, so it is null otherwise.
    """
    entries = documents.select(
        "race_id",
        "players",
        "lap_ranking",
        F.get("race_ranking", 0).alias("winner"),
        F.array_min("lap_ranking.time").alias("race_best"),
        F.posexplode("race_ranking").alias("entry_index", "entry"),
    )
    entry, winner = F.col("entry"), F.col("winner")
    position = F.col("entry_index") + 1
    entrant = F.get("players", entry["playerIndex"])
    driver_best = F.array_min(
        F.filter("lap_ranking", lambda lap: lap["playerIndex"] == entry["playerIndex"])[
            "time"
        ]
    )
    same_distance = (entry["lapsCompleted"] == winner["lapsCompleted"]) & (
        entry["lastCheckpoint"] == winner["lastCheckpoint"]
    )
    return entries.select(
        "race_id",
        position.alias("position"),
        entry["playerIndex"].alias("driver_index"),
        entrant["player"]["name"].alias("name"),
        entrant["player"]["clan"].alias("clan"),
        entrant["vehicle"]["name"].alias("vehicle_name"),
        entrant["startPosition"].alias("start_position"),
        F.try_subtract(entrant["startPosition"], position).alias("places_gained"),
        F.try_subtract(winner["lapsCompleted"], entry["lapsCompleted"]).alias(
            "laps_behind"
        ),
        F.when(
            same_distance,
            ticks_to_seconds(F.try_subtract(entry["time"], winner["time"])),
        ).alias("gap"),
        ticks_to_seconds(driver_best).alias("best_lap"),
        F.coalesce(driver_best == F.col("race_best"), F.lit(False)).alias(
            "has_fastest_lap"
        ),
    )


def audit(documents: DataFrame) -> DataFrame:
    """Compare each driver's listed lap count and best lap with those measured from checkpoint times."""

    def compute_lap_ticks(stats: Column) -> Column:
        laps = extract_completed_laps(stats["checkpointTimes"])
        return F.transform(laps, lambda lap: F.try_subtract(lap["end"], lap["start"]))

    def filter_to_driver(ranking_col: str) -> Column:
        return F.filter(
            ranking_col, lambda entry: entry["playerIndex"] == F.col("driver_index")
        )

    indexes_with_laps = F.transform(
        "lap_ticks", lambda laps, index: F.when(F.array_size(laps) > 0, index)
    )
    index_arrays = F.array_compact(
        F.array(
            "race_ranking.playerIndex", "lap_ranking.playerIndex", indexes_with_laps
        )
    )
    driver_lap_ticks = F.get("lap_ticks", "driver_index")
    drivers = (
        documents.withColumn(
            "lap_ticks", F.transform("player_stats", compute_lap_ticks)
        )
        .withColumn(
            "driver_index",
            F.explode(F.array_distinct(F.array_compact(F.flatten(index_arrays)))),
        )
        .select(
            "race_id",
            "driver_index",
            F.get(filter_to_driver("race_ranking"), 0)["lapsCompleted"].alias(
                "listed_laps"
            ),
            F.coalesce(F.array_size(driver_lap_ticks), F.lit(0))
            .cast("bigint")
            .alias("measured_laps"),
            F.array_min(filter_to_driver("lap_ranking")["time"]).alias("listed_ticks"),
            F.array_min(driver_lap_ticks).alias("measured_ticks"),
        )
    )
    return drivers.select(
        "race_id",
        "driver_index",
        "listed_laps",
        "measured_laps",
        ticks_to_seconds("listed_ticks").alias("listed_best"),
        ticks_to_seconds("measured_ticks").alias("measured_best"),
        F.col("listed_laps").eqNullSafe(F.col("measured_laps")).alias("laps_agree"),
        F.col("listed_ticks").eqNullSafe(F.col("measured_ticks")).alias("best_agrees"),
    )


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final classification of every exported race."""
    return classify(read_documents(spark, data_dir))


def audit_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rankings of every exported race against its checkpoint times."""
    return audit(read_documents(spark, data_dir))
