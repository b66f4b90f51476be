"""Track activity metrics: race, entry and distinct player counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import ticks_to_timestamp, utc_date, utc_month
from pitwall.sources.tables import read_tables

GRAINS = ["track", "type", "month", "all"]

TRAILING_DAYS = 28
# 2^14 registers: a standard error of 0.8% for at most 16 KB per sketch.
SKETCH_BITS = 14


def roll_up_activity(
    races: DataFrame, tracks: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Count races, entries and exact distinct players by month, track type and track, with all subtotals."""
    dimension_cols = ["month", "track_type", "track_id"]
    race_dimensions = races.join(tracks, "track_id", "left").select(
        "race_id",
        utc_month("utc_start_time").alias("month"),
        F.coalesce("track_type", F.lit("unknown")).alias("track_type"),
        "track_id",
    )
    entries = (
        entrants.select("race_id", "steam_id", "ai")
        .join(race_dimensions, "race_id")
        .withColumn("is_race", F.lit(False))
    )
    # Pre-aggregate per player so the rollup's 4x row expansion is not applied to the raw entries.
    per_player = (
        entries.unionByName(
            race_dimensions.withColumn("is_race", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*dimension_cols, "steam_id")
        .agg(
            F.count_if("is_race").alias("race_count"),
            F.count_if(~F.col("is_race")).alias("entry_count"),
            F.count_if("ai").alias("ai_entries"),
        )
    )
    count_cols = ["race_count", "entry_count", "ai_entries"]
    totals = per_player.rollup(*dimension_cols).agg(
        F.get(F.lit(GRAINS), F.bit_count(F.grouping_id())).alias("grain"),
        *(F.sum(name).alias(name) for name in count_cols),
        F.count_distinct("steam_id").alias("players"),
    )
    return totals.select("grain", *dimension_cols, *count_cols, "players")


def estimate_active_players(races: DataFrame, entrants: DataFrame) -> DataFrame:
    """Return visits and approximate daily and trailing 28-day distinct players per track and UTC day.

    One HyperLogLog sketch is built per day and merged across days, which avoids processing each visit 28 times.
    """
    visit_day = utc_date(
        ticks_to_timestamp("utc_start_time", F.coalesce("start_ticks", F.lit(0)))
    )
    daily_sketches = (
        entrants.filter(F.col("steam_id").isNotNull())
        .join(races, "race_id")
        .groupBy("track_id", visit_day.alias("visit_day"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("steam_id", SKETCH_BITS).alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy("track_id")
        .orderBy(F.unix_date("visit_day"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_sketches.select(
        "track_id",
        "visit_day",
        "visits",
        F.hll_sketch_estimate("sketch").alias("players"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "players_28d"
        ),
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity per track, with subtotals and a grand total."""
    return roll_up_activity(
        *read_tables(spark, data_dir, "races", "tracks", "race_entrants")
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and 28-day active players per track."""
    return estimate_active_players(
        *read_tables(spark, data_dir, "races", "race_entrants")
    )
