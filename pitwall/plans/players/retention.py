"""Weekly cohort retention of new players."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import ticks_to_timestamp, utc_week
from pitwall.session import materialize_with_metrics
from pitwall.sources.tables import read_tables

COHORT_WEEK_KEY = ["cohort_week", "week_no"]


def _weeks_since_cohort_start(week: Column | str) -> Column:
    return (F.datediff(week, "cohort_week") / 7).cast("int")


def compute_cohort_retention(races: DataFrame, entrants: DataFrame) -> DataFrame:
    """Return one row per cohort and week, from the cohort's first week to the last week with any player activity.

    ``returned_players`` counts players reactivated after an inactive week, and ``lost_players`` counts churned players,
    who have no activity in that week or later. Race entries are aggregated into one set of weeks per player, so
    downstream data sizes are bounded by the number of calendar weeks.
    """
    week = utc_week(
        ticks_to_timestamp("utc_start_time", F.coalesce("start_ticks", F.lit(0)))
    )
    entries = entrants.filter(F.col("steam_id").isNotNull()).join(races, "race_id")
    players = entries.groupBy("steam_id").agg(
        F.sort_array(F.collect_set(week)).alias("weeks")
    )
    activity = players.select(
        "weeks",
        F.get("weeks", 0).alias("cohort_week"),
        F.posexplode("weeks").alias("at", "week"),
    )
    counts = activity.groupBy("cohort_week", "week").agg(
        F.count("*").alias("active_players"),
        F.count_if(F.datediff("week", F.get("weeks", F.col("at") - 1)) > 7).alias(
            "returned_players"
        ),
        F.count_if(F.col("at") == F.size("weeks") - 1).alias("leaving"),
    )
    counts, metrics = materialize_with_metrics(
        counts, "cohorts", last_week=F.max("week")
    )

    week_spine = F.explode(
        F.sequence(F.lit(0), _weeks_since_cohort_start(F.lit(metrics["last_week"])))
    ).alias("week_no")
    cohorts = counts.filter("week = cohort_week").withColumnRenamed(
        "active_players", "cohort_size"
    )
    prior_weeks = (
        Window.partitionBy("cohort_week")
        .orderBy("week_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cohorts.select("cohort_week", week_spine, "cohort_size")
        .join(
            counts.withColumn("week_no", _weeks_since_cohort_start("week")),
            COHORT_WEEK_KEY,
            "left",
        )
        .fillna(0)
        .select(
            *COHORT_WEEK_KEY,
            "cohort_size",
            "active_players",
            (F.col("active_players") / F.col("cohort_size")).alias("retention"),
            "returned_players",
            F.coalesce(F.sum("leaving").over(prior_weeks), F.lit(0)).alias(
                "lost_players"
            ),
        )
    )


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention, reactivation and churn over time for each weekly cohort of new players."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "races", "race_entrants")
    )
