"""Reconcile each race's result document with its log. Both sources use the same driver indexes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.logs.laps import lap_detail_table
from pitwall.plans.logs.lines import ParsedLogs, read_logs
from pitwall.plans.logs.preamble import roster_table
from pitwall.plans.results.tables import lap_table, read_documents
from pitwall.session import materialize_bucketed, run_concurrently
from pitwall.sources.tables import DRIVE_KEY

CAR_STATE_COLUMNS = [
    "tire_compound_start",
    "tire_perc_avg",
    "fuel_used",
    "hit_points_avg",
    "is_inlap",
    "is_outlap",
]


def get_logged_accounts(logs: ParsedLogs) -> DataFrame:
    """Return one row per race, where ``logged`` maps each driver to the account in their last player line."""
    # A roster comes from a single file, so it is small enough to store in one map column per race.
    return (
        roster_table(logs)
        .groupBy("race_id", "driver_id")
        .agg(F.max_by("steam_id", "line_no").alias("steam_id"))
        .groupBy("race_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("driver_id", "steam_id"))).alias(
                "logged"
            )
        )
    )


def compare_rosters(documents: DataFrame, logs: ParsedLogs) -> DataFrame:
    """For races with both files, check whether each driver index maps to the same account in both."""
    races = (
        documents.select("race_id", F.col("players.player.id").alias("listed"))
        .join(logs.files, "race_id", "left_semi")
        .join(get_logged_accounts(logs), "race_id", "left")
    )
    result_indexes = F.coalesce(
        F.transform("listed", lambda _, index: index), F.array()
    )
    indexes = F.array_union(result_indexes, F.coalesce(F.map_keys("logged"), F.array()))
    result_id = F.get("listed", "driver_index")
    log_id = F.try_element_at("logged", "driver_index")
    status = (
        F.when(log_id.isNull(), "result_only")
        .when(result_id == log_id, "match")
        .when(
            F.col("driver_index").between(0, F.array_size("listed") - 1),
            "other_account",
        )
        .otherwise("log_only")
    )
    return races.withColumn("driver_index", F.explode(indexes)).select(
        *DRIVE_KEY,
        result_id.alias("result_steam_id"),
        log_id.alias("log_steam_id"),
        status.alias("status"),
    )


def build_combined_lap_table(documents: DataFrame, logs: ParsedLogs) -> DataFrame:
    """Return every lap found in either file, with timing from both and car state from the log.

    Both values are kept where the files disagree. Each source is shuffled only once, to select each race's current
    file, and is then materialized bucketed by race. The sources are merged with a union and an aggregation, because
    after a full outer join Spark would no longer know that the output is partitioned by race.
    """
    lap_key = [*DRIVE_KEY, "lap"]
    log_laps = lap_detail_table(logs).select(
        "race_id",
        F.col("driver_id").alias("driver_index"),
        "lap",
        F.col("lap_time").alias("log_lap_time"),
        F.col("position_end").alias("log_position"),
        *CAR_STATE_COLUMNS,
    )
    sources = {
        "timed-documents": documents.select("race_id", "players", "player_stats"),
        "logged-laps": log_laps,
    }
    bucketing_jobs = [
        partial(materialize_bucketed, df, label, "race_id")
        for label, df in sources.items()
    ]
    documents, log_laps = run_concurrently(documents.sparkSession, bucketing_jobs)
    result_laps = lap_table(documents).select(
        *lap_key,
        F.col("lap_time").alias("result_lap_time"),
        F.col("position_end").alias("result_position"),
        "c_flag",
    )
    all_laps = result_laps.unionByName(log_laps, allowMissingColumns=True)
    value_columns = all_laps.drop(*lap_key).columns
    merged_laps = all_laps.groupBy(*lap_key).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
    found_in = F.when(F.col("log_position").isNull(), "result").when(
        F.col("result_position").isNull(), "log"
    )
    player = F.get("players", "driver_index")["player"]
    return merged_laps.join(
        documents.select("race_id", "players"), "race_id", "left"
    ).select(
        *lap_key,
        found_in.otherwise("both").alias("found_in"),
        player["name"].alias("name"),
        player["id"].alias("steam_id"),
        *value_columns,
    )


def reconcile_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rosters in each race's result document and log. Run this check before combining their laps."""
    return compare_rosters(read_documents(spark, data_dir), read_logs(spark, data_dir))
