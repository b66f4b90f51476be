"""Flatten nested race result documents into tables.

The transforms take the output of ``get_current_documents``: one row, from one file, per race. Every window
is partitioned by race, so it covers a single file and reuses the partitioning from the file selection step.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import had_collision, had_draft
from pitwall.functions.clock import ticks_to_seconds
from pitwall.sources.documents import get_current_documents
from pitwall.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current result document for each race in ``data_dir``."""
    return get_current_documents(read_table(spark, data_dir, "result_files"))


def build_summary_table(documents: DataFrame) -> DataFrame:
    """Return the start time, host, track and settings of each race. The two time settings remain in ticks."""
    return documents.select(
        "race_id",
        "utc_start_time",
        "host",
        F.col("event_type").alias("eventType"),
        F.col("level.name").alias("track_name"),
        F.col("level.guid").alias("track_guid"),
        F.col("level.makerId").alias("track_maker_id"),
        F.col("level.levelType").alias("track_type"),
        "finished_state",
        "max_laps",
        "max_time_without_start_time",
        "start_time",
        "hotlapping",
        F.array_size("players").alias("participants"),
    )


def build_driver_table(documents: DataFrame) -> DataFrame:
    """Return the entry list. ``index`` is the position in the list, which other tables use as the driver key."""
    return documents.select(
        "race_id", F.posexplode("players").alias("index", "entry")
    ).select(
        "race_id",
        "index",
        F.col("entry.player.localIndex").alias("local_index"),
        "entry.player.name",
        F.col("entry.player.id").alias("steam_id"),
        "entry.player.ai",
        "entry.player.clan",
        "entry.player.flag",
        F.col("entry.vehicle.name").alias("vehicle_name"),
        F.col("entry.vehicle.guid").alias("vehicle_guid"),
        F.col("entry.startPosition").alias("start_position"),
    )


def build_ranking_table(documents: DataFrame) -> DataFrame:
    """Return the game's final ranking, indexed in source order. Finish times include the countdown."""
    return documents.select(
        "race_id", F.posexplode("race_ranking").alias("entry_index", "entry")
    ).select(
        "race_id",
        "entry_index",
        F.col("entry.playerIndex").alias("driver_index"),
        ticks_to_seconds("entry.time").alias("finish_time"),
        F.col("entry.lapsCompleted").alias("laps_completed"),
        F.col("entry.lastCheckpoint").alias("last_checkpoint"),
    )


def build_fastest_lap_table(documents: DataFrame) -> DataFrame:
    """Return the fastest laps reported by the game, with a dense rank by lap time."""
    return documents.select(
        "race_id", F.posexplode("lap_ranking").alias("entry_index", "entry")
    ).select(
        "race_id",
        "entry_index",
        F.col("entry.playerIndex").alias("driver_index"),
        "entry.lap",
        ticks_to_seconds("entry.time").alias("lap_time"),
        F.col("entry.cFlags").alias("c_flag"),
        _dense_rank_by_time(F.col("entry.time")).alias("position"),
    )


def build_checkpoint_table(documents: DataFrame) -> DataFrame:
    """Return the session time and dense-ranked position at each checkpoint crossing."""
    return explode_passes(documents).select(
        "race_id",
        "driver_index",
        "lap",
        F.col("flags").alias("lap_c_flag"),
        "cp",
        F.array_contains("sector_starts", F.col("cp")).alias("is_sector"),
        ticks_to_seconds("ticks").alias("cp_time"),
        _dense_rank_by_time(F.col("ticks"), "lap", "cp").alias("position"),
    )


def decoded_checkpoint_table(documents: DataFrame) -> DataFrame:
    """Return checkpoints with the time since the driver's countdown, the sector starting there and decoded flags."""
    return explode_passes(documents).select(
        "race_id",
        "driver_index",
        "lap",
        "cp",
        ticks_to_seconds(F.try_subtract("ticks", "countdown")).alias("race_time"),
        F.nullif(F.get("checkpoint_to_sector", "cp"), F.lit(-1)).alias("sector"),
        had_collision("flags").alias("collision"),
        had_draft("flags").alias("draft"),
    )


def extract_completed_laps(checkpoint_times: Column) -> Column:
    """Return a driver's laps as an array of ``lap, start, end`` structs, in ticks since their first recorded time.

    A lap ends at checkpoint 0 of the following lap. Crossings whose time is null or equal to the start time
    are skipped, and their lap's duration is included in the lap ended by the next valid crossing.
    """
    all_times = F.array_compact(F.flatten(F.array_compact(checkpoint_times["times"])))

    def get_lap_ends(start_ticks: Column) -> Column:
        def build_lap_end(times: Column, lap_index: Column) -> Column:
            return F.struct(
                lap_index.alias("lap"),
                F.try_subtract(F.get(times, 0), start_ticks).alias("end"),
            )

        return F.filter(
            F.transform(checkpoint_times["times"], build_lap_end),
            lambda x: x["end"] != 0,
        )

    def add_lap_starts(lap_ends: Column) -> Column:
        return F.transform(
            lap_ends,
            lambda x, i: x.withField(
                "start", F.coalesce(F.get(lap_ends, i - 1)["end"], F.lit(0))
            ),
        )

    # Mapping over a one-element array evaluates each step once instead of once per lap.
    return F.transform(
        F.transform(F.array(F.get(all_times, 0)), get_lap_ends), add_lap_starts
    )[0]


def lap_table(documents: DataFrame, *, own_lap_flags: bool = False) -> DataFrame:
    """Return lap times with the dense-ranked position at the start and end of each lap.

    For compatibility with existing sheets, ``c_flag`` defaults to the flags recorded at the crossing that ends
    the lap, which describe the following lap. Set ``own_lap_flags`` to use each lap's own flags instead.
    """
    drivers = documents.select(
        "race_id",
        "players",
        F.posexplode("player_stats").alias("driver_index", "stats"),
    )
    laps = drivers.select(
        "race_id",
        "driver_index",
        F.get("players", "driver_index")["startPosition"].alias("grid_position"),
        F.col("stats.checkpointTimes.cFlags").alias("flags"),
        F.inline(extract_completed_laps(F.col("stats.checkpointTimes"))),
    )
    ranked_laps = laps.withColumn(
        "position_end", _dense_rank_by_time(F.col("end"), "lap")
    )
    previous_position = F.lag("position_end").over(
        Window.partitionBy("race_id", "driver_index").orderBy("lap")
    )
    return ranked_laps.select(
        "race_id",
        "driver_index",
        "lap",
        ticks_to_seconds(F.try_subtract("end", "start")).alias("lap_time"),
        F.get("flags", F.col("lap") - int(own_lap_flags)).alias("c_flag"),
        ticks_to_seconds("start").alias("time_start"),
        ticks_to_seconds("end").alias("time_end"),
        F.coalesce(previous_position, "grid_position").alias("position_start"),
        "position_end",
    )


def explode_passes(documents: DataFrame) -> DataFrame:
    """Explode to one row per driver, lap and checkpoint. Laps are 1-based; drivers and checkpoints are 0-based."""
    race_columns = ["race_id", "sector_starts", "checkpoint_to_sector"]
    drivers = documents.withColumn(
        "sector_starts", F.array_compact("sector_to_checkpoint")
    ).select(*race_columns, F.posexplode("player_stats").alias("driver_index", "stats"))
    laps = drivers.select(
        *race_columns,
        "driver_index",
        F.col("stats.startTime").alias("countdown"),
        F.posexplode("stats.checkpointTimes").alias("laps_before", "entry"),
    )
    return laps.select(
        *race_columns,
        "driver_index",
        "countdown",
        (F.col("laps_before") + 1).alias("lap"),
        F.col("entry.cFlags").alias("flags"),
        F.posexplode("entry.times").alias("cp", "ticks"),
    )


def _dense_rank_by_time(ticks: Column, *partition_columns: str) -> Column:
    """Return the dense rank by ascending time within a race and ``partition_columns``. Null times get a null rank."""
    rank_window = Window.partitionBy("race_id", *partition_columns).orderBy(
        ticks.asc_nulls_last()
    )
    return F.when(ticks.isNotNull(), F.dense_rank().over(rank_window))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per exported race."""
    return build_summary_table(read_documents(spark, data_dir))


def result_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry list of each exported race."""
    return build_driver_table(read_documents(spark, data_dir))


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ranking of each exported race."""
    return build_ranking_table(read_documents(spark, data_dir))


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest-lap ranking of each exported race."""
    return build_fastest_lap_table(read_documents(spark, data_dir))


def checkpoint_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and position at every checkpoint of each exported race."""
    return build_checkpoint_table(read_documents(spark, data_dir))


def decode_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable checkpoint rows for each exported race."""
    return decoded_checkpoint_table(read_documents(spark, data_dir))


def lap_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lap times and positions for each exported race."""
    return lap_table(read_documents(spark, data_dir))
