"""Convert exported files into timing feed tables.

This lets leagues that only keep the game's exports run every feed query on their archive, including overtakes,
stints, leaderboards and ratings.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.plans.logs.events import typed_events
from pitwall.plans.logs.lines import ParsedLogs, read_logs
from pitwall.plans.logs.preamble import compound_table, tank_table
from pitwall.plans.results.tables import (
    build_driver_table,
    read_documents,
    explode_passes,
)
from pitwall.session import cached, run_concurrently, new_scratch_path
from pitwall.sources.deliveries import arrival_order
from pitwall.sources.tables import DRIVE_KEY, SCHEMAS

# Maps the feed's numeric race ids back to the race names used by the files.
RACE_NAMES_TABLE = "race_names"

OUTPUT_SCHEMAS = {**SCHEMAS, RACE_NAMES_TABLE: "race_id BIGINT, race_name STRING"}


def feed_race_id() -> Column:
    """Hash the race name in ``race_id`` to a non-negative numeric feed id."""
    return F.shiftrightunsigned(F.xxhash64("race_id"), 1)


def build_feed_tables(documents: DataFrame, logs: ParsedLogs) -> dict[str, DataFrame]:
    """Build the feed tables and ``race_names``, keyed by table name.

    A race's id is a hash of its name, so it is stable across deliveries. ``sent_at`` is the arrival time of the
    source file. As in the live feed, a race with an unknown track has no row in ``races``.
    """
    metadata_cols = [
        "race_id",
        feed_race_id().alias("number"),
        F.col("received_at").alias("sent_at"),
    ]
    doc_meta = documents.select(*metadata_cols)
    log_meta = logs.files.select(*metadata_cols)
    staged_tables = {
        "races": _build_races(documents)
        .join(tank_table(logs), "race_id", "left")
        .join(doc_meta, "race_id"),
        "race_entrants": _build_entrants(documents).join(doc_meta, "race_id"),
        "ranking_entries": _build_ranking(documents).join(doc_meta, "race_id"),
        "checkpoint_times": _build_checkpoints(documents).join(doc_meta, "race_id"),
        "race_compounds": _build_compounds(logs).join(log_meta, "race_id"),
        "car_events": _build_car_events(logs).join(log_meta, "race_id"),
        RACE_NAMES_TABLE: doc_meta.union(log_meta)
        .select(F.col("race_id").alias("race_name"), "number")
        .distinct(),
    }
    tables = {
        name: df.withColumn("race_id", F.col("number"))
        for name, df in staged_tables.items()
    }
    tables["tracks"] = _build_tracks(documents)
    return {
        name: df.to(StructType.fromDDL(OUTPUT_SCHEMAS[name]))
        for name, df in tables.items()
    }


def _with_track_id(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("level.guid").isNotNull()).withColumn(
        "track_id", F.xxhash64("level.guid")
    )


def _build_tracks(documents: DataFrame) -> DataFrame:
    """Return one row per track, with the attributes from its latest document."""
    attributes = F.struct(
        F.col("level.guid").alias("track_guid"),
        F.col("level.name").alias("track_name"),
        F.col("level.makerId").try_cast("bigint").alias("track_maker_id"),
        F.col("level.levelType").alias("track_type"),
        "checkpoint_to_sector",
        "sector_to_checkpoint",
    )
    latest = (
        _with_track_id(documents)
        .groupBy("track_id")
        .agg(F.max_by(attributes, arrival_order()).alias("track"))
    )
    return latest.select("track_id", "track.*")


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Returns null for invalid input."""
    has_offset = text.rlike(r"(Z|:[0-9.]+[+-][0-9:]+)\z")
    return (
        F.when(has_offset, text)
        .otherwise(F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def _build_races(documents: DataFrame) -> DataFrame:
    return _with_track_id(documents).withColumns(
        {
            "utc_start_time": F.coalesce(
                _parse_utc_timestamp(F.col("utc_start_time")), "received_at"
            ),
            "max_time_ticks": F.col("max_time_without_start_time"),
            "countdown_ticks": F.col("start_time"),
            "hotlapping": F.coalesce("hotlapping", F.lit(False)),
        }
    )


def _build_entrants(documents: DataFrame) -> DataFrame:
    """Build the entrants table. AI drivers have ``steam_id`` 0 in the files and null in the feed."""
    start_times = documents.select(
        "race_id", F.posexplode("player_stats.startTime").alias("index", "start_ticks")
    )
    return (
        build_driver_table(documents)
        .join(start_times, ["race_id", "index"], "left")
        .withColumnsRenamed({"index": "driver_index", "name": "driver_name"})
        .withColumn("steam_id", F.nullifzero(F.col("steam_id").try_cast("bigint")))
    )


def _build_ranking(documents: DataFrame) -> DataFrame:
    """Build the ranking entries, deduplicated to the best-ranked entry per race and driver."""
    entries = documents.select(
        "race_id", F.posexplode("race_ranking").alias("entry_index", "entry")
    )
    result = F.struct(
        "entry_index",
        F.col("entry.time").alias("finish_ticks"),
        F.col("entry.lapsCompleted").alias("laps_completed"),
        F.col("entry.lastCheckpoint").alias("last_checkpoint"),
    )
    ranked = entries.withColumn("driver_index", F.col("entry.playerIndex")).filter(
        F.col("driver_index").isNotNull()
    )
    return (
        ranked.groupBy(*DRIVE_KEY)
        .agg(F.min(result).alias("result"))
        .select(*DRIVE_KEY, "result.*")
    )


def _build_checkpoints(documents: DataFrame) -> DataFrame:
    return explode_passes(documents).withColumnsRenamed(
        {"ticks": "cp_ticks", "flags": "lap_c_flag"}
    )


def _build_compounds(logs: ParsedLogs) -> DataFrame:
    return compound_table(logs).withColumnsRenamed(
        {"slot": "tire_compound", "name": "compound_name"}
    )


def _build_car_events(logs: ParsedLogs) -> DataFrame:
    """Build the car events. The feed has no negative compound indices, so resolve them from the end of the slots."""
    slot_counts = (
        compound_table(logs)
        .groupBy("race_id")
        .agg(F.count("*").cast("int").alias("slots"))
    )
    raw_index = F.col("tire_compound")
    slot = F.when(
        raw_index.between(-F.col("slots"), -1), raw_index + F.col("slots")
    ).otherwise(raw_index)
    return (
        typed_events(logs)
        .join(slot_counts, "race_id", "left")
        .withColumn("tire_compound", slot)
        .withColumnsRenamed(
            {"driver_id": "driver_index", "time": "event_ticks", "type": "event_type"}
        )
    )


def write_feed_tables(
    documents: DataFrame, logs: ParsedLogs, output_dir: str
) -> DataFrame:
    """Write the feed tables to the data directory ``output_dir`` and return their row counts.

    Fails if a table already exists, so that an import cannot overwrite a live feed. Also fails on a hash
    collision between race names, which only becomes likely with billions of races.
    """
    spark = documents.sparkSession
    with cached(documents), cached(logs.files), cached(logs.preamble):
        tables = build_feed_tables(documents, logs)
        names_by_id = (
            tables[RACE_NAMES_TABLE]
            .groupBy("race_id")
            .agg(F.collect_set("race_name").alias("names"))
        )
        if collision := names_by_id.filter(F.size("names") > 1).first():
            raise ValueError(
                f"The races {collision['names']} would get the same id. Rename one of them."
            )
        paths = {name: f"{output_dir}/{name}.parquet" for name in tables}
        run_concurrently(
            spark,
            [partial(df.write.parquet, paths[name]) for name, df in tables.items()],
        )
    written_tables = (
        spark.read.schema(OUTPUT_SCHEMAS[name])
        .parquet(path)
        .select(F.lit(name).alias("table_name"))
        for name, path in paths.items()
    )
    return (
        reduce(DataFrame.union, written_tables)
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )


def import_race_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the exported races as feed tables in a new data directory and return their row counts."""
    output_dir = output_dir or new_scratch_path(spark, "imported-feed")
    return write_feed_tables(
        read_documents(spark, data_dir), read_logs(spark, data_dir), output_dir
    )
