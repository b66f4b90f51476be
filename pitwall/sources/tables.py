"""Schemas and readers for the Parquet tables, each stored at ``<data_dir>/<name>.parquet`` as a file or directory."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import enable_skew_join_optimization

DELIVERY_SCHEMA = (
    "file_id BIGINT, file_name STRING, received_at TIMESTAMP, file_text STRING"
)

SCHEMAS = {
    "result_files": DELIVERY_SCHEMA,
    "log_files": DELIVERY_SCHEMA,
    "tracks": """
        track_id BIGINT, track_guid STRING, track_name STRING, track_maker_id BIGINT, track_type STRING,
        checkpoint_to_sector ARRAY<INT>, sector_to_checkpoint ARRAY<INT>""",
    "races": """
        race_id BIGINT, utc_start_time TIMESTAMP, host STRING, event_type STRING, track_id BIGINT,
        finished_state STRING, max_laps INT, max_time_ticks BIGINT, countdown_ticks BIGINT,
        hotlapping BOOLEAN, max_fuel DOUBLE""",
    "race_entrants": """
        race_id BIGINT, driver_index BIGINT, steam_id BIGINT, local_index INT, driver_name STRING,
        ai BOOLEAN, clan STRING, flag STRING, vehicle_name STRING, vehicle_guid STRING,
        start_position INT, start_ticks BIGINT""",
    "ranking_entries": """
        race_id BIGINT, driver_index BIGINT, entry_index INT, finish_ticks BIGINT, laps_completed INT,
        last_checkpoint INT""",
    "race_compounds": """
        race_id BIGINT, tire_compound INT, compound_name STRING, max_wear DOUBLE, max_performance DOUBLE""",
    "checkpoint_times": """
        race_id BIGINT, driver_index BIGINT, lap INT, cp INT, cp_ticks BIGINT, lap_c_flag INT,
        sent_at TIMESTAMP""",
    "car_events": """
        race_id BIGINT, line_no BIGINT, event_ticks BIGINT, event_type STRING, driver_index BIGINT,
        laps INT, fuel DOUBLE, tire_wear DOUBLE, tire_compound INT, hit_points INT, sent_at TIMESTAMP""",
}

# A drive is one car in one race, or one visit to a hotlapping session.
DRIVE_KEY = ["race_id", "driver_index"]

KEY_COLUMNS = ["file_id", *DRIVE_KEY, "lap", "cp", "line_no"]

# Process a backlog in 8 GB micro-batches. Raise maxFileAge because, by default, Spark ignores files more than a
# week older than the newest one it has seen.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(8 << 30), "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Key columns are never null, but Spark reads Parquet columns as nullable. Filtering here keeps joins from adding
    inferred null checks to some scans and not others, which would prevent shuffle reuse between two branches.
    """
    enable_skew_join_optimization(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    not_null_checks = [f"{key} IS NOT NULL" for key in KEY_COLUMNS if key in df.columns]
    return df.filter(" AND ".join(not_null_checks)) if not_null_checks else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    enable_skew_join_optimization(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
