"""Read exported files as deliveries: rows of ``file_id, file_name, received_at, file_text``.

A race can be delivered many times, and the latest valid delivery takes precedence. ``file_text`` preserves the file's
raw bytes, even if they are not valid UTF-8.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.sources.tables import FILE_STREAM_OPTIONS

RESULT_FILE_GLOB = "*.json"
LOG_FILE_GLOB = "*.log"
SUFFIX_PATTERN = r"(\.details\.log|\.log|\.json)\z"

DELIVERY_KEY = ["race_id", "file_id", "received_at"]

BAD_ENCODING = "bad_encoding"

# Estimated rows per parsed file. Sizing a job by file count avoids reading the file contents.
ROWS_PER_FILE = 1000


def stream_deliveries(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream exported files as they arrive in a directory tree.

    Spark reads each path only once, so a corrected file must arrive in a new subdirectory. Spark also skips empty
    and hidden files, which ``streaming.files.watch_folder`` ingests separately.
    """
    files = spark.readStream.load(
        folder,
        format="binaryFile",
        schema="path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
        **FILE_STREAM_OPTIONS,
    )
    return to_deliveries(files)


def file_id() -> Column:
    """Return a file ID hashed from the path and modification time, so a rewritten file gets a new ID."""
    return F.xxhash64("path", "modificationTime").alias("file_id")


def to_deliveries(files: DataFrame) -> DataFrame:
    """Convert rows of ``path, modificationTime, content`` to the delivery schema."""
    return files.select(
        file_id(),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def race_id() -> Column:
    """Derive the race ID from the file name. Names contain other dots, so only known suffixes are stripped."""
    return F.coalesce(
        F.regexp_replace("file_name", SUFFIX_PATTERN, ""), F.lit("")
    ).alias("race_id")


def arrival_order() -> Column:
    """Return the sort key for a race's deliveries; the greatest value is the latest."""
    return F.struct("received_at", "file_id")


def get_latest_per_race(deliveries: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate to the latest delivery for each race.

    Spark also applies the top-1 filter before the shuffle, so a heavily redelivered race shuffles only
    one row per input split. The result is partitioned by race, with one file each, so the downstream
    windows and joins that unpack those files need no further shuffle.
    """
    latest_first = Window.partitionBy("race_id").orderBy(
        F.desc("received_at"), F.desc("file_id"), *tie_breakers
    )
    return (
        deliveries.withColumn("age", F.row_number().over(latest_first))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def get_latest_and_invalid(validated_df: DataFrame) -> DataFrame:
    """Return each race's latest valid delivery and every delivery with a ``fault``, in a single scan and shuffle.

    An invalid delivery has its ``race_id`` replaced by a unique key that cannot collide with a file name.
    """
    unique_key = F.concat_ws("\0", "race_id", "file_id")
    return get_latest_per_race(
        validated_df.withColumn("race_id", F.nvl2("fault", unique_key, "race_id"))
    )


def split_first_and_later(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into the earliest for each race and all the rest."""
    first_file_ids = deliveries.groupBy(race_id()).agg(
        F.min(arrival_order())["file_id"].alias("file_id")
    )
    return deliveries.join(first_file_ids, "file_id", "left_semi"), deliveries.join(
        first_file_ids, "file_id", "left_anti"
    )


def has_text() -> Column:
    """Check that a log delivery is non-empty, valid UTF-8. Truncated logs are still accepted."""
    return (F.col("file_text") != "") & F.is_valid_utf8("file_text")


def validate_logs(log_files: DataFrame) -> DataFrame:
    """Add each log's ``race_id`` and ``fault``, which is ``empty``, ``bad_encoding``, or null for a valid log."""
    fault = (
        F.when(has_text(), None)
        .when(F.col("file_text") != "", BAD_ENCODING)
        .otherwise("empty")
    )
    return log_files.select(
        race_id(),
        "file_id",
        "received_at",
        "file_name",
        "file_text",
        fault.alias("fault"),
    )


def faulty_logs(validated_df: DataFrame) -> DataFrame:
    """Return the invalid logs, with their ``fault`` as ``reason`` and their raw bytes as ``content``."""
    content = F.col("file_text").cast("binary").alias("content")
    invalid_df = validated_df.filter(F.isnotnull("fault"))
    return invalid_df.select(
        race_id(),
        "file_id",
        "received_at",
        "file_name",
        F.col("fault").alias("reason"),
        content,
    )


def get_current_logs(log_files: DataFrame) -> DataFrame:
    """Return the latest valid log for each race."""
    return get_latest_per_race(
        log_files.filter(has_text()).select(
            race_id(), "file_id", "received_at", "file_text"
        )
    )
