"""Status of each delivered file and the file inventory of each race."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.joins import join_summary
from pitwall.session import materialize
from pitwall.sources.deliveries import DELIVERY_KEY, arrival_order, has_text, race_id
from pitwall.sources.documents import parse_documents
from pitwall.sources.tables import read_tables

# Documents that match on these columns describe the same race, regardless of file name.
FINGERPRINT_COLUMNS = ["utc_start_time", "host", "track_guid"]


def extract_file_checks(parsed: DataFrame) -> DataFrame:
    """Project parsed deliveries to the columns needed by :func:`classify_result_files` and the quarantine."""
    required_arrays = ["players", "race_ranking", "lap_ranking", "player_stats"]
    min_size = F.least(
        *(F.coalesce(F.array_size(name), F.lit(0)) for name in required_arrays)
    )
    is_incomplete = F.when(F.col("fault").isNull(), min_size == 0)
    return parsed.select(
        *DELIVERY_KEY, "file_name", "fault", "raw", is_incomplete.alias("incomplete")
    )


def classify_result_files(file_checks: DataFrame) -> DataFrame:
    """Set each result file's status to ``current``, ``superseded``, or its validation fault.

    A readable file is ``incomplete`` if it lacks players, either ranking or checkpoint times.
    """
    latest = (
        file_checks.filter(F.col("fault").isNull())
        .groupBy("race_id")
        .agg(F.max(arrival_order()).alias("latest"))
    )
    version_status = F.when(arrival_order() == F.col("latest"), "current").otherwise(
        "superseded"
    )
    return join_summary(file_checks, latest, ["race_id"], "left").select(
        "file_id",
        "race_id",
        F.coalesce("fault", version_status).alias("status"),
        "incomplete",
    )


def catalogue_races(result_files: DataFrame, log_files: DataFrame) -> DataFrame:
    """Return each race's delivery counts, its current result and log files, and the race it duplicates, if any.

    Among duplicates, the document with the smallest file id is treated as the original.
    """
    document = F.struct(
        "received_at",
        "file_id",
        "utc_start_time",
        "host",
        F.col("level.guid").alias("track_guid"),
    )
    results = materialize(
        parse_documents(result_files)
        .groupBy("race_id")
        .agg(
            F.count("*").alias("result_deliveries"),
            F.max(F.when(F.col("fault").isNull(), document)).alias("doc"),
        )
        .select("race_id", "result_deliveries", "doc.*")
        .withColumnRenamed("file_id", "result_file_id"),
        "result-catalogue",
    )
    logs = log_files.groupBy(race_id()).agg(
        F.count("*").alias("log_deliveries"),
        F.max(F.when(has_text(), arrival_order()))["file_id"].alias("log_file_id"),
    )
    originals = results.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min_by("race_id", "result_file_id").alias("original")
    )
    has_result = F.col("result_file_id").isNotNull()
    has_log = F.col("log_file_id").isNotNull()
    status = (
        F.when(has_result & has_log, "both")
        .when(has_result, "result_only")
        .when(has_log, "log_only")
    )
    return (
        join_summary(results, originals, FINGERPRINT_COLUMNS, "left")
        .join(logs, "race_id", "full")
        .select(
            "race_id",
            F.coalesce("result_deliveries", F.lit(0)).alias("result_deliveries"),
            F.coalesce("log_deliveries", F.lit(0)).alias("log_deliveries"),
            "result_file_id",
            "log_file_id",
            status.otherwise("unusable").alias("status"),
            F.nullif("original", "race_id").alias("copy_of"),
        )
    )


def race_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue of all races with at least one delivered file."""
    return catalogue_races(*read_tables(spark, data_dir, "result_files", "log_files"))
