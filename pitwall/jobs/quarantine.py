"""Validate deliveries without converting them, and quarantine failures for inspection.

Each delivery's check results are persisted in the output directory, so a run accepts the full archive or an increment.
It parses only new files, validates them against earlier deliveries of the same races, and appends to the quarantine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.archive.catalogue import classify_result_files, extract_file_checks
from pitwall.plans.logs.checks import classify_logs, measure_logs
from pitwall.plans.logs.lines import ParsedLogs, read_logs, get_rejected_lines
from pitwall.session import materialize, new_scratch_path
from pitwall.sources.batches import append_new, missing_from
from pitwall.sources.deliveries import faulty_logs
from pitwall.sources.documents import parse_documents, get_unreadable_files
from pitwall.sources.inventory import pick_deliveries, race_histories
from pitwall.sources.tables import read_table

REJECT_KEY = ["race_id", "file_id"]


def quarantine_files(result_files: DataFrame, output_dir: str) -> DataFrame:
    """Idempotently append unreadable result files, with their rejection reason and text, to ``rejected_files``.

    Returns the status of every known file for the races in ``result_files``.
    """
    path = f"{output_dir}/checked_files"
    file_checks = race_histories(
        result_files,
        path,
        lambda new_files: extract_file_checks(parse_documents(new_files)),
    )
    append_new(
        get_unreadable_files(file_checks), f"{output_dir}/rejected_files", REJECT_KEY
    )
    return classify_result_files(file_checks)


def quarantine_logs(log_files: DataFrame, output_dir: str) -> DataFrame:
    """Idempotently append logs that fail validation, with their raw bytes, to ``rejected_logs``.

    Returns the status of every known log for the races in ``log_files``. A late delivery can reveal that a log from an
    earlier run had shrunk. That log is copied the next time it is in the input, unless it is already quarantined.
    """
    log_metrics = race_histories(log_files, f"{output_dir}/checked_logs", measure_logs)
    statuses = materialize(classify_logs(log_metrics), "log-verdicts")
    path = f"{output_dir}/rejected_logs"
    new_rejects = missing_from(
        statuses.filter(F.isnotnull("fault")), path, REJECT_KEY
    ).select("file_id", "fault")
    faulty_logs(pick_deliveries(log_files, new_rejects)).write.parquet(
        path, mode="append"
    )
    return statuses


def quarantine_lines(logs: ParsedLogs, output_dir: str) -> DataFrame:
    """Write malformed log lines, with their rejection reason, to ``rejected_lines`` and return that table."""
    path = f"{output_dir}/rejected_lines"
    rejects = get_rejected_lines(logs)
    rejects.write.parquet(path, mode="overwrite")
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def validate_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each delivered result file as current, superseded or rejected."""
    result_files = read_table(spark, data_dir, "result_files")
    return quarantine_files(
        result_files, output_dir or new_scratch_path(spark, "quarantine")
    )


def validate_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each delivered log as current, superseded or rejected, and report any validation error."""
    return quarantine_logs(
        read_table(spark, data_dir, "log_files"),
        output_dir or new_scratch_path(spark, "quarantine"),
    )


def log_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the malformed lines in the current logs that conversion skips."""
    return quarantine_lines(
        read_logs(spark, data_dir), output_dir or new_scratch_path(spark, "quarantine")
    )
