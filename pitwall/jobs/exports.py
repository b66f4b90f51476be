"""Human-readable CSV exports: the combined lap table, per-race lap sheets and the driver list."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.archive.pairing import build_combined_lap_table
from pitwall.plans.logs.laps import lap_detail_table
from pitwall.plans.logs.lines import ParsedLogs, read_logs
from pitwall.plans.results.tables import build_driver_table, read_documents
from pitwall.session import new_scratch_path, limit_task_size
from pitwall.sources.csv_files import (
    read_csv,
    read_csv_per_race,
    write_csv,
    write_csv_per_race,
)
from pitwall.sources.deliveries import ROWS_PER_FILE

RACE_SHEETS_TABLE = "race_sheets"


def export_combined_laps(
    documents: DataFrame, logs: ParsedLogs, output_dir: str
) -> DataFrame:
    """Write the laps from result documents and logs to one CSV table, ``combined_laps``, and return it.

    The result is not read back from disk, because CSV cannot distinguish an empty name from null.
    """
    laps = build_combined_lap_table(documents, logs)
    write_csv(laps, f"{output_dir}/combined_laps", ["driver_index", "lap"])
    return laps


def export_sheets(logs: ParsedLogs, output_dir: str) -> None:
    """Write each race's lap details, sorted by lap and driver, to ``race_sheets/race=<race_id>``.

    Only the partitions for races in ``logs`` are overwritten, including races whose corrected log has no laps.
    """
    with limit_task_size(logs.files, ROWS_PER_FILE):
        write_csv_per_race(
            lap_detail_table(logs),
            logs.files,
            output_dir,
            RACE_SHEETS_TABLE,
            ["lap", "driver_id"],
        )


def export_drivers(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write the driver table as CSV to ``result_drivers`` and read it back with the original schema."""
    path = f"{output_dir}/result_drivers"
    drivers = build_driver_table(documents)
    write_csv(drivers, path, ["index"])
    return read_csv(documents.sparkSession, path, drivers.schema)


def combine_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one lap table that combines timing from result documents with car telemetry from logs."""
    output_dir = output_dir or new_scratch_path(spark, "exports")
    return export_combined_laps(
        read_documents(spark, data_dir), read_logs(spark, data_dir), output_dir
    )


def export_race_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export an organiser's lap sheet per logged race, and return the rows of all sheets in the output directory."""
    logs = read_logs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "exports")
    export_sheets(logs, output_dir)
    sheets = read_csv_per_race(
        spark, f"{output_dir}/{RACE_SHEETS_TABLE}", lap_detail_table(logs).schema
    )
    return sheets.select(
        "race_id", "row_no", "lap", "driver_id", "lap_time", "position_end"
    )


def reload_exported_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the driver table through CSV. The only change is that empty strings become null."""
    return export_drivers(
        read_documents(spark, data_dir),
        output_dir or new_scratch_path(spark, "exports"),
    )
