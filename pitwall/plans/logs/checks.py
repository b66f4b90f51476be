"""Record counts and file-level data quality checks for delivered logs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import epoch_hour
from pitwall.operators.joins import join_summary
from pitwall.operators.lap_assembly import assemble_laps
from pitwall.operators.ordered import max_before, with_running_aggregates
from pitwall.plans.logs.events import LOG_DRIVE, typed_events
from pitwall.plans.logs.lines import ParsedLogs
from pitwall.session import cached, materialize
from pitwall.sources.deliveries import DELIVERY_KEY, arrival_order, validate_logs

LOG_COUNT_COLUMNS = ["event_count", "bad_lines", "lap_count"]


def _count_contents(logs: ParsedLogs) -> DataFrame:
    """Compute the ``LOG_COUNT_COLUMNS`` for each log. Logs with no typed lines are omitted."""
    is_valid = F.isnull("reason")
    is_invalid = F.isnotnull("reason")
    laps = assemble_laps(typed_events(logs), LOG_DRIVE, compound_from_pit_out=False)
    flag_dfs = [
        logs.events.select(
            "race_id", is_valid.alias("event_count"), is_invalid.alias("bad_lines")
        ),
        *(
            lines.select("race_id", is_invalid.alias("bad_lines"))
            for lines in [logs.players, logs.tires, logs.tanks]
        ),
        laps.select("race_id", F.lit(True).alias("lap_count")),
    ]
    flags = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flag_dfs
    )
    return flags.groupBy("race_id").agg(
        *(F.count_if(name).alias(name) for name in LOG_COUNT_COLUMNS)
    )


def measure_logs(log_files: DataFrame) -> DataFrame:
    """Return each delivery's validation fault and the ``LOG_COUNT_COLUMNS`` it would have as its race's current log."""
    validated = validate_logs(log_files)
    # Parse each delivery as a separate race, keyed by file id, to avoid skew when a race is redelivered many times.
    file_key = F.col("file_id").cast("string").alias("race_id")
    logs = ParsedLogs(
        validated.filter(F.isnull("fault"))
        .select(file_key, "file_text")
        .repartition("race_id")
    )
    with cached(logs.files):
        counts = _count_contents(logs).select(
            F.col("race_id").cast("long").alias("file_id"), *LOG_COUNT_COLUMNS
        )
        log_stats = validated.select(*DELIVERY_KEY, "file_name", "fault").join(
            counts, "file_id", "left"
        )
        return materialize(log_stats.fillna(0, LOG_COUNT_COLUMNS), "log-counts")


def classify_logs(log_stats: DataFrame) -> DataFrame:
    """Return the ``status``, ``fault`` and counts of each delivery in the output of :func:`measure_logs`.

    Logs with an ``empty`` or ``bad_encoding`` fault are ``rejected``. Of the remaining logs, the latest per race is
    ``current`` and the rest are ``superseded``. These faults are reported but do not affect the status:
    ``no_events``, ``shrunk`` (an earlier delivery of the race had more events) and ``no_laps``.
    """
    event_count = F.col("event_count")
    order_by = ["received_at", "file_id"]
    latest = (
        log_stats.filter(F.isnull("fault"))
        .groupBy("race_id")
        .agg(F.max(arrival_order()).alias("latest"))
    )
    with_prior_max = with_running_aggregates(
        log_stats,
        ["race_id"],
        order_by,
        epoch_hour("received_at"),
        most_before=max_before(event_count),
    )
    status = F.when(F.isnotnull("fault"), "rejected").when(
        arrival_order() == F.col("latest"), "current"
    )
    content_fault = F.when(event_count == 0, "no_events").when(
        F.col("most_before") > event_count, "shrunk"
    )
    return join_summary(with_prior_max, latest, ["race_id"], "left").select(
        "file_id",
        "race_id",
        status.otherwise("superseded").alias("status"),
        F.coalesce(
            "fault", content_fault.when(F.col("lap_count") == 0, "no_laps")
        ).alias("fault"),
        *LOG_COUNT_COLUMNS,
    )
