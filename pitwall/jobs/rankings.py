"""Rebuild missing final rankings from race logs, and keep an audit trail of ranking corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import FINISHED, LAP
from pitwall.functions.clock import epoch_hour, ticks_to_seconds
from pitwall.operators.ordered import max_before, with_running_aggregates
from pitwall.plans.archive.pairing import get_logged_accounts
from pitwall.plans.logs.events import LOG_DRIVE, typed_events
from pitwall.plans.logs.lines import ParsedLogs, read_logs
from pitwall.plans.results.tables import read_documents
from pitwall.session import materialize, new_scratch_path
from pitwall.sources.batches import append_new
from pitwall.sources.deliveries import DELIVERY_KEY
from pitwall.sources.documents import parse_documents, filter_readable_documents
from pitwall.sources.inventory import race_histories
from pitwall.sources.tables import DRIVE_KEY, read_table

COMPLETED_RANKINGS_TABLE = "completed_rankings"
CORRECTIONS_TABLE = "corrections"
DELIVERED_RANKINGS_TABLE = "delivered_rankings"

CHANGE_KEY = ["file_id", "previous_file_id", "driver_index"]


def _build_log_standings(logs: ParsedLogs) -> DataFrame:
    """Build a ``standings`` map per race, from each driver with events to their ``position``, ``laps`` and ``time``."""
    last_crossing = F.max(
        F.when(F.col("type").isin(LAP, FINISHED), F.struct("laps", "time"))
    )
    agg_exprs = [
        F.coalesce(last_crossing["laps"], F.lit(0)).alias("laps"),
        last_crossing["time"].alias("time"),
    ]
    position = F.rank().over(
        Window.partitionBy("race_id").orderBy(F.desc("laps"), F.asc_nulls_last("time"))
    )
    drivers = (
        typed_events(logs)
        .groupBy(*LOG_DRIVE)
        .agg(*agg_exprs)
        .withColumn("position", position)
    )
    entries = F.collect_list(
        F.struct("driver_id", F.struct("position", "laps", "time"))
    )
    return drivers.groupBy("race_id").agg(
        F.map_from_entries(entries).alias("standings")
    )


def complete_rankings(documents: DataFrame, logs: ParsedLogs) -> DataFrame:
    """Return one row per driver who is ranked in a race's document or has events in its log.

    If the game ranked any driver, ``source`` is ``result`` and ``position`` is the driver's first entry in that
    ranking. Otherwise ``source`` is ``log`` and ``position`` falls back to ``log_position``: most laps first, then
    the earliest final line crossing, with ties ranked 1, 1, 3. Each side has one row per race, no larger than its
    source file, so a single join combines them.
    """
    log_df = logs.files.join(_build_log_standings(logs), "race_id", "left").join(
        get_logged_accounts(logs), "race_id", "left"
    )
    results_df = documents.select(
        "race_id",
        F.col("race_ranking.playerIndex").alias("ranked"),
        "players.player.id",
    )
    ranked_drivers = F.coalesce(F.array_compact("ranked"), F.array())
    all_drivers = F.array_union(
        ranked_drivers, F.coalesce(F.map_keys("standings"), F.array())
    )
    standing = F.try_element_at("standings", "driver_index")
    has_result = F.size(ranked_drivers) > 0
    result_position = F.nullif(
        F.array_position("ranked", F.col("driver_index")), F.lit(0)
    ).cast("int")
    return (
        results_df.join(log_df, "race_id", "full")
        .withColumn("driver_index", F.explode(all_drivers))
        .select(
            *DRIVE_KEY,
            F.coalesce(
                F.get("id", "driver_index"), F.try_element_at("logged", "driver_index")
            ).alias("steam_id"),
            F.when(has_result, "result").otherwise("log").alias("source"),
            F.when(has_result, result_position)
            .otherwise(standing["position"])
            .alias("position"),
            standing["position"].alias("log_position"),
            standing["laps"].alias("log_laps"),
            ticks_to_seconds(standing["time"]).alias("log_time"),
        )
    )


def write_completed_rankings(
    documents: DataFrame, logs: ParsedLogs, output_dir: str
) -> DataFrame:
    """Overwrite the ``completed_rankings`` table and return it."""
    rankings = complete_rankings(documents, logs)
    path = f"{output_dir}/{COMPLETED_RANKINGS_TABLE}"
    rankings.write.parquet(path, mode="overwrite")
    return rankings.sparkSession.read.schema(rankings.schema).parquet(path)


def delivered_rankings(result_files: DataFrame) -> DataFrame:
    """Return each delivery with its parsed ``race_ranking``, or with the ``fault`` that makes it unreadable."""
    return parse_documents(result_files).select(
        *DELIVERY_KEY, "file_name", "fault", "race_ranking"
    )


def find_corrections(deliveries: DataFrame) -> DataFrame:
    """Diff each readable row of :func:`delivered_rankings` against the race's previous readable one, by driver.

    A driver is ``added``, ``removed``, ``amended`` (time or distance changed) or ``moved`` (only the position changed,
    due to changes to other drivers). If a driver is listed twice, the first entry is used.
    """
    rankings = filter_readable_documents(deliveries)
    order_cols = ["received_at", "file_id"]
    previous = max_before(F.struct(*order_cols, "race_ranking"))
    with_previous = with_running_aggregates(
        rankings, ["race_id"], order_cols, epoch_hour("received_at"), previous=previous
    )
    old_ranking, new_ranking, old_entry, new_entry = map(
        F.col, ["previous.race_ranking", "race_ranking", "old", "new"]
    )

    def get_drivers(ranking: Column) -> Column:
        return F.coalesce(F.array_compact(ranking["playerIndex"]), F.array())

    def get_driver_entry(ranking: Column) -> Column:
        position = F.array_position(ranking["playerIndex"], F.col("driver_index")).cast(
            "int"
        )
        return F.get(ranking, position - 1).withField("position", position)

    change_type = (
        F.when(old_entry.isNull(), "added")
        .when(new_entry.isNull(), "removed")
        .when(
            old_entry.dropFields("position") != new_entry.dropFields("position"),
            "amended",
        )
        .when(old_entry["position"] != new_entry["position"], "moved")
    )
    field_getters = {
        "position": lambda entry: entry["position"],
        "time": lambda entry: ticks_to_seconds(entry["time"]),
        "laps": lambda entry: entry["lapsCompleted"],
    }
    return (
        with_previous.filter(
            F.isnotnull("previous") & ~old_ranking.eqNullSafe(new_ranking)
        )
        .withColumn(
            "driver_index",
            F.explode(
                F.array_union(get_drivers(old_ranking), get_drivers(new_ranking))
            ),
        )
        .withColumns(
            {"old": get_driver_entry(old_ranking), "new": get_driver_entry(new_ranking)}
        )
        .select(
            "race_id",
            "file_id",
            F.col("previous.file_id").alias("previous_file_id"),
            "received_at",
            "driver_index",
            change_type.alias("change"),
            *(
                getter(F.col(side)).alias(f"{side}_{name}")
                for name, getter in field_getters.items()
                for side in ["old", "new"]
            ),
        )
        .filter(F.isnotnull("change"))
    )


def record_corrections(result_files: DataFrame, output_dir: str) -> DataFrame:
    """Append new changes to the ``corrections`` audit table and return its current rows for the given races.

    Parsed rankings are stored alongside it, so a run parses only new deliveries and does not need earlier ones as
    input. A late-arriving delivery that falls between two others is compared with both. The table is append-only, so
    the superseded comparison of those two remains stored but is no longer returned.
    """
    deliveries = race_histories(
        result_files, f"{output_dir}/{DELIVERED_RANKINGS_TABLE}", delivered_rankings
    )
    changes = materialize(find_corrections(deliveries), "corrections")
    path = f"{output_dir}/{CORRECTIONS_TABLE}"
    append_new(changes, path, CHANGE_KEY)
    audit_df = result_files.sparkSession.read.schema(changes.schema).parquet(path)
    return audit_df.join(changes, CHANGE_KEY, "left_semi").select(*changes.columns)


def recover_race_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a final ranking for every race, rebuilding it from the log if the game provided none."""
    output_dir = output_dir or new_scratch_path(spark, "rankings")
    return write_completed_rankings(
        read_documents(spark, data_dir), read_logs(spark, data_dir), output_dir
    )


def result_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record an audit trail of the drivers that each redelivered result removed, added, amended or moved."""
    result_files = read_table(spark, data_dir, "result_files")
    return record_corrections(
        result_files, output_dir or new_scratch_path(spark, "rankings")
    )
