"""Live metrics from car events: pit-aware laps and pit stop durations, recomputed when late events arrive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.car import PIT_IN, PIT_OUT, is_pit_event
from pitwall.functions.clock import TICKS_PER_SECOND, ticks_to_seconds
from pitwall.operators.lap_assembly import assemble_laps
from pitwall.plans.strategy.laps import to_lap_events, with_car_condition
from pitwall.session import new_scratch_path
from pitwall.sources.buckets import (
    BucketUpdate,
    drive_bucket,
    read_buckets,
    store_distinct_rows,
)
from pitwall.sources.lookups import PageExtent, iter_page_extents
from pitwall.sources.tables import DRIVE_KEY, read_tables, stream_table
from pitwall.streaming.runner import for_each_batch

LIVE_LAPS_TABLE = "live_laps"
PIT_TIMES_TABLE = "pit_times"

LIVE_LAP_COLUMNS = [
    "time_start",
    "time_end",
    "lap_time",
    "tire_compound_start",
    "is_inlap",
    "is_outlap",
    "tire_perc_avg",
    "fuel_perc_avg",
    "hit_points_avg",
    "fuel_used",
    "tire_used",
]

MAX_STOP_TICKS = 60 * TICKS_PER_SECOND


def _start_derived_table(
    events: DataFrame,
    transform_fn: Callable[[DataFrame, PageExtent], DataFrame],
    output_dir: str,
    table: str,
    every: str | None,
) -> StreamingQuery:
    """Incrementally maintain ``table`` as the result of ``transform_fn`` over all deduplicated events.

    ``transform_fn`` must process each drive independently. It receives only the drives that have new events; all
    other drives keep their stored rows.
    """
    path = f"{output_dir}/{table}"

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        for page in iter_page_extents(batch_df):
            stored_events = store_distinct_rows(
                page.rows, batch, f"{path}_events", page.buckets
            )
            changed_keys = (
                stored_events.filter(F.col("since") == batch)
                .select(*DRIVE_KEY)
                .distinct()
            )
            recomputed_df = transform_fn(
                stored_events.join(changed_keys, DRIVE_KEY, "left_semi"), page
            )
            update = BucketUpdate(batch_df.sparkSession, path, batch, page.buckets)
            unchanged_df = update.stored(recomputed_df.schema).join(
                changed_keys, DRIVE_KEY, "left_anti"
            )
            update.replace(
                recomputed_df.unionByName(unchanged_df).select("*", drive_bucket())
            )

    return for_each_batch(
        events.select("*", drive_bucket()), process_batch, output_dir, table, every
    )


def start_live_laps(
    car_events: DataFrame,
    compounds: DataFrame,
    races: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``live_laps`` consistent with a batch run over all events received so far.

    Laps are reassembled for each drive that has new events, which can insert, update or delete laps.
    """

    def build_laps(events: DataFrame, page: PageExtent) -> DataFrame:
        completed_laps = assemble_laps(events, DRIVE_KEY, compound_from_pit_out=True)
        enriched_laps = with_car_condition(
            completed_laps, page.narrow(compounds), page.narrow(races)
        )
        return enriched_laps.select(*DRIVE_KEY, "lap", *LIVE_LAP_COLUMNS)

    return _start_derived_table(
        to_lap_events(car_events), build_laps, output_dir, LIVE_LAPS_TABLE, every
    )


def read_live_laps(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of ``live_laps``."""
    return read_buckets(spark, f"{output_dir}/{LIVE_LAPS_TABLE}")


def start_pit_times(
    car_events: DataFrame,
    output_dir: str,
    every: str | None = None,
    max_stop_ticks: int = MAX_STOP_TICKS,
) -> StreamingQuery:
    """Start a query that matches each pit entry to the exits that follow within ``max_stop_ticks`` on the same lap.

    A stream-stream outer join would emit an unmatched entry only after the watermark had passed. Here an
    entry is written immediately with a null exit, and that row is replaced if an exit arrives.
    """
    pit_events = car_events.filter(is_pit_event("event_type"))
    pit_events = pit_events.select(
        *DRIVE_KEY, "laps", "line_no", "event_type", "event_ticks"
    )
    return _start_derived_table(
        pit_events,
        lambda events, _: _match_pit_stops(events, max_stop_ticks),
        output_dir,
        PIT_TIMES_TABLE,
        every,
    )


def _match_pit_stops(pit_events: DataFrame, max_stop_ticks: int) -> DataFrame:
    def collect_events(event_type: str) -> Column:
        return F.collect_set(
            F.when(
                F.col("event_type") == event_type, F.struct("line_no", "event_ticks")
            )
        )

    def stop_duration_ticks(exit_event: Column) -> Column:
        return exit_event["event_ticks"] - F.col("entry.event_ticks")

    matching_exits = F.filter(
        "exits",
        lambda exit_event: stop_duration_ticks(exit_event).between(0, max_stop_ticks),
    )
    return (
        pit_events.groupBy(*DRIVE_KEY, "laps")
        .agg(
            collect_events(PIT_IN).alias("entries"),
            collect_events(PIT_OUT).alias("exits"),
        )
        .withColumn("entry", F.explode("entries"))
        .withColumn("exit", F.explode_outer(matching_exits))
        .select(
            *DRIVE_KEY,
            "laps",
            F.col("entry.line_no").alias("in_line_no"),
            F.col("exit.line_no").alias("out_line_no"),
            ticks_to_seconds(stop_duration_ticks(F.col("exit"))).alias("duration"),
        )
    )


def read_pit_times(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of ``pit_times``. ``out_line_no`` is null for an entry with no matching exit."""
    return read_buckets(spark, f"{output_dir}/{PIT_TIMES_TABLE}")


def stream_lap_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``live_laps`` from the car events in ``data_dir`` and return the table."""
    output_dir = output_dir or new_scratch_path(spark, "live-cars")
    compounds, races = read_tables(spark, data_dir, "race_compounds", "races")
    start_live_laps(
        stream_table(spark, data_dir, "car_events"), compounds, races, output_dir
    ).awaitTermination()
    return read_live_laps(spark, output_dir)


def stream_pit_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``pit_times`` from the car events in ``data_dir`` and return the table."""
    output_dir = output_dir or new_scratch_path(spark, "live-cars")
    start_pit_times(
        stream_table(spark, data_dir, "car_events"), output_dir
    ).awaitTermination()
    return read_pit_times(spark, output_dir)
