"""Streaming host activity metrics: event load and race nights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.car import PIT_IN
from pitwall.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_hour,
    ticks_to_timestamp,
    exceeds_time_gap,
)
from pitwall.session import cached, new_scratch_path
from pitwall.sources.buckets import (
    day_bucket,
    drive_bucket,
    merge_into_buckets,
    read_buckets,
    store_distinct_rows,
)
from pitwall.sources.lookups import PageExtent, iter_page_extents
from pitwall.sources.pages import union_page_results
from pitwall.sources.tables import DRIVE_KEY, read_table, stream_table
from pitwall.streaming.runner import for_each_batch

HOST_LOAD_TABLE = "host_load"
RACE_NIGHTS_TABLE = "race_nights"

LOAD_COUNT_COLUMNS = ["event_count", "cars", "pit_entries", "late_events"]
LOAD_WINDOW = "10 minutes"
LOAD_SLIDE = "5 minutes"
LATE_AFTER_SECONDS = 60


def start_host_load(
    car_events: DataFrame, races: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count events, cars, pit entries and late events per host in sliding windows.

    Each micro-batch adds only previously unseen events. The distinct car count is exact without storing a set per
    window: a car increments a window's count only when all of its events in that window are new.
    """
    path = f"{output_dir}/{HOST_LOAD_TABLE}"
    hosted_races = races.filter(F.col("host").isNotNull()).select(
        "race_id", "host", "utc_start_time"
    )
    event_time = ticks_to_timestamp("utc_start_time", "event_ticks")
    window_start = F.window(event_time, LOAD_WINDOW, LOAD_SLIDE)["start"]

    def compute_load_deltas(page: PageExtent, batch_id: int) -> DataFrame:
        is_new = F.col("since") == batch_id
        drive_deltas = (
            store_distinct_rows(page.rows, batch_id, f"{path}_events", page.buckets)
            .join(page.narrow(hosted_races), "race_id")
            .withColumn("window_start", window_start)
            .groupBy("host", "window_start", *DRIVE_KEY)
            .agg(
                F.count_if(is_new).alias("event_count"),
                F.bool_and(is_new).cast("long").alias("cars"),
                F.count_if(is_new & (F.col("event_type") == PIT_IN)).alias(
                    "pit_entries"
                ),
                F.count_if(
                    is_new & exceeds_time_gap("sent_at", event_time, LATE_AFTER_SECONDS)
                ).alias("late_events"),
            )
        )
        return _aggregate_load(drive_deltas.filter("event_count > 0"))

    def update_host_load(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            union_page_results(
                compute_load_deltas(page, batch_id)
                for page in iter_page_extents(batch_df)
            )
        ) as deltas:
            merge_into_buckets(deltas, batch_id, path, _aggregate_load)

    events = car_events.select(
        drive_bucket(), *DRIVE_KEY, "line_no", "event_type", "event_ticks", "sent_at"
    )
    return for_each_batch(events, update_host_load, output_dir, HOST_LOAD_TABLE, every)


def _aggregate_load(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("host", "window_start").agg(
        *(F.sum(name).alias(name) for name in LOAD_COUNT_COLUMNS)
    )
    return totals.select("*", day_bucket("window_start"))


def read_host_load(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current load counts per host and window."""
    return read_buckets(spark, f"{output_dir}/{HOST_LOAD_TABLE}")


def start_race_nights(
    races: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each host's races into race nights, in which consecutive races start at most an hour apart.

    A night is stored as one interval per UTC day, so a micro-batch touches only the days it contains, even if a
    host is continuously active.
    """

    def update_nights(batch_df: DataFrame, batch_id: int) -> None:
        # Races in the same clock hour always share a night, so pre-aggregate to at most 24 intervals per host and day.
        hourly_intervals = batch_df.groupBy(
            day_bucket("utc_start_time"),
            "host",
            epoch_hour("utc_start_time").alias("hour"),
        ).agg(
            F.min("utc_start_time").alias("first_start"),
            F.max("utc_start_time").alias("last_start"),
            F.count("*").alias("race_count"),
            F.collect_set("track_id").alias("tracks"),
            F.sum(F.coalesce("max_laps", F.lit(0))).alias("planned_laps"),
        )
        merge_into_buckets(
            hourly_intervals.drop("hour"),
            batch_id,
            f"{output_dir}/{RACE_NIGHTS_TABLE}",
            lambda df: _merge_intervals(df, "bucket", "host"),
        )

    return for_each_batch(
        races.filter(F.col("host").isNotNull()),
        update_nights,
        output_dir,
        RACE_NIGHTS_TABLE,
        every,
    )


def _merge_intervals(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Within each group, merge intervals that overlap or are at most an hour apart."""
    start_order_window = Window.partitionBy(*group_cols).orderBy("first_start")
    previous_max_start = F.max("last_start").over(
        start_order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_a_break",
            exceeds_time_gap("first_start", previous_max_start, SECONDS_PER_HOUR),
        )
        .withColumn("night", F.count_if("after_a_break").over(start_order_window))
        .groupBy(*group_cols, "night")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("race_count").alias("race_count"),
            F.array_distinct(F.flatten(F.collect_set("tracks"))).alias("tracks"),
            F.sum("planned_laps").alias("planned_laps"),
        )
        .drop("night")
    )


def read_race_nights(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all race nights, including those in progress, merged across day boundaries."""
    nights = _merge_intervals(
        read_buckets(spark, f"{output_dir}/{RACE_NIGHTS_TABLE}"), "host"
    )
    return nights.withColumn(
        "tracks", F.array_size("tracks").cast("long")
    ).withColumnRenamed("tracks", "track_count")


def stream_host_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available car events in ``data_dir`` and return the updated host load counts."""
    output_dir = output_dir or new_scratch_path(spark, "live-hosts")
    car_events = stream_table(spark, data_dir, "car_events")
    start_host_load(
        car_events, read_table(spark, data_dir, "races"), output_dir
    ).awaitTermination()
    return read_host_load(spark, output_dir)


def stream_race_nights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available races in ``data_dir`` and return the updated race nights."""
    output_dir = output_dir or new_scratch_path(spark, "live-hosts")
    start_race_nights(
        stream_table(spark, data_dir, "races"), output_dir
    ).awaitTermination()
    return read_race_nights(spark, output_dir)
