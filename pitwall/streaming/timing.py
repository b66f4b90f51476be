"""Live timing from the checkpoint feed: lap times, personal bests and the running order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.races import (
    filter_to_competitive_races,
    with_steam_id,
    with_track_id,
)
from pitwall.operators.spans import filter_line_crossings, filter_timed_passes
from pitwall.session import cached, new_scratch_path
from pitwall.sources.batches import ChangeTable, read_batches, write_batch
from pitwall.sources.buckets import (
    drive_bucket,
    merge_into_buckets,
    race_bucket,
    read_buckets,
    store_distinct_rows,
)
from pitwall.sources.lookups import PageExtent, iter_page_extents, prune_lookup_by_races
from pitwall.sources.pages import union_page_results
from pitwall.sources.tables import DRIVE_KEY, read_table, read_tables, stream_table
from pitwall.streaming.runner import for_each_batch

LAP_TIMES_TABLE = "lap_times"
PERSONAL_BESTS_TABLE = "personal_bests"
RUNNING_ORDER_TABLE = "running_order"

TRACK_PLAYER_KEY = ["track_id", "steam_id"]

BEST_LAP_SCHEMA = """
    track_id BIGINT, steam_id BIGINT, best_lap DOUBLE, race_id BIGINT, driver_index BIGINT, lap INT,
    clean_laps BIGINT"""


def _select_crossings(checkpoints: DataFrame) -> DataFrame:
    return filter_line_crossings(checkpoints).select(
        drive_bucket(), *DRIVE_KEY, "lap", "cp_ticks", "lap_c_flag", "sent_at"
    )


def _store_crossings_and_get_new_laps(
    page: PageExtent, batch_id: int, table_path: str
) -> DataFrame:
    """Store a page of line crossings in a companion state table and return the laps completed by this batch."""
    stored_crossings = store_distinct_rows(
        page.rows, batch_id, f"{table_path}_crossings", page.buckets
    )
    next_crossing = F.lead(F.struct("lap", "cp_ticks", "sent_at", "since")).over(
        Window.partitionBy(*DRIVE_KEY).orderBy("lap")
    )
    lap_ticks = F.col("end.cp_ticks") - F.col("cp_ticks")
    return (
        stored_crossings.withColumn("end", next_crossing)
        .filter(
            (F.col("end.lap") - 1 == F.col("lap"))
            & (lap_ticks > 0)
            & (F.greatest("since", "end.since") == batch_id)
        )
        .select(
            *DRIVE_KEY,
            "lap",
            ticks_to_seconds(lap_ticks).alias("lap_time"),
            F.col("lap_c_flag").alias("c_flag"),
            F.greatest("sent_at", "end.sent_at").alias("known_at"),
        )
    )


def start_lap_times(
    checkpoints: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each lap to ``lap_times`` as soon as both of its line crossings have arrived, in either order."""
    path = f"{output_dir}/{LAP_TIMES_TABLE}"

    def write_new_laps(crossings: DataFrame, batch_id: int) -> None:
        write_batch(
            union_page_results(
                _store_crossings_and_get_new_laps(page, batch_id, path)
                for page in iter_page_extents(crossings)
            ),
            batch_id,
            path,
        )

    return for_each_batch(
        _select_crossings(checkpoints),
        write_new_laps,
        output_dir,
        LAP_TIMES_TABLE,
        every,
    )


def read_lap_times(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all lap times written so far."""
    return read_batches(spark, f"{output_dir}/{LAP_TIMES_TABLE}").drop("batch")


def start_personal_bests(
    checkpoints: DataFrame,
    races: DataFrame,
    entrants: DataFrame,
    output_dir: str,
    every: str | None = None,
    compact_every: int = 1000,
) -> StreamingQuery:
    """Maintain each player's best clean lap and clean lap count per track.

    Each micro-batch appends partial aggregates for its own laps without reading the stored ones. These are merged
    on read, and the stream compacts them every ``compact_every`` batches.
    """
    bests_table = _get_personal_bests_table(checkpoints.sparkSession, output_dir)

    def compute_page_bests(page: PageExtent, batch_id: int) -> DataFrame:
        clean_laps = _store_crossings_and_get_new_laps(
            page, batch_id, bests_table.path
        ).filter(F.col("c_flag") == 0)
        candidates = with_track_id(
            with_steam_id(clean_laps, page.narrow(entrants)), page.narrow(races)
        )
        return _aggregate_best_laps(
            candidates.withColumns(
                {"best_lap": F.col("lap_time"), "clean_laps": F.lit(1)}
            )
        )

    def update_bests(crossings: DataFrame, batch_id: int) -> None:
        bests_table.append(
            union_page_results(
                compute_page_bests(page, batch_id)
                for page in iter_page_extents(crossings)
            ),
            batch_id,
        )
        if batch_id % compact_every == 0:
            bests_table.compact()

    return for_each_batch(
        _select_crossings(checkpoints),
        update_bests,
        output_dir,
        PERSONAL_BESTS_TABLE,
        every,
    )


def _get_personal_bests_table(spark: SparkSession, output_dir: str) -> ChangeTable:
    return ChangeTable(
        spark,
        f"{output_dir}/{PERSONAL_BESTS_TABLE}",
        BEST_LAP_SCHEMA,
        "steam_id",
        _aggregate_best_laps,
    )


def _aggregate_best_laps(candidates: DataFrame) -> DataFrame:
    best_laps = candidates.groupBy(*TRACK_PLAYER_KEY).agg(
        F.min(F.struct("best_lap", *DRIVE_KEY, "lap")).alias("best"),
        F.sum("clean_laps").alias("clean_laps"),
    )
    return best_laps.select(*TRACK_PLAYER_KEY, "best.*", "clean_laps")


def read_personal_bests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current personal bests."""
    return _get_personal_bests_table(spark, output_dir).read()


def start_running_order(
    checkpoints: DataFrame, races: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Rewrite the leaderboard of each competitive race in a micro-batch. The output table doubles as the state."""

    def update_leaderboards(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            filter_to_competitive_races(
                _get_furthest_passes(batch_df), prune_lookup_by_races(races, batch_df)
            )
        ) as updates:
            merge_into_buckets(
                updates,
                batch_id,
                f"{output_dir}/{RUNNING_ORDER_TABLE}",
                lambda progress: _build_leaderboard(_get_furthest_passes(progress)),
            )

    return for_each_batch(
        filter_timed_passes(checkpoints),
        update_leaderboards,
        output_dir,
        RUNNING_ORDER_TABLE,
        every,
    )


def _get_furthest_passes(passes: DataFrame) -> DataFrame:
    furthest_passes = passes.groupBy(*DRIVE_KEY).agg(
        F.max(F.struct("lap", "cp", "cp_ticks")).alias("at")
    )
    return furthest_passes.select(*DRIVE_KEY, "at.*", race_bucket())


def _build_leaderboard(progress: DataFrame) -> DataFrame:
    position_window = Window.partitionBy("race_id").orderBy(
        F.desc("lap"), F.desc("cp"), "cp_ticks"
    )
    return progress.withColumns(
        {
            "position": F.dense_rank().over(position_window),
            "laps_down": F.first("lap").over(position_window) - F.col("lap"),
        }
    )


def read_running_order(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current leaderboard for each race."""
    return read_buckets(spark, f"{output_dir}/{RUNNING_ORDER_TABLE}")


def stream_lap_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the feed in ``data_dir`` and return lap times. ``known_at`` is the later send time of a lap's crossings."""
    output_dir = output_dir or new_scratch_path(spark, "live-timing")
    start_lap_times(
        stream_table(spark, data_dir, "checkpoint_times"), output_dir
    ).awaitTermination()
    return read_lap_times(spark, output_dir)


def stream_personal_bests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the feed in ``data_dir`` and return the updated personal bests."""
    output_dir = output_dir or new_scratch_path(spark, "live-timing")
    races, entrants = read_tables(spark, data_dir, "races", "race_entrants")
    checkpoints = stream_table(spark, data_dir, "checkpoint_times")
    start_personal_bests(checkpoints, races, entrants, output_dir).awaitTermination()
    return read_personal_bests(spark, output_dir)


def stream_running_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the feed in ``data_dir`` and return each car's current progress, position and laps down."""
    output_dir = output_dir or new_scratch_path(spark, "live-timing")
    checkpoints = stream_table(spark, data_dir, "checkpoint_times")
    start_running_order(
        checkpoints, read_table(spark, data_dir, "races"), output_dir
    ).awaitTermination()
    return read_running_order(spark, output_dir)
