"""Test that streaming results match batch results regardless of arrival order or interruptions."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter
from pitwall.operators.lap_assembly import assemble_laps
from pitwall.sources.tables import SCHEMAS, stream_table
from pitwall.streaming import cars, files, hosts, landing, timing
from tests.support import NOON, build_arrow_table, values

CAR_KEY = {"race_id": 1, "driver_index": 0}

STREAM_SOURCE_TABLES = {
    files.stream_convert_results: "result_files",
    files.stream_convert_logs: "log_files",
    landing.stream_store_checkpoints: "checkpoint_times",
    timing.stream_lap_times: "checkpoint_times",
    timing.stream_personal_bests: "checkpoint_times",
    timing.stream_running_order: "checkpoint_times",
    cars.stream_lap_details: "car_events",
    cars.stream_pit_times: "car_events",
    hosts.stream_host_load: "car_events",
    hosts.stream_race_nights: "races",
}


class FileStreamSource:
    """A test data directory in which the query's source table arrives one file at a time."""

    def __init__(self, spark, query, base_dir, lookups):
        self.spark = spark
        self.query = query
        self.table = STREAM_SOURCE_TABLES[query]
        self.folder = base_dir / "data"
        self.output = base_dir / "output"
        self.inbox = self.folder / f"{self.table}.parquet"
        self.inbox.mkdir(parents=True)
        for name in SCHEMAS.keys() - {self.table}:
            pq.write_table(
                build_arrow_table(name, lookups.get(name, [])),
                self.folder / f"{name}.parquet",
            )

    def send(self, rows):
        """Write one source file, with an mtime 30 days before the previous file's to simulate late arrival."""
        file_index = len(list(self.inbox.iterdir()))
        staging_path = self.folder / "uploading"
        pq.write_table(build_arrow_table(self.table, rows), staging_path)
        os.utime(
            staging_path, (0, (NOON - timedelta(days=30 * file_index)).timestamp())
        )
        staging_path.rename(self.inbox / f"{file_index}.parquet")
        return self

    def resume(self):
        return self.query(self.spark, str(self.folder), str(self.output))


def inject_failure_before_commit(monkeypatch):
    """Make each micro-batch fail after its output is written but before its offsets are committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def build_event(line_no, ticks, event_type, laps):
    return CAR_KEY | {
        "line_no": line_no,
        "event_ticks": ticks,
        "event_type": event_type,
        "laps": laps,
    }


def test_published_lap_is_updated_deleted_and_restored(spark, tmp_path):
    source = FileStreamSource(spark, cars.stream_lap_details, tmp_path, {})
    lap = 16

    def process_events(*events):
        return values(
            source.send(list(events)).resume(),
            "lap",
            "time_start",
            "time_end",
            "is_inlap",
        )

    assert process_events(
        build_event(1, 100, "Lap", lap - 1), build_event(2, 200, "Lap", lap)
    ) == [(lap, 100, 200, False)]
    assert process_events(build_event(3, 190, "PitIn", lap - 1)) == [
        (lap, 100, 200, True)
    ]
    assert process_events(build_event(4, 300, "Lap", lap - 1)) == []
    assert process_events(build_event(5, 400, "Retired", lap)) == [
        (lap, 300, 400, False)
    ]


def test_late_event_recomputes_laps_only_for_affected_drive(
    spark, tmp_path, monkeypatch
):
    def spy_assemble_laps(events, *args, **kwargs):
        assembled_keys.extend(
            values(events.select("race_id", "driver_index").distinct())
        )
        return assemble_laps(events, *args, **kwargs)

    drives = [
        {"race_id": race, "driver_index": car} for race in [1, 2, 3] for car in [0, 1]
    ]
    events = [
        build_event(9 * car["driver_index"] + lap, 100 * lap, "Lap", lap) | car
        for car in drives
        for lap in range(3)
    ]
    source = FileStreamSource(spark, cars.stream_lap_details, tmp_path, {})
    assembled_keys = []
    source.send(events).resume()
    monkeypatch.setattr(cars, "assemble_laps", spy_assemble_laps)
    laps_df = source.send([*events, build_event(99, 190, "PitIn", 1)]).resume()
    assert assembled_keys == [(1, 0)]
    assert laps_df.count() == 12 and values(
        laps_df.filter("is_inlap"), "race_id", "driver_index", "lap"
    ) == [(1, 0, 2)]


def test_open_pit_stop_has_null_duration_until_matching_pit_out(spark, tmp_path):
    source = FileStreamSource(spark, cars.stream_pit_times, tmp_path, {})
    assert values(
        source.send(
            [build_event(1, 0, "PitIn", 3), build_event(2, 600_001, "PitOut", 3)]
        ).resume(),
        "duration",
    ) == [None]
    assert values(
        source.send(
            [build_event(3, 0, "PitOut", 3), build_event(4, 600_000, "PitOut", 3)]
        ).resume(),
        "duration",
    ) == [0, 60]


def test_late_race_merges_two_race_nights(spark, tmp_path):
    source = FileStreamSource(spark, hosts.stream_race_nights, tmp_path, {})
    common_fields = {"host": "Cup", "track_id": 1}
    races = [
        common_fields | {"race_id": hour, "utc_start_time": NOON.replace(hour=hour)}
        for hour in [1, 3, 2]
    ]
    assert values(source.send(races[:2]).resume(), "race_count") == [1, 1]
    assert values(source.send(races[2:]).resume(), "race_count", "track_count") == [
        (3, 1)
    ]


def test_running_stream_publishes_lap_after_both_crossings_arrive(spark, tmp_path):
    source = FileStreamSource(spark, timing.stream_lap_times, tmp_path, {})
    checkpoints_df = stream_table(spark, str(source.folder), "checkpoint_times")
    streaming_query = timing.start_lap_times(
        checkpoints_df, str(source.output), every="100 milliseconds"
    )
    try:
        for lap, expected in [(2, []), (1, [30.0]), (2, [30.0])]:
            source.send(
                [
                    CAR_KEY
                    | {"lap": lap, "cp": 0, "cp_ticks": 300_000 * lap, "sent_at": NOON}
                ]
            )
            streaming_query.processAllAvailable()
            assert (
                values(timing.read_lap_times(spark, str(source.output)), "lap_time")
                == expected
            )
    finally:
        streaming_query.stop()
