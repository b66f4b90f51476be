"""Test that task size stays bounded as data grows and that the largest tables avoid unnecessary shuffles."""

import re

import pytest

from pitwall.catalog import QUERIES
from pitwall.jobs import repair
from pitwall.session import TASK_ROWS_CONF, temporary_defaults
from tests.event_log import materialize, labelled, run_with_event_log
from tests.support import (
    NOON,
    assert_same_rows,
    get_final_plan,
    run_reference_sql,
    values,
    write_tables,
)
from tests.test_streams import FileStreamSource


@pytest.fixture
def tiny_tasks(spark):
    min_size_conf = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_min_size = spark.conf.get(min_size_conf)
    spark.conf.set(min_size_conf, "1")
    with temporary_defaults(
        spark,
        {
            TASK_ROWS_CONF: "2000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        },
    ):
        yield
    spark.conf.set(min_size_conf, original_min_size)


def generate_car_passes(race_id, driver_index, num_laps, leg_ticks=10_000):
    """Generate synthetic passes for one car on a ten-checkpoint track, with a collision on lap 2."""
    car = {"race_id": race_id, "driver_index": driver_index, "sent_at": NOON}
    points = (
        (step // 10 + 1, step % 10, step * leg_ticks + step**2 * race_id % 499)
        for step in range(num_laps * 10)
    )
    return [
        car | {"lap": lap, "cp": cp, "cp_ticks": ticks, "lap_c_flag": int(lap == 2)}
        for lap, cp, ticks in points
    ]


def write_checkpoint_feed(folder, passes):
    header = {"track_id": 1, "hotlapping": False, "utc_start_time": NOON}
    races = [
        header | {"race_id": race_id} for race_id in {row["race_id"] for row in passes}
    ]
    tracks = [{"track_id": 1, "checkpoint_to_sector": [-1] * 10}]
    return write_tables(
        folder, {"checkpoint_times": passes, "races": races, "tracks": tracks}
    )


def test_races_from_same_day_are_written_to_one_file(spark, tmp_path):
    data_dir = write_checkpoint_feed(
        tmp_path / "in",
        [row for race in range(20) for row in generate_car_passes(race * 300, 0, 1)]
        * 2,
    )
    report_df = QUERIES["stream_store_checkpoints"](spark, data_dir, str(tmp_path))
    assert values(report_df, "stored_rows") == [10] * 20
    assert len(list(tmp_path.glob("passes/**/*.parquet"))) == 1


def test_deduplicates_passes_across_buckets_of_same_day(spark, tmp_path):
    source = FileStreamSource(spark, QUERIES["stream_store_checkpoints"], tmp_path, {})
    source.send(generate_car_passes(300, 0, 1)).resume()
    [bucket_dir] = source.output.glob("passes/*/bucket=*")
    bucket_dir.rename(bucket_dir.with_name("bucket=1_0"))
    assert values(
        source.send(generate_car_passes(300, 0, 2)).resume(), "stored_rows"
    ) == [20]


def test_repair_sorts_only_gaps_and_adjacent_rows(spark, tmp_path, monkeypatch):
    def spy_filled(points_df, original_filled=repair._filled):
        seen_points.extend(values(points_df, "lap", "cp"))
        return original_filled(points_df)

    passes = generate_car_passes(7, 0, 50)
    seen_points = []
    data_dir = write_checkpoint_feed(
        tmp_path, [*passes[1:29], *passes[31:-1], passes[-1] | {"cp_ticks": None}]
    )
    monkeypatch.setattr(repair, "_filled", spy_filled)
    repaired = repair.repair_checkpoint_times(spark, data_dir).toArrow()
    assert_same_rows(repaired, run_reference_sql(data_dir, "repair_checkpoint_times"))
    assert seen_points == [
        (1, 0),
        (1, 1),
        (3, 8),
        (3, 9),
        (4, 0),
        (4, 1),
        (50, 8),
        (50, 9),
    ]


def test_long_race_replay_is_split_across_tasks_without_shuffling_per_second_rows(
    spark, tiny_tasks, tmp_path
):
    # One car passes exactly on period boundaries, one skips whole periods, and one retires in the first period.
    passes = (
        generate_car_passes(0, 0, 1, 2048 * 10_000)
        + generate_car_passes(0, 1, 1, 9000 * 10_000)[:3]
        + generate_car_passes(0, 2, 1)
        + generate_car_passes(5, 0, 1, -7000)
    )
    data_dir = write_checkpoint_feed(tmp_path, passes)
    replay_df = QUERIES["race_replay"](spark, data_dir)
    assert_same_rows(replay_df.toArrow(), run_reference_sql(data_dir, "race_replay"))
    assert not re.search("Exchange.*race_second", get_final_plan(replay_df))
    partition_sizes = replay_df.rdd.glom().map(len).collect()
    assert (
        len(partition_sizes) >= sum(partition_sizes) / 2000
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def run_labelled(spark, folder, name, data_dir):
    with labelled(spark, name):
        materialize(QUERIES[name](spark, data_dir))


def measure_shuffle_rows_per_pass(name, folder, broadcast_threshold):
    """Return the number of shuffle rows a query reads per checkpoint pass in the input."""
    passes = [
        row
        for race in range(1, 21)
        for car in range(10)
        for row in generate_car_passes(race, car, 10, 10_000 + 97 * car)
    ]
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    event_log, _ = run_with_event_log(
        run_labelled,
        folder,
        name,
        write_checkpoint_feed(folder / "in", passes),
        settings=settings,
    )
    return event_log.total(name, "rows_received") / len(passes)


def test_shortcuts_shuffle_laps_and_bins_instead_of_individual_leg_times(tmp_path):
    assert measure_shuffle_rows_per_pass("suspected_shortcuts", tmp_path, "10m") < 1.6


def test_collisions_shuffle_passes_only_to_deduplicate_and_group_by_race(tmp_path):
    assert measure_shuffle_rows_per_pass("attribute_collisions", tmp_path, "-1") < 2.2
