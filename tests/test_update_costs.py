"""An update costs what it touches, however long the history is and however many races and players it has.

Each table gets the same small batch twice: after one bucket of races, and after thirty. Ids are dense, and the lookup
tables and the players grow with the races. Spark's event log tells how many rows each run read and wrote.
"""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.cli import main
from pitwall.jobs.name_history import NameHistory
from pitwall.session import run_concurrently
from pitwall.sources import lookups
from pitwall.sources.buckets import (
    DRIVER_BITS,
    RACE_BITS,
    BucketUpdate,
    drive_bucket,
    read_buckets,
    store_distinct_rows,
)
from pitwall.sources.lookups import (
    LOOKUP_TABLES,
    Span,
    merge_key_ranges,
    iter_page_extents,
    build_membership_filter,
    prune_lookup_by_races,
)
from pitwall.sources.tables import SCHEMAS, read_table
from tests.event_log import labelled, run_with_event_log
from tests.support import NOON, build_arrow_table, values, write_tables
from tests.test_streams import STREAM_SOURCE_TABLES, FileStreamSource

FEED_STREAMS = [
    query
    for query, table in STREAM_SOURCE_TABLES.items()
    if not table.endswith("_files")
]
SHORT, LONG = 1 << RACE_BITS, 30 << RACE_BITS
SESSION = -1
VISITS_PER_RACE = 1 << DRIVER_BITS - RACE_BITS


def generate_race_tables(numbers):
    """Made-up races of a regular and a newcomer, a bucket of them a week, and visits to a session that never closes."""
    tables = {name: [] for name in SCHEMAS}
    for number in numbers:
        start = NOON + timedelta(weeks=number >> RACE_BITS, minutes=number % SHORT)
        for race_id in [SESSION, number] if number == 0 else [number]:
            header = {
                "utc_start_time": start,
                "host": "Cup",
                "track_id": 1,
                "hotlapping": race_id == SESSION,
            }
            tables["races"].append({"race_id": race_id} | header)
            tables["race_compounds"].append({"race_id": race_id, "tire_compound": 0})
        visits = range(number * VISITS_PER_RACE, (number + 1) * VISITS_PER_RACE)
        tables["race_entrants"] += [
            {"race_id": SESSION, "driver_index": visit} for visit in visits[1:]
        ]
        for race_id, car, player in [
            (number, 0, 0),
            (number, 1, number * 7919 % 100_003 + 1),
            (SESSION, visits[0], 0),
        ]:
            drive = {"race_id": race_id, "driver_index": car, "sent_at": start}
            tables["race_entrants"].append(
                drive | {"steam_id": player, "local_index": 0, "driver_name": "Ada"}
            )
            for lap in [1, 2]:
                tables["checkpoint_times"].append(
                    drive | {"lap": lap, "cp": 0, "cp_ticks": lap * 99, "lap_c_flag": 0}
                )
                for n, kind in enumerate(["Lap", "PitIn"]):
                    event = {
                        "line_no": car * 9 + lap * 2 + n,
                        "event_ticks": lap * 99 + n,
                        "laps": lap - 1,
                    }
                    tables["car_events"].append(drive | event | {"event_type": kind})
    return tables


def write_lookups(folder, tables):
    for name in LOOKUP_TABLES:
        if not (folder / f"{name}.parquet").is_dir():
            pq.write_table(
                build_arrow_table(name, tables[name]).sort_by("race_id"),
                folder / f"{name}.parquet",
                16,
            )


def grow_and_update(spark, folder):
    """Twice over: catch up on a history, then take two new races and one that was left out of it."""
    steps = []
    for label, first, end in [("short", 0, SHORT), ("long", SHORT + 2, LONG)]:
        history = generate_race_tables(
            number for number in range(first, end) if number != end - 9
        )
        steps.append(
            (
                label,
                generate_race_tables(range(end + 2)),
                history,
                generate_race_tables([end - 9, end, end + 1]),
            )
        )

    def run(name, data_dir, update):
        for label, known, history, news in steps:
            write_lookups(data_dir, known)
            update(history)
            with labelled(spark, f"{name} {label}"):
                update(news)

    def run_stream(query):
        feed = FileStreamSource(spark, query, folder / query.__name__, {})
        run(
            query.__name__,
            feed.folder,
            lambda tables: feed.send(tables[feed.table]).resume(),
        )

    def run_name_history():
        def merge(tables):
            races = spark.createDataFrame(
                build_arrow_table("races", tables["races"])
            ).filter("NOT hotlapping")
            history.merge(
                races,
                read_table(spark, str(folder), "race_entrants"),
                batch=tables["races"][-1]["race_id"],
            )

        history = NameHistory(spark, str(folder / "names"))
        run("name_history", folder, merge)
        return values(history.read().groupBy("sightings").count())

    return run_concurrently(
        spark,
        [run_name_history, *(partial(run_stream, query) for query in FEED_STREAMS)],
    )[0]


def look_up_before_and_after_arranging(spark, folder):
    entrants = [
        {"race_id": n * 7919 % 60_000, "driver_index": 0} for n in range(60_000)
    ]
    main(
        [
            "arrange",
            write_tables(folder / "scattered", {"race_entrants": entrants}, 1000),
            str(folder / "arranged"),
        ]
    )
    batch = spark.createDataFrame(
        [(5, 0), (7, 0), (50_000, 0)], "race_id LONG, driver_index LONG"
    )
    [footprint], found = iter_page_extents(batch.select("*", drive_bucket())), []
    for layout in ["scattered", "arranged"]:
        with labelled(spark, layout):
            found.append(
                values(
                    footprint.narrow(
                        read_table(spark, str(folder / layout), "race_entrants")
                    ),
                    "race_id",
                )
            )
    return found


def scenarios(spark, folder):
    return {
        scenario: scenario(spark, folder)
        for scenario in [grow_and_update, look_up_before_and_after_arranging]
    }


@pytest.fixture(scope="module")
def measured(tmp_path_factory):
    return run_with_event_log(
        scenarios,
        tmp_path_factory.mktemp("updates"),
        settings={"spark.sql.shuffle.partitions": "2"},
    )


@pytest.mark.parametrize("metric", ["rows_read", "rows_written"])
@pytest.mark.parametrize(
    "name", [*(query.__name__ for query in FEED_STREAMS), "name_history"]
)
def test_a_batch_costs_no_more_after_thirty_times_the_races_and_players(
    measured, name, metric
):
    log, _ = measured
    assert (
        0
        < log.total(f"{name} long", metric)
        <= 1.2 * log.total(f"{name} short", metric)
    )


def test_the_name_history_has_every_sighting_after_all_merges(measured):
    assert measured[1][grow_and_update] == [(1, LONG + 2), (LONG + 2, 1)]


def test_arranging_a_scattered_table_lets_a_batch_skip_most_of_it(measured):
    log, returned = measured
    assert returned[look_up_before_and_after_arranging] == [[5, 6, 7, 50_000]] * 2
    assert (
        log.total("scattered", "rows_read") == 60_000
        and log.total("arranged", "rows_read") < 2500
    )


@given(
    st.lists(st.tuples(st.integers(-2000, 2000), st.integers(0, 9000)), min_size=1),
    st.integers(1, 5),
)
@settings(database=None, deadline=None)
def test_bridged_spans_are_few_and_lose_no_drive(drives, limit):
    spans = merge_key_ranges(
        [Span(race, race, driver, driver) for race, driver in drives], limit
    )
    assert len(spans) <= limit
    for race, driver in drives:
        assert any(
            s.first_race <= race <= s.last_race
            and s.first_driver <= driver <= s.last_driver
            for s in spans
        )


def test_the_narrowest_gaps_are_bridged():
    spans = [
        Span(race, race + 9, None, None) for race in [0, 300, 90_000, 90_500, 500_000]
    ]
    assert [span[:2] for span in merge_key_ranges(spans, 3)] == [
        (0, 309),
        (90_000, 90_509),
        (500_000, 500_009),
    ]


def test_too_many_keys_give_a_filter_that_passes_everything(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_VALUES", 3)
    assert [
        spark.range(9).filter(build_membership_filter(spark.range(keys))).count()
        for keys in [0, 3, 4]
    ] == [0, 3, 9]
    races = spark.range(0, 9000, 1000).toDF("race_id")
    assert [
        prune_lookup_by_races(races, races.filter(f"race_id < {end}")).count()
        for end in [0, 3000, 4000]
    ] == [0, 3, 9]


def test_a_bucket_keeps_two_folders_however_many_batches_touch_it(spark, tmp_path):
    path = str(tmp_path)
    for batch in [0, 1, 2, 2, 3, 4, 5]:
        rows = spark.range(batch, batch + 2).selectExpr("'busy' AS bucket", "id")
        store_distinct_rows(rows, batch, path)
    assert values(read_buckets(spark, path), "id", "since") == [
        (0, 0),
        *((n + 1, n) for n in range(6)),
    ]
    assert len(list(tmp_path.glob("bucket=*/*"))) == 2
    BucketUpdate(spark, path, 6, ["busy"]).replace(rows.limit(0))
    assert read_buckets(spark, path).isEmpty()
