"""Test the feed queries on small synthetic races with hand-calculated results. Times are in seconds."""

from datetime import date, timedelta

import pytest

from pitwall.catalog import QUERIES
from tests.support import NOON, build_delivery_rows, values, write_tables

RACE = {"race_id": 1, "track_id": 7, "hotlapping": False, "utc_start_time": NOON}
TRACK = {"track_id": 7, "checkpoint_to_sector": [0, -1]}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        return QUERIES[query_name](
            spark, write_tables(tmp_path, {"races": [RACE], "tracks": [TRACK]} | tables)
        )

    return run_query


def to_ticks(seconds):
    return None if seconds is None else round(seconds * 10_000)


def build_checkpoint_rows(times_by_car, checkpoints_per_lap=2):
    """Build checkpoint rows from each car's successive checkpoint times, duplicating every row."""
    return [
        {
            "race_id": 1,
            "driver_index": car,
            "lap": step // checkpoints_per_lap + 1,
            "cp": step % checkpoints_per_lap,
            "cp_ticks": to_ticks(time),
        }
        for car, times in enumerate(times_by_car)
        for step, time in enumerate(times)
    ] * 2


def events(times_by_car, pit_entries=()):
    """Build event rows from each car's finish-line times and (car, laps completed, time) pit entries."""
    rows = [
        (car, laps, time, "Lap")
        for car, times in enumerate(times_by_car)
        for laps, time in enumerate(times)
    ]
    rows += [(*entry, "PitIn") for entry in pit_entries]
    return [
        {
            "race_id": 1,
            "line_no": line_no,
            "driver_index": car,
            "laps": laps,
            "event_ticks": to_ticks(time),
            "event_type": event_type,
        }
        for line_no, (car, laps, time, event_type) in enumerate(rows)
    ]


# Car 1 ties with car 0, takes the lead, has a missing time, then falls behind again. Car 2 is lapped by both.
DUEL_TIMES = [[0, 10, 20, 30, 40, 50], [1, 10, 19, None, 42, 51], [2, 30, 60]]


def test_overtakes_ignore_ties_missing_times_and_lapping(run):
    result_df = run(
        "overtakes",
        checkpoint_times=build_checkpoint_rows(DUEL_TIMES),
        car_events=events([], [(1, 1, 42), (0, 0, 0)]),
    )
    assert values(
        result_df, "lap", "cp", "passer", "passed", "margin", "during_stop"
    ) == [
        (2, 0, 1, 0, 1.0, False),
        (3, 0, 0, 1, 2.0, True),
    ]


def test_overtaking_zones_exclude_passes_during_pit_stops(run):
    result_df = run(
        "overtaking_zones",
        checkpoint_times=build_checkpoint_rows(DUEL_TIMES),
        car_events=events([], [(1, 1, 42)]),
    )
    assert values(result_df) == [(7, 0, 8, 1, 12.5, 1.0), (7, 1, 6, 0, 0.0, 0.0)]


def test_close_battle_requires_three_laps_within_one_second(run):
    times_by_car = [
        [0, 30, 60, 90, 120],
        [0, 31, 60.5, 90.3, 119],
        [0, 31.5, 61, 91.3001, 120.5],
    ]
    assert values(
        run("close_battles", checkpoint_times=build_checkpoint_rows(times_by_car, 1))
    ) == [(1, 1, 0, 1, 3, pytest.approx(0.6), True)]


def test_undercut_succeeds_only_when_strictly_ahead_after_stops(run):
    times_by_car = [
        [0, 30, 60, 100, 130],
        [0, 31, 70, 99, 128],
        [0, 40, 75, 115, 150],
        [0, 42, 85, 118, 150],
    ]
    pit_entries = [(0, 2, 95), (1, 1, 65), (2, 2, 110), (3, 1, 80)]
    assert values(
        run("undercut_attempts", car_events=events(times_by_car, pit_entries))
    ) == [
        (1, 1, 0, 2, 3, 1.0, -2.0, True),
        (1, 3, 2, 2, 3, 2.0, 0.0, False),
    ]


def test_pit_stop_at_lap_midpoint_counts_as_after_finish_line(run):
    pit_entries = [(0, 0, 29), (0, 1, 45), (0, 2, 75.0001), (0, 3, 119), (0, 4, 121)]
    result_df = run(
        "pit_box_locations", car_events=events([[0, 30, 60, 90, 120]], pit_entries)
    )
    assert values(result_df) == [(7, 3, 1, "before", 0.75)]


def test_championship_points_count_every_opponent_beaten(run):
    finish_orders = {1: [10, 20, None, 30], 2: [20, 10, 30, 20], 3: [30, 10]}
    races = [
        RACE
        | {
            "race_id": race_id,
            "host": "Cup",
            "finished_state": "Finished" if race_id < 3 else "Aborted",
        }
        for race_id in finish_orders
    ]
    entries = [
        {
            "race_id": race_id,
            "driver_index": place,
            "entry_index": place,
            "steam_id": player,
        }
        for race_id, players in finish_orders.items()
        for place, player in enumerate(players)
    ]
    result_df = run(
        "championship_standings",
        races=races,
        race_entrants=entries,
        ranking_entries=entries,
    )
    assert values(result_df) == [
        ("Cup", date(2025, 3, 1), 10, 2, 1, 5, 1, 0),
        ("Cup", date(2025, 3, 1), 20, 2, 1, 5, 1, 0),
        ("Cup", date(2025, 3, 1), 30, 2, 0, 1, 3, 4),
    ]


def test_race_gap_is_attributed_to_first_matching_cause_per_lap(run):
    result_df = run(
        "explain_race_gaps",
        car_events=events(
            [[0, 30, 70, 100, 130], [0, 32, 63, 97, 127.5]], [(0, 1, 65)]
        ),
        checkpoint_times=[
            {"race_id": 1, "driver_index": 1, "lap": lap, "cp": 0, "lap_c_flag": 3}
            for lap in (1, 2, 3)
        ],
        ranking_entries=[{"race_id": 1, "driver_index": 0, "entry_index": 0}],
    )
    assert values(result_df) == [(1, 1, 0, 4, 2.0, -9.0, 4.0, 0.5, -2.5)]


def test_missing_times_are_imputed_from_events_or_typical_leg_times(run):
    result_df = run(
        "repair_checkpoint_times",
        checkpoint_times=build_checkpoint_rows(
            [[0, 10, 40], [None, 5, None, None, 85, None]]
        ),
        car_events=events([[], [0, 25]])[1:],
    )
    assert values(
        result_df.filter("driver_index = 1"), "lap", "cp", "cp_time", "source"
    ) == [
        (1, 0, None, "unknown"),
        (1, 1, 5.0, "feed"),
        (2, 0, 25.0, "event"),
        (2, 1, 40.0, "estimated"),
        (3, 0, 85.0, "feed"),
        (3, 1, None, "unknown"),
    ]


def test_replay_interpolates_distance_and_forward_fills_stopped_cars(run):
    result_df = run(
        "race_replay", checkpoint_times=build_checkpoint_rows([[0, 2, 2.5], [0.5]])
    )
    assert values(
        result_df, "driver_index", "race_second", "distance", "running", "position"
    ) == [
        (0, 0, 0.0, True, 1),
        (0, 1, 0.25, True, 1),
        (0, 2, 0.5, True, 1),
        (0, 3, 1.0, False, 1),
        *((1, second, 0.0, False, 2) for second in (1, 2, 3)),
    ]


def test_retention_does_not_count_returning_player_as_churned(run):
    races = [
        RACE | {"race_id": week, "utc_start_time": NOON + timedelta(weeks=week)}
        for week in range(3)
    ]
    visits = [(0, 10), (0, 10), (0, 20), (2, 10), (2, 30), (1, None)]
    entrants = [
        {"race_id": week, "driver_index": i, "steam_id": player}
        for i, (week, player) in enumerate(visits)
    ]
    assert values(run("player_retention", races=races, race_entrants=entrants)) == [
        (date(2025, 3, 3), 0, 2, 2, 1.0, 0, 0),
        (date(2025, 3, 3), 1, 2, 0, 0.0, 0, 1),
        (date(2025, 3, 3), 2, 2, 1, 0.5, 1, 1),
        (date(2025, 3, 17), 0, 1, 1, 1.0, 0, 0),
    ]


def test_field_profiling_handles_deep_nesting_and_keeps_last_duplicate_key(run):
    payloads = [
        '{"a": 1, "\\u0061": [null, "x", 1e999], "b.c": {}}',
        '{"b": {"c": true}}',
        "{} x",
        "[]",
        None,
    ]
    files = build_delivery_rows(
        *(
            ("r.json", payload)
            for payload in [*payloads, '{"d":' + "[" * 20 + "]" * 20 + "}"]
        )
    )
    result_df = run("profile_result_fields", result_files=files)
    assert values(
        result_df,
        "path",
        "json_type",
        "value_count",
        "files_without",
        "example_file_id",
    ) == [
        ("$.a", "array", 1, 2, 1),
        *(("$.a[]", json_type, 1, 2, 1) for json_type in ["null", "number", "string"]),
        ("$.b", "object", 1, 2, 2),
        ("$.b.c", "boolean", 1, 1, 2),
        ("$.b.c", "object", 1, 1, 1),
        *(("$.d" + "[]" * depth, "array", 1, 2, 6) for depth in range(20)),
    ]


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def build_entrant_rows(column, *values_by_car):
    return [
        {"race_id": 1, "driver_index": car, column: value}
        for car, value in enumerate(values_by_car)
    ]


def build_flagged_laps(times_by_car, flags_by_lap=None):
    """Build checkpoint rows from each car's finish-line times. Laps not in ``flags_by_lap`` are clean (flag 0)."""
    return [
        row | {"lap_c_flag": (flags_by_lap or {}).get(row["lap"], 0)}
        for row in build_checkpoint_rows(times_by_car, 1)
    ]


def test_lap_times_are_relative_to_car_start_and_span_missing_crossings(run):
    crossings = build_checkpoint_rows([[2, 32, None, 92], [1, 31, 60]], 1)
    entrants = build_entrant_rows("start_position", 2)
    assert values(
        run(
            "feed_lap_results", checkpoint_times=crossings, race_entrants=entrants
        ).drop("c_flag")
    ) == [
        (1, 0, 1, 30.0, 0.0, 30.0, 2, 1),
        (1, 0, 3, 60.0, 30.0, 90.0, 1, 1),
        (1, 1, 1, 30.0, 0.0, 30.0, None, 1),
        (1, 1, 2, 29.0, 30.0, 59.0, 1, 1),
    ]


def test_tied_cars_share_position_and_gaps(run):
    result_df = run(
        "checkpoint_gaps",
        checkpoint_times=build_checkpoint_rows([[0, 12], [1, 10], [3, 10]]),
    )
    assert values(
        result_df,
        "cp",
        "driver_index",
        "position",
        "gap_to_leader",
        "gap_ahead",
        "places_gained",
    ) == [
        (0, 0, 1, 0.0, None, None),
        (0, 1, 2, 1.0, 1.0, None),
        (0, 2, 3, 3.0, 2.0, None),
        (1, 0, 2, 2.0, 2.0, -1),
        (1, 1, 1, 0.0, None, 1),
        (1, 2, 1, 0.0, None, 2),
    ]


TWO_SECTOR_TRACKS = [TRACK | {"sector_to_checkpoint": [0, 1]}]


def test_sector_times_mark_all_ties_as_best_and_drop_zero_durations(run):
    result_df = run(
        "sector_times",
        checkpoint_times=build_checkpoint_rows([[0, 10, 30, 40, 55], [0, 10, 10]]),
        tracks=TWO_SECTOR_TRACKS,
    )
    assert values(result_df) == [
        (1, 0, 1, 0, 10.0, True, True),
        (1, 0, 1, 1, 20.0, False, False),
        (1, 0, 2, 0, 10.0, True, True),
        (1, 0, 2, 1, 15.0, True, True),
        (1, 1, 1, 0, 10.0, True, True),
    ]


def test_tie_for_lead_is_broken_by_lowest_driver_index(run):
    result_df = run(
        "lead_spells",
        checkpoint_times=build_checkpoint_rows(
            [[0, 30, 60, 95, 130], [0, 32, 60, 90]], 1
        ),
    )
    assert values(result_df) == [
        (1, 1, 0, 1, 2, 2.0),
        (1, 2, 1, 3, 3, 5.0),
        (1, 3, 0, 4, 4, None),
    ]


def test_single_lap_has_null_stddev_and_best_three_average(run):
    result_df = run(
        "lap_consistency",
        checkpoint_times=build_flagged_laps([[0, 34, 64, 96, 128], [0, 40]], {2: 1}),
    )
    assert values(result_df) == approx_rows(
        (1, 0, 4, 3, 30, 32, (8 / 3) ** 0.5, 94 / 3), (1, 1, 1, 1, 40, 40, None, None)
    )


def test_car_state_uses_latest_event_even_when_reading_is_null(run):
    readings = [
        row | {"fuel": fuel}
        for row, fuel in zip(events([[5, 10, 10]]), [9.0, 8.0, None])
    ]
    result_df = run(
        "car_state_at_checkpoints",
        checkpoint_times=build_checkpoint_rows([[0, 10, 25]]),
        car_events=readings,
    )
    expected = [(1, 0, None, None, None), (1, 1, 2, None, 0.0), (2, 0, 2, None, 15.0)]
    assert values(result_df, "lap", "cp", "line_no", "fuel", "state_age") == expected


def test_shortcut_requires_twenty_legs_and_time_strictly_below_half_median(run):
    times_by_car = [[0, 10]] * 17 + [[0, 5], [0, 4.9999], [3, 2]]
    result_df = run(
        "suspected_shortcuts", checkpoint_times=build_checkpoint_rows(times_by_car)
    )
    assert values(result_df, "driver_index", "leg_time", "median_time") == [
        (18, 4.9999, 10.0),
        (19, -1.0, 10.0),
    ]
    assert (
        values(
            run(
                "suspected_shortcuts",
                checkpoint_times=build_checkpoint_rows(times_by_car[1:]),
            )
        )
        == []
    )


def test_checkpoint_record_is_late_only_when_delay_exceeds_ten_minutes(run):
    delivery_fields = {"sent_at": NOON + timedelta(seconds=605)}
    rows = [
        row | delivery_fields
        for row in build_checkpoint_rows([[0, None, 20, 30], [5]], 1)
        if row["lap"] != 3
    ]
    result_df = run(
        "feed_completeness",
        checkpoint_times=rows,
        race_entrants=build_entrant_rows("steam_id", 10),
    )
    assert values(result_df) == [(1, 4, 4, 1, 2, 1, 1, True, 1)]


# Events for a car that pits at the end of lap 4: (type, laps completed, time, fuel, tire wear, compound, hit points).
ONE_STOP_EVENTS = [
    ("Start", 0, 0, 100, 0, 0, 10_000),
    ("Lap", 1, 32, 90, 10, 0, 10_000),
    ("Lap", 2, 62, 80, 20, 0, 10_000),
    ("Lap", 3, 94, 70, 30, 0, 8500),
    ("PitIn", 3, 122, 62, 40, 0, 8500),
    ("PitOut", 3, 127, 100, 0, 1, 9500),
    ("Lap", 4, 130, 99, 1, 1, 9500),
    ("Lap", 5, 165, 88, 20, 1, 9500),
    ("Finished", 6, 199.1, 78, 40, 1, 9500),
]


def test_leaderboard_keeps_earliest_tied_lap_per_player(run):
    crossings = build_checkpoint_rows([[0, 31, 61], [0, 30, 60], [0, 33], [0, 20]], 1)
    entrants = build_entrant_rows("steam_id", 10, 20, 30, None)
    result_df = run(
        "track_leaderboards", checkpoint_times=crossings, race_entrants=entrants
    )
    result_df = result_df.selectExpr(
        "*", f"unix_seconds(set_at) - {NOON.timestamp():.0f} AS set_after"
    )
    assert values(
        result_df, "steam_id", "position", "best_lap", "gap", "set_after", "lap_count"
    ) == [
        (10, 1, 30.0, 0.0, 61, 2),
        (20, 1, 30.0, 0.0, 30, 2),
        (30, 2, 33.0, 3.0, 33, 1),
    ]


def test_tying_track_record_does_not_set_new_record(run):
    crossings = build_checkpoint_rows([[0, 31, 61], [5, 35, 60], [20, 50]], 1)
    result_df = run(
        "track_record_history",
        checkpoint_times=crossings,
        race_entrants=build_entrant_rows("steam_id", 10),
    )
    assert values(result_df.drop("set_at", "broken_at")) == [
        (7, 1, 1, 0, 1, 10, 31.0, None),
        (7, 2, 1, 1, 1, None, 30.0, 1.0),
        (7, 3, 1, 1, 2, None, 25.0, 5.0),
    ]


def test_best_sector_times_include_players_without_ideal_lap(run):
    checkpoint_rows = build_checkpoint_rows([[0, 10, 30, 42, 57], [0, 9, 26], [0, 8]])
    entrants = build_entrant_rows("steam_id", 10, 20, 30)
    result_df = run(
        "ideal_laps",
        checkpoint_times=checkpoint_rows,
        race_entrants=entrants,
        tracks=TWO_SECTOR_TRACKS,
    )
    assert values(result_df) == [
        (7, 10, 25.0, 23.0, 0, 2.0),
        (7, 20, 26.0, 23.0, 1, 2.0),
    ]


def test_vehicle_pace_is_relative_to_race_median(run):
    laps = build_flagged_laps([[0, 50, 80, 112], [0, 50, 98, 148]])
    result_df = run(
        "vehicle_balance",
        checkpoint_times=laps,
        race_entrants=build_entrant_rows("vehicle_guid", "kart", "van"),
    )
    assert values(result_df) == approx_rows(
        (7, "kart", 1, 2, 31 / 40), (7, "van", 1, 2, 49 / 40)
    )


def test_flagged_lap_pace_is_relative_to_clean_laps_of_same_car(run):
    laps = build_flagged_laps([[0, 50, 80, 116, 146, 173]], {1: 1, 3: 3, 5: 2})
    assert values(run("collision_draft_effect", checkpoint_times=laps)) == approx_rows(
        (7, False, False, 2, 0.5, 1),
        (7, False, True, 1, 0.25, 0.9),
        (7, True, True, 1, 0.25, 1.2),
    )


FINISHED_RACE = RACE | {"finished_state": "Finished"}


def test_car_counts_as_retired_when_stopped_before_winner_finishes(run):
    final_states = [
        (100, 3, 0),
        (110, 2, 0),
        (5, 0, 1),
        (50, 1, 1),
        (70, 2, 0),
        (None, 0, 0),
    ]
    columns = [
        "race_id",
        "driver_index",
        "entry_index",
        "finish_ticks",
        "laps_completed",
        "last_checkpoint",
    ]
    ranking_rows = [
        dict(zip(columns, (1, car, car, *final_state)))
        for car, final_state in enumerate(final_states)
    ]
    result_df = run(
        "retirement_hotspots", races=[FINISHED_RACE], ranking_entries=ranking_rows
    )
    assert values(result_df) == approx_rows(
        (7, 0, 0, 1, 0, 1 / 3), (7, 1, 0, 2, 1, 2 / 3)
    )


def build_season():
    """Build four races, ten days apart. Player 10 always starts first, 20 second, etc. Player 10 enters one race twice."""
    finish_orders = [[10, 20, 30], [10, 30, 20, 10], [20, 10, 30], [10, 40]]
    races = [
        FINISHED_RACE
        | {"race_id": race_id, "utc_start_time": NOON + timedelta(days=10 * race_id)}
        for race_id in range(len(finish_orders))
    ]
    entries = [
        {
            "race_id": race_id,
            "driver_index": place,
            "entry_index": place,
            "steam_id": player,
            "start_position": player // 10,
        }
        for race_id, players in enumerate(finish_orders)
        for place, player in enumerate(players)
    ]
    return {"races": races, "race_entrants": entries, "ranking_entries": entries}


def test_grid_advantage_counts_every_car_by_start_position(run):
    assert values(run("grid_advantage", **build_season())) == approx_rows(
        (7, 1, 5, 3, 4, 0.6, 1.8, 3),
        (7, 2, 3, 1, 3, 1 / 3, 2, 2),
        (7, 3, 3, 0, 3, 0, 8 / 3, 3),
        (7, 4, 1, 0, 1, 0, 2, 1),
    )


def test_results_are_deduplicated_per_player_and_race(run):
    careers_df = run("player_careers", **build_season())
    assert values(
        careers_df,
        "steam_id",
        "starts",
        "wins",
        "poles",
        "mean_place",
        "longest_win_streak",
    ) == approx_rows(
        (10, 4, 3, 4, 1.25, 2),
        (20, 3, 1, 0, 2, 1),
        (30, 3, 0, 0, 8 / 3, 0),
        (40, 1, 0, 0, 2, 0),
    )
    head_to_head_rows = values(
        run("head_to_head", **build_season()).drop("first_met_at", "last_met_at")
    )
    assert head_to_head_rows == [
        (10, 20, 3, 2, 1),
        (10, 30, 3, 3, 0),
        (10, 40, 1, 1, 0),
        (20, 30, 3, 2, 1),
    ]
    community_rows = values(run("racing_communities", **build_season()))
    assert community_rows == [
        (10, 10, 3, 2),
        (20, 10, 3, 2),
        (30, 10, 3, 2),
        (40, 40, 1, 0),
    ]


def test_activity_rollup_counts_are_additive_except_distinct_players(run):
    totals_df = run("activity_rollup", **build_season()).filter("track_type IS NULL")
    assert values(
        totals_df, "grain", "month", "race_count", "entry_count", "players"
    ) == [
        ("all", None, 4, 12, 4),
        ("month", date(2025, 3, 1), 3, 10, 3),
        ("month", date(2025, 4, 1), 1, 2, 2),
    ]
