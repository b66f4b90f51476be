"""Tests for collision attribution on synthetic races with known incidents."""

import random

import pytest

from pitwall.models.collisions import attribute_collisions
from tests.support import NOON, values, write_tables

LEG_TICKS = 100_000
CHECKPOINTS = 4

# Seconds behind the leader. Cars 0 to 3 run close together, car 4 runs alone, and car 5 is a full lap behind car 6.
GRID_OFFSETS = [0.0, 0.3, 0.6, 0.9, 12.0, 60.4, 20.0]

# (car, lap): (checkpoint, seconds lost)
INCIDENTS = {
    (0, 2): (1, 1.0),
    (2, 2): (1, 2.0),
    (4, 2): (1, 3.0),
    (1, 2): (3, 0.8),
    (5, 3): (2, 1.5),
    (6, 4): (2, 0.7),
}


def build_race_with_known_incidents():
    checkpoints, events = [], []
    for car, offset_seconds in enumerate(GRID_OFFSETS):
        ticks = int(offset_seconds * 10_000)
        hit_points = 10_000
        driver_key = {"race_id": 1, "driver_index": car}
        for lap in range(1, 7):
            lap_event = {
                "event_ticks": ticks,
                "event_type": "Lap",
                "laps": lap - 1,
                "hit_points": hit_points,
            }
            events.append(driver_key | lap_event)
            incident_cp, time_lost = INCIDENTS.get((car, lap), (None, 0))
            for cp in range(CHECKPOINTS):
                checkpoints.append(
                    driver_key
                    | {
                        "lap": lap,
                        "cp": cp,
                        "cp_ticks": ticks,
                        "lap_c_flag": int(time_lost > 0),
                    }
                )
                if (car, lap, cp) == (4, 2, 3):
                    pit_event = {
                        "event_ticks": ticks + 1,
                        "event_type": "PitIn",
                        "hit_points": hit_points - 500,
                    }
                    events.append(driver_key | lap_event | pit_event)
                    ticks += 50_000
                ticks += LEG_TICKS + (
                    int(time_lost * 10_000) if cp == incident_cp else 0
                )
            hit_points -= 500 * (time_lost > 0)
    return {
        "races": [{"race_id": 1, "hotlapping": False, "utc_start_time": NOON}],
        "checkpoint_times": checkpoints * 2,
        "car_events": [event | {"line_no": n} for n, event in enumerate(events)],
    }


def test_detects_known_incidents(spark, tmp_path):
    collisions_df = attribute_collisions(
        spark, write_tables(tmp_path, build_race_with_known_incidents())
    )
    assert values(
        collisions_df, "driver_index", "lap", "cp", "time_lost", "hit_points_lost"
    ) == [
        (*lap_key, cp, pytest.approx(time_lost), 500)
        for lap_key, (cp, time_lost) in sorted(INCIDENTS.items())
    ]
    assert values(
        collisions_df, "driver_index", "verdict", "other_driver_index", "other_lap"
    ) == [
        (0, "mutual", 2, 2),
        (1, "possible", 0, 2),
        (2, "mutual", 0, 2),
        (4, "solo", None, None),
        (5, "mutual", 6, 4),
        (6, "mutual", 5, 3),
    ]


def generate_noisy_race(rng, race_id):
    """Simulate 12 cars of varying pace, each with at most one incident per lap: a nearby car or a barrier hit."""
    car_ticks, paces = [car * 4000.0 for car in range(12)], [
        rng.gauss(1, 0.01) for _ in range(12)
    ]
    checkpoints, contacts = [], set()
    for lap in range(1, 12):
        collided_cars, lap_checkpoints = set(), []
        for cp in range(6):
            order = sorted(range(12), key=car_ticks.__getitem__)
            lap_checkpoints += [
                {
                    "driver_index": car,
                    "lap": lap,
                    "cp": cp,
                    "cp_ticks": int(car_ticks[car]),
                }
                for car in order
            ]
            gaps = [
                car_ticks[behind] - car_ticks[ahead]
                for ahead, behind in zip(order, order[1:])
            ]
            for ahead, behind, gap in zip(order, order[1:], gaps):
                cars = (
                    [ahead, behind]
                    if gap < 10_000 and rng.random() < 0.08
                    else [ahead] * (rng.random() < 0.02)
                )
                if lap < 11 and collided_cars.isdisjoint(cars):
                    collided_cars.update(cars)
                    contacts |= {
                        (race_id, lap, cp, car_a, car_b)
                        for car_a in cars
                        for car_b in cars
                        if car_a != car_b
                    }
                    for car in cars:
                        car_ticks[car] += rng.uniform(3000, 15_000)
            car_ticks = [
                ticks + LEG_TICKS * pace * rng.gauss(1, 0.01)
                for ticks, pace in zip(car_ticks, paces)
            ]
        checkpoints += [
            row
            | {
                "race_id": race_id,
                "lap_c_flag": int(row["driver_index"] in collided_cars),
            }
            for row in lap_checkpoints
        ]
    return checkpoints, contacts


def test_detects_contacts_in_noisy_races_with_high_precision_and_recall(
    spark, tmp_path
):
    checkpoints, contacts = zip(
        *(generate_noisy_race(random.Random(race_id), race_id) for race_id in range(20))
    )
    races = [
        {"race_id": race_id, "hotlapping": False, "utc_start_time": NOON}
        for race_id in range(20)
    ]
    collisions_df = attribute_collisions(
        spark,
        write_tables(
            tmp_path, {"races": races, "checkpoint_times": sum(checkpoints, [])}
        ),
    )
    mutual_df = collisions_df.filter("verdict = 'mutual'")
    detected = set(
        values(mutual_df, "race_id", "lap", "cp", "driver_index", "other_driver_index")
    )
    expected = set().union(*contacts)
    assert len(expected) > 300
    assert (
        len(detected & expected) / len(detected) > 0.9
        and len(detected & expected) / len(expected) > 0.85
    )
