"""Generators for small random tables with a high rate of edge cases.

All data is synthetic, including the accounts and the deliberately corrupted files. Times are drawn from a
coarse grid to produce ties, and are far enough apart to fall into different time slices.
"""

import json
import random
from datetime import UTC, datetime, timedelta

BASE_TIME = datetime(2025, 4, 20, tzinfo=UTC)
STEP_TICKS = 150_000
STEAM_IDS = [10_000_000_000_000_000 + n for n in range(22)]
DRIVER_NAMES = [
    "Ada",
    "ada",
    "Bo Two",
    ' "Q", x\\ ',
    "#1",
    "null",
    "007",
    "Zoë 🏁",
    "line\r\nbreak",
    "",
    None,
]
TRACK_LAYOUTS = [
    ([0, -1, 1, -1], [0, 2]),
    ([-1, 0, -1, 1], [1, 3]),
    ([0, None, 2], [0, None, 2]),
    ([0], [0]),
    ([-1, -1], []),
    (None, None),
]


class MessyRandom(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def pick(self, *options):
        return self.choice(options)

    def mostly(self, value, *alternatives, odd=0.08):
        return self.choice(alternatives or [None]) if self.chance(odd) else value


def _generate_entrant(rng):
    return {
        "steam_id": rng.mostly(
            rng.choice(STEAM_IDS), None, rng.randrange(1000), odd=0.2
        ),
        "local_index": rng.mostly(0, 1, None),
        "driver_name": rng.mostly("Ada", *DRIVER_NAMES, odd=0.3),
        "ai": rng.mostly(False, True, None),
        "clan": rng.mostly("", "AB", None),
        "flag": rng.mostly(None, "FI"),
        "vehicle_guid": rng.pick("v:1", "V:1", "v2", "", None),
        "start_position": rng.mostly(rng.randint(1, 6), None, 0),
        "start_ticks": rng.pick(0, 30_000, None, 20_000_000_000),
    }


def _generate_ranking_entry(rng, n_laps):
    return {
        "entry_index": rng.pick(0, 0, 0, 1, 2, 3, 5),
        "finish_ticks": rng.mostly(STEP_TICKS * rng.randint(1, 4)),
        "laps_completed": rng.mostly(n_laps, 0, n_laps - 1, None, odd=0.4),
        "last_checkpoint": rng.mostly(0, 1, 2, 9, -1, None, odd=0.5),
    }


def _generate_lap_times(rng, n_laps):
    """Yield the flags and checkpoint times of each started lap."""
    ticks = rng.mostly(30_000, 0, 35_000, 5_000_000_000)
    is_constant_pace = rng.chance(0.5)
    for lap in range(rng.mostly(n_laps, n_laps // 2) + 1):
        times = []
        for _ in range(1 if lap == n_laps else 4):
            times.append(
                rng.mostly(
                    ticks + rng.pick(0, 0, 5000, 10_000), None, None, 30_000, odd=0.06
                )
            )
            ticks += (
                STEP_TICKS
                if is_constant_pace
                else rng.mostly(
                    STEP_TICKS,
                    0,
                    -STEP_TICKS,
                    STEP_TICKS // 2,
                    STEP_TICKS // 3,
                    2 * STEP_TICKS,
                    odd=0.3,
                )
            )
        yield rng.mostly(0, 1, 2, 3, None, odd=0.4), times


def _generate_car_events(rng, n_laps):
    ticks = rng.mostly(30_000, 5_000_000_000)
    for laps_completed in range(n_laps + 1):
        quarter_lap_ticks = STEP_TICKS + 5000 * rng.randrange(4)
        lap_events = [
            (
                0,
                rng.mostly(
                    "Lap" if laps_completed else "Start", "Start", "Finished", "pitin"
                ),
            )
        ]
        if rng.chance(0.25):
            pit_offset = rng.randint(0, 4) * quarter_lap_ticks
            lap_events += [
                (pit_offset, "PitIn"),
                (
                    pit_offset + rng.pick(0, 1, 30_000, 30_000, 600_000, 600_001),
                    "PitOut",
                ),
            ]
        while rng.chance(0.12):
            lap_events.append(
                (
                    rng.randint(-2, 9) * quarter_lap_ticks,
                    rng.pick("PitIn", "PitOut", "Retired"),
                )
            )
        for offset, event_type in lap_events:
            if rng.chance(0.96):
                yield {
                    "event_ticks": ticks + offset,
                    "event_type": event_type,
                    "laps": rng.mostly(
                        laps_completed,
                        laps_completed - 1,
                        laps_completed + 1,
                        -1,
                        odd=0.03,
                    ),
                    "fuel": rng.mostly(
                        100.0 - 2.5 * laps_completed - rng.randrange(4), odd=0.04
                    ),
                    "tire_wear": rng.mostly(
                        40.0 * laps_completed + rng.randrange(50), 0.0, None
                    ),
                    "tire_compound": rng.mostly(
                        rng.randrange(2), 2, -1, -3, 7, None, odd=0.2
                    ),
                    "hit_points": rng.mostly(
                        10_000, 9999, 9000, 5400, 0, -20, 12_000, None, odd=0.4
                    ),
                }
        ticks += rng.mostly(4 * quarter_lap_ticks, 0, odd=0.04)


def _generate_deliveries(rng, suffixes, make_text):
    stems = [
        "007",
        "a b,c+d%20",
        "Süd v1.2",
        "x.json",
        "X",
        "x",
        '"q"',
        "#5=6",
        "",
        *(f"race{n}" for n in range(30)),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(stems) + rng.choice(suffixes),
            "received_at": BASE_TIME + timedelta(hours=rng.randrange(3)),
            "file_text": rng.mostly(
                make_text(rng), None, "", " \n\u00a0", "\n", odd=0.12
            ),
        }
        for file_id in range(90)
    ]


def _generate_result_text(rng):
    n_laps = rng.randint(1, 4)
    n_cars = rng.randint(1, 5)

    def make_ranking(**fields):
        def make_entry():
            return {
                "playerIndex": rng.randint(-1, n_cars),
                "time": STEP_TICKS * rng.randint(3, 5),
            } | fields

        return {"entries": [make_entry() for _ in range(n_cars)]}

    def make_player():
        steam_id = rng.pick(int, str)(rng.choice(STEAM_IDS[:2]))
        player = {
            "localIndex": 0,
            "name": rng.choice(DRIVER_NAMES),
            "id": steam_id,
            "ai": False,
            "clan": "",
            "flag": "FI",
        }
        return {
            "player": player,
            "vehicle": {"name": "GT", "guid": 5},
            "startPosition": rng.randint(1, n_cars),
        }

    def make_player_stats():
        times = [
            {"cFlags": flags, "times": times}
            for flags, times in _generate_lap_times(rng, n_laps)
        ]
        return {"startTime": 32_000, "lapsToFinish": n_laps, "checkpointTimes": times}

    document = {
        "utcStartTime": rng.pick("2025-01-01T12:00:00Z", "2025-01-01 12:00", "1 May"),
        "host": rng.pick("Cup", "cup"),
        "eventType": "Race",
        "finishedState": "Finished",
        "level": {
            "name": "Ring",
            "guid": rng.pick("t1", "t2"),
            "makerId": STEAM_IDS[0],
            "levelType": "Circuit",
        },
        "players": [make_player() for _ in range(n_cars)],
        "raceStats": {
            "maxLaps": n_laps,
            "maxTimeWithoutStartTime": 6_000_000_000,
            "startTime": 30_000,
            "hotlapping": False,
            "raceRanking": make_ranking(lapsCompleted=n_laps, lastCheckpoint=0),
            "lapRanking": make_ranking(lap=1, cFlags=2),
            "checkpoints": {
                "checkpointToSector": [0, -1, 1],
                "sectorToCheckpoint": [0, 2],
            },
            "playerStats": [
                make_player_stats() for _ in range(n_cars + rng.randrange(2))
            ],
        },
    }
    text = json.dumps(
        _corrupt_value(rng, document),
        indent=rng.pick(None, 1),
        ensure_ascii=rng.chance(0.5),
    )
    return rng.mostly(
        text,
        text[: len(text) // 2],
        text + "x",
        text + text,
        f"[{text}]",
        "null",
        "<html>",
        odd=0.12,
    )


def _corrupt_value(rng, value):
    def corrupt_child(item):
        if rng.chance(0.001):
            return rng.pick("text", 1.5, True, [], {}, 2**40)
        return rng.mostly(
            _corrupt_value(rng, item),
            None,
            type(item)() if isinstance(item, list | dict) else None,
            odd=0.03,
        )

    if isinstance(value, dict):
        retained_fields = {
            key: corrupt_child(item) for key, item in value.items() if rng.chance(0.98)
        }
        return retained_fields | rng.mostly({}, {"extra": [1.5, {"host": []}]})
    return [corrupt_child(item) for item in value] if isinstance(value, list) else value


def _generate_log_text(rng):
    n_cars = rng.randint(0, 5)
    names = [
        "Ada",
        "Bo  Two Three",
        "[AB] Cy",
        "[A B] Di  Da",
        "[X]",
        "#37 Ed",
        "Zoë 🏁",
    ]
    player_lines = [
        f"{n} {rng.choice(STEAM_IDS[:2])} 0 {rng.choice(names)}" for n in range(n_cars)
    ]
    tire_lines = [
        f"{rng.randrange(3)} Soft {rng.pick(1000, '2e3', 0, -5)} .9"
        for _ in range(rng.randint(0, 4))
    ]
    fuel_lines = [
        f"MaxFuel {rng.pick(100, '112.5', 0, -1, '', 'lots')}"
        for _ in range(rng.randint(0, 2))
    ]
    telemetry_fields = ["laps", "fuel", "tire_wear", "tire_compound", "hit_points"]
    events = sorted(
        (
            event["event_ticks"],
            rng.random(),
            event["event_type"],
            car,
            *(event[name] for name in telemetry_fields),
        )
        for car in range(n_cars)
        for event in _generate_car_events(rng, 6)
    )
    event_lines = [" ".join(map(str, (ticks, *rest))) for ticks, _, *rest in events]
    lines = [
        "PlayerCount 9",
        *player_lines,
        "TireCompoundCount",
        *tire_lines,
        *fuel_lines,
        rng.mostly("Events", "events"),
        *event_lines,
    ]

    noise_lines = [
        "",
        "# note",
        "Events again",
        "PlayerCount",
        "MaxFuel 7",
        "MaxFuelX 8",
        "1 2",
        " \t",
    ]
    noise_tokens = [
        "1,5",
        "1.0",
        "+7",
        "1d",
        "NaN",
        "1e999",
        "1e2",
        "3.",
        "0x1",
        "1_0",
        "٣",
        "3000000000",
        "-",
        "1 2",
    ]
    for _ in range(rng.randrange(5)):
        lines.insert(
            rng.randrange(len(lines)),
            rng.pick(rng.choice(noise_lines), rng.choice(lines)),
        )
    separator = rng.pick(" ", " ", "\t", " \u3000", "\u00a0", "\u2028", "\u0085")
    lines = [
        separator.join(
            rng.mostly(token, *noise_tokens, odd=0.015) for token in line.split(" ")
        )
        for line in lines
    ]
    line_end = rng.pick("\n", "\r\n", "\r")
    text = line_end.join(
        rng.mostly(line, f"{separator}{line}{separator}") for line in lines
    ) + line_end * rng.randrange(3)
    return rng.mostly(text, text[: len(text) // 2])
