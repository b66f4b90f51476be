"""A synthetic test race, small enough to compute the expected results by hand.

Three drivers run two laps. Drivers 0 and 1 tie on lap 1, and driver 2 retires during lap 2. Driver 0 pits
before the line and driver 1 after it.
"""

import json

LOG_TEXT = """\
# made-up race
PlayerCount 3
0 10000000000000001 0 [AB] Ada One
1 10000000000000002 0 Bo Two
2 10000000000000003 0 Cy

TireCompoundCount 2
0 Soft 1000 1.0
1 Hard 2000 0.9
MaxFuel 200

Events
30000 Start 1 0 200 0 0 10000
30000 Start 0 0 200 0 0 10000
30000 Start 2 0 200 0 1 10000
290000 PitIn 0 0 160 300 0 9000
320000 PitOut 0 0 200 0 1 10000
330000 Lap 0 1 198 20 1 10000
330000 Lap 1 1 150 400 0 9500
340000 PitIn 1 1 148 410 0 9500
350000 Lap 2 1 160 200 1 8000
360000 PitOut 1 1 180 0 1 10000
oops Lap 2 2 1 1 1 1
620000 Finished 0 2 150 320 1 9800
630000 Finished 1 2 140 300 1 10000
"""


def make_document():
    """Return the race result document as a new dict that tests can safely mutate."""

    def make_player(number, name, clan, start_position):
        profile = {
            "localIndex": 0,
            "name": name,
            "id": 10**16 + number,
            "ai": False,
            "clan": clan,
            "flag": "FI",
        }
        return {
            "player": profile,
            "vehicle": {"name": "GT", "guid": "v-1"},
            "startPosition": start_position,
        }

    def make_ranking(fields, *rows):
        return {
            "entries": [dict(zip(fields.split(), row, strict=True)) for row in rows]
        }

    def make_player_stats(*laps):
        return {
            "startTime": 30000,
            "checkpointTimes": [
                {"cFlags": flags, "times": times} for flags, times in laps
            ],
        }

    return {
        "utcStartTime": "2025-01-01T12:00:00Z",
        "host": "host-1",
        "eventType": "Race",
        "finishedState": "Finished",
        "level": {
            "name": "Demo Ring",
            "guid": "t-1",
            "makerId": 9,
            "levelType": "Circuit",
        },
        "players": [
            make_player(1, "Ada One", "AB", 2),
            make_player(2, "Bo Two", "", 1),
            make_player(3, "Cy", "", 3),
        ],
        "raceStats": {
            "maxLaps": 2,
            "maxTimeWithoutStartTime": 6000000,
            "startTime": 30000,
            "hotlapping": False,
            "raceRanking": make_ranking(
                "playerIndex time lapsCompleted lastCheckpoint",
                (0, 620000, 2, 0),
                (1, 630000, 2, 0),
                (2, 460000, 1, 1),
            ),
            "lapRanking": make_ranking(
                "playerIndex lap time cFlags",
                (0, 2, 290000, 2),
                (1, 1, 300000, 0),
                (2, 1, 320000, 2),
            ),
            "checkpoints": {
                "checkpointToSector": [0, -1, 1],
                "sectorToCheckpoint": [0, 2],
            },
            "playerStats": [
                make_player_stats(
                    (1, [30000, 130000, 230000]),
                    (2, [330000, 425000, 520000]),
                    (0, [620000]),
                ),
                make_player_stats(
                    (0, [30000, 125000, 230000]),
                    (3, [330000, 430000, 530000]),
                    (0, [630000]),
                ),
                make_player_stats((2, [30000, 140000, 250000]), (1, [350000, 460000])),
            ],
        },
    }


RESULT_JSON = json.dumps(make_document(), indent=2)
