"""Test the tables built from a result document against hand-computed expected values."""

import json

import pytest

from pitwall.plans.results import tables
from pitwall.plans.results.classification import audit, classify
from pitwall.sources.documents import get_current_documents, parse_documents
from tests.demo_race import RESULT_JSON, make_document
from tests.support import create_deliveries_df, values

LAPS = [
    (0, 1, 30.0, 2, 0.0, 30.0, 2, 1),
    (0, 2, 29.0, 0, 30.0, 59.0, 1, 1),
    (1, 1, 30.0, 3, 0.0, 30.0, 1, 1),
    (1, 2, 30.0, 0, 30.0, 60.0, 1, 2),
    (2, 1, 32.0, 1, 0.0, 32.0, 3, 2),
]

# Synthetic inputs, most of them deliberately corrupted.
INPUTS_BY_FAULT = {
    None: [
        "{}",
        ' \n{"host": 7, "unknown": [1.5, {"host": []}]}\r\n',
        '{"players": [null, {"player": {"id": 123456789012345678901234}}]}',
        '{"level": null, "error": "x", "seal": {}, "items": 1}',
        '{"Host": []}',
    ],
    "empty": [None, "", " \t\n\u3000"],
    "malformed": [
        RESULT_JSON[:400],
        "<html>",
        "null",
        "7",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        '{},{"seal":0}]}',
        "{'host': 'a'}",
        '{"x": NaN}',
        '{"x": 01}',
        '{"x": 1,}',
        '{"players": 5, "x": ',
    ],
    "wrong_type": [
        '{"host": 1.0}',
        '{"host": 1e3}',
        '{"host": true}',
        '{"host": {}}',
        '{"level": []}',
        '{"players": {}}',
        '{"players": [{"vehicle": {"guid": [1]}}]}',
        '{"raceStats": {"maxLaps": "3"}}',
        '{"raceStats": {"maxLaps": ""}}',
        '{"raceStats": {"maxLaps": 3000000000}}',
        '{"raceStats": {"hotlapping": 0}}',
        '{"raceStats": {"playerStats": [{"checkpointTimes": [{"times": [1, 2.5]}]}]}}',
    ],
}


def read(spark, document):
    return get_current_documents(
        create_deliveries_df(spark, ("demo v1.0.json", json.dumps(document)))
    )


def get_driver_laps(document, driver_index):
    return document["raceStats"]["playerStats"][driver_index]["checkpointTimes"]


@pytest.fixture
def demo(spark):
    return read(spark, make_document())


@pytest.mark.parametrize("fault", INPUTS_BY_FAULT)
def test_classifies_parse_faults(spark, fault):
    parsed_df = parse_documents(
        create_deliveries_df(
            spark, *(("a.json", text) for text in INPUTS_BY_FAULT[fault]), first_id=0
        )
    )
    assert [
        INPUTS_BY_FAULT[fault][n]
        for n, actual in values(parsed_df, "file_id", "fault")
        if actual != fault
    ] == []


def test_keeps_latest_valid_delivery(spark):
    deliveries_df = create_deliveries_df(
        spark,
        ("a.json", '{"host": "first"}'),
        ("a.json", '{"host": "second"}'),
        ("a.json", '{"host"'),
    )
    assert values(get_current_documents(deliveries_df), "race_id", "host") == [
        ("a", "second")
    ]


def test_summary_and_driver_tables(demo):
    assert values(
        tables.build_summary_table(demo),
        "race_id",
        "track_maker_id",
        "start_time",
        "participants",
    ) == [("demo v1.0", "9", 30000, 3)]
    assert values(
        tables.build_driver_table(demo), "index", "steam_id", "clan", "start_position"
    ) == [
        (0, "10000000000000001", "AB", 2),
        (1, "10000000000000002", "", 1),
        (2, "10000000000000003", "", 3),
    ]


def test_rankings(demo):
    assert values(tables.build_ranking_table(demo), "entry_index", "finish_time") == [
        (0, 62.0),
        (1, 63.0),
        (2, 46.0),
    ]
    assert values(tables.build_fastest_lap_table(demo), "position", "lap_time") == [
        (1, 29.0),
        (2, 30.0),
        (3, 32.0),
    ]


def test_checkpoint_positions_use_dense_rank(demo):
    checkpoints_df = tables.build_checkpoint_table(demo)
    assert checkpoints_df.count() == 19
    first_lap = values(
        checkpoints_df.filter("lap = 1"), "cp", "driver_index", "is_sector", "position"
    )
    assert [position for *_, position in first_lap] == [1, 1, 1, 2, 1, 3, 1, 1, 2]
    assert {cp for cp, _, is_sector, _ in first_lap if is_sector} == {0, 2}


def test_decoded_checkpoints(demo):
    lap_df = tables.decoded_checkpoint_table(demo).filter(
        "driver_index = 0 AND lap = 2"
    )
    assert values(lap_df, "race_time", "sector", "collision", "draft") == [
        (30.0, 0, False, True),
        (39.5, None, False, True),
        (49.0, 1, False, True),
    ]


def test_laps(demo):
    assert values(tables.lap_table(demo).drop("race_id")) == LAPS


def test_lap_table_with_own_lap_flags(demo):
    laps = values(
        tables.lap_table(demo, own_lap_flags=True), "driver_index", "lap", "c_flag"
    )
    assert [flags for *_, flags in laps] == [1, 2, 0, 3, 2]


def test_driver_clock_offset_preserves_laps_and_ties(spark):
    document = make_document()
    for lap in get_driver_laps(document, 1):
        lap["times"] = [ticks + 1237 for ticks in lap["times"]]
    assert values(tables.lap_table(read(spark, document)).drop("race_id")) == LAPS


def test_late_start_shortens_first_lap(spark):
    document = make_document()
    get_driver_laps(document, 2)[0]["times"][0] = 60000
    laps_df = tables.lap_table(read(spark, document)).filter("driver_index = 2")
    assert values(laps_df, "lap_time", "position_end") == [(29, 1)]


def test_zero_duration_lap_is_dropped(spark):
    document = make_document()
    get_driver_laps(document, 2)[1]["times"][0] = 30000
    assert values(tables.lap_table(read(spark, document)).drop("race_id")) == LAPS[:4]


def test_classification(demo):
    assert values(
        classify(demo),
        "position",
        "name",
        "places_gained",
        "laps_behind",
        "gap",
        "has_fastest_lap",
    ) == [
        (1, "Ada One", 1, 0, 0.0, True),
        (2, "Bo Two", -1, 0, 1.0, False),
        (3, "Cy", 0, 1, None, False),
    ]


def test_audit_detects_best_lap_off_by_one_tick(spark):
    document = make_document()
    document["raceStats"]["lapRanking"]["entries"][1]["time"] += 1
    document["raceStats"]["raceRanking"]["entries"][2]["lapsCompleted"] = 2
    assert values(
        audit(read(spark, document)), "driver_index", "laps_agree", "best_agrees"
    ) == [
        (0, True, True),
        (1, True, False),
        (2, False, True),
    ]


def test_extreme_integer_values_do_not_fail_job(spark):
    document = make_document()
    get_driver_laps(document, 0)[0]["times"][0] = -(2**63)
    document["raceStats"]["raceRanking"]["entries"][0] |= {
        "time": -(2**63),
        "lapsCompleted": -(2**31),
    }
    document["players"][0]["startPosition"] = -(2**31)
    for build in [tables.lap_table, tables.decoded_checkpoint_table, classify, audit]:
        assert build(read(spark, document)).collect()


def test_string_field_accepts_integers_of_any_length_but_rejects_floats(spark):
    hosts = [
        "9" * 19,
        "1" * 39,
        "-" + "7" * 300,
        "12345678901234567890.0",
        "1.0",
        "1e2",
        "1E+40",
        "true",
    ]
    deliveries_df = create_deliveries_df(
        spark, *((f"{n}.json", f'{{"host": {host}}}') for n, host in enumerate(hosts))
    )
    assert values(get_current_documents(deliveries_df), "host") == sorted(hosts[:3])
