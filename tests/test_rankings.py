"""Test rebuilt and corrected rankings on synthetic files with hand-computed expected values."""

import json

from pitwall.jobs.rankings import complete_rankings, record_corrections
from pitwall.plans.logs.lines import parse_logs
from pitwall.sources.documents import get_current_documents
from tests.demo_race import LOG_TEXT
from tests.support import create_deliveries_df, values


def build_ranking_json(*entries, **other_fields):
    fields = ["playerIndex", "time", "lapsCompleted", "lastCheckpoint"]
    entry_dicts = [entry and dict(zip(fields, entry)) for entry in entries]
    return json.dumps(
        {"raceStats": {"raceRanking": {"entries": entry_dicts}}, **other_fields}
    )


def test_missing_ranking_is_rebuilt_from_log(spark):
    log = (
        LOG_TEXT.replace("630000 Finished", "620000 Finished")
        + "30000 Start 7 0 1 1 1 1\n700000 Retired 2 5 1 1 1 1\n"
    )
    official_json = build_ranking_json(
        None, (1, 9), (5, 9), (1, 9), players=[{}, {"player": {"id": 42}}]
    )
    documents_df = get_current_documents(
        create_deliveries_df(
            spark, ("a.json", official_json), ("b.json", build_ranking_json(None))
        )
    )
    rankings_df = complete_rankings(
        documents_df,
        parse_logs(create_deliveries_df(spark, ("a.log", log), ("b.log", log))),
    )
    ada, bo, cy = (str(10**16 + number) for number in [1, 2, 3])
    assert values(rankings_df) == [
        ("a", 0, ada, "result", None, 1, 2, 62.0),
        ("a", 1, "42", "result", 2, 1, 2, 62.0),
        ("a", 2, cy, "result", None, 3, 1, 35.0),
        ("a", 5, None, "result", 3, None, None, None),
        ("a", 7, None, "result", None, 4, 0, None),
        ("b", 0, ada, "log", 1, 1, 2, 62.0),
        ("b", 1, bo, "log", 1, 1, 2, 62.0),
        ("b", 2, cy, "log", 3, 3, 1, 35.0),
        ("b", 7, None, "log", 4, 4, 0, None),
    ]


def test_audit_trail_records_each_correction_once(spark, tmp_path):
    corrected = [
        (1, 20_000, 3, 0),
        (2, 35_000, 3, 0),
        (4, None, 1),
        (3, 40_000, 2, None),
    ]
    files = [
        (
            "a.json",
            build_ranking_json(
                (0, 10_000, 3, 0),
                (1, 20_000, 3, 0),
                (2, 30_000, 3, 0),
                (3, 40_000, 2, None),
            ),
        ),
        ("a.json", "{ cut off"),
        ("a.json", build_ranking_json(*corrected)),
        ("a.json", build_ranking_json(*corrected, (1, 99), host="renamed")),
        ("b.json", build_ranking_json((0, 1))),
        ("a.json", build_ranking_json(*corrected[:3], (3, 40_000, 2, 5))),
    ]
    for num_files in [3, 6]:
        audit_df = record_corrections(
            create_deliveries_df(spark, *files[:num_files]), str(tmp_path)
        )
    assert values(audit_df.drop("race_id", "received_at")) == [
        (3, 1, 0, "removed", 1, None, 1.0, None, 3, None),
        (3, 1, 1, "moved", 2, 1, 2.0, 2.0, 3, 3),
        (3, 1, 2, "amended", 3, 2, 3.0, 3.5, 3, 3),
        (3, 1, 4, "added", None, 3, None, None, None, 1),
        (6, 4, 3, "amended", 4, 4, 4.0, 4.0, 2, 2),
    ]
