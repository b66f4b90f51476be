"""Tests that incremental jobs parse each delivery exactly once. All files are synthetic, some deliberately malformed."""

import pytest

from pitwall.jobs import quarantine
from pitwall.jobs.quarantine import quarantine_logs
from pitwall.jobs.rankings import record_corrections
from pitwall.sources import lookups
from pitwall.sources.lookups import build_range_filter
from pitwall.sources.tables import read_table
from tests.demo_race import LOG_TEXT
from tests.support import create_deliveries_df, values
from tests.test_jobs import put, run_cli
from tests.test_rankings import build_ranking_json

ROW_GROUP_SIZE = 10


def test_range_filter_covers_selected_ids_and_excludes_widest_gaps(spark, monkeypatch):
    def filter_ids(selected_ids, other_ids):
        ids_df = spark.createDataFrame(
            [(n, n in selected_ids) for n in selected_ids + other_ids],
            "id LONG, chosen BOOLEAN",
        )
        return values(
            ids_df.filter(build_range_filter(ids_df.filter("chosen").select("id"))),
            "id",
        )

    monkeypatch.setattr(lookups, "MAX_RANGES", 3)
    assert filter_ids([1, 3, 500, 900, None], [0, 2, 4, 700]) == [1, 2, 3, 500, 900]
    assert filter_ids([-(2**63), 0, 2**63 - 1], [-5, 5]) == [-(2**63), 0, 2**63 - 1]
    assert filter_ids([None], [1]) == []


def test_new_logs_are_validated_against_history_and_rejects_survive_crash(
    spark, tmp_path, monkeypatch
):
    def raise_disk_error(_):
        raise OSError("disk lost")

    quarantine_logs(
        create_deliveries_df(spark, ("a.log", LOG_TEXT), ("b.log", "")), str(tmp_path)
    )
    new_batch_df = create_deliveries_df(
        spark, ("a.log", LOG_TEXT[: LOG_TEXT.index("620000")]), first_id=3
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(quarantine, "faulty_logs", raise_disk_error)
        quarantine_logs(new_batch_df, str(tmp_path))
    status_df = quarantine_logs(new_batch_df, str(tmp_path))
    assert values(status_df, "file_id", "status", "fault") == [
        (1, "superseded", None),
        (3, "current", "shrunk"),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/rejected_logs"), "file_id", "reason"
    ) == [(2, "empty"), (3, "shrunk")]


def test_validating_another_directory_preserves_quarantined_files(spark, tmp_path):
    monday_dir = put(tmp_path / "monday", {"a.json": "{"})
    tuesday_dir = put(tmp_path / "tuesday", {"b.json": "["})
    for input_dir in [monday_dir, tuesday_dir, tuesday_dir]:
        run_cli("validate", "results", input_dir, tmp_path / "out")
    assert values(
        spark.read.parquet(f"{tmp_path}/out/rejected_files"), "race_id", "raw"
    ) == [("a", "{"), ("b", "[")]


def test_late_result_is_diffed_against_adjacent_versions_and_audit_trail_is_preserved(
    spark, tmp_path
):
    deliveries_df = create_deliveries_df(
        spark,
        *(
            ("a.json", build_ranking_json((0, ticks)))
            for ticks in [10_000, 20_000, 30_000]
        ),
    )
    columns = ["previous_file_id", "file_id", "old_time", "new_time"]
    corrections = [
        values(
            record_corrections(deliveries_df.filter(f"file_id = {n}"), str(tmp_path)),
            *columns,
        )
        for n in [1, 3, 2]
    ]
    assert corrections == [[], [(1, 3, 1.0, 3.0)], [(1, 2, 1.0, 2.0), (2, 3, 2.0, 3.0)]]
    assert values(spark.read.parquet(f"{tmp_path}/corrections"), *columns) == sorted(
        corrections[1] + corrections[2]
    )


def test_audit_and_recover_handle_overwritten_input_files(spark, tmp_path):
    for winner in [0, 1]:
        input_dir = put(
            tmp_path / "in",
            {"a.json": build_ranking_json((winner, 10_000)), "b.log": LOG_TEXT},
        )
        run_cli("audit", input_dir, tmp_path)
    run_cli("recover", input_dir, input_dir, tmp_path)
    corrections_df, rankings_df = (
        spark.read.parquet(f"{tmp_path}/{table}")
        for table in ["corrections", "completed_rankings"]
    )
    assert values(corrections_df, "driver_index", "change") == [
        (0, "removed"),
        (1, "added"),
    ]
    assert values(rankings_df.filter("position = 1"), "driver_index", "source") == [
        (0, "log"),
        (1, "result"),
    ]
