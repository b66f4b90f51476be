"""Test that invalid files and aborted runs are reported. All files are synthetic, and some are deliberately corrupted."""

import os

import pytest
from pyspark.sql import functions as F
from pitwall.jobs.quarantine import quarantine_logs
from tests.demo_race import LOG_TEXT, RESULT_JSON
from tests.support import create_deliveries_df, values
from tests.test_jobs import put, run_cli

LATIN1_LOG = LOG_TEXT.replace("Ada", "Zoë").encode("latin-1")
GRID_ONLY_LOG = LOG_TEXT[: LOG_TEXT.index("290000")]


def with_raw_content(df, file_id, content):
    """Replace one delivery's text with raw bytes, since a Parquet string column can contain invalid UTF-8."""
    corrupted_text = F.when(F.col("file_id") == file_id, F.lit(content).cast("string"))
    return df.withColumn("file_text", corrupted_text.otherwise(F.col("file_text")))


def test_assigns_status_to_every_log_and_quarantines_idempotently(spark, tmp_path):
    texts = [
        LOG_TEXT,
        LOG_TEXT[: LOG_TEXT.index("620000")].replace("\n", "\r"),
        None,
        "damaged below",
    ]
    files = [
        *(("a.log", text) for text in texts),
        ("b.log", " \n"),
        ("c.details.log", GRID_ONLY_LOG),
        ("d.log", ""),
    ]
    for _ in ["first run", "rerun"]:
        status_df = quarantine_logs(
            with_raw_content(create_deliveries_df(spark, *files), 4, LATIN1_LOG),
            str(tmp_path),
        )
    assert values(status_df) == [
        (1, "a", "superseded", None, 12, 1, 5),
        (2, "a", "current", "shrunk", 10, 1, 3),
        (3, "a", "rejected", "empty", 0, 0, 0),
        (4, "a", "rejected", "bad_encoding", 0, 0, 0),
        (5, "b", "current", "no_events", 0, 0, 0),
        (6, "c", "current", "no_laps", 3, 0, 0),
        (7, "d", "rejected", "empty", 0, 0, 0),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/rejected_logs"), "file_id", "reason", "content"
    ) == [
        (2, "shrunk", texts[1].encode()),
        (3, "empty", None),
        (4, "bad_encoding", LATIN1_LOG),
        (5, "no_events", b" \n"),
        (6, "no_laps", GRID_ONLY_LOG.encode()),
        (7, "empty", b""),
    ]


def test_validate_preserves_raw_bytes_of_rejected_files(spark, tmp_path):
    latin1_result = RESULT_JSON.replace("Ada", "Zoë").encode("latin-1")
    logs = {"a.log": LOG_TEXT, "b.log": LATIN1_LOG, "_c.log": b"\xff", "d.log": ""}
    input_dir = put(tmp_path / "in", logs | {"a.json": latin1_result})
    for kind in ["logs", "results"]:
        run_cli("validate", kind, input_dir, tmp_path)
    rejected_dfs = {
        table: spark.read.parquet(f"{tmp_path}/rejected_{table}")
        for table in ["logs", "files"]
    }
    assert values(rejected_dfs["logs"], "file_name", "reason", "content") == [
        ("_c.log", "bad_encoding", b"\xff"),
        ("b.log", "bad_encoding", LATIN1_LOG),
        ("d.log", "empty", b""),
    ]
    assert values(rejected_dfs["files"], "reason", "raw", "content") == [
        ("bad_encoding", None, latin1_result)
    ]
