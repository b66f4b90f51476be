"""End-to-end tests for the jobs and the CLI, from input files to output files. All files are synthetic."""

import csv
import json
import os
from urllib.parse import unquote

import pytest

from pitwall.catalog import QUERIES
from pitwall.cli import main
from pitwall.jobs.exports import export_drivers, export_race_sheets
from pitwall.jobs.quarantine import quarantine_files
from pitwall.sources.documents import get_current_documents
from tests.demo_race import LOG_TEXT, RESULT_JSON
from tests.support import (
    create_deliveries_df,
    build_delivery_rows,
    values,
    write_tables,
)

SPECIAL_CHARS_NAME = "Süd, A+B 50%25 v1.2"


def put(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            text if isinstance(text, bytes) else text.encode()
        )
    return directory


def run_cli(*arguments):
    main([str(argument) for argument in arguments])


def read_csv_rows(table_dir, *columns):
    """Read the given columns of an output table with Python's ``csv`` module, in file order."""
    rows = []
    for path in sorted(table_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += [
                tuple(row[column] for column in columns)
                for row in csv.DictReader(csv_file)
            ]
    return rows


@pytest.mark.parametrize("arguments", [[], ["convert", "results"], ["convert", "logs"]])
def test_missing_arguments_print_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code != 0
    assert "usage:" in capsys.readouterr().err


@pytest.mark.parametrize("folder", ["only-logs", "nowhere"])
def test_missing_input_prints_usage_and_writes_nothing(spark, tmp_path, capsys, folder):
    put(tmp_path, {"only-logs/a.log": LOG_TEXT})
    with pytest.raises(SystemExit):
        run_cli("convert", "results", tmp_path / folder, tmp_path / "out")
    assert "usage:" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_every_query_is_listed(capsys):
    run_cli("list")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("command", ["convert", "watch"])
def test_hidden_and_empty_files_are_not_skipped(spark, tmp_path, command):
    names = [
        "a",
        "_cup",
        ".x",
        "_late/b",
        ".old/deep/c",
        "_day=1/d",
        "_late/_e",
        "_late/_[2] {a,b} 5%/f",
    ]
    input_dir = put(
        tmp_path / "_in",
        {f"{name}.json": RESULT_JSON for name in names}
        | {"empty.json": "", "_x.log": LOG_TEXT},
    )
    for kind in ["results", "logs", *["results"] * (command == "watch")]:
        run_cli(command, kind, input_dir, tmp_path / kind)
    assert values(spark.read.parquet(f"{tmp_path}/results/manifest"), "race_id") == [
        ".x",
        "_cup",
        "_e",
        *"abcdf",
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/results/rejects"), "file_name", "reason"
    ) == [("empty.json", "empty")]
    assert values(spark.read.parquet(f"{tmp_path}/logs/manifest"), "race_id") == ["_x"]


def test_combine_joins_result_and_log_laps(spark, tmp_path):
    conflicting_log = LOG_TEXT.replace("630000 Finished 1", "630000 Finished 2")
    input_dir = put(
        tmp_path / "in", {"a.json": RESULT_JSON, "a.details.log": conflicting_log}
    )
    run_cli("combine", input_dir, input_dir, tmp_path)
    assert read_csv_rows(
        tmp_path / "combined_laps", "name", "found_in", "result_lap_time", "fuel_used"
    ) == [
        ("Ada One", "both", "30.0", "40.0"),
        ("Ada One", "both", "29.0", "50.0"),
        ("Bo Two", "both", "30.0", "50.0"),
        ("Bo Two", "result", "30.0", ""),
        ("Cy", "both", "32.0", "40.0"),
        ("Cy", "log", "", "20.0"),
    ]


def test_sheet_reexport_overwrites_only_its_partition(spark, tmp_path):
    def list_sheets():
        return {
            unquote(path.parent.name): path
            for path in (tmp_path / "race_sheets").glob("*/*.csv")
        }

    run_cli(
        "sheets",
        put(
            tmp_path / "first",
            {f"{SPECIAL_CHARS_NAME}.log": LOG_TEXT, "007.log": LOG_TEXT},
        ),
        tmp_path,
    )
    sheets_before = list_sheets()
    run_cli(
        "sheets",
        put(tmp_path / "second", {"007.log": LOG_TEXT[: LOG_TEXT.index("620000")]}),
        tmp_path,
    )
    assert (
        list_sheets()[f"race={SPECIAL_CHARS_NAME}"]
        == sheets_before[f"race={SPECIAL_CHARS_NAME}"]
    )
    assert {
        name: len(read_csv_rows(path.parent, "lap"))
        for name, path in list_sheets().items()
    } == {
        f"race={SPECIAL_CHARS_NAME}": 5,
        "race=007": 3,
    }


def test_sheet_export_handles_any_race_id_and_removes_stale_laps(spark, tmp_path):
    def export_and_count(dir_name, logs):
        data_dir = write_tables(
            tmp_path / dir_name, {"log_files": build_delivery_rows(*logs)}
        )
        return values(
            export_race_sheets(spark, data_dir, str(tmp_path / "out"))
            .groupBy("race_id")
            .count()
        )

    names = [
        "%" * 181,
        "🏁" * 62,
        "x" * 60,
        "x" * 61,
        "__HIVE_DEFAULT_PARTITION__",
        "",
        "a=b+c%2B",
    ]
    assert export_and_count(
        "first", [(f"{name}.log", LOG_TEXT) for name in names]
    ) == sorted((name, 5) for name in names)
    corrected_logs = [(f"{name}.log", "Events") for name in names[0:3:2]]
    assert export_and_count("second", corrected_logs) == sorted(
        (name, 5) for name in [names[1], *names[3:]]
    )


def test_driver_names_round_trip_through_csv(spark, tmp_path):
    names = [
        "a,b",
        '"',
        'a\\"b\\',
        "a\r\nb",
        "\r",
        "\n",
        " a\t",
        "#1",
        "007",
        "null",
        "NA",
        "\ufeffZoë 🏁",
        "\0",
        "",
    ]
    race_json = json.dumps({"players": [{"player": {"name": name}} for name in names]})
    reloaded_df = export_drivers(
        get_current_documents(create_deliveries_df(spark, ("#007.json", race_json))),
        str(tmp_path),
    )
    assert values(reloaded_df, "race_id", "index", "name") == [
        ("#007", n, name or None) for n, name in enumerate(names)
    ]
    assert read_csv_rows(tmp_path / "result_drivers", "name") == [
        (name,) for name in names
    ]


def test_quarantine_stores_reason_and_raw_text(spark, tmp_path):
    deliveries_df = create_deliveries_df(
        spark,
        ("a.json", RESULT_JSON),
        ("a.json", "{}"),
        ("a.json", '{"host": []}'),
        ("b.json", None),
    )
    assert values(quarantine_files(deliveries_df, str(tmp_path))) == [
        (1, "a", "superseded", False),
        (2, "a", "current", True),
        (3, "a", "wrong_type", None),
        (4, "b", "empty", None),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files")
    assert values(rejected_df, "reason", "raw") == [
        ("empty", None),
        ("wrong_type", '{"host": []}'),
    ]


def get_stored_ids(store):
    return {
        table: sorted(set(values(store.read(table), "race_id", "file_id")))
        for table in store.kind.tables
    }
