"""Tests for single-pass directory listing and incremental file reads. All files are synthetic."""

import os

import pytest
from pitwall.sources import folders
from pitwall.sources.deliveries import RESULT_FILE_GLOB
from pitwall.sources.folders import existing, list_files, get_tree_size
from tests.support import values
from tests.test_jobs import put, run_cli

REGULAR_FILES = {"a.json": "{}", "notes.txt": "hello", "june/b.json": "{}"}
SPARK_IGNORED_FILES = {"june/c.json": "", "june/.d.json": "{ }", "_late/e.json": "{  }"}


def inbox(directory, files):
    return str(put(directory, files))


@pytest.mark.parametrize("described", [True, False])
def test_list_files_includes_hidden_files_and_special_characters(
    spark, tmp_path, monkeypatch, described
):
    monkeypatch.setattr(folders, "ENTRIES_AT_ONCE", 2)
    if described:
        monkeypatch.setattr(
            folders,
            "_entry",
            lambda _, root=(f"file:{tmp_path}", True, 0, 0): folders._FolderEntry(
                *root
            ),
        )
    else:
        monkeypatch.setattr(folders, "DESCRIBED_ENTRY", "some other way")
    special_char_files = {
        "x; isDirectory=true; modification_time=1}, {path=.json": "1",
        "a+b 5%20 [ü]/line\nbreak.json": "22",
    }
    path = inbox(tmp_path, REGULAR_FILES | SPARK_IGNORED_FILES | special_char_files)
    os.utime(tmp_path / "a.json", (0, 1234.5))
    files_by_name = {
        file.path.removeprefix(f"file:{path}/"): file
        for file in list_files(spark, path, RESULT_FILE_GLOB)
    }
    expected = {
        name: len(text)
        for name, text in (
            REGULAR_FILES | SPARK_IGNORED_FILES | special_char_files
        ).items()
        if name != "notes.txt"
    }
    assert {name: file.length for name, file in files_by_name.items()} == expected
    assert {
        name for name, file in files_by_name.items() if file.is_overlooked
    } == SPARK_IGNORED_FILES.keys()
    assert files_by_name["a.json"].modified_ms == 1_234_500


@pytest.mark.parametrize("max_probes", [0, 64])
def test_existence_checks_and_listing_return_same_paths(
    spark, tmp_path, monkeypatch, max_probes
):
    monkeypatch.setattr(folders, "MAX_PROBES", max_probes)
    existing_paths = existing(
        spark,
        inbox(tmp_path, REGULAR_FILES),
        ["june", "july", "june/a.json", "june/b.json", "july/b.json"],
    )
    assert existing_paths == [f"{tmp_path}/june", f"{tmp_path}/june/b.json"]


def test_unmatched_glob_returns_no_files(spark, tmp_path):
    assert list(list_files(spark, f"{tmp_path}/night-*", RESULT_FILE_GLOB)) == []


def test_tree_size_includes_hidden_and_empty_files(spark, tmp_path):
    input_dir = inbox(
        tmp_path, REGULAR_FILES | {"_late/c.json": "{}", "empty.json": ""}
    )
    assert get_tree_size(spark, input_dir) == (5, 11)
    assert get_tree_size(spark, f"{input_dir}/*.json") == (2, 2)
