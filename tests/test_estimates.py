"""Tests that sketch-based queries stay within tolerance of exact counts and ranks."""

from datetime import timedelta
from math import ceil, floor

import pytest

from pitwall.plans.tracks.activity import approx_active_players
from tests.support import NOON, run_reference_sql, values, write_tables


def assert_active_player_estimates_close(spark, data_dir):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_reference_sql(data_dir, "exact_active_players").to_pylist()
    )
    expected = [
        (*row[:3], *(pytest.approx(n, rel=0.05, abs=2) for n in row[3:]))
        for row in exact_rows
    ]
    assert values(approx_active_players(spark, data_dir)) == expected


def test_active_player_estimates_within_tolerance_at_high_cardinality(spark, tmp_path):
    days = [0, 1, 27, 28, 29]
    races = [
        {"race_id": day, "track_id": 1, "utc_start_time": NOON + timedelta(days=day)}
        for day in days
    ]
    entrants = [
        {"race_id": day, "driver_index": n, "steam_id": 9000 * day + n}
        for day in days
        for n in range(30_000)
    ]
    assert_active_player_estimates_close(
        spark, write_tables(tmp_path, {"races": races, "race_entrants": entrants})
    )
