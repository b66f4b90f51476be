"""Tests for lap time corrections against ordinary least squares and synthetic laps with known coefficients."""

import math

import numpy as np
import pandas as pd
import pytest

from pitwall.models.lap_corrections import FACTOR_COLUMNS, correct_lap_times
from tests.support import values

LAP_KEY = ["race_id", "driver_index", "lap"]
LAP_SCHEMA = (
    "race_id LONG, driver_index LONG, lap INT, lap_time DOUBLE, tire_compound_start INT"
)
LAP_SCHEMA += ", wear DOUBLE, load DOUBLE, damage DOUBLE"


def test_collinear_features_split_effect_equally(spark):
    # Wear and load are perfectly collinear and damage is constant per car, so only the difference between
    # the wear and load coefficients is identifiable.
    def make_lap_row(car, lap):
        wear, load = 7.1 * lap, 90 - 7.1 * lap
        return (
            1,
            car,
            lap,
            (30 + car) * math.exp(0.003 * wear + 0.001 * load),
            0,
            wear,
            load,
            0.1 + car,
        )

    rows = [make_lap_row(car, lap) for car in range(3) for lap in range(2, 9)]
    actual = values(
        correct_lap_times(spark.createDataFrame(rows, LAP_SCHEMA)),
        *LAP_KEY,
        *FACTOR_COLUMNS.values()
    )
    expected = [
        (*row[:3], math.exp(row[5] / 1000), math.exp(-row[6] / 1000), 1) for row in rows
    ]
    np.testing.assert_allclose(actual, expected)
