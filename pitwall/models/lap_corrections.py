"""Estimate the effects of tire wear, fuel load and damage on lap time, and correct each lap for them.

The effects are multiplicative, so they are additive in log lap time. Each drive and compound pair has its own base
pace. These fixed effects are never estimated: demeaning the laps within each drive and compound removes them, leaving
a regression on three covariates that is solved from a single row of aggregated cross products.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import health_percentage
from pitwall.plans.strategy.laps import (
    build_feed_laps,
    is_regular_lap,
    with_car_condition,
)
from pitwall.session import materialize_with_metrics
from pitwall.sources.tables import DRIVE_KEY, read_tables

# Maps each covariate (in percent) to the output column for its lap time multiplier.
FACTOR_COLUMNS = {
    "wear": "tire_factor",
    "load": "fuel_factor",
    "damage": "damage_factor",
}

# Singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-12


def build_lap_covariates(
    car_events: DataFrame, compounds: DataFrame, races: DataFrame
) -> DataFrame:
    """Return the regular laps with a known compound and covariates. Wear and load are 0 in races without them."""
    covariates = {
        "wear": F.when(
            F.size("wear_limits") > 0, 100 - F.col("tire_perc_avg")
        ).otherwise(0.0),
        "load": F.when(F.col("max_fuel") > 0, F.col("fuel_perc_avg")).otherwise(0.0),
        "damage": 100 - health_percentage("hit_points_avg"),
    }
    laps = with_car_condition(
        build_feed_laps(car_events).filter(is_regular_lap()), compounds, races
    ).withColumns(covariates)
    return laps.select(
        *DRIVE_KEY, "lap", "lap_time", "tire_compound_start", *FACTOR_COLUMNS
    ).dropna()


def correct_lap_times(lap_covariates: DataFrame) -> DataFrame:
    """Return each lap with its three correction factors and its ``corrected_time``.

    If the covariates are collinear, the minimum-norm solution is used.
    """
    variables = {name: F.col(name) for name in FACTOR_COLUMNS} | {
        "log_time": F.log("lap_time")
    }
    group_window = Window.partitionBy(*DRIVE_KEY, "tire_compound_start")
    # Subtract the group minimum first so that a constant value centers to exactly 0, without rounding error.
    shifted = lap_covariates.withColumns(
        {
            f"{name}_off": v - F.min(v).over(group_window)
            for name, v in variables.items()
        }
    )
    offset_cols = [f"{name}_off" for name in variables]
    centered = shifted.withColumns(
        {name: F.col(name) - F.avg(name).over(group_window) for name in offset_cols}
    )
    cross_products = {
        f"{a}_{b}": F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
        for a in offset_cols[:-1]
        for b in offset_cols
    }
    laps, sums = materialize_with_metrics(centered, "lap-burdens", **cross_products)

    moments = np.array([sums[name] for name in cross_products]).reshape(
        len(FACTOR_COLUMNS), len(variables)
    )
    coefficients = (
        np.linalg.pinv(moments[:, :-1], RANK_TOLERANCE, hermitian=True) @ moments[:, -1]
    )
    effects = {
        factor: float(coef) * F.col(covariate)
        for (covariate, factor), coef in zip(FACTOR_COLUMNS.items(), coefficients)
    }
    return laps.select(
        *DRIVE_KEY,
        "lap",
        "lap_time",
        *(F.exp(effect).alias(factor) for factor, effect in effects.items()),
        (F.col("lap_time") * F.exp(-sum(effects.values()))).alias("corrected_time"),
    )


def corrected_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every regular lap's time, corrected to new tires, an empty tank and no damage."""
    return correct_lap_times(
        build_lap_covariates(
            *read_tables(spark, data_dir, "car_events", "race_compounds", "races")
        )
    )
