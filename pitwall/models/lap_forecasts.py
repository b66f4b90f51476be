"""Predict lap time and pit stop probability at the start of each lap.

Features come from the race settings, the car's state at the start of the lap and the driver's prior laps
in that race. Windows over prior laps exclude the current row to avoid target leakage.
"""

from datetime import datetime
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.functions.car import FULL_HIT_POINTS
from pitwall.models.learning import (
    TEST_SPLIT_START,
    to_feature_columns,
    fit_robust,
    is_test,
    predict_probability,
    piecewise_linear_features,
)
from pitwall.plans.strategy.laps import (
    build_competitive_laps,
    is_regular_lap,
    with_car_condition,
    with_compound,
)
from pitwall.session import materialize, materialize_with_metrics
from pitwall.sources.tables import DRIVE_KEY, read_tables

# Weights of pit and crash laps when estimating a driver's pace, relative to 1 for a clean lap.
PIT_LAP_WEIGHT = 0.01
CRASH_LAP_WEIGHT = 0.1

# Typical relative variation in lap time. Much larger residuals indicate incidents and are down-weighted.
LAP_RESIDUAL_SCALE = 0.02

# Fallback prediction for a driver's first recorded lap when there is no training data.
DEFAULT_LAP_SECONDS = 60


def build_racing_laps(
    car_events: DataFrame, compounds: DataFrame, races: DataFrame
) -> DataFrame:
    """Return competitive race laps with car condition percentages, race settings and the starting tire compound."""
    laps = with_car_condition(
        build_competitive_laps(car_events, races), compounds, races
    )
    return with_compound(laps, compounds, "tire_compound_start")


def tire_wear_fraction(suffix: str) -> Column:
    """Return tire wear as a fraction. ``suffix`` selects the lap's ``start``, ``end`` or ``avg`` value."""
    return 1 - F.col(f"tire_perc_{suffix}") / 100


def fuel_fraction(suffix: str) -> Column:
    """Return the lap's ``start``, ``end`` or ``avg`` fuel as a fraction of a full tank; null if fuel is disabled."""
    return F.when(F.col("max_fuel") > 0, F.col(f"fuel_perc_{suffix}") / 100)


def damage_fraction(suffix: str) -> Column:
    """Return the fraction of hit points lost. ``suffix`` selects the lap's ``start``, ``end`` or ``avg`` value."""
    return 1 - F.col(f"hit_points_{suffix}") / FULL_HIT_POINTS


def _prior_laps_window() -> WindowSpec:
    return (
        Window.partitionBy(*DRIVE_KEY)
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _damage_taken() -> Column:
    return (
        F.greatest(F.col("hit_points_start") - F.col("hit_points_end"), F.lit(0))
        / FULL_HIT_POINTS
    )


def _prior_laps_weighted_mean(value: Column) -> Column:
    """Return the weighted mean of ``value`` over the driver's prior laps, down-weighting pit and crash laps."""
    event_weight = F.when(F.col("is_inlap") | F.col("is_outlap"), PIT_LAP_WEIGHT).when(
        _damage_taken() > 0, CRASH_LAP_WEIGHT
    )
    weight = F.when(
        value.isNotNull() & (F.col("lap_ticks") > 0), event_weight.otherwise(1.0)
    )
    return F.sum(weight * value.cast("double")).over(_prior_laps_window()) / F.sum(
        weight
    ).over(_prior_laps_window())


def _lap_time_features(pace: Column) -> dict[str, Column]:
    """Build features for the change in car condition since prior laps and for one-off delays included in ``pace``."""
    car_condition = {
        "wear": tire_wear_fraction("start"),
        "fuel": fuel_fraction("start"),
        "damage": damage_fraction("start"),
        "grip": F.col("max_performance"),
    }
    delays = {
        "standing_start": F.col("lap") == 1,
        "inlaps": F.col("is_inlap"),
        "outlaps": F.col("is_outlap"),
        "crashes": _damage_taken(),
    }
    return {
        **{
            name: value - _prior_laps_weighted_mean(value)
            for name, value in car_condition.items()
        },
        **{name: _prior_laps_weighted_mean(value) for name, value in delays.items()},
        "best_lap": F.min(F.log("lap_time")).over(_prior_laps_window()) - pace,
    }


def forecast_lap_times(
    car_events: DataFrame,
    compounds: DataFrame,
    races: DataFrame,
    test_from: datetime = TEST_SPLIT_START,
    residual_scale: float = LAP_RESIDUAL_SCALE,
) -> DataFrame:
    """Predict each regular lap's time from the driver's prior pace, corrected for changes in car condition.

    Modeling log time relative to the driver's own laps controls for track, vehicle and skill, even for those
    not seen in training. Laps with no history fall back to the track average. The fit uses every training lap
    that has a prior pace, with a robust loss that down-weights residuals much larger than ``residual_scale``.
    """
    log_time = F.log("lap_time")
    is_train = ~F.col("is_test")
    pace = _prior_laps_weighted_mean(log_time)
    features = _lap_time_features(pace)
    lap_features = build_racing_laps(car_events, compounds, races).select(
        *DRIVE_KEY,
        "lap",
        "track_id",
        "lap_time",
        is_test(test_from),
        is_regular_lap().alias("regular"),
        pace.alias("pace"),
        *to_feature_columns(features),
    )
    laps, metrics = materialize_with_metrics(
        lap_features.filter("regular"),
        "lap-features",
        pace=F.avg(F.when(is_train, log_time)),
    )

    train_df = laps.filter(is_train).withColumn("off_pace", log_time - F.col("pace"))
    fit = fit_robust(
        train_df.filter(F.col("pace").isNotNull()),
        list(features),
        "off_pace",
        residual_scale,
    )
    # asinh leaves realistic scores almost unchanged but compresses outliers so the prediction cannot overflow.
    correction = F.signum(fit.score()) * F.asinh(F.abs(fit.score()))
    track_paces = materialize(
        train_df.groupBy("track_id").agg(F.avg(log_time).alias("track_pace")),
        "track-paces",
    )
    predicted_log_time = F.coalesce(
        F.col("pace") + correction,
        "track_pace",
        F.lit(metrics["pace"] or log(DEFAULT_LAP_SECONDS)),
    )
    return laps.join(track_paces, "track_id", "left").select(
        *DRIVE_KEY,
        "lap",
        "is_test",
        "lap_time",
        F.exp(predicted_log_time).alias("predicted_time"),
    )


def forecast_pit_calls(
    car_events: DataFrame,
    compounds: DataFrame,
    races: DataFrame,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Predict the probability that each lap is an in-lap from tire wear, remaining fuel and damage."""
    laps_remaining = F.col("max_laps") - F.col("lap")
    wear_per_lap = F.coalesce(
        F.avg(tire_wear_fraction("end") - tire_wear_fraction("start")).over(
            _prior_laps_window()
        ),
        F.lit(0.0),
    )
    fuel_per_lap = F.avg(fuel_fraction("start") - fuel_fraction("end")).over(
        _prior_laps_window()
    )
    laps = build_racing_laps(car_events, compounds, races).withColumns(
        {
            "worn_after_lap": tire_wear_fraction("start") + wear_per_lap,
            "worn_at_finish": tire_wear_fraction("start")
            + wear_per_lap * (laps_remaining + 1),
            "laps_of_fuel": F.when(
                fuel_per_lap > 0, fuel_fraction("start") / fuel_per_lap
            ),
        }
    )
    needs_refuel = F.col("laps_of_fuel") < laps_remaining + 1
    features = {
        **piecewise_linear_features(
            "wear", F.col("worn_after_lap"), [0.2, 0.5, 0.7, 0.85, 1.0]
        ),
        **piecewise_linear_features(
            "wear_at_finish", F.col("worn_at_finish"), [0.7, 1.0, 1.5]
        ),
        **piecewise_linear_features(
            "fuel", F.when(needs_refuel, F.col("laps_of_fuel")), [6.0, 2.5, 2.0, 1.5]
        ),
        **piecewise_linear_features(
            "damage", damage_fraction("start"), [0.0, 0.4, 0.55, 0.7]
        ),
        **piecewise_linear_features("near_finish", laps_remaining, [6, 2, 1, 0]),
        "short_of_fuel": needs_refuel,
        "tires_wear": F.col("wear_limits").isNotNull(),
        "fuel_burns": F.col("max_fuel") > 0,
        "first_lap": F.col("lap") == 1,
    }
    return predict_probability(
        laps, [*DRIVE_KEY, "lap"], features, "is_inlap", "pit_probability", test_from
    )


def predict_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual time of every regular lap in competitive races."""
    return forecast_lap_times(
        *read_tables(spark, data_dir, "car_events", "race_compounds", "races")
    )


def predict_pit_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability, as of lap start, that each lap of a competitive race ends in a pit stop."""
    return forecast_pit_calls(
        *read_tables(spark, data_dir, "car_events", "race_compounds", "races")
    )
