"""Find the fastest pit strategy for a race distance: stop laps, tire compounds and fuel loads.

Racing laps are used to estimate the effect of wear, fuel load and grip on lap time, tire wear and fuel
consumption rates per track, distance and vehicle, and pit stop time loss. These give a cost for every feasible
stint, and dynamic programming over laps finds the exact minimum-cost sequence of stints.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.clock import TICKS_PER_SECOND, ticks_to_seconds
from pitwall.models.lap_forecasts import (
    CRASH_LAP_WEIGHT,
    LAP_RESIDUAL_SCALE,
    damage_fraction,
    fuel_fraction,
    build_racing_laps,
    tire_wear_fraction,
)
from pitwall.models.learning import (
    LinearFit,
    to_feature_columns,
    cauchy_weight,
    fit_robust,
)
from pitwall.operators.joins import join_summary
from pitwall.plans.strategy.laps import is_regular_lap
from pitwall.plans.strategy.stops import pit_loss_ticks, median_regular_lap_ticks
from pitwall.session import materialize
from pitwall.sources.tables import DRIVE_KEY, read_tables

# Hosts scale tire wear and fuel consumption to race length, so both are estimated per track and distance.
SCENARIO_KEY = ["track_id", "max_laps"]
PLAN_KEY = [*SCENARIO_KEY, "vehicle_guid"]

# Features that increase lap time. Each is 0 for an undamaged car with new, maximum-grip tires and an empty tank.
PACE_PENALTY_FEATURES = ["wear", "fuel", "damage", "grip_deficit"]

# Safety margins, since per-lap tire wear and fuel consumption vary around the mean.
MAX_WEAR = 0.9
RESERVE_LAPS = 0.5

# Fuel consumption varies by driver and host settings. The fuel load must cover this fraction of all drives.
DRIVE_COVERAGE_QUANTILE = 0.995


def build_lap_features(
    car_events: DataFrame, compounds: DataFrame, races: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Build per-lap features for the strategy model. A null ``vehicle_guid`` becomes an empty string.

    ``trust`` is a regular lap's sample weight. ``*_shift`` columns are deviations from the drive's weighted mean.
    """
    penalty_features = [
        tire_wear_fraction("avg"),
        fuel_fraction("avg"),
        damage_fraction("avg"),
        1 - F.col("max_performance"),
    ]
    is_valid_sample = (
        is_regular_lap()
        & F.col("tire_used").isNotNull()
        & F.col("fuel_used").isNotNull()
    )
    damage_weight = F.when(
        F.col("hit_points_end") >= F.col("hit_points_start"), 1.0
    ).otherwise(CRASH_LAP_WEIGHT)
    sample_weight = F.when(
        is_valid_sample,
        damage_weight
        * cauchy_weight(
            F.log(F.col("lap_ticks") / median_regular_lap_ticks()),
            2 * LAP_RESIDUAL_SCALE,
        ),
    )
    vehicles = entrants.select(*DRIVE_KEY, "vehicle_guid")
    fuel_added = F.lead(fuel_fraction("start")).over(
        Window.partitionBy(*DRIVE_KEY).orderBy("lap")
    ) - fuel_fraction("end")
    racing_laps = (
        build_racing_laps(car_events, compounds, races)
        .join(vehicles, DRIVE_KEY, "left")
        .fillna("", ["vehicle_guid"])
    )
    laps = racing_laps.select(
        *DRIVE_KEY,
        *PLAN_KEY,
        "lap",
        F.lower("compound_name").alias("compound"),
        (tire_wear_fraction("end") - tire_wear_fraction("start")).alias("worn"),
        (fuel_fraction("start") - fuel_fraction("end")).alias("burnt"),
        ticks_to_seconds(pit_loss_ticks()).alias("stop_loss"),
        fuel_added.alias("refuelled"),
        sample_weight.alias("trust"),
        F.log("lap_time").alias("log_time"),
        *to_feature_columns(dict(zip(PACE_PENALTY_FEATURES, penalty_features))),
    )

    def center_within_drive(name: str) -> Column:
        drive_window = Window.partitionBy(*DRIVE_KEY)
        return F.col(name) - F.sum(F.col("trust") * F.col(name)).over(
            drive_window
        ) / F.sum("trust").over(drive_window)

    return laps.withColumns(
        {
            f"{name}_shift": center_within_drive(name)
            for name in [*PACE_PENALTY_FEATURES, "log_time"]
        }
    )


def fit_lap_time_penalties(laps: DataFrame) -> LinearFit:
    """Fit each penalty feature's effect on log lap time from within-drive variation, clipping negatives to 0."""
    centered_features = [f"{name}_shift" for name in PACE_PENALTY_FEATURES]
    fit = fit_robust(
        laps.filter(F.col("trust").isNotNull()),
        centered_features,
        "log_time_shift",
        LAP_RESIDUAL_SCALE,
        F.col("trust"),
    )
    return LinearFit(
        {
            name: max(fit.weights[f"{name}_shift"], 0.0)
            for name in PACE_PENALTY_FEATURES
        },
        0.0,
    )


def _estimate_consumption_rates(
    laps: DataFrame, usage_col: str, *tire_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Decompose per-lap consumption into a ``factor`` per vehicle and a vehicle-normalized ``rate`` per drive.

    Factors compare cars within the same race. ``excess`` is the ratio of a drive's consumption to the amount
    expected for its race and vehicle.
    """
    drives = (
        laps.filter(F.col(usage_col) > 0)
        .groupBy(*DRIVE_KEY, *PLAN_KEY, *tire_cols)
        .agg(F.avg(usage_col).alias("used"))
    )
    race_means = drives.groupBy("race_id", *tire_cols).agg(F.avg("used").alias("field"))
    drives = join_summary(drives, race_means, ["race_id", *tire_cols]).withColumn(
        "relative", F.col("used") / F.col("field")
    )
    drives = materialize(drives, "consumption")
    vehicle_factors = drives.groupBy("vehicle_guid").agg(
        F.avg("relative").alias("factor")
    )
    normalized_cols = {
        "rate": F.col("used") / F.col("factor"),
        "excess": F.col("relative") / F.col("factor"),
    }
    return (
        join_summary(drives, vehicle_factors, ["vehicle_guid"]).withColumns(
            normalized_cols
        ),
        vehicle_factors,
    )


def _scale_rates_by_vehicle(
    df: DataFrame, vehicle_factors: DataFrame, *rate_cols: str
) -> DataFrame:
    scaled_cols = {
        name: F.col(name) * F.coalesce("factor", F.lit(1.0)) for name in rate_cols
    }
    return (
        join_summary(df, vehicle_factors, ["vehicle_guid"], "left")
        .withColumns(scaled_cols)
        .drop("factor")
    )


def estimate_race_conditions(laps: DataFrame, penalty_model: LinearFit) -> DataFrame:
    """Estimate base pace, consumption rates and pit stop cost per track, distance, vehicle and compound.

    Only distances that a driver has completed on the track are included. Scenarios without tire wear get one
    row per vehicle with a null compound, and those without fuel consumption get a null ``burn``. Tracks with no
    measured stop fall back to the global median stop cost. ``high_burn`` is the scenario's upper-quantile fuel
    rate, floored at its mean rate scaled by the between-driver variation across all races.
    """
    fuel_added = F.greatest("refuelled", F.lit(0.0))
    slope, global_pit_loss = laps.agg(
        F.regr_slope("stop_loss", fuel_added), F.percentile_approx("stop_loss", 0.5)
    ).first()
    seconds_per_tank = max(slope or 0.0, 0.0)
    track_pit_loss = F.percentile_approx(
        F.col("stop_loss") - seconds_per_tank * fuel_added, 0.5
    )
    track_stats = laps.groupBy("track_id").agg(
        F.exp(
            F.sum(F.col("trust") * (F.col("log_time") - penalty_model.score()))
            / F.sum("trust")
        ).alias("base_lap"),
        F.greatest(
            F.coalesce(track_pit_loss, F.lit(global_pit_loss)), F.lit(0.0)
        ).alias("stop_seconds"),
        F.lit(seconds_per_tank).alias("seconds_per_tank"),
    )
    scenarios = laps.groupBy(*SCENARIO_KEY).agg(
        F.count("*").alias("laps_observed"),
        F.bool_or(F.col("lap") == F.col("max_laps")).alias("completed"),
    )
    drive_fuel_rates, fuel_factors = _estimate_consumption_rates(laps, "burnt")
    high_burn_ratio = (
        drive_fuel_rates.agg(
            F.percentile_approx("excess", DRIVE_COVERAGE_QUANTILE)
        ).first()[0]
        or 1.0
    )
    fuel_stats = drive_fuel_rates.groupBy(*SCENARIO_KEY).agg(
        F.avg("rate").alias("burn"),
        F.greatest(
            F.percentile_approx("rate", DRIVE_COVERAGE_QUANTILE),
            high_burn_ratio * F.avg("rate"),
        ).alias("high_burn"),
    )
    drive_wear_rates, wear_factors = _estimate_consumption_rates(
        laps, "worn", "compound", "grip_deficit"
    )
    tire_stats = drive_wear_rates.groupBy(*SCENARIO_KEY, "compound").agg(
        F.avg("rate").alias("wear_rate"), F.avg("grip_deficit").alias("grip_deficit")
    )
    valid_scenarios = scenarios.join(track_stats, "track_id").filter(
        F.col("completed") & F.col("base_lap").isNotNull()
    )
    valid_scenarios = (
        valid_scenarios.drop("completed")
        .join(fuel_stats, SCENARIO_KEY, "left")
        .join(tire_stats, SCENARIO_KEY, "left")
    )
    vehicle_scenarios = valid_scenarios.join(
        laps.select(*PLAN_KEY).distinct(), SCENARIO_KEY
    )
    return _scale_rates_by_vehicle(
        _scale_rates_by_vehicle(vehicle_scenarios, fuel_factors, "burn", "high_burn"),
        wear_factors,
        "wear_rate",
    )


def estimate_stint_costs(conditions: DataFrame, penalty_model: LinearFit) -> DataFrame:
    """Return every stint within tire and fuel limits, with its on-track time and the cost of the preceding stop.

    Stints start on new tires with enough fuel for ``high_burn`` plus the reserve. One-lap stints are always allowed.
    """
    laps = F.col("laps")
    tire_wear = laps * F.col("wear_rate")
    fuel_used = laps * F.col("burn")
    fuel_load = laps * F.col("high_burn") + RESERVE_LAPS * F.col("burn")
    within_limits = F.coalesce(tire_wear <= MAX_WEAR, F.lit(True)) & F.coalesce(
        fuel_load <= 1, F.lit(True)
    )
    midpoint_features = {
        "wear": tire_wear / 2,
        "fuel": fuel_load - fuel_used / 2,
        "damage": F.lit(0),
        "grip_deficit": F.col("grip_deficit"),
    }
    return (
        conditions.withColumn("laps", F.explode(F.sequence(F.lit(1), "max_laps")))
        .filter((laps == 1) | within_limits)
        .withColumns(
            dict(zip(midpoint_features, to_feature_columns(midpoint_features)))
        )
        .select(
            *PLAN_KEY,
            "laps_observed",
            laps,
            "compound",
            F.when(fuel_load.isNotNull(), F.least(fuel_load, F.lit(1.0)) * 100).alias(
                "fuel_perc_start"
            ),
            ((1 - tire_wear) * 100).alias("tire_perc_end"),
            (laps * F.col("base_lap") * F.exp(penalty_model.score())).alias(
                "stint_time"
            ),
            (
                F.col("stop_seconds")
                + F.col("seconds_per_tank") * F.coalesce(fuel_used, F.lit(0.0))
            ).alias("stop_time"),
        )
    )


def optimize_stint_sequences(stints: DataFrame) -> DataFrame:
    """Return the fastest sequence of stints covering each race distance, with one row per stint.

    The optimal plan for n laps is an optimal plan for fewer laps, followed by a stop and one more stint.
    ``F.aggregate`` builds these plans for n = 1 to ``max_laps`` from an array with at most one stint per length.
    """
    stint_cols = ["compound", "fuel_perc_start", "tire_perc_end", "stint_time"]
    options = (
        stints.groupBy(*PLAN_KEY, "laps_observed", "laps")
        .agg(
            F.min_by(
                F.struct("laps", *stint_cols, "stop_time"),
                F.struct("stint_time", "compound"),
            ).alias("option")
        )
        .groupBy(*PLAN_KEY, "laps_observed")
        .agg(F.sort_array(F.collect_list("option")).alias("options"))
    )

    def build_plan(time: Column, lengths: Column) -> Column:
        return F.struct(
            time.alias("time"),
            F.array_size(lengths).alias("stints"),
            lengths.alias("lengths"),
        )

    def add_best_plan(plans: Column, distance: Column) -> Column:
        def extend_plan(stint: Column) -> Column:
            prefix_plan = plans[distance - stint["laps"]]
            stop_time = F.when(stint["laps"] < distance, stint["stop_time"]).otherwise(
                0.0
            )
            # Round to whole ticks so that reorderings of the same stints tie exactly and the result is deterministic.
            ticks = F.round((stop_time + stint["stint_time"]) * TICKS_PER_SECOND)
            return build_plan(
                prefix_plan["time"] + ticks,
                F.array_append(prefix_plan["lengths"], stint["laps"]),
            )

        feasible_stints = F.filter("options", lambda stint: stint["laps"] <= distance)
        return F.array_append(
            plans, F.array_min(F.transform(feasible_stints, extend_plan))
        )

    initial_plans = F.array(build_plan(F.lit(0.0), F.array())).cast(
        "ARRAY<STRUCT<time DOUBLE, stints INT, lengths ARRAY<INT>>>"
    )
    best_plan = F.aggregate(
        F.sequence(F.lit(1), "max_laps"),
        initial_plans,
        add_best_plan,
        lambda plans: F.slice(plans, -1, 1),
    )
    selected_stints = options.select("*", F.inline(best_plan)).select(
        "*", F.posexplode("lengths").alias("stops_before", "laps")
    )

    stint_no = F.col("stops_before") + 1
    option = F.element_at("options", F.col("laps"))
    last_lap = F.aggregate(
        F.slice("lengths", 1, stint_no), F.lit(0), lambda acc, laps: acc + laps
    )
    return selected_stints.select(
        *PLAN_KEY,
        stint_no.alias("stint_no"),
        (last_lap - F.col("laps") + 1).alias("first_lap"),
        last_lap.alias("last_lap"),
        F.nullif(last_lap, "max_laps").alias("pit_lap"),
        *(option[name].alias(name) for name in stint_cols),
        F.when(stint_no > 1, option["stop_time"]).otherwise(0.0).alias("stop_time"),
        (F.col("stints") - 1).alias("stops"),
        ticks_to_seconds("time").alias("race_time"),
        "laps_observed",
    )


def recommend_strategies(
    car_events: DataFrame, compounds: DataFrame, races: DataFrame, entrants: DataFrame
) -> DataFrame:
    """Recommend stints for every track, distance and vehicle. Unknown vehicles have a null ``vehicle_guid``.

    ``pit_lap`` ends the stint, ``fuel_perc_start`` is its starting fuel load, and ``stop_time`` is the cost of
    the preceding stop. ``race_time`` assumes a typical driver and no incidents, and ``laps_observed`` is the
    sample size behind the plan.
    """
    laps = materialize(
        build_lap_features(car_events, compounds, races, entrants), "observed-laps"
    )
    penalty_model = fit_lap_time_penalties(laps)
    plans = optimize_stint_sequences(
        estimate_stint_costs(
            estimate_race_conditions(laps, penalty_model), penalty_model
        )
    )
    return plans.withColumn("vehicle_guid", F.nullif("vehicle_guid", F.lit("")))


def recommend_pit_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest pit strategy within safety margins for every track, distance and vehicle raced."""
    tables = read_tables(
        spark, data_dir, "car_events", "race_compounds", "races", "race_entrants"
    )
    return recommend_strategies(*tables)
