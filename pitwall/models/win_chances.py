"""Predict each driver's win probability every time the leader completes a lap.

Each prediction point is as-of joined to every entrant's checkpoint passes and car events, so it sees only the data
available at that time. A logistic regression trained on earlier races scores the entrants, and the scores are
normalized to sum to 1.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.car import PIT_IN, health_percentage
from pitwall.functions.clock import ticks_to_seconds
from pitwall.models.learning import (
    TEST_SPLIT_START,
    clamp,
    predict_probability,
    piecewise_linear_features,
)
from pitwall.models.race_forecasts import build_form_features
from pitwall.operators.races import filter_competitive_races
from pitwall.operators.spans import deduplicate_passes
from pitwall.plans.strategy.laps import with_compound
from pitwall.session import materialize
from pitwall.sources.tables import DRIVE_KEY, read_tables

RACE_LAP_KEY = ["race_id", "lap"]


def _get_races_with_winner(
    races: DataFrame, entrants: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return competitive races with a known lap count that were won by an entrant, adding ``winner``."""
    winner_index = F.min(F.struct("entry_index", "driver_index"))["driver_index"].alias(
        "driver_index"
    )
    winners = (
        ranking.groupBy("race_id")
        .agg(winner_index)
        .join(entrants, DRIVE_KEY, "left_semi")
    )
    eligible_races = (
        filter_competitive_races(races)
        .filter(F.isnotnull("max_laps"))
        .select("race_id", "utc_start_time", "max_laps")
    )
    return eligible_races.join(
        winners.withColumnRenamed("driver_index", "winner"), "race_id"
    )


def _join_state_as_of(
    prediction_points: DataFrame, passes: DataFrame, car_events: DataFrame
) -> DataFrame:
    """As-of join each row, keyed by drive and ``ticks``, to the car state from its passes and events up to that time."""
    ticks = F.col("ticks")
    is_finish_line = F.col("passed.cp") == 0
    events = car_events.drop("laps", "fuel", "sent_at")
    sources = [
        prediction_points.select(*DRIVE_KEY, "ticks", F.struct("*").alias("asked")),
        passes.select(
            *DRIVE_KEY,
            F.col("cp_ticks").alias("ticks"),
            F.struct("lap", "cp", "cp_ticks").alias("passed")
        ),
        events.distinct().select(
            *DRIVE_KEY, F.col("event_ticks").alias("ticks"), F.struct("*").alias("car")
        ),
    ]
    timeline = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    time_window = Window.partitionBy(*DRIVE_KEY).orderBy(
        ticks, F.isnotnull("asked"), "passed", "car.line_no"
    )
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    lap_start = F.last(F.when(is_finish_line, F.col("passed")), True).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lap_ticks = F.when(
        is_finish_line & (lap_start["lap"] == F.col("passed.lap") - 1),
        ticks - lap_start["cp_ticks"],
    )
    states = timeline.withColumn("lap_ticks", lap_ticks).select(
        "asked",
        F.last("passed", True).over(running_window).alias("passed"),
        F.last("car", True).over(running_window).alias("car"),
        F.min(F.nullif("lap_ticks", F.lit(0))).over(running_window).alias("best_lap"),
        F.count_if(F.col("car.event_type") == PIT_IN)
        .over(running_window)
        .alias("stops"),
    )
    return states.filter(F.isnotnull("asked")).select(
        "asked.*",
        F.col("passed.lap").alias("passed_lap"),
        "passed.cp",
        "passed.cp_ticks",
        "car.tire_wear",
        "car.tire_compound",
        "car.hit_points",
        "best_lap",
        "stops",
    )


def _build_feature_columns() -> dict[str, Column]:
    lap_window = Window.partitionBy(*RACE_LAP_KEY)
    is_leader = F.col("driver_index") == F.col("leader")
    laps_left = F.col("max_laps") - F.col("lap")
    remaining_fraction = laps_left / F.col("max_laps")

    def diff_from_leader(value: Column) -> Column:
        return value - F.max(F.when(is_leader, value)).over(lap_window)

    def fill_and_clamp(value: Column, limit: float) -> Column:
        return clamp(F.coalesce(value, F.lit(0.0)), -limit, limit)

    # For a car with no checkpoint pass yet, the gap defaults to the elapsed race time.
    last_seen_ticks = F.coalesce("cp_ticks", F.lit(0))
    gap = ticks_to_seconds(
        F.coalesce(F.col("cp_ticks") - F.col("first_ticks"), "ticks")
    )
    laps_since_seen = F.try_divide(
        (F.col("ticks") - last_seen_ticks) * F.col("lap").cast("double"), "ticks"
    )
    log_pace_ratio = F.log(F.try_divide("best_lap", F.min("best_lap").over(lap_window)))
    return {
        "leads": is_leader,
        "leads_late": is_leader.cast("int") * (1 - remaining_fraction),
        "field_size": F.log(F.count("*").over(lap_window)),
        **piecewise_linear_features(
            "gap", gap / F.sqrt(laps_left), [0, 0.25, 0.5, 1, 2, 4, 10]
        ),
        **piecewise_linear_features("unseen", laps_since_seen, [0, 0.2, 0.5, 1]),
        "place": F.log(
            F.rank().over(
                lap_window.orderBy(F.desc("passed_lap"), F.desc("cp"), "cp_ticks")
            )
        ),
        "off_pace": fill_and_clamp(log_pace_ratio, 0.1)
        * F.sqrt(F.least(laps_left, F.lit(25))),
        "stops_in_hand": fill_and_clamp(diff_from_leader(F.col("stops")), 1),
        "wear": fill_and_clamp(
            diff_from_leader(F.try_divide("tire_wear", "max_wear")), 1
        )
        * remaining_fraction,
        "health": fill_and_clamp(
            diff_from_leader(health_percentage("hit_points")) / 100, 1
        )
        * remaining_fraction,
        "form": (F.col("form") - F.max("form").over(lap_window)) * remaining_fraction,
        "computer": F.col("ai").cast("int") * remaining_fraction,
    }


def forecast_winners(
    checkpoints: DataFrame,
    car_events: DataFrame,
    compounds: DataFrame,
    races: DataFrame,
    entrants: DataFrame,
    ranking: DataFrame,
    test_start: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Predict ``win_probability`` for every entrant, retired or not, after each completed lap except the final one.

    Features include the gap at the car's last checkpoint, the time since that checkpoint, its best lap, pit stops, tire
    wear and damage so far, and the player's form in earlier races. Only races before ``test_start`` are used to train.
    """
    eligible_races = materialize(
        _get_races_with_winner(races, entrants, ranking), "contests"
    )
    passes = deduplicate_passes(checkpoints).join(
        eligible_races, "race_id", "left_semi"
    )
    first_passes = passes.groupBy("race_id", "lap", "cp").agg(
        F.min(F.struct("cp_ticks", "driver_index")).alias("first")
    )
    first_passes = materialize(
        first_passes.select("race_id", "lap", "cp", "first.*"), "first-passes"
    )
    prediction_points = (
        first_passes.filter(F.col("cp") == 0)
        .select("race_id", F.col("lap") - 1, "cp_ticks", "driver_index")
        .toDF(*RACE_LAP_KEY, "ticks", "leader")
        .join(eligible_races, "race_id")
        .filter((F.col("lap") > 0) & (F.col("lap") < F.col("max_laps")))
    )
    form = build_form_features(races, entrants, ranking).select(
        "race_id", "steam_id", "form"
    )
    entrant_features = entrants.join(form, ["race_id", "steam_id"], "left").select(
        *DRIVE_KEY, "ai", "form"
    )
    states = _join_state_as_of(
        prediction_points.join(entrant_features, "race_id"),
        passes,
        car_events.join(eligible_races, "race_id", "left_semi"),
    )
    leader_times = first_passes.drop("driver_index").toDF(
        "race_id", "passed_lap", "cp", "first_ticks"
    )
    model_input = with_compound(
        states.join(leader_times, ["race_id", "passed_lap", "cp"], "left"),
        compounds,
        "tire_compound",
    )
    labelled = model_input.withColumn("won", F.col("driver_index") == F.col("winner"))
    scored = predict_probability(
        labelled,
        [*RACE_LAP_KEY, "driver_index"],
        _build_feature_columns(),
        "won",
        "score",
        test_start,
    )
    win_probability = F.col("score") / F.sum("score").over(
        Window.partitionBy(*RACE_LAP_KEY)
    )
    return scored.withColumn("win_probability", win_probability).drop("score")


def in_race_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's win probability as of each lap completed by the leader."""
    tables = [
        "checkpoint_times",
        "car_events",
        "race_compounds",
        "races",
        "race_entrants",
        "ranking_entries",
    ]
    return forecast_winners(*read_tables(spark, data_dir, *tables))
