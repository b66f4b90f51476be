"""Predict podium and retirement probabilities before a race starts.

Features come from the race settings, the entry list and races that started strictly earlier.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.clock import epoch_hour
from pitwall.models.learning import TEST_SPLIT_START, predict_probability
from pitwall.operators.joins import join_summary
from pitwall.operators.ordered import sum_before, with_running_aggregates
from pitwall.operators.races import (
    PODIUM_PLACES,
    filter_competitive_races,
    get_finish_statuses,
    player_results,
)
from pitwall.session import materialize
from pitwall.sources.tables import DRIVE_KEY, read_tables

# Smoothing priors for short histories: a pseudo-count of mid-field finishes and a baseline of laps per retirement.
PRIOR_RESULTS = 3
PRIOR_LAPS_PER_RETIREMENT = 60


def with_prior_outcome_sums(entries: DataFrame, **outcomes: Column) -> DataFrame:
    """Add each outcome's cumulative sum over the account's races that started strictly earlier, or 0 if none did."""
    join_keys = ["steam_id", "utc_start_time"]
    sums_by_start_time = (
        entries.filter(F.col("steam_id").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.struct(
                *(
                    F.sum(value.cast("double")).alias(name)
                    for name, value in outcomes.items()
                )
            ).alias("then")
        )
    )
    prior_sum_aggs = {name: sum_before(f"then.{name}") for name in outcomes}
    prior_sums = with_running_aggregates(
        sums_by_start_time,
        ["steam_id"],
        ["utc_start_time"],
        epoch_hour("utc_start_time"),
        **prior_sum_aggs,
    )
    return entries.join(prior_sums.drop("then"), join_keys, "left").fillna(
        0.0, list(outcomes)
    )


def build_form_features(
    races: DataFrame, entrants: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return one row per account and competitive race, with the number of ``cars``, ``place`` and pre-race ``form``.

    Form is the smoothed mean of a player's prior finishes, scaled from +0.5 for a win to -0.5 for last place.
    Duplicate entries for an account keep the best grid position, regardless of which entry finished ahead.
    """
    places = player_results(races, entrants, ranking).select(
        "race_id", "steam_id", "place"
    )
    player_entries = (
        entrants.filter(F.col("steam_id").isNotNull())
        .groupBy("race_id", "steam_id")
        .agg(F.min("start_position").alias("start_position"))
        .join(places, ["race_id", "steam_id"], "left")
    )
    field_sizes = entrants.groupBy("race_id").agg(
        F.count("*").alias("cars"), F.count_if("ai").alias("computers")
    )
    race_info = (
        filter_competitive_races(races)
        .select("race_id", "utc_start_time")
        .join(field_sizes, "race_id")
    )
    entries = materialize(
        join_summary(player_entries, race_info, ["race_id"]), "entries"
    )

    cars, place = F.col("cars"), F.col("place")
    finish_score = ((cars + 1) / 2 - place) / F.greatest(cars - 1, place - 1, F.lit(1))
    entries_with_history = with_prior_outcome_sums(
        entries, results=place.isNotNull(), finishes=finish_score
    )
    return entries_with_history.withColumn(
        "form", F.col("finishes") / (F.col("results") + PRIOR_RESULTS)
    )


def forecast_podiums(
    races: DataFrame,
    entrants: DataFrame,
    ranking: DataFrame,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Predict each player's top-three probability from grid position, field size, and player and opponent form."""
    cars = F.col("cars")
    place = F.col("place")
    start_position = F.col("start_position")
    entries = materialize(build_form_features(races, entrants, ranking), "form")
    field_form = entries.groupBy("race_id").agg(F.sum("form").alias("field_form"))
    labeled_entries = entries.filter(place.isNotNull()).withColumn(
        "podium", place <= PODIUM_PLACES
    )
    results = join_summary(labeled_entries, field_form, ["race_id"])
    features = {
        "field_size": F.log(cars),
        "room_for_all": cars <= PODIUM_PLACES,
        "computer_share": F.col("computers") / cars,
        "grid_depth": F.log(start_position / cars),
        "starts_on_podium": start_position <= PODIUM_PLACES,
        "no_grid_slot": start_position.isNull(),
        "form": F.col("form"),
        "rivals_form": F.try_divide(F.col("field_form") - F.col("form"), cars - 1),
        "experience": F.log1p("results"),
    }
    return predict_probability(
        results,
        ["race_id", "steam_id"],
        features,
        "podium",
        "podium_probability",
        test_from,
    )


def forecast_retirements(
    races: DataFrame,
    entrants: DataFrame,
    ranking: DataFrame,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Predict each driver's retirement probability from race distance and prior retirements per lap entered."""
    entries = materialize(
        get_finish_statuses(races, ranking)
        .filter(F.col("retired").isNotNull())
        .join(entrants, DRIVE_KEY, "left")
        .select(
            *DRIVE_KEY,
            "retired",
            "utc_start_time",
            "max_laps",
            "steam_id",
            "ai",
            "start_position",
        ),
        "entries",
    )
    distance = F.greatest("max_laps", F.lit(1))
    entries_with_history = with_prior_outcome_sums(
        entries, retirements=F.col("retired"), laps_entered=distance
    )
    features = {
        "distance": F.log(distance),
        "no_distance": F.col("max_laps").isNull(),
        "computer": F.col("ai"),
        "grid_slot": F.log("start_position"),
        "retirements": F.log1p("retirements"),
        "exposure": F.log1p(F.col("laps_entered") / PRIOR_LAPS_PER_RETIREMENT),
    }
    return predict_probability(
        entries_with_history,
        DRIVE_KEY,
        features,
        "retired",
        "retire_probability",
        test_from,
    )


def predict_podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-race podium probability for every player result."""
    return forecast_podiums(
        *read_tables(spark, data_dir, "races", "race_entrants", "ranking_entries")
    )


def predict_retirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-race retirement probability for every ranked driver in a finished race."""
    return forecast_retirements(
        *read_tables(spark, data_dir, "races", "race_entrants", "ranking_entries")
    )
