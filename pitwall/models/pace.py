"""Decompose lap times into track, vehicle and player effects.

The model is log(seconds) = track + vehicle + player, fitted by least squares over all clean flying laps.
With one coefficient per player, it is too large for a solver that holds coefficients on a single machine, so
the normal equations are solved by preconditioned conjugate gradient over a DataFrame of terms.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.clock import ticks_to_seconds
from pitwall.operators.joins import join_summary
from pitwall.operators.races import with_track_id
from pitwall.operators.spans import flying_laps
from pitwall.session import IterationState, materialize
from pitwall.sources.tables import DRIVE_KEY, read_tables

FACTOR_KEYS = {"track": "track_id", "vehicle": "vehicle_guid", "player": "steam_id"}

RESIDUAL_TOLERANCE = 0.00045
MAX_STEPS = 1000

# Broadcast factors with at most this many levels (a few megabytes) to avoid shuffling the aggregated laps.
MAX_BROADCAST_LEVELS = 50_000


def fit_pace_factors(
    checkpoints: DataFrame,
    races: DataFrame,
    entrants: DataFrame,
    tolerance: float = RESIDUAL_TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit one ``effect`` per track, vehicle and player, iterating until each mean residual is within ``tolerance``.

    Vehicle and player effects average 0 over all laps, so -0.02 is about 2% faster than average. A track's
    effect is the log of its typical lap time.
    """
    clean_laps = flying_laps(checkpoints).filter(F.col("c_flag") == 0)
    drives = clean_laps.groupBy(*DRIVE_KEY).agg(
        F.count("*").alias("laps"),
        F.sum(F.log(ticks_to_seconds("ticks"))).alias("total"),
    )
    drives_with_factors = with_track_id(drives.join(entrants, DRIVE_KEY), races).dropna(
        subset=list(FACTOR_KEYS.values())
    )
    # Pre-aggregate into one cell per (track, vehicle, player), since the solver only needs counts and sums.
    terms = [
        F.concat(F.lit(f"{factor}:"), F.col(key).cast("string")).alias(factor)
        for factor, key in FACTOR_KEYS.items()
    ]
    cells = materialize(
        drives_with_factors.groupBy(*terms).agg(
            F.sum("laps").alias("laps"), F.sum("total").alias("total")
        ),
        "pace-cells",
    )
    return _center_effects(_solve_conjugate_gradient(cells, tolerance, max_steps))


def _solve_conjugate_gradient(
    cells: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve the normal equations by conjugate gradient, with one pass over ``cells`` per iteration.

    For each term, ``residual`` is summed over its laps, and ``change`` is the amount a unit step along
    ``direction`` subtracts from it. The next ``energy`` (squared preconditioned residual norm) is derived from
    metrics of the same pass, which avoids a second one.
    """
    laps, effect, residual, direction, change = map(
        F.col, ["laps", "effect", "residual", "direction", "change"]
    )
    exploded_term = F.explode(F.array(*FACTOR_KEYS)).alias("term")
    cell_change = (
        laps * sum(F.col(f"{factor}_direction") for factor in FACTOR_KEYS)
    ).alias("change")
    state_aggs = [
        F.sum(name).alias(name)
        for name in ["laps", "effect", "residual", "direction", "change"]
    ]
    metric_exprs = {
        "worst": F.max(F.abs(residual) / laps),
        "energy": F.sum(residual * residual / laps),
        "curvature": F.sum(direction * change),
        "overlap": F.sum(residual * change / laps),
        "change_energy": F.sum(change * change / laps),
    }

    state_store = IterationState(cells.sparkSession, "pace-terms")
    state = state_store.store(_initialize_effects(cells)).withColumn(
        "direction", residual / laps
    )
    level_counts = state.groupBy(F.substring_index("term", ":", 1)).count().collect()
    broadcast_factors = {
        factor for factor, count in level_counts if count <= MAX_BROADCAST_LEVELS
    }
    for _ in range(max_steps):
        joined_cells = cells
        for factor in FACTOR_KEYS:
            directions = state.filter(F.col("term").startswith(f"{factor}:")).select(
                "term", "direction"
            )
            directions = directions.toDF(factor, f"{factor}_direction")
            joined_cells = joined_cells.join(
                F.broadcast(directions) if factor in broadcast_factors else directions,
                factor,
            )
        merged = joined_cells.select(exploded_term, cell_change).unionByName(
            state, allowMissingColumns=True
        )
        state, metrics = state_store.store_with_totals(
            merged.groupBy("term").agg(*state_aggs), **metric_exprs
        )
        if (metrics["worst"] or 0.0) <= tolerance:
            return state

        step_size = metrics["energy"] / metrics["curvature"]
        next_energy = (
            metrics["energy"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["change_energy"]
        )
        next_residual = residual - step_size * change
        state = state.select(
            "term",
            laps,
            (effect + step_size * direction).alias("effect"),
            next_residual.alias("residual"),
            (next_residual / laps + next_energy / metrics["energy"] * direction).alias(
                "direction"
            ),
        )
    raise RuntimeError(f"The pace factors did not settle within {max_steps} steps.")


def _initialize_effects(cells: DataFrame) -> DataFrame:
    """Initialize track effects to the track mean and all others to 0, since tracks explain most of the variance."""
    track_means = cells.groupBy("track").agg(
        (F.sum("total") / F.sum("laps")).alias("mean")
    )
    exploded_cells = join_summary(cells, track_means, ["track"]).withColumn(
        "term", F.explode(F.array(*FACTOR_KEYS))
    )
    return exploded_cells.groupBy("term").agg(
        F.sum("laps").alias("laps"),
        F.max(
            F.when(F.col("term") == F.col("track"), F.col("mean")).otherwise(0.0)
        ).alias("effect"),
        F.sum(F.col("total") - F.col("laps") * F.col("mean")).alias("residual"),
    )


def _center_effects(terms: DataFrame) -> DataFrame:
    """Center vehicle and player effects on 0, adding their means to track effects so fitted values are unchanged."""
    effects = terms.select(
        F.substring_index("term", ":", 1).alias("factor"),
        F.split("term", ":", 2)[1].alias("member"),
        F.col("laps").alias("lap_count"),
        "effect",
    )

    def mean_effect(factor: str) -> Column:
        weight = F.when(F.col("factor") == factor, F.col("lap_count"))
        return F.coalesce(F.sum(weight * F.col("effect")) / F.sum(weight), F.lit(0.0))

    vehicle_mean, player_mean = effects.agg(
        mean_effect("vehicle"), mean_effect("player")
    ).first()
    offset = F.when(F.col("factor") == "vehicle", -vehicle_mean).when(
        F.col("factor") == "player", -player_mean
    )
    return effects.withColumn(
        "effect", F.col("effect") + offset.otherwise(vehicle_mean + player_mean)
    )


def pace_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of every track, vehicle and player on log lap time."""
    return fit_pace_factors(
        *read_tables(spark, data_dir, "checkpoint_times", "races", "race_entrants")
    )
