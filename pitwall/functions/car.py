"""Column expressions for lap flags, event types and car condition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.clock import to_column

# Bit masks for the lap flags.
COLLISION_BIT = 1
DRAFT_BIT = 2

# Event types with special handling. Every type except the two pit events ends a lap.
START = "Start"
LAP = "Lap"
FINISHED = "Finished"
PIT_IN = "PitIn"
PIT_OUT = "PitOut"

FULL_HIT_POINTS = 10_000


def had_collision(flags: Column | str) -> Column:
    """Return whether the car had a collision during the lap."""
    return to_column(flags).bitwiseAND(COLLISION_BIT) != 0


def had_draft(flags: Column | str) -> Column:
    """Return whether the car ran in a slipstream during the lap."""
    return to_column(flags).bitwiseAND(DRAFT_BIT) != 0


def is_pit_event(event_type: Column | str) -> Column:
    """Return whether the event marks the car stopping in or leaving its pit box."""
    return to_column(event_type).isin(PIT_IN, PIT_OUT)


def tire_percentage(wear: Column | str, max_wear: Column | str) -> Column:
    """Return remaining tire life as a percentage: negative past the wear limit, null if the limit is zero or null."""
    return 100.0 - F.try_divide(wear, max_wear) * 100.0


def fuel_capacity(max_fuel: Column | str) -> Column:
    """Return the denominator for fuel percentages: the tank size, or 1 if fuel is disabled."""
    tank_size = to_column(max_fuel)
    return F.when(tank_size > 0, tank_size).otherwise(1.0)


def fuel_percentage(fuel: Column | str, max_fuel: Column | str) -> Column:
    """Return remaining fuel as a percentage of tank capacity."""
    return to_column(fuel) / fuel_capacity(max_fuel) * 100.0


def health_percentage(hit_points: Column | str) -> Column:
    """Return remaining health as a percentage, where 100 is an undamaged car."""
    return to_column(hit_points) / (FULL_HIT_POINTS // 100)
