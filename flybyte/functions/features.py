"""Expressions for the five derived features. Each is null if an input is null or the result isn't finite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, when

from flybyte.functions.values import finite_or_null

MIN_DISTANCE_KM = 1e-9


def mean_diameter(min_diameter: Column, max_diameter: Column) -> Column:
    """Return the midpoint of the estimated diameter range."""
    return finite_or_null((min_diameter + max_diameter) / 2)


def size_distance_ratio(diameter: Column, distance: Column) -> Column:
    """Divide diameter by miss distance, clamping the distance to avoid division by zero on a direct hit."""
    # `F.greatest` skips nulls, so it would turn a null distance into MIN_DISTANCE_KM.
    clamped_distance = when(distance < MIN_DISTANCE_KM, MIN_DISTANCE_KM).otherwise(
        distance
    )
    return finite_or_null(diameter / clamped_distance)


def kinetic_energy(diameter: Column, velocity: Column) -> Column:
    """Return diameter^3 * velocity^2, which is proportional to impact energy."""
    return finite_or_null(F.pow(diameter, 3) * (velocity * velocity))


def log_scaled(value: Column) -> Column:
    """Return ln(1 + value), for features that span many orders of magnitude."""
    return finite_or_null(log1p(value))
