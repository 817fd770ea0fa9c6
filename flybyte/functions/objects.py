"""Schema of a near-Earth object JSON record, and column expressions to flatten it.

The API returns most numbers as strings, so they are read as strings and cast later. Fields use the
variant type when a missing key must be distinguished from a JSON null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, get, schema_of_variant, when, zeroifnull
from pyspark.sql.types import ArrayType, VariantType

from flybyte.functions.values import number
from flybyte.schema import (
    APPROACH_DATE,
    FIRST_OBSERVED,
    LABEL,
    OBJECT_ID,
    STRING,
    struct_type,
)

# Maps each orbital feature to its key in the API's `orbital_data` struct.
ORBIT_KEYS = {
    "moid_au": "minimum_orbit_intersection",
    "perihelion_dist_au": "perihelion_distance",
    "aphelion_dist_au": "aphelion_distance",
    "eccentricity": "eccentricity",
    "semi_major_axis_au": "semi_major_axis",
    "inclination_deg": "inclination",
    "jupiter_tisserand": "jupiter_tisserand_invariant",
}

VARIANT = VariantType()
ORBIT_SCHEMA = struct_type(
    **dict.fromkeys((*ORBIT_KEYS.values(), FIRST_OBSERVED), STRING)
)
APPROACH_SCHEMA = struct_type(
    close_approach_date=VARIANT,
    relative_velocity=struct_type(kilometers_per_hour=STRING),
    miss_distance=struct_type(kilometers=STRING),
)
OBJECT_SCHEMA = struct_type(
    id=STRING,
    name=VARIANT,
    absolute_magnitude_h=STRING,
    estimated_diameter=struct_type(
        kilometers=struct_type(
            estimated_diameter_min=VARIANT, estimated_diameter_max=VARIANT
        )
    ),
    is_sentry_object=VARIANT,
    is_potentially_hazardous_asteroid=VARIANT,
    close_approach_data=ArrayType(APPROACH_SCHEMA),
    orbital_data=ORBIT_SCHEMA,
)


def first_approach(record: Column) -> Column:
    """Return the object's first listed approach, or null if it has none."""
    return get(record["close_approach_data"], 0)


def is_hazardous(record: Column) -> Column:
    """Return the hazard label as 0 or 1, or null if the flag is malformed."""
    return _parse_flag(record["is_potentially_hazardous_asteroid"])


def orbit_columns(orbital_data: Column) -> dict[str, Column]:
    """Extract the seven orbital features and the discovery date string from `orbital_data`."""
    elements = {name: number(orbital_data[key]) for name, key in ORBIT_KEYS.items()}
    return {**elements, FIRST_OBSERVED: orbital_data[FIRST_OBSERVED]}


def flat_columns(
    record: Column, approach: Column, fallback_date: Column
) -> dict[str, Column]:
    """Flatten an object and one of its approaches into 18 columns, leaving dates as strings.

    `fallback_date` is used when the approach has no date key; a JSON null stays null.
    """
    min_diameter, max_diameter = _diameter_bounds(record)
    velocity, distance = _velocity_and_distance(approach)
    raw_date = approach["close_approach_date"]
    return {
        OBJECT_ID: record["id"],
        "name": _try_cast_string(record["name"]),
        APPROACH_DATE: when(raw_date.isNull(), fallback_date).otherwise(
            _try_cast_string(raw_date)
        ),
        "est_diameter_min_km": number(_try_cast_string(min_diameter)),
        "est_diameter_max_km": number(_try_cast_string(max_diameter)),
        "absolute_magnitude_h": number(record["absolute_magnitude_h"]),
        "relative_velocity_kmh": velocity,
        "miss_distance_km": distance,
        "is_sentry_object": _is_sentry_object(record),
        LABEL: is_hazardous(record),
        **orbit_columns(record["orbital_data"]),
    }


def validation_error(record: Column, approach: Column) -> Column:
    """Return the first validation error for an object and its `approach`, or null if both are valid."""
    min_diameter, max_diameter = _diameter_bounds(record)
    velocity, distance = _velocity_and_distance(approach)
    return (
        when(zeroifnull(array_size(record["close_approach_data"])) == 0, "no_approach")
        .when(min_diameter.isNull() | max_diameter.isNull(), "no_diameter")
        .when(record["id"].isNull(), "no_id")
        .when(record["name"].isNull(), "no_name")
        .when(velocity.isNull() | distance.isNull(), "bad_motion")
        .when(
            _is_sentry_object(record).isNull() | is_hazardous(record).isNull(),
            "bad_flag",
        )
    )


def _try_cast_string(value: Column) -> Column:
    return value.try_cast("string")


def _diameter_bounds(record: Column) -> tuple[Column, Column]:
    diameter_km = record["estimated_diameter"]["kilometers"]
    return diameter_km["estimated_diameter_min"], diameter_km["estimated_diameter_max"]


def _velocity_and_distance(approach: Column) -> tuple[Column, Column]:
    return (
        number(approach["relative_velocity"]["kilometers_per_hour"]),
        number(approach["miss_distance"]["kilometers"]),
    )


def _is_sentry_object(record: Column) -> Column:
    return _parse_flag(record["is_sentry_object"])


def _parse_flag(value: Column) -> Column:
    """Return 1 for true, 0 for false or a missing key, and null otherwise."""
    is_boolean = schema_of_variant(value) == "BOOLEAN"
    return when(value.isNull(), 0).when(
        is_boolean, value.try_cast("boolean").cast("int")
    )
