"""Column names and table schema definitions."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

OBJECT_ID = "asteroid_id"
APPROACH_DATE = "close_approach_date"
FIRST_OBSERVED = "first_observation_date"
LABEL = "is_potentially_hazardous"
PREDICTED = "predicted_hazardous"
PROBABILITY = "hazard_probability"

APPROACH_KEY = (OBJECT_ID, APPROACH_DATE)
IDENTITY_COLUMNS = (OBJECT_ID, "name", APPROACH_DATE, FIRST_OBSERVED)

# Model features, in input order: raw, orbital, derived.
RAW_FEATURES = (
    "est_diameter_min_km",
    "est_diameter_max_km",
    "absolute_magnitude_h",
    "relative_velocity_kmh",
    "miss_distance_km",
    "is_sentry_object",
)
ORBITAL_FEATURES = (
    "moid_au",
    "perihelion_dist_au",
    "aphelion_dist_au",
    "eccentricity",
    "semi_major_axis_au",
    "inclination_deg",
    "jupiter_tisserand",
)
DERIVED_FEATURES = (
    "est_diameter_mean_km",
    "diameter_to_distance_ratio",
    "kinetic_energy_proxy",
    "log_miss_distance_km",
    "log_kinetic_energy_proxy",
)
MODEL_FEATURES = (*RAW_FEATURES, *ORBITAL_FEATURES, *DERIVED_FEATURES)

ORBIT_COLUMNS = (*ORBITAL_FEATURES, FIRST_OBSERVED)
FLAT_COLUMNS = (*IDENTITY_COLUMNS, *RAW_FEATURES, *ORBITAL_FEATURES, LABEL)
FEATURE_COLUMNS = (*IDENTITY_COLUMNS, *MODEL_FEATURES, LABEL)
PREDICTION_COLUMNS = (
    *IDENTITY_COLUMNS,
    PREDICTED,
    PROBABILITY,
    "model_version",
    "source",
)

# Prediction `source` values: the object was discovered after the training cutoff, or already known.
SOURCE_NEW = "model_prediction"
SOURCE_KNOWN = "nasa_catalog"

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_type(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate `base_schemas` and append the keyword arguments as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _numeric_schema(*columns: str) -> StructType:
    flag_columns = ("is_sentry_object", LABEL)
    return struct_type(
        **{name: INT if name in flag_columns else DOUBLE for name in columns}
    )


def _identity_schema(date_type: DataType) -> StructType:
    return struct_type(
        asteroid_id=STRING,
        name=STRING,
        close_approach_date=date_type,
        first_observation_date=date_type,
    )


def _responses(**request_params: DataType) -> StructType:
    return struct_type(
        response_id=LONG,
        fetched_at=TIMESTAMP,
        **request_params,
        http_status=INT,
        body=STRING
    )


def request_fields(response_schema: StructType) -> list[StructField]:
    """Return the request parameter fields of a response schema."""
    return [field for field in response_schema if field.name not in _responses().names]


FEED_RESPONSE_SCHEMA = _responses(start_date=DATE, end_date=DATE)
LOOKUP_RESPONSE_SCHEMA = _responses(asteroid_id=STRING)
CATALOG_RESPONSE_SCHEMA = _responses(page_number=INT)

FLAT_SCHEMA = struct_type(
    _identity_schema(DATE), _numeric_schema(*RAW_FEATURES, *ORBITAL_FEATURES, LABEL)
)
PARSED_SCHEMA = struct_type(
    struct_type(ingest_seq=LONG, landed_at=TIMESTAMP),
    _identity_schema(STRING),
    _numeric_schema(*RAW_FEATURES, *ORBITAL_FEATURES, LABEL),
)
FEATURE_SCHEMA = struct_type(
    _identity_schema(DATE), _numeric_schema(*MODEL_FEATURES, LABEL)
)
ORBIT_SCHEMA = struct_type(
    struct_type(asteroid_id=STRING, response_id=LONG, fetched_at=TIMESTAMP),
    _numeric_schema(*ORBITAL_FEATURES),
    first_observation_date=DATE,
)
PREDICTION_SCHEMA = struct_type(
    _identity_schema(DATE),
    predicted_hazardous=INT,
    hazard_probability=DOUBLE,
    model_version=STRING,
    source=STRING,
)
MODEL_SCHEMA = struct_type(
    model_version=STRING,
    run_id=STRING,
    created_at=TIMESTAMP,
    is_champion=BOOLEAN,
    training_cutoff_date=DATE,
    n_estimators=INT,
    max_depth=INT,
    learning_rate=DOUBLE,
    base_margin=DOUBLE,
    test_f1=DOUBLE,
    test_roc_auc=DOUBLE,
)
NODE_SCHEMA = struct_type(
    node_id=LONG,
    model_version=STRING,
    tree_index=INT,
    node_depth=INT,
    feature=STRING,
    threshold=DOUBLE,
    yes_node=LONG,
    no_node=LONG,
    missing_node=LONG,
    leaf_value=DOUBLE,
    gain=DOUBLE,
    cover=DOUBLE,
)
