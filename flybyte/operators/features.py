"""Cast and validate flat rows, and derive their features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from flybyte.functions.features import (
    kinetic_energy,
    log_scaled,
    mean_diameter,
    size_distance_ratio,
)
from flybyte.functions.values import (
    is_invalid_date,
    nan_to_null,
    ratio_or_zero,
    try_parse_date,
    replace_nan_with_null,
)
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    FEATURE_COLUMNS,
    FIRST_OBSERVED,
    FLAT_SCHEMA,
    LABEL,
    MODEL_FEATURES,
    OBJECT_ID,
)

# A row can be stored only if all of these columns are non-null.
REQUIRED_COLUMNS = (
    *APPROACH_KEY,
    "est_diameter_min_km",
    "absolute_magnitude_h",
    "moid_au",
)


def enforce_types(rows: DataFrame) -> DataFrame:
    """Cast any flat columns in `rows` to their `FLAT_SCHEMA` types. NaN and invalid dates become null."""
    schema_types = {field.name: field.dataType.simpleString() for field in FLAT_SCHEMA}
    casts = {}
    for name, actual_type in rows.dtypes:
        expected_type = schema_types.get(name, actual_type)
        if (actual_type, expected_type) == ("string", "date"):
            casts[name] = try_parse_date(col(name))
        elif actual_type != expected_type:
            casts[name] = col(name).cast(expected_type)
    return replace_nan_with_null(rows.withColumns(casts))


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any required column present in `rows`."""
    return rows.dropna(
        subset=[name for name in REQUIRED_COLUMNS if name in rows.columns]
    )


def with_derived_features(rows: DataFrame) -> DataFrame:
    """Add the five derived features. Extra columns come first, followed by the 23 feature columns."""
    mean_diameter_km = col("est_diameter_mean_km")
    distance_km = col("miss_distance_km")
    diameter_bounds = col("est_diameter_min_km"), col("est_diameter_max_km")
    derived_df = (
        rows.withColumn("est_diameter_mean_km", mean_diameter(*diameter_bounds))
        .withColumns(
            {
                "diameter_to_distance_ratio": size_distance_ratio(
                    mean_diameter_km, distance_km
                ),
                "kinetic_energy_proxy": kinetic_energy(
                    mean_diameter_km, col("relative_velocity_kmh")
                ),
                "log_miss_distance_km": log_scaled(distance_km),
            }
        )
        .withColumn("log_kinetic_energy_proxy", log_scaled(col("kinetic_energy_proxy")))
    )
    extra_columns = (name for name in rows.columns if name not in FEATURE_COLUMNS)
    return derived_df.select(*extra_columns, *FEATURE_COLUMNS)


def filter_storable_rows(flat: DataFrame) -> DataFrame:
    """Cast flat rows to their schema types and drop those missing a required value."""
    return drop_incomplete(enforce_types(flat))


def build_feature_rows(flat: DataFrame) -> DataFrame:
    """Return the storable rows with derived features added."""
    return with_derived_features(filter_storable_rows(flat))


def invalid_date_rows(flat: DataFrame) -> DataFrame:
    """Return the rows whose approach date string is not a valid date."""
    return flat.filter(is_invalid_date(col(APPROACH_DATE)))


def feature_matrix(rows: DataFrame) -> DataFrame:
    """Select the object id, an array of the 18 features in model order, and the label."""
    features = array(*(col(name).cast("double") for name in MODEL_FEATURES))
    return rows.select(OBJECT_ID, features.alias("features"), col(LABEL).alias("label"))


def validation_report(parsed_df: DataFrame) -> DataFrame:
    """Count the distinct parsed rows and objects that violate each completeness or type rule."""
    blocking_rules = {
        "null_id": col(OBJECT_ID).isNull(),
        "null_approach_date": col(APPROACH_DATE).isNull(),
        "invalid_approach_date": is_invalid_date(col(APPROACH_DATE)),
        "missing_diameter_min": nan_to_null("est_diameter_min_km").isNull(),
        "missing_magnitude": nan_to_null("absolute_magnitude_h").isNull(),
        "missing_moid": nan_to_null("moid_au").isNull(),
    }
    rules = {
        **blocking_rules,
        "invalid_first_observation_date": is_invalid_date(col(FIRST_OBSERVED)),
    }
    flags_df = parsed_df.select(
        "ingest_seq", OBJECT_ID, *(rules[rule].alias(rule) for rule in rules)
    )
    # Valid rows only count towards the total, so null out their ids to avoid shuffling them.
    flags_df = flags_df.withColumn(OBJECT_ID, when(greatest(*rules), col(OBJECT_ID)))
    object_counts_df = (
        flags_df.distinct()
        .groupBy(OBJECT_ID)
        .agg(
            count("*").alias("n_all"),
            *(count_if(rule).alias(rule) for rule in rules),
            *(
                F.min(when(col(rule), col("ingest_seq"))).alias(f"{rule}_at")
                for rule in rules
            ),
        )
    )

    def summarize_rule(rule: str) -> Column:
        return struct(
            lit(rule).alias("rule"),
            zeroifnull(F.sum(rule)).alias("n_rows"),
            count(when(col(rule) > 0, col(OBJECT_ID))).alias("n_objects"),
            ratio_or_zero(F.sum(rule), F.sum("n_all")).alias("share"),
            F.min(f"{rule}_at").alias("first_seq"),
            lit(rule in blocking_rules).alias("blocks_storage"),
        )

    return object_counts_df.agg(
        array(*map(summarize_rule, rules)).alias("lines")
    ).select(inline("lines"))
