"""DuckDB subqueries and expressions shared by the SQL statements."""

from flybyte.functions.objects import ORBIT_KEYS
from flybyte.schema import (
    FEATURE_COLUMNS,
    FLAT_COLUMNS,
    MODEL_FEATURES,
    ORBIT_COLUMNS,
    ORBITAL_FEATURES,
    RAW_FEATURES,
)

KEY_SQL = "asteroid_id, close_approach_date"
FLAT_COLUMNS_SQL = ", ".join(FLAT_COLUMNS)
ORBIT_COLUMNS_SQL = ", ".join(ORBIT_COLUMNS)
MODEL_FEATURES_SQL = ", ".join(MODEL_FEATURES)
FEATURE_COLUMNS_SQL = ", ".join(FEATURE_COLUMNS)

_DOUBLE_COLUMNS = [
    name for name in (*RAW_FEATURES, *ORBITAL_FEATURES) if name != "is_sentry_object"
]


def as_date(string_expr: str) -> str:
    """Build SQL that casts a string to a date, or to null unless it is a valid YYYY-MM-DD date."""
    return f"CASE WHEN strftime(TRY_CAST({string_expr} AS DATE), '%Y-%m-%d') = {string_expr} THEN {string_expr}::DATE END"


def utc_day(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def truncate_to_week(date_expr: str) -> str:
    """Build SQL that truncates a date to the Monday on or before it."""
    return f"date_trunc('week', {date_expr})::DATE"


def first_row_per_key(source_sql: str, partition_by: str, order_by: str) -> str:
    """Build SQL that deduplicates on `partition_by`, keeping the first row by `order_by`."""
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def documents(table: str) -> str:
    """Build SQL that deduplicates responses, with `doc` null unless the body is an HTTP 200 JSON object."""
    return f"""
    SELECT * EXCLUDE (body),
           CASE WHEN http_status = 200 AND json_valid(body)
                THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM (SELECT DISTINCT * FROM {table})"""


def _extract_number(json_expr: str, path: str) -> str:
    value_expr = f"TRY_CAST(json_extract_string({json_expr}, '$.{path}') AS DOUBLE)"
    return f"CASE WHEN isfinite({value_expr}) THEN {value_expr} END"


def extract_orbit_columns(json_expr: str) -> str:
    """Build SQL that extracts the orbit columns from an object's JSON."""
    element_exprs = (
        f"{_extract_number(json_expr, f'orbital_data.{key}')} AS {name}"
        for name, key in ORBIT_KEYS.items()
    )
    first_observed_expr = (
        f"json_extract_string({json_expr}, '$.orbital_data.first_observation_date')"
    )
    return (
        f"{', '.join(element_exprs)}, {first_observed_expr} AS first_observation_date"
    )


def with_flat_columns(entries_sql: str, fallback_date: str = "NULL") -> str:
    """Build SQL that flattens object `obj` and approach `ca`, with a rejection `reason` on invalid rows."""
    diameter_path = "estimated_diameter.kilometers.estimated_diameter"
    return f"""
    SELECT * EXCLUDE (obj, ca),
           json_extract_string(obj, '$.id') AS asteroid_id,
           json_extract_string(obj, '$.name') AS name,
           CASE WHEN json_exists(ca, '$.close_approach_date')
                THEN json_extract_string(ca, '$.close_approach_date')
                ELSE {fallback_date} END AS close_approach_date,
           {_extract_number("obj", f"{diameter_path}_min")} AS est_diameter_min_km,
           {_extract_number("obj", f"{diameter_path}_max")} AS est_diameter_max_km,
           {_extract_number("obj", "absolute_magnitude_h")} AS absolute_magnitude_h,
           {_extract_number("ca", "relative_velocity.kilometers_per_hour")} AS relative_velocity_kmh,
           {_extract_number("ca", "miss_distance.kilometers")} AS miss_distance_km,
           {_extract_flag("is_sentry_object")} AS is_sentry_object,
           {_extract_flag("is_potentially_hazardous_asteroid")} AS is_potentially_hazardous,
           {extract_orbit_columns("obj")},
           CASE WHEN coalesce(json_array_length(obj, '$.close_approach_data'), 0) = 0
                THEN 'no_approach'
                WHEN NOT json_exists(obj, '$.{diameter_path}_min')
                  OR NOT json_exists(obj, '$.{diameter_path}_max') THEN 'no_diameter'
                WHEN asteroid_id IS NULL THEN 'no_id'
                WHEN NOT json_exists(obj, '$.name') THEN 'no_name'
                WHEN relative_velocity_kmh IS NULL OR miss_distance_km IS NULL THEN 'bad_motion'
                WHEN is_sentry_object IS NULL OR is_potentially_hazardous IS NULL THEN 'bad_flag'
           END AS reason
    FROM ({entries_sql})"""


def _extract_flag(key: str) -> str:
    return f"""CASE WHEN NOT json_exists(obj, '$.{key}') THEN 0
                    WHEN json_type(obj, '$.{key}') = 'BOOLEAN'
                    THEN (json_extract_string(obj, '$.{key}') = 'true')::INTEGER END"""


def flatten_catalog_pages(pages_sql: str) -> str:
    """Build SQL that flattens catalog responses to one row per listed object."""
    return with_flat_columns(
        f"""
    SELECT response_id, page_number, (place - 1)::INTEGER AS list_position,
           obj, json_extract(obj, '$.close_approach_data[0]') AS ca
    FROM ({pages_sql}),
         unnest(json_extract(doc, '$.near_earth_objects[*]')) WITH ORDINALITY AS listed(obj, place)"""
    )


def filter_valid_rows(flattened_sql: str) -> str:
    """Build SQL that casts the date columns and drops rows missing a value the store requires."""
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({as_date("close_approach_date")} AS close_approach_date,
                          {as_date("first_observation_date")} AS first_observation_date)
        FROM ({flattened_sql}))
    WHERE asteroid_id IS NOT NULL AND close_approach_date IS NOT NULL AND moid_au IS NOT NULL
      AND est_diameter_min_km IS NOT NULL AND absolute_magnitude_h IS NOT NULL"""


def add_derived_features(source_sql: str) -> str:
    """Build SQL that adds the five derived features."""
    return f"""
    SELECT *,
           (est_diameter_min_km + est_diameter_max_km) / 2 AS est_diameter_mean_km,
           est_diameter_mean_km / if(miss_distance_km < 1e-9, 1e-9, miss_distance_km)
               AS diameter_to_distance_ratio,
           pow(est_diameter_mean_km, 3) * pow(relative_velocity_kmh, 2) AS kinetic_energy_proxy,
           ln(1 + miss_distance_km) AS log_miss_distance_km,
           ln(1 + kinetic_energy_proxy) AS log_kinetic_energy_proxy
    FROM ({source_sql})"""


def compute_metrics(
    source_sql: str, group_by: str, score_expr: str = "hazard_probability"
) -> str:
    """Build SQL for the nine classification metrics per group. ROC AUC uses the rank sum of the positives."""
    return f"""
    SELECT {group_by}, count(*) AS n_evaluated,
           count(*) FILTER (said = 1 AND truth = 1) AS true_positives,
           count(*) FILTER (said = 1 AND truth = 0) AS false_positives,
           count(*) FILTER (said = 0 AND truth = 0) AS true_negatives,
           count(*) FILTER (said = 0 AND truth = 1) AS false_negatives,
           avg((said = truth)::INTEGER) AS accuracy,
           coalesce(avg(truth) FILTER (said = 1), 0) AS "precision",
           coalesce(avg(said) FILTER (truth = 1), 0) AS recall,
           coalesce(2 * sum(said * truth) / nullif(sum(said + truth), 0), 0) AS f1,
           (sum(truth * mid_rank) - sum(truth) * (sum(truth) + 1) / 2)
               / nullif(sum(truth) * sum(1 - truth), 0) AS roc_auc
    FROM (SELECT {group_by}, predicted_hazardous AS said, is_potentially_hazardous AS truth,
                 (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
          FROM ({source_sql}) WINDOW rising AS (PARTITION BY {group_by} ORDER BY {score_expr}))
    GROUP BY {group_by}"""


FEED_ENTRIES = with_flat_columns(
    f"""
    SELECT response_id, start_date, end_date, fetched_at, date_key,
           (place - 1)::INTEGER AS list_position,
           obj, json_extract(obj, '$.close_approach_data[0]') AS ca
    FROM (SELECT * EXCLUDE (doc), unnest(json_keys(doc, '$.near_earth_objects')) AS date_key,
                 unnest(json_extract(doc, '$.near_earth_objects.*')) AS objects
          FROM ({documents("feed_responses")})),
         unnest(json_extract(objects, '$[*]')) WITH ORDINALITY AS listed(obj, place)""",
    fallback_date="date_key",
)

LOOKUP_ORBITS = f"""
    SELECT asteroid_id, response_id AS lookup_response_id, fetched_at AS looked_up_at,
           doc IS NOT NULL AS usable, {extract_orbit_columns("doc")}
    FROM ({documents("lookup_responses")})"""

LATEST_ORBITS = first_row_per_key(
    LOOKUP_ORBITS, "asteroid_id", "lookup_response_id DESC"
)

ENRICHED_FEED = f"""
    SELECT * FROM (SELECT * EXCLUDE ({ORBIT_COLUMNS_SQL}) FROM ({FEED_ENTRIES}) WHERE reason IS NULL)
    LEFT JOIN ({LATEST_ORBITS}) USING (asteroid_id)"""

CURRENT_PAGES = first_row_per_key(
    f"""
    SELECT *, json_extract_string(doc, '$.page.total_pages')::BIGINT AS total_pages
    FROM ({documents("catalog_responses")}) WHERE total_pages > page_number""",
    "page_number",
    "response_id DESC",
)

CATALOG_ROWS = (
    f"SELECT * FROM ({flatten_catalog_pages(CURRENT_PAGES)}) WHERE reason IS NULL"
)

_NAN_TO_NULL_SQL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in _DOUBLE_COLUMNS
)

PARSED = f"SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM parsed_approaches"

STORED = f"SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM approach_history"

LATEST_PARSED = first_row_per_key(filter_valid_rows(PARSED), KEY_SQL, "ingest_seq DESC")

HISTORY = add_derived_features(STORED)

LATEST = first_row_per_key(HISTORY, "asteroid_id", "close_approach_date DESC")

LABELLED_PREDICTIONS = f"""
    SELECT stored_predictions.*, is_potentially_hazardous
    FROM stored_predictions JOIN approach_history USING ({KEY_SQL})"""
