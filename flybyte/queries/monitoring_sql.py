"""DuckDB SQL for the quality and drift queries.

The SQL computes exact Kolmogorov-Smirnov (KS) statistics but not p-values, which are tested separately.
"""

from flybyte.queries.performance_sql import RUN_DATES
from flybyte.queries.shared_sql import (
    MODEL_FEATURES_SQL,
    FLAT_COLUMNS_SQL,
    HISTORY,
    LATEST,
    PARSED,
    truncate_to_week,
    utc_day,
)
from flybyte.schema import FLAT_COLUMNS, IDENTITY_COLUMNS, MODEL_FEATURES

_SERVED_COLUMNS = (*IDENTITY_COLUMNS, *MODEL_FEATURES)


def quality(columns: tuple[str, ...], row: str = "*") -> str:
    """Return the SQL aggregate expressions for the data quality check.

    `row` is the expression to count. After an outer join, pass a non-nullable column of the
    joined table so that unmatched rows are excluded.
    """
    non_null_count = " + ".join(f"count({name})" for name in columns)
    row_exists = "true" if row == "*" else f"{row} IS NOT NULL"
    return f"""
    count({row}) AS n_rows, {len(columns)} * n_rows - ({non_null_count}) AS n_nulls,
    n_rows - count(DISTINCT ({", ".join(columns)})) FILTER ({row_exists}) AS n_duplicates,
    n_nulls / nullif({len(columns)} * n_rows, 0) AS null_ratio,
    n_rows >= 5 AND null_ratio < 0.05 AS is_healthy"""


def unpivot_features(source_sql: str, id_columns: str) -> str:
    """Return SQL that unpivots the model features to one row per non-null value."""
    return f"""
    SELECT * FROM (SELECT {id_columns}, unnest({list(MODEL_FEATURES)}) AS feature,
                          unnest([{MODEL_FEATURES_SQL}]) AS value FROM ({source_sql}))
    WHERE value IS NOT NULL"""


def ks_statistics(samples_sql: str, group_by: str) -> str:
    """Return SQL for the sample sizes and KS statistic per group.

    `samples_sql` must provide `value` and `is_current` columns.
    """
    return f"""
    SELECT {group_by}, n_baseline, n_current,
           max(abs(baseline_so_far / n_baseline - current_so_far / n_current)) AS ks_stat
    FROM (SELECT {group_by},
                 (sum(in_baseline) OVER whole)::BIGINT AS n_baseline,
                 (sum(in_current) OVER whole)::BIGINT AS n_current,
                 sum(in_baseline) OVER rising AS baseline_so_far,
                 sum(in_current) OVER rising AS current_so_far
          FROM (SELECT {group_by}, value, count(*) FILTER (NOT is_current) AS in_baseline,
                       count(*) FILTER (is_current) AS in_current
                FROM ({samples_sql}) GROUP BY ALL)
          WINDOW whole AS (PARTITION BY {group_by}), rising AS (PARTITION BY {group_by} ORDER BY value))
    WHERE n_baseline >= 2 AND n_current >= 2
    GROUP BY ALL"""


def _pair_consecutive_weeks(source_sql: str) -> str:
    week_start = truncate_to_week("close_approach_date")
    return f"""
    SELECT *, {week_start} AS week_start, true AS is_current FROM ({source_sql})
    UNION ALL SELECT *, {week_start} + 7, false FROM ({source_sql})"""


DATA_QUALITY = f"""
    SELECT {quality(_SERVED_COLUMNS)}
    FROM ({HISTORY}) WHERE close_approach_date BETWEEN '2025-06-23' AND '2025-06-29'"""

LANDED_BATCH_QUALITY = f"""
    SELECT landed_date, {quality(FLAT_COLUMNS)}
    FROM (SELECT {utc_day("landed_at")} AS landed_date, {FLAT_COLUMNS_SQL} FROM ({PARSED})) GROUP BY landed_date"""

QUALITY_BACKFILL = f"""
    SELECT run_date, {quality(_SERVED_COLUMNS, row="asteroid_id")}
    FROM ({RUN_DATES})
    LEFT JOIN ({HISTORY}) ON close_approach_date BETWEEN run_date - 7 AND run_date - 1
    GROUP BY run_date"""

FEATURE_PROFILE = f"""
    SELECT month_start, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
    FROM (SELECT date_trunc('month', close_approach_date)::DATE AS month_start,
                 unnest({list(MODEL_FEATURES)}) AS feature, unnest([{MODEL_FEATURES_SQL}]) AS value
          FROM ({HISTORY}))
    GROUP BY ALL"""

_DRIFT_SAMPLES = f"""
    SELECT *, true AS is_current FROM ({HISTORY})
    WHERE close_approach_date BETWEEN '2025-06-23' AND '2025-06-29'
    UNION ALL
    SELECT *, false FROM ({LATEST}) WHERE close_approach_date BETWEEN '2025-03-25' AND '2025-06-22'"""

FEATURE_DRIFT_STATISTICS = ks_statistics(
    unpivot_features(_DRIFT_SAMPLES, "is_current"), "feature"
)

_DISCOVERY_SAMPLES = f"""
    SELECT *, first_observation_date
                  > (SELECT training_cutoff_date FROM model_registry WHERE is_champion) AS is_current
    FROM ({LATEST})"""

DISCOVERY_DRIFT_STATISTICS = ks_statistics(
    unpivot_features(_DISCOVERY_SAMPLES, "is_current"), "feature"
)

_MONDAY_SAMPLES = f"""
    SELECT *, run_date - close_approach_date AS age, age <= 7 AS is_current
    FROM ({RUN_DATES}) JOIN ({HISTORY}) ON close_approach_date <= run_date
    WHERE isodow(run_date) = 1 AND run_date BETWEEN '2025-01-13' AND '2025-06-23'
    QUALIFY age BETWEEN 1 AND 7
         OR age BETWEEN 8 AND 97 AND age = min(age) OVER (PARTITION BY run_date, asteroid_id)"""

MONDAY_DRIFT_STATISTICS = ks_statistics(
    unpivot_features(_MONDAY_SAMPLES, "run_date, is_current"), "run_date, feature"
)

WEEKLY_DRIFT_STATISTICS = ks_statistics(
    unpivot_features(_pair_consecutive_weeks(HISTORY), "week_start, is_current"),
    "week_start, feature",
)

_WEEKLY_SCORE_SAMPLES = _pair_consecutive_weeks(
    "SELECT *, hazard_probability AS value FROM stored_predictions"
)

SCORE_DRIFT = f"""
    SELECT * FROM ({ks_statistics(_WEEKLY_SCORE_SAMPLES, "week_start")})
    JOIN (SELECT week_start,
                 avg(value) FILTER (NOT is_current) AS mean_baseline,
                 avg(value) FILTER (is_current) AS mean_current,
                 avg(predicted_hazardous) FILTER (NOT is_current) AS hazardous_baseline,
                 avg(predicted_hazardous) FILTER (is_current) AS hazardous_current
          FROM ({_WEEKLY_SCORE_SAMPLES}) GROUP BY week_start) USING (week_start)"""

FEATURE_VALUES = unpivot_features(HISTORY, "asteroid_id")

WEEKLY_OBJECT_COUNTS = f"""
    WITH weekly AS (
        SELECT *, {truncate_to_week(utc_day("landed_at"))} AS week_start
        FROM parsed_approaches WHERE asteroid_id IS NOT NULL)
    SELECT week_start, count(*) AS n_rows, count(DISTINCT asteroid_id) AS n_objects,
           count(DISTINCT asteroid_id) FILTER (is_potentially_hazardous = 1) AS n_hazardous_objects,
           (SELECT count(DISTINCT asteroid_id) FROM weekly AS earlier
            WHERE earlier.week_start <= weekly.week_start) AS n_objects_to_date
    FROM weekly GROUP BY week_start"""

_VARIABLES = [*MODEL_FEATURES, "is_potentially_hazardous"]

FEATURE_CORRELATION = f"""
    WITH variables AS (FROM unnest({_VARIABLES}) WITH ORDINALITY AS listed(variable, place)),
    ranked AS (
        SELECT asteroid_id, variable, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM (SELECT asteroid_id, unnest({_VARIABLES}) AS variable,
                     unnest([{", ".join(_VARIABLES)}]) AS value FROM ({LATEST}))
        WHERE value IS NOT NULL WINDOW rising AS (PARTITION BY variable ORDER BY value)),
    measured AS (
        SELECT a.variable AS feature_a, b.variable AS feature_b, count(*) AS n_objects,
               if(min(a.mid_rank) < max(a.mid_rank) AND min(b.mid_rank) < max(b.mid_rank),
                  corr(a.mid_rank, b.mid_rank), NULL) AS rank_correlation
        FROM ranked AS a JOIN ranked AS b USING (asteroid_id) GROUP BY ALL)
    SELECT feature_a, feature_b, coalesce(n_objects, 0) AS n_objects, rank_correlation
    FROM (SELECT a.variable AS feature_a, b.variable AS feature_b
          FROM variables AS a JOIN variables AS b ON a.place < b.place)
    LEFT JOIN measured USING (feature_a, feature_b)"""
