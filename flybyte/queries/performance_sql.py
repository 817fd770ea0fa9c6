"""DuckDB SQL for the queries that evaluate stored predictions."""

from flybyte.queries.shared_sql import (
    KEY_SQL,
    LABELLED_PREDICTIONS,
    compute_metrics,
    truncate_to_week,
)

RUN_DATES = """
    SELECT unnest(generate_series(DATE '2025-01-06', DATE '2025-06-30', INTERVAL 1 DAY))::DATE
        AS run_date"""

LABEL_JOIN = f"""
    SELECT {KEY_SQL}, predicted_hazardous, hazard_probability, model_version, is_potentially_hazardous,
           if(predicted_hazardous = is_potentially_hazardous, 'true', 'false')
               || if(predicted_hazardous = 1, '_positive', '_negative') AS outcome
    FROM ({LABELLED_PREDICTIONS})"""

_LAGGED_PREDICTIONS = f"""
    FROM ({LABELLED_PREDICTIONS}) JOIN ({RUN_DATES}) ON run_date - close_approach_date BETWEEN 31 AND 37"""

PERFORMANCE_BACKFILL = f"""
    SELECT run_date, coalesce(n_evaluated, 0) AS n_evaluated, f1, "precision", recall, roc_auc AS auc
    FROM ({RUN_DATES}) LEFT JOIN ({compute_metrics(_LAGGED_PREDICTIONS, "run_date")}) USING (run_date)"""

LAGGED_PERFORMANCE = f"""
    SELECT * EXCLUDE (run_date) FROM ({PERFORMANCE_BACKFILL}) WHERE run_date = '2025-06-30'"""

_WEEKLY_PREDICTIONS = f"SELECT *, {truncate_to_week('close_approach_date')} AS week_start FROM ({LABELLED_PREDICTIONS})"

PERFORMANCE_BY_SOURCE = f"""
    SELECT week_start, source, n_evaluated, f1, "precision", recall, roc_auc AS auc
    FROM ({compute_metrics(_WEEKLY_PREDICTIONS, "week_start, source")})"""

CLASSIFICATION_METRICS = f"""
    SELECT * EXCLUDE (whole) FROM ({compute_metrics(f"SELECT *, 0 AS whole FROM ({LABELLED_PREDICTIONS})", "whole")})"""

METRICS_BY_MODEL = compute_metrics(LABELLED_PREDICTIONS, "model_version")

ROC_CURVE = f"""
    SELECT DISTINCT hazard_probability AS threshold,
           (sum(is_potentially_hazardous) OVER falling)::BIGINT AS true_positives,
           (sum(1 - is_potentially_hazardous) OVER falling)::BIGINT AS false_positives,
           true_positives / nullif(sum(is_potentially_hazardous) OVER (), 0) AS recall,
           false_positives / nullif(sum(1 - is_potentially_hazardous) OVER (), 0)
               AS false_positive_rate,
           true_positives / (true_positives + false_positives) AS "precision",
           (SELECT roc_auc FROM ({CLASSIFICATION_METRICS})) AS roc_auc
    FROM ({LABELLED_PREDICTIONS}) WINDOW falling AS (ORDER BY hazard_probability DESC)"""

CALIBRATION_TABLE = f"""
    SELECT model_version, least(floor(hazard_probability * 10), 9)::INTEGER AS band,
           count(*) AS n_evaluated, sum(is_potentially_hazardous)::BIGINT AS n_hazardous,
           avg(hazard_probability) AS mean_proba, avg(is_potentially_hazardous) AS observed_share
    FROM ({LABELLED_PREDICTIONS}) GROUP BY ALL"""
