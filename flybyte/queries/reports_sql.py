"""DuckDB SQL for the summaries and rankings of stored predictions."""

from flybyte.queries.shared_sql import first_row_per_key

HISTORY_SPAN = """
    SELECT coalesce(max(close_approach_date) - min(close_approach_date) + 1, 0)::INTEGER AS history_days
    FROM stored_predictions"""

DASHBOARD_REPORT = f"""
    SELECT preset, count(asteroid_id) AS total,
           count(*) FILTER (predicted_hazardous = 1) AS hazardous,
           count(*) FILTER (predicted_hazardous = 0) AS safe,
           count(*) FILTER (source = 'model_prediction') AS predicted,
           coalesce(avg(hazard_probability), 0) AS avg_prob,
           coalesce(if(total > 0, (SELECT 'v' || model_version FROM model_registry WHERE is_champion),
                       NULL), '—') AS model,
           coalesce((SELECT training_cutoff_date::VARCHAR FROM model_registry WHERE is_champion),
                    'unknown') AS training_cutoff,
           ({HISTORY_SPAN}) AS history_days
    FROM (VALUES ('today', DATE '2025-06-30', DATE '2025-06-30'),
                 ('last_7_days', DATE '2025-06-23', DATE '2025-06-30'),
                 ('all_history', DATE '-infinity', DATE 'infinity')) AS presets(preset, since, till)
    LEFT JOIN stored_predictions ON close_approach_date BETWEEN since AND till
    GROUP BY preset"""

RISK_LEADERBOARD = """
    SELECT rank() OVER (ORDER BY hazard_probability DESC) AS risk_rank, name AS asteroid,
           close_approach_date AS close_approach, first_observation_date AS discovered,
           if(predicted_hazardous = 1, 'Hazardous', 'Safe') AS status,
           round_even(hazard_probability * 100 * 100, 0) / 100 AS hazard_pct,
           source, asteroid_id AS id
    FROM stored_predictions ORDER BY risk_rank, id, close_approach"""

PREDICTION_RANGE_READ = """
    SELECT * FROM stored_predictions WHERE close_approach_date BETWEEN '2025-06-23' AND '2025-06-30'"""

PREDICTION_PROFILE = """
    SELECT count(*) AS n_predictions, coalesce(avg(hazard_probability), 0) AS mean_proba,
           stddev_samp(hazard_probability) AS std_proba,
           coalesce(avg(predicted_hazardous), 0) AS pct_hazardous
    FROM stored_predictions WHERE close_approach_date >= '2025-06-23'"""

SCORING_SUMMARY = """
    SELECT close_approach_date, model_version, count(*) AS total,
           count(*) FILTER (source = 'model_prediction') AS n_new, total - n_new AS n_known,
           count(*) FILTER (predicted_hazardous = 1) AS n_hazardous,
           count(*) FILTER (predicted_hazardous = 1 AND source = 'model_prediction')
               AS n_new_hazardous
    FROM stored_predictions GROUP BY close_approach_date, model_version"""

DAILY_TOP_HAZARDS = """
    SELECT *, row_number() OVER (PARTITION BY close_approach_date
                                 ORDER BY hazard_probability DESC, asteroid_id)::INTEGER AS day_rank
    FROM stored_predictions QUALIFY day_rank <= 10"""

_PEAK_PREDICTIONS = first_row_per_key(
    "FROM stored_predictions",
    "asteroid_id",
    "hazard_probability DESC, close_approach_date",
)
_LATEST_PREDICTIONS = first_row_per_key(
    "FROM stored_predictions", "asteroid_id", "close_approach_date DESC"
)

OBJECT_RISK_SUMMARY = f"""
    SELECT asteroid_id, newest.name, n_predictions, n_hazardous,
           peak.hazard_probability AS peak_probability, peak.close_approach_date AS peak_date,
           newest.close_approach_date AS last_date, newest.hazard_probability AS last_probability,
           newest.model_version AS last_version, n_flips
    FROM (SELECT asteroid_id, count(*) AS n_predictions,
                 sum(predicted_hazardous)::BIGINT AS n_hazardous,
                 count(*) FILTER (predicted_hazardous <> earlier) AS n_flips
          FROM (SELECT *, lag(predicted_hazardous)
                              OVER (PARTITION BY asteroid_id ORDER BY close_approach_date) AS earlier
                FROM stored_predictions)
          GROUP BY asteroid_id)
    JOIN ({_PEAK_PREDICTIONS}) AS peak USING (asteroid_id)
    JOIN ({_LATEST_PREDICTIONS}) AS newest USING (asteroid_id)"""
