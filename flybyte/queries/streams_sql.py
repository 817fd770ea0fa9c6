"""DuckDB SQL for each stream's output table after all input has been processed."""

from flybyte.queries.features_sql import feed_batch_sql, history_after_upserts
from flybyte.queries.models_sql import PREDICTION_COLUMNS_SQL, scored
from flybyte.queries.monitoring_sql import ks_statistics, unpivot_features, quality
from flybyte.queries.responses_sql import TYPED_ORBIT
from flybyte.queries.shared_sql import (
    FEATURE_COLUMNS_SQL,
    MODEL_FEATURES_SQL,
    KEY_SQL,
    LATEST,
    LOOKUP_ORBITS,
    LATEST_PARSED,
    PARSED,
    as_date,
    add_derived_features,
    first_row_per_key,
    compute_metrics,
    truncate_to_week,
    filter_valid_rows,
    utc_day,
)
from flybyte.schema import FLAT_COLUMNS


def _assign_sliding_windows(source_sql: str, date_expr: str) -> str:
    return f"SELECT *, {date_expr} - unnest(range(7))::INTEGER AS window_start FROM ({source_sql})"


STREAM_FEED_INGEST = history_after_upserts(feed_batch_sql())

STREAM_LATEST_PER_OBJECT = first_row_per_key(
    f"SELECT {FEATURE_COLUMNS_SQL}, ingest_seq FROM ({add_derived_features(filter_valid_rows(PARSED))})",
    "asteroid_id",
    "close_approach_date DESC, ingest_seq DESC",
)

STREAM_ORBIT_TABLE = first_row_per_key(
    f"""
    SELECT asteroid_id, lookup_response_id AS response_id, looked_up_at AS fetched_at, {TYPED_ORBIT}
    FROM ({LOOKUP_ORBITS}) WHERE usable""",
    "asteroid_id",
    "response_id DESC",
)

STREAM_SCORING = f"SELECT {PREDICTION_COLUMNS_SQL} FROM ({scored(add_derived_features(LATEST_PARSED))})"

STREAM_VERDICT_CHANGES = f"""
    SELECT {KEY_SQL}, ingest_seq, lag(ingest_seq) OVER versions AS previous_seq,
           lag(hazard_probability) OVER versions AS old_probability,
           lag(predicted_hazardous) OVER versions AS old_class,
           hazard_probability AS new_probability, predicted_hazardous AS new_class
    FROM ({scored(add_derived_features(filter_valid_rows(f"SELECT DISTINCT * FROM ({PARSED})")))})
    WINDOW versions AS (PARTITION BY {KEY_SQL} ORDER BY ingest_seq)
    QUALIFY old_class <> new_class"""

STREAM_QUALITY_MONITOR = f"""
    SELECT * EXCLUDE (n_duplicates) FROM (
        SELECT window_start, window_start + 7 AS window_end, {quality(FLAT_COLUMNS)}
        FROM ({_assign_sliding_windows(f"SELECT DISTINCT * FROM ({PARSED})", utc_day("landed_at"))})
        GROUP BY window_start)"""

STREAM_PREDICTION_PROFILE = f"""
    SELECT window_start, window_start + 7 AS window_end, count(*) AS n_predictions,
           avg(hazard_probability) AS mean_proba, stddev_samp(hazard_probability) AS std_proba,
           avg(predicted_hazardous) AS pct_hazardous
    FROM ({_assign_sliding_windows("FROM stored_predictions", "close_approach_date")})
    GROUP BY window_start"""

_ARRIVALS = f"""
    SELECT {MODEL_FEATURES_SQL}, {truncate_to_week(utc_day("landed_at"))} AS week_start
    FROM ({add_derived_features(filter_valid_rows(PARSED))})"""

_ARRIVALS_AND_BASELINE = f"""
    SELECT *, true AS is_current FROM ({_ARRIVALS})
    UNION ALL
    SELECT {MODEL_FEATURES_SQL}, unnest((SELECT list(DISTINCT week_start) FROM ({_ARRIVALS}))), false
    FROM ({LATEST})"""

ARRIVAL_DRIFT_STATISTICS = ks_statistics(
    unpivot_features(_ARRIVALS_AND_BASELINE, "week_start, is_current"),
    "week_start, feature",
)

_RELABELLED = f"""
    FROM stored_predictions
    JOIN (SELECT asteroid_id, {as_date("close_approach_date")} AS close_approach_date,
                 arg_max(is_potentially_hazardous, ingest_seq) AS is_potentially_hazardous
          FROM parsed_approaches GROUP BY ALL) USING ({KEY_SQL})"""

STREAM_LABEL_PERFORMANCE = f"""
    SELECT model_version, true_positives, false_positives, true_negatives, false_negatives, f1
    FROM ({compute_metrics(_RELABELLED, "model_version")})"""
