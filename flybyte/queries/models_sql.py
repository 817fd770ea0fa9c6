"""DuckDB SQL for the queries that apply saved models. A recursive CTE traverses the trees."""

from flybyte.queries.features_sql import DAILY_FEED_INGEST
from flybyte.queries.shared_sql import (
    MODEL_FEATURES_SQL,
    HISTORY,
    KEY_SQL,
    LATEST,
    compute_metrics,
)
from flybyte.schema import IDENTITY_COLUMNS, MODEL_FEATURES, PREDICTION_COLUMNS

PREDICTION_COLUMNS_SQL = ", ".join(PREDICTION_COLUMNS)

_SCORED_COLUMNS_SQL = f"""
    {", ".join(IDENTITY_COLUMNS)}, {MODEL_FEATURES_SQL}, predicted_hazardous, hazard_probability, model_version"""


def _build_leaves_cte(source_sql: str, model_filter: str) -> str:
    """Build a WITH clause defining the `input` rows and the `leaves` they reach in the selected models."""
    return f"""
    WITH RECURSIVE
    input AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({source_sql})),
    cells AS MATERIALIZED (
        SELECT row_id, unnest({list(MODEL_FEATURES)}) AS feature, unnest([{MODEL_FEATURES_SQL}]) AS value
        FROM input),
    walk(row_id, node_id) AS (
        SELECT row_id, unnest((SELECT list(node_id) FROM model_nodes JOIN model_registry
                               USING (model_version) WHERE node_depth = 0 AND ({model_filter})))
        FROM input
        UNION ALL
        SELECT row_id, CASE WHEN value IS NULL THEN missing_node
                            WHEN value < threshold THEN yes_node ELSE no_node END
        FROM walk JOIN model_nodes USING (node_id) JOIN cells USING (row_id, feature)),
    leaves AS (
        SELECT row_id, model_version, tree_index, leaf_value
        FROM walk JOIN model_nodes USING (node_id) WHERE feature = 'leaf')"""


def scored(source_sql: str, model_filter: str = "is_champion") -> str:
    """Return SQL that scores each feature row with every model matching `model_filter`."""
    return f"""
    {_build_leaves_cte(source_sql, model_filter)}
    SELECT input.*, model_version, is_champion,
           1 / (1 + exp(-base_margin - total)) AS hazard_probability,
           (hazard_probability > 0.5)::INTEGER AS predicted_hazardous,
           if(first_observation_date > training_cutoff_date, 'model_prediction', 'nasa_catalog')
               AS source
    FROM (SELECT row_id, model_version, sum(leaf_value) AS total FROM leaves GROUP BY ALL)
    JOIN input USING (row_id) JOIN model_registry USING (model_version)"""


def _filter_date_range(source_sql: str, start_date: str, end_date: str) -> str:
    return f"FROM ({source_sql}) WHERE close_approach_date BETWEEN '{start_date}' AND '{end_date}'"


BATCH_SCORE = f"SELECT {_SCORED_COLUMNS_SQL} FROM ({scored(HISTORY)})"

NOVELTY_TAG = f"""
    SELECT {", ".join(IDENTITY_COLUMNS)},
           if(first_observation_date > (SELECT training_cutoff_date FROM model_registry WHERE is_champion),
              'model_prediction', 'nasa_catalog') AS source
    FROM approach_history"""

DAILY_SCORING_JOB = f"""
    SELECT {_SCORED_COLUMNS_SQL}, source FROM ({scored(_filter_date_range(HISTORY, "2025-06-30", "2025-06-30"))})"""

_RESCORED = _filter_date_range(HISTORY, "2025-04-01", "2025-06-30")

RANGE_SCORING_JOB = f"""
    SELECT {PREDICTION_COLUMNS_SQL} FROM ({scored(_RESCORED)})
    UNION ALL
    SELECT {PREDICTION_COLUMNS_SQL} FROM stored_predictions ANTI JOIN ({_RESCORED}) USING ({KEY_SQL})"""

SCORE_MISSED_APPROACHES = f"""
    SELECT {PREDICTION_COLUMNS_SQL}
    FROM ({scored(f"FROM ({HISTORY}) ANTI JOIN stored_predictions USING ({KEY_SQL})")})"""

DAILY_INGEST_AND_SCORE = f"""
    SELECT {PREDICTION_COLUMNS_SQL} FROM ({scored(_filter_date_range(DAILY_FEED_INGEST, "2025-06-30", "2025-06-30"))})"""

_ROLLBACK_ACTIONS = f"""
    SELECT *, model_version AS old_version, predicted_hazardous AS old_class,
           CASE WHEN model_version NOT IN (SELECT model_version FROM model_registry
                                           WHERE model_version::HUGEINT > 7) THEN 'kept'
                WHEN is_known THEN 'rescored' ELSE 'stranded' END AS action
    FROM stored_predictions LEFT JOIN (SELECT {KEY_SQL}, true AS is_known FROM approach_history) USING ({KEY_SQL})"""

_TO_RESCORE = f"""
    FROM ({HISTORY})
    JOIN (SELECT {KEY_SQL}, action, old_version, old_class FROM ({_ROLLBACK_ACTIONS})) USING ({KEY_SQL})
    WHERE action = 'rescored'"""

MODEL_ROLLBACK_JOB = " UNION ALL ".join(
    f"SELECT {PREDICTION_COLUMNS_SQL}, action, old_version, old_class FROM ({source_sql})"
    for source_sql in (
        scored(_TO_RESCORE, "model_version = '7'"),
        f"FROM ({_ROLLBACK_ACTIONS}) WHERE action <> 'rescored'",
    )
)

RESCORE_CHANGES = f"""
    SELECT {KEY_SQL}, kept.model_version AS old_version, kept.hazard_probability AS old_probability,
           kept.predicted_hazardous AS old_class, fresh.model_version AS new_version,
           fresh.hazard_probability AS new_probability, fresh.predicted_hazardous AS new_class
    FROM stored_predictions AS kept JOIN ({scored(HISTORY)}) AS fresh USING ({KEY_SQL})
    WHERE old_class <> new_class"""

_IS_CHALLENGER = """
    model_version = (SELECT max(model_version::HUGEINT)::VARCHAR
                     FROM model_registry WHERE NOT is_champion)"""

SHADOW_SCORING = f"""
    SELECT champion.predicted_hazardous AS champion_class,
           challenger.predicted_hazardous AS challenger_class,
           champion.is_potentially_hazardous AS label, challenger.model_version AS challenger_version,
           count(*) AS n_rows, count(DISTINCT asteroid_id) AS n_objects,
           avg(champion.hazard_probability) AS champion_mean,
           avg(challenger.hazard_probability) AS challenger_mean
    FROM ({scored(HISTORY)}) AS champion
    JOIN ({scored(HISTORY, _IS_CHALLENGER)}) AS challenger USING ({KEY_SQL})
    GROUP BY ALL"""

CHAMPION_EVALUATION = f"""
    SELECT * EXCLUDE (n_evaluated) FROM ({compute_metrics(scored(LATEST), "model_version")})"""

CHAMPION_GATE = f"""
    SELECT model_version, is_champion, true_positives, false_positives, true_negatives,
           false_negatives, f1, max(f1) FILTER (is_champion) OVER () AS champion_f1,
           coalesce(f1 >= champion_f1, true) AS promote
    FROM ({compute_metrics(scored(LATEST, "true"), "model_version, is_champion")})"""

_STAGED_MARGINS = f"""
    {_build_leaves_cte(LATEST, "is_champion")}
    SELECT tree_index + 1 AS n_trees, is_potentially_hazardous, 0 AS predicted_hazardous,
           sum(leaf_value) OVER (PARTITION BY row_id ORDER BY tree_index) AS margin
    FROM leaves JOIN input USING (row_id)"""

VALIDATION_CURVE = f"""
    SELECT n_trees, n_evaluated, roc_auc FROM ({compute_metrics(_STAGED_MARGINS, "n_trees", "margin")})"""

FEATURE_IMPORTANCE = """
    SELECT model_version, feature, count(*) AS n_splits, avg(gain) AS mean_gain,
           sum(gain) AS total_gain, avg(cover) AS mean_cover,
           sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model_version), 0) AS gain_share
    FROM model_nodes WHERE feature <> 'leaf' GROUP BY model_version, feature"""

CHAMPION_WEAK_SEGMENTS = f"""
    WITH objects AS MATERIALIZED ({scored(LATEST)}),
    banded AS MATERIALIZED (
        SELECT *, if(value IS NULL, 0,
                     1 + 4 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
                         // count(value) OVER (PARTITION BY feature))::INTEGER AS band
        FROM (SELECT asteroid_id, predicted_hazardous AS said, is_potentially_hazardous AS truth,
                     unnest({list(MODEL_FEATURES)}) AS feature, unnest(range({len(MODEL_FEATURES)})) AS place,
                     unnest([{MODEL_FEATURES_SQL}]) AS value
              FROM objects)),
    segments AS (
        SELECT a.feature AS feature_a, a.band AS band_a, b.feature AS feature_b, b.band AS band_b,
               count(*) AS n_objects,
               count(*) FILTER (a.said > a.truth) AS false_positives,
               count(*) FILTER (a.said < a.truth) AS false_negatives
        FROM banded a JOIN banded b ON a.asteroid_id = b.asteroid_id AND a.place <= b.place
        GROUP BY ALL)
    SELECT segments.*, (false_positives + false_negatives) / n_objects AS error_rate,
           n_objects * (error_rate - n_wrong / n_all) AS excess_errors,
           (rank() OVER (ORDER BY n_objects * n_wrong - (false_positives + false_negatives) * n_all))::INTEGER
               AS weakness_rank
    FROM segments, (SELECT count(*) AS n_all,
                           count(*) FILTER (predicted_hazardous <> is_potentially_hazardous) AS n_wrong
                    FROM objects)"""
