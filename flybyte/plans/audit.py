"""Audit job that reconciles the history, training source and predictions using their SQL views."""

from pyspark.sql import DataFrame

from flybyte.plans.views import register_views
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    LABEL,
    OBJECT_ID,
    ORBITAL_FEATURES,
)
from flybyte.store.feature_store import (
    MONITORING_VIEW,
    PREDICTIONS_VIEW,
    TRAINING_VIEW,
    FeatureStore,
)

# Object-level features, which should be consistent across all of an object's approaches.
OBJECT_FEATURES = (
    "est_diameter_min_km",
    "est_diameter_max_km",
    "absolute_magnitude_h",
    "is_sentry_object",
    *ORBITAL_FEATURES,
)

_KEY_SQL = ", ".join(APPROACH_KEY)
_FEATURES_MATCH_SQL = " AND ".join(
    f"own.{name} <=> latest.{name}" for name in OBJECT_FEATURES
)

# The training view excludes the label, so each latest row's label is joined from the monitoring view.
RECONCILIATION_SQL = f"""
    WITH coverage AS (
        SELECT {APPROACH_DATE},
               count(is_stored) AS n_approaches,
               count(is_scored) AS n_predictions,
               count_if(is_scored IS NULL) AS n_unscored,
               count_if(is_scored IS NULL AND {LABEL} = 1) AS n_unscored_hazardous,
               count_if(is_stored IS NULL) AS n_orphaned
        FROM (SELECT {_KEY_SQL}, {LABEL}, true AS is_stored FROM {MONITORING_VIEW.name})
        FULL JOIN (SELECT {_KEY_SQL}, true AS is_scored FROM {PREDICTIONS_VIEW.name}) USING ({_KEY_SQL})
        GROUP BY {APPROACH_DATE}),
    latest AS (
        SELECT *, {APPROACH_DATE} AS latest_date
        FROM {TRAINING_VIEW.name} JOIN (SELECT {_KEY_SQL}, {LABEL} FROM {MONITORING_VIEW.name}) USING ({_KEY_SQL})),
    agreement AS (
        SELECT own.{APPROACH_DATE},
               count_if(own.{APPROACH_DATE} = latest_date) AS n_latest,
               count_if(NOT own.{LABEL} <=> latest.{LABEL}) AS n_label_conflicts,
               count_if(NOT ({_FEATURES_MATCH_SQL})) AS n_feature_conflicts
        FROM {MONITORING_VIEW.name} AS own JOIN latest USING ({OBJECT_ID})
        GROUP BY own.{APPROACH_DATE})
    SELECT {APPROACH_DATE}, n_approaches, zeroifnull(n_latest) AS n_latest,
           n_predictions, n_unscored, n_unscored_hazardous, n_orphaned,
           zeroifnull(n_label_conflicts) AS n_label_conflicts,
           zeroifnull(n_feature_conflicts) AS n_feature_conflicts
    FROM coverage LEFT JOIN agreement USING ({APPROACH_DATE})"""


def audit_store(store: FeatureStore) -> DataFrame:
    """Count rows, predictions, unmatched records and conflicts with each object's latest row, per approach date.

    Missing tables are created first; the audit itself is read-only.
    """
    register_views(store)
    return store.spark.sql(RECONCILIATION_SQL)
