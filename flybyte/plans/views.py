"""The job that sets up the views for inference, training and monitoring."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from flybyte.schema import APPROACH_DATE, LABEL, OBJECT_ID
from flybyte.store.feature_store import PREDICTIONS_VIEW, STANDARD_VIEWS, FeatureStore


def create_views(store: FeatureStore) -> DataFrame:
    """Create the standard views and their tables where absent, name them in SQL, and describe each."""
    for view in STANDARD_VIEWS:
        store.publish_view(view)
    return reduce(
        DataFrame.union,
        (describe_view(store, view.name, view.version) for view in STANDARD_VIEWS),
    )


def register_views(store: FeatureStore) -> None:
    """Let this session's SQL query the standard views and the predictions by name."""
    for view in (*STANDARD_VIEWS, PREDICTIONS_VIEW):
        store.publish_view(view)


def describe_view(store: FeatureStore, name: str, version: int = 1) -> DataFrame:
    """One row on an unbounded read of a saved view: its size, columns and span of dates."""
    served = store.read_view(store.view(name, version))
    return served.agg(
        lit(name).alias("view_name"),
        count("*").alias("n_rows"),
        count_distinct(OBJECT_ID).alias("n_objects"),
        lit(len(served.columns)).alias("n_columns"),
        lit(LABEL in served.columns).alias("shows_label"),
        F.min(APPROACH_DATE).alias("first_date"),
        F.max(APPROACH_DATE).alias("last_date"),
    )
