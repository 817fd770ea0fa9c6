"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from flybyte.sources.tables import FEED, LOOKUPS, PARSED, PREDICTIONS
from flybyte.store.workspace import Workspace
from flybyte.streaming import drift, ingest, monitors, performance, verdicts


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest feed responses as they land and return the history table. Reuse `root` to resume."""
    workspace = Workspace(spark, data_dir, root)
    ingest.stream_feed(
        workspace.store, workspace.tables.stream(FEED), workspace.tables.lookups
    ).awaitTermination()
    return workspace.store.history.read()


def stream_latest_per_object(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each object's latest approach from the stream of parsed rows."""
    workspace = Workspace(spark, data_dir, root)
    ingest.stream_latest(
        workspace.store, workspace.tables.stream(PARSED)
    ).awaitTermination()
    return workspace.store.table(ingest.LATEST_PARSED_SPEC).read()


def stream_orbit_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each object's latest usable orbit from the stream of lookups."""
    workspace = Workspace(spark, data_dir, root)
    ingest.stream_orbits(
        workspace.store, workspace.tables.stream(LOOKUPS)
    ).awaitTermination()
    return workspace.store.table(ingest.ORBITS_SPEC).read()


def stream_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score incoming parsed rows into an initially empty table and return one prediction per approach."""
    workspace = Workspace(spark, data_dir, root)
    store = workspace.blank_store()
    ingest.stream_predictions(
        store, workspace.registry, workspace.tables.stream(PARSED)
    ).awaitTermination()
    return store.predictions.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track the row count and missing values of incoming data over a 7-day sliding window."""
    workspace = Workspace(spark, data_dir, root)
    monitors.stream_quality(
        workspace.store, workspace.tables.stream(PARSED)
    ).awaitTermination()
    return workspace.store.table(monitors.QUALITY_WINDOWS_SPEC).read()


def stream_prediction_profile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Profile incoming predictions over a 7-day sliding window on approach date."""
    workspace = Workspace(spark, data_dir, root)
    monitors.stream_profile(
        workspace.store, workspace.tables.stream(PREDICTIONS)
    ).awaitTermination()
    return workspace.store.table(monitors.PROFILE_WINDOWS_SPEC).read()


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure weekly feature drift in incoming rows, using the stored objects as the baseline."""
    workspace = Workspace(spark, data_dir, root)
    drift.stream_drift(
        workspace.store, workspace.tables.stream(PARSED)
    ).awaitTermination()
    return workspace.store.table(drift.WEEKLY_DRIFT_SPEC).read()


def stream_label_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each model's confusion matrix from the streams of predictions and revised labels."""
    workspace = Workspace(spark, data_dir, root)
    streams = workspace.tables.stream(PREDICTIONS), workspace.tables.stream(PARSED)
    performance.stream_performance(workspace.store, *streams).awaitTermination()
    return workspace.store.table(performance.MODEL_CONFUSION_SPEC).read()


def stream_verdict_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return every update to an approach that changes the champion model's predicted class."""
    workspace = Workspace(spark, data_dir, root)
    verdicts.stream_classification_changes(
        workspace.store, workspace.registry, workspace.tables.stream(PARSED)
    ).awaitTermination()
    return workspace.store.table(verdicts.CLASSIFICATION_CHANGES_SPEC).read()
