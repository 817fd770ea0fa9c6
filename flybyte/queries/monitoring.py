"""Queries that monitor data quality and drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from flybyte.dates import DateRange, shift
from flybyte.functions.values import utc_date
from flybyte.operators import drift, quality, sketches
from flybyte.operators.correlation import rank_correlations
from flybyte.plans import monitoring
from flybyte.queries import PAST_RUN_DATES, RUN_DATE
from flybyte.schema import APPROACH_DATE, FLAT_COLUMNS, LABEL, MODEL_FEATURES, OBJECT_ID
from flybyte.sources.tables import InputTables
from flybyte.store.feature_store import INFERENCE_VIEW
from flybyte.store.workspace import Workspace


def monitoring_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the four daily monitoring checks, record the results and raise a drift alert if needed."""
    return monitoring.monitor(Workspace(spark, data_dir).store, run_date)


def data_quality(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute row, null and duplicate counts for feature rows in the week before the run date."""
    return monitoring.check_quality(Workspace(spark, data_dir).store, run_date)


def landed_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per landing date on raw parsed rows, before ingestion masks their defects."""
    parsed_df = InputTables(spark, data_dir).parsed
    daily_df = parsed_df.select(
        utc_date("landed_at").alias("landed_date"), *FLAT_COLUMNS
    )
    return quality.compute_quality_metrics(daily_df, ["landed_date"])


def quality_backfill(
    spark: SparkSession, data_dir: str, run_dates: DateRange = PAST_RUN_DATES
) -> DataFrame:
    """Compute data quality metrics for each past run date."""
    features_df = Workspace(spark, data_dir).store.read_view(INFERENCE_VIEW)
    return quality.compute_quality_by_run_date(features_df, run_dates)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing values and range by month to help diagnose alerts."""
    history_df = Workspace(spark, data_dir).store.history.read()
    monthly_df = history_df.withColumn("month_start", trunc(APPROACH_DATE, "month"))
    return quality.profile_features(monthly_df, ["month_start"])


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations of the model features and label to find redundant features."""
    objects_df = Workspace(spark, data_dir).store.latest.read()
    return rank_correlations(objects_df, OBJECT_ID, (*MODEL_FEATURES, LABEL))


def feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Test each feature for drift between the last week and the preceding 90-day baseline."""
    return monitoring.check_drift(Workspace(spark, data_dir).store, run_date)


def dataset_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the per-feature drift tests into a dataset-level result and alert."""
    return drift.dataset_drift(feature_drift(spark, data_dir, run_date))


def new_discovery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for drift between objects discovered after the champion's training cutoff and earlier ones."""
    workspace = Workspace(spark, data_dir)
    return drift.discovery_drift(
        workspace.store.latest.read(), workspace.registry.champion_cutoff()
    )


def drift_backfill(
    spark: SparkSession, data_dir: str, between: DateRange = PAST_RUN_DATES
) -> DataFrame:
    """Run drift tests for each Monday in a range (endpoints excluded), using the baseline as of that day."""
    days = (
        shift(between.first, offset)
        for offset in range(1, (between.last - between.first).days)
    )
    mondays = [day for day in days if day.weekday() == 0]
    return drift.drift_per_run_date(
        Workspace(spark, data_dir).store.history.read(), mondays
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the distribution of predicted probabilities."""
    return drift.score_drift(InputTables(spark, data_dir).predictions)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature as a compact drift baseline."""
    return sketches.approx_feature_quantiles(
        Workspace(spark, data_dir).store.history.read()
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's week-over-week drift across the full history as a low-cost check."""
    return sketches.approx_weekly_drift(Workspace(spark, data_dir).store.history.read())


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of ingested objects, plus weekly hazardous counts."""
    return sketches.approx_weekly_objects(InputTables(spark, data_dir).parsed)
