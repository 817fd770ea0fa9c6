"""Queries that evaluate stored predictions against current labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flybyte.dates import DateRange
from flybyte.functions.values import week_start
from flybyte.operators import metrics, performance, sketches
from flybyte.operators.calendar import WEEK
from flybyte.plans.monitoring import check_performance
from flybyte.queries import PAST_RUN_DATES, RUN_DATE
from flybyte.schema import APPROACH_DATE, FIRST_OBSERVED
from flybyte.store.workspace import Workspace

_BY_MODEL = ["model_version"]


def label_join(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join each prediction to its current label and add the confusion matrix outcome.

    The join needs no shuffle when reading from a store at `root`.
    """
    return performance.with_outcome(
        _load_labelled_predictions(spark, data_dir, root).drop(
            "name", FIRST_OBSERVED, "source"
        )
    )


def lagged_performance(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Evaluate predictions from a month before the run date against current labels."""
    return check_performance(Workspace(spark, data_dir).store, run_date)


def performance_backfill(
    spark: SparkSession, data_dir: str, run_dates: DateRange = PAST_RUN_DATES
) -> DataFrame:
    """Compute lagged performance metrics for each past run date."""
    return performance.performance_per_run_date(
        _load_labelled_predictions(spark, data_dir), run_dates
    )


def performance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly performance metrics separately for newly discovered and known objects."""
    weekly_df = _load_labelled_predictions(spark, data_dir).withColumn(
        WEEK, week_start(APPROACH_DATE)
    )
    return performance.performance(weekly_df, [WEEK, "source"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine classification metrics over all served predictions, across model versions."""
    return metrics.classification_metrics(_load_labelled_predictions(spark, data_dir))


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine classification metrics for each served model version."""
    return metrics.classification_metrics(
        _load_labelled_predictions(spark, data_dir), _BY_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision-recall curves over all predictions for threshold selection."""
    return metrics.roc_curve(_load_labelled_predictions(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed positive rate per model and probability bin."""
    return metrics.calibration(_load_labelled_predictions(spark, data_dir), _BY_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each served model's ROC AUC in a single pass."""
    return sketches.approx_roc_auc(
        _load_labelled_predictions(spark, data_dir), _BY_MODEL
    )


def f1_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each served model's F1 to distinguish real gains from noise."""
    return performance.f1_interval(
        _load_labelled_predictions(spark, data_dir), _BY_MODEL
    )


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return Workspace(spark, data_dir, root).store.labelled_predictions()
