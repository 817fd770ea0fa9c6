"""Queries that summarise and rank the stored predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flybyte.dates import ALL_DATES, REPORT_LOOKBACK_DAYS, DateRange, last_days
from flybyte.operators import predictions
from flybyte.plans import reporting
from flybyte.plans.monitoring import check_predictions
from flybyte.queries import RUN_DATE
from flybyte.schema import APPROACH_DATE
from flybyte.sources.tables import InputTables
from flybyte.store.workspace import Workspace


def dashboard_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return summary metrics for the run date, the last seven days and the full history."""
    workspace = Workspace(spark, data_dir)
    return reporting.build_dashboard(
        workspace.store, workspace.registry, reporting.resolve_preset_ranges(run_date)
    )


def history_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days spanned by the stored predictions, including gaps."""
    return InputTables(spark, data_dir).predictions.agg(
        predictions.history_days().alias("history_days")
    )


def risk_leaderboard(
    spark: SparkSession, data_dir: str, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Rank predictions by hazard probability and format them for display."""
    return reporting.leaderboard(Workspace(spark, data_dir).store, date_range)


def prediction_range_read(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    n_days: int = REPORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Create the predictions table and read the lookback window ending on the run date."""
    table = Workspace(spark, data_dir).store.predictions
    table.create()
    return table.read(last_days(run_date, n_days))


def prediction_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return score statistics for recent predictions and the fraction classified as hazardous."""
    return check_predictions(Workspace(spark, data_dir).store, run_date)


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, new, known and hazardous predictions per approach date and model version."""
    predictions_df = InputTables(spark, data_dir).predictions
    return predictions.scoring_summary(predictions_df, [APPROACH_DATE, "model_version"])


def daily_top_hazards(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` approaches per day by hazard probability."""
    return predictions.get_daily_top_hazards(
        InputTables(spark, data_dir).predictions, n
    )


def object_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored predictions into one risk summary row per object."""
    return predictions.summarize_object_risk(InputTables(spark, data_dir).predictions)
