"""Assign rows to monitoring run dates and comparison weeks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, lit, when

from flybyte.dates import MONITOR_DAYS, DateRange, shift
from flybyte.functions.values import days_around
from flybyte.schema import APPROACH_DATE

RUN_DATE = "run_date"
WEEK = "week_start"


def explode_run_dates(
    df: DataFrame, run_dates: DateRange, lag_days: int = 0
) -> DataFrame:
    """Emit each row once per run date in the seven days following its approach date plus `lag_days`."""
    approach_dates = DateRange(
        shift(run_dates.first, -lag_days - MONITOR_DAYS),
        shift(run_dates.last, -lag_days - 1),
    )
    monitoring_dates = days_around(APPROACH_DATE, lag_days + 1, lag_days + MONITOR_DAYS)
    return (
        df.filter(approach_dates.contains(APPROACH_DATE))
        .withColumn(RUN_DATE, explode(monitoring_dates))
        .filter(run_dates.contains(RUN_DATE))
    )


def fill_missing_run_dates(df: DataFrame, run_dates: DateRange) -> DataFrame:
    """Add a row of nulls for each run date missing from `df`."""
    offsets_df = df.sparkSession.range(
        (run_dates.end - run_dates.first).days, numPartitions=1
    )
    run_date = date_add(lit(run_dates.first), col("id").cast("int"))
    return offsets_df.select(run_date.alias(RUN_DATE)).join(df, RUN_DATE, "left")


def explode_comparison_weeks(df: DataFrame) -> DataFrame:
    """Emit each row twice: as current data for its own `week_start` and as baseline for the next week."""
    is_current = col("is_current")
    return df.withColumn("is_current", explode(lit([True, False]))).withColumn(
        WEEK, date_add(WEEK, when(is_current, 0).otherwise(7))
    )
