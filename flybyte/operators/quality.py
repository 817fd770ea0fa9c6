"""Data quality metrics for any table: row counts, nulls and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from flybyte.dates import DateRange, monitoring_window
from flybyte.functions.values import replace_nan_with_null
from flybyte.operators.calendar import (
    RUN_DATE,
    fill_missing_run_dates,
    explode_run_dates,
)
from flybyte.schema import APPROACH_DATE, MODEL_FEATURES

# A healthy batch has at least MIN_HEALTHY_ROWS rows and a null ratio below MAX_NULL_RATIO.
MIN_HEALTHY_ROWS = 5
MAX_NULL_RATIO = 0.05

_COUNT_COLUMNS = ("n_rows", "n_nulls", "n_duplicates")


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return sum(isnull(name).cast("int") for name in columns)


def with_health(
    counts_df: DataFrame,
    n_columns: int,
    min_rows: int = MIN_HEALTHY_ROWS,
    max_null_ratio: float = MAX_NULL_RATIO,
) -> DataFrame:
    """Add `null_ratio` and `is_healthy`, derived from `n_rows` and `n_nulls`."""
    null_ratio = try_divide("n_nulls", col("n_rows") * n_columns)
    is_healthy = (col("n_rows") >= min_rows) & (null_ratio < max_null_ratio)
    return counts_df.withColumns(
        {"null_ratio": null_ratio, "is_healthy": is_healthy.eqNullSafe(True)}
    )


def compute_quality_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    min_rows: int = MIN_HEALTHY_ROWS,
    max_null_ratio: float = MAX_NULL_RATIO,
) -> DataFrame:
    """Compute quality metrics per group over the non-grouping columns. Duplicates do not fail the check."""
    return with_health(
        _counts(df, by), len(df.columns) - len(by), min_rows, max_null_ratio
    )


def compute_quality_by_run_date(df: DataFrame, run_dates: DateRange) -> DataFrame:
    """Compute the quality monitor's metrics for each run date.

    Duplicate rows have the same date, so counts are computed once per day and summed over each window.
    """
    scan_range = DateRange(
        monitoring_window(run_dates.first).first, monitoring_window(run_dates.last).last
    )
    daily_df = _counts(df.filter(scan_range.contains(APPROACH_DATE)), [APPROACH_DATE])
    weekly_df = (
        explode_run_dates(daily_df, run_dates)
        .groupBy(RUN_DATE)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return with_health(
        fill_missing_run_dates(weekly_df, run_dates).fillna(0), len(df.columns)
    )


def profile_features(
    df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute the missing count and the min, mean and max of non-missing values per group and feature."""

    def build_profile(feature: str) -> Column:
        value = col(feature).cast("double")
        return struct(
            lit(feature).alias("feature"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(value)).alias("n_missing"),
            F.min(value).alias("min_value"),
            avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
        )

    profiles = array(*map(build_profile, features)).alias("profiles")
    return (
        replace_nan_with_null(df)
        .groupBy(*by)
        .agg(profiles)
        .select(*by, inline("profiles"))
    )


def _counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows, nulls and duplicates per group, shuffling 128-bit row hashes instead of full rows."""
    value_cols = [name for name in df.columns if name not in by]
    # xxhash64 skips nulls, so include a null mask to capture their positions.
    null_mask = array(*(isnull(name) for name in value_cols))
    row_hash = [xxhash64(lit(salt), null_mask, *value_cols) for salt in range(2)]
    n_copies = col("_copies")
    count_exprs = zip(
        _COUNT_COLUMNS,
        (n_copies, n_copies * col("_missing"), n_copies - 1),
        strict=True,
    )
    return (
        replace_nan_with_null(df)
        .groupBy(*by, *row_hash, count_nulls(value_cols).alias("_missing"))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*by)
        .agg(*(zeroifnull(F.sum(count)).alias(name) for name, count in count_exprs))
    )
