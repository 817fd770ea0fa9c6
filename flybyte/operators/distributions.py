"""The Kolmogorov-Smirnov statistic: the maximum gap between two empirical CDFs.

Sorting both samples would shuffle every value. Instead, a histogram with narrow bins gives the
exact gap at each bin boundary and an upper bound within each bin. Only the few bins that could
contain the maximum are then sorted. Binning affects how much data is sorted, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from flybyte.functions.cells import CutPoints, bin_indices, is_cut_point_bin
from flybyte.functions.values import nan_to_null
from flybyte.operators.keyed import fits_broadcast
from flybyte.sources.scratch import materialize

MIN_SAMPLE_SIZE = 2
SIZES = ("n_baseline", "n_current")

_MAX_CUTS = 20_000


def sample_cut_points(df: DataFrame, columns: Sequence[str]) -> CutPoints:
    """Sample up to about 20,000 rows to use as cut points for roughly equal-frequency bins."""
    n_rows = max(df.count(), 1)
    n_cuts = min(2 * math.sqrt(n_rows), _MAX_CUTS, n_rows)
    sample = df.select(*columns).sample(n_cuts / n_rows, seed=0).toArrow()
    return {name: sample[name].drop_null().to_pylist() for name in columns}


def bucketize_values(
    df: DataFrame, passthrough_columns: Sequence[str], cut_points: CutPoints
) -> DataFrame:
    """Unpivot the columns in `cut_points` to one row per non-missing `value`, with its bin index in `cell`.

    `feature` is the column's index in `cut_points`, which is cheaper to shuffle than its name.
    """
    values = array(*(col(name).cast("double") for name in cut_points))
    return (
        df.withColumn("_cells", bin_indices(cut_points))
        .select(
            *passthrough_columns, "_cells", posexplode(values).alias("feature", "value")
        )
        .filter(nan_to_null("value").isNotNull())
        .select(
            *passthrough_columns,
            "feature",
            "value",
            col("_cells")[col("feature")].alias("cell"),
        )
    )


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the indices in `feature` with feature names."""
    return df.withColumn("feature", lit(list(features))[col("feature")])


def ks_statistics(binned_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute both sample sizes and the exact `ks_stat` for each group.

    `binned_df` is the output of `bucketize_values` with an `is_current` flag, and is read twice.
    Groups with fewer than two values in either sample are omitted.
    """
    n, m = (col(size).cast("double") for size in SIZES)
    gap = col("gap")
    baseline_count = col("in_baseline")
    current_count = col("in_current")
    # Within a bin, the gap is largest when all values of one sample sort before those of the other.
    gap_upper_bound = greatest(
        F.abs(gap + current_count * n), F.abs(gap - baseline_count * m)
    )
    candidate_bins_df = materialize(
        _boundary_gaps(binned_df.withColumn("weight", lit(1)), group_columns, "cell")
        .withColumns(
            {
                "reach": when(is_cut_point_bin("cell"), F.abs(gap)).otherwise(
                    gap_upper_bound
                ),
                "to_beat": F.max(F.abs(gap)).over(Window.partitionBy(*group_columns)),
                "start": gap - baseline_count * m + current_count * n,
            }
        )
        .filter(col("reach") >= col("to_beat"))
    )
    bins_to_sort_df = candidate_bins_df.filter(col("reach") > col("to_beat")).select(
        *group_columns, "cell", *SIZES, "start"
    )
    if fits_broadcast(bins_to_sort_df):
        bins_to_sort_df = broadcast(bins_to_sort_df)

    # The default frame of an ordered window includes ties, so equal values share one cumulative sum.
    bin_window = Window.partitionBy(*group_columns, "cell").orderBy("value")
    gap_delta = when(col("is_current"), -n).otherwise(m)
    interior_gaps_df = binned_df.join(bins_to_sort_df, [*group_columns, "cell"]).select(
        *group_columns,
        *SIZES,
        (col("start") + F.sum(gap_delta).over(bin_window)).alias("gap"),
    )
    return _ks_from_gaps(
        interior_gaps_df.union(
            candidate_bins_df.select(*group_columns, *SIZES, "to_beat")
        ),
        group_columns,
    )


def ks_from_histograms(
    histograms_df: DataFrame, group_columns: Sequence[str], bin_column: str
) -> DataFrame:
    """Compute the KS statistic at bin boundaries only, from each sample's `weight` per ordered bin."""
    return _ks_from_gaps(
        _boundary_gaps(histograms_df, group_columns, bin_column), group_columns
    )


def _boundary_gaps(
    histograms_df: DataFrame, group_columns: Sequence[str], bin_column: str
) -> DataFrame:
    """Compute bin counts, sample sizes and the CDF `gap` at the upper boundary for each group and bin.

    Gaps are in units of 1 / (n * m), so they change by whole numbers and rounding error doesn't
    accumulate. The window processes only one row per bin.
    """
    is_current = col("is_current")
    weight = col("weight")
    n, m = (col(size).cast("double") for size in SIZES)
    cumulative_window = Window.partitionBy(*group_columns).orderBy(bin_column)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histograms_df.groupBy(*group_columns, bin_column)
        .agg(
            F.sum(when(is_current, 0).otherwise(weight)).alias("in_baseline"),
            F.sum(when(is_current, weight).otherwise(0)).alias("in_current"),
        )
        .withColumns(
            {
                f"{prefix}_{sample}": F.sum(f"in_{sample}").over(window)
                for prefix, window in (
                    ("n", full_window),
                    ("passed", cumulative_window),
                )
                for sample in ("baseline", "current")
            }
        )
        .filter(least(*SIZES) >= MIN_SAMPLE_SIZE)
        .withColumn("gap", col("passed_baseline") * m - col("passed_current") * n)
    )


def _ks_from_gaps(gaps_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    n, m = (col(size).cast("double") for size in SIZES)
    return gaps_df.groupBy(*group_columns, *SIZES).agg(
        (F.max(F.abs("gap")) / (n * m)).alias("ks_stat")
    )
