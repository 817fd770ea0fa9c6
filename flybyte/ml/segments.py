"""Find segments where a model underperforms, using quantile bands of one or two features."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from flybyte.functions.values import nan_to_null
from flybyte.operators.bins import bin_counts, bin_values
from flybyte.operators.ordered import preceding_rows_window
from flybyte.schema import LABEL, MODEL_FEATURES, PREDICTED
from flybyte.sources.scratch import materialize_with_metrics

N_BANDS = 4


def rank_weak_segments(
    scored_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    n_bands: int = N_BANDS,
) -> DataFrame:
    """Rank non-empty segments by excess errors: actual errors minus those expected at the overall rate.

    Bands 1 to `n_bands` are equal-frequency, with ties assigned to the lower band. Band 0 holds missing
    values. A segment pairs a band of `feature_a` with a band of `feature_b`, which is the same feature or
    a later one. The segment count is bounded regardless of input size, and tasks pre-aggregate map-side.
    """
    values = array(*(nan_to_null(col(name).cast("double")) for name in features))
    # The error is 1 for a false positive and -1 for a false negative.
    objects_df, totals = materialize_with_metrics(
        scored_df.select(
            values.alias("values"), (col(PREDICTED) - col(LABEL)).alias("error")
        ),
        F.count("*").alias("n_objects"),
        count_if(col("error") != 0).alias("n_errors"),
        array(*(F.count(col("values")[i]) for i in range(len(features)))).alias(
            "n_values"
        ),
    )
    boundaries = _compute_band_boundaries(objects_df, totals["n_values"], n_bands)
    bands = array(
        *(_assign_band(col("values")[i], bounds) for i, bounds in enumerate(boundaries))
    )
    feature_pairs = ", ".join(
        map(str, combinations_with_replacement(range(len(features)), 2))
    )
    segments_df = (
        objects_df.select(bands.alias("bands"), "error")
        .select("*", expr(f"inline(array({feature_pairs}))").alias("a", "b"))
        .groupBy(
            "a",
            get("bands", "a").alias("band_a"),
            "b",
            get("bands", "b").alias("band_b"),
        )
        .agg(
            F.count("*").alias("n_objects"),
            count_if(col("error") > 0).alias("false_positives"),
            count_if(col("error") < 0).alias("false_negatives"),
        )
    )

    feature_names = lit(list(features))
    n_errors = col("false_positives") + col("false_negatives")
    # Scaling the excess by the total object count keeps it an integer, so rounding cannot break ties.
    scaled = (
        _to_decimal(n_errors) * totals["n_objects"]
        - _to_decimal(col("n_objects")) * totals["n_errors"]
    )
    return segments_df.select(
        get(feature_names, "a").alias("feature_a"),
        "band_a",
        get(feature_names, "b").alias("feature_b"),
        *("band_b", "n_objects", "false_positives", "false_negatives"),
        (n_errors / col("n_objects")).alias("error_rate"),
        try_divide(scaled.cast("double"), lit(totals["n_objects"])).alias(
            "excess_errors"
        ),
        F.rank().over(Window.orderBy(scaled.desc())).alias("weakness_rank"),
    )


def _compute_band_boundaries(
    df: DataFrame, n_values: Sequence[int], n_bands: int
) -> list[list[float]]:
    """Return the exact inclusive upper bound of every band except the last, for each feature.

    Bin counts identify the few bins that contain a boundary, so only their values are shuffled and sorted.
    """
    feature_offset, n_non_null = (
        get(lit(counts).cast("array<long>"), "variable")
        for counts in (
            [sum(n_values[:i]) for i in range(len(n_values))],
            list(n_values),
        )
    )
    n_smaller = col("count_before") - feature_offset

    def count_boundaries(rank: Column) -> Column:
        return least(call_function("div", rank * n_bands, n_non_null), lit(n_bands - 1))

    n_bounds = count_boundaries(n_smaller + col("count")) - count_boundaries(n_smaller)
    binned_df = bin_values(df, len(n_values))
    boundary_bins_df = (
        bin_counts(binned_df)
        .filter(n_bounds > 0)
        .select("bin", col("count_before").alias("before_bin"))
    )
    offset_in_bin = zeroifnull(
        F.sum("count").over(preceding_rows_window(["bin"], ["value"]))
    )
    ranked_df = (
        binned_df.join(broadcast(boundary_bins_df), "bin")
        .groupBy("variable", "bin", "before_bin", "value")
        .count()
        .withColumn("count_before", col("before_bin") + offset_in_bin)
    )
    boundaries = [[] for _ in n_values]
    for feature, value, n_repeats in (
        ranked_df.filter(n_bounds > 0).select("variable", "value", n_bounds).collect()
    ):
        boundaries[feature] += [value] * n_repeats
    return boundaries


def _assign_band(value: Column, bounds: Sequence[float]) -> Column:
    return when(value.isNull(), 0).otherwise(
        sum(((value > bound).cast("int") for bound in bounds), lit(1))
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")
