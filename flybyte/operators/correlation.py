"""Exact rank correlations between the columns of a DataFrame."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    rank,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flybyte.functions.values import nan_to_null
from flybyte.operators.bins import bin_counts, bin_values
from flybyte.operators.keyed import skew_aware_join
from flybyte.sources.scratch import materialize, create_small_df


def rank_correlations(
    df: DataFrame, key_column: str, variables: Sequence[str]
) -> DataFrame:
    """Return `feature_a`, `feature_b`, `n_objects` with both values, and `rank_correlation` for each pair.

    Each variable is ranked once over all its values, using the average rank for ties. The correlation is null
    if either rank is constant across the rows with both values. `key_column` must uniquely identify a row.
    """
    rank_a = col("first.rank")
    rank_b = col("second.rank")
    is_defined = (F.min(rank_a) < F.max(rank_a)) & (F.min(rank_b) < F.max(rank_b))
    pearson = try_divide(
        covar_pop(rank_a, rank_b), stddev_pop(rank_a) * stddev_pop(rank_b)
    )
    remaining_ranks = F.slice("ranks", col("place") + 2, len(variables))
    correlations_df = (
        _ranks(df, key_column, variables)
        .groupBy(key_column)
        .agg(sort_array(collect_list(struct("variable", "rank"))).alias("ranks"))
        .select("ranks", posexplode("ranks").alias("place", "first"))
        .select("first", explode(remaining_ranks).alias("second"))
        .groupBy(col("first.variable").alias("a"), col("second.variable").alias("b"))
        .agg(
            count("*").alias("n_objects"),
            when(is_defined, greatest(least(pearson, lit(1)), lit(-1))).alias(
                "rank_correlation"
            ),
        )
    )
    pairs = [
        (a, b, variables[a], variables[b])
        for a, b in combinations(range(len(variables)), 2)
    ]
    return (
        create_small_df(
            df.sparkSession, pairs, "a int, b int, feature_a string, feature_b string"
        )
        .join(correlations_df, ["a", "b"], "left")
        .select(
            "feature_a",
            "feature_b",
            zeroifnull("n_objects").alias("n_objects"),
            "rank_correlation",
        )
    )


def _ranks(df: DataFrame, key_column: str, variables: Sequence[str]) -> DataFrame:
    """Return one ranked row per value. Ranks continue across variables; the offset doesn't affect correlation.

    A rank is the row count of all preceding bins plus the rank within the bin. Bins with one distinct value,
    such as those of a flag column, need no sorting, so their rows are never shuffled into a single task.
    """
    values = array(*(nan_to_null(col(name).cast("double")) for name in variables))
    binned_df = bin_values(
        materialize(df.select(key_column, values.alias("values"))),
        len(variables),
        [key_column],
    )
    bins_df = broadcast(materialize(bin_counts(binned_df)))
    is_tied = col("least") == col("greatest")
    tied_df = skew_aware_join(binned_df, bins_df.filter(is_tied), "bin", "inner")
    mixed_df = skew_aware_join(binned_df, bins_df.filter(~is_tied), "bin", "left_semi")
    # The default frame of an ordered window includes ties, so its count is their maximum rank.
    bin_window = Window.partitionBy("bin").orderBy("value")
    bin_ranks_df = tied_df.select(
        key_column, "bin", ((1 + col("count")) / 2).alias("rank")
    ).union(
        mixed_df.select(
            key_column,
            "bin",
            (rank().over(bin_window) + count("*").over(bin_window)) / 2,
        )
    )
    ranked_df = skew_aware_join(bin_ranks_df, bins_df, "bin", "inner")
    return ranked_df.select(
        key_column, "variable", (col("count_before") + col("rank")).alias("rank")
    )
