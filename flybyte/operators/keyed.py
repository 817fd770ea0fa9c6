"""Skew-tolerant deduplication and joins by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    max_by,
    min_by,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from flybyte.sources.scratch import materialize_with_count

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 48
MAX_HOT_KEYS = 2_000


def keep_last(
    df: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Keep the last row per key by `order_columns`, adding `aggregates` computed over all the key's rows.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    return _keep_one_per_key(max_by, df, key_columns, order_columns, aggregates)


def keep_first(
    df: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Like `keep_last`, but keep the first row per key."""
    return _keep_one_per_key(min_by, df, key_columns, order_columns, aggregates)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_df` with one row per key.

    Adaptive query execution splits a skewed partition only if the join itself shuffles both sides,
    but the output of `keep_last` is already partitioned by its key. Also joining on the key's hash
    forces that shuffle. If Spark finds the lookup table small enough, it is broadcast instead.
    """
    hashed_df, hashed_lookup_df = (
        side.withColumn("_hash", xxhash64(join_key)) for side in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup_df, ["_hash", join_key], how).drop("_hash")


def find_hot_keys(df: DataFrame, key_column: str) -> list:
    """Return the keys with over 1 / `MAX_HOT_KEYS` of the rows. There are always fewer than `MAX_HOT_KEYS`."""
    counts_df, n_rows = materialize_with_count(
        df.groupBy(key_column).count(), F.sum("count")
    )
    return [
        row[key_column]
        for row in counts_df.filter(col("count") > n_rows / MAX_HOT_KEYS).collect()
    ]


def estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    """Build an aggregate that estimates the in-memory size of `columns` as a broadcast table."""
    return zeroifnull(F.sum(octet_length(concat_ws("", *columns)) + ROW_OVERHEAD_BYTES))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check whether it is small enough to broadcast."""
    return (
        df.agg(estimate_broadcast_bytes(df.columns)).first()[0] <= MAX_BROADCAST_BYTES
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a broadcast semi join so that a later join on a few keys doesn't shuffle all of it.

    Returns `df` unchanged if `keys_df` is too large to broadcast; otherwise `keys_df` is read twice.
    """
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def _keep_one_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in key_columns))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    deduplicated_df = df.groupBy(*key_columns).agg(
        selector(values, struct(*order_columns)).alias("_kept"), *agg_exprs
    )
    return deduplicated_df.select(*key_columns, "_kept.*", *aggregates).select(
        *df.columns, *aggregates
    )
