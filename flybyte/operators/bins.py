"""Count values in ordered bins to compute exact ranks without a global sort.

The number of bins is bounded regardless of row count. Bin edges affect only load balancing, never the
result.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, posexplode

from flybyte.operators.distributions import sample_cut_points
from flybyte.operators.ordered import with_running_totals

MAX_CUTS = 256


def bin_values(
    df: DataFrame, n_variables: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode `values` into one row per non-null `value`, with its array index as `variable` and its `bin`.

    Bin IDs increase by variable, then by value. A frequent value gets its own bin.
    `values` must not contain NaN. `df` is read several times, so materialize it first.
    """
    names, bucket_names = (
        [f"_{kind}_{i}" for i in range(n_variables)] for kind in ("value", "bucket")
    )
    # Adding zero normalizes -0.0 to 0.0, since Bucketizer treats them as distinct.
    wide_df = df.select(
        *keep_cols,
        *((col("values")[i] + 0.0).alias(name) for i, name in enumerate(names)),
    )
    edges = [
        _compute_bin_edges(sample)
        for sample in sample_cut_points(wide_df, names).values()
    ]
    bucketizer = Bucketizer(
        splitsArray=edges,
        inputCols=names,
        outputCols=bucket_names,
        handleInvalid="keep",
    )
    bin_id = col("variable") * max(map(len, edges)) + get("_buckets", "variable").cast(
        "int"
    )
    return (
        bucketizer.transform(wide_df)
        .withColumn("_buckets", array(*bucket_names))
        .select(
            *keep_cols, "_buckets", posexplode(array(*names)).alias("variable", "value")
        )
        .filter(col("value").isNotNull())
        .select(*keep_cols, "variable", "value", bin_id.alias("bin"))
    )


def bin_counts(binned_df: DataFrame) -> DataFrame:
    """Aggregate the output of `bin_values` by bin.

    Each row has the bin's `least` and `greatest` value, its `count`, and `count_before`, the cumulative
    count of all preceding bins.
    """
    stats_df = binned_df.groupBy("variable", "bin").agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        count("*").alias("count"),
    )
    return with_running_totals(stats_df, col("bin"), ["count"])


def _compute_bin_edges(sample: Sequence[float]) -> list[float]:
    """Return bin edges at evenly spaced sample quantiles and at the next float above each."""
    cuts = sorted(sample)[:: len(sample) // MAX_CUTS + 1]
    upper_edges = (math.nextafter(cut, math.inf) for cut in cuts)
    # No edge can lie above infinity, so use the largest finite float to separate it from other values.
    return sorted({-math.inf, *cuts, *upper_edges, sys.float_info.max, math.inf})
