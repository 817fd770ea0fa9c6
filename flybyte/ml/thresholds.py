"""Compute candidate split thresholds the way MLlib does, so both training backends give the same model."""

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MIN_SAMPLE_ROWS = 10_000


def get_sample_fraction(n_rows: int, max_bins: int) -> float:
    """Return the fraction of rows to sample for thresholds. The expected sample size is capped."""
    return min(1.0, max(max_bins**2, _MIN_SAMPLE_ROWS) / n_rows)


def sample_rows(df: DataFrame, fraction: float, seed: int) -> pa.Table:
    """Sample the same rows as MLlib for this seed. Only the JVM RDD sampler reproduces its sample."""
    spark = df.sparkSession
    if fraction < 1:
        sample_seed = getattr(
            spark._jvm, "org.apache.spark.util.random.XORShiftRandom"
        )(seed).nextInt()
        sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    return df.toArrow()


def thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split the sampled values into bins of roughly equal weight.

    The weight of the value zero is inferred as `expected_weight` minus the weight of the non-zero values.
    """
    values, weights = values[values != 0], weights[values != 0]
    zero_weight = expected_weight - weights.sum()
    if zero_weight > 100 * len(values) * sys.float_info.epsilon:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum().tolist()
    target = stride = expected_weight / max_bins
    selected_indices = []
    for i in range(len(midpoints)):
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            selected_indices.append(i)
            target += stride
    return midpoints[selected_indices]
