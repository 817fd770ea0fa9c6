"""Two-sided tail probabilities of the Kolmogorov-Smirnov statistic.

Spark computes the statistic. These helpers receive only the sample sizes and statistic, never the samples.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value with the UDF so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT_SAMPLE_LIMIT = 10_000

# Above this sample size, the corrected asymptotic series is within 2e-5 of the one-sample distribution.
_MATRIX_SIZE_LIMIT = 2_000
# When effective_size * statistic^2 exceeds this threshold, the p-value is below 1e-11.
_FAR_TAIL_THRESHOLD = 13.0


def ks_p_value(n_baseline_col: str, n_current_col: str, statistic_col: str) -> Column:
    """Compute KS p-values from the sample size and test statistic columns."""

    @arrow_udf("double")
    def p_value_udf(n: pa.Array, m: pa.Array, d: pa.Array) -> pa.Array:
        tests = zip(n.to_pylist(), m.to_pylist(), d.to_pylist(), strict=True)
        return pa.array([p_value(*test) for test in tests], pa.float64())

    return p_value_udf(n_baseline_col, n_current_col, statistic_col)


def p_value(n: int, m: int, statistic: float) -> float:
    """Return the two-sided, two-sample KS p-value for sample sizes `n` and `m`.

    Exact for small samples, except in the far tail. Larger ones use the one-sample p-value at size nm / (n + m).
    """
    effective_size = n * m / (n + m)
    if statistic <= 0:
        return 1.0
    if effective_size * statistic**2 > _FAR_TAIL_THRESHOLD:
        return 2 * math.exp(-2 * effective_size * statistic**2)
    if max(n, m) <= EXACT_SAMPLE_LIMIT:
        tail_prob = _two_sample_tail(min(n, m), max(n, m), statistic)
    elif effective_size <= _MATRIX_SIZE_LIMIT:
        tail_prob = _one_sample_tail(round(effective_size), statistic)
    else:
        tail_prob = _limiting_tail(round(effective_size), statistic)
    return min(1.0, max(0.0, tail_prob))


def _two_sample_tail(n_small: int, n_large: int, statistic: float) -> float:
    """Compute the exact two-sample p-value by counting lattice paths (Hodges, 1958).

    Each path is an interleaving of the samples. Within the band where the ECDF difference is below
    `statistic`, each lattice row's path counts are the cumulative sum of the previous row's.
    """
    scaled_statistic = round(statistic * n_small * n_large)
    path_counts = np.zeros(n_large + 1)
    path_counts[0] = 1.0
    log_scale = 0.0
    for step in range(n_small + 1):
        low = max(0, (step * n_large - scaled_statistic) // n_small + 1)
        high = min(n_large, (step * n_large + scaled_statistic - 1) // n_small)
        band = path_counts[low : high + 1]
        np.add.accumulate(band, out=band)
        if low > high or band[-1] == 0:
            return 1.0
        if band[-1] > 1e100:
            log_scale += math.log(band[-1])
            band /= band[-1]
    log_total_paths = (
        math.lgamma(n_small + n_large + 1)
        - math.lgamma(n_small + 1)
        - math.lgamma(n_large + 1)
    )
    return -math.expm1(math.log(path_counts[n_large]) + log_scale - log_total_paths)


def _one_sample_tail(n: int, statistic: float) -> float:
    """Compute the one-sample p-value using Durbin's matrix formula (Marsaglia, Tsang and Wang, 2003)."""
    if statistic >= 1:
        return 0.0
    if 2 * n * statistic <= 1:
        return 1.0
    k = math.ceil(n * statistic)
    h = k - n * statistic
    order = 2 * k - 1
    indices = np.arange(1, order + 1)
    inverse_factorial = np.concatenate(([1.0], np.cumprod(1.0 / indices)))

    factorial_indices = np.subtract.outer(indices, indices) + 1
    matrix = np.where(
        factorial_indices >= 0, inverse_factorial[np.maximum(factorial_indices, 0)], 0.0
    )
    boundary_correction = h**indices * inverse_factorial[1:]
    matrix[:, 0] -= boundary_correction
    matrix[-1, :] -= boundary_correction[::-1]
    matrix[-1, 0] += max(0.0, 2 * h - 1) ** order * inverse_factorial[order]

    state = np.zeros(order)
    state[k - 1] = 1.0
    log_cdf = math.lgamma(n + 1) - n * math.log(n)
    for _ in range(n):
        state = matrix @ state
        log_cdf += math.log(state[k - 1])
        state /= state[k - 1]
    return -math.expm1(log_cdf)


def _limiting_tail(n: int, statistic: float) -> float:
    """Approximate the p-value using Kolmogorov's series with the finite-sample correction of Vrbik (2018)."""
    sqrt_n = math.sqrt(n)
    scaled_statistic = sqrt_n * statistic
    scaled_statistic += 1 / (6 * sqrt_n) + (scaled_statistic - 1) / (4 * n)
    if scaled_statistic < 0.15:
        return 1.0
    return 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * (k * scaled_statistic) ** 2)
        for k in range(1, 40)
    )
