"""P-values for the one-sample Kolmogorov-Smirnov test.

Implemented as a vectorized UDF rather than a native expression, because p-values are computed once
per group, not per row, and small samples require matrix powers.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

_MAX_EXACT_SAMPLE_SIZE = 140
_NEGLIGIBLE_TAIL_THRESHOLD = 9.0


def ks_p_value(statistic: Column | str, n: Column | str) -> Column:
    """Return the two-sided p-value of a KS statistic for sample size ``n``, or null if the statistic is null."""

    def p_values(statistics: pa.Array, sample_sizes: pa.Array) -> pa.Array:
        null_mask = statistics.is_null().to_numpy(zero_copy_only=False)
        probabilities = ks_survival_function(
            statistics.fill_null(0.0).to_numpy(), sample_sizes.fill_null(1).to_numpy()
        )
        return pa.array(probabilities, mask=null_mask)

    return arrow_udf(p_values, DoubleType())(statistic, n)


def ks_survival_function(d: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Compute ``P(D_n >= d)``, exactly for sample sizes up to 140 and to within 1e-5 for larger ones."""
    p = np.where(2 * n * d <= 1, 1.0, 0.0)
    needs_cdf = (p == 0) & (d < 1) & (n * d * d < _NEGLIGIBLE_TAIL_THRESHOLD)
    use_asymptotic = needs_cdf & (n > _MAX_EXACT_SAMPLE_SIZE)
    p[use_asymptotic] = 1 - _asymptotic_cdf(d[use_asymptotic], n[use_asymptotic])
    k_values = np.where(needs_cdf & ~use_asymptotic, np.ceil(n * d), 0).astype(int)
    for k in np.unique(k_values[k_values > 0]):
        mask = k_values == k
        p[mask] = 1 - _exact_cdf(d[mask], n[mask], int(k))
    return np.clip(p, 0.0, 1.0)


def _exact_cdf(d: np.ndarray, n: np.ndarray, k: int) -> np.ndarray:
    """Compute the CDF with Durbin's matrix formula (Marsaglia, Tsang and Wang 2003) for tests with ceil(n d) = k."""
    size = 2 * k - 1
    h = (k - n * d)[:, None]
    offsets = np.arange(size)[:, None] - np.arange(size) + 1
    powers = h ** np.arange(1, size + 1)
    matrix = np.tile((offsets >= 0).astype(float), (len(d), 1, 1))
    matrix[:, :, 0] -= powers
    matrix[:, -1, :] -= powers[:, ::-1]
    matrix[:, -1, 0] += np.maximum(2 * h[:, 0] - 1, 0) ** size
    matrix /= np.cumprod(np.maximum(np.arange(size + 1.0), 1))[np.maximum(offsets, 0)]

    vector = np.zeros((len(d), size, 1))
    vector[:, k - 1] = 1
    for bit in range(int(n.max()).bit_length()):
        vector = np.where((n >> bit & 1)[:, None, None], matrix @ vector, vector)
        matrix = matrix @ matrix
    log_factorial = np.cumsum(np.log(np.arange(1, n.max() + 1)))[n - 1]
    return vector[:, k - 1, 0] * np.exp(log_factorial - n * np.log(n))


def _asymptotic_cdf(d: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Approximate the CDF with the limiting distribution and two correction terms (Pelz and Good 1976)."""
    z = d * np.sqrt(n)
    z2 = (z * z)[:, None]
    half_integer_terms = (math.pi * (np.arange(20) + 0.5)) ** 2
    integer_terms = (math.pi * np.arange(1, 21)) ** 2
    decay = np.exp(-half_integer_terms / (2 * z2))
    polynomial = (
        6 * z2**3
        + 2 * z2**2
        + (2 * z2**2 - 5 * z2) * half_integer_terms
        + (1 - 2 * z2) * half_integer_terms**2
    )
    leading_term = decay.sum(1) / z
    first_correction = ((half_integer_terms - z2) * decay).sum(1) / (6 * z**4)
    second_correction = (polynomial * decay).sum(1) / (72 * z**7)
    second_correction -= (integer_terms * np.exp(-integer_terms / (2 * z2))).sum(1) / (
        36 * z**3
    )
    return math.sqrt(2 * math.pi) * (
        leading_term + first_correction / np.sqrt(n) + second_correction / n
    )
