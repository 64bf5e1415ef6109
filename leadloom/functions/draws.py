"""Deterministic pseudo-random draws derived from hashes of a row's keys.

Unlike ``rand`` or ``sample`` they do not depend on row order or partitioning, so a retried task,
a second branch of a plan and a rerun all see the same sample.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53
# Truncate the Poisson distribution at this many standard deviations from the mean, plus the slack.
# The remaining tail probability is below the resolution of `uniform`.
_TAIL_DEVIATIONS = 9
_TAIL_SLACK = 12


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) per key, independent across salts and seeds."""
    key_hash = xxhash64(lit(salt), lit(seed).cast("bigint"), *keys)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def poisson(mean: float, draw: Column) -> Column:
    """Convert a `uniform` draw to a Poisson count by inverse transform sampling."""
    if mean == 0:
        return lit(0)
    half_width = _TAIL_DEVIATIONS * math.sqrt(mean) + _TAIL_SLACK
    support = range(max(0, math.floor(mean - half_width)), math.ceil(mean + half_width))
    log_mass = np.array([k * math.log(mean) - math.lgamma(k + 1) for k in support])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    cdf_values = [prob for prob in (cumulative / cumulative[-1]).tolist() if prob < 1]
    cdf_array = from_json(lit(repr(cdf_values)), "array<double>")

    def search_step(offset: Column, stride: Column) -> Column:
        return when(
            get(cdf_array, offset + stride - 1) <= draw, offset + stride
        ).otherwise(offset)

    # Binary search for the number of CDF values at or below the draw.
    strides = [2**power for power in range(len(cdf_values).bit_length(), -1, -1)]
    return support.start + aggregate(lit(strides), lit(0), search_step)
