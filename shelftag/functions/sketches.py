"""Approximate aggregates backed by fixed-size sketches."""

from collections.abc import Iterable

from shelftag.functions.wide import array_of

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_500


def approx_distinct(value: str) -> str:
    """Estimate the number of distinct non-null values. Hashing first adds support for '' and doubles."""
    hashed = f"if({value} IS NULL, NULL, xxhash64({value}))"
    return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {REGISTER_BITS}))"


def approx_quantiles(value: str, probabilities: Iterable[float]) -> str:
    """Return an array of observed values that approximate the given quantiles, or null if there are no values."""
    return f"percentile_approx({value}, {array_of(f'{p}D' for p in probabilities)}, {RANK_ACCURACY})"
