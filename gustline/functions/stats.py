"""Statistical expressions that handle single-row groups, constant values and non-finite values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for infinity and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` between `low` and `high`; return `low` if it is null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def denoise_stddev(stddev: Column, min_value: Column, max_value: Column) -> Column:
    """Force `stddev` to 0 for constant values, where merging partial aggregates adds float error.

    Multiplying preserves the null for a single value and the NaN for non-finite values.
    """
    return stddev * F.when(min_value == max_value, 0.0).otherwise(1.0)


def sample_stddev(value: Column | str) -> Column:
    """Return an aggregate for the sample standard deviation."""
    return denoise_stddev(F.stddev_samp(value), F.min(value), F.max(value))


def sum_squared_deviations(value: Column | str) -> Column:
    """Return an aggregate for the sum of squared deviations, used to pool variances."""
    return F.var_pop(value) * F.count(value)


def z_score(value: Column, mean: Column, sigma: Column) -> Column:
    """Return the signed distance from the mean in standard deviations; null if sigma is null or 0."""
    return F.try_divide(value - mean, sigma)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Check whether a score is NaN or its absolute value exceeds `threshold`; false for null."""
    return F.coalesce(F.abs(score) > threshold, F.lit(False))


def linear_predictor(
    features: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Express a fitted linear model as a native column so scoring stays in whole-stage codegen."""
    terms = (float(weight) * F.col(name) for name, weight in zip(features, weights))
    return sum(terms, F.lit(float(intercept)))
