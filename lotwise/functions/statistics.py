"""Aggregate expressions. All use map-side partial aggregation, so skewed keys add no cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    covar_pop,
    kurtosis,
    skewness,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from lotwise.functions.numbers import as_column


def has_multiple_values(value: Column | str) -> Column:
    """Check for multiple distinct values in a group, without a variance's rounding error."""
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Return the sample standard deviation: null for n < 2, exactly 0 if all values are equal."""
    return _zero_if_constant(value, 2, stddev_samp(value))


def sample_skewness(value: Column | str) -> Column:
    """Return the bias-corrected skewness: null for n < 3, 0 if all values are equal."""
    n = count(value).cast("double")
    return _zero_if_constant(
        value, 3, try_divide(skewness(value) * sqrt(n * (n - 1)), n - 2)
    )


def sample_kurtosis(value: Column | str) -> Column:
    """Return the bias-corrected excess kurtosis: null for n < 4, 0 if all values are equal."""
    n = count(value).cast("double")
    corrected = try_divide(((n + 1) * kurtosis(value) + 6) * (n - 1), (n - 2) * (n - 3))
    return _zero_if_constant(value, 4, corrected)


def _zero_if_constant(value: Column | str, min_count: int, statistic: Column) -> Column:
    return when(
        count(value) >= min_count,
        when(has_multiple_values(value), statistic).otherwise(0.0),
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of the non-null pairs, or null if either side is constant.

    The built-in ``corr`` raises a division error on a constant column in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    both_non_null = x.isNotNull() & y.isNotNull()
    x = when(both_non_null, x)
    y = when(both_non_null, y)
    std_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), std_product),
    )


def rmse(y_true: Column | str, y_pred: Column | str) -> Column:
    error = as_column(y_true) - as_column(y_pred)
    return sqrt(avg(error * error))


def error_metrics(*names: str, digits: int | None = None) -> list[Column]:
    """Return the named metrics of ``y_pred`` against ``y_true``, optionally rounded half to even.

    ``rmse`` and ``mae`` are in the unit of the values. ``mape`` and ``biais`` are the mean absolute
    and mean signed error as a percentage of ``y_true``; a positive bias means underestimation.
    ``r2`` is null if ``y_true`` is constant.
    """
    y_true = col("y_true")
    error = y_true - col("y_pred")
    relative_error = try_divide(error, y_true)
    mse = avg(error * error)
    metrics = {
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(has_multiple_values(y_true), 1 - try_divide(mse, var_pop(y_true))),
        "mape": avg(F.abs(relative_error)) * 100,
        "biais": avg(relative_error) * 100,
    }
    if digits is not None:
        return [bround(metrics[name], digits).alias(name) for name in names]
    return [metrics[name].alias(name) for name in names]
