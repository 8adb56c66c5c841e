"""Numeric column expressions that treat null, NaN and infinity as missing values."""

import math
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
BIN_EDGE_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def finite_or_zero(value: Column | str) -> Column:
    return F.coalesce(finite(value), F.lit(0.0))


def finite_or_nan(col_name: str) -> Column:
    """Replace null and infinity with NaN, so long expressions compile to arithmetic without null checks."""
    return F.expr(f"coalesce(`{col_name}` + 0D * `{col_name}`, double('NaN'))")


def is_amount(value: Column) -> Column:
    """Return whether a value is finite and non-negative; never null."""
    return holds((value >= 0) & (value < math.inf))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise; null if any value is null, 0 if there are no columns."""
    return reduce(operator.add, list(columns) or [F.lit(0.0)])


def array_sum_by(items: Column | str, value: Callable[[Column], Column]) -> Column:
    """Sum ``value(item)`` over an array; null if any term is null, 0 if the array is empty."""
    return F.aggregate(items, F.lit(0.0), lambda acc, item: acc + value(item))


def array_sum(values: Column | str) -> Column:
    return array_sum_by(values, lambda value: value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Return ``high`` if ``low > high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def bin_index(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the zero-based equal-width bin index. ``high`` maps to the last bin, a constant column to the first."""
    index = F.floor(
        F.try_divide(n_bins * (value - low), high - low) + BIN_EDGE_TOLERANCE
    )
    return F.least(F.coalesce(index, F.lit(0)), F.lit(n_bins - 1)).cast("int")


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: whether a column has multiple distinct values. Uses min and max, as variance has rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation of two columns that contain no nulls; null if either is constant."""
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def r_squared(actual: Column, predicted: Column) -> Column:
    """Aggregate: R-squared, computed as ``1 - SSE/SST``; null for a constant target."""
    error = predicted - actual
    return F.when(
        is_non_constant(actual),
        1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
    )
