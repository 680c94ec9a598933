"""Column expressions that convert NaN and infinite values to null.

Spark sorts NaN above every number and treats it as equal to itself, so NaN must be converted to null
before any comparison or aggregation.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    isnan,
    lit,
    when,
)


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < math.inf, number)


def all_in_range(values: Column, lower_bound: float, upper_bound: float) -> Column:
    """Check that an array is non-empty, has no nulls or NaNs, and lies within the inclusive bounds."""
    # array_contains returns null instead of false when the value is not found and the array contains a null.
    sentinel = upper_bound + 1 if isinstance(upper_bound, int) else math.inf
    has_no_nulls = array_contains(values, sentinel).isNotNull()
    in_range = (array_min(values) >= lower_bound) & (array_max(values) <= upper_bound)
    return coalesce(in_range & has_no_nulls, lit(False))
