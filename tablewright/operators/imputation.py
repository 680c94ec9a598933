"""Impute missing values with a column statistic or a neighbouring value.

Null and NaN count as missing. Infinities do not; apply ``blank_non_finite`` first to fill them as well.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ifnull, isnotnull, lit, min_by, struct, when

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    quoted_col,
    column_kinds,
    columns,
    data_columns,
    numeric_columns,
)
from tablewright.operators.cleaning import blank_nan
from tablewright.operators.frequencies import compute_modes
from tablewright.operators.ordering import BoundaryWindow, RangeWindow
from tablewright.operators.quantiles import exact_quantiles
from tablewright.runtime import run_concurrently

UNKNOWN_PLACEHOLDER = "UNK"
MEAN_SCALE = 2.0**64
FLOAT_FILL_METHODS = ("mean", "median")

SEQUENCE_FILL_METHODS: dict[str, Callable[[RangeWindow, Column], Column]] = {
    "forward": RangeWindow.last_present,
    "backward": RangeWindow.next_present,
    "mean": RangeWindow.mean,
    "first": RangeWindow.first,
    "min": lambda window, value: window.overall(F.min, value),
    "max": lambda window, value: window.overall(F.max, value),
}


def fill_mean(
    df: DataFrame, names: ColumnNames | None = None, key: ColumnNames = ()
) -> DataFrame:
    """Fill numeric columns (all by default) with their mean. Casts to double, as the mean may be fractional."""
    names = numeric_columns(df, key) if names is None else as_list(names)
    return _fill_constants(
        df, _aggregate_columns(df, names, _overflow_safe_mean), as_double=True
    )


def fill_median(
    df: DataFrame, names: ColumnNames | None = None, key: ColumnNames = ()
) -> DataFrame:
    """Fill numeric columns (all by default) with their exact median, casting them to double."""
    names = numeric_columns(df, key) if names is None else as_list(names)
    return _fill_constants(df, _compute_medians(df, names), as_double=True)


def fill_mode(
    df: DataFrame,
    names: ColumnNames | None = None,
    key: ColumnNames = (),
    default: str = UNKNOWN_PLACEHOLDER,
) -> DataFrame:
    """Fill columns (the non-numeric ones by default) with their mode, breaking ties by the lowest value.

    An all-null string column is filled with ``default``.
    """
    names = (
        data_columns(df, as_list(key) + numeric_columns(df))
        if names is None
        else as_list(names)
    )
    return _fill_constants(df, _compute_modes(df, names, default))


def fill_median_and_mode(
    df: DataFrame, key: ColumnNames = (), default: str = UNKNOWN_PLACEHOLDER
) -> DataFrame:
    """Fill numeric columns with their median and all others with their mode, computing both concurrently."""
    numeric_cols = numeric_columns(df, key)
    other_cols = data_columns(df, as_list(key) + numeric_cols)
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: _compute_medians(df, numeric_cols),
        lambda: _compute_modes(df, other_cols, default),
    )
    return _fill_constants(_fill_constants(df, modes), medians, as_double=True)


def fill_baseline(
    df: DataFrame,
    names: ColumnNames,
    baseline: str = "mean",
    order_by: ColumnNames = (),
) -> DataFrame:
    """Fill missing values with a baseline: the column's ``mean``, or its value in the ``first`` row."""
    if baseline == "mean":
        return fill_mean(df, names)
    if baseline != "first" or not order_by:
        raise ValueError("baseline must be 'mean', or 'first' together with order_by.")
    sort_key = struct(*columns(as_list(order_by)))
    return _fill_constants(
        df,
        _aggregate_columns(df, as_list(names), lambda value: min_by(value, sort_key)),
    )


def fill_worst(df: DataFrame, names: ColumnNames, worst: str = "min") -> DataFrame:
    """Fill missing values with the worst observation: the column's ``min`` or ``max``."""
    if worst not in ("min", "max"):
        raise ValueError(f"worst must be 'min' or 'max', not {worst!r}.")
    return _fill_constants(
        df, _aggregate_columns(df, as_list(names), F.min if worst == "min" else F.max)
    )


def compute_fill_values(
    df: DataFrame, methods: Mapping[str, str], default: str = UNKNOWN_PLACEHOLDER
) -> dict[str, Any]:
    """Compute each column's ``mean``, ``median``, ``mode``, ``min`` or ``max``, for imputing new data later.

    ``FLOAT_FILL_METHODS`` return floats and the other methods return strings. An all-null column maps to
    None or is omitted, except that the mode of a string column falls back to ``default``.
    """
    aggregators = {
        "mean": lambda names: _aggregate_columns(df, names, _overflow_safe_mean),
        "median": lambda names: _compute_medians(df, names),
        "mode": lambda names: _compute_modes(df, names, default),
        "min": lambda names: _aggregate_columns(
            df, names, lambda value: F.min(value).cast("string")
        ),
        "max": lambda names: _aggregate_columns(
            df, names, lambda value: F.max(value).cast("string")
        ),
    }
    if unknown := set(methods.values()) - set(aggregators):
        raise ValueError(
            f"Unknown fill methods {sorted(unknown)}; choose from {list(aggregators)}."
        )
    cols_by_method = {
        method: [name for name in methods if methods[name] == method]
        for method in methods.values()
    }
    results = run_concurrently(
        df.sparkSession,
        *(partial(aggregators[m], cols_by_method[m]) for m in cols_by_method),
    )
    return {name: value for values in results for name, value in values.items()}


def fill_sequences(
    df: DataFrame,
    methods: Mapping[str, str],
    order_by: ColumnNames,
    partition_by: ColumnNames = (),
    cuts: Sequence[int] = (),
) -> DataFrame:
    """Fill each column in ``methods`` with its configured method, within each sequence, in one shuffle.

    The methods are ``forward``, ``backward``, ``mean``, ``first``, ``min`` and ``max``. A sequence is the
    whole table or one group of any size. Rows with a null in ``partition_by`` belong to no group and are
    not filled. For a whole table, passing ``cuts`` from ``compute_count_and_boundaries`` saves two passes.
    """
    if unknown := set(methods.values()) - set(SEQUENCE_FILL_METHODS):
        raise ValueError(
            f"Unknown fill methods {sorted(unknown)}; choose from {list(SEQUENCE_FILL_METHODS)}."
        )
    if cuts and partition_by:
        raise ValueError("cuts apply to a whole table, not together with partition_by.")
    df = blank_nan(df)
    window = (
        BoundaryWindow(df, order_by, cuts)
        if cuts
        else RangeWindow(df, order_by, partition_by)
    )
    has_group = reduce(and_, map(isnotnull, columns(as_list(partition_by))), lit(True))
    fills = {
        name: SEQUENCE_FILL_METHODS[method](window, quoted_col(name))
        for name, method in methods.items()
    }
    return window.with_columns(
        {
            name: ifnull(quoted_col(name), when(has_group, fill))
            for name, fill in fills.items()
        }
    )


def fill_forward(
    df: DataFrame,
    order_by: ColumnNames,
    names: ColumnNames | None = None,
    partition_by: ColumnNames = (),
) -> DataFrame:
    """Forward-fill columns (all by default) with the last observed value. Leading nulls remain."""
    return _fill_directional(df, "forward", order_by, names, partition_by)


def fill_backward(
    df: DataFrame,
    order_by: ColumnNames,
    names: ColumnNames | None = None,
    partition_by: ColumnNames = (),
) -> DataFrame:
    """Backward-fill columns (all by default) with the next observed value. Trailing nulls remain."""
    return _fill_directional(df, "backward", order_by, names, partition_by)


def _fill_directional(
    df: DataFrame,
    method: str,
    order_by: ColumnNames,
    names: ColumnNames | None,
    partition_by: ColumnNames,
) -> DataFrame:
    names = (
        data_columns(df, as_list(order_by) + as_list(partition_by))
        if names is None
        else as_list(names)
    )
    return fill_sequences(df, dict.fromkeys(names, method), order_by, partition_by)


def _fill_constants(
    df: DataFrame, fill_values: Mapping[str, Any], as_double: bool = False
) -> DataFrame:
    def fill_column(name: str) -> Column:
        data_type = "double" if as_double else df.schema[name].dataType
        return ifnull(quoted_col(name), lit(fill_values[name]).cast(data_type))

    return blank_nan(df).withColumns({name: fill_column(name) for name in fill_values})


def _aggregate_columns(
    df: DataFrame, names: Sequence[str], agg_fn: Callable[[Column], Column]
) -> dict[str, Any]:
    if not names:
        return {}
    [values] = blank_nan(df).agg(*map(agg_fn, columns(names))).collect()
    return dict(zip(names, values, strict=True))


def _overflow_safe_mean(value: Column) -> Column:
    """Return the mean, falling back to values scaled down by a power of two if the sum overflows."""
    mean = avg(value).cast("double")
    rescaled_mean = avg(value / MEAN_SCALE) * MEAN_SCALE
    return when(F.abs(mean) < math.inf, mean).otherwise(rescaled_mean)


def _compute_medians(df: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    return {
        name: quantiles.values[0]
        for name, quantiles in exact_quantiles(df, names, [0.5]).items()
    }


def _compute_modes(df: DataFrame, names: Sequence[str], default: str) -> dict[str, str]:
    kinds = column_kinds(df)
    modes = {row.col_name: row.mode for row in compute_modes(df, names) if row.n_values}
    return {name: default for name in names if kinds[name] == "text"} | modes
