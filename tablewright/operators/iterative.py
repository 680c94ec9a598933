"""Imputation by chained regressions: each incomplete column is repeatedly predicted from the others.

A naive implementation scans the table once per regression. However, all rows with the same missingness
pattern are imputed by the same linear map of their observed values. One pass that aggregates second
moments per pattern is therefore enough to fit every regression of every sweep, plus a few passes to
check convergence. Tables with too many patterns fall back to one pass per regression.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    element_at,
    exists,
    expr,
    ifnull,
    isnull,
    lit,
    rint,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    quoted_col,
    columns,
    constant,
    constant_lookup,
    literal,
    numeric_columns,
)
from tablewright.functions.logits import dot
from tablewright.functions.missing import finite_or_null
from tablewright.operators.profiling import aggregate_per_column
from tablewright.runtime import checkpoint, collect_if_small

MAX_PATTERN_MOMENTS = 2_000_000
MAX_UNROLLED_WIDTH = 6
RIDGE = 1e-9


def fill_iterative(
    df: DataFrame,
    names: ColumnNames | None = None,
    key: ColumnNames = (),
    max_sweeps: int = 10,
    tolerance: float = 1e-3,
    decimals: int | None = None,
) -> DataFrame:
    """Impute null, NaN and infinite values in numeric columns, casting the columns to double.

    Missing values are initialized to the column mean. Each sweep visits the incomplete columns from fewest
    to most missing values and refits each by least squares on the rows where it was observed. Iteration
    stops after ``max_sweeps``, or once every row changes by less than ``tolerance`` times the largest
    observed absolute value. A column with no observed values stays null.
    """
    names = numeric_columns(df, key) if names is None else as_list(names)
    state_df, profiles = _initialize_estimates(df, names)
    if incomplete_indices := [
        i for i, profile in profiles.items() if profile.n_values < profile.n_rows
    ]:
        state_df = _ChainedImputer.over(
            profiles, incomplete_indices, max_sweeps, tolerance
        ).refine(state_df)
    fills = {
        profile.col_name: quoted_col(f"_x{i}") + profile.mean
        for i, profile in profiles.items()
    }
    filled_cols = {
        name: _round_to_decimals(ifnull(quoted_col(name), fill), decimals)
        for name, fill in fills.items()
    }
    return state_df.withColumns(filled_cols).select(columns(df.columns))


class IterativeImputerModel(NamedTuple):
    """Fitted column means and regressions, in fit order, for imputing new rows.

    Each regression has a ``target`` and ``weights``. Both index into a row's estimate vector: a constant 1
    for the intercept, followed by each column of ``means``, mean-centred. The number of regressions depends
    on the number of columns and sweeps, not on the row count.
    """

    means: dict[str, float]
    regressions: list[dict]

    def fills(self, decimals: int | None = None) -> Column:
        """Return a row's imputed values in the order of ``means``. Complete rows skip the regressions."""
        values = array(*map(finite_double, self.means)).cast("array<double>")
        means = constant(list(self.means.values()), "array<double>")

        def apply_regression(estimates: Column, regression: Column) -> Column:
            target = regression["target"]
            predicted = dot(regression["weights"], estimates)
            updated = transform(
                estimates, lambda x, i: when(i == target, predicted).otherwise(x)
            )
            return when(element_at(values, target).isNull(), updated).otherwise(
                estimates
            )

        def fill_missing(estimates: Column) -> Column:
            return transform(
                values, lambda value, i: ifnull(value, estimates[i + 1] + means[i])
            )

        centred = zip_with(values, means, lambda value, mean: zeroifnull(value - mean))
        regressions = constant(
            self.regressions, "array<struct<target: int, weights: array<double>>>"
        )
        initial_estimates = array_prepend(centred, 1.0).cast("array<double>")
        imputed = aggregate(
            regressions, initial_estimates, apply_regression, fill_missing
        )
        filled = when(exists(values, isnull), imputed).otherwise(values)
        return transform(filled, lambda value: _round_to_decimals(value, decimals))


def fit_iterative_imputer(
    df: DataFrame, names: ColumnNames, max_sweeps: int = 10, tolerance: float = 1e-3
) -> IterativeImputerModel:
    """Fit a model that reproduces the result of ``fill_iterative`` on ``df``.

    Complete columns also get regressions, since they may have missing values in new data. Columns with no
    observed values are excluded.
    """
    state_df, profiles = _initialize_estimates(df, as_list(names))
    if not profiles:
        return IterativeImputerModel({}, [])
    imputer = _ChainedImputer.over(profiles, list(profiles), max_sweeps, tolerance)
    imputer.refine(state_df)
    return IterativeImputerModel(
        {profile.col_name: profile.mean for profile in profiles.values()},
        imputer.regressions,
    )


def finite_double(name: str) -> Column:
    return finite_or_null(quoted_col(name).cast("double"))


def _initialize_estimates(
    df: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, dict[int, Row]]:
    """Return ``df`` with the ``_ChainedImputer`` state columns, and each non-empty column's profile by index."""
    finite_df = df.withColumns({name: finite_double(name) for name in names})
    profile_df = aggregate_per_column(finite_df, names, _profile_aggregates)
    profiles = dict(enumerate(profile_df.filter("n_values > 0").collect(), start=1))

    # Centre the estimates on the mean to keep their moments well conditioned.
    state_cols = {"_x0": lit(1.0)}
    for i, profile in profiles.items():
        value = quoted_col(profile.col_name)
        state_cols |= {
            f"_gap{i}": isnull(value),
            f"_x{i}": zeroifnull(value - profile.mean),
        }
    return finite_df.withColumns(state_cols), profiles


@dataclass(frozen=True)
class _ChainedImputer:
    """Iteratively updates ``width`` estimate columns ``_x<n>`` where ``_gap<n>`` is true. ``_x0`` is always 1."""

    width: int
    targets: list[int]
    max_sweeps: int
    settled: float
    regressions: list[dict] = field(default_factory=list)

    @classmethod
    def over(
        cls,
        profiles: dict[int, Row],
        targets: list[int],
        max_sweeps: int,
        tolerance: float,
    ) -> Self:
        sorted_targets = sorted(targets, key=lambda i: -profiles[i].n_values)
        convergence_threshold = tolerance * max(
            profile.largest for profile in profiles.values()
        )
        return cls(len(profiles) + 1, sorted_targets, max_sweeps, convergence_threshold)

    def refine(self, state_df: DataFrame) -> DataFrame:
        missing_flags = ", ".join(
            f"IF(_gap{target}, '1', '0')" for target in self.targets
        )
        pattern_df = state_df.withColumn("_pattern", expr(f"concat({missing_flags})"))
        moments_df = pattern_df.groupBy("_pattern").agg(self._moments())
        pattern_rows = collect_if_small(
            moments_df, MAX_PATTERN_MOMENTS // self.width**2
        )
        return (
            self._pass_by_pass(state_df)
            if pattern_rows is None
            else self._by_pattern(pattern_df, pattern_rows)
        )

    def _by_pattern(self, state_df: DataFrame, pattern_rows: list[Row]) -> DataFrame:
        # moments[0] is the pattern's row count. Sort the most frequent patterns first to speed up lookups.
        patterns, upper_triangles = zip(
            *sorted(pattern_rows, key=lambda row: -row.moments[0]), strict=True
        )
        initial_moments = np.array(
            [self._symmetric(upper_triangle) for upper_triangle in upper_triangles]
        )
        moments = initial_moments.copy()
        linear_maps = np.tile(np.eye(self.width), (len(patterns), 1, 1))
        for sweeps_left in reversed(range(self.max_sweeps)):
            previous_maps = linear_maps.copy()
            for i, target in enumerate(self.targets):
                is_missing = np.array([pattern[i] == "1" for pattern in patterns])
                update_matrix = np.eye(self.width)
                update_matrix[target] = self._regress(
                    moments[~is_missing].sum(axis=0), target
                )
                moments[is_missing] = (
                    update_matrix @ moments[is_missing] @ update_matrix.T
                )
                linear_maps[is_missing] = update_matrix @ linear_maps[is_missing]
            # Skip the row-level convergence check while any pattern's mean squared change is too large.
            delta = linear_maps - previous_maps
            mean_squared_change = (delta @ initial_moments * delta).sum(
                axis=(1, 2)
            ) / initial_moments[:, 0, 0]
            may_stop_early = sweeps_left and mean_squared_change.max() < np.square(
                self.settled
            )
            if may_stop_early and self._has_settled(
                self._mapped(state_df, patterns, delta)
            ):
                break
        return self._mapped(state_df, patterns, linear_maps)

    def _mapped(
        self, state_df: DataFrame, patterns: Sequence[str], linear_maps: np.ndarray
    ) -> DataFrame:
        """Multiply each row's estimates by its pattern's matrix. Estimates of observed targets are set to 0."""
        matrices = dict(zip(patterns, linear_maps.tolist(), strict=True))
        matrix = constant_lookup(
            quoted_col("_pattern"), matrices, "string", "array<array<double>>"
        )
        products = {
            f"_x{i}": expr(f"IF(_gap{i}, {self._dot(f'_matrix[{i}]')}, 0)")
            for i in self.targets
        }
        return state_df.withColumn("_matrix", matrix).withColumns(products)

    def _dot(self, weights: str) -> str:
        """Build the dot product SQL, unrolled for codegen unless that would make the generated method too large."""
        if self.width <= MAX_UNROLLED_WIDTH:
            return " + ".join(f"{weights}[{i}] * _x{i}" for i in range(self.width))
        estimates = ", ".join(f"_x{i}" for i in range(self.width))
        terms = f"zip_with({weights}, array({estimates}), (weight, estimate) -> weight * estimate)"
        return f"aggregate({terms}, 0D, (total, term) -> total + term)"

    def _pass_by_pass(self, state_df: DataFrame) -> DataFrame:
        for _ in range(self.max_sweeps):
            state_df = state_df.withColumns(
                {f"_was{target}": quoted_col(f"_x{target}") for target in self.targets}
            )
            for target in self.targets:
                [[upper_triangle]] = (
                    state_df.filter(f"NOT _gap{target}").agg(self._moments()).collect()
                )
                weights = self._regress(self._symmetric(upper_triangle), target)
                prediction = " + ".join(
                    f"{literal(weight)} * _x{i}" for i, weight in enumerate(weights)
                )
                state_df = state_df.withColumn(
                    f"_x{target}", expr(f"IF(_gap{target}, {prediction}, _x{target})")
                )
            state_df = checkpoint(state_df)
            deltas = {
                f"_x{target}": expr(f"_x{target} - _was{target}")
                for target in self.targets
            }
            if self._has_settled(state_df.withColumns(deltas)):
                break
        return state_df

    def _regress(self, moments: np.ndarray, target: int) -> np.ndarray:
        weights = _solve_least_squares(moments, target)
        self.regressions.append({"target": target, "weights": weights.tolist()})
        return weights

    def _has_settled(self, deltas_df: DataFrame) -> bool:
        """Return whether all rows have converged, given the change in each estimate in its ``_x<n>`` column."""
        l1_norm = " + ".join(f"abs(_x{target})" for target in self.targets)
        [[max_change]] = deltas_df.selectExpr(f"max({l1_norm})").collect()
        return max_change < self.settled

    def _moments(self) -> Column:
        products = (
            f"sum(_x{a} * _x{b})"
            for a, b in combinations_with_replacement(range(self.width), 2)
        )
        return expr(f"array({', '.join(products)}) AS moments")

    def _symmetric(self, upper_triangle: Sequence[float]) -> np.ndarray:
        matrix = np.zeros((self.width, self.width))
        matrix[np.triu_indices(self.width)] = upper_triangle
        return matrix + np.triu(matrix, 1).T


def _profile_aggregates(_: str, value: str) -> dict[str, str]:
    return {
        "n_values": f"count({value})",
        "n_rows": "count(*)",
        # Rounding error in the mean of a constant column would turn its missingness into a spurious signal.
        "mean": f"IF(min({value}) = max({value}), min({value}), avg({value}))",
        "largest": f"max(abs({value}))",
    }


def _solve_least_squares(moments: np.ndarray, target: int) -> np.ndarray:
    """Regress ``target`` on the other non-constant estimates. A small ridge penalty handles collinearity."""
    normalized_moments = moments / moments[0, 0]
    means = normalized_moments[0]
    covariance = normalized_moments - np.outer(means, means)
    is_predictor = covariance.diagonal() > 1e-12 * normalized_moments.diagonal()
    is_predictor[target] = False
    predictor_cov = covariance[np.ix_(is_predictor, is_predictor)]
    weights = np.zeros(len(moments))
    weights[is_predictor] = np.linalg.solve(
        predictor_cov + RIDGE * np.diag(predictor_cov.diagonal()),
        covariance[is_predictor, target],
    )
    weights[0] = means[target] - weights @ means
    return weights


def _round_to_decimals(value: Column, decimals: int | None) -> Column:
    if decimals is None:
        return value
    scale = 10.0**decimals
    return ifnull(finite_or_null(rint(value * scale) / scale), value)
