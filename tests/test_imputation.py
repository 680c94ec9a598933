import numpy as np
import pytest

from tablewright.operators import imputation, iterative
from tests import plain
from tests.support import INF, NAN, assert_rows_equal, table, values


def numbers(spark, *x_values):
    return table(spark, "id long, x double", enumerate(x_values))


def test_forward_fill_keeps_leading_nulls_and_backward_fill_keeps_trailing_nulls(spark):
    df = numbers(spark, None, 1.0, NAN, 3.0, None)
    assert values(imputation.fill_forward(df, "id"), "x") == [None, 1, 1, 3, 3]
    assert values(imputation.fill_backward(df, "id"), "x") == [1, 1, 3, 3, None]


def test_imputes_nulls_with_baseline_and_worst_values(spark):
    df = numbers(spark, 2.0, None, 1.0, 6.0)
    filled_dfs = [
        imputation.fill_baseline(df, "x"),
        imputation.fill_baseline(df, "x", "first", order_by="id"),
        imputation.fill_worst(df, "x"),
        imputation.fill_worst(df, "x", "max"),
    ]
    assert [values(filled_df, "x")[1] for filled_df in filled_dfs] == [3, 2, 1, 6]


def test_median_of_opposite_infinities_leaves_nulls_unfilled(spark):
    assert values(
        imputation.fill_median(numbers(spark, -INF, INF, None), "x"), "x"
    ) == [-INF, INF, None]


def test_mode_breaks_ties_by_lowest_value(spark):
    rows = [(10.0, "b", True, None), (2.0, "B", False, None), (None, None, None, None)]
    df = table(spark, "x double, word string, flag boolean, unused string", rows)
    assert_rows_equal(
        imputation.fill_mode(df, df.columns),
        [(10.0, "b", True, "UNK"), *[(2.0, "B", False, "UNK")] * 2],
    )


def test_unknown_fill_method_raises(spark):
    with pytest.raises(ValueError, match="sideways"):
        imputation.fill_sequences(numbers(spark), {"x": "sideways"}, "id")


@pytest.mark.parametrize(
    "max_moments",
    [iterative.MAX_PATTERN_MOMENTS, 0],
    ids=["by pattern", "pass by pass"],
)
@pytest.mark.parametrize("offset", [0, 300], ids=["many sweeps", "early stop"])
def test_iterative_imputation_matches_reference(
    spark, monkeypatch, max_moments, offset
):
    monkeypatch.setattr(iterative, "MAX_PATTERN_MOMENTS", max_moments)
    rng = np.random.default_rng(0)
    matrix = np.column_stack(
        [
            offset + rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)),
            np.full((200, 2), 0.1),
        ]
    )
    matrix[rng.random(matrix.shape) < [0.3, 0.1, 0.2, 0.1, 1.0]] = np.nan
    df = table(
        spark,
        "id long, a double, b double, c double, constant double, empty double",
        [(i, *row) for i, row in enumerate(matrix)],
    )
    expected = [
        (i, *map(plain.finite, row))
        for i, row in enumerate(plain.impute_iteratively(matrix, 4).tolist())
    ]
    assert_rows_equal(
        iterative.fill_iterative(df, key="id", max_sweeps=4), expected, 1e-6
    )


def test_iterative_imputation_handles_many_columns(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 1)) + rng.normal(size=(300, 12))
    matrix[rng.random(matrix.shape) < 0.05] = np.nan
    schema = ", ".join(["id long", *(f"x{i} double" for i in range(12))])
    df = table(spark, schema, [(i, *row) for i, row in enumerate(matrix)])
    expected = [
        (i, *row) for i, row in enumerate(plain.impute_iteratively(matrix).tolist())
    ]
    assert_rows_equal(iterative.fill_iterative(df, key="id"), expected, 1e-6)


def test_mean_of_large_values_does_not_overflow(spark):
    df = table(spark, "id long, x double", enumerate([1.5e308, 1.5e308, None]))
    assert values(imputation.fill_mean(df, "x"), "x") == [1.5e308] * 3


def test_mode_tie_break_compares_long_strings_in_full(spark):
    long_strings = ["x" * 200 + suffix for suffix in "edcba"]
    rows = [(0, None, None), *((1, text, "y") for text in long_strings)]
    df = table(spark, "id long, a string, b string", rows)
    assert_rows_equal(
        imputation.fill_mode(df, key="id").filter("id = 0"),
        [(0, long_strings[-1], "y")],
    )
