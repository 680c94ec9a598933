import random

import pytest

from tablewright.operators import quantiles
from tablewright.operators.quantiles import exact_quantiles, quantiles_by_group
from tests import plain
from tests.support import INF, NAN, assert_rows_equal, table

PROBABILITIES = (0.0, 0.25, 0.5, 0.9, 1.0)
RNG = random.Random(0)
COLUMNS = {
    "spread": [RNG.gauss(0, 100) for _ in range(2000)],
    "crowded": [1.7e9 + RNG.random() ** 20 for _ in range(2000)],
    "neighbours": [1 + step * 2.0**-52 for step in range(1999)] + [1.001],
    "dominated": [7.0] * 1500 + [RNG.uniform(6.99, 7.01) for _ in range(499)],
    "extremes": [-1.7e308, -1e300, 5e-324, 1e-323, -0.0, 0.0, 1e300, 1.7e308],
    "infinite": [-INF, 1.0, INF, INF, NAN],
    "opposite": [-INF, INF],
    "single": [3.0],
    "nothing": [NAN],
}


def expected_quantiles(name: str) -> tuple[int, list]:
    non_nan_values = [value for value in COLUMNS[name] if value == value]
    return len(non_nan_values), [
        plain.quantile(non_nan_values, probability) for probability in PROBABILITIES
    ]


@pytest.mark.parametrize("sorted_together", [1_000_000, 3])
def test_quantiles_are_exact_regardless_of_bin_refinement_passes(
    spark, monkeypatch, sorted_together
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_SORTED_TOGETHER", sorted_together)
    rows = zip(
        *(column + [None] * (2000 - len(column)) for column in COLUMNS.values()),
        strict=True,
    )
    df = table(spark, ", ".join(f"{name} double" for name in COLUMNS), rows)
    for name, actual in exact_quantiles(df, list(COLUMNS), PROBABILITIES).items():
        n_values, expected = expected_quantiles(name)
        assert actual.n_values == n_values
        assert list(actual.values) == [
            value and pytest.approx(value, rel=1e-15, abs=1e-320) for value in expected
        ]


def test_quantiles_by_group_are_exact(spark):
    groups = {None if name == "single" else name: name for name in COLUMNS}
    df = table(
        spark,
        "n string, total double",
        [(group, value) for group, name in groups.items() for value in COLUMNS[name]],
    )
    expected = [
        (group, "total", *expected_quantiles(name))
        for group, name in groups.items()
        if name != "nothing"
    ]
    assert_rows_equal(
        quantiles_by_group(df, ["total"], "n", PROBABILITIES), expected, 1e-15
    )


def test_integer_quantiles_are_interpolated(spark):
    df = table(spark, "n int", [[1], [2], [3], [10]])
    assert exact_quantiles(df, ["n"])["n"].values == (1.75, 2.5, 4.75)
    assert exact_quantiles(df, []) == {}
