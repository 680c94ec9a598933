import numpy as np
import pytest

from tablewright.operators import iterative
from tablewright.queries import imputation
from tablewright.queries.datasets import MEASUREMENT_COLUMNS
from tablewright.stages.filling import IterativeImputer
from tablewright.streaming.cleaning import CleanRows
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    read_table_rows,
    table,
)

SCHEMA = "id long, a double, b double, c double"


def to_measurement_matrix(readings: list[dict]) -> np.ndarray:
    values = np.array(
        [[reading[name] for name in MEASUREMENT_COLUMNS] for reading in readings], float
    )
    return np.where(np.isfinite(values), values, NAN)


def reference_impute(train: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Iteratively impute the new rows using least-squares regressions fitted only on the training rows."""
    values = np.vstack([train, new])
    is_missing = np.isnan(values)
    is_train = np.arange(len(values)) < len(train)
    values = np.where(is_missing, np.nanmean(train, axis=0), values)
    for _ in range(10):
        previous = values.copy()
        for target in is_missing[is_train].sum(axis=0).argsort(stable=True):
            predictors = np.column_stack(
                [np.ones(len(values)), np.delete(values, target, axis=1)]
            )
            fit_mask = is_train & ~is_missing[:, target]
            predicted = (
                predictors
                @ np.linalg.lstsq(predictors[fit_mask], values[fit_mask, target])[0]
            )
            values[:, target] = np.where(
                is_missing[:, target], predicted, values[:, target]
            )
        if np.abs(values - previous)[is_train].sum(axis=1).max() < 1e-3 * np.nanmax(
            np.abs(train)
        ):
            break
    return values[~is_train]


def test_imputes_last_week_with_regressions_fitted_on_earlier_weeks(spark, data_dir):
    readings = read_table_rows(data_dir, "series_readings")
    cutoff = max(reading["taken_at"] for reading in readings) - imputation.NEW_READINGS
    train = [reading for reading in readings if reading["taken_at"] <= cutoff]
    new = [reading for reading in readings if reading["taken_at"] > cutoff]
    imputed = (
        reference_impute(to_measurement_matrix(train), to_measurement_matrix(new))
        .round(2)
        .tolist()
    )
    missing_cols = [
        np.compress(mask, MEASUREMENT_COLUMNS).tolist()
        for mask in np.isnan(to_measurement_matrix(new))
    ]
    expected = [
        (row["reading_id"], *values, cols)
        for row, values, cols in zip(new, imputed, missing_cols, strict=True)
    ]
    assert any(missing_cols)
    assert_rows_equal(imputation.fill_new_readings(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert_rows_equal(imputation.fill_new_readings(spark, empty_dir), [])


@pytest.mark.parametrize("max_moments", [iterative.MAX_PATTERN_MOMENTS, 0])
def test_fit_transform_matches_fill_iterative_on_training_rows(
    spark, monkeypatch, max_moments
):
    monkeypatch.setattr(iterative, "MAX_PATTERN_MOMENTS", max_moments)
    rng = np.random.default_rng(0)
    values = rng.normal(size=(200, 3)) + 3 * rng.normal(size=(200, 1))
    values[rng.random(values.shape) < [0.3, 0.2, 0]] = NAN
    df = table(spark, SCHEMA, ((i, *row) for i, row in enumerate(values.tolist())))
    imputed_df = (
        IterativeImputer(numeric=["a", "b", "c"], max_sweeps=3).fit(df).transform(df)
    )
    assert_rows_equal(
        imputed_df.drop("missing_columns"),
        rows_of(iterative.fill_iterative(df, key="id", max_sweeps=3)),
    )


def test_imputes_unseen_missing_patterns_in_batch_and_streaming(spark, folder):
    train_df = table(spark, SCHEMA, [(i, i, 2 * i + 1, None) for i in range(5)])
    model = IterativeImputer(numeric=["a", "b", "c"]).fit(train_df)
    new_rows = [
        (0, 10, INF, 7),
        (1, NAN, 41, NAN),
        (2, None, None, None),
        (3, 1, 1, 1),
        (3, 1, 1, 1),
    ]
    expected = [
        (0, 10, 21, 7, ["b"]),
        (1, 20, 41, None, ["a", "c"]),
        (2, 2, 5, None, ["a", "b", "c"]),
    ]
    expected += [(3, 1, 1, 1, [])] * 2
    table(spark, SCHEMA, new_rows).write.parquet(input_dir := f"{folder}/inbox")
    imputed_df = model.transform(spark.read.parquet(input_dir))
    assert_rows_equal(imputed_df, expected, 1e-6)
    assert "Exchange" not in get_physical_plan(
        imputed_df
    ) and "Python" not in get_physical_plan(imputed_df)
    stream_df = spark.readStream.schema(SCHEMA).parquet(input_dir)
    assert_rows_equal(
        CleanRows(stream_df, f"{folder}/out", model.transform).catch_up(),
        expected,
        1e-6,
    )
