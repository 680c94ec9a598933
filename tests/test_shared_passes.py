"""Reports and imputations that share a table scan match their standalone results."""

import pytest

from tablewright.operators import ordering, profiling
from tablewright.operators.duplicates import drop_duplicates, duplicate_counts
from tablewright.operators.imputation import fill_sequences
from tablewright.operators.ordering import compute_count_and_boundaries
from tablewright.operators.outliers import fit_fences, outlier_summary
from tablewright.plans.cleaning import build_value_reports
from tablewright.queries.cleaning import wrangle_and_tidy_accounts
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    rows_of,
    table,
    make_data_dir,
    collect_task_metrics,
)

EDGE_CASE_ROWS = [
    (None, "Infinity", INF, None, -1),
    (1, "", -INF, NAN, 2),
    (1, None, NAN, INF, 2),
    (2, None, None, INF, 2),
    (3, "a", -0.0, None, 3),
    (3, "a", 0.0, None, 3),
    (4, "a", -2.5, None, 900),
    (5, None, None, None, None),
]


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def odd(spark, request):
    return table(
        spark,
        "id long, `a.text` string, x double, never_finite float, n long",
        request.param,
    )


def assert_same_rows(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual, rows_of(expected))


def test_precomputed_counts_match_standalone_distinct_missing_and_duplicate_reports(
    odd,
):
    n_rows, column_counts = profiling.compute_column_counts(odd, "id")
    n_deduplicated, _ = compute_count_and_boundaries(
        drop_duplicates(odd, "id"), "id", n_rows
    )
    assert_same_rows(
        profiling.distinct_counts(odd, "id", column_counts),
        profiling.distinct_counts(odd, "id"),
    )
    assert_same_rows(
        profiling.missing_report(odd, "id", tallies=column_counts),
        profiling.missing_report(odd, "id"),
    )
    assert_same_rows(
        duplicate_counts(odd, "id", sizes=(n_rows, n_deduplicated)),
        duplicate_counts(odd, "id"),
    )


def test_value_reports_match_standalone_negative_and_outlier_counts(odd):
    reports = build_value_reports(odd, "id")
    assert_same_rows(reports["negatives"], profiling.negative_counts(odd, "id"))
    assert_same_rows(reports["outliers"], outlier_summary(odd, fit_fences(odd, "id")))


def test_fill_with_precomputed_boundaries_matches_sampled_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 10)
    rows = [
        (i**3 - 50 if i else None, *[None if i % 40 else float(i)] * 3)
        for i in range(200)
    ]
    df = table(spark, "id long, a double, b double, c double", [*rows, rows[90]])
    methods = {"a": "forward", "b": "backward", "c": "mean"}
    n_rows, boundaries = compute_count_and_boundaries(df, "id", max_rows=1000)
    assert (
        n_rows == 201
        and len(set(boundaries)) == ordering.choose_num_ranges(spark, 201) - 1
    )
    assert_same_rows(
        fill_sequences(df, methods, "id", cuts=boundaries),
        fill_sequences(df, methods, "id"),
    )
    with pytest.raises(ValueError, match="whole table"):
        fill_sequences(df, methods, "id", "a", boundaries)


def test_wrangling_makes_at_most_ten_passes(spark, data_dir, tmp_path):
    rows = [
        {"row_id": i, "account": "a", "birthday": "1-2-3", "checking": i / 2}
        for i in range(3000)
    ]
    input_dir = make_data_dir(data_dir, tmp_path / "tables", account_rows=rows)
    metrics = collect_task_metrics(
        spark,
        lambda: wrangle_and_tidy_accounts(spark, input_dir, str(tmp_path / "out")),
    )
    assert len(rows) <= metrics.rows_read < 10.1 * len(rows)
