"""Check the physical plan properties that jobs need in order to scale to very large tables."""

import re

import pytest

from tablewright.operators import lookups
from tablewright.operators.scanner import Scanner
from tablewright.queries import (
    cleaning,
    evaluation,
    imputation,
    profiling,
    quality,
    scoring,
    text,
)
from tablewright.queries.datasets import accounts
from tablewright.runtime import checkpoint
from tests.support import assert_rows_equal, get_physical_plan, rows_of

ROW_WISE_QUERIES = [
    cleaning.blank_invalid_values,
    cleaning.drop_incomplete_rows,
    cleaning.parse_numbers_from_text,
    cleaning.split_birthday,
    imputation.fill_mean,
    imputation.fill_median_and_mode,
    imputation.fill_iterative,
    profiling.outlier_rows,
]
ORDER_DEPENDENT_QUERIES = [
    cleaning.drop_duplicate_rows,
    cleaning.melt_balances,
    imputation.fill_forward,
    imputation.fill_within_accounts,
    quality.issue_review_queue,
]


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall("ReadSchema: struct<(.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_fitted_and_row_wise_queries_avoid_shuffles_joins_and_python_udfs(
    spark, awkward_dir, query
):
    assert not re.search(
        "Exchange|Python|Join", get_physical_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize("query", ORDER_DEPENDENT_QUERIES)
def test_ordered_queries_avoid_single_partition_cross_joins_and_python_udfs(
    spark, awkward_dir, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        get_physical_plan(query(spark, awkward_dir)),
    )


def test_unused_columns_are_pruned(spark, awkward_dir):
    assert get_scanned_columns(
        get_physical_plan(cleaning.strip_url_prefix(spark, awkward_dir))
    ) == {"row_id", "url"}
    scored = scoring.classify_prompts(spark, awkward_dir)
    assert get_scanned_columns(get_physical_plan(scored)) == {
        "request_id",
        "task",
        "prompt",
    }


def test_filters_are_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(evaluation.final_accuracy_by_run(spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(phase,validation\)", plan)


def test_cell_checks_use_single_scan_without_shuffle(spark, awkward_dir):
    df = accounts(spark, awkward_dir)
    scanner = Scanner("row_id")
    plan = get_physical_plan(scanner.cell_issues(df, scanner.statistics(df)))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python", plan)


def test_filtering_predictions_does_not_evaluate_model_twice(spark, awkward_dir):
    scored = scoring.score_images(spark, awkward_dir).filter("predicted_no = 3")
    assert get_physical_plan(scored).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("query", "n_python_stages"),
    [
        (text.look_up_word_ids, 0),
        (text.decode_token_ids, 1),
        (text.batch_plan_report, 0),
    ],
)
def test_tokenization_runs_once_and_lookups_run_in_jvm(
    spark, awkward_dir, query, n_python_stages
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert plan.count("ArrowEvalPython") == n_python_stages
    assert plan.count("sentence1:string") <= n_python_stages


def test_candidate_labels_are_ranked_without_a_window(spark, awkward_dir):
    assert "Window" not in get_physical_plan(
        scoring.zero_shot_classify(spark, awkward_dir)
    )


@pytest.mark.parametrize("query", [scoring.classify_media, scoring.run_task_requests])
def test_media_payloads_are_never_shuffled_or_broadcast(
    spark, awkward_dir, monkeypatch, query
):
    plans = []

    def checkpoint_spy(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return checkpoint(df)

    monkeypatch.setattr(lookups, "checkpoint", checkpoint_spy)
    broadcast_rows = rows_of(query(spark, awkward_dir))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(query(spark, awkward_dir), broadcast_rows)
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput .*", "".join(plans))
    assert (
        exchange_inputs
        and "payload" in "".join(plans)
        and "payload" not in "".join(exchange_inputs)
    )
