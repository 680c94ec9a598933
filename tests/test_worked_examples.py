"""Test reports and metrics on small synthetic tables against hand-computed results."""

import math
from datetime import datetime

import pytest

from tablewright.queries import cleaning, evaluation, features, profiling, quality
from tests.support import INF, NAN, assert_rows_equal, make_data_dir

VALID_ACCOUNT_DEFAULTS = dict.fromkeys(
    "account home_branch price parcel url birthday note fax".split(), "x"
) | {
    "tier": "gold",
    "savings": 1.0,
    "visits": 1,
    "credit_limit": 1.0,
    "is_active": True,
}
# Row 5 duplicates row 1. Finite checking values are 1, 1, 2, 3, 100: quartiles 1, 2, 3, IQR fences -2 and 6.
ACCOUNTS = [
    VALID_ACCOUNT_DEFAULTS | {"row_id": 1, "checking": 1.0},
    VALID_ACCOUNT_DEFAULTS
    | {"row_id": 2, "checking": 2.0, "price": "$1,200.50", "birthday": "a-b"},
    VALID_ACCOUNT_DEFAULTS | {"row_id": 3, "checking": NAN, "tier": "", "visits": -1},
    VALID_ACCOUNT_DEFAULTS
    | {"row_id": 4, "checking": 100.0, "url": "https://shop.example"},
    VALID_ACCOUNT_DEFAULTS | {"row_id": 5, "checking": 1.0},
    VALID_ACCOUNT_DEFAULTS | {"row_id": 6, "checking": 3.0, "tier": None},
]
ISSUES = [
    (5, "__ROW__", 1),
    (6, "tier", 2),
    (3, "checking", 2),
    (3, "visits", 4),
    (4, "checking", 5),
    (3, "visits", 5),
    (2, "price", 6),
    (4, "url", 8),
]
# The softmax of these logits is 1/4 for class 0 and 3/4 for class 1.
LOGITS = [0.0, math.log(3)]
LOSS_OF_0 = math.log(4)
LOSS_OF_1 = math.log(4 / 3)


def make_decision(
    decision_id: int, day: int, issue: tuple, accepted: bool | None
) -> dict:
    keys = dict(zip(("row_id", "col_name", "rule_no"), issue, strict=True))
    return keys | {
        "decision_id": decision_id,
        "decided_at": datetime(2020, 1, day),
        "accepted": accepted,
    }


def outputs() -> list[dict]:
    train_rows = [("train", 1, step, 1) for step in range(12)] + [
        ("train", 1, 0, 0),
        ("train", 1, 0, 7),
    ]
    val_rows = [
        ("validation", 1, 0, 0),
        *(("validation", 2, 0, label) for label in (1, 1, 0)),
    ]
    columns = "phase", "epoch_no", "step_no", "label_no"
    rows = [
        dict(
            zip(columns, row, strict=True), output_id=output_id, run_id=9, logits=LOGITS
        )
        for output_id, row in enumerate(train_rows + val_rows)
    ]
    return [*rows, rows[0], rows[-1]]


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory) -> str:
    decisions = [
        make_decision(1, 2, ISSUES[0], True),
        make_decision(2, 1, ISSUES[0], False),
        make_decision(3, 1, ISSUES[6], False),
        make_decision(4, 1, ISSUES[7], None),
        make_decision(5, 1, (99, "url", 8), True),
    ]
    pixels = {
        "train": [[0, 51, 255] * 1024, [255, 51, 255] * 1024, [7] * 10],
        "test": [[9] * 3072],
    }
    images = [
        {"split_name": split, "pixels": image}
        for split in pixels
        for image in pixels[split]
    ]
    table_rows = {
        "review_decisions": decisions,
        "model_outputs": outputs(),
        "labelled_images": images,
    }
    return make_data_dir(
        data_dir, tmp_path_factory.mktemp("worked"), account_rows=ACCOUNTS, **table_rows
    )


def test_loss_curve_averages_step_losses_over_complete_blocks(spark, tables):
    step0_loss = (LOSS_OF_0 + LOSS_OF_1) / 2
    assert_rows_equal(
        evaluation.loss_curve(spark, tables),
        [(9, 1, 10, 10, (step0_loss + 9 * LOSS_OF_1) / 10)],
    )


def test_cross_entropy_counts_each_valid_output_once(spark, tables):
    expected = [
        (9, 1, 13, (12 * LOSS_OF_1 + LOSS_OF_0) / 13, 1, LOSS_OF_0),
        (9, 2, 0, None, 3, (2 * LOSS_OF_1 + LOSS_OF_0) / 3),
    ]
    assert_rows_equal(evaluation.cross_entropy_by_epoch(spark, tables), expected)


def test_final_accuracy_uses_last_epoch_and_truncates_percentage(spark, tables):
    assert_rows_equal(
        evaluation.final_accuracy_by_run(spark, tables), [(9, 2, 3, 2, 2 / 3, 66)]
    )


def test_missing_rate_of_exactly_half_is_not_flagged_as_high(spark, data_dir, tmp_path):
    rows = [
        {"row_id": 1, "checking": INF, "savings": NAN, "note": ""},
        {"row_id": 2, "checking": 0.0},
    ]
    report = profiling.missing_value_report(
        spark, make_data_dir(data_dir, tmp_path, account_rows=rows)
    )
    expected = [
        ("checking", 1, 0.5, False),
        ("savings", 2, 1.0, True),
        ("note", 1, 0.5, False),
    ]
    assert_rows_equal(
        report.filter("col_name IN ('checking', 'savings', 'note')"), expected
    )


def test_missing_by_group_keeps_empty_string_key_and_drops_null_key(spark, tables):
    by_tier = profiling.missing_by_group(spark, tables).filter("col_name = 'checking'")
    assert_rows_equal(by_tier, [("gold", "checking", 4, 0), ("", "checking", 0, 1)])


def test_summary_statistics_use_only_finite_values(spark, tables):
    stddev = math.sqrt((1 + 1 + 4 + 9 + 10_000 - 107**2 / 5) / 4)
    summary = profiling.describe_numeric_columns(spark, tables).filter(
        "col_name = 'checking'"
    )
    assert_rows_equal(summary, [("checking", 5, 21.4, stddev, 1, 1, 2, 3, 100)])


def test_outlier_rows_list_their_outlier_columns(spark, tables):
    outliers = profiling.outlier_rows(spark, tables).select(
        "row_id", "checking", "outlier_columns"
    )
    assert_rows_equal(outliers, [(3, None, ["visits"]), (4, 100.0, ["checking"])])


def test_channel_stats_aggregate_complete_training_images(spark, tables):
    expected = [
        (0, 2048, 0.5, 0.5 * math.sqrt(2048 / 2047)),
        (1, 2048, 0.2, 0.0),
        (2, 2048, 1.0, 0.0),
    ]
    assert_rows_equal(features.image_channel_stats(spark, tables), expected)


def test_review_queue_is_ordered_by_rule_then_column(spark, tables):
    queue = quality.issue_review_queue(spark, tables)
    assert_rows_equal(
        queue.select(queue.columns[:5]),
        [(i, 8, *issue) for i, issue in enumerate(ISSUES, 1)],
    )


def test_review_progress_counts_latest_decision_per_issue(spark, tables):
    status_counts = {
        ("__ROW__", 1): (1, 0, 0, 0),
        ("price", 6): (0, 1, 0, 0),
        ("url", 8): (0, 0, 1, 1),
    }
    expected = [
        (*issue[1:], 1, *status_counts.get(issue[1:], (0, 0, 1, 0))) for issue in ISSUES
    ]
    assert_rows_equal(quality.review_progress(spark, tables), expected)


def test_repairs_resolve_issues_and_introduce_mixed_text_issue_in_price(spark, tables):
    # After repair, checking is 1, 2, 2, 2, 3, so both IQR fences are 2.
    expected = [
        (*issue[1:], 1, 2 if issue[1:] == ("checking", 5) else 0) for issue in ISSUES
    ]
    assert_rows_equal(
        quality.issues_before_and_after_repair(spark, tables),
        [*expected, ("price", 7, 0, 1)],
    )


def test_wrangling_writes_tidy_table_and_reports(spark, tables, folder):
    tidy = cleaning.wrangle_and_tidy_accounts(spark, tables, folder).filter(
        "account_type = 'Checking'"
    )
    expected = [
        (1, 1.0, 1, "x", "x", None),
        (2, 2.0, 1, "x", "a", "b"),
        (3, 2.0, 1, "x", "x", None),
        (4, 100.0, 1, "op.example", "x", None),
        (6, 3.0, 1, "x", "x", None),
    ]
    assert_rows_equal(
        tidy.select("row_id", "amount", "visits", "url", "birth_month", "birth_day"),
        expected,
    )

    def read_report(name: str):
        return spark.read.parquet(f"{folder}/reports/{name}")

    assert spark.read.parquet(f"{folder}/tidy").count() == 10
    assert_rows_equal(read_report("duplicates"), [(False, 5), (True, 1)])
    assert_rows_equal(
        read_report("distinct_values").filter("col_name = 'tier'").select("n_distinct"),
        [[2]],
    )
    assert_rows_equal(
        read_report("missing").filter("n_missing > 0").select("col_name"),
        [["tier"], ["checking"]],
    )
    assert_rows_equal(read_report("negatives"), [])
    assert_rows_equal(read_report("outlier_rows").select("row_id"), [[4]])
