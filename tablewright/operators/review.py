"""Manual review of repairs: build a numbered issue queue and process reviewer decisions.

A decision references its issue by the ``issue_key_columns``. It has ``accepted`` (null to defer the issue),
``decided_at`` and a ``decision_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count_if, lit

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    columns,
    constant,
    data_columns,
)
from tablewright.operators.cleaning import blank_nan
from tablewright.operators.duplicates import latest_per_key
from tablewright.operators.ordering import RangeWindow

DECISION_ORDER = ("decided_at", "decision_id")


def issue_key_columns(key: ColumnNames) -> list[str]:
    """Return the composite key of an issue, given the key of its source row."""
    return [*as_list(key), "col_name", "rule_no"]


def build_review_queue(df: DataFrame, issues_df: DataFrame, key: str) -> DataFrame:
    """Number the issues from 1 by rule, column position and row key, and join each to its source row.

    ``issues_df`` is scanned several times, so pass a materialized table.
    """
    names = data_columns(df, key)
    col_no = array_position(constant(names, "array<string>"), col("col_name"))
    queue_df = issues_df.select(
        *columns(issue_key_columns(key)), "cause", col_no.alias("_col_no")
    )
    window = RangeWindow(queue_df, ["rule_no", "_col_no", key])
    numbered_df = window.with_columns(
        {"issue_no": window.position() + 1, "n_issues": window.count()}
    )
    return numbered_df.join(blank_nan(df), key).select(
        "issue_no",
        "n_issues",
        *columns(issue_key_columns(key)),
        "cause",
        *columns(names)
    )


def get_latest_decisions(decisions_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the latest decision for each issue, breaking ties by highest ``decision_id``."""
    return latest_per_key(decisions_df, issue_key_columns(key), DECISION_ORDER)


def get_accepted_issues(
    issues_df: DataFrame, decisions_df: DataFrame, key: ColumnNames
) -> DataFrame:
    """Return the issues whose latest decision accepts the suggestion."""
    return issues_df.join(
        get_latest_decisions(decisions_df, key).filter("accepted"),
        issue_key_columns(key),
        "left_semi",
    )


def review_progress(
    issues_df: DataFrame, decisions_df: DataFrame, key: ColumnNames
) -> DataFrame:
    """Count accepted, refused and open issues per column and rule, plus decisions with no matching issue."""
    issue_keys_df = issues_df.select(
        *columns(issue_key_columns(key)), lit(True).alias("is_issue")
    )
    latest_df = get_latest_decisions(
        decisions_df.select(
            *columns(issue_key_columns(key)), "accepted", *DECISION_ORDER
        ),
        key,
    )
    is_issue = col("is_issue").isNotNull()
    accepted = col("accepted")
    return (
        issue_keys_df.join(latest_df, issue_key_columns(key), "full")
        .groupBy("col_name", "rule_no")
        .agg(
            count_if(is_issue).alias("n_issues"),
            count_if(is_issue & accepted).alias("n_accepted"),
            count_if(is_issue & ~accepted).alias("n_refused"),
            count_if(is_issue & accepted.isNull()).alias("n_open"),
            count_if(~is_issue).alias("n_unmatched"),
        )
    )
