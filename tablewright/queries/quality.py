"""Queries that detect, review and repair data quality issues in the account export."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import review
from tablewright.operators.cleaning import blank_nan
from tablewright.operators.lookups import filter_by_keys
from tablewright.operators.scanner import Scanner, with_hints
from tablewright.plans.inspection import (
    merge_decisions,
    measure_repair_effect,
    repair_table,
)
from tablewright.queries.datasets import ROW_ID, accounts, load
from tablewright.runtime import materialize
from tablewright.sources.tables import OutputFolder


def scan_issues(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    missing_threshold: float = 0.5,
    outlier_factor: float = 1.5,
) -> DataFrame:
    """Return every flagged cell and duplicate row with its cause and a suggested repair.

    The result is also written to ``issues``, with a human-readable hint for each rule.
    """
    scanner = Scanner(
        ROW_ID, missing_threshold=missing_threshold, outlier_factor=outlier_factor
    )
    issues = with_hints(scanner.scan(accounts(spark, data_dir)))
    return (
        OutputFolder.for_job(spark, "scan_issues", output)
        .write("issues", issues)
        .drop("hint")
    )


def issue_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all issues, numbered in review order and joined to their full source rows."""
    accounts_df = accounts(spark, data_dir)
    issues = materialize(Scanner(ROW_ID).scan(accounts_df).drop("sugg_num", "sugg_str"))
    return review.build_review_queue(accounts_df, issues, ROW_ID)


def repair_all_issues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply every suggested repair to the export and write the result to ``repaired``."""
    out = OutputFolder.for_job(spark, "repair_all_issues", output)
    return repair_table(
        accounts(spark, data_dir), Scanner(ROW_ID), out.root, count_issues=False
    )


def repair_reviewed_issues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge only the accepted repairs and deletions into a stored copy of the export."""
    out = OutputFolder.for_job(spark, "repair_reviewed_issues", output)
    decisions = load(spark, data_dir, "review_decisions")
    return merge_decisions(
        accounts(spark, data_dir), decisions, Scanner(ROW_ID), out.root
    )


def fetch_reviewed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrepaired source rows referenced by review decisions, once each, for auditing the decisions."""
    return filter_by_keys(
        blank_nan(accounts(spark, data_dir)),
        load(spark, data_dir, "review_decisions"),
        ROW_ID,
    )


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, refused and open issues, plus unmatched decisions, per column and rule."""
    issues = Scanner(ROW_ID).scan(accounts(spark, data_dir))
    return review.review_progress(
        issues, load(spark, data_dir, "review_decisions"), ROW_ID
    )


def issues_before_and_after_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count issues before and after applying all repairs, to show which are resolved, remain or are introduced."""
    out = OutputFolder.for_job(spark, "issues_before_and_after_repair", output)
    return measure_repair_effect(accounts(spark, data_dir), Scanner(ROW_ID), out.root)
