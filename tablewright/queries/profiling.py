"""Data profiling queries for the account export."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import duplicates, outliers, profiling
from tablewright.operators.cleaning import blank_nan
from tablewright.operators.ordering import head
from tablewright.queries.datasets import ROW_ID, accounts

RANK_ERROR = 0.001


def preview_first_rows(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Return the first ``n_rows`` rows by row ID, regardless of how the export is partitioned."""
    return head(blank_nan(accounts(spark, data_dir)), ROW_ID, n_rows)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row and column counts, plus each column's type and exact distinct count."""
    return profiling.distinct_counts(accounts(spark, data_dir), ROW_ID)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, for use when exact counts are too expensive."""
    return profiling.approx_distinct_counts(accounts(spark, data_dir), ROW_ID)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first occurrences and duplicate rows."""
    return duplicates.duplicate_counts(accounts(spark, data_dir), ROW_ID)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and flag columns that are more than 50% missing."""
    return profiling.missing_report(accounts(spark, data_dir), ROW_ID)


def missing_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and missing values per tier and column."""
    return profiling.missing_crosstab(accounts(spark, data_dir), "tier", ROW_ID)


def negative_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of negative values in each numeric column that has any."""
    return profiling.negative_counts(accounts(spark, data_dir), ROW_ID)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.describe(accounts(spark, data_dir), ROW_ID)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, IQR fences and outlier counts for the columns that have outliers."""
    accounts_df = accounts(spark, data_dir)
    return outliers.outlier_summary(
        accounts_df, outliers.fit_fences(accounts_df, ROW_ID)
    )


def approx_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles (within ``RANK_ERROR``), their IQR fences and exact counts outside the fences."""
    accounts_df = accounts(spark, data_dir)
    return outliers.count_outliers(
        accounts_df, outliers.fit_fences(accounts_df, ROW_ID, rank_error=RANK_ERROR)
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an outlier in any numeric column, along with the names of those columns."""
    accounts_df = accounts(spark, data_dir)
    return outliers.outlier_rows(accounts_df, outliers.fit_fences(accounts_df, ROW_ID))
