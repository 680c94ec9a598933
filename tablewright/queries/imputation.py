"""Missing-value imputation jobs for the account export and the station readings."""

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tablewright.operators import imputation, iterative
from tablewright.operators.cleaning import blank_non_finite
from tablewright.operators.schema import select_kinds
from tablewright.queries.datasets import MEASUREMENT_COLUMNS, ROW_ID, accounts, load
from tablewright.sources.tables import OutputFolder
from tablewright.stages.base import load_pipeline, save_pipeline
from tablewright.stages.filling import IterativeImputer

NEW_READINGS = timedelta(days=7)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns and impute null and non-finite values with the mean of the finite ones."""
    numeric_df = select_kinds(accounts(spark, data_dir), "numeric", ROW_ID)
    return imputation.fill_mean(blank_non_finite(numeric_df), key=ROW_ID)


def fill_median_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the exact median and other columns with the mode. Infinities are preserved."""
    return imputation.fill_median_and_mode(accounts(spark, data_dir), ROW_ID)


def fill_baseline_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute balances with a global baseline and the other numeric columns with their global worst-case value.

    Uses the first row's ``checking``, the mean ``savings``, the minimum ``visits`` and the maximum ``credit_limit``.
    """
    return (
        blank_non_finite(select_kinds(accounts(spark, data_dir), "numeric", ROW_ID))
        .transform(imputation.fill_baseline, "checking", "first", order_by=ROW_ID)
        .transform(imputation.fill_baseline, "savings", "mean")
        .transform(imputation.fill_worst, "visits", "min")
        .transform(imputation.fill_worst, "credit_limit", "max")
    )


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null and non-finite values in each column across the whole export."""
    return imputation.fill_forward(blank_non_finite(accounts(spark, data_dir)), ROW_ID)


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill null and non-finite values in each column across the whole export."""
    return imputation.fill_backward(blank_non_finite(accounts(spark, data_dir)), ROW_ID)


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute within each station's series by forward fill, backward fill, mean or minimum, depending on the column."""
    fill_methods = {
        "temperature": "forward",
        "humidity": "backward",
        "wind": "mean",
        "ozone": "min",
    }
    readings_df = blank_non_finite(load(spark, data_dir, "series_readings"))
    imputed_df = imputation.fill_sequences(
        readings_df, fill_methods, ["taken_at", "reading_id"], "series_id"
    )
    return imputed_df.drop("taken_at")


def fill_within_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute within each account by forward fill, backward fill, first row or maximum, depending on the column."""
    fill_methods = {
        "checking": "forward",
        "savings": "backward",
        "visits": "first",
        "credit_limit": "max",
    }
    accounts_df = blank_non_finite(
        accounts(spark, data_dir).select(ROW_ID, "account", *fill_methods)
    )
    return imputation.fill_sequences(accounts_df, fill_methods, ROW_ID, "account")


def fill_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing measurement from the other three, fitting on all stations and rounding to two decimals."""
    df = blank_non_finite(load(spark, data_dir, "series_readings"))
    n_missing = sum(
        isnull(col_name).cast("int") for col_name in MEASUREMENT_COLUMNS
    ).alias("n_missing")
    return iterative.fill_iterative(
        df.select("reading_id", n_missing, *MEASUREMENT_COLUMNS),
        MEASUREMENT_COLUMNS,
        decimals=2,
    )


def fill_new_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an iterative imputer on all but the last seven days, then impute those days' readings.

    Imputation uses only the saved ``model``. ``missing_columns`` lists the columns that were missing in each row.
    """
    model_path = OutputFolder.for_job(spark, "fill_new_readings", output).path("model")
    readings_df = load(spark, data_dir, "series_readings")
    is_new = (
        col("taken_at") > readings_df.agg(F.max("taken_at") - NEW_READINGS).scalar()
    )
    imputer = IterativeImputer(numeric=MEASUREMENT_COLUMNS, decimals=2)
    save_pipeline(
        spark, Pipeline(stages=[imputer]).fit(readings_df.filter(~is_new)), model_path
    )
    return load_pipeline(spark, model_path).transform(
        readings_df.filter(is_new).select("reading_id", *MEASUREMENT_COLUMNS)
    )
