"""Cleaning and reshaping jobs for the account export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions import text
from tablewright.operators import cleaning, profiling, reshaping, schema
from tablewright.operators.duplicates import (
    deduplicate_and_renumber,
    drop_duplicates,
    duplicate_counts,
)
from tablewright.operators.imputation import fill_sequences
from tablewright.operators.ordering import compute_count_and_boundaries
from tablewright.plans.cleaning import build_value_reports
from tablewright.queries.datasets import (
    BALANCE_LABELS,
    BIRTHDAY_PARTS,
    ROW_ID,
    URL_PREFIX,
    accounts,
    load,
)
from tablewright.runtime import run_concurrently, materialize
from tablewright.sources.tables import OutputFolder

VALID_VISITS = (0, 1000)
VALID_TIERS = ("basic", "plus", "premium", "student")
ACCOUNT_FILLS = {
    "checking": "forward",
    "savings": "backward",
    "credit_limit": "mean",
    "visits": "min",
}


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows, keeping the first occurrence, and renumber them in their original order."""
    accounts_df = accounts(spark, data_dir)
    deduplicated_df = deduplicate_and_renumber(accounts_df, ROW_ID, "new_row_no")
    return deduplicated_df.select(
        ROW_ID, "new_row_no", *accounts_df.drop(ROW_ID).columns
    )


def first_row_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by ``account``, keeping all columns of each account's first row."""
    return drop_duplicates(accounts(spark, data_dir), ROW_ID, subset="account")


def blank_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set non-finite values, out-of-range visit counts and invalid tiers to null without dropping rows."""
    return (
        cleaning.blank_non_finite(accounts(spark, data_dir))
        .transform(cleaning.keep_where, "visits", col("visits").between(*VALID_VISITS))
        .transform(cleaning.keep_where, "tier", col("tier").isin(*VALID_TIERS))
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings that contain a null, NaN or infinite value."""
    return cleaning.drop_missing(
        cleaning.blank_non_finite(load(spark, data_dir, "series_readings"))
    )


def drop_rows_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing the account or either balance. Other columns may be null."""
    return cleaning.drop_missing(
        cleaning.blank_non_finite(accounts(spark, data_dir)),
        ["account", *BALANCE_LABELS],
    )


def rename_and_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the mislabelled balances, rename ``visits``, drop ``credit_limit`` and select numeric columns."""
    rename_map = {
        "checking": "savings",
        "savings": "checking",
        "visits": "visit_count",
        "pager": "phone",
    }
    return (
        schema.rename(cleaning.blank_nan(accounts(spark, data_dir)), rename_map)
        .transform(schema.project, drop="credit_limit")
        .transform(schema.select_kinds, "numeric", ROW_ID)
    )


def parse_numbers_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``price`` leniently and extract the first integer from ``parcel``. Bad values never fail the job."""
    parsed_df = cleaning.parse_numeric(accounts(spark, data_dir), "price", "price_num")
    return cleaning.extract_number(parsed_df, "parcel").select(
        ROW_ID, "price_num", "parcel_num"
    )


def parse_currency_strict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fail_on_invalid: bool = False,
) -> DataFrame:
    """Parse dollar prices. Invalid ones are quarantined with their raw text, or raise if ``fail_on_invalid``."""
    output_folder = OutputFolder.for_job(spark, "parse_currency_strict", output)
    prices_df = accounts(spark, data_dir).select(ROW_ID, "price")
    parsed_df = cleaning.parse_currency(prices_df, "price", fail_on_invalid)
    return (
        output_folder.write_screened("amounts", parsed_df, col("status") != "invalid")
        .all_rows()
        .drop("price")
    )


def strip_url_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip ``https://`` as a character set and as a literal prefix, to show where the former removes too much."""
    stripped_cols = [
        text.strip_prefix(col("url"), URL_PREFIX, mode).alias(f"url_by_{mode}")
        for mode in ("chars", "literal")
    ]
    return accounts(spark, data_dir).select(ROW_ID, *stripped_cols)


def split_birthday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``birthday`` both on hyphens (MM-DD-YYYY) and at fixed positions (MMDDYYYY)."""
    return (
        reshaping.split_to_list(accounts(spark, data_dir), "birthday")
        .transform(reshaping.split_fixed, "birthday", [2, 4], BIRTHDAY_PARTS)
        .select(ROW_ID, "parts", *BIRTHDAY_PARTS)
    )


def melt_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per balance, numbering all checking rows before the savings rows."""
    wide_df = cleaning.blank_nan(accounts(spark, data_dir))
    id_cols = [ROW_ID, "account"]
    long_df = reshaping.melt_numbered(
        wide_df, id_cols, ROW_ID, BALANCE_LABELS, "account_type", "amount", "new_row_no"
    )
    return long_df.select(ROW_ID, "account_type", "account", "amount", "new_row_no")


def wrangle_and_tidy_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate, parse, clean, impute and reshape the export, then write it to the ``tidy`` table.

    Reports duplicates, distinct values and missing values in the input, and negatives and outliers after imputation.
    """
    output_folder = OutputFolder.for_job(spark, "wrangle_and_tidy_accounts", output)
    raw_df = accounts(spark, data_dir)
    parsed_df, (n_rows, column_counts) = run_concurrently(
        spark,
        lambda: materialize(_parse_accounts(raw_df)),
        lambda: profiling.compute_column_counts(raw_df, ROW_ID),
    )
    n_unique_rows, boundaries = compute_count_and_boundaries(
        parsed_df, ROW_ID, max_rows=n_rows
    )
    profile_reports = {
        "distinct_values": profiling.distinct_counts(raw_df, ROW_ID, column_counts),
        "missing": profiling.missing_report(raw_df, ROW_ID, tallies=column_counts),
        "duplicates": duplicate_counts(raw_df, ROW_ID, sizes=(n_rows, n_unique_rows)),
    }
    valid_df = cleaning.drop_missing(parsed_df, ["account", "birthday"])
    imputed_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            fill_sequences(valid_df, ACCOUNT_FILLS, ROW_ID, cuts=boundaries)
        ),
        lambda: output_folder.write_reports(profile_reports),
    )
    tidy_df, _ = run_concurrently(
        spark,
        lambda: output_folder.write("tidy", _reshape_accounts(imputed_df)),
        lambda: output_folder.write_reports(build_value_reports(imputed_df, ROW_ID)),
    )
    return tidy_df


def _parse_accounts(raw_df: DataFrame) -> DataFrame:
    return (
        drop_duplicates(raw_df, ROW_ID)
        .transform(cleaning.extract_number, "parcel", out="parcel")
        .transform(cleaning.blank_non_finite)
        .transform(cleaning.keep_where, "visits", col("visits") >= 0)
        .select(ROW_ID, "account", *ACCOUNT_FILLS, "parcel", "url", "birthday")
    )


def _reshape_accounts(filled: DataFrame) -> DataFrame:
    detail_cols = ["visits", "credit_limit", "parcel", "url", *BIRTHDAY_PARTS]
    return (
        cleaning.strip_prefix(filled, "url", URL_PREFIX)
        .transform(reshaping.split_delimited, "birthday", into=BIRTHDAY_PARTS)
        .transform(
            reshaping.melt,
            [ROW_ID, "account", *detail_cols],
            BALANCE_LABELS,
            "account_type",
            "amount",
        )
        .select(ROW_ID, "account", "account_type", "amount", *detail_cols)
    )
