"""Data cleaning pipeline: optional steps that run in a fixed order, with profiling reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.columns import ColumnNames, as_list, data_columns
from tablewright.functions.delimited import Dialect
from tablewright.functions.text import NON_NUMERIC_CHAR
from tablewright.operators import cleaning, imputation, profiling, reshaping, schema
from tablewright.operators.duplicates import drop_duplicates, duplicate_counts
from tablewright.operators.iterative import fill_iterative
from tablewright.operators.ordering import head
from tablewright.operators.outliers import (
    count_outliers,
    fit_fences,
    outlier_rows,
    outlier_summary,
)
from tablewright.plans.ingestion import ingest_files
from tablewright.runtime import run_concurrently, materialize, create_small_dataframe
from tablewright.sources.csv_files import write_csv
from tablewright.sources.delimited import RECORD_KEY
from tablewright.sources.tables import OutputFolder

MISSING_STRATEGIES = {
    "keep": lambda df, key, cols: df,
    "drop": lambda df, key, cols: cleaning.drop_missing(df, cols),
    "mean": lambda df, key, cols: imputation.fill_mean(df, cols, key),
    "iterative": lambda df, key, cols: fill_iterative(df, cols, key),
    "forward": lambda df, key, cols: materialize(
        imputation.fill_forward(df, key, cols)
    ),
    "backward": lambda df, key, cols: materialize(
        imputation.fill_backward(df, key, cols)
    ),
}


@dataclass(frozen=True)
class CleaningSteps:
    """Cleaning configuration. Steps run in field order; infinite values are set to null before imputation.

    ``parse_numeric`` lists columns to convert to numbers after removing all matches of ``strip_pattern``.
    ``extract_number`` lists columns, or maps each to an output column name (default ``<column>_num``).
    ``missing`` is one of the ``MISSING_STRATEGIES`` and applies to ``missing_in``, or by default to all
    supported columns. ``strip_prefix`` maps a column to the characters to strip. ``melt`` lists the columns to
    unpivot into ``variable`` and ``value``, and ``melt_ids`` the ID columns to keep with the key; if only one
    is given, the other defaults to all remaining columns. ``split`` maps a column to a delimiter or to
    fixed-width split positions. Splitting on a delimiter yields at least ``min_parts`` columns.
    """

    drop_duplicates: bool = False
    standardize_names: bool = False
    rename: Mapping[str, str] = field(default_factory=dict)
    parse_numeric: Sequence[str] = ()
    strip_pattern: str = NON_NUMERIC_CHAR
    extract_number: Sequence[str] | Mapping[str, str | None] = ()
    missing: str = "keep"
    missing_in: Sequence[str] | None = None
    report_outliers: bool = False
    strip_prefix: Mapping[str, str] = field(default_factory=dict)
    melt: Sequence[str] = ()
    melt_ids: Sequence[str] | None = None
    split: Mapping[str, str | Sequence[int]] = field(default_factory=dict)
    min_parts: int = 1

    def __post_init__(self):
        if self.missing not in MISSING_STRATEGIES:
            raise ValueError(
                f"missing must be one of {list(MISSING_STRATEGIES)}, not {self.missing!r}."
            )

    @property
    def melts(self) -> bool:
        return bool(self.melt) or self.melt_ids is not None


class CleaningResult(NamedTuple):
    table: DataFrame
    reports: dict[str, DataFrame]


def clean(df: DataFrame, key: ColumnNames, steps: CleaningSteps) -> CleaningResult:
    """Apply the cleaning steps to a table. ``key`` uniquely identifies and orders the rows.

    Reports are evaluated lazily, except for the outlier fences and counts required by ``report_outliers``.
    """
    key = as_list(key)
    cleaned_df = materialize(_clean_values(df, key, steps))
    reports = {
        "overview_before": profiling.overview(df, key),
        "first_rows_before": head(df, key),
        "duplicates": duplicate_counts(
            df, key, cleaned_df if steps.drop_duplicates else None
        ),
        "missing": profiling.missing_report(cleaned_df, key),
    }
    imputed_df = MISSING_STRATEGIES[steps.missing](cleaned_df, key, steps.missing_in)
    reports |= build_value_reports(imputed_df, key, steps.report_outliers)
    reshaped_df = _reshape_table(imputed_df, key, steps)
    reports["overview_after"] = profiling.overview(reshaped_df, key)
    reports["first_rows_after"] = head(
        reshaped_df, ["variable", *key] if steps.melts else key
    )
    return CleaningResult(reshaped_df, reports)


def build_value_reports(
    df: DataFrame, key: ColumnNames, with_outliers: bool = True
) -> dict[str, DataFrame]:
    """Report negative value counts and, optionally, a per-column outlier summary and the rows with outliers."""
    if not with_outliers:
        return {"negatives": profiling.negative_counts(df, key)}
    fences = fit_fences(df, key)
    counts_df = count_outliers(df, fences, also=profiling.negative_measures)
    counts_df = create_small_dataframe(
        df.sparkSession, counts_df.collect(), counts_df.schema
    ).coalesce(1)
    return {
        "negatives": profiling.negative_counts(df, key, counts_df),
        "outliers": outlier_summary(df, fences, counts_df),
        "outlier_rows": outlier_rows(df, fences),
    }


def _clean_values(df: DataFrame, key: list[str], steps: CleaningSteps) -> DataFrame:
    if steps.drop_duplicates:
        df = drop_duplicates(df, key)
    if steps.standardize_names:
        df = schema.rename(
            df,
            {
                name: schema.normalize_column_name(name)
                for name in data_columns(df, key)
            },
        )
    df = schema.rename(df, steps.rename)
    for name in steps.parse_numeric:
        df = cleaning.parse_numeric(df, name, strip=steps.strip_pattern)
    output_names = (
        steps.extract_number if isinstance(steps.extract_number, Mapping) else {}
    )
    for name in steps.extract_number:
        df = cleaning.extract_number(df, name, output_names.get(name))
    return cleaning.blank_non_finite(df)


def _reshape_table(df: DataFrame, key: list[str], steps: CleaningSteps) -> DataFrame:
    for name, prefix in steps.strip_prefix.items():
        df = cleaning.strip_prefix(df, name, prefix)
    if steps.melts:
        id_cols = (
            data_columns(df, steps.melt)
            if steps.melt_ids is None
            else [*key, *steps.melt_ids]
        )
        df = reshaping.melt(df, list(dict.fromkeys(id_cols)), steps.melt or None)
    for name, split_spec in steps.split.items():
        if isinstance(split_spec, str):
            df = reshaping.split_delimited(
                df, name, split_spec, min_parts=steps.min_parts
            )
        else:
            df = reshaping.split_fixed(df, name, split_spec)
    return df


def clean_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    steps: CleaningSteps,
    input_schema: StructType | str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Clean the delimited files under ``input_path`` as one table, inferring ``input_schema`` if omitted.

    Writes ``records`` with its quarantine, ``reports`` and the ``cleaned`` CSV directory, and returns the
    cleaned table.
    """
    output_folder = OutputFolder.claim(spark, output_path)
    records_df = ingest_files(
        spark, input_path, output_path, input_schema, dialect
    ).accepted
    cleaned_df, reports = clean(records_df, RECORD_KEY, steps)
    run_concurrently(
        spark,
        lambda: write_csv(
            cleaned_df, output_folder.path("cleaned"), RECORD_KEY, mode="overwrite"
        ),
        lambda: output_folder.write_reports(reports),
    )
    return cleaned_df
