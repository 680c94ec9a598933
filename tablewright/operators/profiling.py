"""Profiling reports with one row per column. Columns are profiled in shared passes; ``key`` columns are excluded."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, inline_outer, lit, when

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    quoted_col,
    column_kinds,
    columns,
    data_columns,
    literal,
    numeric_columns,
    quoted,
    struct_of,
)
from tablewright.operators.cleaning import blank_nan, blank_non_finite
from tablewright.operators.frequencies import frequency_profile
from tablewright.operators.quantiles import exact_quantiles
from tablewright.runtime import create_small_dataframe

# 2**15 registers give a standard error of about 0.6%.
SKETCH_PRECISION = 15
COLUMN_COUNTS_SCHEMA = "col_name string, n_rows long, n_distinct long, n_missing long"

AggregateBuilder = Callable[[str, str], dict[str, str]]


def aggregate_per_column(
    df: DataFrame,
    names: Sequence[str],
    build_aggregates: AggregateBuilder,
    by: ColumnNames = (),
) -> DataFrame:
    """Aggregate the named columns in one pass, then unpivot the results to one row per column.

    ``build_aggregates`` takes a column's name and SQL expression, and returns SQL aggregates keyed by output name.
    """

    def build_struct_sql(name: str, value: str) -> str:
        return struct_of({"col_name": literal(name), **build_aggregates(name, value)})

    # With no columns, use a placeholder so that the empty report still has a schema.
    structs = [build_struct_sql(name, quoted(name)) for name in names] or [
        build_struct_sql("", literal(None))
    ]
    group_cols = columns(as_list(by))
    aggregated_df = df.groupBy(*group_cols).agg(
        expr(f"array({', '.join(structs)}) AS _entries")
    )
    report_df = aggregated_df.select(*group_cols, inline_outer("_entries"))
    return report_df if names else report_df.limit(0)


def overview(df: DataFrame, key: ColumnNames = ()) -> DataFrame:
    """Return each column's position and kind, along with the table's row and column counts."""
    return aggregate_per_column(
        df, data_columns(df, key), _overview_aggregates(df, key, n_rows="count(*)")
    )


def compute_column_counts(
    df: DataFrame, key: ColumnNames = ()
) -> tuple[int, DataFrame]:
    """Compute the row count and the per-column counts for ``distinct_counts`` and ``missing_report`` in one pass."""
    kinds = column_kinds(df, key)
    # Infinity counts as both a distinct value and a missing value, so track it in separate flag columns.
    inf_flags = {
        name: f"_infinite_{name}" for name, kind in kinds.items() if kind == "float"
    }
    flagged_df = df.withColumns(
        {
            inf_flags[name]: when(F.abs(quoted_col(name)) == math.inf, True)
            for name in inf_flags
        }
    )
    profile = (
        frequency_profile(flagged_df, [*kinds, *inf_flags.values()])
        .drop("mode")
        .collect()
    )
    n_values = {row.col_name: row.n_values for row in profile}
    tallies = [
        (
            name,
            n_rows,
            n_distinct,
            n_rows - n_present + n_values.get(inf_flags.get(name), 0),
        )
        for name, n_rows, n_present, n_distinct in profile
        if name in kinds
    ]
    return profile[0].n_rows if profile else 0, create_small_dataframe(
        df.sparkSession, tallies, COLUMN_COUNTS_SCHEMA
    ).coalesce(1)


def distinct_counts(
    df: DataFrame, key: ColumnNames = (), tallies: DataFrame | None = None
) -> DataFrame:
    """Return the ``overview`` with each column's exact distinct count, excluding null and NaN.

    Pass the DataFrame from ``compute_column_counts`` as ``tallies`` to avoid rescanning the table.
    """
    names = data_columns(df, key)
    build_overview = _overview_aggregates(df, key, n_rows="coalesce(max(n_rows), 0)")

    def build_aggregates(name: str, value: str) -> dict[str, str]:
        return {
            **build_overview(name, value),
            "n_distinct": _column_count_sql("n_distinct", name),
        }

    return aggregate_per_column(
        frequency_profile(df, names) if tallies is None else tallies,
        names,
        build_aggregates,
    )


def _column_count_sql(count_col: str, name: str) -> str:
    """Return SQL that looks up a column's count in a per-column report, or 0 if the column has no row."""
    return f"coalesce(max({count_col}) FILTER (WHERE col_name = {literal(name)}), 0)"


def _overview_aggregates(
    df: DataFrame, key: ColumnNames, n_rows: str
) -> AggregateBuilder:
    kinds = column_kinds(df, key)
    positions = {name: position for position, name in enumerate(kinds)}
    return lambda name, _: {
        "col_no": str(positions.get(name, 0)),
        "col_type": literal(kinds.get(name, "")),
        "n_rows": n_rows,
        "n_cols": str(len(kinds)),
    }


def approx_distinct_counts(df: DataFrame, key: ColumnNames = ()) -> DataFrame:
    """Estimate distinct counts with HyperLogLog sketches to avoid shuffling the values."""

    def build_aggregates(_: str, value: str) -> dict[str, str]:
        # Hash values first: the sketch does not support doubles or booleans, and it skips empty strings.
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {SKETCH_PRECISION})"
        return {
            "n_values": f"count({value})",
            "approx_distinct": f"hll_sketch_estimate({sketch})",
        }

    return aggregate_per_column(blank_nan(df), data_columns(df, key), build_aggregates)


def missing_report(
    df: DataFrame,
    key: ColumnNames = (),
    threshold: float = 0.5,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Count null, NaN and infinite values, and flag columns whose missing rate is strictly above the threshold.

    Pass the DataFrame from ``compute_column_counts`` as ``tallies`` to avoid rescanning the table.
    """

    def build_aggregates(name: str, value: str) -> dict[str, str]:
        if tallies is None:
            n_rows = "count(*)"
            n_missing = f"count(*) - count({value})"
        else:
            n_rows = "max(n_rows)"
            n_missing = _column_count_sql("n_missing", name)
        return {
            "n_missing": n_missing,
            "missing_rate": f"try_divide({n_missing}, {n_rows})",
        }

    report_df = aggregate_per_column(
        blank_non_finite(df) if tallies is None else tallies,
        data_columns(df, key),
        build_aggregates,
    )
    return report_df.withColumn(
        "is_high", coalesce(quoted_col("missing_rate") > threshold, lit(False))
    )


def missing_crosstab(df: DataFrame, by: str, key: ColumnNames = ()) -> DataFrame:
    """Count present and missing values per value of ``by``, to show whether missingness is random or depends on it."""
    return aggregate_per_column(
        blank_non_finite(df).filter(quoted_col(by).isNotNull()),
        data_columns(df, [*as_list(key), by]),
        lambda _, value: {
            "n_present": f"count({value})",
            "n_missing": f"count(*) - count({value})",
        },
        by,
    )


def negative_measures(_: str, value: str) -> dict[str, str]:
    return {"n_negative": f"count_if({value} < 0)"}


def negative_counts(
    df: DataFrame, key: ColumnNames = (), counts_df: DataFrame | None = None
) -> DataFrame:
    """Count finite negative values, for the numeric columns that have any.

    To avoid rescanning the table, pass ``counts_df`` from an earlier aggregation that included ``negative_measures``.
    """
    if counts_df is None:
        counts_df = aggregate_per_column(
            blank_non_finite(df), numeric_columns(df, key), negative_measures
        )
    return counts_df.select("col_name", "n_negative").filter("n_negative > 0")


def describe(df: DataFrame, key: ColumnNames = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of finite numeric values."""
    finite_df = blank_non_finite(df)
    names = numeric_columns(df, key)
    quartiles = {
        name: result.values
        for name, result in exact_quantiles(finite_df, names).items()
    }

    def build_aggregates(name: str, value: str) -> dict[str, str]:
        q1, median, q3 = map(literal, quartiles.get(name, [None] * 3))
        return {
            "n_values": f"count({value})",
            "mean": f"avg(double({value}))",
            "std": f"stddev_samp({value})",
            "min_value": f"double(min({value}))",
            "q1": q1,
            "median": median,
            "q3": q3,
            "max_value": f"double(max({value}))",
        }

    return aggregate_per_column(finite_df, names, build_aggregates)
