"""IQR outlier detection: finite values more than ``factor`` interquartile ranges below Q1 or above Q3."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, expr, lit, when

from tablewright.functions.columns import ColumnNames, literal, numeric_columns, quoted
from tablewright.operators.cleaning import blank_non_finite
from tablewright.operators.profiling import AggregateBuilder, aggregate_per_column
from tablewright.operators.quantiles import QUARTILES, exact_quantiles


class OutlierFences(NamedTuple):
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    def exclude(self, value: str) -> str:
        """Return a SQL predicate that is true when the value lies strictly outside the fences."""
        return f"({value} < {literal(self.lower_fence)} OR {value} > {literal(self.upper_fence)})"


def fit_fences(
    df: DataFrame, key: ColumnNames = (), factor: float = 1.5, rank_error: float = 0.0
) -> dict[str, OutlierFences]:
    """Compute quartiles and fences for each numeric column with at least one finite value.

    Quartiles are exact by default. With a nonzero ``rank_error`` such as 0.001, they are approximated in one
    pass using a sketch, with at most that relative error in rank.
    """
    finite_df = blank_non_finite(df)
    names = numeric_columns(df, key)
    if rank_error:
        doubles_df = finite_df.selectExpr(
            *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(names))
        )
        estimates = doubles_df.approxQuantile(
            doubles_df.columns, list(QUARTILES), rank_error
        )
        quartiles = {
            name: values
            for name, values in zip(names, estimates, strict=True)
            if values
        }
    else:
        quantiles_by_column = exact_quantiles(finite_df, names)
        quartiles = {
            name: values
            for name, (n_values, values) in quantiles_by_column.items()
            if n_values
        }
    return {
        name: OutlierFences(
            q1, median, q3, q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)
        )
        for name, (q1, median, q3) in quartiles.items()
    }


def count_outliers(
    df: DataFrame,
    fences: dict[str, OutlierFences],
    also: AggregateBuilder | None = None,
) -> DataFrame:
    """Return the finite value count, quartiles, fences and ``n_outliers`` for each column in ``fences``.

    ``also`` builds additional aggregates over the finite values, computed in the same pass.
    """

    def build_aggregates(name: str, value: str) -> dict[str, str]:
        column_fences = fences.get(name, OutlierFences())
        return {
            "n_values": f"count({value})",
            **{
                field: literal(statistic)
                for field, statistic in column_fences._asdict().items()
            },
            "n_outliers": f"count_if({column_fences.exclude(value)})",
            **(also(name, value) if also else {}),
        }

    return aggregate_per_column(blank_non_finite(df), list(fences), build_aggregates)


def outlier_summary(
    df: DataFrame, fences: dict[str, OutlierFences], counts_df: DataFrame | None = None
) -> DataFrame:
    """Return quartiles, fences and outlier counts for the columns that have outliers.

    Pass the result of ``count_outliers`` as ``counts_df`` to avoid rescanning the table.
    """
    counts_df = count_outliers(df, fences) if counts_df is None else counts_df
    summary_df = counts_df.select(
        "col_name", "q1", "q3", "lower_fence", "upper_fence", "n_outliers"
    )
    return summary_df.filter("n_outliers > 0")


def outlier_rows(df: DataFrame, fences: dict[str, OutlierFences]) -> DataFrame:
    """Return each row containing an outlier once, with the affected columns listed in ``outlier_columns``."""
    flags = [
        when(expr(column_fences.exclude(quoted(name))), name)
        for name, column_fences in fences.items()
    ]
    flags = flags or [lit(None).cast("string")]
    outliers_df = blank_non_finite(df).filter(coalesce(*flags).isNotNull())
    return outliers_df.withColumn("outlier_columns", array_compact(array(*flags)))
