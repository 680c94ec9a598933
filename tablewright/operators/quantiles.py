"""Exact quantiles that, unlike Spark's ``percentile``, never collect a whole column in one task.

Quantile p of n sorted values lies at zero-based rank p * (n - 1) and is linearly interpolated between
the two adjacent values. Nulls and NaN are ignored. Infinities are included; a quantile that falls
between negative and positive infinity is null.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, inline_outer

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    quoted_col,
    constant,
    literal,
    quoted,
)
from tablewright.operators.ordering import RangeWindow

QUARTILES = (0.25, 0.5, 0.75)
BINS_PER_DOUBLING = 64
BINS_PER_REFINEMENT = 4096
MAX_VALUES_SORTED_TOGETHER = 1_000_000
BIN = "struct<total: long, first_rank: long, n: long, low: double, high: double>"


class Quantiles(NamedTuple):
    n_values: int
    values: tuple[float | None, ...]


def exact_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, Quantiles]:
    """Compute exact quantiles for all named columns at once by iterative histogram refinement.

    The first pass counts values in logarithmic bins. Each later pass subdivides only the bins that
    contain a target rank, until each holds a single distinct value. Only bin counts are shuffled and
    only the target bins are collected. Millions of rows take two passes; a trillion take about four.
    """
    values_df = _melt_numeric_columns(df, names)
    log_bin_sql = f"rint(log2(abs(_value)) * {BINS_PER_DOUBLING})"
    histogram_df = _count_bins(
        values_df, "_col_no", "signum(_value)", log_bin_sql
    ).selectExpr(
        "*", "sum(n) OVER (PARTITION BY _col_no) AS total", "0L AS rank_of_parent"
    )
    resolved_bins: list[Row] = []
    while True:
        bins = _select_quantile_bins(histogram_df, probabilities).collect()
        resolved_bins += [row for row in bins if row.low == row.high]
        unresolved_bins = [row for row in bins if row.low != row.high]
        if not unresolved_bins:
            break
        histogram_df = _subdivide_bins(values_df, unresolved_bins, len(names))
    return {
        name: _interpolate_quantiles(
            [row for row in resolved_bins if row["_col_no"] == col_no], probabilities
        )
        for col_no, name in enumerate(names)
    }


def quantiles_by_group(
    df: DataFrame,
    names: Sequence[str],
    by: ColumnNames,
    probabilities: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles per group, for any number of groups of any size.

    Returns ``by``, ``col_name``, ``n_values`` and the ``quantiles`` array for each group and column with
    at least one value. Equal values are pre-aggregated and the ranking is range-partitioned, so
    neither a frequent value nor a large group causes task skew.
    """
    group_sql = f"struct({', '.join(map(quoted, as_list(by)))}) AS _group"
    values_df = _melt_numeric_columns(df, names, group_sql)
    counts_df = values_df.groupBy("_group", "_col_no", "_value").agg(
        expr("count(*) AS n")
    )
    window = RangeWindow(
        counts_df, "_value", ["_group", "_col_no"], keys_like=values_df
    )
    n = quoted_col("n")
    ranked_df = window.with_columns(
        {"first_rank": window.running_sum(n) - n, "total": window.overall(F.sum, n)}
    )

    def build_quantile_sql(probability: float) -> str:
        lower, upper = (
            f"max(IF({_contains_rank_sql(rank)}, _value, NULL))"
            for rank in _bounding_ranks_sql(probability)
        )
        weight = f"((total - 1) * {literal(probability)} % 1)"
        return f"IF({lower} = {upper}, {lower}, nanvl({lower} * (1 - {weight}) + {upper} * {weight}, NULL))"

    return (
        ranked_df.filter(_contains_any_rank_sql(probabilities))
        .groupBy("_group", "_col_no", "total")
        .agg(
            expr(
                f"array({', '.join(map(build_quantile_sql, probabilities))}) AS quantiles"
            )
        )
        .withColumn("col_name", get(constant(list(names), "array<string>"), "_col_no"))
        .selectExpr("_group.*", "col_name", "total AS n_values", "quantiles")
    )


def _melt_numeric_columns(
    df: DataFrame, names: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot to one row per non-null, non-NaN value, with ``_value`` as a double and its column's index in ``names``."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in names)
    values_df = df.selectExpr(
        *id_exprs,
        f"posexplode(cast(array({values_sql}) AS array<double>)) AS (_col_no, _value)",
    )
    return values_df.filter("_value IS NOT NULL AND NOT isnan(_value)")


def _count_bins(values_df: DataFrame, *bin_key: str) -> DataFrame:
    aggregates = ("count(*) AS n", "min(_value) AS low", "max(_value) AS high")
    return values_df.groupBy(*map(expr, bin_key)).agg(*map(expr, aggregates))


def _subdivide_bins(values_df: DataFrame, bins: list[Row], n_columns: int) -> DataFrame:
    """Split the given bins into narrower ones. There are at most two input bins per column and probability."""
    bins_by_column = [
        [row.asDict() for row in bins if row["_col_no"] == col_no]
        for col_no in range(n_columns)
    ]
    parent_bins = get(constant(bins_by_column, f"array<array<{BIN}>>"), "_col_no")
    binned_df = (
        values_df.select("*", inline_outer(parent_bins))
        .filter("_value BETWEEN low AND high")
        .withColumnRenamed("first_rank", "rank_of_parent")
    )
    linear_bin_sql = f"rint((_value - low) / (high - low) * {BINS_PER_REFINEMENT})"
    child_bin_sql = f"IF(n <= {MAX_VALUES_SORTED_TOGETHER}, _value, {linear_bin_sql})"
    return _count_bins(binned_df, "_col_no", "total", "rank_of_parent", child_bin_sql)


def _select_quantile_bins(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    running_count_sql = (
        "sum(n) OVER (PARTITION BY _col_no, rank_of_parent ORDER BY low)"
    )
    first_rank_sql = f"rank_of_parent + {running_count_sql} - n AS first_rank"
    ranked_df = histogram_df.selectExpr(
        "_col_no", "total", first_rank_sql, "n", "low", "high"
    )
    return ranked_df.filter(_contains_any_rank_sql(probabilities))


def _bounding_ranks_sql(probability: float) -> tuple[str, str]:
    rank = f"(total - 1) * {literal(probability)}"
    return f"floor({rank})", f"ceil({rank})"


def _contains_rank_sql(rank: str) -> str:
    """Return a SQL predicate that is true when ``rank`` is in ``[first_rank, first_rank + n)``."""
    return f"(first_rank <= {rank} AND {rank} < first_rank + n)"


def _contains_any_rank_sql(probabilities: Sequence[float]) -> str:
    return " OR ".join(
        _contains_rank_sql(rank)
        for probability in probabilities
        for rank in _bounding_ranks_sql(probability)
    )


def _interpolate_quantiles(
    bins: list[Row], probabilities: Sequence[float]
) -> Quantiles:
    if not bins:
        return Quantiles(0, (None,) * len(probabilities))

    def get_value_at(rank: int) -> float:
        return next(row.low for row in bins if 0 <= rank - row.first_rank < row.n)

    def interpolate(rank: float) -> float | None:
        lower = get_value_at(math.floor(rank))
        upper = get_value_at(math.ceil(rank))
        result = (
            lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)
        )
        return None if math.isnan(result) else result

    total = bins[0].total
    return Quantiles(
        total,
        tuple(interpolate((total - 1) * probability) for probability in probabilities),
    )
