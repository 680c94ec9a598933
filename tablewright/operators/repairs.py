"""Apply accepted repair suggestions to a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit
from pyspark.sql.types import AtomicType, NumericType

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    quoted_col,
    columns,
    count_true_sql,
    data_columns,
    literal,
    numeric_columns,
    quoted,
)
from tablewright.functions.missing import finite_or_null
from tablewright.operators.rules import DUPLICATE

IS_DROPPED = "_is_dropped"


def apply_fixes(df: DataFrame, accepted_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Repair a table using its accepted issues, and count the fixed cells per row in ``n_fixed``.

    Rows with an accepted duplicate issue are dropped. Each cell takes the suggestion from its highest-numbered
    accepted rule, even if that suggestion is null.
    """
    return mark_fixes(df, accepted_df, key).filter(~col(IS_DROPPED)).drop(IS_DROPPED)


def mark_fixes(df: DataFrame, accepted_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Like ``apply_fixes``, but flag rows in ``IS_DROPPED`` instead of dropping them, for use in a merge."""
    key = as_list(key)
    fix_columns = {name: f"_fix{i}" for i, name in enumerate(data_columns(df, key))}
    highest_rule_sql = "max(struct(rule_no, sugg_num, sugg_str))"
    fix_aggregates = (
        f"{highest_rule_sql} FILTER (WHERE col_name = {literal(name)})"
        for name in fix_columns
    )
    fixes_df = (
        accepted_df.groupBy(*columns(key))
        .agg(
            bool_or(quoted_col("rule_no") == DUPLICATE.number),
            *map(expr, fix_aggregates),
        )
        .toDF(*key, IS_DROPPED, *fix_columns.values())
    )

    def apply_column_fix(name: str, fix_col: str) -> Column:
        suggestion_sql = cast_suggestion_sql(
            df, name, f"{fix_col}.sugg_num", f"{fix_col}.sugg_str"
        )
        return expr(f"IF({fix_col} IS NULL, {quoted(name)}, {suggestion_sql})")

    repaired_df = df.join(fixes_df, key, "left").withColumns(
        {
            **{
                name: apply_column_fix(name, fix_col)
                for name, fix_col in fix_columns.items()
            },
            "n_fixed": expr(
                count_true_sql(
                    f"{fix_col} IS NOT NULL" for fix_col in fix_columns.values()
                )
            ),
            IS_DROPPED: coalesce(IS_DROPPED, lit(False)),
        }
    )
    return normalize_numeric_columns(repaired_df, list(fix_columns)).select(
        *columns(df.columns), "n_fixed", IS_DROPPED
    )


def cast_suggestion_sql(df: DataFrame, name: str, sugg_num: str, sugg_str: str) -> str:
    """Return SQL for a suggestion as a column value, or null if it cannot be cast (e.g. UNK to boolean)."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, NumericType):
        return sugg_num
    if isinstance(data_type, AtomicType):
        return f"try_cast({sugg_str} AS {data_type.simpleString()})"
    return "NULL"


def normalize_numeric_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named numeric columns to double and replace NaN and infinity with null. Runs last in every repair."""
    numeric_names = [name for name in numeric_columns(df) if name in names]
    return df.withColumns(
        {
            name: finite_or_null(quoted_col(name).cast("double"))
            for name in numeric_names
        }
    )
