"""Value frequencies for multiple columns in a single pass.

Counts are partially aggregated before the shuffle and distinct values are hash-partitioned, so no task
ever holds an entire column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, get, lit, when

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    quoted_col,
    column_kinds,
    columns,
    constant,
    numeric_columns,
    quoted,
)
from tablewright.operators.cleaning import blank_nan

MAX_SHUFFLED_CHARS = 96


def value_counts(
    df: DataFrame, names: Sequence[str], by: ColumnNames = ()
) -> DataFrame:
    """Return ``by``, ``col_name`` and ``_count`` for each distinct value per group and column.

    ``_value`` preserves the original sort order: it is a struct with one field per data type, where only
    the field for the column's type is set. ``_text`` is the value as a string. Null and NaN are counted
    together, with ``_is_present`` set to false.
    """
    numeric_cols = numeric_columns(df)
    types = [
        df.schema[name].dataType.simpleString() if name in numeric_cols else "string"
        for name in names
    ]
    slots = {data_type: f"_slot{i}" for i, data_type in enumerate(dict.fromkeys(types))}

    def build_stack_row(col_no: int, name: str, col_type: str) -> str:
        values = (
            f"cast({quoted(name) if slot_type == col_type else 'NULL'} AS {slot_type})"
            for slot_type in slots
        )
        return f"{col_no}, {', '.join(values)}"

    stack_args = ", ".join(map(build_stack_row, range(len(names)), names, types))
    slot_names = ", ".join(slots.values())
    group_cols = [quoted(name) for name in as_list(by)]
    return (
        blank_nan(df)
        .selectExpr(
            *group_cols, f"stack({len(names)}, {stack_args}) AS (_col_no, {slot_names})"
        )
        .groupBy(*group_cols, "_col_no", *slots.values())
        .agg(expr("count(*) AS _count"))
        .withColumn("col_name", get(constant(list(names), "array<string>"), "_col_no"))
        .selectExpr(
            *group_cols,
            "col_name",
            f"struct({slot_names}) AS _value",
            "coalesce("
            + ", ".join(f"string({slot})" for slot in slots.values())
            + ") AS _text",
            " OR ".join(f"{slot} IS NOT NULL" for slot in slots.values())
            + " AS _is_present",
            "_count",
        )
    )


def frequency_profile(
    df: DataFrame, names: Sequence[str], by: ColumnNames = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``n_distinct`` and ``mode`` for each group and column.

    The mode is returned as a string. Ties resolve to the lowest value: numbers by value, strings by code
    point, false before true. The result is empty if ``df`` or ``names`` is empty.
    """
    if not names:
        return frequency_profile(
            df.limit(0).withColumn("_none", lit("")), ["_none"], by
        )
    return (
        value_counts(df, names, by)
        .groupBy(*columns(as_list(by)), "col_name")
        .agg(
            expr("sum(_count) AS n_rows"),
            expr("sum(IF(_is_present, _count, 0)) AS n_values"),
            expr("count_if(_is_present) AS n_distinct"),
            expr(
                "min_by(_text, struct(-_count, _value)) FILTER (WHERE _is_present) AS mode"
            ),
        )
    )


def compute_modes(df: DataFrame, names: Sequence[str]) -> list[Row]:
    """Collect the ungrouped ``frequency_profile``, hashing long strings to reduce shuffle size.

    Each long string is replaced by its prefix, for sorting, plus its SHA-256 digest. A column is rescanned
    only if its mode is such a string, and then only values with the same prefix are considered.
    """
    string_cols = [
        name
        for name, kind in column_kinds(df).items()
        if kind == "text" and name in names
    ]
    digest_sql = f"IF(length(%s) > {MAX_SHUFFLED_CHARS}, left(%s, {MAX_SHUFFLED_CHARS}) || sha2(%s, 256), %s)"
    shortened_df = df.withColumns(
        {name: expr(digest_sql.replace("%s", quoted(name))) for name in string_cols}
    )
    profile = frequency_profile(shortened_df, names).collect()
    prefixes = {
        row.col_name: row.mode[:MAX_SHUFFLED_CHARS]
        for row in profile
        if row.col_name in string_cols and len(row.mode or "") > MAX_SHUFFLED_CHARS
    }
    if not prefixes:
        return profile
    candidates = {
        name: when(quoted_col(name).startswith(prefix), quoted_col(name))
        for name, prefix in prefixes.items()
    }
    modes = dict(
        frequency_profile(df.withColumns(candidates), list(candidates))
        .select("col_name", "mode")
        .collect()
    )
    return [
        Row(**row.asDict() | {"mode": modes.get(row.col_name, row.mode)})
        for row in profile
    ]
