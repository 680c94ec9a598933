"""Reshaping operators: unpivot several columns into one, or split one column into several."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
)

from tablewright.functions.columns import (
    NUMERIC_KINDS,
    SPARK_TYPES,
    ColumnNames,
    as_list,
    quoted_col,
    column_kinds,
    columns,
    literal,
    quoted,
    struct_of,
)
from tablewright.functions.text import split_fixed_width, split_by_delimiter
from tablewright.operators.ordering import RangeWindow


def melt(
    df: DataFrame,
    ids: ColumnNames,
    values: Sequence[str] | Mapping[str, str] | None = None,
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot from wide to long format, keeping missing values.

    ``values`` lists the columns (all but ``ids`` by default) or maps each to its label in
    ``var_name``. Columns with no common type are cast to string.
    """
    ids = as_list(ids)
    if value_name in df.columns or var_name in ids:
        raise ValueError(
            f"The names {var_name!r} and {value_name!r} must be new to the table."
        )
    labels = _labels(df, ids, values)
    kinds = {column_kinds(df)[name] for name in labels}
    has_common_type = len(kinds) == 1 or kinds <= set(NUMERIC_KINDS)
    structs = [
        struct(
            lit(label).alias(var_name),
            (
                quoted_col(name) if has_common_type else quoted_col(name).cast("string")
            ).alias(value_name),
        )
        for name, label in labels.items()
    ]
    return df.select(*columns(ids), inline(array(*structs)))


def melt_typed(df: DataFrame, ids: ColumnNames, labels: Mapping[str, str]) -> DataFrame:
    """Unpivot the columns in ``labels`` to one row per cell, without casting values to string.

    Returns ``ids``, the label as ``col_name``, the column's ``kind``, and a ``<kind>_value`` column for each of
    integer, float, boolean and text. Only the value column matching the row's kind can be non-null.
    """
    kinds = column_kinds(df)

    def build_struct_sql(label: str, source_kind: str, value: str) -> str:
        values = {
            f"{kind}_value": f"CAST({value if kind == source_kind else 'NULL'} AS {data_type})"
            for kind, data_type in SPARK_TYPES.items()
        }
        return struct_of(
            {"col_name": literal(label), "kind": literal(source_kind), **values}
        )

    structs_sql = ", ".join(
        build_struct_sql(label, kinds[name], quoted(name))
        for name, label in labels.items()
    )
    melted_df = df.select(
        *columns(as_list(ids)),
        expr(f"inline(array({structs_sql or build_struct_sql('', '', 'NULL')}))"),
    )
    return melted_df if labels else melted_df.limit(0)


def melt_numbered(
    df: DataFrame,
    ids: ColumnNames,
    order_by: ColumnNames,
    values: Sequence[str] | Mapping[str, str] | None = None,
    var_name: str = "variable",
    value_name: str = "value",
    number_name: str = "row_no",
) -> DataFrame:
    """Unpivot and add a zero-based row number, ordered by source column and then by ``order_by``.

    Row numbers are computed on the wide table, so the long table is never sorted.
    """
    labels = _labels(df, as_list(ids), values)
    window = RangeWindow(df, order_by)
    numbered_df = window.with_columns(
        {"_position": window.position(), "_n_rows": window.count()}
    )
    melted_df = melt(
        numbered_df,
        [*as_list(ids), "_position", "_n_rows"],
        labels,
        var_name,
        value_name,
    )
    column_index = array_position(lit(list(labels.values())), quoted_col(var_name)) - 1
    row_number = column_index * col("_n_rows") + col("_position")
    return melted_df.withColumn(number_name, row_number).drop("_position", "_n_rows")


def _labels(
    df: DataFrame, ids: list[str], values: Sequence[str] | Mapping[str, str] | None
) -> dict[str, str]:
    if isinstance(values, Mapping):
        return dict(values)
    return {name: name for name in values or column_kinds(df, ids)}


def count_max_parts(df: DataFrame, name: str, delimiter: str = "-") -> int:
    """Return the maximum number of delimited parts in any value of the column, at least 1."""
    text = coalesce(quoted_col(name), lit(""))
    [[max_parts]] = df.agg(F.max(size(split_by_delimiter(text, delimiter)))).collect()
    return max_parts or 1


def split_delimited(
    df: DataFrame,
    name: str,
    delimiter: str = "-",
    into: Sequence[str] | None = None,
    min_parts: int = 1,
) -> DataFrame:
    """Add one column per part, named by ``into`` or else ``<name>_part0`` onward, up to the maximum part count.

    Empty parts remain empty strings, and missing parts are null.
    """
    into = into or _part_names(
        name, max(min_parts, count_max_parts(df, name, delimiter))
    )
    parts = split_by_delimiter(quoted_col(name), delimiter)
    return df.withColumns(
        {part_name: get(parts, index) for index, part_name in enumerate(into)}
    )


def split_to_list(
    df: DataFrame, name: str, delimiter: str = "-", out: str = "parts"
) -> DataFrame:
    """Add the parts as an array column, null-padded to the maximum part count so all arrays have equal length."""
    max_parts = count_max_parts(df, name, delimiter)
    padding = array_repeat(lit(None).cast("string"), max_parts)
    padded = F.slice(
        concat(split_by_delimiter(quoted_col(name), delimiter), padding), 1, max_parts
    )
    return df.withColumn(out, coalesce(padded, padding))


def split_fixed(
    df: DataFrame, name: str, cuts: Sequence[int], into: Sequence[str] | None = None
) -> DataFrame:
    """Add one column per fixed-width field; ``cuts`` at offsets 2 and 4 split MMDDYYYY into month, day and year."""
    slices = split_fixed_width(quoted_col(name), cuts)
    return df.withColumns(
        dict(zip(into or _part_names(name, len(slices)), slices, strict=True))
    )


def _part_names(name: str, count: int) -> list[str]:
    return [f"{name}_part{index}" for index in range(count)]
