"""Deduplicate and fill missing values in a stored table with no key, preserving file order."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    quoted_col,
    columns,
    data_columns,
)
from tablewright.operators.cleaning import blank_non_finite
from tablewright.operators.duplicates import drop_duplicates
from tablewright.operators.ordering import PositionWindow
from tablewright.runtime import checkpoint, materialize
from tablewright.sources.ordered_files import (
    N_POSITIONS,
    read_in_file_order,
    write_in_order,
)

SOURCE_ROW_NO = "source_row_no"
NEW_ROW_NO = "new_row_no"


def clean_in_file_order(
    spark: SparkSession, input_path: str, output: str, backward: ColumnNames = ()
) -> DataFrame:
    """Deduplicate rows, keeping the first occurrence, then fill null, NaN and infinite values.

    The ``backward`` columns are backward-filled and all others are forward-filled, across file boundaries.
    Cells with no value to fill from are null. The result is written to the new folder ``output`` with the same
    columns and row order. The returned DataFrame also includes each row's original and new position as
    ``source_row_no`` and ``new_row_no``.
    """
    df = read_in_file_order(spark, input_path, SOURCE_ROW_NO)
    column_names, backward = data_columns(df, SOURCE_ROW_NO), set(as_list(backward))
    if NEW_ROW_NO in column_names or not backward <= set(column_names):
        raise ValueError(
            f"The table must have the columns {sorted(backward)}, and no {NEW_ROW_NO}."
        )
    deduplicated = materialize(blank_non_finite(drop_duplicates(df, SOURCE_ROW_NO)))
    window = PositionWindow(
        deduplicated, SOURCE_ROW_NO, df.schema[SOURCE_ROW_NO].metadata[N_POSITIONS]
    )
    fill_exprs = {
        name: (window.next_present if name in backward else window.last_present)(
            quoted_col(name)
        )
        for name in column_names
    }
    cleaned = window.with_columns(fill_exprs | {NEW_ROW_NO: window.position()})
    # Unlike a Parquet round trip, a checkpoint preserves the window's range partitions and their order.
    cleaned = checkpoint(
        cleaned.select(SOURCE_ROW_NO, NEW_ROW_NO, *columns(column_names))
    )
    write_in_order(cleaned.drop(SOURCE_ROW_NO), output, NEW_ROW_NO)
    return cleaned
