"""Renaming and choosing columns. Nothing here reads a row."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablewright.functions.columns import (
    NUMERIC_KINDS,
    ColumnNames,
    as_list,
    column_kinds,
    columns,
)


def normalize_column_name(name: str) -> str:
    """Trimmed and in lower case, with an underscore for each run of white space; punctuation stays."""
    return "_".join(name.lower().split())


def standardize_names(df: DataFrame) -> DataFrame:
    return _rename_columns(df, [normalize_column_name(name) for name in df.columns])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once, so that two columns can swap names. Names that the table lacks are ignored."""
    return _rename_columns(df, [mapping.get(name, name) for name in df.columns])


def project(
    df: DataFrame, keep: ColumnNames | None = None, drop: ColumnNames = ()
) -> DataFrame:
    """Keep columns in the given order (all by default), less those to drop. Unknown names are errors."""
    keep, drop = df.columns if keep is None else as_list(keep), as_list(drop)
    if unknown := [name for name in keep + drop if name not in df.columns]:
        raise ValueError(f"The table has no columns {unknown}.")
    return df.select(columns(name for name in keep if name not in drop))


def select_kinds(df: DataFrame, kinds: ColumnNames, key: ColumnNames = ()) -> DataFrame:
    """Keep the key and the columns of some kinds: numeric, integer, float, decimal, boolean or text."""
    wanted = set(as_list(kinds))
    if "numeric" in wanted:
        wanted.update(NUMERIC_KINDS)
    chosen = [name for name, kind in column_kinds(df, key).items() if kind in wanted]
    return project(df, as_list(key) + chosen)


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if repeated := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several columns would be named {repeated}.")
    return df.toDF(*names)
