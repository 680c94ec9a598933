"""Row-level cleaning transformations. None of them shuffle, so they work for both batch and streaming."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    substring,
    when,
)

from tablewright.functions import text
from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    quoted_col,
    column_kinds,
    quoted,
)
from tablewright.functions.missing import finite_or_null, nan_to_null


def _map_float_columns(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    float_cols = [name for name, kind in column_kinds(df).items() if kind == "float"]
    return df.withColumns({name: func(quoted_col(name)) for name in float_cols})


def blank_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. Infinities are preserved."""
    return _map_float_columns(df, nan_to_null)


def blank_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and positive or negative infinity with null in every floating-point column."""
    return _map_float_columns(df, finite_or_null)


def keep_where(df: DataFrame, name: str, is_valid: Column) -> DataFrame:
    """Set a column to null where ``is_valid`` is not true, without dropping rows."""
    return df.withColumn(name, when(is_valid, quoted_col(name)))


def drop_missing(df: DataFrame, required: ColumnNames | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any ``required`` column (all columns by default)."""
    required_cols = df.columns if required is None else as_list(required)
    return df.dropna(subset=[quoted(name) for name in required_cols])


def parse_numeric(
    df: DataFrame, name: str, out: str | None = None, strip: str = text.NON_NUMERIC_CHAR
) -> DataFrame:
    """Leniently parse currency-like strings, in place or into ``out``. Unparseable values become null."""
    is_text = column_kinds(df)[name] == "text"
    return df.withColumn(
        out or name,
        text.parse_numeric(quoted_col(name), strip) if is_text else quoted_col(name),
    )


def parse_currency(
    df: DataFrame, name: str, fail_on_invalid: bool = False
) -> DataFrame:
    """Strictly parse dollar amounts, allowing only ``$``, commas and outer spaces as formatting.

    Adds ``amount`` and ``status`` (ok, missing or invalid). With ``fail_on_invalid``, evaluating either
    column fails the job on the first invalid value and includes that value in the error.
    """
    stripped = text.strip_currency_formatting(quoted_col(name))
    is_blank = coalesce(stripped, lit("")) == ""
    amount = text.parse_number(stripped)
    if fail_on_invalid:
        error_message = concat(
            lit(f"Column {name} holds a value that is not an amount: "),
            quoted_col(name),
        )
        amount = coalesce(amount, when(~is_blank, raise_error(error_message)))
    status = (
        when(col("amount").isNotNull(), "ok")
        .when(is_blank, "missing")
        .otherwise("invalid")
    )
    return df.withColumn("amount", amount).withColumn("status", status)


def extract_number(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Extract the first integer in a string column into ``out`` (``<name>_num`` by default)."""
    return df.withColumn(
        out or f"{name}_num", text.extract_first_number(quoted_col(name))
    )


def strip_prefix(
    df: DataFrame, name: str, prefix: str, mode: str = "chars"
) -> DataFrame:
    """Remove a common prefix from a string column; see ``functions.text.strip_prefix`` for the modes."""
    return df.withColumn(name, text.strip_prefix(quoted_col(name), prefix, mode))


def truncate_chars(
    df: DataFrame, name: str, max_chars: int, out: str | None = None
) -> DataFrame:
    """Truncate a string column to ``max_chars``, adding ``n_chars`` (original length) and ``was_cut``."""
    n_chars = length(quoted_col(name))
    truncated = substring(quoted_col(name), 1, max_chars)
    return df.withColumns(
        {"n_chars": n_chars, out or name: truncated, "was_cut": n_chars > max_chars}
    )
