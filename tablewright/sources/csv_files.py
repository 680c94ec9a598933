"""Write DataFrames as CSV and read the exports back losslessly."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import StructType

from tablewright.functions.columns import ColumnNames, quoted_col, column_kinds

# Multiline CSV files are not splittable and are read by a single task, so cap their size.
MAX_ROWS_PER_FILE = 1_000_000
# Spark's defaults escape with a backslash, trim spaces, and alter line breaks and NULs inside quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    folder: str,
    key: ColumnNames = (),
    keep_empty_text: bool = False,
    mode: str = "error",
) -> None:
    """Write all columns except ``key`` as comma-separated UTF-8 files, each with a header.

    Fields are quoted where needed, with inner quotes doubled. Null and NaN are written as empty fields, and
    infinities as ``inf`` and ``-inf``. Empty strings become empty fields, or ``""`` with ``keep_empty_text``.
    """

    def format_column(name: str, kind: str) -> Column:
        value = quoted_col(name)
        if kind != "float":
            return value
        formatted = when(value == math.inf, "inf").when(value == -math.inf, "-inf")
        return formatted.when(~isnan(value), value.cast("string")).alias(name)

    kinds = column_kinds(df, key)
    # With a single column, an unquoted empty field would be a blank line, which readers skip.
    null_value = '""' if len(kinds) == 1 else ""
    formatted_df = df.select(
        [format_column(name, kind) for name, kind in kinds.items()]
    )
    writer = formatted_df.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.csv(
        folder,
        mode,
        nullValue=null_value,
        emptyValue='""' if keep_empty_text else null_value,
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read the output of ``write_csv``. Tokens such as NA stay strings, and malformed records raise an error."""
    # Unquoted empty fields are always null. Quoted ones are too, unless nullValue is a sentinel that never occurs.
    null_value = uuid.uuid4().hex if keep_empty_text else ""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.csv(
        folder, schema, nullValue=null_value, positiveInf="inf", negativeInf="-inf"
    )
