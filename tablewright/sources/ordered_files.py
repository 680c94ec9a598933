"""Read and write Parquet datasets whose row order is defined only by their physical layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, url_decode

from tablewright.functions.columns import ColumnNames, as_list, columns
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import RangeWindow
from tablewright.runtime import materialize
from tablewright.sources import filesystem

FILE, ROWS_BEFORE = "_file", "_rows_before"
N_POSITIONS = "n_positions"
# Spark zero-pads part file numbers to five digits, so beyond this limit file names no longer sort numerically.
MAX_ORDERED_FILES = 100_000


def read_in_file_order(
    spark: SparkSession, path: str, name: str = "row_no"
) -> DataFrame:
    """Read a Parquet file or directory and add a zero-based row number, ordered by file path and row index.

    Paths are compared by code point. ``column=value`` directories become partition columns as usual. The row
    number is the row's index in its file plus the row count of all preceding files, so it does not depend on
    how the scan is split. Only per-file counts are shuffled, unless there are too many file offsets to broadcast.
    The total row count is stored as ``n_positions`` in the new column's metadata.
    """
    filesystem.require_exists(spark, path)
    is_partitioned = any(
        filesystem.glob_paths(spark, filesystem.join(path, "*=*", "*"))
    )
    source_df = spark.read.parquet(str(path), recursiveFileLookup=not is_partitioned)
    if name.lower() in map(str.lower, source_df.columns):
        raise ValueError(
            f"{path} already has a column {name}; choose another name for the positions."
        )
    file_metadata = source_df.metadataColumn("_metadata")
    indexed_df = source_df.select(
        file_metadata["file_path"].alias(FILE),
        file_metadata["row_index"].alias(name),
        "*",
    )
    counts_df = materialize(indexed_df.groupBy(FILE).count())
    [[n_rows]] = counts_df.agg(F.sum("count")).collect()
    numbered_df = join_lookup(
        indexed_df, _compute_file_offsets(counts_df), FILE, row_key=name
    )
    numbered_df = numbered_df.withColumn(
        name, numbered_df[name] + col(ROWS_BEFORE)
    ).drop(FILE, ROWS_BEFORE)
    return numbered_df.withMetadata(name, {N_POSITIONS: n_rows or 0})


def write_in_order(
    df: DataFrame, folder: str, order_by: ColumnNames, n_files: int | None = None
) -> None:
    """Write ``df`` to a new directory, sorted by the ``order_by`` columns but without them.

    ``read_in_file_order`` recovers the order. With ``n_files``, ``df`` is shuffled and evaluated twice, first
    to sample ranges of roughly equal size. Without it, ``df`` must already be range-partitioned by ``order_by``
    in ascending order, and each partition becomes one file.
    """
    sort_cols = columns(as_list(order_by))
    if n_files or df.rdd.getNumPartitions() > MAX_ORDERED_FILES:
        df = df.repartitionByRange(
            min(n_files or MAX_ORDERED_FILES, MAX_ORDERED_FILES), *sort_cols
        )
    sorted_df = df.sortWithinPartitions(*sort_cols)
    sorted_df.drop(*as_list(order_by)).write.option("maxRecordsPerFile", 0).parquet(
        str(folder)
    )


def _compute_file_offsets(counts_df: DataFrame) -> DataFrame:
    # Spark reports paths as percent-encoded URIs, which sort differently from the decoded paths.
    decoded_path = url_decode(replace(FILE, lit("+"), lit("%2B")))
    window = RangeWindow(counts_df.withColumn("path", decoded_path), "path")
    row_offset = window.running_sum(col("count")) - col("count")
    return window.with_columns({ROWS_BEFORE: row_offset}).select(FILE, ROWS_BEFORE)
