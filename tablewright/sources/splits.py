"""Read and write named dataset splits (e.g. train, validation, test) as one table with a ``split_name`` column."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tablewright.functions.columns import as_schema
from tablewright.sources.tables import OutputFolder

SPLIT_COLUMN = "split_name"


def write_splits(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "error"
) -> None:
    """Write ``df`` partitioned by split. The split name is stored in the path, not in the data files."""
    df.write.save(path, file_format, mode, partitionBy=SPLIT_COLUMN)


def read_splits(
    spark: SparkSession,
    source: str | Mapping[str, str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Read a directory written by ``write_splits``, or a mapping of split name to path, with the given schema.

    By default, a record that does not match the schema raises an error.
    """
    schema = as_schema(schema)
    options = {"mode": "FAILFAST", **options}
    if isinstance(source, Mapping):
        split_dfs = [
            spark.read.load(str(path), file_format, schema, **options).withColumn(
                SPLIT_COLUMN, lit(name)
            )
            for name, path in source.items()
        ]
        return reduce(DataFrame.unionByName, split_dfs)
    schema_with_split = StructType(list(schema)).add(SPLIT_COLUMN, "string")
    return with_restored_names(
        spark.read.load(str(source), file_format, schema_with_split, **options)
    )


def store_splits(out: OutputFolder, name: str, df: DataFrame) -> DataFrame:
    """Write a job's output table partitioned by split and read it back."""
    return with_restored_names(out.write(name, df, [SPLIT_COLUMN]))


def get_split(df: DataFrame, name: str) -> DataFrame:
    """Filter to one split. For a stored dataset, partition pruning skips the other splits."""
    return df.filter(col(SPLIT_COLUMN) == name)


def with_restored_names(df: DataFrame) -> DataFrame:
    """Restore empty split names, which Spark reads back as null partition values. Split names are never null."""
    return df.withColumn(SPLIT_COLUMN, coalesce(SPLIT_COLUMN, lit("")))
