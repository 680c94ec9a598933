"""Ingestion jobs that write valid records and quarantine invalid ones with a rejection reason."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewright.functions.columns import as_schema, get_type_kind
from tablewright.functions.delimited import Dialect
from tablewright.operators.images import ImageFormat, validate_images
from tablewright.operators.splitting import split_counts
from tablewright.runtime import create_small_dataframe
from tablewright.sources import delimited
from tablewright.sources.json_splits import MergedSplits, merge_json_splits
from tablewright.sources.splits import SPLIT_COLUMN, store_splits, with_restored_names
from tablewright.sources.tables import OutputFolder, ValidationResult

COLUMN_REPORT_SCHEMA = "col_no int, col_name string, stored_as string, inferred_type string, n_rows long, n_columns int"


def ingest_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    schema: StructType | str | None = None,
    dialect: Dialect = Dialect(),
) -> ValidationResult:
    """Load the delimited files under a path into the ``records`` table; see ``sources.delimited.apply_schema``.

    If no schema is given, one is inferred across all files. In that case, a ``columns`` report lists the row
    and column counts along with each column's source name, stored name and type.
    """
    records = delimited.read_records(spark, input_path, dialect=dialect)
    out = OutputFolder.claim(spark, output)
    resolved_schema = (
        delimited.infer_schema(records) if schema is None else as_schema(schema)
    )
    typed = delimited.apply_schema(records, resolved_schema)
    accepted, quarantined = out.write_screened(
        "records", typed, col("reject_reason").isNull()
    )
    if schema is None:
        out.write_reports({"columns": _build_column_report(accepted, resolved_schema)})
    return ValidationResult(accepted.drop(*delimited.REJECTION_COLUMNS), quarantined)


def _build_column_report(df: DataFrame, schema: StructType) -> DataFrame:
    shape = (df.count(), len(schema))
    fields = zip(schema, delimited.get_storage_column_names(schema), strict=True)
    rows = (
        (i, field.name, name, get_type_kind(field.dataType), *shape)
        for i, (field, name) in enumerate(fields)
    )
    return create_small_dataframe(df.sparkSession, rows, COLUMN_REPORT_SCHEMA).coalesce(
        1
    )


def ingest_json_splits(
    spark: SparkSession, source: str | Mapping[str, str], output: str
) -> MergedSplits:
    """Load JSON splits with ``merge_json_splits`` and write them to a new folder as ``rows``, partitioned by split.

    The ``differences`` report lists fields that are missing from a split or whose type differs across splits,
    and the ``splits`` report contains row counts. If the merged schema is empty, only the reports are written.
    """
    merged = merge_json_splits(spark, source)
    out = OutputFolder.claim_new(spark, output)
    rows = store_splits(out, "rows", merged.rows) if merged.schema else merged.rows
    differences = merged.fields().filter(
        "has_conflict OR split_type IS DISTINCT FROM merged_type"
    )
    out.write_reports({"differences": differences, "splits": split_counts(rows)})
    return MergedSplits(rows, merged.schema, merged.shapes)


def ingest_images(
    images: DataFrame, image_format: ImageFormat, output: str
) -> ValidationResult:
    """Validate a labelled image dataset and write it to the ``images`` table, partitioned by split."""
    validated = validate_images(images, image_format)
    out = OutputFolder.claim(images.sparkSession, output)
    result = out.write_screened(
        "images", validated, col("status") == "ok", [SPLIT_COLUMN]
    )
    return ValidationResult(*map(with_restored_names, result))
