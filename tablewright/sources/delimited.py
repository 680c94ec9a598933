"""Load directories of delimited files with mixed encodings, delimiters and column orders.

Files are parsed into *records*: one row each with ``file_path``, ``column_names``, ``record_no`` (0-based per
file), ``raw_record``, ``fields`` and, if malformed, a ``defect``. A file with no records keeps a placeholder
row with a null ``record_no`` so that it is still reported. An unclosed quote turns the rest of a file into one
record, which may be too large for a single value and is then stored as one row per block, numbered by
``piece_no``. Records are then cast to an explicit or inferred schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    count_if,
    expr,
    get,
    ifnull,
    length,
    lit,
    posexplode_outer,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tablewright.functions import delimited
from tablewright.functions.columns import (
    SPARK_TYPES,
    as_schema,
    quoted_col,
    constant,
    get_type_kind,
    quoted,
)
from tablewright.functions.delimited import Dialect
from tablewright.runtime import collect_bounded, get_shuffle_partitions, task_count
from tablewright.sources.compression import (
    UNCOMPRESSED,
    detect_compression,
    decompress_files,
)
from tablewright.sources.files import read_files
from tablewright.sources.large_files import (
    BLOCK_BYTES,
    read_in_blocks,
    with_allowed_encoding,
)
from tablewright.sources.tables import OUTCOME_COLUMN

RECORD_KEY = ["file_path", "record_no"]
REJECTION_COLUMNS = ["reject_reason", "raw_record", "piece_no"]
OWN_NAMES = [*RECORD_KEY, *REJECTION_COLUMNS, OUTCOME_COLUMN]
MAX_INFERRED_COLUMNS = 10_000
TINY_FILE_BYTES = 1 << 20


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str | None = None,
    encodings: Sequence[str] | None = None,
) -> DataFrame:
    """Read all records under a path and cast them to the given or inferred schema (see ``apply_schema``).

    ``sep`` is the delimiter, or several candidates to detect from each file's header; by default comma,
    semicolon, tab and pipe. ``encodings`` are tried in order; by default utf-8, utf-16 and latin-1.
    Files ending in ``.gz``, ``.bz2``, ``.xz``, ``.zip`` or ``.zst`` are decompressed.
    """
    records_df = read_records(spark, path, dialect=Dialect.of(sep, encodings))
    return apply_schema(
        records_df, infer_schema(records_df) if schema is None else as_schema(schema)
    )


def detect_formats(files_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Detect each ``payload``'s encoding, delimiter name and normalized column names, and flag name collisions."""
    delimiter_name = try_element_at(
        constant(delimited.DELIMITERS, "map<string, string>"), quoted_col("delimiter")
    )
    formats_df = _with_header_metadata(_decode_payloads(files_df, dialect), dialect)
    formats_df = formats_df.withColumn(
        "delimiter", coalesce(delimiter_name, "delimiter")
    )
    return formats_df.select(
        "file_path", "encoding", "delimiter", "column_names", "has_collision"
    )


def parse_records(
    files_df: DataFrame, block_bytes: int = BLOCK_BYTES, dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse records from a batch or streaming DataFrame of ``file_path`` and ``payload``.

    A payload is a single value, so one task has to split it into records. Records from payloads over
    ``block_bytes`` are then repartitioned to parallelize the much more expensive field parsing.
    """
    is_large = ifnull(length("payload") > block_bytes, lit(False))
    small_df, large_df = (
        _split_raw_records(
            _extract_file_bodies(files_df.filter(cond), dialect), dialect
        )
        for cond in (~is_large, is_large)
    )
    repartitioned_df = large_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), *RECORD_KEY
    )
    return _with_parsed_fields(small_df.unionByName(repartitioned_df), dialect)


def read_records(
    spark: SparkSession,
    path: str,
    block_bytes: int = BLOCK_BYTES,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read the records of all files under a path.

    Files over ``block_bytes`` are split across tasks. Many tiny files are repartitioned into fewer tasks by
    total size, to avoid writing many small output files. A compressed file yields the same records as its
    uncompressed equivalent or, if it is corrupt, a single row with only its path and ``defect``.
    """
    files_df = read_files(spark, path)
    is_compressed = lit(dialect.decompress) & (
        detect_compression(quoted_col("file_path")) != UNCOMPRESSED
    )
    sizes = _collect_size_stats(files_df, block_bytes, is_compressed)
    if not sizes.packed_bytes:
        return _parse_uncompressed_files(files_df, sizes, block_bytes, dialect)
    uncompressed_df, corrupt_df = decompress_files(
        files_df.filter(is_compressed), sizes.packed_bytes
    )
    if sizes.packed_bytes < sizes.small_bytes + sizes.large_bytes:
        uncompressed_df = uncompressed_df.unionByName(files_df.filter(~is_compressed))
    records_df = _parse_uncompressed_files(
        uncompressed_df,
        _collect_size_stats(uncompressed_df, block_bytes, lit(False)),
        block_bytes,
        dialect,
    )
    return records_df.unionByName(corrupt_df, allowMissingColumns=True)


def get_storage_column_names(schema: StructType) -> list[str]:
    """Return the schema's column names, appending underscores to avoid collisions with reserved or earlier names."""
    used_names, names = {*OWN_NAMES, ""}, []
    for original_name in schema.names:
        name = original_name
        while name.upper().lower() in used_names or (
            name != original_name and name in schema.names
        ):
            name += "_"
        used_names.add(name.upper().lower())
        names.append(name)
    return names


def apply_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast fields to a schema, matching by normalized name. Missing columns are null; extra ones are ignored.

    Returns the ``RECORD_KEY``, the schema's columns as named by ``get_storage_column_names``, and
    ``reject_reason``, which is null for valid records. A rejected record keeps its full text in ``raw_record``,
    split across rows ordered by ``piece_no`` if necessary. All records in a file with colliding column names are
    rejected. If such a file has no records, it appears with a null ``record_no``, as does a corrupt file.
    """

    def get_field(name: Column) -> Column:
        position = array_position("column_names", name).cast("int")
        return get("fields", position - 1)

    fields = transform(constant(schema.names, "array<string>"), get_field)
    typed_cols = {}
    reject_reasons = [
        when(quoted_col("has_collision"), "colliding column names"),
        quoted_col("defect"),
    ]
    for i, field in enumerate(schema):
        raw_value = expr(f"_texts[{i}]")
        kind = get_type_kind(field.dataType)
        typed_cols[f"_value{i}"] = delimited.cast_field(
            raw_value, kind, field.dataType.simpleString()
        )
        if kind != "text":
            cast_failed = expr(f"_value{i} IS NULL AND _texts[{i}] IS NOT NULL")
            reject_reasons.append(when(cast_failed, f"unfit value for {field.name}"))
    return (
        records.filter("record_no IS NOT NULL OR has_collision OR column_names IS NULL")
        .withColumn("_texts", transform(fields, delimited.present_value))
        .withColumns(typed_cols)
        .withColumn("reject_reason", coalesce(*reject_reasons))
        .selectExpr(
            *RECORD_KEY,
            *(
                f"_value{i} AS {quoted(name)}"
                for i, name in enumerate(get_storage_column_names(schema))
            ),
            "reject_reason",
            "IF(reject_reason IS NULL, NULL, raw_record) AS raw_record",
            "IF(reject_reason IS NULL, NULL, piece_no) AS piece_no",
        )
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer each file's column types (integer, float, boolean or text) from all well-formed records.

    Missing values do not affect the type, and a column with only missing values is inferred as float.
    """
    value = quoted_col("value")
    narrowest_kind = (
        when(value.isNull(), None)
        .when(delimited.cast_field(value, "integer", "long").isNotNull(), "integer")
        .when(delimited.matches_kind(value, "float"), "float")
        .when(delimited.matches_kind(value, "boolean"), "boolean")
        .otherwise("text")
    )
    # A non-outer explode would make Catalyst infer a filter on column_names, decoding each file an extra time.
    exploded_df = records.selectExpr(
        "file_path",
        "IF(defect IS NULL, fields, NULL) AS fields",
        "posexplode_outer(column_names) AS (col_no, col_name)",
    )
    kind_counts_df = (
        exploded_df.filter("col_no IS NOT NULL")
        .withColumn("value", delimited.present_value(get("fields", "col_no")))
        .groupBy("file_path", "col_no", "col_name", narrowest_kind.alias("kind"))
        .agg(
            expr("count(value) AS n_values"),
            expr("count(fields) - count(value) AS n_missing"),
        )
    )
    return kind_counts_df.groupBy("file_path", "col_no", "col_name").agg(
        _narrowest_common_type().alias("inferred_type"),
        expr("sum(n_values) AS n_values"),
        expr("sum(n_missing) AS n_missing"),
    )


def infer_schema(records: DataFrame) -> StructType:
    """Infer a merged schema for all files, with columns in order of first appearance."""
    types_df = (
        infer_column_types(records.filter("is_decoded AND NOT has_collision"))
        .withColumn("kind", expr("IF(n_values > 0, inferred_type, NULL)"))
        .groupBy("col_name")
        .agg(
            _narrowest_common_type().alias("kind"),
            expr("min(struct(file_path, col_no)) AS first_seen"),
        )
        .orderBy("first_seen")
    )
    schema = StructType()
    for row in collect_bounded(
        types_df, MAX_INFERRED_COLUMNS, "The list of column names"
    ).to_pylist():
        schema.add(row["col_name"], SPARK_TYPES[row["kind"]])
    return schema


def _collect_size_stats(
    files_df: DataFrame, block_bytes: int, is_compressed: Column
) -> Row:
    size = quoted_col("n_bytes")
    is_large = size > block_bytes
    conditions = {
        "small_bytes": ~is_large,
        "large_bytes": is_large,
        "packed_bytes": is_compressed,
    }
    totals = (
        zeroifnull(F.sum(when(cond, size))).alias(name)
        for name, cond in conditions.items()
    )
    return files_df.agg(count_if(~is_large).alias("n_small"), *totals).first()


def _parse_uncompressed_files(
    files_df: DataFrame, sizes: Row, block_bytes: int, dialect: Dialect
) -> DataFrame:
    is_large = quoted_col("n_bytes") > block_bytes
    small_df = files_df.filter(~is_large)
    if sizes.small_bytes < sizes.n_small * TINY_FILE_BYTES:
        small_df = small_df.repartition(
            task_count(files_df.sparkSession, sizes.small_bytes)
        )
    bodies_df = _extract_file_bodies(small_df, dialect)
    if sizes.large_bytes:
        large_df = files_df.filter(is_large).drop("payload")
        bodies_df = bodies_df.unionByName(
            read_in_blocks(large_df, sizes.large_bytes, block_bytes, dialect)
        )
    return _with_parsed_fields(_split_raw_records(bodies_df, dialect), dialect)


def _narrowest_common_type() -> Column:
    """Return an aggregate expression for the narrowest type compatible with every non-null ``kind`` in a group."""
    return (
        when(expr("count(kind) = 0"), "float")
        .when(expr("every(kind = 'integer')"), "integer")
        .when(expr("every(kind IN ('integer', 'float'))"), "float")
        .when(expr("every(kind = 'boolean')"), "boolean")
        .otherwise("text")
    )


def _decode_payloads(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    return (
        files_df.withColumn(
            "encoding", delimited.detect_encoding(quoted_col("payload"))
        )
        .transform(with_allowed_encoding, dialect)
        .withColumn(
            "text", delimited.decode_text(quoted_col("payload"), quoted_col("encoding"))
        )
        .withColumn("header", delimited.extract_header(quoted_col("text")))
    )


def _with_header_metadata(df: DataFrame, dialect: Dialect) -> DataFrame:
    header = quoted_col("header")
    column_names = transform(
        dialect.split_fields(header, quoted_col("delimiter")), delimited.standard_name
    )
    return (
        df.withColumn("delimiter", dialect.delimiter_of(header))
        .withColumn("column_names", ifnull(column_names, array()))
        .withColumn(
            "has_collision",
            expr("size(array_distinct(column_names)) < size(column_names)"),
        )
    )


def _extract_file_bodies(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    bodies_df = _decode_payloads(files_df, dialect).withColumn(
        "body", delimited.strip_header(quoted_col("text"))
    )
    offset_exprs = "0L AS first_record_no", "0 AS piece_no"
    return bodies_df.selectExpr(
        "file_path", "is_decoded", "header", "body", *offset_exprs
    )


def _split_raw_records(bodies_df: DataFrame, dialect: Dialect) -> DataFrame:
    records = dialect.split_records(quoted_col("body"), quoted_col("delimiter"))
    records = when(quoted_col("piece_no") == 0, records).otherwise(array("body"))
    metadata_cols = "is_decoded", "delimiter", "column_names", "has_collision"
    return (
        _with_header_metadata(bodies_df, dialect)
        .select("*", posexplode_outer(records).alias("place", "raw_record"))
        .withColumn("record_no", expr("first_record_no + place"))
        .select(*RECORD_KEY, "piece_no", *metadata_cols, "raw_record")
    )


def _with_parsed_fields(records: DataFrame, dialect: Dialect) -> DataFrame:
    delimiter = quoted_col("delimiter")
    record = quoted_col("raw_record")
    defect = (
        when(~quoted_col("is_decoded"), "unknown encoding")
        .when(
            (quoted_col("piece_no") > 0)
            | dialect.has_unclosed_quote(record, delimiter),
            "unclosed quote",
        )
        .when(expr("array_size(fields) > array_size(column_names)"), "surplus fields")
    )
    fields = when(quoted_col("piece_no") == 0, dialect.split_fields(record, delimiter))
    return (
        records.withColumn("fields", fields)
        .withColumn("defect", defect)
        .drop("delimiter")
    )
