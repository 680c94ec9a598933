"""Load JSON Lines splits with differing fields and types as one table, without a declared schema.

The first pass infers each split's schema from all its records and collects only the schemas to the driver.
They are merged recursively, and a second pass reads all splits with the merged schema. Spark's built-in
inference would treat nulls as strings and empty strings as nulls, and would not identify the conflicting split.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    parse_json,
    schema_of_variant_agg,
    to_json,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tablewright.functions.columns import quoted_col, get_type_kind
from tablewright.operators.reshaping import melt_typed
from tablewright.runtime import collect_bounded, create_small_dataframe
from tablewright.sources import filesystem
from tablewright.sources.splits import SPLIT_COLUMN, read_splits

MAX_SPLITS = 10_000
MAX_SPLIT_FIELDS = 200_000
FIELD_REPORT_SCHEMA = "field_path string, split_name string, split_type string, merged_type string, has_conflict boolean"
QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|OBJECT<")

# Path segments of a nested field. None denotes the elements of an array.
FieldPath = tuple[str | None, ...]


@dataclass(frozen=True)
class MergedSplits:
    """Merged splits: ``rows`` has the merged ``schema`` plus ``split_name``; ``shapes`` holds per-split schemas."""

    rows: DataFrame
    schema: StructType
    shapes: Mapping[str, StructType]

    def fields(self) -> DataFrame:
        """Return one ``FIELD_REPORT_SCHEMA`` row per split and leaf field, with paths like ``a.b[].c``.

        ``split_type`` is null if the field is missing or all null in that split. ``has_conflict`` is true
        if the field's type differs between splits.
        """
        report = []
        for path, merged_type in _iter_leaf_fields(self.schema):
            types = {
                split: _get_type_name(_get_nested_type(schema, path))
                for split, schema in self.shapes.items()
            }
            has_conflict = len(set(types.values()) - {None}) > 1
            report += [
                (
                    _format_field_path(path),
                    *item,
                    _get_type_name(merged_type),
                    has_conflict,
                )
                for item in types.items()
            ]
        return create_small_dataframe(
            self.rows.sparkSession, report, FIELD_REPORT_SCHEMA
        ).coalesce(1)

    def cells(self, **ids: Column) -> DataFrame:
        """Unpivot to one row per record and leaf field, with the ``ids``, the ``fields`` columns and the value.

        The value is in the ``<type>_value`` column for its merged type. Values in arrays are serialized as JSON.
        """
        paths = {
            f"_leaf{i}": path
            for i, (path, _) in enumerate(_iter_leaf_fields(self.schema))
        }
        values = {
            name: _get_nested_value(quoted_col(path[0]), path[1:])
            for name, path in paths.items()
        }
        values |= {
            name: to_json(values[name]) for name, path in paths.items() if None in path
        }
        flat_df = self.rows.select(
            SPLIT_COLUMN, *(value.alias(name) for name, value in (ids | values).items())
        )
        cells_df = melt_typed(
            flat_df,
            [*ids, SPLIT_COLUMN],
            {name: _format_field_path(path) for name, path in paths.items()},
        )
        cells_df = cells_df.withColumnRenamed("col_name", "field_path").drop("kind")
        return cells_df.join(broadcast(self.fields()), ["field_path", SPLIT_COLUMN])


def merge_json_splits(
    spark: SparkSession, source: str | Mapping[str, str]
) -> MergedSplits:
    """Load and merge splits from a directory partitioned by ``split_name`` or a mapping of split name to path.

    A number is a long if it has no fraction or exponent and fits in 64 bits, and a double otherwise.
    Long and double widen to double. Any other type conflict falls back to string, preserving the original text.
    Missing fields are null, all-null fields are typed as string, and objects with no fields are dropped.
    Blank lines are skipped; any other line that is not a JSON object raises an error.
    """
    split_schemas = _infer_split_schemas(spark, source)
    schema = (
        _to_parquet_type(reduce(widen, split_schemas.values(), StructType()))
        or StructType()
    )
    if SPLIT_COLUMN in schema.names:
        raise ValueError(
            f"The records have a field {SPLIT_COLUMN}, which is needed for the name of their split."
        )
    if len(split_schemas) * len(list(_iter_leaf_fields(schema))) > MAX_SPLIT_FIELDS:
        raise ValueError(
            f"The splits have over {MAX_SPLIT_FIELDS:,} fields; declare a schema with maps."
        )
    return MergedSplits(
        read_splits(spark, source, schema, "json"), schema, split_schemas
    )


def widen(first: DataType, second: DataType) -> DataType:
    """Return the narrowest type that can represent the JSON values of both types."""
    match first, second:
        case (NullType(), other) | (other, NullType()):
            return other
        case StructType(), StructType():
            names = sorted({*first.names, *second.names})
            types = (
                widen(
                    _get_nested_type(first, (name,)), _get_nested_type(second, (name,))
                )
                for name in names
            )
            return StructType(list(map(StructField, names, types)))
        case ArrayType(), ArrayType():
            return ArrayType(widen(first.elementType, second.elementType))
        case (LongType(), DoubleType()) | (DoubleType(), LongType()):
            return DoubleType()
    return first if first == second else StringType()


def _infer_split_schemas(
    spark: SparkSession, source: str | Mapping[str, str]
) -> dict[str, StructType]:
    if not isinstance(source, Mapping):
        filesystem.require_exists(spark, source)
        names = [
            name
            for name in filesystem.list_dir(spark, source)
            if not name.startswith(("_", "."))
        ]
        if not all(name.startswith(f"{SPLIT_COLUMN}=") for name in names):
            raise ValueError(
                f"{source} must hold only {SPLIT_COLUMN}=... folders; else give a path per split."
            )
        if not names:
            return {}
    lines_df = read_splits(spark, source, "value string", "text").filter(
        col("value").rlike(r"\S")
    )
    schemas_df = lines_df.groupBy(SPLIT_COLUMN).agg(
        schema_of_variant_agg(parse_json("value")).alias("shape")
    )
    schema_rows = (
        collect_bounded(schemas_df, MAX_SPLITS, "The list of splits")
        .sort_by(SPLIT_COLUMN)
        .to_pylist()
    )
    return {
        row[SPLIT_COLUMN]: _parse_split_schema(row[SPLIT_COLUMN], row["shape"])
        for row in schema_rows
    }


def _parse_split_schema(split: str, variant_schema: str) -> StructType:
    if not variant_schema.startswith("OBJECT<"):
        raise ValueError(f"The split {split!r} has lines that are not JSON objects.")
    ddl = QUOTED_NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT<", variant_schema)
    return _to_json_type(DataType.fromDDL(ddl))


def _to_json_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_json_type(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_to_json_type(data_type.elementType))
        case DecimalType():
            return DoubleType()
        case VariantType():
            return StringType()
    return data_type


def _to_parquet_type(data_type: DataType) -> DataType | None:
    """Replace null types with strings and drop empty structs, since Parquet supports neither."""
    match data_type:
        case StructType():
            types = {
                field.name: _to_parquet_type(field.dataType) for field in data_type
            }
            return (
                StructType(
                    [StructField(name, dtype) for name, dtype in types.items() if dtype]
                )
                or None
            )
        case ArrayType():
            return ArrayType(_to_parquet_type(data_type.elementType) or StringType())
        case NullType():
            return StringType()
    return data_type


def _iter_leaf_fields(
    data_type: DataType, path: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, (*path, None))
    else:
        yield path, data_type


def _get_nested_type(data_type: DataType, path: FieldPath) -> DataType:
    for segment in path:
        if segment is None and isinstance(data_type, ArrayType):
            data_type = data_type.elementType
        elif isinstance(data_type, StructType) and segment in data_type.names:
            data_type = data_type[segment].dataType
        else:
            return NullType()
    return data_type


def _get_nested_value(value: Column, path: FieldPath) -> Column:
    if not path:
        return value
    if path[0] is None:
        return transform(value, lambda element: _get_nested_value(element, path[1:]))
    return _get_nested_value(value[path[0]], path[1:])


def _get_type_name(data_type: DataType) -> str | None:
    overrides = {NullType: None, StructType: "object", ArrayType: "list"}
    return overrides.get(type(data_type), get_type_kind(data_type))


def _format_field_path(path: FieldPath) -> str:
    """Format a field path, escaping dots, opening brackets and backslashes in names to keep it unambiguous."""
    return "".join(
        "[]" if segment is None else "." + re.sub(r"[.[\\]", r"\\\g<0>", segment)
        for segment in path
    )[1:]
