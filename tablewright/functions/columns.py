"""Helpers for quoting column names and classifying columns into the type kinds used by the cleaning rules.

Operators use these helpers to build per-column expressions as SQL strings. Each ``Column`` method makes
several Py4J calls into the JVM, which adds up to many seconds on a wide table.
"""

import json
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    crc32,
    expr,
    from_json,
    get,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

ColumnNames = str | Sequence[str]

NUMERIC_KINDS = ("integer", "float", "decimal")
TYPES_BY_KIND = {
    "integer": (ByteType, ShortType, IntegerType, LongType),
    "float": (FloatType, DoubleType),
    "decimal": (DecimalType,),
    "boolean": (BooleanType,),
    "text": (StringType,),
}
SPARK_TYPES = {
    "integer": "long",
    "float": "double",
    "boolean": "boolean",
    "text": "string",
}
# Without these options, Spark's JSON functions truncate timestamps to milliseconds.
JSON_MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
ENTRIES_PER_BUCKET = 8
# Equivalent (Python, Spark) hash functions for each key type.
HASH_FUNCTIONS = {
    "string": (
        lambda key: zlib.crc32(key.encode()),
        lambda key: crc32(key.cast("binary")),
    ),
    "long": (lambda key: key, lambda key: key),
    "double": (
        lambda key: int(key * 4096) if abs(key) < 1e15 else 0,
        lambda key: when(F.abs(key) < 1e15, (key * 4096).cast("long")).otherwise(0),
    ),
}


def as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. File headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a string or double as a SQL literal."""
    if isinstance(value, str):
        return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a SQL struct expression from a mapping of field names to SQL expressions."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def count_true_sql(conditions: Iterable[str]) -> str:
    """Build SQL that counts the true conditions. A long chain of additions would overflow the stack."""
    return f"size(array_remove(array({', '.join(f'IF({cond}, 1, 0)' for cond in conditions)}), 0))"


def quoted_col(name: str) -> Column:
    return expr(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [quoted_col(name) for name in names]


def collect_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    matches = array(*(when(cond, name) for name, cond in conditions.items()))
    return array_compact(matches.cast("array<string>"))


def get_type_kind(data_type: DataType) -> str:
    """Classify a type as integer, float, decimal, boolean or text, falling back to its Spark type name."""
    kinds = (
        kind for kind, types in TYPES_BY_KIND.items() if isinstance(data_type, types)
    )
    return next(kinds, data_type.simpleString())


def column_kinds(df: DataFrame, exclude: ColumnNames = ()) -> dict[str, str]:
    """Map each column name to its type kind, in schema order."""
    excluded = set(as_list(exclude))
    return {
        field.name: get_type_kind(field.dataType)
        for field in df.schema
        if field.name not in excluded
    }


def data_columns(df: DataFrame, key_cols: ColumnNames = ()) -> list[str]:
    """Return all column names except ``key_cols``, which only identify or order the rows."""
    return list(column_kinds(df, key_cols))


def numeric_columns(df: DataFrame, key_cols: ColumnNames = ()) -> list[str]:
    return [
        name
        for name, kind in column_kinds(df, key_cols).items()
        if kind in NUMERIC_KINDS
    ]


def constant(value: Any, data_type: str) -> Column:
    """Build a single typed literal from a list or dict. ``F.lit`` would build an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_lookup(
    key: Column, entries: Mapping[Any, Any], key_type: str, value_type: str
) -> Column:
    """Look up a string, long or double key in a constant mapping, returning null if it is not found.

    Spark's map lookup is a linear scan for every row, so the entries are hashed into small buckets.
    """
    n_buckets = len(entries) // ENTRIES_PER_BUCKET | 1
    keys, values = ([[] for _ in range(n_buckets)] for _ in range(2))
    python_hash, spark_hash = HASH_FUNCTIONS[key_type]
    for entry_key, value in entries.items():
        bucket = python_hash(entry_key) % n_buckets
        keys[bucket].append(entry_key)
        values[bucket].append(value)
    bucket_col = (
        pmod(spark_hash(key), lit(n_buckets)).cast("int") if n_buckets > 1 else lit(0)
    )
    index = (
        array_position(
            get(constant(keys, f"array<array<{key_type}>>"), bucket_col), key
        )
        - 1
    )
    return get(
        get(constant(values, f"array<array<{value_type}>>"), bucket_col),
        index.cast("int"),
    )
