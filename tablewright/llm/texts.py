"""Shared helpers for reading text columns and adding result columns in corpus operators."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tablewright.functions.batches import (
    BatchFunction,
    apply_in_batches,
    lengths_to_offsets,
)
from tablewright.functions.columns import quoted_col

TEXTS_PER_CALL = 4096
# Character arrays use tens of bytes per byte of text and are fastest when they fit in the CPU cache.
TEXT_BYTES_PER_CALL = 2 << 20
SPACE = ord(" ")
# Fibonacci hashing constant: the odd integer closest to 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B9)


def sanitized_text(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(col_name), lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Return a key that identifies documents and sorts by id (nulls first), breaking ties by text hash."""
    return struct(
        quoted_col(id_col).alias("id"), xxhash64(quoted_col(text_col)).alias("digest")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def map_texts(
    load_fn: Callable[[], BatchFunction],
    return_type: str,
    text_col: str,
    max_bytes: int = TEXT_BYTES_PER_CALL,
) -> Column:
    """Compute a column from Arrow batches of whole texts, using the function ``load_fn`` creates per task."""
    return apply_in_batches(
        load_fn,
        return_type,
        TEXTS_PER_CALL,
        sanitized_text(text_col),
        max_bytes=max_bytes,
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    name = unique_column_name(df, "_result")
    df = df.withColumn(name, struct_column)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def to_folded_code_points(
    texts: Sequence[str], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the per-text offsets, which end with the total length.

    Characters in the given major Unicode ``categories`` are lowercased and all others become spaces,
    so character positions are preserved.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points, minlength=1)
    fold_table = np.full(len(counts), SPACE, np.uint32)
    for character in map(chr, np.flatnonzero(counts)):
        if unicodedata.category(character)[0] in categories:
            fold_table[ord(character)] = ord(character.lower()[0])
    return fold_table.take(code_points), lengths_to_offsets(
        [len(text) for text in texts]
    )


def code_points_to_string(code_points: np.ndarray) -> str:
    return str(code_points.data, "utf-32-le")


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the concatenated bytes and the per-text offsets, which end with the total length."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from valid UTF-8 ``data`` and ``offsets`` without copying the data."""
    offset_array = pa.array(offsets, pa.int32())
    return pa.StringArray.from_buffers(
        len(offset_array) - 1, offset_array.buffers()[1], pa.py_buffer(data)
    )
