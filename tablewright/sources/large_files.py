"""Split large delimited files on record boundaries so that they can be read in parallel.

A newline inside quotes does not end a record, so a task cannot simply start at an arbitrary offset.
Instead, each block of lines is scanned twice: once assuming it starts outside quotes and once assuming
it starts inside them. A window over the per-block scan results then resolves the actual quote state and
the offset and index of each block's first record. No file content is shuffled.
"""

import codecs
import re
from collections.abc import Callable
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    last,
    lead,
    lit,
    max_by,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.functions.batches import apply_in_batches
from tablewright.functions.delimited import (
    RECORD,
    UNCLOSED_RECORD,
    Dialect,
    build_delimiter_pattern,
)
from tablewright.runtime import task_count
from tablewright.sources.filesystem import open_in_task

BLOCK_BYTES = 16 << 20
SEARCH_BYTES = 64 << 10
BYTE_ORDER_MARKS = {
    "utf-8": codecs.BOM_UTF8,
    "utf-16-le": codecs.BOM_UTF16_LE,
    "utf-16-be": codecs.BOM_UTF16_BE,
}
BLOCK_SCAN_SCHEMA = "struct<begin: long, n_records: long, ends_in_quotes: boolean>"


def with_allowed_encoding(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Fall back to latin-1 where the dialect disallows ``encoding``.

    ``is_decoded`` indicates whether the dialect allows the resulting encoding.
    """
    is_allowed = dialect.allows(col("encoding"))
    encoding = when(is_allowed, col("encoding")).otherwise("latin-1")
    is_decoded = is_allowed | lit("latin-1" in dialect.encodings)
    return files.withColumns({"encoding": encoding, "is_decoded": is_decoded})


def read_in_blocks(
    files: DataFrame, total_bytes: int, block_bytes: int, dialect: Dialect
) -> DataFrame:
    """Read a file listing from ``read_files`` into one row per block, with its ``body`` and file ``header``.

    A body contains complete records starting at ``first_record_no`` or, if ``piece_no`` is positive, a
    continuation of that single record.
    """
    if block_bytes < 2 or block_bytes % 2:
        raise ValueError(
            "block_bytes must be even, so that blocks do not cut UTF-16 code units."
        )
    n_tasks = task_count(files.sparkSession, total_bytes)

    def split_into_blocks(df: DataFrame) -> DataFrame:
        start_offsets = explode(sequence(lit(0), col("n_bytes") - 1, lit(block_bytes)))
        blocks_df = df.withColumn("start", start_offsets).withColumn(
            "stop", col("start") + block_bytes
        )
        return blocks_df.repartition(n_tasks)

    # If any block fails to decode, the whole file falls back to latin-1, which sorts before the other encodings.
    encodings_df = (
        split_into_blocks(files)
        .withColumn(
            "encoding",
            _apply_file_udf(_detect_block_encoding, "string", "start", "stop"),
        )
        .groupBy("file_path", "location", "n_bytes")
        .agg(F.min("encoding").alias("encoding"))
        .transform(with_allowed_encoding, dialect)
    )
    headers_df = (
        encodings_df.withColumn(
            "top",
            _apply_file_udf(_read_header, "header string, body_start long", "encoding"),
        )
        .select(*encodings_df.columns, "top.*")
        .withColumn(
            "delimiter", coalesce(dialect.delimiter_of(col("header")), lit(","))
        )
    )
    scan_results = _apply_file_udf(
        _scan_both_quote_states,
        f"outside {BLOCK_SCAN_SCHEMA}, inside {BLOCK_SCAN_SCHEMA}, end long",
        *("encoding", "delimiter", "body_start", "start", "stop"),
    )
    return (
        _resolve_record_spans(
            split_into_blocks(headers_df).withColumn("readings", scan_results)
        )
        .repartition(n_tasks)
        .withColumn(
            "body",
            _apply_file_udf(_read_text_range, "string", "encoding", "begin", "end"),
        )
        .select(
            "file_path", "is_decoded", "header", "body", "first_record_no", "piece_no"
        )
    )


def _resolve_record_spans(blocks_df: DataFrame) -> DataFrame:
    """Resolve each block's quote state and compute the byte range of each block in which a record starts."""
    ordered_window = Window.partitionBy("location").orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    end_state_if_outside = col("readings.outside.ends_in_quotes")
    end_state_if_inside = col("readings.inside.ends_in_quotes")
    # A block preserves the quote state, toggles it, or resets it to a fixed value regardless of how it started.
    # A block's initial state is therefore the state after the last reset, inverted once per toggle since then.
    toggle_count = zeroifnull(
        F.sum((end_state_if_outside & ~end_state_if_inside).cast("int")).over(
            preceding_window
        )
    )
    reset_state = when(
        end_state_if_outside == end_state_if_inside,
        end_state_if_outside.cast("int") + col("flips"),
    )
    starts_in_quotes = (
        zeroifnull(last(reset_state, ignorenulls=True).over(preceding_window))
        + col("flips")
    ) % 2 == 1
    resolved_scan = when(starts_in_quotes, col("readings.inside")).otherwise(
        col("readings.outside")
    )
    is_file_without_records = (col("stop") >= col("n_bytes")) & (
        col("first_record_no") == 0
    )
    # An unclosed quote makes the rest of the file a single record. Each later block is a continuation of it.
    file_window = Window.partitionBy("location")
    first_line_start = col("readings.outside.begin")
    is_continuation = (
        max_by("ends_in_quotes", "start").over(file_window)
        & (col("first_record_no") == F.sum("n_records").over(file_window))
        & (first_line_start < col("readings.end"))
    )
    return (
        blocks_df.withColumn("flips", toggle_count)
        .withColumn("reading", resolved_scan)
        .select("*", "reading.*")
        .withColumn(
            "first_record_no", zeroifnull(F.sum("n_records").over(preceding_window))
        )
        .withColumn("is_piece", is_continuation)
        .where((col("n_records") > 0) | col("is_piece") | is_file_without_records)
        .withColumn(
            "begin", when(col("is_piece"), first_line_start).otherwise(col("begin"))
        )
        .withColumn("end", coalesce(lead("begin").over(ordered_window), "n_bytes"))
        .withColumn("piece_no", count_if("is_piece").over(ordered_window).cast("int"))
        .withColumn("first_record_no", expr("first_record_no - int(is_piece)"))
    )


def _apply_file_udf(
    func: Callable[..., Any], return_type: str, *arg_cols: str
) -> Column:
    """Return a column that calls ``func`` with the file at each row's ``location`` and its ``arg_cols`` values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        location, *values = (array[0].as_py() for array in arrays)
        fs, path = open_in_task(location)
        with fs.open_input_file(path) as file:
            return pa.array([func(file, *values)], arrow_type)

    return apply_in_batches(
        lambda: process_batch, return_type, 1, col("location"), *map(col, arg_cols)
    )


def _read_byte_range(file: pa.NativeFile, begin: int, end: int) -> bytes:
    return file.read_at(end - begin, begin) if begin < min(end, file.size()) else b""


def _read_text_range(file: pa.NativeFile, encoding: str, begin: int, end: int) -> str:
    return _read_byte_range(file, begin, end).decode(encoding)


def _find_line_start(file: pa.NativeFile, encoding: str, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    line_feed = "\n".encode(encoding)
    if offset == 0:
        return 0
    position = offset - len(line_feed)
    while chunk := _read_byte_range(file, position, position + SEARCH_BYTES):
        for match in re.finditer(line_feed, chunk):
            if match.start() % len(line_feed) == 0:
                return position + match.end()
        position += SEARCH_BYTES
    return file.size()


def _detect_block_encoding(file: pa.NativeFile, start: int, stop: int) -> str:
    """Detect the encoding from the file's BOM (default UTF-8), or return latin-1 if the block fails to decode."""
    first_bytes = _read_byte_range(file, 0, 3)
    bom_encodings = (
        name for name, bom in BYTE_ORDER_MARKS.items() if first_bytes.startswith(bom)
    )
    encoding = next(bom_encodings, "utf-8")
    with suppress(UnicodeDecodeError):
        _read_text_range(
            file,
            encoding,
            _find_line_start(file, encoding, start),
            _find_line_start(file, encoding, stop),
        )
        return encoding
    return "latin-1"


def _read_header(file: pa.NativeFile, encoding: str) -> tuple[str | None, int]:
    """Return the first non-empty line and the byte offset after it."""
    bom = BYTE_ORDER_MARKS.get(encoding, b"")
    begin = len(bom) if _read_byte_range(file, 0, len(bom)) == bom else 0
    while begin < file.size():
        end = _find_line_start(file, encoding, begin + len("\n".encode(encoding)))
        if line := re.sub(r"\r?\n\Z", "", _read_text_range(file, encoding, begin, end)):
            return line, end
        begin = end
    return None, begin


def _scan_both_quote_states(
    file: pa.NativeFile,
    encoding: str,
    delimiter: str,
    body_start: int,
    start: int,
    stop: int,
) -> tuple:
    """Scan the lines that start in a block from both quote states; return both results and the end offset."""
    begin, end = (
        max(body_start, _find_line_start(file, encoding, offset))
        for offset in (start, stop)
    )
    text = _read_text_range(file, encoding, begin, end)
    record_re, unclosed_re = (
        re.compile(build_delimiter_pattern(template, delimiter))
        for template in (RECORD, UNCLOSED_RECORD)
    )
    outside_records = record_re.findall(text)
    inside_records = record_re.findall('"' + text)
    continuation_end = begin + len(inside_records[0][1:].encode(encoding))
    return (
        (
            begin,
            len(outside_records),
            bool(outside_records and unclosed_re.match(outside_records[-1])),
        ),
        (
            continuation_end,
            len(inside_records) - 1,
            bool(unclosed_re.match(inside_records[-1])),
        ),
        end,
    )
