"""Read directories into DataFrames of paths and binary payloads, and write them back as files."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    lower,
    regexp_extract,
    replace,
    substr,
    try_element_at,
    url_decode,
)

from tablewright.functions.columns import quoted_col, constant
from tablewright.runtime import create_small_dataframe, task_count
from tablewright.sources import filesystem

ESCAPED_NAMES_MARKER = "_ESCAPED_NAMES"
# Matches names that Spark treats as hidden or in-progress files, path traversal, and empty path segments.
UNSAFE_PATH_PATTERN = re.compile(r"(?<![^/])[._/]|_(?![^/])|/\Z")
# Names over the file system's length limit are split at this marker and continue in a subdirectory.
NAME_SPLIT_MARKER = "%/%"
OVERLONG_NAME_PATTERN = re.compile("[^/]{200}(?=[^/]{20})")

# Spark's file sources skip files with these names, and everything under directories with these names.
HIDDEN_PATH_PATTERN = re.compile(r"/(?:\.|_(?![^/]*=|metadata|common_metadata))")
# Metadata and temporary files left by Spark, Hadoop, version control and desktop tools.
IGNORED_PATH_PATTERN = re.compile(
    r"/(?:_SUCCESS|_temporary|_spark_metadata|\.git|\.ipynb_checkpoints|\.DS_Store|\._[^/]*)(?![^/])|\.crc\Z"
)
MAX_HIDDEN_FILES = 100_000

# Maps the file extensions supported for scoring to their media kind.
MEDIA_KINDS = {"ppm": "image", "wav": "audio"}


def read_files(spark: SparkSession, path: str, name_pattern: str = "*") -> DataFrame:
    """Read a file, or all non-empty files under a directory, as ``file_path``, ``location``, ``n_bytes``, ``payload``.

    ``file_path`` is relative to the directory. Files are opened only if the query uses ``payload``, and
    filters on ``n_bytes`` are applied first. Names starting with ``_`` or ``.`` are included unless they
    match ``IGNORED_PATH_PATTERN``.
    """
    filesystem.require_exists(spark, path)
    root = filesystem.qualify_path(spark, path)
    if not filesystem.is_folder(spark, path):
        root = root.rpartition("/")[0]
    relative_path = substr("location", lit(len(root.rstrip("/")) + 2))
    files_df = _read_visible_files(spark, path, name_pattern)
    if filesystem.exists(spark, filesystem.join(root, ESCAPED_NAMES_MARKER)):
        relative_path = url_decode(replace(relative_path, lit(NAME_SPLIT_MARKER)))
    elif hidden_files := _list_hidden_files(spark, path, root, name_pattern):
        n_tasks = task_count(spark, sum(n_bytes for _, n_bytes in hidden_files))
        hidden_df = create_small_dataframe(
            spark, hidden_files, "location string, n_bytes long"
        ).repartition(n_tasks)
        files_df = files_df.unionByName(
            hidden_df.withColumn(
                "payload", arrow_udf(_read_payloads, "binary")("location")
            )
        )
    return files_df.select(relative_path.alias("file_path"), "*")


def _read_visible_files(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    files_df = spark.read.load(
        str(path), "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return files_df.selectExpr(
        "path AS location", "length AS n_bytes", "content AS payload"
    )


def _list_hidden_files(
    spark: SparkSession, path: str, root: str, name_pattern: str
) -> list[tuple[str, int]]:
    """List the files that Spark's readers skip, walking the tree only if visible and total sizes differ."""
    [n_visible_bytes] = _read_visible_files(spark, path).agg(F.sum("n_bytes")).first()
    if n_visible_bytes == filesystem.get_size_bytes(spark, path):
        return []
    offset = len(root.rstrip("/"))
    matches = (
        (location, n_bytes)
        for location, n_bytes in filesystem.walk(spark, path, name_pattern)
        if n_bytes
        and HIDDEN_PATH_PATTERN.search(location, offset)
        and not IGNORED_PATH_PATTERN.search(location, offset)
    )
    if (
        len(hidden_files := list(islice(matches, MAX_HIDDEN_FILES + 1)))
        > MAX_HIDDEN_FILES
    ):
        raise ValueError(
            f"Over {MAX_HIDDEN_FILES:,} names below {path} start with _ or .; rename them."
        )
    return hidden_files


def _read_payloads(locations: pa.Array) -> pa.Array:
    def read_file(location: str) -> bytes:
        arrow_fs, path = filesystem.open_in_task(location)
        with arrow_fs.open_input_file(path) as file:
            return file.read()

    return pa.array(map(read_file, locations.to_pylist()), pa.binary())


def escape_path(relative_path: str) -> str:
    escaped = UNSAFE_PATH_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", quote(relative_path, safe="/ ")
    )
    return (
        OVERLONG_NAME_PATTERN.sub(lambda match: match[0] + NAME_SPLIT_MARKER, escaped)
        or NAME_SPLIT_MARKER
    )


def write_payload_files(
    df: DataFrame,
    folder: str,
    path_col: str = "file_path",
    payload_col: str = "payload",
) -> str:
    """Write each non-null payload from the executors to its relative path under a new ``folder``.

    Paths come from the data, so unsafe characters are percent-encoded to prevent path traversal and names
    that Spark treats as hidden. A marker file tells ``read_files`` to decode the names.
    """
    root = create_escaped_folder(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_file = make_file_writer(root)
        for batch in batches:
            for relative_path, content in zip(*batch.columns, strict=True):
                write_file(relative_path.as_py(), [content.as_buffer()])
        yield from ()

    non_null_df = df.select(quoted_col(path_col), quoted_col(payload_col)).filter(
        quoted_col(payload_col).isNotNull()
    )
    non_null_df.mapInArrow(write_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()
    return root


def create_escaped_folder(spark: SparkSession, folder: str) -> str:
    """Create an output directory for ``make_file_writer`` and return its fully qualified path."""
    if filesystem.list_dir(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty: its files would be taken for rows of the table."
        )
    root = filesystem.qualify_path(spark, folder)
    filesystem.touch(spark, filesystem.join(root, ESCAPED_NAMES_MARKER))
    return root


def make_file_writer(root: str) -> Callable[[str, Iterable[bytes]], None]:
    """Return a function, for use inside a task, that atomically writes chunks to a path relative to ``root``."""
    arrow_fs, base_path = filesystem.open_in_task(root)

    def write_file(relative_path: str, chunks: Iterable[bytes]) -> None:
        target_path = f"{base_path}/{escape_path(relative_path)}"
        parent_dir = target_path.rpartition("/")[0]
        arrow_fs.create_dir(parent_dir)
        # Readers skip this hidden name, so a failed attempt never exposes a partial file.
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(temp_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
        arrow_fs.move(temp_path, target_path)

    return write_file


def read_media(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read non-empty image and audio files as ``media_path``, ``media_kind``, ``n_bytes``, ``payload``.

    Files are filtered by extension (case-insensitive) during listing, so other files are never opened.
    """
    extension_globs = (
        "".join(f"[{letter}{letter.upper()}]" for letter in extension)
        for extension in MEDIA_KINDS
    )
    files_df = read_files(spark, folder, f"*{{{','.join(extension_globs)}}}")
    path = col("file_path")
    extension = lower(regexp_extract(path, r"\.([A-Za-z]+)\z", 1))
    kind = try_element_at(constant(MEDIA_KINDS, "map<string, string>"), extension)
    media_df = files_df.select(
        path.alias("media_path"), kind.alias("media_kind"), "n_bytes", "payload"
    )
    return media_df.filter(col("media_kind").isNotNull() & (col("n_bytes") > 0))
