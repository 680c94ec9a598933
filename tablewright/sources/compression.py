"""Decompress files to scratch storage so that they can be read in parallel.

Compressed streams are not splittable, so each file is decompressed by a single task. That task only
decompresses, holding one chunk in memory at a time. The much more expensive record parsing is then
parallelized as for any uncompressed file.
"""

import bz2
import gzip
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    try_element_at,
)

from tablewright.functions.batches import BatchFunction, apply_in_batches
from tablewright.functions.columns import constant
from tablewright.runtime import (
    materialize,
    remove_on_exit,
    new_scratch_path,
    task_count,
)
from tablewright.sources import filesystem
from tablewright.sources.files import (
    make_file_writer,
    read_files,
    create_escaped_folder,
)

UNCOMPRESSED = "none"
# Maps file extensions to compression codecs.
COMPRESSIONS = {"gz": "gzip", "bz2": "bzip2", "xz": "xz", "zip": "zip", "zst": "zstd"}
CHUNK_BYTES = 1 << 20
ESTIMATED_COMPRESSION_RATIO = 4
FILES_PER_CALL = 64
# Exceptions the codecs raise for files that are truncated, corrupt, encrypted or in another format.
CODEC_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)


class CorruptFileError(Exception):
    """The file's content is invalid, so retrying would not help."""


class StorageError(Exception):
    """Reading from storage failed. The task must fail and be retried instead of marking the file as corrupt."""


class DecompressionResult(NamedTuple):
    """Decompressed ``files`` in ``read_files`` format, plus ``file_path`` and ``defect`` for each corrupt file."""

    files: DataFrame
    damaged: DataFrame


def detect_compression(path: Column) -> Column:
    """Return the codec in ``COMPRESSIONS`` for the path's last extension (case-insensitive), or ``none``."""
    extension = lower(regexp_extract(path, r"\.([A-Za-z0-9]+)\z", 1))
    codec = try_element_at(constant(COMPRESSIONS, "map<string, string>"), extension)
    return coalesce(codec, lit(UNCOMPRESSED))


def decompress_files(files_df: DataFrame, n_bytes: int) -> DecompressionResult:
    """Decompress the listed files, totaling ``n_bytes`` compressed, to shared scratch storage.

    Each file keeps its ``file_path``. A corrupt file, or a zip archive without exactly one member, produces
    no output file, even if it is partially readable.
    """
    spark = files_df.sparkSession
    root = create_escaped_folder(spark, new_scratch_path(spark, "decompressed"))
    remove_on_exit(spark, root)

    def make_decompressor() -> BatchFunction:
        write_file = make_file_writer(root)

        def try_decompress(
            location: str, relative_path: str, compression: str
        ) -> str | None:
            try:
                return write_file(
                    relative_path, iter_decompressed_chunks(location, compression)
                )
            except CorruptFileError as error:
                return f"damaged {compression} file: {error}"

        return lambda *arrays: pa.array(
            map(try_decompress, *(array.to_pylist() for array in arrays)), pa.string()
        )

    input_cols = col("location"), col("file_path"), detect_compression(col("file_path"))
    paths_df = files_df.select("location", "file_path").repartition(
        task_count(spark, ESTIMATED_COMPRESSION_RATIO * n_bytes)
    )
    defect = apply_in_batches(make_decompressor, "string", FILES_PER_CALL, *input_cols)
    corrupt_df = materialize(
        paths_df.select("file_path", defect.alias("defect")).filter(
            "defect IS NOT NULL"
        )
    )
    return DecompressionResult(read_files(spark, root), corrupt_df)


def iter_decompressed_chunks(location: str, compression: str) -> Iterator[bytes]:
    """Yield a file's decompressed content in chunks, including all concatenated streams."""
    arrow_fs, path = filesystem.open_in_task(location)
    with arrow_fs.open_input_file(path) as file:
        try:
            with _OPENERS[compression](
                io.BufferedReader(_StorageErrorWrapper(file), CHUNK_BYTES)
            ) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    yield chunk
        except CODEC_ERRORS as error:
            raise CorruptFileError(error) from error


class _StorageErrorWrapper(io.RawIOBase):
    """Re-raises storage read errors as ``StorageError``, since codecs raise the same exception types."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(error) from error


def _open_single_zip_member(file: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(file)
    if len(members := archive.infolist()) != 1:
        raise CorruptFileError(f"it has {len(members)} members instead of one")
    return archive.open(members[0])


_OPENERS: dict[str, Callable[[BinaryIO], BinaryIO]] = {
    "gzip": gzip.open,
    "bzip2": bz2.open,
    "xz": lzma.open,
    "zip": _open_single_zip_member,
    "zstd": lambda file: pa.CompressedInputStream(file, "zstd"),
}
