"""File system utilities for any storage that Spark is configured to access."""

from collections.abc import Iterator
from contextlib import closing

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
MAX_SMALL_FILE_BYTES = 64 << 20


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist.")


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.getFileStatus(hadoop_path).isDirectory()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it is missing. For a file, list its own name."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    statuses = (
        hadoop_fs.listStatus(hadoop_path) if hadoop_fs.exists(hadoop_path) else []
    )
    return sorted(status.getPath().getName() for status in statuses)


def walk(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> Iterator[tuple[str, int]]:
    """Recursively yield the fully qualified path and size of each file whose name matches ``name_pattern``."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(name_pattern)
    statuses = hadoop_fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        if glob_filter.accept(location := status.getPath()):
            yield location.toString(), status.getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, in the form that Spark's file sources report."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups (independently readable units) in a Parquet file."""
    _, hadoop_path = resolve_path(spark, path)
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_cls.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        return reader.getRowGroups().size()


def read_bytes(
    spark: SparkSession, path: str, max_bytes: int = MAX_SMALL_FILE_BYTES
) -> bytes:
    """Read a small file into memory, raising ``ValueError`` if it exceeds ``max_bytes``."""
    require_exists(spark, path)
    if get_size_bytes(spark, path) > max_bytes:
        raise ValueError(f"{path} has more than {max_bytes:,} bytes.")
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    with closing(hadoop_fs.create(hadoop_path)) as file:
        file.write(content)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the fully qualified paths that match a glob pattern, in sorted order."""
    hadoop_fs, hadoop_path = resolve_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in hadoop_fs.globStatus(hadoop_path) or []
    )


def list_committed_partitions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the sorted values N of the ``name=N`` partition directories that have a ``_SUCCESS`` marker."""
    hadoop_fs, pattern = resolve_path(spark, join(folder, f"{name}=*", "_SUCCESS"))
    markers = hadoop_fs.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().partition("=")[2])
        for marker in markers
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, creating parent directories as needed."""
    write_bytes(spark, path, b"")


def open_in_task(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and path, for tasks that have no JVM access."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, relative_path = remainder.lstrip("/").partition("/")
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return arrow_fs, join(root, relative_path)
