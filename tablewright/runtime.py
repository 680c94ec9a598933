"""Session setup, shared scratch storage, and Spark tuning and execution helpers."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import as_schema
from tablewright.sources import filesystem

BYTES_PER_SCAN_TASK = 128 << 20
MIN_BYTES_PER_SCAN_TASK = 4 << 20
MIN_BYTES_PER_SPREAD_TASK = 256 << 10
MAX_FILES_TO_SPREAD = 4
MAX_SHUFFLE_PARTITIONS = 100_000
# Sorts and aggregations hold data uncompressed in memory, at roughly 10x its size on disk.
ROWS_PER_SORT_TASK = 200_000
STORED_BYTES_PER_SORT_TASK = 8 << 20
MAX_CONCURRENT_ACTIONS = 8
MAX_COLLECTED_BYTES = 512 << 20

# The JVM does not JIT-compile methods over 8,000 bytes, which a projection that rewrites every column exceeds.
# With this limit, Spark splits such a stage into small methods instead.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
SESSION_DEFAULTS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tablewright", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a UTC session. Without ``master``, the spark-submit cluster settings apply."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | settings
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session-wide settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``with_settings``, but apply only the settings that the session has not already set."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return with_settings(spark, defaults)


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting such as ``64m`` in bytes, falling back to Spark's default if it is unset."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shared_storage_root(spark: SparkSession) -> str:
    """The storage that all executors share: ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tablewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique directory path on shared storage, without creating the directory."""
    return filesystem.join(
        get_shared_storage_root(spark), "tablewright", f"{name}-{uuid.uuid4().hex}"
    )


def remove_on_exit(spark: SparkSession, folder: str) -> None:
    """Register a directory just created at a ``new_scratch_path`` for deletion when the application exits."""
    hadoop_fs, hadoop_path = filesystem.resolve_path(spark, folder)
    hadoop_fs.deleteOnExit(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by consumers that read whole rows. The result survives executor loss."""
    get_shared_storage_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that downstream reads benefit from column pruning.

    The data goes to a new scratch directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    df.write.parquet(scratch_path)
    remove_on_exit(spark, scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The ``spark.sql.shuffle.partitions`` of the session if it sets them, or else one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or core_count(spark)
    )


def task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the task count for an input size: one per core, fewer for tiny inputs and more for large ones."""
    parallelism = min(core_count(spark), math.ceil(n_bytes / MIN_BYTES_PER_SPREAD_TASK))
    return max(1, parallelism, math.ceil(n_bytes / BYTES_PER_SCAN_TASK))


def get_shuffle_settings(spark: SparkSession, input_path: str) -> dict[str, str]:
    """Return settings that size each shuffle partition to at most one scan task's share of the input."""
    filesystem.require_exists(spark, input_path)
    n_partitions = min(
        task_count(spark, filesystem.get_size_bytes(spark, input_path)),
        MAX_SHUFFLE_PARTITIONS,
    )
    return {"spark.sql.shuffle.partitions": str(n_partitions)}


@contextmanager
def tasks_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily scale partition counts with ``n_rows`` to bound task size in sorts, aggregations and joins.

    Existing session settings are kept only if they produce even smaller tasks. With a larger target
    partition size, AQE would coalesce the partitions back to about one per core.
    """
    n_tasks = min(math.ceil(n_rows / ROWS_PER_SORT_TASK), MAX_SHUFFLE_PARTITIONS)
    count_keys = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    )
    count_overrides = {
        name: str(n_tasks)
        for name in count_keys
        if n_tasks > int(spark.conf.get(name) or n_tasks)
    }
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": STORED_BYTES_PER_SORT_TASK,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": STORED_BYTES_PER_SORT_TASK,
        "spark.sql.autoBroadcastJoinThreshold": 2 * STORED_BYTES_PER_SORT_TASK,
        "spark.sql.files.maxPartitionBytes": 2 * STORED_BYTES_PER_SORT_TASK,
    }
    size_overrides = {
        name: str(limit)
        for name, limit in limits.items()
        if get_size_setting_bytes(spark, name) > limit
    }
    with with_settings(spark, count_overrides | size_overrides if n_tasks > 1 else {}):
        yield


def spread(df: DataFrame) -> DataFrame:
    """Repartition input from a few Parquet files across all cores before expensive per-row work.

    A scan cannot split a row group. Input whose scan is already parallel enough is returned without a shuffle.
    """
    spark = df.sparkSession
    # Only fetch the file names from the JVM if there are few of them.
    uris = [] if df.isStreaming else df._jdf.inputFiles()
    paths = [unquote(uri) for uri in uris] if len(uris) <= MAX_FILES_TO_SPREAD else []
    if not paths or not all(path.endswith(".parquet") for path in paths):
        return df
    file_sizes = {path: filesystem.get_size_bytes(spark, path) for path in paths}
    n_scan_tasks = sum(
        min(
            filesystem.count_row_groups(spark, path),
            math.ceil(n_bytes / MIN_BYTES_PER_SCAN_TASK),
        )
        for path, n_bytes in file_sizes.items()
    )
    target_partitions = task_count(spark, sum(file_sizes.values()))
    return (
        df.repartition(target_partitions)
        if 0 < 2 * n_scan_tasks <= target_partitions
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return run_pipelined(spark, actions)


def run_pipelined(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Like ``run_concurrently``, but submit each action as soon as the iterable yields it."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``max_rows`` and a distributed fallback is needed."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising ``ValueError`` if it is too large to send to every task."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows.")
    if table.nbytes > MAX_COLLECTED_BYTES:
        raise ValueError(f"{description} has more than {MAX_COLLECTED_BYTES:,} bytes.")
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting a Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
