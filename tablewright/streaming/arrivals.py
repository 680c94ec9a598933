"""Helpers for replaying stored tables as streams and deduplicating redelivered records."""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.runtime import core_count
from tablewright.sources import filesystem

MIN_BYTES_PER_CHUNK = 256 << 10
MAX_ROWS_PER_CHUNK = 1_000_000
MAX_BATCH_BYTES_PER_CORE = 1 << 30


def replay_as_stream(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    schema: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Read a Parquet table, which may receive new files, as a stream of roughly ``n_batches`` or more batches.

    Spark never splits a file across micro-batches. So that even a single-file table yields several, the first
    run splits one file into chunks under ``staging_dir``. All other files, existing or new, are streamed in
    place, which keeps both sources stable for the lifetime of a checkpoint. Files are tracked by path, so a
    table that will grow must be a directory from the start.
    """
    df = spark.read.load(path, "parquet", schema)
    chunks_dir = filesystem.join(staging_dir, "pieces")
    manifest_path = filesystem.join(staging_dir, "cut_file.json")
    is_dir = filesystem.is_folder(spark, path)
    if not filesystem.exists(spark, filesystem.join(staging_dir, "_SUCCESS")):
        manifest = [*_split_file_into_chunks(df, chunks_dir, n_batches), is_dir]
        filesystem.write_bytes(spark, manifest_path, json.dumps(manifest).encode())
        filesystem.touch(spark, filesystem.join(staging_dir, "_SUCCESS"))
    chunked_file, chunks_per_batch, was_dir = json.loads(
        filesystem.read_bytes(spark, manifest_path)
    )
    if is_dir != was_dir:
        raise ValueError(
            f"{path} changed between file and folder, so rows already read would count again."
        )
    target_bytes = math.ceil(filesystem.get_size_bytes(spark, path) / n_batches)
    bytes_per_batch = max(
        1, min(target_bytes, MAX_BATCH_BYTES_PER_CORE * core_count(spark))
    )
    if not is_dir:
        # A streaming file source must be a directory or a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    staged_stream = spark.readStream.load(
        chunks_dir, "parquet", df.schema, maxFilesPerTrigger=chunks_per_batch
    )
    source_stream = spark.readStream.load(
        path, "parquet", df.schema, maxBytesPerTrigger=bytes_per_batch
    )
    return staged_stream.unionByName(
        source_stream.filter(col("_metadata.file_path") != chunked_file)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late a duplicate arrives.

    Spark's streaming deduplication does no partial aggregation before its shuffle. Duplicates are therefore
    dropped map-side first, so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def _split_file_into_chunks(
    df: DataFrame, output_dir: str, n_batches: int
) -> tuple[str, int]:
    """Copy one file, preserving row order, into enough chunks for each batch to use several cores.

    Returns the source file's path (empty if the table has no rows) and the number of chunks per batch.
    """
    path, n_bytes = df.select("_metadata.file_path", "_metadata.file_size").first() or (
        "",
        0,
    )
    file_df = df.filter(col("_metadata.file_path") == path)
    chunks_per_batch = max(
        1,
        min(core_count(df.sparkSession), n_bytes // (n_batches * MIN_BYTES_PER_CHUNK)),
    )
    rows_per_chunk = min(
        math.ceil(file_df.count() / (n_batches * chunks_per_batch)), MAX_ROWS_PER_CHUNK
    )
    file_df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_chunk).parquet(
        output_dir
    )
    return path, chunks_per_batch
