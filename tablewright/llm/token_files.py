"""Store a tokenized corpus as binary shards with random access to individual tokens.

A folder contains ``shards/*.dac`` and a Parquet ``manifest`` that lists them in order. Each shard is a
sequence of little-endian 64-bit words:

    header: magic number; document count; null id count (those documents come first)
    body: document ids; per-document token end offsets; all tokens as directly addressable codes

Each task attempt uses unique shard names, and only attempts that Spark commits appear in the manifest.
At worst, a lost executor leaves an orphaned file.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    lit,
    xxhash64,
)

from tablewright.functions.batches import (
    BatchFunction,
    iter_bounded_slices,
    from_ragged,
    lengths_to_offsets,
    to_ragged,
)
from tablewright.functions.columns import quoted_col
from tablewright.llm.addressable_codes import AddressableCodes, encode_addressable
from tablewright.llm.file_words import WORD_DTYPE, FileWords, Words
from tablewright.llm.texts import TEXTS_PER_CALL, sanitized_text
from tablewright.llm.word_cache import ENCODED_BYTES_PER_CALL, share_encoder_per_worker
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import RangeWindow
from tablewright.runtime import materialize, task_count
from tablewright.sources import filesystem
from tablewright.sources.tables import OutputFolder

MAGIC = int.from_bytes(b"TWDAC001", "little")
HEADER_WORDS = 3
TOKENS_PER_SHARD = 1 << 22
POSITIONS_PER_PAGE = 1 << 22


class Shard(NamedTuple):
    """An open shard file: document ids, token offsets (ending with the total count) and tokens."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: AddressableCodes

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Memory-map a local shard or fetch a remote one. ``path`` must have a URI scheme. Does not need Spark."""
        storage, fs_path = filesystem.open_in_task(path)
        is_local = isinstance(storage, fs.LocalFileSystem)
        with (
            pa.memory_map(fs_path) if is_local else storage.open_input_file(fs_path)
        ) as file:
            words = np.frombuffer(file.read_buffer(), WORD_DTYPE)
        n_documents, n_null_ids = _parse_header_counts(words, path)
        doc_ids, end_offsets, codes = np.split(
            words[HEADER_WORDS:], [n_documents, 2 * n_documents]
        )
        doc_ids = pa.array(
            doc_ids.view(np.int64), mask=np.arange(n_documents) < n_null_ids
        )
        return cls(
            doc_ids, np.append(0, end_offsets.view(np.int64)), AddressableCodes(codes)
        )


def read_tokens(path: str, positions: np.ndarray) -> np.ndarray:
    """Read the tokens at ``positions`` in a shard, using range reads to fetch only the required words."""
    storage, fs_path = filesystem.open_in_task(path)
    with storage.open_input_file(fs_path) as file:
        words = FileWords.of(file)
        n_documents, _ = _parse_header_counts(words, path)
        return AddressableCodes(words[HEADER_WORDS + 2 * n_documents :]).take(positions)


def _parse_header_counts(words: Words, path: str) -> list[int]:
    header = np.asarray(words[:HEADER_WORDS]).tolist()
    if len(header) < HEADER_WORDS or header[0] != MAGIC:
        raise ValueError(f"{path} is not a token shard.")
    return header[1:]


def _write_shard(path: str, documents: pa.Table) -> dict[str, int]:
    doc_ids = documents["doc_id"].combine_chunks()
    tokens, offsets = to_ragged(documents["ids"].combine_chunks())
    header = np.array([MAGIC, len(doc_ids), doc_ids.null_count], WORD_DTYPE)
    storage, fs_path = filesystem.open_in_task(path)
    storage.create_dir(fs_path.rpartition("/")[0])
    with storage.open_output_stream(fs_path) as file:
        for words in (
            header,
            doc_ids.fill_null(0).to_numpy(),
            offsets[1:],
            encode_addressable(tokens),
        ):
            file.write(words.astype(WORD_DTYPE, copy=False).data)
        return {
            "n_documents": len(doc_ids),
            "n_tokens": len(tokens),
            "n_bytes": file.tell(),
        }


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], tokens_per_shard: int
) -> Iterator[pa.Table]:
    """Group documents into tables, ending each with the document that reaches ``tokens_per_shard``."""
    buffer, remaining_tokens = [], tokens_per_shard
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.maximum(
                batch["ids"].value_lengths().to_numpy(), 1
            ).cumsum()
            n_rows = min(
                int(cumulative_tokens.searchsorted(remaining_tokens)) + 1, len(batch)
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], tokens_per_shard
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per shard with its ``path``, ``start`` (global token offset) and counts."""
        shard_folder = filesystem.qualify_path(
            self.spark, filesystem.join(self.folder, "shards")
        )
        manifest_df = self.spark.read.parquet(filesystem.join(self.folder, "manifest"))
        return manifest_df.withColumn(
            "path", concat_ws("/", lit(shard_folder), "file_name")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for manifest_row in (row for batch in batches for row in batch.to_pylist()):
                doc_ids, offsets, tokens = Shard.open(manifest_row["path"])
                buffers = (4 * offsets).astype(np.int32), tokens.to_numpy().astype(
                    "<u4", copy=False
                )
                ids = pa.Array.from_buffers(
                    pa.binary(), len(doc_ids), [None, *map(pa.py_buffer, buffers)]
                )
                start = manifest_row["start"] + offsets[:-1]
                n_tokens = np.diff(offsets)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start,
                        "n_tokens": n_tokens,
                        "ids": ids,
                    }
                )

        manifest_df = self.manifest()
        [n_bytes] = manifest_df.agg(F.sum("n_bytes")).first()
        shards_df = manifest_df.select("path", "start").repartition(
            task_count(self.spark, n_bytes or 0)
        )
        return shards_df.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(
        self, positions_df: DataFrame, position_col: str = "position"
    ) -> DataFrame:
        """Return ``position`` and ``token_id`` for each distinct zero-based position within the corpus.

        Only the chunks for these tokens are fetched. Shards are located by an equi-join on the page number.
        """

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                by_shard = (
                    pa.table(batch)
                    .group_by(["path", "start"])
                    .aggregate([("position", "list")])
                )
                for path, start, positions in zip(*by_shard.columns, strict=True):
                    token_ids = read_tokens(
                        path.as_py(), positions.values.to_numpy() - start.as_py()
                    )
                    yield pa.record_batch(
                        {
                            "position": positions.values,
                            "token_id": token_ids.astype(np.int64),
                        }
                    )

        page_range_expr = f"sequence(start DIV {POSITIONS_PER_PAGE}, (start + n_tokens) DIV {POSITIONS_PER_PAGE})"
        pages_df = (
            self.manifest()
            .selectExpr(
                f"explode({page_range_expr}) AS page",
                "struct(path, start, n_tokens) AS shard",
            )
            .groupBy("page")
            .agg(collect_list("shard").alias("shards"))
        )
        requested_df = positions_df.select(
            quoted_col(position_col).cast("long").alias("position")
        ).distinct()
        requested_df = requested_df.withColumn(
            "page", expr(f"position DIV {POSITIONS_PER_PAGE}")
        )
        return (
            join_lookup(requested_df, pages_df, "page", "position")
            .repartition("page")
            .select("position", inline("shards"))
            .filter("position >= start AND position < start + n_tokens")
            .sortWithinPartitions("position")
            .mapInArrow(lookup_tokens, "position long, token_id long")
        )


def write_token_files(
    df: DataFrame,
    folder: str,
    load_encoder: Callable[[], BatchFunction],
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    min_ranges: int = 1,
) -> TokenFiles:
    """Encode each text in full, append ``end_id``, and write the token ids in ascending integer ``id_col`` order.

    A null or empty text yields only the end id. Every row is written: null ids sort first, and rows with
    the same id are ordered by text hash. Documents are never split, so a shard may exceed ``tokens_per_shard``
    by less than the length of its last document. The texts are range-partitioned by id in a single shuffle,
    using the session's shuffle partition count or ``min_ranges``, whichever is larger.

    Other columns are ignored, and empty input produces no shards. Writing to the same folder again overwrites
    the manifest; the previous shards are orphaned and left for the caller to delete.
    """
    spark = df.sparkSession
    output = OutputFolder.claim(spark, folder)
    shard_folder = filesystem.qualify_path(spark, output.path("shards"))
    get_encoder = share_encoder_per_worker(spark, load_encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(
            batches, TEXTS_PER_CALL, ENCODED_BYTES_PER_CALL
        ):
            ids, offsets = to_ragged(get_encoder()(batch["text"]))
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": from_ragged(ids, offsets)}
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for shard_no, documents in enumerate(
            _group_into_shards(encode_batches(batches), tokens_per_shard)
        ):
            file_name = f"{partition_id:06d}-{shard_no:04d}-{attempt_id}.dac"
            counts = _write_shard(filesystem.join(shard_folder, file_name), documents)
            manifest_row = {
                "range_no": partition_id,
                "shard_no": shard_no,
                "file_name": file_name,
                **counts,
            }
            yield pa.RecordBatch.from_pylist([manifest_row])

    manifest_schema = "range_no long, shard_no long, file_name string, n_documents long, n_tokens long, n_bytes long"
    sort_keys = "doc_id", xxhash64("text")
    # Without an explicit partition count, Spark can coalesce small partitions.
    partition_args = (
        [min_ranges]
        if min_ranges > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    shards_df = materialize(
        df.select(
            quoted_col(id_col).cast("long").alias("doc_id"),
            sanitized_text(text_col).alias("text"),
        )
        .repartitionByRange(*partition_args, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, manifest_schema)
    )
    window = RangeWindow(shards_df, ["range_no", "shard_no"])
    n_tokens = col("n_tokens")
    output.store(
        "manifest",
        window.with_columns({"start": window.running_sum(n_tokens) - n_tokens}),
    )
    return TokenFiles(spark, output.root)
