"""Exact top-k maximum inner product search, using one KD-tree per shard of vectors.

Vectors are sharded by a few top-level median splits, so the shards' bounding boxes barely overlap. Each tree
is persisted as a file on shared storage. A task searches the shards sequentially for one block of similar
queries, tracking each query's kth best score, and loads only the shards whose upper bound can still beat one.
Shuffle volume is therefore linear in the number of vectors and queries: neither is replicated for every shard
or block it is compared with.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.batches import apply_in_batches
from tablewright.functions.columns import quoted_col
from tablewright.llm.kd_tree import (
    BlockSearch,
    to_padded_matrix,
    build_tree,
    split_at_medians,
)
from tablewright.runtime import (
    core_count,
    materialize,
    remove_on_exit,
    new_scratch_path,
)
from tablewright.sources import filesystem

ROOTS_DIR = "roots"
ROOT_SCHEMA = (
    "low array<long>, high array<long>, least_id long, shard long, file_name string"
)
SAMPLED_ROWS_PER_CELL = 64
MAX_SAMPLED_VALUES = 1 << 23
BOUNDS_PER_STEP = 1 << 23
MAX_ROOTS_PER_STEP = 4096
VECTORS_PER_CALL = 10_000


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Return null for a null vector or null/non-finite component."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda value: F.abs(value) < math.inf)
    return when(is_finite, transform(doubles, lambda value: floor(scale * value)))


@dataclass(frozen=True)
class KDIndex:
    """A sharded KD-tree index.

    ``folder`` is on shared scratch storage and contains one file per tree and a table of root bounding boxes.
    """

    folder: str
    n_shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str,
        vector_col: str,
        rows_per_shard: int = 16_000,
        leaf_size: int = 256,
    ) -> "KDIndex":
        """Index integer vectors by integer id. Splits break ties by id, so duplicate vectors cause no skew.

        Rows with a null id, vector or component are dropped, and other columns are ignored. Rows are
        deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are zero-padded.
        """
        if leaf_size < 2:
            raise ValueError("leaf_size must be at least 2.")
        spark = df.sparkSession
        index_dir = filesystem.qualify_path(spark, new_scratch_path(spark, "trees"))
        shards_df, n_shards = _partition_into_cells(
            df, id_col, vector_col, rows_per_shard, fewest_rows=4 * leaf_size
        )

        def write_tree(rows: pa.Table) -> pa.Table:
            (fs, base_path), file_name = (
                filesystem.open_in_task(index_dir),
                f"{uuid.uuid4().hex}.parquet",
            )
            fs.create_dir(base_path)
            pq.write_table(
                tree := build_tree(rows, leaf_size),
                f"{base_path}/{file_name}",
                filesystem=fs,
            )
            root = tree.select(["low", "high", "least_id"]).take([0])
            return root.append_column("shard", rows["cell"][:1]).append_column(
                "file_name", [[file_name]]
            )

        shards_df.groupBy("cell").applyInArrow(write_tree, ROOT_SCHEMA).write.parquet(
            f"{index_dir}/{ROOTS_DIR}"
        )
        remove_on_exit(spark, index_dir)
        return cls(index_dir, n_shards)

    def search(
        self,
        queries: DataFrame,
        id_col: str,
        vector_col: str,
        k: int,
        skip_own_id: bool = False,
        queries_per_block: int = 16_000,
    ) -> DataFrame:
        """Return each query's top k matches as ``query_id``, 1-based ``rank``, ``neighbour_id`` and ``score``.

        Ties are broken by the smaller id. If the index has fewer than k rows, all are returned; an empty
        index returns none. Queries are filtered and deduplicated like the indexed rows. Scores that overflow
        a long are clamped to +/-(2^63 - 1). If there are fewer query blocks than cores, each block's shards
        are split across several tasks.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        blocks_df, n_blocks = _partition_into_cells(
            queries, id_col, vector_col, queries_per_block, queries_per_block // 32
        )
        n_lanes = min(
            self.n_shards, math.ceil(core_count(queries.sparkSession) / n_blocks)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if block := [batch for batch in batches if len(batch)]:
                search = BlockSearch(pa.Table.from_batches(block), k, skip_own_id)
                self.walk(search, block[0]["lane"][0].as_py(), n_lanes)
                yield from search.result().to_batches()

        replicated_df = blocks_df.withColumn(
            "lane", explode(sequence(lit(0), lit(n_lanes - 1)))
        )
        partitioned_df = replicated_df.repartitionById(
            n_blocks * n_lanes, expr(f"int(cell * {n_lanes} + lane)")
        )
        candidates_df = partitioned_df.mapInArrow(
            search_partition, "query_id long, rank int, neighbour_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(
            desc("score"), "neighbour_id"
        )
        return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    def walk(self, search: BlockSearch, lane: int = 0, n_lanes: int = 1) -> set[int]:
        """Search the shards where ``shard % n_lanes == lane`` and return the ids of those that were loaded.

        Runs inside a task, for a single query block.
        """
        (fs, base_path), loaded_shards = filesystem.open_in_task(self.folder), set()

        def load_tree(i: int) -> pa.Table:
            loaded_shards.add(roots[i]["shard"])
            return pq.read_table(
                f"{base_path}/{roots[i]['file_name']}", filesystem=fs, use_threads=False
            )

        batches = ds.dataset(f"{base_path}/{ROOTS_DIR}", filesystem=fs).to_batches(
            use_threads=False
        )
        assigned_batches = (
            batch.filter(batch["shard"].to_numpy() % n_lanes == lane)
            for batch in batches
        )
        roots_per_step = min(
            MAX_ROOTS_PER_STEP, math.ceil(BOUNDS_PER_STEP / len(search.scores))
        )
        for roots in batched(
            (root for batch in assigned_batches for root in batch.to_pylist()),
            roots_per_step,
        ):
            search.visit(pa.Table.from_pylist(roots), load_tree)
        return loaded_shards


def _partition_into_cells(
    df: DataFrame, id_col: str, vector_col: str, max_rows: int, fewest_rows: int
) -> tuple[DataFrame, int]:
    """Group similar vectors into cells. Return the valid rows (``id``, ``vector``, ``cell``) and cell count.

    Cells contain up to roughly ``max_rows`` rows, or as few as ``fewest_rows`` if that improves parallelism.
    Splits are computed from a bounded sample, which affects performance but not results. If the sample is too
    small to provide all the splits, cells are subdivided by a hash of the id.
    """
    vectors_df = df.select(
        quoted_col(id_col).cast("long"), quoted_col(vector_col).cast("array<long>")
    ).toDF("id", "vector")
    valid_df = vectors_df.filter(col("id").isNotNull() & forall("vector", isnotnull))
    vectors_df = materialize(
        valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    )
    n_rows, n_dims = vectors_df.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    parallelism = min(core_count(df.sparkSession), n_rows // max(1, fewest_rows))
    if (target_cells := max(parallelism, math.ceil(n_rows / max_rows))) <= 1:
        return vectors_df.withColumn("cell", lit(0).cast("long")), 1
    depth = (target_cells - 1).bit_length()
    sample_size = min(SAMPLED_ROWS_PER_CELL << depth, MAX_SAMPLED_VALUES // n_dims)
    sample = vectors_df.filter(
        pmod(xxhash64("id"), lit(n_rows)) < sample_size
    ).toArrow()
    depth = min(depth, (len(sample) // SAMPLED_ROWS_PER_CELL).bit_length())
    _, splits = split_at_medians(
        sample["id"].to_numpy(), to_padded_matrix(sample["vector"]), depth
    )
    leaf = apply_in_batches(
        lambda: splits.leaves_of, "long", VECTORS_PER_CALL, col("id"), col("vector")
    )
    n_buckets = math.ceil(target_cells / (1 << depth))
    return (
        vectors_df.withColumn(
            "cell", leaf * n_buckets + pmod(F.hash("id"), lit(n_buckets))
        ),
        n_buckets << depth,
    )
