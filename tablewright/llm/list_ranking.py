"""Distributed list ranking: compute each element's position in a linked list too large for one machine."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, pmod, xxhash64

from tablewright.runtime import core_count, materialize

ELEMENTS_PER_BLOCK = 100_000


def rank_list(
    links: DataFrame, locality_key: Column, block_size: int = ELEMENTS_PER_BLOCK
) -> DataFrame:
    """Add a zero-based ``position`` to a materialized table of ``element`` and nullable ``successor``.

    Elements are hash-partitioned into blocks of about ``block_size``. Each task uses pointer jumping to rank
    the runs of consecutive elements in its block. The runs are contracted into a shorter list, which is ranked
    the same way, and the positions are then joined back. The first level partitions by ``locality_key``, which
    should co-locate small groups of adjacent elements. Later levels partition each link by the lower hash of
    its two endpoints, which shrinks any list by about a third per level, so total work is linear. Every level
    is materialized.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive.")
    levels = []
    partition_hash = xxhash64(locality_key)
    runs = links.withColumn("_length", lit(1).cast("long"))
    n_blocks = None
    while n_blocks != 1:
        n_blocks = max(
            1 if levels else core_count(links.sparkSession),
            math.ceil(runs.count() / block_size),
        )
        levels.append(
            _rank_within_blocks(
                runs.withColumn("_block", pmod(partition_hash, lit(n_blocks)))
            )
        )
        tails = levels[-1].filter("_is_tail")
        runs = tails.selectExpr(
            "_head AS element", "successor", "_offset + _length AS _length"
        )
        partition_hash = least(
            *(
                xxhash64(lit(len(levels)), endpoint)
                for endpoint in ("element", "successor")
            )
        )
    ranked = levels.pop().withColumn("position", col("_offset"))
    for level in reversed(levels):
        heads = ranked.selectExpr("element AS _head", "position").hint("merge")
        ranked = level.join(heads, "_head").withColumn(
            "position", expr("position + _offset")
        )
    return ranked.select(*links.columns, "position")


def _rank_within_blocks(links: DataFrame) -> DataFrame:
    schema = links.selectExpr(
        "*", "element AS _head", "_length AS _offset", "true AS _is_tail"
    ).schema
    return materialize(
        links.groupBy("_block").applyInArrow(_traverse_runs, schema.toNullable())
    )


def _traverse_runs(block: pa.Table) -> pa.Table:
    """Add each element's run head, its offset (cumulative length) from that head, and whether it is the tail."""
    successors = (
        pc.index_in(block["successor"], block["element"]).fill_null(-1).to_numpy()
    )
    linked_rows = np.flatnonzero(successors >= 0)
    heads = np.arange(len(block))
    offsets = np.zeros(len(block), np.int64)
    heads[successors[linked_rows]], offsets[successors[linked_rows]] = (
        linked_rows,
        block["_length"].to_numpy()[linked_rows],
    )
    for _ in range(len(block).bit_length()):
        heads, offsets = heads[heads], offsets + offsets[heads]
    if offsets[heads].any():
        raise ValueError("The links form a cycle.")
    new_columns = {
        "_head": block["element"].take(heads),
        "_offset": offsets,
        "_is_tail": successors < 0,
    }
    return pa.table(
        dict(zip(block.column_names, block.columns, strict=True)) | new_columns
    )
