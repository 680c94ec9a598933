"""Deterministic dataset splitting, shuffling and batching.

Randomness comes from hashing the seed with each row's unique key, so results are reproducible across
runs and task retries, regardless of row order or partitioning.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.columns import ColumnNames, as_list, columns
from tablewright.operators.ordering import number_rows, choose_num_ranges


def seeded_row_hash(key: ColumnNames, seed: int, *salt_cols: Column) -> Column:
    """Return a uniform 64-bit hash per row. Salt columns, such as an epoch number, give independent hashes."""
    return xxhash64(lit(seed).cast("long"), *salt_cols, *columns(as_list(key)))


def split_sizes(
    n_rows: int, holdout: float = 0.3, test_share: float = 0.5
) -> tuple[int, int, int]:
    """Return the train, validation and test row counts. The holdout and test sizes are both rounded up."""
    if not (0 <= holdout <= 1 and 0 <= test_share <= 1):
        raise ValueError("holdout and test_share must lie between 0 and 1.")
    n_holdout = math.ceil(Fraction(str(holdout)) * n_rows)
    n_test = math.ceil(Fraction(str(test_share)) * n_holdout)
    return n_rows - n_holdout, n_holdout - n_test, n_test


def split_dataset(
    df: DataFrame,
    key: ColumnNames,
    holdout: float = 0.3,
    test_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``split_name``, randomly assigning rows to train, validation or test in the exact ``split_sizes``.

    The full table is never sorted or shuffled. The hashes at the two split boundaries are computed from
    the key alone, and each row's hash is compared against them.
    """
    row_hash = seeded_row_hash(key, seed)
    tie_break = struct(*columns(as_list(key))).cast("string")
    n_rows = df.count()
    n_train, n_validation, _ = split_sizes(n_rows, holdout, test_share)
    hashes_df = df.select(row_hash.alias("draw"), tie_break.alias("tie_break"))
    boundaries = _find_hashes_at_ranks(
        hashes_df, n_rows, [n_train, n_train + n_validation]
    )

    def is_before_rank(rank: int) -> Column:
        if rank == n_rows:
            return lit(True)
        boundary_hash, boundary_tie_break = boundaries[rank]
        return (row_hash < boundary_hash) | (
            (row_hash == boundary_hash) & (tie_break < boundary_tie_break)
        )

    split = when(is_before_rank(n_train), "train").when(
        is_before_rank(n_train + n_validation), "validation"
    )
    return df.withColumn("split_name", split.otherwise("test"))


def _find_hashes_at_ranks(
    hashes_df: DataFrame, n_rows: int, ranks: Sequence[int]
) -> dict[int, tuple[int, str]]:
    """Return the hash and tie-breaker at each of the given zero-based ranks.

    The hashes are uniformly distributed, so binning by their high bits gives evenly sized bins.
    """
    n_bits = choose_num_ranges(hashes_df.sparkSession, n_rows).bit_length()
    binned_df = hashes_df.withColumn("bin", shiftright("draw", 64 - n_bits))
    bin_counts = sorted(binned_df.groupBy("bin").count().collect())
    offsets = list(accumulate((count for _, count in bin_counts), initial=0))
    bin_indices = {bisect_right(offsets, rank) - 1 for rank in ranks if rank < n_rows}
    if not bin_indices:
        return {}
    offset = coalesce(
        *(when(col("bin") == bin_counts[i].bin, offsets[i]) for i in bin_indices)
    ).cast("long")
    global_rank = (
        offset
        + row_number().over(Window.partitionBy("bin").orderBy("draw", "tie_break"))
        - 1
    )
    ranked_df = binned_df.filter(offset.isNotNull()).withColumn("position", global_rank)
    matches_df = ranked_df.filter(col("position").isin(*ranks))
    return {row.position: (row.draw, row.tie_break) for row in matches_df.collect()}


def split_counts(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return ``n_rows`` and any additional aggregates per split."""
    return df.groupBy("split_name").agg(F.count("*").alias("n_rows"), *agg_exprs)


def assign_batches(
    df: DataFrame,
    batch_size: int,
    order_by: ColumnNames,
    partition_by: ColumnNames = (),
) -> DataFrame:
    """Add zero-based ``position_no`` and ``batch_no`` in ``order_by`` order. A partial final batch is kept."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}.")
    numbered_df = number_rows(df, order_by, "position_no", partition_by)
    return numbered_df.withColumn("batch_no", expr(f"position_no DIV {batch_size:d}"))


def shuffled_batches(
    df: DataFrame, key: ColumnNames, batch_size: int, epochs: int = 1, seed: int = 0
) -> DataFrame:
    """Replicate the rows for each one-based ``epoch_no``, then shuffle and batch each epoch independently."""
    replicated_df = df.withColumn(
        "epoch_no", explode(sequence(lit(1), lit(epochs), lit(1)))
    )
    hashed_df = replicated_df.withColumn(
        "_draw", seeded_row_hash(key, seed, col("epoch_no"))
    )
    return assign_batches(
        hashed_df, batch_size, ["_draw", *as_list(key)], "epoch_no"
    ).drop("_draw")
