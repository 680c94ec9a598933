"""Deterministic partitioning and ordering of training rows, so that fits are reproducible across clusters.

MLlib stacks adjacent rows of a partition into blocks and weights all blocks equally, so its result depends
on the partitioning and order of its input. Those in turn depend on file sizes and the number of cores.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tablewright.functions.columns import columns
from tablewright.runtime import MAX_SHUFFLE_PARTITIONS, checkpoint

VALUES_PER_BUCKET = 1 << 21
# Small tables still get several buckets, to use the cores of a single machine.
MIN_VALUES_PER_BUCKET = 1 << 13
BUCKETS_OF_SMALL_TABLES = 8


@dataclass(frozen=True)
class Layout:
    """Hash-partitions rows on all columns into ``n_buckets`` partitions, each sorted by that hash.

    ``n_rows`` and ``digest`` (the sum of the row hashes) form a fingerprint for checking whether another
    table has the same rows. Rows should include a unique ID, otherwise duplicates land in the same bucket.
    """

    n_rows: int
    digest: str
    n_buckets: int

    @classmethod
    def of(cls, df: DataFrame, values_per_row: int) -> "Layout":
        """Compute the layout in one pass, from the data alone."""
        n_rows, hash_sum = df.agg(
            count("*"), F.sum(_row_hash(df).cast("decimal(38)"))
        ).first()
        n_values = n_rows * values_per_row
        min_buckets = min(
            BUCKETS_OF_SMALL_TABLES, math.ceil(n_values / MIN_VALUES_PER_BUCKET)
        )
        n_buckets = max(1, min_buckets, math.ceil(n_values / VALUES_PER_BUCKET))
        return cls(n_rows, str(hash_sum or 0), min(n_buckets, MAX_SHUFFLE_PARTITIONS))

    def has_same_rows_as(self, other: "Layout") -> bool:
        return (self.n_rows, self.digest) == (other.n_rows, other.digest)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition, sort and checkpoint ``df`` in this layout, which survives executor loss."""
        bucket = pmod(_row_hash(df), lit(self.n_buckets)).cast("int")
        partitioned_df = df.repartitionById(self.n_buckets, bucket)
        return checkpoint(
            partitioned_df.sortWithinPartitions(_row_hash(df), *columns(df.columns))
        )


def _row_hash(df: DataFrame) -> Column:
    return xxhash64(*columns(df.columns))
