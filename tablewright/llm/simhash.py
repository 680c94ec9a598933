"""SimHash near-duplicate detection: link documents whose 64-bit fingerprints have a small Hamming distance.

Fingerprints are split into blocks. Two fingerprints within distance d differ in at most d blocks, so joining
on every combination of all but d blocks finds every near-duplicate pair (Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tablewright.functions.batches import ragged_indices, to_ragged
from tablewright.llm.components import connected_components, build_star_forest
from tablewright.llm.grouping import with_group_aggregates
from tablewright.llm.texts import document_key, map_texts, unique_column_name
from tablewright.operators.lookups import join_lookup
from tablewright.runtime import materialize

FINGERPRINT_BITS = 64
SHINGLES_PER_STEP = 1 << 15
PAIRS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash fingerprinting and near-duplicate search.

    ``shared_blocks`` and ``cell_size`` affect performance only, never the result. With the defaults, each
    distinct fingerprint is assigned to 20 buckets keyed on about 32 bits. More shared blocks produce more,
    longer keys and fewer false-positive candidates. A bucket larger than ``cell_size`` is split into cells,
    and the pairs of cells are hash-partitioned across tasks for comparison.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shared_blocks: int = 3
    cell_size: int = 256

    def __post_init__(self):
        if min(self.shingle_words, self.shared_blocks, self.cell_size) < 1:
            raise ValueError(
                "shingle_words, shared_blocks and cell_size must be positive."
            )
        if not 0 <= self.max_distance <= FINGERPRINT_BITS - self.shared_blocks:
            raise ValueError(
                f"max_distance must lie between 0 and {FINGERPRINT_BITS - self.shared_blocks}."
            )

    def fingerprint(self, text_col: str) -> Column:
        """Return each text's fingerprint as a long: the bits set in over half of its XXH64 shingle hashes.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
        ``shingle_words`` is a single shingle. A null text or one with no words has fingerprint 0.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            majority_bits = [
                self._majority_bits(text.as_py())
                for text in texts.cast(pa.large_binary())
            ]
            return pa.array(np.packbits(majority_bits, axis=1).view("<i8").ravel())

        return map_texts(lambda: fingerprint_batch, "long", text_col)

    def groups(
        self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's ``id_col``, ``fingerprint`` and ``component_id`` (the minimum id in its component).

        Equal fingerprints are linked, so exact duplicates share a group, as do all texts with no words.
        Duplicate rows are preserved, and null ids sort first. Other columns are ignored, and empty input
        produces empty output.
        """
        members_df = self._members(df, id_col, text_col)
        id_columns = col("key.id").alias(id_col), col("first.id").alias("component_id")
        return members_df.select(id_columns[0], "fingerprint", id_columns[1])

    def deduplicate(
        self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep exactly one row with the minimum id from each group, preserving all columns."""
        key = unique_column_name(df, "_key")
        duplicates_df = materialize(
            self._members(df, id_col, text_col)
            .filter("key != first")
            .select("key")
            .toDF(key)
        )
        # Duplicate rows are dropped before the shuffle. The join reuses that shuffle only if the key types match.
        keyed_df = df.withColumn(
            key, document_key(id_col, text_col).cast(duplicates_df.schema[key].dataType)
        )
        return (
            keyed_df.dropDuplicates([key])
            .join(duplicates_df, key, "left_anti")
            .drop(key)
        )

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return edges with the same connected components as the graph of all near-duplicate pairs.

        The input must be a materialized table of distinct fingerprints. Each task reduces the pairs it finds
        to a forest, so a dense cluster produces few edges.
        """
        keys = [
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
            for mask in self.block_masks()
        ]
        bucketed_df = fingerprints_df.select(
            "fingerprint", explode(array(*keys)).alias("bucket")
        )
        aggregates = {"n_cells": ceil(count("*") / self.cell_size)}
        cells_df = (
            with_group_aggregates(
                bucketed_df, "bucket", ["fingerprint"], aggregates, min_rows=2
            )
            .groupBy(
                "bucket",
                "n_cells",
                pmod(xxhash64("fingerprint"), "n_cells").alias("cell"),
            )
            .agg(collect_list("fingerprint").alias("members"))
        )
        high_expr = "explode(sequence(cell, n_cells - 1))"
        low_expr = "explode(sequence(0, cell))"
        left_df = cells_df.selectExpr(
            "bucket", "cell AS low", f"{high_expr} AS high", "members AS left"
        )
        right_df = cells_df.selectExpr(
            "bucket", f"{low_expr} AS low", "cell AS high", "members AS right"
        )
        # A sort-merge join makes the row order deterministic, so a retried task builds the same forests.
        cell_pairs_df = left_df.join(
            right_df.hint("merge"), ["bucket", "low", "high"]
        ).select("left", "right")
        return cell_pairs_df.mapInArrow(self._verify, "node long, root long")

    def block_masks(self) -> list[int]:
        """Return a bitmask, as a signed long, for each combination of ``shared_blocks`` blocks."""
        n_blocks = self.max_distance + self.shared_blocks
        boundaries = (
            1 << FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)
        )
        blocks = [high - low for low, high in pairwise(boundaries)]
        masks = [
            sum(combination) for combination in combinations(blocks, self.shared_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def _members(self, df: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and ``first`` (the minimum key in its group)."""
        key = document_key(id_col, text_col)
        fingerprint = self.fingerprint(text_col)
        documents_df = materialize(
            df.select(key.alias("key"), fingerprint.alias("fingerprint"))
        )
        edges_df = self.links(
            materialize(documents_df.select("fingerprint").distinct())
        )
        roots_df = connected_components(edges_df).toDF("fingerprint", "root")
        labeled_df = join_lookup(documents_df, roots_df, "fingerprint", "key")
        labeled_df = labeled_df.withColumn("root", coalesce("root", "fingerprint"))
        return with_group_aggregates(
            labeled_df, "root", ["key"], {"first": F.min("key")}
        )

    def _majority_bits(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        n_shingles = len(words) - width + 1 if words else 0
        counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, n_shingles, SHINGLES_PER_STEP):
            stop = min(start + SHINGLES_PER_STEP, n_shingles)
            shingles = map(
                b" ".join,
                zip(*(words[start + shift : stop + shift] for shift in range(width))),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        return 2 * counts > n_shingles

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Check the Hamming distance of each row's left-right pairs in chunks, yielding matches as forest edges."""
        for batch in batches:
            (left, left_offsets), (right, right_offsets) = to_ragged(
                batch["left"]
            ), to_ragged(batch["right"])
            rows, _ = ragged_indices(np.diff(left_offsets))
            n_candidates = np.diff(right_offsets)[rows]
            chunk_boundaries = np.flatnonzero(
                np.diff(n_candidates.cumsum() // PAIRS_PER_STEP)
            )
            nodes = roots = np.empty(0, np.int64)
            for start, stop in pairwise([0, *chunk_boundaries, len(left)]):
                left_indices, right_indices = ragged_indices(n_candidates[start:stop])
                src = left[start + left_indices]
                dst = right[right_offsets[rows[start + left_indices]] + right_indices]
                is_match = (
                    np.bitwise_count((src ^ dst).view(np.uint64)) <= self.max_distance
                )
                nodes, roots = build_star_forest(
                    np.append(nodes, src[is_match]), np.append(roots, dst[is_match])
                )
            yield pa.record_batch({"node": nodes, "root": roots})
