"""Find exact and approximate matches of benchmark items in documents, for a benchmark of any size.

Items are split into pieces, which stay in a distributed table; only a bounded-size Bloom filter has to be
broadcast. A single corpus scan finds the positions that pass the filter. These hits are joined to the pieces,
and the short context of each is checked against the piece's section. Only the remaining candidate documents
are read again and verified against full items. See ``edit_matching`` for why there are no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tablewright.functions.batches import apply_in_batches, iter_bounded_slices
from tablewright.functions.columns import quoted_col
from tablewright.llm.edit_matching import (
    FILTER_SHIFTS,
    LEAKS_TYPE,
    PIECES_SCHEMA,
    WINDOW_LETTERS,
    MatchRule,
    find_seeds,
    section_distances,
)
from tablewright.llm.texts import (
    TEXT_BYTES_PER_CALL,
    TEXTS_PER_CALL,
    document_key,
    sanitized_text,
    unique_column_name,
)
from tablewright.operators import lookups
from tablewright.runtime import materialize

FILTER_WORDS_PER_PIECE = 16
MAX_FILTER_WORD_BITS = 22
SEED_HITS_SCHEMA = "document long, seed long, letter_no long, context binary"
HITS_PER_CALL = 10_000
ITEM_BYTES_PER_CALL = 256 << 10


class PieceTable(NamedTuple):
    rows: DataFrame
    n_pieces: int
    n_letters: int
    seed_lengths: list[int]


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for the items in ``benchmark`` (an integer id and a text) according to ``rule``.

    Every item with a letter or digit is searched for, regardless of length; null and empty items never match.
    Items with the same id, including a null id, count as one item and report their closest match. If either
    table is empty, no leaks are found. Other columns are not affected.

    The last two settings only affect performance. Up to ``max_broadcast_pieces`` pieces (about 100 bytes each)
    are broadcast; above that, they are matched to the hits with a salted shuffle join. Each document is
    verified against blocks of items totalling about ``letters_per_block`` letters.
    """

    benchmark: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    rule: MatchRule = MatchRule()
    max_broadcast_pieces: int = 500_000
    letters_per_block: int = 4_000_000

    def find_leaks(
        self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``id_col``, ``item_id``, ``distance`` and the span for each document row and item found in it.

        ``start`` and ``end`` (exclusive) are code point offsets into the original text. Ties on distance go to
        the match that ends first. Null and empty texts never match. ``df`` should be a materialized table.
        """
        documents = _with_hash_key(df, id_col, text_col, "document")
        items = self._items()
        pieces = self._pieces(items)
        candidates = materialize(
            self._suspects(self._hits(documents, pieces), pieces, items)
        )
        candidate_docs = lookups.bloom_filter_by_keys(documents, candidates, "document")
        candidate_docs = materialize(
            candidate_docs.withColumn("row", monotonically_increasing_id())
        )
        rule = self.rule
        inputs = (col("text"), col("suspects"))
        leaks = apply_in_batches(
            lambda: rule.verify,
            from_arrow_type(LEAKS_TYPE).simpleString(),
            256,
            *inputs,
        )
        return (
            candidate_docs.join(candidates.hint("merge"), "document")
            .select("row", "id", inline(leaks))
            .groupBy("row", "id", "item_id")
            .agg(F.min(struct("distance", "end", "start")).alias("best"))
            .select(
                col("id").alias(id_col),
                "item_id",
                "best.distance",
                "best.start",
                "best.end",
            )
        )

    def drop_leaks(
        self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Drop rows that contain an item. ``df`` is shuffled only if there are too many leaks to broadcast."""
        key_col = unique_column_name(df, "_key")
        keyed_df = df.withColumn(key_col, document_key(id_col, text_col))
        leaked_keys = materialize(
            self.find_leaks(keyed_df, key_col, text_col).select(key_col)
        )
        leaked_keys = leaked_keys.hint(
            "broadcast" if lookups.fits_broadcast(leaked_keys) else "merge"
        )
        return keyed_df.join(leaked_keys, key_col, "left_anti").drop(key_col)

    def _items(self) -> DataFrame:
        items = _with_hash_key(
            self.benchmark, self.id_col, self.text_col, "item"
        ).distinct()
        return items.selectExpr("item", "bigint(id) AS item_id", "text AS item_text")

    def _pieces(self, items: DataFrame) -> PieceTable:
        rule = self.rule

        def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_bounded_slices(
                batches, TEXTS_PER_CALL, ITEM_BYTES_PER_CALL
            ):
                yield rule.cut_pieces(batch["item"], batch["item_text"])

        pieces_df = materialize(
            items.mapInArrow(split_items, from_arrow_schema(PIECES_SCHEMA))
        )
        aggregates = (
            count("*"),
            zeroifnull(F.sum("piece_letters")),
            collect_set("seed_letters"),
        )
        return PieceTable(pieces_df, *pieces_df.agg(*aggregates).first())

    def _hits(self, documents: DataFrame, pieces: PieceTable) -> DataFrame:
        """Join each piece to every document position where its seed occurs."""
        seed_filter = documents.sparkSession.sparkContext.broadcast(
            _build_seed_filter(pieces)
        )
        seed_lengths = pieces.seed_lengths

        def scan_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_bounded_slices(
                batches, TEXTS_PER_CALL, TEXT_BYTES_PER_CALL
            ):
                yield from find_seeds(
                    batch["document"], batch["text"], seed_filter.value, seed_lengths
                )

        texts = documents.where(lit(bool(seed_lengths))).select("document", "text")
        # Materialize the hits so that a task does not need a second Python worker for the section check.
        seed_hits = materialize(texts.mapInArrow(scan_documents, SEED_HITS_SCHEMA))
        if pieces.n_pieces <= self.max_broadcast_pieces:
            return seed_hits.join(broadcast(pieces.rows), "seed")
        position_cols = ["document", "letter_no"]
        joined = lookups.salted_join(
            seed_hits, pieces.rows, "seed", position_cols, lookups.ROWS_PER_SALT
        )
        return joined.where("item IS NOT NULL")

    def _suspects(
        self, hits: DataFrame, pieces: PieceTable, items: DataFrame
    ) -> DataFrame:
        """Collect the candidate items per ``document`` and block, each with the letter ``regions`` to verify."""
        inputs = col("section"), substr(
            "context", col("window") + 1, lit(WINDOW_LETTERS)
        )
        distance = apply_in_batches(
            lambda: section_distances, "long", HITS_PER_CALL, *inputs
        )
        # All pieces of one match imply nearly the same start offset, so their hits are merged into one region.
        start = col("letter_no") - col("place")
        low = greatest(start - col("budget"), lit(0))
        high = start + expr("item_letters + budget")
        regions = (
            hits.where(distance <= col("section_budget"))
            .groupBy(
                "document",
                "item",
                floor(start / (col("item_letters") + WINDOW_LETTERS)),
            )
            .agg(
                struct(F.min(low).alias("low"), F.max(high).alias("high")).alias(
                    "region"
                )
            )
            .groupBy("document", "item")
            .agg(collect_list("region").alias("regions"))
        )
        n_blocks = max(1, math.ceil(pieces.n_letters / self.letters_per_block))
        return (
            lookups.join_lookup(materialize(regions), items, "item", row_key="document")
            .groupBy("document", pmod("item", lit(n_blocks)).alias("block"))
            .agg(
                collect_list(struct("item_id", "item_text", "regions")).alias(
                    "suspects"
                )
            )
        )


def _with_hash_key(
    df: DataFrame, id_col: str, text_col: str, key_col: str
) -> DataFrame:
    """Select the id and text with a hash key. Collisions only add candidates, as matches are verified on the text."""
    selected_df = df.select(
        quoted_col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    return selected_df.withColumn(key_col, xxhash64("id", "text"))


def _build_seed_filter(pieces: PieceTable) -> np.ndarray:
    """Build a Bloom filter of the seeds, capped at 32 MB.

    With tens of millions of pieces the false positive rate rises, but the join drops the extra hits.
    """
    n_bits = min(
        MAX_FILTER_WORD_BITS,
        (FILTER_WORDS_PER_PIECE * pieces.n_pieces + 1).bit_length(),
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in FILTER_SHIFTS
    )
    words_df = pieces.rows.groupBy(shiftrightunsigned("seed", 64 - n_bits)).agg(
        expr(f"bit_or({mask_sql})")
    )
    word_indices, words = (values.to_numpy() for values in words_df.toArrow().columns)
    seed_filter = np.zeros(1 << n_bits, np.int64)
    seed_filter[word_indices] = words
    return seed_filter.view(np.uint64)
