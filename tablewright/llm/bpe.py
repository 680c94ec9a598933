"""Byte-level BPE encoding and decoding, using a file of merge ranks.

Each pre-tokenized piece gets a segment tree over its byte positions, whose root is the leftmost lowest-rank
pair. A merge updates three leaves, so encoding n bytes takes O(n log n) even for long pieces. The trees of a
batch share one array and their merges are vectorized; very long pieces are processed one at a time.
"""

import base64
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get, transform

from tablewright.functions.batches import (
    BatchFunction,
    ragged_indices,
    from_ragged,
    lengths_to_offsets,
    to_ragged,
)
from tablewright.functions.columns import quoted_col
from tablewright.llm.texts import map_texts, unique_column_name, with_struct_fields
from tablewright.llm.word_cache import IDS_TYPE, SPLIT_PATTERN, WordCache
from tablewright.runtime import create_small_dataframe
from tablewright.sources import filesystem

MAX_RANK_FILE_BYTES = 16 << 20
ROUND_TRIP_COLUMNS = ("ids", "n_tokens", "is_lossless")
# Letters, followed by numbers, added after Unicode 16, the version that tiktoken uses for splitting.
NEWER_UNICODE_RANGES = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 "
    "187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 "
    "1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F "
    "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
)
NEWER_UNICODE_PATTERN = (
    "[" + regex.sub(r"(\w+) ?", r"\\x{\1}", NEWER_UNICODE_RANGES) + "]"
)
UNASSIGNED_CHAR = "\uffff"
# A leaf packs its pair's rank (high bits) and position (low bits), so the minimum is the leftmost of lowest rank.
POSITION_BITS = 32
NO_RANK = (1 << 31) - 1
NO_PAIR = NO_RANK << POSITION_BITS
NO_TOKEN = -1
LEAVES_PER_STEP = 1 << 16
# Above this width, a batch holds too few pieces to justify the overhead of vectorization.
MAX_BATCHED_WIDTH = 1 << 11


@dataclass(frozen=True)
class MergeRanks:
    """A BPE vocabulary: the bytes of each token id, and the merged id of each pair. A token's id is its rank."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "MergeRanks":
        byte_tokens = [bytes([byte]) for byte in range(256)]
        if not all(byte_token in ranks for byte_token in byte_tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = sorted(
            (ranks[token[:split]] << POSITION_BITS | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        pairs, merged = np.array([*merges, (NO_PAIR, NO_RANK)]).T.copy()
        return cls(
            tokens,
            np.array([ranks[byte_token] for byte_token in byte_tokens]),
            pairs,
            merged,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "MergeRanks":
        """Read a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        lines = map(
            bytes.split,
            filesystem.read_bytes(spark, path, MAX_RANK_FILE_BYTES).splitlines(),
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @cached_property
    def by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each id pair, or ``NO_RANK`` if it has no merge or either id is ``NO_TOKEN``."""
        pair_keys = left << POSITION_BITS | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.merged[indices], NO_RANK)

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. The ids must be in this vocabulary."""
        ids, offsets = to_ragged(id_lists)
        return pc.binary_join(from_ragged(self.tokens.take(ids), offsets), b"")


class SegmentTrees:
    """One min segment tree per row of a matrix whose width is a power of two. Node n has children 2n and 2n + 1."""

    def __init__(self, leaves: np.ndarray):
        self._width = width = leaves.shape[1]
        self._heights = np.arange(width.bit_length())[:, None]
        nodes = np.concatenate([leaves, leaves], axis=1)
        while (width := width // 2) > 0:
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def minimum(self, tree_indices: np.ndarray) -> np.ndarray:
        return self._nodes[2 * self._width * tree_indices + 1]

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf per tree, and recompute its ancestors as a running minimum over the path's siblings."""
        path = 2 * self._width * tree_indices + (
            (self._width + positions) >> self._heights
        )
        candidates = np.empty_like(path)
        candidates[0], candidates[1:] = values, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(candidates)


def _merge_batch(ranks: MergeRanks, pieces: Sequence[bytes], width: int) -> pa.Array:
    """Merge pieces shorter than ``width`` into token ids. The last column stays empty as an end sentinel."""
    rows, positions = ragged_indices(
        np.fromiter(map(len, pieces), np.int64, len(pieces))
    )
    ids = np.full((len(pieces), width), NO_TOKEN)
    ids[rows, positions] = ranks.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    leaves = np.full_like(ids, NO_PAIR)
    leaves[rows, positions] = (
        ranks.rank_of(ids[rows, positions], ids[rows, positions + 1]) << POSITION_BITS
        | positions
    )
    trees = SegmentTrees(leaves)
    prev_pos, next_pos = (
        np.tile(np.roll(np.arange(width), shift), (len(pieces), 1)) for shift in (1, -1)
    )
    rows = np.arange(len(pieces))
    while len(rows := rows[trees.minimum(rows) < NO_PAIR]):
        merged, pos = np.divmod(trees.minimum(rows), 1 << POSITION_BITS)
        left = prev_pos[rows, pos]
        removed = next_pos[rows, pos]
        right = next_pos[rows, removed]
        ids[rows, pos], ids[rows, removed] = merged, NO_TOKEN
        next_pos[rows, pos], prev_pos[rows, right] = right, pos
        trees.update(rows, removed, NO_PAIR)
        trees.update(
            rows, pos, ranks.rank_of(merged, ids[rows, right]) << POSITION_BITS | pos
        )
        trees.update(
            rows, left, ranks.rank_of(ids[rows, left], merged) << POSITION_BITS | left
        )
    is_token = ids != NO_TOKEN
    return from_ragged(
        ids[is_token].astype(np.int32), lengths_to_offsets(is_token.sum(axis=1))
    )


def _merge_long_piece(ranks: MergeRanks, piece: bytes, width: int) -> list[int]:
    """Like ``_merge_batch``, but for a single piece. Tree updates stop at the first unchanged ancestor."""
    ids = ranks.byte_ids[np.frombuffer(piece, np.uint8)].tolist() + [NO_TOKEN]
    prev_pos = array("q", range(-1, len(piece)))
    next_pos = array("q", range(1, len(piece) + 2))
    tree = array("q", [NO_PAIR]) * (2 * width)
    get_rank = ranks.by_pair.get

    def update_leaf(pos: int) -> None:
        rank = get_rank(ids[pos] << POSITION_BITS | ids[next_pos[pos]])
        node = width + pos
        min_value = NO_PAIR if rank is None else rank << POSITION_BITS | pos
        while node and tree[node] != min_value:
            tree[node] = min_value
            node, min_value = node >> 1, min(min_value, tree[node ^ 1])

    for pos in range(len(piece)):
        update_leaf(pos)
    while tree[1] < NO_PAIR:
        merged, pos = divmod(tree[1], 1 << POSITION_BITS)
        removed = next_pos[pos]
        ids[pos], ids[removed] = merged, NO_TOKEN
        next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
        for changed in (removed, pos, max(prev_pos[pos], 0)):
            update_leaf(changed)
    return [token_id for token_id in ids if token_id != NO_TOKEN]


def _encode_pieces(ranks: MergeRanks, pieces: pa.BinaryArray) -> pa.Array:
    """Encode pieces: look up those that are already tokens, and merge the rest in batches of similar length."""
    vocab_ids = pc.index_in(pieces, ranks.tokens).fill_null(NO_TOKEN).to_numpy()
    groups = [np.flatnonzero(vocab_ids != NO_TOKEN)]
    encoded = [from_ragged(vocab_ids[groups[0]], np.arange(len(groups[0]) + 1))]
    widths = 1 << np.frexp(pc.binary_length(pieces).to_numpy())[1]
    for width in np.unique(widths).tolist():
        bucket = np.flatnonzero((widths == width) & (vocab_ids == NO_TOKEN))
        batch_size = max(1, LEAVES_PER_STEP // width)
        for start in range(0, len(bucket), batch_size):
            groups.append(bucket[start : start + batch_size])
            batch = pieces.take(groups[-1]).to_numpy(zero_copy_only=False)
            if width <= MAX_BATCHED_WIDTH:
                encoded.append(_merge_batch(ranks, batch, width))
            else:
                encoded.append(
                    pa.array(
                        [_merge_long_piece(ranks, piece, width) for piece in batch],
                        IDS_TYPE,
                    )
                )
    return pa.concat_arrays(encoded).take(np.concatenate(groups).argsort())


def make_bpe_encoder(ranks: MergeRanks, pattern: str = SPLIT_PATTERN) -> BatchFunction:
    """Return a function that encodes an Arrow array of texts as lists of token ids."""
    splitter = regex.compile(pattern)

    def encode(texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False)
        pieces_per_text = list(map(splitter.findall, strings))
        rows_to_mask = pc.indices_nonzero(
            pc.match_substring_regex(texts, NEWER_UNICODE_PATTERN)
        )
        masked = pc.replace_substring_regex(
            texts.take(rows_to_mask), NEWER_UNICODE_PATTERN, UNASSIGNED_CHAR
        )
        for row, text in zip(rows_to_mask.to_pylist(), masked.to_pylist(), strict=True):
            pieces_per_text[row] = [
                strings[row][slice(*piece.span())] for piece in splitter.finditer(text)
            ]
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.binary()
        ).dictionary_encode()
        ids, piece_offsets = to_ragged(
            _encode_pieces(ranks, pieces.dictionary).take(pieces.indices)
        )
        return from_ragged(
            ids, piece_offsets[lengths_to_offsets(list(map(len, pieces_per_text)))]
        )

    return WordCache(encode) if pattern == SPLIT_PATTERN else encode


def bpe_encode(
    df: DataFrame,
    ranks: MergeRanks,
    text_col: str = "text",
    out: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add a column with the token ids of each full text, without a shuffle. Null or empty texts have no ids.

    Each match of ``pattern``, which must not have capturing groups, is encoded independently. Special tokens
    are treated as ordinary text. Among pairs of equal rank, the leftmost merges first. Duplicate rows are
    preserved, an existing ``out`` column is replaced, and empty input gives empty output.
    """
    return df.withColumn(
        out, map_texts(lambda: make_bpe_encoder(ranks, pattern), "array<int>", text_col)
    )


def bpe_round_trip(
    df: DataFrame, ranks: MergeRanks, text_col: str = "text"
) -> DataFrame:
    """Like ``bpe_encode``, but add ``ids``, ``n_tokens`` and ``is_lossless`` (whether decoding restores the text)."""

    def compare(
        texts: pa.Array, ids: pa.Array, decoded: pa.Array
    ) -> dict[str, pa.Array]:
        results = (
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(decoded, texts.cast(pa.binary())),
        )
        return dict(zip(ROUND_TRIP_COLUMNS, results, strict=True))

    output_schema = "ids array<int>, n_tokens long, is_lossless boolean"
    return summarize_round_trip(df, ranks, compare, output_schema, text_col)


def summarize_round_trip(
    df: DataFrame,
    ranks: MergeRanks,
    summarize: Callable[[pa.Array, pa.Array, pa.Array], dict[str, pa.Array]],
    output_schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Encode as ``bpe_encode`` does, decode, and add the columns returned by ``summarize(texts, ids, decoded)``.

    All steps run batch by batch in the same Python worker, which avoids allocating a JVM object per token.
    """

    def make_batch_function() -> BatchFunction:
        encode = make_bpe_encoder(ranks)

        def process_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.record_batch(
                summarize(texts, ids, ranks.decode(ids))
            ).to_struct_array()

        return process_batch

    return with_struct_fields(
        df, map_texts(make_batch_function, output_schema, text_col)
    )


def bpe_decode(
    df: DataFrame, ranks: MergeRanks, ids_col: str = "ids", out: str = "decoded"
) -> DataFrame:
    """Add a column with the decoded bytes of each list of token ids. A truncated list may end mid-character.

    A null list decodes to null. Null and out-of-vocabulary ids are skipped.
    """
    vocabulary = create_small_dataframe(
        df.sparkSession, [(ranks.tokens.to_pylist(),)], "tokens array<binary>"
    )
    # A scalar subquery sends the vocabulary to the tasks without embedding it in the query plan.
    tokens_col = unique_column_name(df, "_tokens")
    df = df.withColumn(
        tokens_col, vocabulary.select(col("tokens").cast("array<string>")).scalar()
    )
    parts = transform(quoted_col(ids_col), lambda token_id: get(tokens_col, token_id))
    return df.withColumn(out, array_join(parts, "").cast("binary")).drop(tokens_col)
