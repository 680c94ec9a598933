"""SentencePiece encoding and decoding, vectorized across all words in a batch.

The symbols of the distinct words are concatenated into one array. In each round, a segmented minimum finds the
leftmost lowest-rank pair of every word, those pairs are merged in one step, and the array is compacted. Words
with no mergeable pairs left are removed. No piece can cross a word boundary, so the resulting ids match those
from merging the whole text.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.functions.batches import (
    apply_in_batches,
    ragged_indices,
    from_ragged,
    lengths_to_offsets,
    to_ragged,
)
from tablewright.functions.columns import quoted_col
from tablewright.llm.piece_model import (
    CONTROL,
    NO_RANK,
    NORMAL,
    SPACE_SYMBOL,
    PairTable,
    PieceModel,
)
from tablewright.llm.texts import SPACE, TEXTS_PER_CALL, from_utf8, map_texts, to_utf8

MERGED_SYMBOL = -1
# Each merge takes one round, so the cost is quadratic in word length. Only runs such as "====" reach this limit.
MAX_ROUNDS = 1024


def piece_encode(
    df: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    out: str = "ids",
    add_start: bool = False,
    add_end: bool = False,
) -> DataFrame:
    """Add a column with each text's token ids, matching the sentencepiece library. Does not shuffle.

    Ties between pair scores go to the leftmost pair. Out-of-vocabulary characters use byte fallback, and
    control token strings are treated as ordinary text. A null or empty text yields only the requested start
    and end ids. Duplicate rows are preserved, an existing ``out`` column is replaced, and empty input
    produces empty output.
    """
    prefix_ids = [model.start_id] * add_start
    suffix_ids = [model.end_id] * add_end
    if None in prefix_ids + suffix_ids:
        raise ValueError("The model lacks the start or end token that was asked for.")
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encode_texts(broadcast_model.value, texts)
        insert_at = np.repeat(
            [offsets[:-1], offsets[1:]], [len(prefix_ids), len(suffix_ids)], axis=0
        ).T.ravel()
        output_ids = np.insert(
            ids, insert_at, np.tile(prefix_ids + suffix_ids, len(texts))
        )
        return from_ragged(
            output_ids, offsets + len(prefix_ids + suffix_ids) * np.arange(len(offsets))
        )

    return df.withColumn(out, map_texts(lambda: encode_batch, "array<int>", text_col))


def piece_decode(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", out: str = "decoded"
) -> DataFrame:
    """Decode each list of token ids into ``out``, matching the sentencepiece library.

    An existing ``out`` column is replaced. Control tokens are dropped, and each invalid UTF-8 byte becomes
    U+FFFD. The result is null if the list is null or contains a null or an out-of-vocabulary id.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_ids(broadcast_model.value, id_lists)

    return df.withColumn(
        out,
        apply_in_batches(
            lambda: decode_batch, "string", TEXTS_PER_CALL, quoted_col(ids_col)
        ),
    )


def encode_texts(model: PieceModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the per-text offsets, which end with the total token count."""
    data, offsets = to_utf8(pc.replace_substring(texts, SPACE_SYMBOL, " "))
    if model.adds_space:
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], SPACE)
        offsets = offsets + lengths_to_offsets(has_text)
    is_boundary = np.zeros(len(data) + 1, bool)
    if model.splits_at_spaces:
        is_boundary[1:-1] = (data[:-1] != SPACE) & (data[1:] == SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = from_utf8(data, boundaries).dictionary_encode()
    ids, word_offsets = to_ragged(
        _encode_words(model, words.dictionary).take(words.indices)
    )
    return ids, word_offsets[boundaries.searchsorted(offsets)]


def _encode_words(model: PieceModel, words: pa.Array) -> pa.Array:
    data, byte_offsets = to_utf8(words)
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    offsets = char_starts.searchsorted(byte_offsets)
    symbols = model.symbols[
        np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    ]
    # Split between characters that are never adjacent in any piece. This keeps words short in any script.
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-1] = model.pairs.rows(symbols[:-1], symbols[1:]) < 0
    is_boundary[offsets] = True
    pieces = merge_words(model.pairs, symbols, np.diff(np.flatnonzero(is_boundary)))
    oov_indices = np.flatnonzero(pieces >= model.n_ids)
    n_ids = (pieces != MERGED_SYMBOL).astype(np.int64)
    n_ids[oov_indices] = char_starts[oov_indices + 1] - char_starts[oov_indices]
    ids, (char_indices, byte_indices) = np.repeat(pieces, n_ids), ragged_indices(
        n_ids[oov_indices]
    )
    ids[ids >= model.n_ids] = model.byte_ids[
        data[char_starts[oov_indices[char_indices]] + byte_indices]
    ]
    return from_ragged(ids, lengths_to_offsets(n_ids)[offsets])


def merge_words(
    pairs: PairTable, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply BPE merges to concatenated words of the given ``lengths``.

    The result holds each piece at the index of its first symbol and ``MERGED_SYMBOL`` everywhere else.
    """
    pieces = np.full(len(symbols), MERGED_SYMBOL, np.int32)
    starts = lengths_to_offsets(lengths)
    for word_index in np.flatnonzero(lengths > MAX_ROUNDS):
        span = slice(*starts[word_index : word_index + 2])
        pieces[span] = _merge_long_word(pairs, symbols[span].tolist())
    positions = np.flatnonzero(np.repeat(lengths <= MAX_ROUNDS, lengths))
    symbols = symbols[positions]
    lengths = lengths[lengths <= MAX_ROUNDS]
    starts = lengths_to_offsets(lengths)[:-1]
    pair_rows = pairs.rows(symbols, np.roll(symbols, -1))
    pair_rows[starts + lengths - 1] = -1
    while len(lengths):
        # Pack the index into the low bits so that a word's minimum key is its leftmost lowest-rank pair.
        keys = pairs.ranks[pair_rows].astype(np.int64) << 32 | np.arange(len(pair_rows))
        ranks, left_indices = np.divmod(np.minimum.reduceat(keys, starts), 1 << 32)
        can_merge = ranks != NO_RANK
        left_indices = left_indices[can_merge]
        keep_mask = np.repeat(can_merge, lengths)
        finished = np.flatnonzero(~keep_mask)
        pieces[positions[finished]] = symbols[finished]
        symbols[left_indices], keep_mask[left_indices + 1] = (
            pairs.merged[pair_rows[left_indices]],
            False,
        )
        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols[keep_indices]
        positions = positions[keep_indices]
        pair_rows = pair_rows[keep_indices]
        merge_offsets = left_indices - starts[can_merge]
        lengths = lengths[can_merge] - 1
        starts = lengths_to_offsets(lengths)[:-1]
        merged = starts + merge_offsets
        pair_rows[merged] = -1
        changed = np.concatenate(
            [merged[merge_offsets > 0] - 1, merged[merge_offsets < lengths - 1]]
        )
        pair_rows[changed] = pairs.rows(symbols[changed], symbols[changed + 1])
    return pieces


def _merge_long_word(pairs: PairTable, symbols: list[int]) -> list[int]:
    """Merge a single word using a min-heap of candidate pairs, in the same order as ``merge_words``."""
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    heap = []

    def push_candidate(left: int) -> None:
        if left >= 0 and next_index[left] < len(symbols):
            key = symbols[left] << 32 | symbols[next_index[left]]
            if key in pairs.by_key:
                heapq.heappush(
                    heap, (pairs.by_key[key][0], left, next_index[left], key)
                )

    for left in range(len(symbols)):
        push_candidate(left)
    while heap:
        _, left, right, key = heapq.heappop(heap)
        if symbols[left] << 32 | symbols[right] == key:
            symbols[left], symbols[right] = pairs.by_key[key][1], MERGED_SYMBOL
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    raw_ids, offsets = to_ragged(id_lists)
    in_vocab = (raw_ids >= 0) & (raw_ids < model.n_ids)
    ids = np.where(in_vocab, raw_ids, 0).astype(np.int32)
    surfaces = pa.concat_arrays([model.surfaces, pa.array(["�".encode()])])
    data, starts = to_utf8(
        surfaces.take(
            np.where(_invalid_utf8_mask(model, ids, offsets), model.n_ids, ids)
        )
    )
    text_offsets = starts[offsets]
    if model.adds_space and len(data):
        non_control = np.flatnonzero(np.append(model.kinds[ids] != CONTROL, True))
        first_kinds = model.kinds[
            ids.take(non_control[non_control.searchsorted(offsets[:-1])], mode="clip")
        ]
        prefixed = (first_kinds == NORMAL) & (
            data.take(text_offsets[:-1], mode="clip") == SPACE
        )
        prefixed &= np.diff(text_offsets) > 0
        data = np.delete(data, text_offsets[:-1][prefixed])
        text_offsets = text_offsets - lengths_to_offsets(prefixed)
    is_valid = np.diff(np.flatnonzero(~in_vocab).searchsorted(offsets)) == 0
    return pc.if_else(is_valid, from_utf8(data, text_offsets), None)


def _invalid_utf8_mask(
    model: PieceModel, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of byte tokens that do not form valid UTF-8 with the adjacent bytes in the same list."""
    id_to_byte = np.zeros(model.n_ids, np.uint8)
    id_to_byte[model.byte_ids] = np.arange(256)
    raw_bytes = np.insert(id_to_byte[ids], offsets, 0)
    # This round trip replaces each invalid byte with one question mark and leaves all other bytes in place.
    sanitized = str(raw_bytes.data, "utf-8", "surrogateescape").encode(
        "utf-8", "replace"
    )
    return np.delete(
        np.frombuffer(sanitized, np.uint8) != raw_bytes,
        offsets + np.arange(len(offsets)),
    )
