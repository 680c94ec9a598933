"""Directly addressable codes (DACs): a variable-length integer encoding that supports random access.

Level 0 stores the lowest bits of every value, and a bitmap marks the values that continue in the next level.
The rank of a set bit is the value's position in that level, and a rank directory provides it in constant
time (Brisaboa, Ladra and Navarro, 2013). The encoding is a sequence of little-endian 64-bit words:

    header: number of levels, then the chunk width and value count of each level
    each level: chunks, then (except in the last level) the continuation bitmap and rank directory
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tablewright.llm.file_words import WORD_DTYPE, Words

WORD_BITS = 64
WORDS_PER_RANK_BLOCK = 8
BITS_PER_FLAG = 1 + 1 / WORDS_PER_RANK_BLOCK


class Level(NamedTuple):
    width: int
    n_values: int
    chunks: Words
    continues: Words
    ranks: Words

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(positions * self.width, WORD_BITS)
        next_word = self.chunks[word + (bit + self.width > WORD_BITS)]
        return (self.chunks[word] >> bit | next_word << 1 << (WORD_BITS - 1 - bit)) & (
            1 << self.width
        ) - 1

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return self.continues[positions // WORD_BITS] >> positions % WORD_BITS & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position."""
        word, bit = np.divmod(positions, WORD_BITS)
        block, n_full_words = np.divmod(word, WORDS_PER_RANK_BLOCK)
        offsets = np.arange(WORDS_PER_RANK_BLOCK, dtype=WORD_DTYPE)
        counts = np.bitwise_count(
            self.continues[block[:, None] * WORDS_PER_RANK_BLOCK + offsets]
        )
        rank_in_block = counts.sum(
            axis=1, dtype=WORD_DTYPE, where=offsets < n_full_words[:, None]
        )
        return (
            self.ranks[block]
            + rank_in_block
            + np.bitwise_count(self.continues[word] & (1 << bit) - 1)
        )


class AddressableCodes:
    """A random-access view of encoded words, in memory or in a file. A lookup reads a few words per level."""

    def __init__(self, words: Words):
        [n_levels] = np.asarray(words[:1]).tolist()
        offset = 1 + 2 * n_levels
        shapes = np.asarray(words[1:offset]).reshape(-1, 2).tolist()
        self.levels: list[Level] = []
        for depth, (width, n_values) in enumerate(shapes, 1):
            n_ranks = (
                _ceil_div(n_values, WORD_BITS * WORDS_PER_RANK_BLOCK)
                if depth < len(shapes)
                else 0
            )
            sizes = [
                _ceil_div(n_values, WORD_BITS) * width,
                n_ranks * WORDS_PER_RANK_BLOCK,
                n_ranks,
            ]
            parts = (
                words[start:stop]
                for start, stop in pairwise(accumulate(sizes, initial=offset))
            )
            self.levels.append(Level(width, n_values, *parts))
            offset += sum(sizes)

    def __len__(self) -> int:
        return self.levels[0].n_values

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions without decoding any others."""
        positions = np.asarray(positions, np.int64).astype(WORD_DTYPE)
        if (positions >= len(self)).any():
            raise IndexError(f"Positions must lie between 0 and {len(self) - 1}.")
        values = np.zeros(len(positions), WORD_DTYPE)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(positions) << shift
            if level is not self.levels[-1]:
                has_next = level.continues_at(positions)
                pending = pending[has_next]
                positions = level.rank(positions[has_next])
                shift += level.width
        return values.astype(np.uint32)

    def to_numpy(self) -> np.ndarray:
        """Decode all values. Sequential decoding does not need the rank directory."""
        values = _unpack_bits(self.levels[-1])
        for level in reversed(self.levels[:-1]):
            high_bits, values = values, _unpack_bits(level)
            flags = np.unpackbits(
                level.continues.view(np.uint8), bitorder="little"
            ).view(bool)
            values[np.flatnonzero(flags)] |= high_bits << level.width
        return values


def encode_addressable(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit values as 64-bit words, using the chunk widths that minimize the output size."""
    values = values.astype(np.uint32, copy=False)
    widths = find_optimal_widths(values)
    header, parts = [len(widths)], []
    for depth, width in enumerate(widths, 1):
        header += [width, len(values)]
        parts.append(_pack_bits(values & (1 << width) - 1, width))
        if depth < len(widths):
            has_next = values >= 1 << width
            bitmap = np.packbits(
                _pad_to_multiple(has_next, WORD_BITS * WORDS_PER_RANK_BLOCK),
                bitorder="little",
            ).view(WORD_DTYPE)
            counts = (
                np.bitwise_count(bitmap)
                .reshape(-1, WORDS_PER_RANK_BLOCK)
                .sum(axis=1, dtype=WORD_DTYPE)
            )
            parts += [bitmap, counts.cumsum() - counts]
            values = values.compress(has_next) >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *parts])


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, lowest bits first."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    best_by_start_bit = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n_values = np.count_nonzero(values >= 1 << low) if low else len(values)
        best_by_start_bit[low] = min(
            (
                n_values * (high - low + BITS_PER_FLAG * (high < n_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_start_bit.items()
        )
    return best_by_start_bit[0][1]


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks. Each group of 64 fills ``width`` words, so each of the 64 lanes has a fixed offset."""
    lanes = _pad_to_multiple(chunks, WORD_BITS).reshape(-1, WORD_BITS).T.copy()
    words = np.zeros((width + 1, lanes.shape[1]), WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word, bit = divmod(lane_index * width, WORD_BITS)
        words[word] |= lane.astype(WORD_DTYPE) << bit
        if bit + width > WORD_BITS:
            words[word + 1] |= lane >> WORD_BITS - bit
    return words[:width].T.ravel()


def _unpack_bits(level: Level) -> np.ndarray:
    words = level.chunks.reshape(-1, level.width).T.copy()
    lanes = np.empty((WORD_BITS, words.shape[1]), np.uint32)
    for lane_index in range(WORD_BITS):
        word, bit = divmod(lane_index * level.width, WORD_BITS)
        lane = words[word] >> bit
        if bit + level.width > WORD_BITS:
            lane |= words[word + 1] << WORD_BITS - bit
        lanes[lane_index] = lane & (1 << level.width) - 1
    return lanes.T.ravel()[: level.n_values]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)
